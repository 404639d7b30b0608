"""Create, load and query the serving table in a relational database."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY, PRICES
from tapemill.functions.rules import violated_rule_names
from tapemill.operators.constraints import MAX_TICKER_LENGTH, SERVING_RULES
from tapemill.operators.keyed import top_n_overall
from tapemill.operators.lookups import filter_by_tickers, add_row_number_by_date
from tapemill.plans.features import publish_warnings
from tapemill.schemas import SERVING
from tapemill.sources.jdbc import JDBC_URL_CONF_KEY, JdbcTable, get_session_jdbc_url
from tapemill.sources.lake import Lake
from tapemill.sources.sqlite import URL_PREFIX, SqliteTable, create_shared_db_url
from tapemill.workspace import is_local

Table = JdbcTable | SqliteTable

DATABASE_COLUMN_NAMES = {
    "trade_date": "date",
    **{name: name.removesuffix("_price") for name in PRICES},
}

_CHECK_CONSTRAINTS = ("ticker_length", "valid_ohlc", "valid_rsi", "positive_volume")
_RULES = {name: SERVING_RULES[name] for name in ("missing_key", *_CHECK_CONSTRAINTS)}


def get_shared_database_url(spark: SparkSession) -> str:
    """Return the session's database URL or, on a cluster without one, that of a new SQLite file shared by all executors."""
    if (
        not is_local(spark)
        and not spark.conf.get(JDBC_URL_CONF_KEY, None)
        and (url := create_shared_db_url(spark))
    ):
        return url
    return get_session_jdbc_url(spark)


def get_serving_table(
    spark: SparkSession, url: str | None = None, name: str = "stock_features"
) -> Table:
    """Return the serving table at a JDBC or ``sqlite3:<file>`` URL, defaulting to the session's database.

    The table may have been populated externally.
    """
    url = url or get_session_jdbc_url(spark)
    if url.startswith(URL_PREFIX):
        return SqliteTable(
            spark, url.removeprefix(URL_PREFIX), name, SERVING, DATABASE_COLUMN_NAMES
        )
    return JdbcTable(spark, url, name, DATABASE_COLUMN_NAMES)


def create_table(table: Table) -> None:
    """Create the table with its primary key, check constraints and date index. Run once by the table's owner."""
    quoted_names = {
        name: f'"{DATABASE_COLUMN_NAMES.get(name, name)}"' for name in SERVING
    }
    column_types = {
        **SERVING,
        "ticker": f"VARCHAR({MAX_TICKER_LENGTH}) NOT NULL",
        "trade_date": "DATE NOT NULL",
    }

    def build_check_constraint(rule_name: str) -> str:
        violation = re.sub(
            r"\w+",
            lambda match: quoted_names.get(match[0], match[0]),
            SERVING_RULES[rule_name],
        )
        return f"CHECK (NOT ({violation}))"

    column_definitions = (
        f"{quoted_names[name]} {sql_type}" for name, sql_type in column_types.items()
    )
    primary_key = f"PRIMARY KEY ({', '.join(map(quoted_names.get, DAILY_KEY))})"
    table.execute(
        f"CREATE TABLE {table.name} ({', '.join([*column_definitions, primary_key, *map(build_check_constraint, _CHECK_CONSTRAINTS)])})",
        f"CREATE INDEX {table.name.rpartition('.')[2]}_by_date ON {table.name} ({quoted_names['trade_date']})",
    )


def load(
    lake: Lake, table: Table, serving_rows: DataFrame, batch_rows: int | None = None
) -> int:
    """Upsert serving rows, quarantine rejected rows in ``lake.database_refusals`` and return the rejected count.

    Rows that violate a known constraint are filtered out first, to avoid the cost of isolating them in the database.
    """
    checked_rows = serving_rows.select(
        *SERVING, violated_rule_names(_RULES).alias("refusal")
    )
    rejected_rows = table.upsert(
        checked_rows.filter("refusal = ''").drop("refusal"),
        DAILY_KEY,
        batch_rows or table.batch_rows,
    )
    return publish_warnings(
        lake.database_refusals,
        checked_rows.filter("refusal != ''").unionByName(rejected_rows),
    )


def read_training_rows(
    table: Table, start: date, end: date, tickers: Sequence[str] = ()
) -> DataFrame:
    """Read rows from ``start`` to ``end`` inclusive, optionally filtered by ticker."""
    rows = filter_by_tickers(
        table.between("trade_date", start, end, ticker=tickers), tickers
    )
    # Spark does not re-evaluate pushed-down filters, but the database's collation may allow inexact matches.
    return (
        rows.filter(F.array_contains(F.lit(list(tickers)), F.col("ticker")))
        if tickers
        else rows
    )


def read_top_returns(
    table: Table, limit: int = 10, day: date | None = None, tickers: Sequence[str] = ()
) -> DataFrame:
    """Read the rows with the highest daily return on ``day``, defaulting to the table's latest date.

    Ties are broken by ticker, and ``row_no`` starts at 1.
    """
    date_column = table.quoted("trade_date")
    date_predicate = f"{date_column} = {table.literal(day) if day else f'(SELECT MAX({date_column}) FROM {table.name})'}"
    ticker_predicate = table.equals("ticker", *tickers) if tickers else "1 = 1"
    top_rows = table.highest(
        "daily_return", limit, [f"{date_predicate} AND ({ticker_predicate})"]
    )
    return top_n_overall(top_rows, [F.desc("daily_return"), "ticker"], limit)


def recent_rows(table: Table, tickers: Sequence[str], limit: int = 30) -> DataFrame:
    """Read the latest rows for each given ticker using the primary key, with ``row_no`` numbered oldest first."""
    predicates = [table.equals("ticker", ticker) for ticker in dict.fromkeys(tickers)]
    return add_row_number_by_date(table.highest("trade_date", limit, predicates))
