"""Helpers for building and collecting small test tables. All tickers, prices and calls in the tests are synthetic."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapemill.columns import PRICES
from tapemill.schemas import Schema, to_ddl

NOW = datetime(2026, 1, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 January 2025."""
    return date(2025, 1, 1) + timedelta(days=offset)


def hours_ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def make_arrow_table(schema: Schema, records: Iterable[Mapping | Sequence]) -> pa.Table:
    """Records as tuples, or as mappings in which absent columns are null. Decimals may be given as numbers."""
    rows = [
        dict(record) if isinstance(record, Mapping) else dict(zip(schema, record))
        for record in records
    ]
    for row in rows:
        for name, dtype in schema.items():
            if dtype.startswith("decimal") and row.get(name) is not None:
                row[name] = Decimal(str(row[name]))
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def table(
    spark: SparkSession, schema: Schema, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, records), StructType.fromDDL(to_ddl(schema))
    )


def bar(ticker: str, day_offset: int, price: float | None, **overrides: object) -> dict:
    """Build a daily bar with all four OHLC prices set to ``price``."""
    return {
        "ticker": ticker,
        "trade_date": day(day_offset),
        **dict.fromkeys(PRICES, price),
        "volume": 100,
        **overrides,
    }


def make_daily_bars(
    ticker: str, closes: Iterable[float | None], first_day: int = 0, **overrides: object
) -> list[dict]:
    """Build one bar per closing price, on consecutive days."""
    return [
        bar(ticker, day_offset, close, **overrides)
        for day_offset, close in enumerate(closes, first_day)
    ]


def numbered(records: Iterable[dict], id_column: str, start: int = 1) -> list[dict]:
    """Return the records with sequential IDs in ``id_column``."""
    return [
        {**record, id_column: record_id}
        for record_id, record in enumerate(records, start)
    ]


def make_zigzag_prices(count: int) -> list[float]:
    """Build a deterministic series of oscillating prices."""
    return [100.0 + (7 * step) % 11 for step in range(count)]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    arrow_table = df.select(*(columns or df.columns)).toArrow()
    sorted_table = arrow_table.sort_by(
        [(name, "ascending") for name in arrow_table.column_names]
    )
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns as a dict, asserting that the keys are unique."""
    pairs = rows(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def collect_sorted_columns(
    df: DataFrame, sort_column: str = "trade_date"
) -> dict[str, list]:
    """Collect all columns as lists, ordered by ``sort_column``."""
    return df.toArrow().sort_by(sort_column).to_pydict()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
