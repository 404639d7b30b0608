"""Convert between bars and per-ticker CSV files held as ``(file_name, modified_at, csv_text)`` rows.

Spark's CSV reader applies one header to all files, but every file here has its own column order.
Daily files are small, and that data grows by file count. Intraday files can be arbitrarily large,
so they are passed as :class:`SplitFiles` instead.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.columns import (
    BAR_VALUES,
    DAILY_KEY,
    INTRADAY_KEY,
    INTRADAY_SERIES,
    PRICES,
)
from tapemill.functions.numeric import finite_or_null, is_finite
from tapemill.functions.parsing import parse_date, parse_number, parse_wall_clock
from tapemill.operators.bars import IMPORTED_ARRIVAL_ID, is_complete
from tapemill.operators.keyed import get_latest_by_key

RAW_SUFFIX = "_raw.csv"
CLEANED_SUFFIX = "_cleaned.csv"
FINAL_SUFFIX = "_final.csv"

# CSV header name for each column, matched case-insensitively.
HEADER_NAMES = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "adj_close": "Adj Close",
}


class SplitFiles(NamedTuple):
    """Files read as input splits. Both DataFrames are keyed by ``file`` and ``split``.

    ``lines`` holds each ``line`` with a ``row`` number that increases within its split. ``splits`` holds the
    ``file_name``, the file's ``header``, the offset from row number to line number (``row_to_line_no``), and the
    file's last row if it has no trailing newline (``open_row``).
    """

    splits: DataFrame
    lines: DataFrame


def key_files_by_name(files: DataFrame, suffix: str = RAW_SUFFIX) -> DataFrame:
    """Select files ending in ``suffix`` and add the rest of the name as a ``ticker`` lookup key."""
    ticker = F.left("file_name", F.length("file_name") - len(suffix))
    return files.filter(F.endswith("file_name", F.lit(suffix))).withColumn(
        "ticker", ticker
    )


def ticker_files(files: DataFrame, suffix: str = RAW_SUFFIX) -> DataFrame:
    """Select files named ``<ticker><suffix>``, excluding backups and unrelated files."""
    return key_files_by_name(files, suffix).filter("ticker != ''")


def select_intraday_files(files: DataFrame, suffix: str = RAW_SUFFIX) -> DataFrame:
    """Select intraday files named ``<ticker>_<interval><suffix>`` and add their ticker and interval."""
    with_interval = ticker_files(files, suffix).withColumn(
        "bar_interval", F.substring_index("ticker", "_", -1)
    )
    ticker = F.expr("left(ticker, length(ticker) - length(bar_interval) - 1)")
    return with_interval.withColumn("ticker", ticker).filter(
        r"ticker != '' AND bar_interval RLIKE r'\A[0-9]+[a-z]+\z'"
    )


def select_weekly_files(files: DataFrame, suffix: str) -> DataFrame:
    """Select files produced by :func:`render_weekly_files` and add their ticker and interval."""
    return select_intraday_files(
        files.withColumn("file_name", F.regexp_replace("file_name", r"\A[^_]*_", "")),
        suffix,
    )


def parse_lines(files: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parse each non-empty data line from :func:`ticker_files` or :func:`select_intraday_files` into a typed row.

    Unparseable cells become null. The first cell is the date or time, regardless of its header. For duplicate
    headers, such as ``Close`` and ``Close.1``, the leftmost finite number is used. ``has_adj_close`` distinguishes
    a missing column from an empty cell. ``extra_columns`` are additional numeric columns, matched by name.
    """
    series_keys = _get_key_columns(files)[:-1]
    positions = _header_positions(extra_columns)
    lines = (
        files.select(*series_keys, F.split("csv_text", r"\r?\n").alias("lines"))
        .withColumn("header", F.split(F.get("lines", 0), ","))
        .withColumns(positions)
        .select(*series_keys, *positions, F.posexplode("lines").alias("index", "line"))
    )
    return _parse_typed_rows(
        lines.withColumn("line_no", F.col("index") + 1), extra_columns
    )


def parse_splits(files: SplitFiles, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parse split files into the same rows as :func:`parse_lines`. ``splits`` must include ticker and interval.

    Headers are resolved once per split and joined to the lines by split, so no task has to hold a whole file.
    """
    headers = files.splits.withColumn("header", F.split("header", ",")).withColumns(
        _header_positions(extra_columns)
    )
    ends_in_crlf = F.endswith("line", F.lit("\r")) & ~F.col("row").eqNullSafe(
        F.col("open_row")
    )
    lines = files.lines.join(headers, ["file", "split"]).withColumns(
        {
            "line_no": F.expr("int(row + row_to_line_no)"),
            "line": F.when(
                ends_in_crlf, F.expr("left(line, length(line) - 1)")
            ).otherwise(F.col("line")),
        }
    )
    return _parse_typed_rows(lines, extra_columns)


def _header_positions(extra_columns: Sequence[str]) -> dict[str, Column]:
    header_names = HEADER_NAMES | {name: name for name in extra_columns}
    return {
        f"{name}_at": _find_column_positions(header_name)
        for name, header_name in header_names.items()
    }


def _parse_typed_rows(
    numbered_lines: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    *series_keys, time_column = _get_key_columns(numbered_lines)
    parse_time = parse_date if time_column == "trade_date" else parse_wall_clock
    value_columns = [*HEADER_NAMES, *extra_columns]
    lines = numbered_lines.filter("line_no > 1 AND line != ''").withColumn(
        "cells", F.split("line", ",")
    )
    # The first matching cell is parsed with codegen. Duplicate columns are searched only as a fallback.
    first_cells = {
        name: parse_number(F.expr(f"get(cells, get({name}_at, 0))"))
        for name in value_columns
    }
    return lines.withColumns(first_cells).select(
        *series_keys,
        "line_no",
        parse_time(F.trim(F.substring_index("line", ",", 1))).alias(time_column),
        *(
            F.coalesce(finite_or_null(name), _first_finite_number(f"{name}_at")).alias(
                name
            )
            for name in value_columns
        ),
        F.expr("size(adj_close_at) > 0 AS has_adj_close"),
    )


def _get_key_columns(df: DataFrame) -> Sequence[str]:
    return INTRADAY_KEY if "bar_interval" in df.columns else DAILY_KEY


def _find_column_positions(header_name: str) -> Column:
    """Return a column's positions in the header, ignoring case, padding and anything after a dot."""
    predicate = rf"at > 0 AND header[at] RLIKE r'(?i)\A *{header_name}(\.| *\z)'"
    return F.expr(f"filter(sequence(0, size(header) - 1), at -> {predicate})")


def _first_finite_number(positions_column: str) -> Column:
    numbers = F.transform(
        positions_column, lambda position: parse_number(F.get("cells", position))
    )
    return F.get(F.filter(numbers, is_finite), 0)


def deduplicate_daily_lines(lines: DataFrame) -> DataFrame:
    """Keep the last line for each ticker and date, dropping lines with an unparseable date."""
    return get_latest_by_key(
        lines.filter(F.isnotnull("trade_date")), DAILY_KEY, "line_no"
    )


def deduplicate_intraday_lines(lines: DataFrame) -> DataFrame:
    """Keep the last line for each series and timestamp, dropping lines with an unparseable timestamp."""
    timestamped_lines = lines.filter(F.isnotnull("bar_ts")).select(
        *INTRADAY_KEY, *BAR_VALUES, "line_no"
    )
    return get_latest_by_key(timestamped_lines, INTRADAY_KEY, "line_no").drop("line_no")


def to_intraday_arrivals(lines: DataFrame) -> DataFrame:
    """Deduplicate intraday lines and convert them to typed raw-layer arrivals.

    Any fetched version takes precedence over these. ``filed_volume`` holds the unrounded volume.
    """
    volume_exprs = ("try_cast(volume AS bigint) AS volume", "volume AS filed_volume")
    return deduplicate_intraday_lines(lines).selectExpr(
        *INTRADAY_KEY, f"{IMPORTED_ARRIVAL_ID}L AS arrival_id", *PRICES, *volume_exprs
    )


def is_complete_line() -> Column:
    """Return a predicate for lines with all prices, a volume and, if the file has the column, an adjusted close."""
    return is_complete() & F.expr("adj_close IS NOT NULL OR NOT has_adj_close")


def audit_lines(files: DataFrame) -> DataFrame:
    """Count, per file, the lines that cleaning keeps and the lines it drops for each reason."""
    daily_stats = (
        parse_lines(files)
        .groupBy(*DAILY_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.max_by(is_complete_line(), "line_no").alias("complete"),
        )
    )
    # Add a zero-count row per file so that empty files still appear in the report.
    placeholders = files.selectExpr("ticker", "0L AS lines")
    return (
        daily_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            F.expr("sum(lines) AS data_lines"),
            F.expr("sum(IF(trade_date IS NULL, lines, 0)) AS bad_date_lines"),
            F.expr("sum(IF(trade_date IS NULL, 0, lines - 1)) AS superseded_lines"),
            F.expr("count(IF(complete, NULL, trade_date)) AS incomplete_lines"),
            F.expr("count(IF(complete, trade_date, NULL)) AS kept_lines"),
            F.expr("min(IF(complete, trade_date, NULL)) AS first_date"),
            F.expr("max(IF(complete, trade_date, NULL)) AS last_date"),
        )
    )


def fetch_ranges(
    tickers: DataFrame, stored: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the incremental date range to fetch for each ticker.

    The range runs from the day after the last stored date, or ``start`` if there is none, to ``end`` (exclusive).
    Gaps before the last stored date are never backfilled.
    """
    last_stored = stored.groupBy("ticker").agg(
        F.max("trade_date").alias("last_stored_date")
    )
    return (
        tickers.select("ticker")
        .join(last_stored, "ticker", "left")
        .withColumn(
            "fetch_start", F.coalesce(F.date_add("last_stored_date", 1), F.lit(start))
        )
        .withColumn("fetch_end", F.lit(end))
        .withColumn("needs_fetch", F.expr("fetch_start < fetch_end"))
    )


def file_contents(lines: DataFrame) -> DataFrame:
    """Return total, complete and adjusted line counts and the last close for each ticker with parsed lines."""
    has_date = F.isnotnull("trade_date")
    return lines.groupBy("ticker").agg(
        F.count("*").alias("data_lines"),
        F.count_if(has_date & is_complete()).alias("complete_lines"),
        F.count("adj_close").alias("adjusted_lines"),
        F.max("trade_date").alias("trade_date"),
        F.max_by(
            "close_price", F.when(has_date, F.struct("trade_date", "line_no"))
        ).alias("last_close"),
    )


def render_files(bars: DataFrame, suffix: str = RAW_SUFFIX) -> DataFrame:
    """Render any daily layer as one ``(file_name, csv_text)`` row per ticker, with lines sorted by date.

    The adjusted close column is omitted for tickers that have none, as empty cells would make their lines incomplete.
    """
    value_columns = [
        name for name in bars.columns if name not in (*DAILY_KEY, "adj_close")
    ]
    adj_close = (
        F.col("adj_close") if "adj_close" in bars.columns else F.lit(None)
    ).cast("string")
    lines = _lines(
        "trade_date",
        value_columns,
        F.lit(True),
        F.coalesce(adj_close, F.lit("")).alias("adj_close"),
    )
    files = bars.groupBy(F.concat("ticker", F.lit(suffix)).alias("file_name")).agg(
        lines.alias("lines"), F.bool_or(adj_close.isNotNull()).alias("is_adjusted")
    )
    adjusted_lines = F.transform(
        "lines", lambda line: F.concat_ws(",", line["text"], line["adj_close"])
    )
    adjusted_text = F.when(
        F.col("is_adjusted"),
        _build_csv_text("Date", [*value_columns, "adj_close"], adjusted_lines),
    )
    text = adjusted_text.otherwise(
        _build_csv_text("Date", value_columns, F.col("lines.text"))
    )
    return files.select("file_name", text.alias("csv_text"))


def bar_week() -> Column:
    """Return the Monday of a bar's week."""
    return F.trunc(F.to_date("bar_ts"), "week")


def week_file_name(suffix: str) -> Column:
    """Build the file name for a row's ``week`` and series."""
    return F.concat(
        F.concat_ws("_", F.col("week").cast("string"), *INTRADAY_SERIES), F.lit(suffix)
    )


def render_weekly_files(bars: DataFrame, suffix: str, predicate: Column) -> DataFrame:
    """Render bars matching ``predicate`` as one ``<monday>_<ticker>_<interval><suffix>`` file per series and ``week``.

    A week with no matching bars still gets a header-only file, so that it overwrites any earlier file for that week.
    """
    value_columns = [column for column in bars.columns if column not in INTRADAY_KEY]
    text = _build_csv_text(
        "Datetime", value_columns, _lines("bar_ts", value_columns, predicate)["text"]
    )
    weekly_files = bars.groupBy(*INTRADAY_SERIES, bar_week().alias("week")).agg(
        text.alias("csv_text")
    )
    return weekly_files.withColumn("file_name", week_file_name(suffix))


def _lines(
    time_column: str,
    value_columns: Sequence[str],
    predicate: Column,
    *extra_fields: Column,
) -> Column:
    """Aggregate a group's matching rows into a time-ordered array of structs with full-precision CSV ``text``."""
    line = F.to_csv(
        F.struct(time_column, *value_columns),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"},
    )
    return F.sort_array(
        F.collect_list(
            F.when(predicate, F.struct(time_column, line.alias("text"), *extra_fields))
        )
    )


def _build_csv_text(
    time_header: str, value_columns: Sequence[str], lines: Column
) -> Column:
    header = ",".join(
        [time_header, *(HEADER_NAMES.get(name, name) for name in value_columns)]
    )
    return F.concat_ws("\n", F.lit(header), lines, F.lit(""))
