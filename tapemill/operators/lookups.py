"""Row lookups on the serving table, which has one row per ticker and day.

Every lookup covers all tickers. To query a subset, pass ``filter_by_tickers(served, [...])``:
the filter is pushed down to the Parquet scan.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.columns import BAR_VALUES, DAILY_KEY
from tapemill.functions.numeric import finite_or_null
from tapemill.operators.groups import apply_over_groups, segment_rows
from tapemill.operators.keyed import get_latest_by_key, top_n_overall, top_n_per_group
from tapemill.workspace import materialize

QUOTE_COLUMNS = (*DAILY_KEY, "close_price", "daily_return", "rsi_14")

# Conventional relative strength index (RSI) zones. Both bounds are inclusive.
RSI_ZONES = {"oversold": (0, 30), "overbought": (70, 100)}


def filter_by_tickers(
    df: DataFrame, tickers: Sequence[str] | DataFrame | None
) -> DataFrame:
    """Filter to the tickers in a list or DataFrame. ``None`` or an empty list keeps all rows."""
    if isinstance(tickers, DataFrame):
        return df.join(tickers.select("ticker"), "ticker", "left_semi")
    return df.filter(F.col("ticker").isin(list(tickers))) if tickers else df


def add_row_number_by_date(df: DataFrame, newest_first: bool = False) -> DataFrame:
    """Add ``row_no``, a 1-based row number per ticker, ordered by trade date."""
    order_by = F.desc("trade_date") if newest_first else F.asc("trade_date")
    return df.withColumn(
        "row_no", F.row_number().over(Window.partitionBy("ticker").orderBy(order_by))
    )


def get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return each ticker's latest ``limit`` rows, with no date cutoff, ranked in ``age`` (1 is the latest)."""
    return top_n_per_group(df, ["ticker"], [F.desc("trade_date")], limit, "age")


def get_training_data(
    served: DataFrame,
    start: date,
    end: date | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows from ``start`` to ``end`` inclusive. ``end`` defaults to today."""
    end_date = F.lit(end) if end else F.current_date()
    return filter_by_tickers(served, tickers).filter(
        F.col("trade_date").between(F.lit(start), end_date)
    )


def filter_trailing_days(served: DataFrame, today: date, days: int = 90) -> DataFrame:
    """Return the rows dated at most ``days`` calendar days before ``today``."""
    return served.filter(F.col("trade_date") >= F.lit(today - timedelta(days=days)))


def filter_changed_since(served: DataFrame, last_sync: datetime) -> DataFrame:
    """Return the rows inserted or updated strictly after a consumer's last sync."""
    return served.filter(F.col("updated_at") > F.lit(last_sync))


def get_ticker_series(
    served: DataFrame, start: date | None = None, limit: int | None = None
) -> DataFrame:
    """Return each ticker's rows from ``start``, numbered oldest first. ``limit`` keeps the oldest; 0 is unlimited."""
    df = served.filter(F.col("trade_date") >= F.lit(start)) if start else served
    return (
        top_n_per_group(df, ["ticker"], ["trade_date"], limit)
        if limit
        else add_row_number_by_date(df)
    )


def get_recent_bars(served: DataFrame, limit: int = 30) -> DataFrame:
    """Return each ticker's latest ``limit`` bars with RSI and daily return, numbered oldest first."""
    bars = served.select(*DAILY_KEY, *BAR_VALUES, "rsi_14", "daily_return")
    return add_row_number_by_date(get_latest_rows(bars, limit).drop("age"))


def latest_per_ticker(served: DataFrame) -> DataFrame:
    """Return each ticker's latest quote and its update timestamp. Nulls are not filled from older rows."""
    return get_latest_by_key(
        served.select(*QUOTE_COLUMNS, "updated_at"), ["ticker"], "trade_date"
    )


def get_latest_snapshot(
    served: DataFrame, features_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the latest quotes of the first ``limit`` tickers, using ``features_df`` if ``served`` is empty."""
    if served.isEmpty():
        newest_first = [
            F.desc(name)
            for name in ("trade_date", "row_id")
            if name in features_df.columns
        ]
        latest_df = top_n_per_group(features_df, ["ticker"], newest_first, 1)
        origin = "dataset"
        order_by = [F.desc("trade_date"), "ticker"]
    else:
        latest_df = latest_per_ticker(served)
        origin, order_by = "serving", ["ticker"]
    values = [
        finite_or_null(name).cast("double").alias(name)
        for name in QUOTE_COLUMNS
        if name not in DAILY_KEY
    ]
    return top_n_overall(
        latest_df.select(*DAILY_KEY, *values, F.lit(origin).alias("origin")),
        order_by,
        limit,
    )


def get_top_performers(
    served: DataFrame, day: date | None = None, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` quotes by daily return on ``day``, which defaults to the table's latest date."""
    target_date = F.lit(day) if day else served.agg(F.max("trade_date")).scalar()
    quotes_df = served.filter(
        F.isnotnull("daily_return") & (F.col("trade_date") == target_date)
    ).select(*QUOTE_COLUMNS)
    return top_n_overall(
        quotes_df, [F.desc("daily_return"), "ticker"], limit, "rank_no"
    )


def get_top_performers_by_day(served: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` quotes by daily return for each trade date."""
    quotes_df = served.filter(F.isnotnull("daily_return")).select(*QUOTE_COLUMNS)
    return top_n_per_group(
        quotes_df, ["trade_date"], [F.desc("daily_return"), "ticker"], limit, "rank_no"
    )


def screen_by_rsi(
    served: DataFrame,
    zones: Mapping[str, tuple[float, float]] = RSI_ZONES,
    day: date | None = None,
) -> DataFrame:
    """Return the quotes in each RSI zone for ``day`` (default: all dates), numbered per zone by ascending RSI."""
    df = served.filter(F.col("trade_date") == F.lit(day)) if day else served
    conditions = {
        name: f"rsi_14 BETWEEN {float(low)} AND {float(high)}"
        for name, (low, high) in zones.items()
    }
    zone = F.coalesce(
        *(F.when(F.expr(condition), name) for name, condition in conditions.items())
    )
    matched_df = df.filter(" OR ".join(conditions.values())).select(
        *QUOTE_COLUMNS, zone.alias("rsi_zone")
    )
    numbered_df = apply_over_groups(
        matched_df,
        ["rsi_zone"],
        ["rsi_14", *DAILY_KEY],
        lambda groups: groups.numbered("row_no"),
    )
    return numbered_df.select(*matched_df.columns, "row_no")


def page(
    served: DataFrame,
    page_number: int = 0,
    page_size: int = 100,
    sort_column: str = "trade_date",
) -> DataFrame:
    """Return one page (0-based) of the table, sorted by ``sort_column`` descending.

    The daily key breaks ties, so pages never overlap. ``row_no`` is the global row number.
    """
    if page_number < 0 or page_size < 1:
        raise ValueError("Pages are counted from 0 and hold at least one row")
    first_row = page_number * page_size + 1
    last_row = (page_number + 1) * page_size
    if last_row <= segment_rows(served.sparkSession):
        numbered_df = top_n_overall(served, [F.desc(sort_column), *DAILY_KEY], last_row)
    else:
        numbered_df = _number_rows_near_page(served, sort_column, first_row, last_row)
    return numbered_df.filter(F.col("row_no").between(first_row, last_row)).selectExpr(
        *served.columns, "bigint(row_no) AS row_no"
    )


def _number_rows_near_page(
    served: DataFrame, sort_column: str, first_row: int, last_row: int
) -> DataFrame:
    """For deep pagination, number only rows whose sort value is on the page, offset by the count of preceding rows."""
    counts_df = served.groupBy(F.col(sort_column).alias("value")).agg(
        F.count("*").alias("ties"), F.lit(0).alias("all")
    )
    cumulative_df = apply_over_groups(
        materialize(counts_df, "sort-values"),
        ["all"],
        ["value"],
        lambda groups: groups.totals(F.sum, total="ties").running_sums(upto="ties"),
    )
    offsets_df = cumulative_df.selectExpr("value", "total - upto AS ahead").filter(
        f"ahead < {last_row} AND ahead + ties >= {first_row}"
    )
    # Safe to broadcast: the number of distinct sort values is at most the page size.
    offsets_df = F.broadcast(materialize(offsets_df, "page-values"))
    candidates_df = served.join(
        offsets_df, F.col(sort_column).eqNullSafe(F.col("value"))
    )
    numbered_df = apply_over_groups(
        candidates_df, ["ahead"], DAILY_KEY, lambda groups: groups.numbered("place")
    )
    return numbered_df.withColumn("row_no", F.expr("ahead + place"))
