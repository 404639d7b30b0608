"""Reduce vendor arrivals, including duplicates, corrections and missing values, to one clean bar per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.columns import (
    BAR_VALUES,
    DAILY_KEY,
    INTRADAY_KEY,
    INTRADAY_SERIES,
    PRICES,
)
from tapemill.functions.numeric import finite_or_null
from tapemill.functions.parsing import parse_wall_clock
from tapemill.operators.groups import spread
from tapemill.operators.keyed import get_latest_by_key

# Sentinel arrival id for bars imported from a file. It is lower than the id of any fetched bar.
IMPORTED_ARRIVAL_ID = -(2**62)

_METADATA_COLUMNS = (
    "arrival_id",
    "origin",
    "filed_volume",
    "first_polled_at",
    "last_polled_at",
)

# Memory footprint of a bar with its indicators, relative to a narrow row.
_BAR_ROW_WEIGHT = 2


def repartition_by_ticker(
    bars: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition daily bars by ticker into bounded partitions, so per-ticker windows need no further shuffle.

    Partitions are sized by counting ``bars``. Pass their upstream ``source`` if it is cheaper to count.
    """
    return spread(
        bars, ["ticker"], _BAR_ROW_WEIGHT * (bars if source is None else source).count()
    )


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null, the library's only representation of a missing value."""
    return bars.withColumns({name: finite_or_null(name) for name in PRICES})


def deduplicate_daily_bars(arrivals: DataFrame) -> DataFrame:
    """Keep the latest arrival per ticker and day, even if it is less complete than an earlier one."""
    versions = arrivals.select(*DAILY_KEY, "arrival_id", *BAR_VALUES)
    return nullify_non_finite_prices(
        get_latest_by_key(versions, DAILY_KEY, "arrival_id")
    )


def parse_intraday_times(arrivals: DataFrame) -> DataFrame:
    """Key intraday arrivals by exchange wall-clock time, dropping rows whose time cannot be parsed."""
    parsed = arrivals.select(
        *INTRADAY_SERIES,
        parse_wall_clock("bar_time").alias("bar_ts"),
        "arrival_id",
        *BAR_VALUES,
    )
    return nullify_non_finite_prices(parsed.filter(F.isnotnull("bar_ts")))


def deduplicate_intraday_bars(parsed_arrivals: DataFrame) -> DataFrame:
    """Keep the latest arrival of each intraday bar, regardless of the bar's age."""
    return get_latest_by_key(parsed_arrivals, INTRADAY_KEY, "arrival_id")


def upsert_intraday_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert bars into the raw layer. The latest arrival replaces all values; a new import replaces an older one.

    Each bar keeps its first and last poll times across all versions.
    """
    existing = stored.withColumn(
        "arrival_id",
        F.col("arrival_id") - (F.col("arrival_id") == IMPORTED_ARRIVAL_ID).cast("long"),
    )
    latest_values = (
        F.max_by(name, "arrival_id").alias(name)
        for name in ("arrival_id", *BAR_VALUES, "filed_volume")
    )
    poll_times = (
        F.min("first_polled_at").alias("first_polled_at"),
        F.max("last_polled_at").alias("last_polled_at"),
    )
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*INTRADAY_KEY)
        .agg(*latest_values, *poll_times)
    )


def is_complete() -> Column:
    """Return a predicate for bars that have all four prices and a volume."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in BAR_VALUES))


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Drop incomplete bars and raw-layer metadata columns. Implausible values are not filtered out."""
    return bars.filter(is_complete()).drop(*_METADATA_COLUMNS)


def clean_daily_bars(arrivals: DataFrame) -> DataFrame:
    """Return one complete bar per ticker and day. A bar is dropped if its latest version is incomplete."""
    return filter_complete_bars(deduplicate_daily_bars(arrivals))
