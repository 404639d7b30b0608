"""Change detection: find the first stale date in the cleaned and feature layers without reading stored bars.

``lake.daily_inputs`` describes the last completed daily run: one checksum of its rates per period, and one of
its tickers and settings. Before modifying a daily layer, every job marks the earliest affected period as dirty
by appending a row with a null checksum. These rows remain until a run completes, so an interruption cannot
leave a change undetected.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.operators.currency import find_tickers_without_rate
from tapemill.operators.keyed import find_changed_keys
from tapemill.operators.lookups import filter_by_tickers
from tapemill.settings import Settings
from tapemill.sources.lake import Lake

# Sentinel start date and period label for a full refresh. The label sorts before every other period.
ALL_HISTORY = date.min
_ALL_PERIODS = ""


def compute_input_checksums(
    lake: Lake, tickers: DataFrame, rates: DataFrame, settings: Settings
) -> DataFrame:
    """Compute checksums of all run inputs other than the bars. Store them only after the run completes."""
    period = lake.clean_bars.period
    config_repr = F.lit(repr((settings.indicators, settings.quality, period.name)))
    ticker_hashes = tickers.select(
        F.lit(_ALL_PERIODS).alias("period"),
        F.xxhash64(config_repr, "ticker").alias("checksum"),
    )
    rate_hashes = rates.select(
        period.label_of(F.col("rate_date")), F.xxhash64("rate_date", "rate")
    )
    return (
        ticker_hashes.union(rate_hashes)
        .groupBy("period")
        .agg(F.bit_xor("checksum").alias("checksum"))
    )


def record_pending_change(lake: Lake, bars: DataFrame | None = None) -> None:
    """Mark the earliest period of the new raw ``bars`` as dirty, or all periods if omitted. Call before writing."""
    if bars is None:
        _record_dirty_periods(lake, {_ALL_PERIODS})
    elif lake.daily_inputs.exists():
        _record_dirty_periods(lake, lake.clean_bars.period.among(bars))


def begin_refresh(
    lake: Lake,
    checksums: DataFrame,
    fetched: DataFrame,
    bars: DataFrame,
    rates: DataFrame,
) -> date | None:
    """Mark the earliest stale period as dirty and return its start date, or None if the layers are up to date.

    ``bars`` holds all complete bars of the run, including the ``fetched`` bars that are not stored yet.
    """
    if not lake.daily_inputs.exists():
        return ALL_HISTORY
    stored = lake.daily_inputs.read()
    stale_periods = (
        find_changed_keys(stored.filter("checksum IS NOT NULL"), checksums, "period")
        .union(stored.filter("checksum IS NULL").select("period"))
        .union(fetched.select(lake.clean_bars.period.label))
    )
    is_built = all(
        layer.periods()
        for layer in (lake.clean_bars, lake.features, lake.feature_marks)
    )
    first_period = (
        stale_periods.agg(F.min("period")).first()[0] if is_built else _ALL_PERIODS
    )
    if first_period is None:
        return None
    since = (
        date.fromisoformat(f"{first_period}-01-01"[:10])
        if first_period[:4].isdigit()
        else ALL_HISTORY
    )
    if since == ALL_HISTORY or _reprices_earlier_bars(lake, bars, rates, since):
        first_period, since = _ALL_PERIODS, ALL_HISTORY
    _record_dirty_periods(lake, {first_period})
    return since


def filter_from_date(df: DataFrame, since: date) -> DataFrame:
    """Return rows on or after ``since``. Predicate pushdown skips earlier Parquet row groups."""
    return (
        df if since == ALL_HISTORY else df.filter(F.col("trade_date") >= F.lit(since))
    )


def _reprices_earlier_bars(
    lake: Lake, bars: DataFrame, rates: DataFrame, since: date
) -> bool:
    """Return whether any ticker's bars before ``since`` use a rate backfilled from a later bar.

    The feature checkpoints provide the date of each ticker's last bar before ``since``.
    """
    prior_checkpoints = lake.feature_marks.read().filter(
        F.col("trade_date") < F.lit(since)
    )
    return not filter_by_tickers(
        find_tickers_without_rate(prior_checkpoints, rates),
        filter_from_date(bars, since),
    ).isEmpty()


def _record_dirty_periods(lake: Lake, periods: set[str]) -> None:
    if periods and lake.daily_inputs.exists():
        lake.daily_inputs.append(
            lake.spark.range(0, 1, 1, 1).select(F.lit(min(periods)).alias("period"))
        )
