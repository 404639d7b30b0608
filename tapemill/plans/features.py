"""Daily feature dataset: full builds, restatements after corrections and incremental updates from cleaned bars."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY
from tapemill.operators import quality
from tapemill.operators.bars import (
    repartition_by_ticker,
    filter_complete_bars,
    deduplicate_daily_bars,
)
from tapemill.operators.currency import convert_to_rupees, find_repriced_earlier_bars
from tapemill.operators.indicators import (
    compute_daily_features,
    resume_daily_indicators,
)
from tapemill.operators.keyed import find_changed_keys, get_latest_by_key, upsert
from tapemill.operators.lookups import filter_by_tickers
from tapemill.plans.daily_changes import (
    ALL_HISTORY,
    filter_from_date,
    record_pending_change,
)
from tapemill.plans.runs import run_concurrently
from tapemill.schemas import VENDOR_BARS
from tapemill.settings import DAILY_INDICATORS, IndicatorConfig, Settings
from tapemill.sources.dataset import Dataset
from tapemill.sources.lake import Lake
from tapemill.workspace import materialize

logger = logging.getLogger(__name__)


def rupee_features(
    bars: DataFrame, rates: DataFrame, indicators: IndicatorConfig = DAILY_INDICATORS
) -> DataFrame:
    """Convert clean bars to rupees and compute features on the converted prices."""
    return compute_daily_features(
        convert_to_rupees(bars, rates).drop("fx_rate"), indicators
    )


def publish_warnings(table: Dataset, warnings: DataFrame) -> int:
    """Write a run's warnings to ``table`` and log only the count, as there may be one or more per ticker."""
    count = table.replace(warnings)
    logger.log(
        logging.WARNING if count else logging.INFO,
        "%d warnings, listed in %s",
        count,
        table.path,
    )
    return count


def store_arrivals(lake: Lake, batch: DataFrame) -> None:
    """Merge a batch into the vendor bars, keeping the highest arrival ID per key regardless of ingestion order."""
    incoming = batch.select(*VENDOR_BARS)
    table = lake.vendor_bars
    table.update(
        lambda stored: deduplicate_daily_bars(stored.unionByName(incoming)),
        table.periods_of(incoming),
    )


def overwrite_bars(lake: Lake, batch: DataFrame) -> DataFrame:
    """Upsert a batch, always overwriting stored bars, and return its keys labelled 'inserted' or 'replaced'."""
    incoming = materialize(deduplicate_daily_bars(batch), "incoming-bars")
    table = lake.vendor_bars
    periods = table.periods_of(batch)
    existing_keys = table.read(periods).selectExpr(
        *DAILY_KEY, "'replaced' AS change_type"
    )
    changes = materialize(
        incoming.select(*DAILY_KEY).join(existing_keys, list(DAILY_KEY), "left"),
        "changed-bars",
    )
    table.update(lambda stored: upsert(stored, incoming, DAILY_KEY), periods)
    return changes.fillna({"change_type": "inserted"})


def build_features(
    lake: Lake, batch: DataFrame, rates: DataFrame, settings: Settings = Settings()
) -> None:
    """Store a batch, publish quality warnings on the unconverted bars, and rebuild the feature dataset."""
    store_arrivals(lake, batch)
    record_pending_change(lake)
    _invalidate_checkpoints(lake)
    stored = lake.vendor_bars.read()
    bars = repartition_by_ticker(filter_complete_bars(stored), stored)
    run_concurrently(
        lake.spark,
        lambda: lake.features.replace(rupee_features(bars, rates, settings.indicators)),
        lambda: publish_warnings(
            lake.quality_warnings,
            quality.build_cleaning_warnings(bars, settings.quality),
        ),
    )


def restate_features(
    lake: Lake, batch: DataFrame, rates: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Apply new, late-arriving and corrected bars so that the feature dataset matches a full rebuild.

    A correction affects every later smoothed value, so each affected ticker is recomputed from its full
    history; only periods from the earliest change onward are rewritten. Returns each affected ticker's
    ``restate_from``, its earliest trade date in the batch.
    """
    store_arrivals(lake, batch)
    record_pending_change(lake)
    _invalidate_checkpoints(lake)
    affected_tickers = batch.groupBy("ticker").agg(
        F.min("trade_date").alias("restate_from")
    )
    bars = filter_complete_bars(
        filter_by_tickers(lake.vendor_bars.read(), affected_tickers)
    )
    changes = find_repriced_earlier_bars(bars, affected_tickers, rates).union(
        affected_tickers
    )
    restated = rupee_features(repartition_by_ticker(bars), rates, settings.indicators)
    lake.features.replace_groups(affected_tickers.select("ticker"), restated, changes)
    return affected_tickers


def update_features(
    lake: Lake,
    bars: DataFrame,
    indicators: IndicatorConfig = DAILY_INDICATORS,
    since: date = ALL_HISTORY,
) -> None:
    """Incrementally update the feature dataset to match the given rupee bars, starting at the first change.

    ``lake.feature_marks`` holds one checkpoint per ticker and period: a checksum of the input bars and settings,
    and the smoothing state after the last bar. Tickers resume from these checkpoints, so one new day rewrites one
    period. Checkpoints are written last, so they never cover features that an interrupted run left incomplete.
    Change detection starts at ``since``, which must be the first day of a period.
    """
    checkpoints = lake.feature_marks
    period = lake.features.period
    checksum = F.bit_xor(F.xxhash64(F.lit(repr(indicators)), *bars.columns)).alias(
        "checksum"
    )

    def aggregate_by_period(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        last_date = F.max("trade_date").alias("trade_date")
        return (
            df.groupBy("ticker", period.label.alias("period"))
            .agg(last_date, checksum, *extra_aggs)
            .drop("period")
        )

    periods, initial_states = None, None
    if (checkpoint_periods := checkpoints.periods()) and (
        feature_periods := lake.features.periods()
    ):
        stored = filter_from_date(checkpoints.read(), since)
        current = aggregate_by_period(filter_from_date(bars, since))
        changed_periods = period.among(find_changed_keys(stored, current, "trade_date"))
        if not changed_periods:
            return
        if valid_periods := {
            label for label in checkpoint_periods if label < min(changed_periods)
        }:
            periods = (
                changed_periods | checkpoint_periods | feature_periods
            ) - valid_periods
            affected_bars = bars.filter(period.label >= min(changed_periods))
            initial_states = materialize(
                get_latest_by_key(
                    filter_by_tickers(checkpoints.read(valid_periods), affected_bars),
                    ["ticker"],
                    "trade_date",
                ),
                "marks",
            )
            required_dates = initial_states.select("mark.lead_from").union(
                affected_bars.select("trade_date")
            )
            lookback_start = required_dates.agg(F.min("lead_from")).first()[0]
            bars = filter_by_tickers(
                bars.filter(F.col("trade_date") >= F.lit(lookback_start)), affected_bars
            )

    indicator_df = materialize(
        resume_daily_indicators(
            repartition_by_ticker(bars), initial_states, indicators
        ),
        "indicators",
    )
    _invalidate_checkpoints(lake, periods)
    lake.features.overwrite(
        indicator_df.drop("mark").dropna(subset=indicators.columns), periods
    )
    checkpoints.overwrite(
        aggregate_by_period(indicator_df, F.max_by("mark", "trade_date").alias("mark")),
        periods,
    )


def _invalidate_checkpoints(lake: Lake, periods: Collection[str] | None = None) -> None:
    """Reset the checkpoint checksums of the periods about to be rewritten (all periods by default)."""
    if lake.feature_marks.exists():
        lake.feature_marks.update(
            lambda checkpoints: checkpoints.withColumn(
                "checksum", F.lit(0).cast("long")
            ),
            periods,
        )
