"""Intraday pipeline: merge overlapping fetches into dedicated raw, cleaned and feature layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.columns import INTRADAY_SERIES
from tapemill.operators.bars import (
    filter_complete_bars,
    is_complete,
    upsert_intraday_bars,
)
from tapemill.operators.indicators import resume_intraday_indicators
from tapemill.operators.keyed import get_latest_by_key
from tapemill.plans.features import publish_warnings
from tapemill.plans.runs import run_concurrently
from tapemill.settings import INTRADAY_INDICATORS, QualityPolicy
from tapemill.sources.lake import Lake
from tapemill.workspace import materialize

DEFAULT_INTERVAL = "5m"
DEFAULT_PERIOD_DAYS = 5


def merge_fetched_bars(lake: Lake, fetched: DataFrame) -> None:
    """Upsert intraday bars into the raw layer, keeping the latest version of each. Bars are never deleted."""
    table = lake.intraday_raw
    table.update(
        lambda stored: upsert_intraday_bars(stored, fetched), table.periods_of(fetched)
    )


def run_intraday(
    lake: Lake,
    fetched: DataFrame,
    interval: str | None = None,
    policy: QualityPolicy = QualityPolicy(),
) -> None:
    """Merge fetched bars, optionally filtered to one interval, and refresh every layer for the affected series."""
    if interval:
        fetched = fetched.filter(F.col("bar_interval") == interval)
    series = _merge_and_list_series(lake, fetched)
    raw_bars = lake.intraday_raw.read()
    key = list(INTRADAY_SERIES)
    run_concurrently(
        lake.spark,
        lambda: _store_features(lake, series, fetched),
        lambda: lake.intraday_clean.replace_groups(
            series,
            filter_complete_bars(raw_bars).join(series, key, "left_semi"),
            fetched,
        ),
        lambda: warn_of_short_series(lake, raw_bars, policy),
    )


def warn_of_short_series(lake: Lake, bars: DataFrame, policy: QualityPolicy) -> None:
    """Publish a warning for each series with too few complete bars."""
    counts = bars.groupBy(*INTRADAY_SERIES).agg(
        F.count_if(is_complete()).alias("clean_bars")
    )
    publish_warnings(
        lake.intraday_warnings,
        counts.filter(F.col("clean_bars") < policy.min_intraday_bars),
    )


def refresh_features(lake: Lake, fetched: DataFrame) -> None:
    """Update only the raw and feature layers. Intended for small, frequent fetches."""
    _store_features(lake, _merge_and_list_series(lake, fetched), fetched)


def _merge_and_list_series(lake: Lake, fetched: DataFrame) -> DataFrame:
    series, _ = run_concurrently(
        lake.spark,
        lambda: materialize(
            fetched.select(*INTRADAY_SERIES).distinct(), "touched-series"
        ),
        lambda: merge_fetched_bars(lake, fetched),
    )
    return series


def _store_features(lake: Lake, series: DataFrame, fetched: DataFrame) -> None:
    """Recompute the affected series from the week of the earliest fetched bar onward, matching a full rebuild.

    Each series resumes from its last checkpoint before that week. Weeks before its lookback window are not read.
    """
    raw_table = lake.intraday_raw
    checkpoints = lake.intraday_marks
    key = list(INTRADAY_SERIES)
    if not checkpoints.exists():
        weeks = None
        changes = None
        series = raw_table.read().select(key).distinct()
        initial_states = series.join(checkpoints.read(), key, "left")
    elif weeks := raw_table.periods_from(fetched):
        prior_checkpoints = checkpoints.read().filter(
            checkpoints.period.label < min(weeks)
        )
        changes = fetched
        initial_states = materialize(
            series.join(
                get_latest_by_key(prior_checkpoints, key, "bar_ts"), key, "left"
            ),
            "marks",
        )
        weeks |= raw_table.periods_from(
            initial_states.selectExpr("mark.lead_from AS bar_ts").dropna()
        )
    else:
        return

    indicator_df = materialize(
        resume_intraday_indicators(
            filter_complete_bars(raw_table.read(weeks)),
            initial_states.select(*key, "mark"),
        ),
        "indicators",
    )
    features = indicator_df.drop("mark").dropna(subset=INTRADAY_INDICATORS.columns)
    bar_states = indicator_df.select(
        *key, "bar_ts", "mark", checkpoints.period.label.alias("week")
    )
    weekly_checkpoints = get_latest_by_key(bar_states, [*key, "week"], "bar_ts").drop(
        "week"
    )
    lake.intraday_features.replace_groups(series, features, changes)
    # Write checkpoints last, because a checkpoint implies that the features before it are complete.
    checkpoints.replace_groups(series, weekly_checkpoints, changes)
