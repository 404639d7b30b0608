"""Queries that compute indicators and build, refresh and export the feature datasets."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY, FEATURES, INTRADAY_KEY
from tapemill.operators import csv_files, health
from tapemill.operators.bars import (
    repartition_by_ticker,
    filter_complete_bars,
    parse_intraday_times,
)
from tapemill.operators.indicators import compute_daily_indicators, smooth_recent_closes
from tapemill.operators.lookups import filter_by_tickers
from tapemill.plans import daily, exports, features, intraday, intraday_files, nightly
from tapemill.queries.common import (
    NOW,
    TODAY,
    THROUGH_YESTERDAY_SETTINGS,
    clean_bars,
    build_daily_sources,
    restore_archive,
    read_serving_table,
    read_snapshot,
)
from tapemill.schemas import DAILY_BARS
from tapemill.settings import HISTORY_START, IndicatorConfig, Settings
from tapemill.sources.inputs import create_empty_df, read_input
from tapemill.sources.lake import Lake
from tapemill.sources.vendor import BulkFeedVendor
from tapemill.workspace import materialize, new_scratch_path


def _compute_close_indicators(
    spark: SparkSession, data_dir: str, indicators: IndicatorConfig
) -> DataFrame:
    closes = clean_bars(spark, data_dir).select(*DAILY_KEY, "close_price")
    return compute_daily_indicators(closes, indicators)


def returns_volatility(
    spark: SparkSession, data_dir: str, *, period: int = 20
) -> DataFrame:
    """Compute the daily return and rolling volatility for each clean bar, including warm-up rows."""
    return _compute_close_indicators(
        spark, data_dir, IndicatorConfig(volatility=period)
    )


def simple_moving_averages(
    spark: SparkSession, data_dir: str, *, periods: tuple[int, ...] = (20, 50)
) -> DataFrame:
    """Compute simple moving averages for each clean bar, with one ``sma_<period>`` column per period."""
    return _compute_close_indicators(
        spark, data_dir, IndicatorConfig(sma=periods)
    ).drop("daily_return")


def ema_macd(
    spark: SparkSession, data_dir: str, *, periods: tuple[int, int] = (12, 26)
) -> DataFrame:
    """Compute the fast and slow EMAs and their difference (MACD) for each clean bar."""
    return _compute_close_indicators(
        spark, data_dir, IndicatorConfig(ema=periods, macd=periods)
    ).drop("daily_return")


def relative_strength_index(
    spark: SparkSession, data_dir: str, *, period: int = 14
) -> DataFrame:
    """Compute the relative strength index (RSI) for each clean bar."""
    return _compute_close_indicators(spark, data_dir, IndicatorConfig(rsi=period)).drop(
        "daily_return"
    )


def smooth_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMA and EMA chart series over each ticker's latest 60 closes in the serving table."""
    return smooth_recent_closes(read_serving_table(spark, data_dir))


def daily_features_build(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Run a full build from the vendor feed and return the feature dataset for all tickers."""
    lake = Lake.scratch(spark)
    rates = read_input(spark, data_dir, "fx_rates")
    features.build_features(
        lake, read_input(spark, data_dir, "daily_bars"), rates, settings
    )
    return lake.features.read()


def daily_features_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = THROUGH_YESTERDAY_SETTINGS,
) -> DataFrame:
    """Run the scheduled daily refresh and return the published feature dataset for the configured tickers."""
    return _refresh_features(
        Lake.scratch(spark), build_daily_sources(spark, data_dir), settings
    )


def daily_features_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature dataset after two refreshes a day apart, the second resuming from the first's stored data."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    sources = build_daily_sources(spark, data_dir)
    one_day = timedelta(days=1)
    daily.refresh(lake, sources, NOW - one_day, Settings(end_date=TODAY - one_day))
    return _refresh_features(lake, sources, THROUGH_YESTERDAY_SETTINGS)


def _refresh_features(
    lake: Lake, sources: daily.Sources, settings: Settings
) -> DataFrame:
    if daily.refresh(lake, sources, NOW, settings).success:
        return lake.features.read()
    return features.rupee_features(
        create_empty_df(lake.spark, DAILY_BARS), sources.rates, settings.indicators
    )


def daily_features_restate(
    spark: SparkSession,
    data_dir: str,
    *,
    new_from: datetime = datetime(2025, 12, 29, tzinfo=UTC),
) -> DataFrame:
    """Build features from bars fetched before ``new_from``, apply the rest incrementally, and return the restated rows."""
    lake = Lake.scratch(spark)
    rates = read_input(spark, data_dir, "fx_rates")
    vendor_bars = read_input(spark, data_dir, "daily_bars")
    is_new = F.col("fetched_at") >= F.lit(new_from)
    features.build_features(lake, vendor_bars.filter(~is_new), rates)
    affected_tickers = features.restate_features(
        lake, vendor_bars.filter(is_new), rates
    )
    restated = (
        lake.features.read()
        .join(affected_tickers, "ticker")
        .filter("trade_date >= restate_from")
    )
    return restated.select(*DAILY_KEY, "restate_from", "close_price", *FEATURES)


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily run in one row: processed tickers, failed tickers and feature rows. No layer is published."""
    tickers = read_input(spark, data_dir, "ticker_config")
    files = filter_by_tickers(
        csv_files.ticker_files(read_input(spark, data_dir, "raw_files")), tickers
    )
    stored_bars = materialize(daily.filed_bars(files).drop("adj_close"), "filed-bars")
    vendor = BulkFeedVendor(daily=read_input(spark, data_dir, "daily_bars"))
    raw_bars = stored_bars.unionByName(
        daily.download_missing_bars(tickers, vendor, stored_bars, HISTORY_START, TODAY)
    )
    feature_rows = features.rupee_features(
        repartition_by_ticker(filter_complete_bars(raw_bars), raw_bars),
        read_input(spark, data_dir, "fx_rates"),
    )
    return health.summarize_run(
        health.compute_ticker_outcomes(tickers, raw_bars, feature_rows)
    )


def intraday_files_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the intraday CSV files, rewrite their cleaned and final layers, and return the bars and indicators."""
    raw_dir = restore_archive(spark, data_dir, "intraday_files")
    output_dir = new_scratch_path(spark, "intraday-layers")
    layers = intraday_files.CsvLayers(
        raw_dir, f"{output_dir}/cleaned", f"{output_dir}/final"
    )
    tickers = read_input(spark, data_dir, "ticker_config")
    feed = read_input(spark, data_dir, "intraday_bars")
    fetched_keys = intraday_files.refresh_files(
        Lake.scratch(spark), layers, tickers, BulkFeedVendor(intraday=feed)
    )
    return (
        intraday_files.stored_bars(raw_dir, tickers)
        .join(
            fetched_keys.withColumn("origin", F.lit("fetched")),
            list(INTRADAY_KEY),
            "left",
        )
        .fillna({"origin": "stored"})
        .join(
            intraday_files.read_stored_indicators(spark, layers),
            list(INTRADAY_KEY),
            "left",
        )
    )


def intraday_features_build(
    spark: SparkSession, data_dir: str, *, interval: str | None = None
) -> DataFrame:
    """Build the intraday feature layer for all tickers at ``interval``, or at every interval if it is None."""
    lake = Lake.scratch(spark)
    intraday.run_intraday(
        lake,
        parse_intraday_times(read_input(spark, data_dir, "intraday_bars")),
        interval,
    )
    return lake.intraday_features.read()


def ml_dataset_export(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 12, 1),
) -> DataFrame:
    """Export the ML dataset for the enabled tickers, from ``start`` (inclusive) to ``end`` (exclusive)."""
    return exports.export_for_modellers(
        read_input(spark, data_dir, "daily_bars"),
        read_input(spark, data_dir, "fx_rates"),
        read_input(spark, data_dir, "ticker_config").filter("enabled"),
        start,
        end,
        new_scratch_path(spark, "modeller-export"),
    )


def feature_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current feature dataset partitioned by year, and return the manifest per year and ticker."""
    return exports.export_by_year(
        read_snapshot(spark, data_dir, "current"),
        new_scratch_path(spark, "feature-export"),
    )


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh, drift check, sync and monitoring stages, and return their output row counts."""
    report = nightly.run_nightly(
        Lake.scratch(spark, adopt_from=data_dir),
        build_daily_sources(spark, data_dir),
        read_snapshot(spark, data_dir, "baseline"),
        NOW,
        nightly.Stages(check_drift=True, sync=True),
        THROUGH_YESTERDAY_SETTINGS,
    )
    report.raise_if_crashed()
    return report.totals()
