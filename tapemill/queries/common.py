"""The as-of timestamp and shared inputs for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.operators import drift
from tapemill.operators.bars import repartition_by_ticker, clean_daily_bars
from tapemill.plans.daily import Sources
from tapemill.settings import DriftPolicy, RetrainPolicy, Settings
from tapemill.sources.inputs import read_input
from tapemill.sources.text_folder import read_text_folder, write_text_folder
from tapemill.sources.vendor import BulkFeedVendor
from tapemill.workspace import new_scratch_path

NOW = datetime(2026, 1, 1, tzinfo=UTC)
TODAY = NOW.date()

# Today's trading session has not closed, so its bars are not fetched.
THROUGH_YESTERDAY_SETTINGS = Settings(end_date=TODAY)

AUTO_RETRAIN_SETTINGS = Settings(notify=True, retraining=RetrainPolicy(automatic=True))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor's complete daily bars in each ticker's native currency."""
    raw_bars = read_input(spark, data_dir, "daily_bars")
    return repartition_by_ticker(clean_daily_bars(raw_bars), raw_bars)


def read_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the serving table."""
    return read_input(spark, data_dir, "stock_features")


def read_snapshot(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the 'current' or 'baseline' snapshot of the feature dataset."""
    return read_input(spark, data_dir, "feature_snapshots").filter(
        F.col("snapshot_name") == name
    )


def load_drift_windows(
    spark: SparkSession, data_dir: str, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Load the baseline and the recent window of the current dataset for drift comparison."""
    return drift.build_monitor_samples(
        read_snapshot(spark, data_dir, "baseline"),
        read_snapshot(spark, data_dir, "current"),
        policy,
    )


def get_drifted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per ticker with at least one drifted feature."""
    return drift.summarize_drift_by_ticker(
        drift.drifted_features(
            drift.compute_feature_drift(load_drift_windows(spark, data_dir))
        )
    )


def restore_archive(
    spark: SparkSession, data_dir: str, archive: str = "raw_files"
) -> str:
    """Restore archived files, unchanged, to a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, archive)
    write_text_folder(read_input(spark, data_dir, archive), output_dir)
    return output_dir


def read_restored_files(
    spark: SparkSession, data_dir: str, archive: str = "raw_files"
) -> DataFrame:
    """Restore an archive and read back its files."""
    return read_text_folder(spark, restore_archive(spark, data_dir, archive))


def build_daily_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Build the daily job's sources: ticker config, raw file directory, vendor feed and exchange rates."""
    return Sources(
        tickers=read_input(spark, data_dir, "ticker_config"),
        folder=restore_archive(spark, data_dir),
        vendor=BulkFeedVendor(daily=read_input(spark, data_dir, "daily_bars")),
        rates=read_input(spark, data_dir, "fx_rates"),
    )
