"""Data quality checks for vendor bars, the feature dataset and the serving table."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.operators import quality
from tapemill.operators.bars import deduplicate_daily_bars
from tapemill.operators.lookups import latest_per_ticker
from tapemill.queries.common import TODAY, clean_bars, read_serving_table, read_snapshot
from tapemill.sources.inputs import read_input


def _read_deduplicated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_daily_bars(read_input(spark, data_dir, "daily_bars")).drop(
        "arrival_id"
    )


def validate_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the seven OHLC price rules for each ticker."""
    return quality.count_price_violations(clean_bars(spark, data_dir))


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's date gaps and out-of-range prices and volumes, and flag insufficient history."""
    return quality.count_range_violations(_read_deduplicated_bars(spark, data_dir))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each ticker's history that are too long to be weekends or holidays."""
    return quality.find_date_gaps(clean_bars(spark, data_dir))


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price and volume outliers using each ticker's interquartile range (IQR)."""
    return quality.find_iqr_outliers(clean_bars(spark, data_dir))


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and volumes more than three standard deviations from their ticker's mean."""
    return quality.find_zscore_outliers(clean_bars(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quality score (0 to 100) and supporting metrics for each ticker's bars before cleaning."""
    return quality.profile_bars(_read_deduplicated_bars(spark, data_dir)).select(
        "ticker",
        "total_rows",
        "first_date",
        "last_date",
        "null_cells",
        "outlier_cells",
        "ohlc_valid",
        "ranges_valid",
        "quality_score",
    )


def quality_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the null and outlier counts in ``quality_report`` by ticker and column."""
    return quality.profile_columns(_read_deduplicated_bars(spark, data_dir))


def cleaning_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the build warnings for each ticker's cleaned bars, with occurrence counts."""
    return quality.build_cleaning_warnings(clean_bars(spark, data_dir))


def recent_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pass/fail quality check on each ticker's latest 100 serving rows."""
    return quality.check_recent_quality(read_serving_table(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column completeness over the latest serving row of each ticker."""
    return quality.compute_completeness(
        latest_per_ticker(read_serving_table(spark, data_dir))
    )


def dataset_release_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the current feature dataset is ready for release."""
    return quality.check_release_readiness(
        read_snapshot(spark, data_dir, "current"), TODAY
    )
