"""Queries for baselines and the three types of drift check: distribution tests, moments and z-scores."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.columns import BAR_VALUES, FEATURES
from tapemill.operators import drift, moments, sketches, zscores
from tapemill.operators.currency import convert_to_rupees
from tapemill.plans.exports import create_baseline
from tapemill.plans.features import publish_warnings
from tapemill.plans.monitor import run_monitor
from tapemill.queries.common import (
    NOW,
    clean_bars,
    get_drifted_tickers,
    load_drift_windows,
    read_serving_table,
    read_snapshot,
)
from tapemill.settings import DriftPolicy
from tapemill.sources.inputs import read_input
from tapemill.sources.lake import Lake
from tapemill.workspace import materialize, new_scratch_path

_TEST = ("ticker", "feature", "baseline_count", "current_count", "statistic", "p_value")


def _read_recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.filter_recent_window(
        read_snapshot(spark, data_dir, "current"), DriftPolicy.lookback_days
    )


def baseline_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current feature dataset as a baseline and summarise its key features."""
    return create_baseline(
        read_snapshot(spark, data_dir, "current"),
        f"{new_scratch_path(spark, 'baseline')}.parquet",
    )


def baseline_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of each baseline feature across all tickers."""
    return sketches.approximate_deciles(
        read_snapshot(spark, data_dir, "baseline"), DriftPolicy.features
    )


def drift_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers and features the monitor can test, with a skip reason for the rest."""
    return drift.compute_test_coverage(load_drift_windows(spark, data_dir))


def drift_sample(
    spark: SparkSession, data_dir: str, *, size: int = sketches.SAMPLE_SIZE
) -> DataFrame:
    """Draw reproducible uniform samples of each feature's baseline and recent values for quick market-wide tests."""

    def sample_features(side: str, df: DataFrame) -> DataFrame:
        samples = sketches.sample_values(df, DriftPolicy.features, size)
        return samples.selectExpr(
            "feature", f"'{side}' AS side", "row_id", "feature_value"
        )

    return sample_features(
        "baseline", read_snapshot(spark, data_dir, "baseline")
    ).union(sample_features("current", _read_recent_window(spark, data_dir)))


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov (KS) test, with an exact p-value, per ticker and feature."""
    return drift.compute_feature_drift(load_drift_windows(spark, data_dir)).select(
        *_TEST
    )


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) per ticker and feature."""
    return drift.compute_feature_drift(load_drift_windows(spark, data_dir)).select(
        "ticker", "feature", "edge_count", "psi"
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Combine the KS test and PSI into a score, severity and drift flag per ticker and feature."""
    drift_results = drift.compute_feature_drift(
        load_drift_windows(spark, data_dir, policy), policy
    )
    return drift_results.select(*_TEST, "psi", "drift_score", "severity", "drifted")


def ticker_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the drifted features and severity for each drifted ticker."""
    return get_drifted_tickers(spark, data_dir).select(
        "ticker", "drifted_count", "drifted_features", "avg_drift_score", "severity"
    )


def drift_monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift monitor and return the alerts it appends to the log."""
    lake = Lake.scratch(spark, adopt_from=data_dir)
    report = run_monitor(
        lake,
        read_snapshot(spark, data_dir, "baseline"),
        read_snapshot(spark, data_dir, "current"),
        NOW,
    )
    return report.alerts.drop("acknowledged_by", "acknowledged_at")


def market_wide_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact KS statistic and PSI per feature, pooling all tickers."""
    return drift.compute_market_drift(load_drift_windows(spark, data_dir))


def market_wide_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the market-wide KS statistic without sorting."""
    return sketches.approximate_market_drift(load_drift_windows(spark, data_dir))


def psi_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI per ticker and feature at each historical month end."""
    return drift.compute_monthly_psi(read_snapshot(spark, data_dir, "current"))


def moment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column's mean and standard deviation between the baseline and the recent window."""
    columns = (*BAR_VALUES, *FEATURES, "adj_close")
    samples = drift.union_baseline_and_current(
        read_snapshot(spark, data_dir, "baseline"),
        _read_recent_window(spark, data_dir),
        columns,
    )
    return moments.compute_moment_drift(samples, columns)


def split_half_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moment drift between the older and newer halves of each ticker's INR bars, and log the warning count."""
    bars = convert_to_rupees(
        clean_bars(spark, data_dir), read_input(spark, data_dir, "fx_rates")
    )
    drift_results = materialize(moments.split_half_drift(bars), "split-half-drift")
    publish_warnings(
        Lake.scratch(spark).drift_warnings, drift_results.filter("verdict != 'none'")
    )
    return drift_results


def zscore_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use z-scores to check whether each ticker's last 7 returns or RSI values deviate from the preceding 30."""
    return zscores.compute_latest_zscores(read_serving_table(spark, data_dir))


def zscore_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the z-score drift check for every ticker and historical date."""
    return zscores.compute_zscore_history(read_serving_table(spark, data_dir))


def drift_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binned values underlying each ticker's z-score check."""
    return zscores.get_window_values(read_serving_table(spark, data_dir))
