"""Feature drift detection: compare recent values with the distribution that the models were trained on."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.grading import drift_score, drift_severity
from tapemill.functions.kolmogorov import ks_p_value
from tapemill.functions.numeric import is_finite, sample_stddev
from tapemill.operators.distributions import compare_distributions, compute_psi_history
from tapemill.operators.profiles import SortedBaseline, compare_with_sorted_baseline
from tapemill.settings import DriftPolicy

SUMMARY_FEATURES = ("sma_20", "rsi_14", "volatility")


def filter_recent_window(current_df: DataFrame, lookback_days: int) -> DataFrame:
    """Return the rows within ``lookback_days`` of the latest date across all tickers.

    The start date is computed once and used as a literal, which lets the scan skip older files.
    """
    start_day = current_df.agg(
        F.unix_date(F.max("trade_date")) - lookback_days
    ).first()[0]
    return current_df.filter(
        F.col("trade_date") >= F.date_from_unix_date(F.lit(start_day).cast("int"))
    )


def union_baseline_and_current(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both datasets with an ``is_baseline`` flag, filling missing columns with nulls."""

    def select_sample(df: DataFrame, is_baseline: bool) -> DataFrame:
        existing_cols = set(df.columns)
        value_exprs = (
            f"double({f'`{name}`' if name in existing_cols else 'NULL'}) AS `{name}`"
            for name in columns
        )
        return df.selectExpr("ticker", f"{is_baseline} AS is_baseline", *value_exprs)

    return select_sample(baseline_df, True).unionByName(
        select_sample(current_df, False)
    )


def build_monitor_samples(
    baseline_df: DataFrame, current_df: DataFrame, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Union the full baseline with the current dataset's lookback window for drift monitoring."""
    return union_baseline_and_current(
        baseline_df,
        filter_recent_window(current_df, policy.lookback_days),
        policy.features,
    )


def find_common_tickers(samples_df: DataFrame) -> DataFrame:
    """Return the tickers present in both the baseline and current samples."""
    presence_df = samples_df.groupBy("ticker").agg(
        F.expr("min(is_baseline) < max(is_baseline) AS on_both_sides")
    )
    return presence_df.filter("on_both_sides").select("ticker")


def compute_test_coverage(
    samples_df: DataFrame, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Report whether each ticker and feature can be tested for drift and, if not, why."""
    is_baseline = F.col("is_baseline")
    counts = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count_if(is_finite(name) & is_baseline).alias("baseline_count"),
            F.count_if(is_finite(name) & ~is_baseline).alias("current_count"),
        )
        for name in policy.features
    )
    per_ticker_df = samples_df.groupBy("ticker").agg(
        F.bool_and(~is_baseline).alias("no_baseline"),
        F.bool_and(is_baseline).alias("no_current"),
        F.array(*counts).alias("counts"),
    )
    status = (
        F.when(F.col("no_baseline"), "no_baseline")
        .when(F.col("no_current"), "no_current")
        .when(F.least("baseline_count", "current_count") < policy.min_values, "too_few")
        .otherwise("tested")
    )
    per_feature_df = per_ticker_df.select("*", F.inline("counts"))
    return per_feature_df.select(
        "ticker", "feature", "baseline_count", "current_count", status.alias("status")
    )


def compute_feature_drift(
    samples_df: DataFrame,
    policy: DriftPolicy = DriftPolicy(),
    sorted_baseline: SortedBaseline | None = None,
) -> DataFrame:
    """Compute the KS test and PSI for each ticker and feature, with a drift score, severity and drift flag.

    A feature has ``drifted`` if either test crosses its threshold. All tickers and values are used, without sampling.
    Also passing ``sorted_baseline`` gives the same results without shuffling the baseline.
    """
    if sorted_baseline:
        stats_df = compare_with_sorted_baseline(
            sorted_baseline, samples_df, policy.features, policy.min_values
        )
    else:
        stats_df = compare_distributions(
            samples_df, ["ticker"], policy.features, policy.min_values
        )
    p_value, psi = F.col("p_value"), F.col("psi")
    return (
        stats_df.withColumn(
            "p_value", ks_p_value("statistic", "baseline_count", "current_count")
        )
        .withColumn("drift_score", drift_score(p_value, psi))
        .withColumns(
            {
                "severity": drift_severity(F.col("drift_score")),
                "drifted": (p_value < policy.alpha) | (psi >= policy.psi_threshold),
            }
        )
    )


def compute_market_drift(
    samples_df: DataFrame, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Compute the KS statistic and PSI with all tickers pooled, matching the input of a market-wide model."""
    return compare_distributions(
        samples_df, [], policy.features, policy.min_values
    ).drop("edge_count")


def drifted_features(results_df: DataFrame) -> DataFrame:
    """Return the drifted rows of :func:`compute_feature_drift`, with severity based on their mean score per ticker."""
    mean_score = F.avg("drift_score").over(Window.partitionBy("ticker"))
    scored_df = results_df.filter("drifted").withColumn("mean_score", mean_score)
    return scored_df.withColumn("severity", drift_severity(F.col("mean_score"))).drop(
        "mean_score"
    )


def summarize_drift_by_ticker(
    drifted_df: DataFrame, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Aggregate the output of :func:`drifted_features`, or a single run's alerts, to one row per ticker.

    ``findings`` holds each drifted feature and its p-value, in the order of the policy's features.
    """
    feature_position = F.array_position(
        F.lit(list(policy.features)), F.col("feature")
    ).alias("place")
    findings = F.sort_array(
        F.collect_list(F.struct(feature_position, "feature", "p_value"))
    )
    return drifted_df.groupBy("ticker", "severity").agg(
        F.count("*").cast("int").alias("drifted_count"),
        F.array_join(findings["feature"], ",").alias("drifted_features"),
        F.avg("drift_score").alias("avg_drift_score"),
        findings.alias("findings"),
    )


def to_alerts(
    drifted_df: DataFrame, now: datetime, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Convert the output of :func:`drifted_features` to unacknowledged alert records, without assigning IDs."""
    return drifted_df.withColumns(
        {"alpha": F.lit(float(policy.alpha)), "detected_at": F.lit(now)}
    ).selectExpr(
        "ticker",
        "feature",
        "p_value",
        "statistic",
        "alpha",
        "try_cast(baseline_count AS int) AS baseline_sample_size",
        "try_cast(current_count AS int) AS current_sample_size",
        "detected_at",
        "CAST(drift_score AS decimal(5,4)) AS drift_score",
        "severity",
        "CAST(psi AS decimal(6,4)) AS psi",
        "false AS acknowledged",
    )


def compute_monthly_psi(
    df: DataFrame, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Compute the PSI as of each month end, comparing the lookback window with all earlier rows."""
    # Safe to collect: at most twelve rows per year.
    months = df.select(F.last_day("trade_date")).dropna().distinct().collect()
    month_ends = sorted(month_end for (month_end,) in months)
    history_df = compute_psi_history(
        df, policy.features, month_ends, policy.lookback_days, policy.min_values
    )
    monthly_df = history_df.withColumnRenamed("end_date", "month_end").drop(
        "edge_count"
    )
    return monthly_df.withColumn("drifted", F.col("psi") >= policy.psi_threshold)


def summarize_features(
    df: DataFrame, features: Sequence[str] = SUMMARY_FEATURES
) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each feature's finite values across all tickers."""
    finite_df = df.select(
        *(
            F.when(is_finite(name), F.col(name).cast("double")).alias(name)
            for name in features
        )
    )
    summaries = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.avg(name).alias("mean_value"),
            sample_stddev(f"`{name}`").alias("stddev_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in features
    )
    return finite_df.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
