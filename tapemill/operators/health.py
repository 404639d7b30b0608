"""Operational health: data freshness checks and daily run metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions.clock import hours_since, seconds_between
from tapemill.functions.grading import map_label, traffic_light_status
from tapemill.operators.alerts import model_health
from tapemill.operators.lookups import latest_per_ticker
from tapemill.operators.quality import check_recent_quality
from tapemill.operators.zscores import compute_latest_zscores
from tapemill.settings import QualityPolicy

# Penalties deducted from a health score of 100, by freshness status and for a store that reports an error.
FRESHNESS_PENALTIES = {"fresh": 0, "acceptable": 20, "stale": 40, "no_data": 50}
STORE_ERROR_PENALTY = 30

# Service-level objectives: seconds per processed ticker, and the percentage of null values.
MAX_LATENCY_SECONDS = 5
MAX_NULL_PERCENTAGE = 1


def check_file_freshness(
    tickers_df: DataFrame,
    files_df: DataFrame,
    now: datetime,
    max_age_hours: float = QualityPolicy.max_file_age_hours,
) -> DataFrame:
    """Classify each ticker's raw file as 'missing', 'stale' or 'fresh'."""
    age = F.col("age_hours")
    return (
        tickers_df.select("ticker")
        .join(files_df.select("ticker", "modified_at"), "ticker", "left")
        .withColumn("age_hours", hours_since("modified_at", now))
        .withColumn(
            "status",
            F.when(age.isNull(), "missing")
            .when(age > max_age_hours, "stale")
            .otherwise("fresh"),
        )
    )


def check_row_freshness(serving_df: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the update time range of the tickers' latest records and the newest update's freshness."""
    hours = F.col("hours_old")
    status = (
        F.when(hours < 24, "fresh")
        .when(hours < 72, "moderately_stale")
        .when(hours >= 72, "stale")
    )
    return (
        latest_per_ticker(serving_df)
        .agg(
            F.min("updated_at").alias("oldest_update"),
            F.max("updated_at").alias("newest_update"),
        )
        .withColumn("hours_old", hours_since("newest_update", now))
        .withColumn("status", status.otherwise("no_data"))
    )


def compute_health_scores(
    tickers_df: DataFrame, serving_df: DataFrame, now: datetime, store_ok: bool = True
) -> DataFrame:
    """Score each ticker out of 100 based on the time since its most recent sync."""
    last_updates_df = serving_df.groupBy("ticker").agg(
        F.max("updated_at").alias("last_update")
    )
    hours = F.col("hours_since")
    freshness = (
        F.when(hours < 1, "fresh")
        .when(hours < 24, "acceptable")
        .when(hours >= 24, "stale")
    )
    max_score = 100 if store_ok else 100 - STORE_ERROR_PENALTY
    return (
        tickers_df.select("ticker")
        .join(last_updates_df, "ticker", "left")
        .withColumn("hours_since", hours_since("last_update", now))
        .withColumn("freshness", freshness.otherwise("no_data"))
        .withColumn(
            "health_score", max_score - map_label("freshness", FRESHNESS_PENALTIES)
        )
        .withColumn("health_band", traffic_light_status(F.col("health_score")))
    )


def build_health_dashboard(
    tickers_df: DataFrame, serving_df: DataFrame, alerts_df: DataFrame, now: datetime
) -> DataFrame:
    """Build one monitoring row per ticker with freshness, data quality, short-term drift and model health."""
    return (
        compute_health_scores(tickers_df, serving_df, now)
        .join(check_recent_quality(serving_df), "ticker", "left")
        .join(compute_latest_zscores(serving_df), "ticker", "left")
        .join(model_health(alerts_df, tickers_df, now), "ticker", "left")
        .select(
            "ticker",
            "freshness",
            "health_score",
            "quality_score",
            traffic_light_status(F.col("quality_score")).alias("quality_band"),
            "null_percentage",
            (F.col("null_percentage") < MAX_NULL_PERCENTAGE).alias("nulls_ok"),
            "z_score",
            F.coalesce("drift_status", F.lit("unknown")).alias("drift_status"),
            "alert_count",
            "model_status",
        )
    )


def compute_ticker_outcomes(
    tickers_df: DataFrame, raw_bars_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Return each ticker's success flag and feature row count for a run. A ticker succeeds if it has any bars."""
    combined_df = (
        tickers_df.selectExpr("ticker", "false AS has_bar", "0 AS feature_rows")
        .union(raw_bars_df.selectExpr("ticker", "true", "0"))
        .union(features_df.selectExpr("ticker", "true", "1"))
    )
    return combined_df.groupBy("ticker").agg(
        F.bool_or("has_bar").alias("succeeded"),
        F.sum("feature_rows").alias("row_count"),
    )


def summarize_run(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_ticker_outcomes` output to one row. A run succeeds if any ticker was processed."""
    return outcomes_df.selectExpr(
        "count(*) AS total_tickers",
        "count_if(succeeded) AS processed_count",
        "count_if(NOT succeeded) AS failed_count",
        "array_join(sort_array(collect_list(IF(succeeded, NULL, ticker))), ',') AS failed_tickers",
        "coalesce(sum(row_count), 0) AS feature_rows",
        "count_if(succeeded) > 0 AS success",
    )


def compute_run_metrics(run_log_df: DataFrame) -> DataFrame:
    """Compute latency, throughput and success rate per logged run. A ticker with no outcome counts as failed."""
    runs_df = (
        run_log_df.distinct()
        .groupBy("run_id")
        .agg(
            F.expr("count_if(succeeded) AS processed_count"),
            F.expr("count_if(succeeded IS NOT TRUE) AS failed_count"),
            F.expr("sum(IF(succeeded, coalesce(row_count, 0), 0)) AS total_rows"),
            F.max("finished_at").alias("last_execution"),
            seconds_between(F.min("started_at"), F.max("finished_at")).alias(
                "duration_seconds"
            ),
        )
    )
    can_compute_rates = "duration_seconds > 0 AND processed_count > 0"
    return runs_df.selectExpr(
        "*",
        f"IF({can_compute_rates}, duration_seconds / processed_count, 0) AS latency_seconds",
        f"IF({can_compute_rates}, total_rows / duration_seconds, 0) AS rows_per_second",
        "100 * processed_count / (processed_count + failed_count) AS success_pct",
    ).withColumn("latency_ok", F.col("latency_seconds") <= MAX_LATENCY_SECONDS)
