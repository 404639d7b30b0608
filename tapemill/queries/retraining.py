"""Drift-triggered retraining queries: policies, decisions, requests, notifications and model training."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession

from tapemill.operators import notifications, retraining
from tapemill.operators.cooldown import replay_cooldown
from tapemill.plans import training, upkeep
from tapemill.plans import retraining as jobs
from tapemill.queries.common import (
    AUTO_RETRAIN_SETTINGS,
    NOW,
    TODAY,
    get_drifted_tickers,
    read_serving_table,
    read_snapshot,
)
from tapemill.settings import RetrainPolicy, Settings
from tapemill.sources.inputs import read_input
from tapemill.sources.lake import Lake
from tapemill.workspace import new_scratch_path

AUTOMATIC = RetrainPolicy(automatic=True)
HOLDOUT_FROM = date(2025, 11, 1)


def _build_lake_and_decisions(
    spark: SparkSession, data_dir: str, policy: RetrainPolicy
) -> tuple[Lake, DataFrame]:
    lake = Lake.scratch(spark, adopt_from=data_dir)
    return lake, jobs.decide_from_stored_state(
        lake, get_drifted_tickers(spark, data_dir), NOW, policy
    )


def seed_ticker_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the default policy for serving table tickers that have none, and return the policy table."""
    lake = Lake.scratch(spark, adopt_from=data_dir)
    upkeep.seed_default_policies(lake, NOW)
    return lake.policies.read()


def ticker_policy_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending config changes and return the policy table. Changes that fail validation are rejected."""
    lake = Lake.scratch(spark, adopt_from=data_dir)
    upkeep.update_policies(lake, read_input(spark, data_dir, "config_changes"), NOW)
    return lake.policies.read()


def drift_response_run(
    spark: SparkSession, data_dir: str, *, settings: Settings = AUTO_RETRAIN_SETTINGS
) -> DataFrame:
    """Run the drift monitoring pipeline now and one hour later, and return alert and response counts per run."""
    lake = Lake.scratch(spark, adopt_from=data_dir)
    runs = []
    for run_at in (NOW, NOW + timedelta(hours=1)):
        snapshots = read_snapshot(spark, data_dir, "baseline"), read_snapshot(
            spark, data_dir, "current"
        )
        report, response = jobs.monitor_and_respond(lake, *snapshots, run_at, settings)
        alert_counts = {
            "alerts_created": report.alerts_created,
            "tickers_with_drift": report.tickers_with_drift,
        }
        counts = {
            **alert_counts,
            **asdict(response),
            "logged_alerts": lake.alerts.read().count(),
        }
        runs.append(Row(run_at=run_at, status=report.status, **counts))
    return spark.createDataFrame(runs)


def retrain_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether retraining each ticker requires approval or is blocked by the cooldown."""
    policies_df = read_input(spark, data_dir, "ticker_config")
    return retraining.evaluate_retraining_gates(
        policies_df, read_input(spark, data_dir, "retraining_jobs"), NOW
    )


def retrain_decisions(
    spark: SparkSession, data_dir: str, *, policy: RetrainPolicy = AUTOMATIC
) -> DataFrame:
    """Return each drifted ticker's retraining decision: ``trigger``, ``needs_approval`` or ``cooldown``."""
    _, decisions_df = _build_lake_and_decisions(spark, data_dir, policy)
    return decisions_df.select(
        "ticker",
        "severity",
        "drifted_features",
        "decision",
        "last_pending_at",
        "hours_remaining",
    )


def retrain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue requests from retraining decisions and manual calls, and return the training service outbox."""
    lake, decisions_df = _build_lake_and_decisions(spark, data_dir, AUTOMATIC)
    manual_requests_df = retraining.build_manual_requests(
        read_input(spark, data_dir, "control_calls")
    )
    jobs.enqueue_requests(
        lake,
        retraining.build_automatic_requests(decisions_df, NOW).unionByName(
            manual_requests_df
        ),
    )
    return lake.requests.read()


def retraining_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the retraining calls and return the rows added to the job log."""
    lake = Lake.scratch(spark, adopt_from=data_dir)
    return jobs.log_attempts(lake, read_input(spark, data_dir, "control_calls")).drop(
        "completed_at"
    )


def retraining_history(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return the latest ``limit`` retraining jobs for each ticker."""
    return retraining.history(read_input(spark, data_dir, "retraining_jobs"), limit)


def retraining_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export new training sets for the tickers that triggered retraining, and return the manifest."""
    lake, decisions_df = _build_lake_and_decisions(spark, data_dir, AUTOMATIC)
    return jobs.export_training_sets(lake, decisions_df, TODAY)


def retrain_cooldown_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert history with the cooldown applied, and return when each ticker would trigger retraining."""
    return replay_cooldown(read_input(spark, data_dir, "model_health_alerts"))


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue notifications for retraining decisions and automatic attempts, and return the outbox."""
    lake, decisions_df = _build_lake_and_decisions(spark, data_dir, AUTOMATIC)
    attempt_notifications_df = notifications.build_attempt_notifications(
        retraining.build_attempt_rows(read_input(spark, data_dir, "control_calls"))
    )
    jobs.enqueue_messages(
        lake,
        notifications.build_decision_notifications(decisions_df, NOW).unionByName(
            attempt_notifications_df
        ),
    )
    return lake.notifications.read().drop("occurred_at")


def drift_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the human-readable feature summary for each drifted ticker's chat alert."""
    summary_col = notifications.feature_summary().alias("feature_summary")
    return get_drifted_tickers(spark, data_dir).select(
        "ticker", "severity", "drifted_count", summary_col
    )


def ticker_return_models(
    spark: SparkSession, data_dir: str, *, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Retrain one model per ticker and predict next-day returns for the holdout period."""
    return training.train_return_models(
        Lake.scratch(spark, adopt_from=data_dir), holdout_from
    )


def next_day_direction_model(
    spark: SparkSession, data_dir: str, *, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Train one model on all tickers and predict the probability of a next-day gain for each holdout day."""
    model_path = new_scratch_path(spark, "direction-model")
    return training.train_direction_model(
        read_serving_table(spark, data_dir), holdout_from, model_path
    ).predictions
