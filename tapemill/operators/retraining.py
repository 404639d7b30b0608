"""Drift-triggered retraining: approval and cooldown checks, decisions, requests and attempt logging."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.columns import FEATURES
from tapemill.functions.clock import hours_since
from tapemill.functions.parsing import extract_json_identifier, to_json_string
from tapemill.operators.keyed import top_n_per_group
from tapemill.operators.layouts import add_missing_columns
from tapemill.schemas import POLICIES, POLICY_SETTINGS
from tapemill.settings import DriftPolicy, RetrainPolicy

POLICY_DEFAULTS = {
    "auto_retrain_enabled": False,
    "requires_approval": False,
    "drift_threshold": DriftPolicy.alpha,
    "psi_threshold": DriftPolicy.psi_threshold,
    "min_retrain_interval_hours": RetrainPolicy.cooldown_hours,
    "is_critical": False,
    "enabled": True,
}

# Unique key of a request. Automatic requests have a null call_id and are identified by ticker and run time.
REQUEST_KEY = ("ticker", "call_id", "triggered_at")


def with_policy_defaults(settings: DataFrame, now: datetime) -> DataFrame:
    """Expand partial per-ticker settings into full policy rows, using defaults for missing columns."""
    return add_missing_columns(
        settings, POLICIES, {**POLICY_DEFAULTS, "created_at": now, "updated_at": now}
    )


def apply_policy_changes(
    policies: DataFrame, changes: DataFrame, now: datetime
) -> DataFrame:
    """Upsert policy changes, taking each setting's latest non-null value by ``changed_at`` and ``change_id``.

    New tickers start from the defaults, and every changed ticker gets a new ``updated_at``. Changes are aggregated
    to one row per ticker, so a ticker with many changes does not cause task skew.
    """
    change_order = F.struct("changed_at", "change_id")
    latest_settings = (
        F.max_by(name, F.when(F.isnotnull(name), change_order)).alias(name)
        for name in POLICY_SETTINGS
    )
    net_changes = changes.groupBy("ticker").agg(
        F.struct(*latest_settings).alias("change")
    )
    incoming = with_policy_defaults(net_changes, now).select(
        "ticker", "change", F.struct(*POLICIES).alias("initial")
    )
    joined = policies.select("ticker", F.struct(*POLICIES).alias("stored")).join(
        incoming, "ticker", "full"
    )
    base_policy = F.coalesce("stored", "initial")
    return joined.select(
        "ticker",
        *(
            F.coalesce(F.col("change")[name], base_policy[name]).alias(name)
            for name in POLICY_SETTINGS
        ),
        base_policy["created_at"].alias("created_at"),
        F.coalesce("initial.updated_at", "stored.updated_at").alias("updated_at"),
    )


def evaluate_retraining_gates(
    policies: DataFrame,
    jobs: DataFrame,
    now: datetime,
    policy: RetrainPolicy = RetrainPolicy(),
) -> DataFrame:
    """Return the approval requirement and cooldown status for every ticker in either table.

    Only jobs that are still pending count towards the cooldown.
    """
    last_pending = jobs.groupBy("ticker").agg(
        F.expr("max(IF(status = 'pending', triggered_at, NULL)) AS last_pending_at")
    )
    elapsed_hours = hours_since("last_pending_at", now)
    return policies.join(last_pending, "ticker", "full").select(
        "ticker",
        F.coalesce("requires_approval", F.lit(False)).alias("requires_approval"),
        "last_pending_at",
        elapsed_hours.alias("hours_since"),
        F.coalesce(elapsed_hours >= policy.cooldown_hours, F.lit(True)).alias(
            "cooldown_clear"
        ),
        F.greatest(policy.cooldown_hours - elapsed_hours, F.lit(0.0)).alias(
            "hours_remaining"
        ),
    )


def decide_retraining(
    drifted_tickers: DataFrame,
    policies: DataFrame,
    jobs: DataFrame,
    now: datetime,
    policy: RetrainPolicy,
) -> DataFrame:
    """Add a retraining decision to each drifted ticker.

    In order of precedence: 'disabled' (automatic retraining is off), 'needs_approval', 'cooldown', 'trigger'.
    """
    decision = (
        F.when(F.lit(not policy.automatic), "disabled")
        .when(F.col("requires_approval"), "needs_approval")
        .when(~F.col("cooldown_clear"), "cooldown")
        .otherwise("trigger")
    )
    decisions = drifted_tickers.join(
        evaluate_retraining_gates(policies, jobs, now, policy), "ticker", "left"
    ).withColumn("decision", decision)
    hours_remaining = F.expr(
        "IF(decision = 'cooldown', hours_remaining, NULL) AS hours_remaining"
    )
    return decisions.select(
        *drifted_tickers.columns, "decision", "last_pending_at", hours_remaining
    )


def build_automatic_requests(decisions: DataFrame, now: datetime) -> DataFrame:
    """Build a training service request for each triggered ticker."""
    triggered_tickers = decisions.filter("decision = 'trigger'").withColumn(
        "triggered_at", F.lit(now)
    )
    requests = triggered_tickers.selectExpr(
        "ticker",
        "bigint(NULL) AS call_id",
        "'data_drift_detected' AS reason",
        "severity AS drift_severity",
        "drifted_features AS drift_features",
        "triggered_at",
        "'auto_drift_system' AS triggered_by",
    )
    return _with_payload(requests)


def build_manual_requests(calls: DataFrame) -> DataFrame:
    """Build a request for each distinct manual call, bypassing the approval and cooldown checks."""
    requests = calls.filter("call_type = 'manual_retrain'").selectExpr(
        "ticker",
        "call_id",
        "coalesce(reason, 'manual_api_request') AS reason",
        "'MANUAL' AS drift_severity",
        "string(NULL) AS drift_features",
        "called_at AS triggered_at",
        "'manual' AS triggered_by",
    )
    return _with_payload(requests.distinct())


def _with_payload(requests: DataFrame) -> DataFrame:
    features = F.expr("coalesce(split(drift_features, ','), array()) AS drift_features")
    body = F.struct(
        "ticker", "reason", "drift_severity", features, "triggered_at", "triggered_by"
    )
    return requests.withColumn("payload", to_json_string(body))


def build_attempt_rows(calls: DataFrame) -> DataFrame:
    """Build a job log row for each distinct training service call, without assigning a ``job_id``.

    Accepted calls are marked 'pending' and take ``ml_job_id`` from the response. All others are marked 'failed'.
    """
    is_manual = "call_type = 'manual_retrain'"
    is_accepted = "outcome = 'success'"
    response_job_id = F.coalesce(
        extract_json_identifier("response_body", "job_id", "id"), F.lit("unknown")
    )
    return (
        calls.filter("call_type IN ('auto_retrain', 'manual_retrain')")
        .drop("caller", "reason")
        .distinct()
        .withColumn("ml_job_id", F.when(F.expr(is_accepted), response_job_id))
        .selectExpr(
            "call_id",
            "ticker",
            "called_at AS triggered_at",
            f"IF({is_manual}, 'manual', 'auto_drift') AS triggered_by",
            f"IF({is_manual}, 'MANUAL', drift_severity) AS drift_severity",
            "ml_job_id",
            "outcome AS ml_api_status",
            f"IF({is_accepted}, response_body, NULL) AS ml_api_response",
            f"IF({is_accepted}, 'pending', 'failed') AS status",
            f"IF({is_accepted}, NULL, error_message) AS error_message",
        )
    )


def history(jobs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` jobs per ticker, ranked from 1."""
    job_summaries = jobs.select(
        "job_id",
        "ticker",
        "triggered_at",
        "triggered_by",
        "drift_severity",
        "ml_job_id",
        "status",
        "completed_at",
        "error_message",
    )
    return top_n_per_group(
        job_summaries, ["ticker"], [F.desc_nulls_last("triggered_at"), "job_id"], limit
    )


def build_training_manifest(
    triggered_tickers: DataFrame, training_rows: DataFrame
) -> DataFrame:
    """Return the row counts and date range of each triggered ticker's training set, which may be empty."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    training_stats = training_rows.groupBy("ticker").agg(
        F.count("*").alias("row_count"),
        F.expr(f"count_if({is_complete}) AS complete_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return triggered_tickers.join(training_stats, "ticker", "left").fillna(
        0, ["row_count", "complete_rows"]
    )
