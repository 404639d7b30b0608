"""Build drift and retraining chat notifications as outbox rows. Nothing is sent from a Spark task."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.grading import map_label
from tapemill.functions.parsing import to_json_string

# Drift alerts are coloured by severity, and all other messages by kind.
SEVERITY_COLORS = {
    "LOW": "#36a64f",
    "MEDIUM": "#ff9900",
    "HIGH": "#ff6600",
    "CRITICAL": "#ff0000",
}
KIND_COLORS = {
    "approval_request": "#ff9900",
    "rate_limit": "#808080",
    "retrain_started": "#2eb886",
    "retrain_error": "#ff0000",
}

# Line templates for drift alerts, and the maximum number of features listed individually.
FEATURE_LINE_TEMPLATE = "• *%s*: p-value=%.4f"
REMAINDER_LINE_TEMPLATE = "• _...and %d more features_"
MAX_LISTED_FEATURES = 5

MESSAGE_KEY = ("kind", "ticker", "call_id", "occurred_at")


def feature_summary() -> Column:
    """Format a drifted ticker's ``findings`` as a bulleted list."""
    lines = F.transform(
        F.slice("findings", 1, MAX_LISTED_FEATURES),
        lambda finding: F.format_string(
            FEATURE_LINE_TEMPLATE, finding["feature"], finding["p_value"]
        ),
    )
    omitted_count = F.size("findings") - MAX_LISTED_FEATURES
    return F.concat_ws(
        "\n",
        lines,
        F.when(
            omitted_count > 0, F.format_string(REMAINDER_LINE_TEMPLATE, omitted_count)
        ),
    )


def build_decision_notifications(decisions_df: DataFrame, now: datetime) -> DataFrame:
    """Build an alert for each drifted ticker, plus a second message if retraining needs approval or is in cooldown."""
    features = F.split("drifted_features", ",").alias("features")
    drift_msg = _build_message(
        "drift_alert", "Drift detected", features, feature_summary().alias("summary")
    )
    approval_msg = _build_message(
        "approval_request", "Retraining needs approval", features
    )
    cooldown_msg = _build_message(
        "rate_limit", "Retraining is cooling down", "hours_remaining", "last_pending_at"
    )
    decision = F.col("decision")
    blocked_msg = F.when(decision == "needs_approval", approval_msg).when(
        decision == "cooldown", cooldown_msg
    )
    events_df = decisions_df.withColumns(
        {"call_id": F.lit(None).cast("bigint"), "occurred_at": F.lit(now)}
    )
    return _to_message_rows(events_df, drift_msg, blocked_msg)


def build_attempt_notifications(attempts_df: DataFrame) -> DataFrame:
    """Build a confirmation or error for each automatic retraining attempt. Manual callers already know the outcome."""
    started_msg = _build_message("retrain_started", "Retraining started", "ml_job_id")
    failed_msg = _build_message(
        "retrain_error", "Retraining could not be started", "error_message"
    )
    events_df = attempts_df.filter("triggered_by = 'auto_drift'").withColumnsRenamed(
        {"drift_severity": "severity", "triggered_at": "occurred_at"}
    )
    return _to_message_rows(
        events_df,
        F.when(F.col("status") == "pending", started_msg).otherwise(failed_msg),
    )


def _build_message(kind: str, title: str, *details: Column | str) -> Column:
    color = (
        F.lit(KIND_COLORS[kind])
        if kind in KIND_COLORS
        else map_label("severity", SEVERITY_COLORS)
    )
    payload = F.struct(
        F.lit(title).alias("title"), "ticker", "severity", *details, "occurred_at"
    )
    return F.struct(
        F.lit(kind).alias("kind"),
        color.alias("color"),
        to_json_string(payload).alias("payload"),
    )


def _to_message_rows(events_df: DataFrame, *messages: Column) -> DataFrame:
    exploded_df = events_df.select("*", F.inline(F.array_compact(F.array(*messages))))
    return exploded_df.select(
        "kind", "ticker", "call_id", "severity", "color", "payload", "occurred_at"
    )
