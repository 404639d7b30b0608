"""Query and acknowledge drift alerts. The alert log is heavily skewed by ticker."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.operators.groups import apply_over_groups
from tapemill.operators.keyed import top_n_overall, top_n_per_group

ALERT_SUMMARY_COLUMNS = (
    "alert_id",
    "ticker",
    "feature",
    "p_value",
    "severity",
    "detected_at",
    "acknowledged",
)
DEFAULT_ACKNOWLEDGER = "auto_system"
HEALTH_WINDOW_HOURS = 24
HEALTH_CHECK_HOURS = 6


def _latest_first_order() -> list[Column]:
    return [F.desc_nulls_last("detected_at"), F.asc("alert_id")]


def get_latest_alerts_per_ticker(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest alerts for each ticker, ranked from 1."""
    return top_n_per_group(
        alerts.select(*ALERT_SUMMARY_COLUMNS), ["ticker"], _latest_first_order(), limit
    )


def get_alert_feed(
    alerts: DataFrame,
    ticker: str | None = None,
    feature: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Return the latest alerts overall, optionally filtered by ticker or feature, ranked from 1."""
    for name, value in (("ticker", ticker), ("feature", feature)):
        if value is not None:
            alerts = alerts.filter(F.col(name) == value)
    return top_n_overall(
        alerts.select(*ALERT_SUMMARY_COLUMNS), _latest_first_order(), limit
    )


def model_health(
    alerts: DataFrame,
    tickers: DataFrame,
    now: datetime,
    window_hours: float = HEALTH_WINDOW_HOURS,
) -> DataFrame:
    """Return the model status of every ticker in either table.

    A ticker is 'drifted' if it has a recent alert, acknowledged or not, and 'stable' otherwise.
    """
    alerts_and_tickers = alerts.unionByName(
        tickers.select("ticker"), allowMissingColumns=True
    )
    return _aggregate_model_health(alerts_and_tickers, ["ticker"], now, window_hours)


def compute_overall_model_health(
    alerts: DataFrame, now: datetime, window_hours: float = HEALTH_WINDOW_HOURS
) -> DataFrame:
    """Return the :func:`model_health` metrics as a single row aggregated across all tickers."""
    return _aggregate_model_health(alerts, [], now, window_hours)


def _aggregate_model_health(
    alerts: DataFrame, keys: list[str], now: datetime, window_hours: float
) -> DataFrame:
    is_recent = F.col("detected_at") >= F.lit(now - timedelta(hours=window_hours))
    recent_alert = F.when(
        is_recent,
        F.expr("struct(-unix_micros(detected_at), alert_id, feature, detected_at)"),
    )
    alert_stats = alerts.groupBy(*keys).agg(
        F.count_if(is_recent).alias("alert_count"), F.min(recent_alert).alias("latest")
    )
    return alert_stats.selectExpr(
        *keys,
        "alert_count",
        "IF(alert_count > 0, 'drifted', 'stable') AS model_status",
        "latest.alert_id AS latest_alert_id",
        "latest.feature AS latest_feature",
        "latest.detected_at AS latest_detected_at",
    )


def health_checks(
    alerts: DataFrame,
    window_hours: int = HEALTH_WINDOW_HOURS,
    slide_hours: int = HEALTH_CHECK_HOURS,
) -> DataFrame:
    """Count alerts per ticker in a sliding window ending at each scheduled check. Supports batch and streaming."""
    window = F.window("detected_at", f"{window_hours} hours", f"{slide_hours} hours")
    counts = alerts.groupBy("ticker", window).agg(
        F.count("*").alias("alert_count"),
        F.expr("count_if(severity = 'CRITICAL') AS critical_count"),
        F.max("detected_at").alias("latest_detected_at"),
    )
    return counts.selectExpr(
        "ticker",
        "window.end AS check_at",
        "alert_count",
        "critical_count",
        "latest_detected_at",
    )


def match_acknowledgements(alerts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the open alerts that match an acknowledge call, with its ``call_id``, ``caller`` and ``called_at``.

    An alert matches its ticker's first call at or after ``detected_at``, or the earliest call if that is
    null. Joining every alert to every call would be quadratic for a skewed ticker, so the two are unioned
    in reverse chronological order and the nearest call is forward-filled onto each alert.
    """
    acknowledgements = (
        calls.filter("call_type = 'acknowledge'")
        .groupBy("ticker", "called_at")
        .agg(F.min(F.struct("call_id", "caller", "called_at")).alias("call"))
        .selectExpr(
            "ticker",
            "-unix_micros(called_at) AS age",
            "false AS is_alert",
            "0L AS alert_id",
            "call",
        )
    )
    open_alerts = alerts.filter("NOT acknowledged").selectExpr(
        "ticker",
        f"coalesce(-unix_micros(detected_at), {2**63 - 1}) AS age",
        "true AS is_alert",
        "alert_id",
        "detected_at",
    )
    timeline = open_alerts.unionByName(acknowledgements, allowMissingColumns=True)
    filled = apply_over_groups(
        timeline,
        ["ticker"],
        ["age", "is_alert", "alert_id"],
        lambda group: group.carry_forward("call"),
    )
    return filled.filter("is_alert AND call IS NOT NULL").select(
        "alert_id", "ticker", "detected_at", "call.*"
    )


def apply_acknowledgements(alerts: DataFrame, matches: DataFrame) -> DataFrame:
    """Mark the alerts matched by :func:`match_acknowledgements` as acknowledged, leaving the rest unchanged."""
    updates = {
        "acknowledged": F.lit(True),
        "acknowledged_by": F.coalesce("caller", F.lit(DEFAULT_ACKNOWLEDGER)),
        "acknowledged_at": F.col("called_at"),
    }
    return (
        alerts.join(
            matches.select("alert_id", "call_id", "caller", "called_at"),
            "alert_id",
            "left",
        )
        .withColumns(
            {
                name: F.when(F.isnull("call_id"), F.col(name)).otherwise(value)
                for name, value in updates.items()
            }
        )
        .select(*alerts.columns)
    )
