"""DuckDB SQL for the expected results of the monitoring queries."""

from tapemill.queries import drift_sql, quality_sql
from tapemill.queries.common_sql import (
    expand_template,
    hours_since,
    latest_serving_rows,
)

_ALERT_COLUMNS = (
    "alert_id, ticker, feature, p_value, severity, detected_at, acknowledged"
)
_ORDER_BY_LATEST = "ORDER BY detected_at DESC NULLS LAST, alert_id"
_RECENT_ALERTS = (
    f"SELECT * FROM model_health_alerts WHERE {hours_since('detected_at')} <= 24"
)
_HEALTH_AGGREGATES = f"""count(alert_id) AS alert_count, IF(alert_count > 0, 'drifted', 'stable') AS model_status,
              {expand_template(f"first(# {_ORDER_BY_LATEST}) AS latest_#", ("alert_id", "feature", "detected_at"))}"""


def _score_band_expr(score: str) -> str:
    return f"CASE WHEN {score} < 50 THEN 'red' WHEN {score} < 80 THEN 'yellow' WHEN {score} >= 80 THEN 'green' END"


FILE_FRESHNESS = f"""
SELECT ticker, modified_at, {hours_since("modified_at")} AS age_hours,
       CASE WHEN file_name IS NULL THEN 'missing' WHEN age_hours > 24 THEN 'stale' ELSE 'fresh' END AS status
FROM ticker_config LEFT JOIN raw_files ON file_name = ticker || '_raw.csv'
"""

ROW_FRESHNESS = f"""
SELECT min(updated_at) AS oldest_update, max(updated_at) AS newest_update, {hours_since("newest_update")} AS hours_old,
       CASE WHEN hours_old IS NULL THEN 'no_data' WHEN hours_old < 24 THEN 'fresh'
            WHEN hours_old < 72 THEN 'moderately_stale' ELSE 'stale' END AS status
FROM ({latest_serving_rows(1)})
"""

HEALTH_SCORE = f"""
SELECT ticker, max(served.updated_at) AS last_update, {hours_since("last_update")} AS hours_since,
       CASE WHEN last_update IS NULL THEN 'no_data' WHEN hours_since < 1 THEN 'fresh'
            WHEN hours_since < 24 THEN 'acceptable' ELSE 'stale' END AS freshness,
       CASE freshness WHEN 'no_data' THEN 50 WHEN 'fresh' THEN 100
                      WHEN 'acceptable' THEN 80 ELSE 60 END AS health_score,
       {_score_band_expr("health_score")} AS health_band
FROM ticker_config LEFT JOIN stock_features AS served USING (ticker) GROUP BY ticker
"""

RUN_METRICS = """
SELECT run_id, count(*) FILTER (succeeded) AS processed_count, count(*) - processed_count AS failed_count,
       coalesce(sum(row_count) FILTER (succeeded), 0)::BIGINT AS total_rows, max(finished_at) AS last_execution,
       (epoch_us(last_execution) - epoch_us(min(started_at))) / 1000000 AS duration_seconds,
       IF(duration_seconds > 0 AND processed_count > 0, duration_seconds / processed_count, 0) AS latency_seconds,
       IF(duration_seconds > 0 AND processed_count > 0, total_rows / duration_seconds, 0) AS rows_per_second,
       100 * processed_count / count(*) AS success_pct, latency_seconds <= 5 AS latency_ok
FROM (SELECT DISTINCT * FROM run_log) GROUP BY run_id
"""

MODEL_HEALTH = f"""
SELECT ticker, {_HEALTH_AGGREGATES}
FROM (SELECT ticker FROM ticker_config UNION SELECT ticker FROM model_health_alerts)
LEFT JOIN ({_RECENT_ALERTS}) USING (ticker) GROUP BY ticker
"""

OVERALL_MODEL_HEALTH = f"SELECT {_HEALTH_AGGREGATES} FROM ({_RECENT_ALERTS})"

TICKER_HEALTH_BOARD = f"""
SELECT ticker, freshness, health_score, quality_score, {_score_band_expr("round(quality_score, 9)")} AS quality_band,
       null_percentage, null_percentage < 1 AS nulls_ok, z_score, coalesce(drift_status, 'unknown') AS drift_status,
       alert_count, model_status
FROM ({HEALTH_SCORE})
LEFT JOIN ({quality_sql.RECENT_QUALITY}) USING (ticker)
LEFT JOIN ({drift_sql.ZSCORE_DRIFT}) USING (ticker)
LEFT JOIN ({MODEL_HEALTH}) USING (ticker)
"""

RECENT_ALERTS = f"""
SELECT {_ALERT_COLUMNS}, row_number() OVER (PARTITION BY ticker {_ORDER_BY_LATEST})::INT AS row_no
FROM model_health_alerts QUALIFY row_no <= 10
"""

ALERT_FEED = f"""
SELECT {_ALERT_COLUMNS}, row_number() OVER ({_ORDER_BY_LATEST})::INT AS row_no
FROM model_health_alerts WHERE feature = 'sma_20' QUALIFY row_no <= 50
"""

ACKNOWLEDGE_ALERTS = """
SELECT alert_id, alerts.ticker, IF(call_id IS NULL, acknowledged, true) AS acknowledged,
       IF(call_id IS NULL, acknowledged_by, coalesce(caller, 'auto_system')) AS acknowledged_by,
       IF(call_id IS NULL, acknowledged_at, called_at) AS acknowledged_at, call_id
FROM model_health_alerts AS alerts LEFT JOIN control_calls AS calls
  ON calls.ticker = alerts.ticker AND call_type = 'acknowledge' AND NOT acknowledged
     AND coalesce(called_at >= detected_at, true)
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY called_at, call_id) = 1
"""
