"""DuckDB SQL for the expected results of the retraining queries, excluding generated IDs and payloads."""

from collections.abc import Mapping

from tapemill.queries import drift_sql
from tapemill.queries.common_sql import (
    BASELINE_SNAPSHOT,
    CURRENT_SNAPSHOT,
    MONITORED_FEATURES,
    NOW,
    expand_template,
    hours_since,
)

SEED_TICKER_CONFIG = f"""
SELECT * FROM ticker_config
UNION ALL
SELECT DISTINCT ticker, false, false, 0.050, 0.200, 6, NULL::TIMESTAMPTZ, false, true, {NOW}, {NOW}
FROM stock_features ANTI JOIN ticker_config USING (ticker)
"""

_THRESHOLD_COLUMNS = ("drift_threshold", "psi_threshold")
_FITS_DECIMAL_TEMPLATE = "(# IS NULL OR abs(#) < 9.9995 AND #::VARCHAR NOT LIKE '%nan')"
_POLICY_SETTING_COLUMNS = (
    "auto_retrain_enabled",
    "requires_approval",
    *_THRESHOLD_COLUMNS,
    "min_retrain_interval_hours",
    "last_retrain_at",
    "is_critical",
    "enabled",
)

TICKER_POLICY_UPDATE = f"""
WITH accepted AS (
    FROM (
        SELECT * REPLACE ({expand_template("try_cast(IF(abs(#) < 1e-7, 0, #)::VARCHAR AS DECIMAL(4, 3)) AS #", _THRESHOLD_COLUMNS)}),
               {NOW} AS updated_at
        FROM config_changes WHERE length(ticker) <= 20 AND {expand_template(_FITS_DECIMAL_TEMPLATE, _THRESHOLD_COLUMNS, " AND ")}
    ) WHERE (drift_threshold <= 0 OR drift_threshold >= 1 OR psi_threshold < 0 OR min_retrain_interval_hours < 0)
            IS NOT TRUE
), initial AS (
    FROM ticker_config
    UNION ALL
    SELECT DISTINCT ticker, false, false, 0.050, 0.200, 6, NULL::TIMESTAMPTZ, false, true, {NOW}, {NOW}
    FROM accepted ANTI JOIN ticker_config USING (ticker)
)
SELECT ticker, {expand_template("last(# ORDER BY changed_at NULLS FIRST, change_id) FILTER (# IS NOT NULL) AS #", _POLICY_SETTING_COLUMNS)},
       max(created_at) AS created_at, last(updated_at ORDER BY changed_at NULLS FIRST) AS updated_at
FROM (FROM initial UNION ALL BY NAME FROM accepted) GROUP BY ticker
"""

RETRAIN_GATES = f"""
SELECT ticker, coalesce(bool_or(requires_approval), false) AS requires_approval,
       max(triggered_at) FILTER (status = 'pending') AS last_pending_at,
       {hours_since("last_pending_at")} AS hours_since,
       hours_since IS NULL OR hours_since >= 6 AS cooldown_clear,
       IF(cooldown_clear, 0, 6 - hours_since) AS hours_remaining
FROM ticker_config FULL JOIN retraining_jobs USING (ticker) GROUP BY ticker
"""

RETRAIN_DECISIONS = f"""
SELECT ticker, severity, drifted_features,
       CASE WHEN requires_approval THEN 'needs_approval' WHEN hours_since < 6 THEN 'cooldown'
            ELSE 'trigger' END AS decision,
       last_pending_at, IF(decision = 'cooldown', 6 - hours_since, NULL) AS hours_remaining
FROM ({drift_sql.TICKER_DRIFT_SUMMARY}) LEFT JOIN ({RETRAIN_GATES}) USING (ticker)
"""


def successive_decisions(drifted_sql_by_hour: Mapping[int, str]) -> str:
    """Build SQL for the retraining decisions of successive runs at the given hour offsets from now.

    Each run uses its own drifted tickers and accounts for requests triggered by earlier runs.
    """
    ctes = []
    pending_jobs_sql = "SELECT ticker, triggered_at AS run_at FROM retraining_jobs WHERE status = 'pending'"
    for hours, drifted_sql in drifted_sql_by_hour.items():
        ctes.append(f"""run_{hours} AS MATERIALIZED (
            SELECT {NOW} + INTERVAL {hours} HOURS AS run_at, ticker, severity, drifted_features, drifted_count,
                   CASE WHEN requires_approval THEN 'needs_approval' WHEN age < 6 THEN 'cooldown'
                        ELSE 'trigger' END AS decision,
                   last_pending_at, IF(decision = 'cooldown', 6 - age, NULL) AS hours_remaining
            FROM ({drifted_sql}) LEFT JOIN ticker_config USING (ticker) LEFT JOIN (
                SELECT ticker, max(run_at) AS last_pending_at, {hours_since("last_pending_at")} + {hours} AS age
                FROM ({pending_jobs_sql}) GROUP BY ticker
            ) USING (ticker))""")
        pending_jobs_sql += f" UNION ALL SELECT ticker, run_at FROM run_{hours} WHERE decision = 'trigger'"
    return f"""
    WITH {", ".join(ctes)}
    SELECT *, (decision = 'trigger')::BIGINT AS request_count, 2 - request_count AS message_count
    FROM ({expand_template("FROM run_#", map(str, drifted_sql_by_hour), " UNION ALL ")})"""


DRIFT_RESPONSE_RUN = f"""
SELECT run_at,
       CASE WHEN NOT EXISTS ({BASELINE_SNAPSHOT}) THEN 'baseline_missing' WHEN NOT EXISTS ({CURRENT_SNAPSHOT}) THEN 'current_missing'
            WHEN EXISTS (FROM ({drift_sql.DRIFT_COVERAGE}) WHERE status IN ('tested', 'too_few')) THEN 'ok'
            ELSE 'no_common_tickers' END AS status,
       coalesce(sum(drifted_count), 0)::BIGINT AS alerts_created, count(ticker) AS tickers_with_drift,
       count(*) FILTER (decision = 'trigger') AS retraining_triggered,
       count(*) FILTER (decision = 'needs_approval') AS awaiting_approval,
       count(*) FILTER (decision = 'cooldown') AS in_cooldown,
       coalesce(sum(message_count), 0)::BIGINT AS messages_queued,
       (SELECT count(*) FROM model_health_alerts) + (hours + 1) * alerts_created AS logged_alerts
FROM (SELECT range AS hours, {NOW} + to_hours(range) AS run_at FROM range(2))
LEFT JOIN ({successive_decisions(dict.fromkeys((0, 1), drift_sql.TICKER_DRIFT_SUMMARY))}) USING (run_at)
GROUP BY run_at, hours
"""

REQUESTS_WITHOUT_PAYLOADS = f"""
SELECT ticker, NULL::BIGINT AS call_id, 'data_drift_detected' AS reason, severity AS drift_severity,
       drifted_features AS drift_features, {NOW} AS triggered_at, 'auto_drift_system' AS triggered_by
FROM ({RETRAIN_DECISIONS}) WHERE decision = 'trigger'
UNION ALL
SELECT DISTINCT ticker, call_id, coalesce(reason, 'manual_api_request'), 'MANUAL', NULL::VARCHAR, called_at, 'manual'
FROM control_calls WHERE call_type = 'manual_retrain'
"""

_RESPONSE_JOB_ID = expand_template(
    """CASE WHEN json_type(body, '$.#') = 'VARCHAR' THEN nullif(body ->> '$.#', '')
            WHEN json_type(body, '$.#') IN ('BIGINT', 'UBIGINT') THEN nullif(body ->> '$.#', '0') END""",
    ("job_id", "id"),
)

ATTEMPTS_WITHOUT_IDS = f"""
SELECT call_id, ticker, called_at AS triggered_at, IF(by_hand, 'manual', 'auto_drift') AS triggered_by,
       IF(by_hand, 'MANUAL', drift_severity) AS drift_severity,
       IF(accepted, coalesce({_RESPONSE_JOB_ID}, 'unknown'), NULL) AS ml_job_id, outcome AS ml_api_status,
       IF(accepted, response_body, NULL) AS ml_api_response, IF(accepted, 'pending', 'failed') AS status,
       IF(accepted, NULL, error_message) AS error_message
FROM (
    SELECT DISTINCT *, call_type = 'manual_retrain' AS by_hand, outcome = 'success' AS accepted,
           IF(json_valid(response_body), response_body, NULL) AS body
    FROM control_calls WHERE call_type IN ('auto_retrain', 'manual_retrain')
)
"""

MESSAGES_WITHOUT_PAYLOADS = f"""
WITH decisions AS MATERIALIZED ({RETRAIN_DECISIONS})
SELECT 'drift_alert' AS kind, ticker, NULL::BIGINT AS call_id, severity,
       CASE severity WHEN 'LOW' THEN '#36a64f' WHEN 'MEDIUM' THEN '#ff9900' WHEN 'HIGH' THEN '#ff6600'
                     ELSE '#ff0000' END AS color
FROM decisions
UNION ALL SELECT 'approval_request', ticker, NULL, severity, '#ff9900' FROM decisions WHERE decision = 'needs_approval'
UNION ALL SELECT 'rate_limit', ticker, NULL, severity, '#808080' FROM decisions WHERE decision = 'cooldown'
UNION ALL
SELECT IF(status = 'pending', 'retrain_started', 'retrain_error'), ticker, call_id, drift_severity,
       IF(status = 'pending', '#2eb886', '#ff0000')
FROM ({ATTEMPTS_WITHOUT_IDS}) WHERE triggered_by = 'auto_drift'
"""

RETRAINING_HISTORY = """
SELECT job_id, ticker, triggered_at, triggered_by, drift_severity, ml_job_id, status, completed_at, error_message,
       row_number() OVER (PARTITION BY ticker ORDER BY triggered_at DESC NULLS LAST, job_id)::INT AS row_no
FROM retraining_jobs QUALIFY row_no <= 20
"""

RETRAINING_TRAINING_SETS = f"""
SELECT ticker, severity, count(trade_date) AS row_count, count({expand_template("#", MONITORED_FEATURES, " + ")}) AS complete_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({RETRAIN_DECISIONS}) LEFT JOIN (FROM stock_features WHERE trade_date >= '2025-10-03') USING (ticker)
WHERE decision = 'trigger' GROUP BY ALL
"""

RETRAIN_COOLDOWN_REPLAY = """
WITH RECURSIVE chain AS (
    SELECT ticker, 1 AS trigger_no, min(detected_at) AS triggered_at
    FROM model_health_alerts WHERE detected_at IS NOT NULL GROUP BY ticker
    UNION ALL
    SELECT ticker, trigger_no + 1, min(detected_at) FROM chain JOIN model_health_alerts USING (ticker)
    WHERE detected_at >= triggered_at + INTERVAL 6 HOURS GROUP BY ticker, trigger_no
)
SELECT ticker, trigger_no, triggered_at, count(*) AS alert_count FROM chain JOIN model_health_alerts USING (ticker)
WHERE detected_at >= triggered_at AND detected_at < triggered_at + INTERVAL 6 HOURS GROUP BY ALL
"""

DRIFT_ALERT_MESSAGES = f"""
SELECT ticker, severity, drifted_count,
       array_to_string(lines[:5], chr(10)) || IF(drifted_count = 6, chr(10) || '• _...and 1 more features_', '')
           AS feature_summary
FROM ({drift_sql.TICKER_DRIFT_SUMMARY}) JOIN (
    SELECT ticker, list(printf('• *%s*: p-value=%.4f', feature, p_value) ORDER BY {drift_sql.FEATURE_ORDER}) AS lines
    FROM ({drift_sql.FEATURE_DRIFT}) WHERE drifted GROUP BY ticker
) USING (ticker)
"""
