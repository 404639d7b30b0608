"""Explicit schemas of the input and stored tables, as ``column: Spark SQL type``. Schema inference is not used."""

from collections.abc import Mapping

from tapemill.columns import FEATURES, PRICES

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark readers accept."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


_DAILY_KEY_FIELDS = {"ticker": "string", "trade_date": "date"}
_PRICE_FIELDS = dict.fromkeys(PRICES, "double")
_AUDIT_FIELDS = {"created_at": "timestamp", "updated_at": "timestamp"}

DAILY_ARRIVALS = {
    "arrival_id": "bigint",
    **_DAILY_KEY_FIELDS,
    **_PRICE_FIELDS,
    "volume": "bigint",
    "fetched_at": "timestamp",
}

VENDOR_BARS = {
    **_DAILY_KEY_FIELDS,
    "arrival_id": "bigint",
    **_PRICE_FIELDS,
    "volume": "bigint",
}

DAILY_BARS = {**_DAILY_KEY_FIELDS, **_PRICE_FIELDS, "volume": "double"}

RAW_BARS = {**DAILY_BARS, "adj_close": "double", "origin": "string"}

INTRADAY_ARRIVALS = {
    "arrival_id": "bigint",
    "ticker": "string",
    "bar_interval": "string",
    "bar_time": "string",
    **_PRICE_FIELDS,
    "volume": "bigint",
    "fetched_at": "timestamp",
}

INTRADAY_BARS = {
    "ticker": "string",
    "bar_interval": "string",
    "bar_ts": "timestamp_ntz",
    "arrival_id": "bigint",
    **_PRICE_FIELDS,
    "volume": "bigint",
}

INTRADAY_RAW = {
    **INTRADAY_BARS,
    "filed_volume": "double",
    "first_polled_at": "timestamp",
    "last_polled_at": "timestamp",
}

INTRADAY_CHECKPOINTS = {
    "ticker": "string",
    "bar_interval": "string",
    "bar_ts": "timestamp_ntz",
    "mark": "struct<bar_ts:timestamp_ntz,lead_from:timestamp_ntz,gains:double,moves:double,rsi:double>",
}

RAW_FILES = {"file_name": "string", "modified_at": "timestamp", "csv_text": "string"}

PARSED_FILES = {"ticker": "string", "modified_at": "timestamp", "size": "bigint"}

DAILY_INPUTS = {"period": "string", "checksum": "bigint"}

FX_RATES = {"rate_date": "date", "rate": "double"}

TICKS = {"tick_id": "bigint", "ticker": "string", "ts": "timestamp", "price": "double"}

FEATURE_SNAPSHOTS = {
    "row_id": "bigint",
    "snapshot_name": "string",
    **DAILY_BARS,
    **dict.fromkeys(FEATURES, "double"),
    "adj_close": "double",
}

STREAMED_FEATURES = {
    **FEATURE_SNAPSHOTS,
    "batch_id": "bigint",
    "received_at": "timestamp",
}

SERVING = {
    **_DAILY_KEY_FIELDS,
    **dict.fromkeys(PRICES, "decimal(12,2)"),
    "volume": "bigint",
    "daily_return": "decimal(10,6)",
    "sma_20": "decimal(12,2)",
    "sma_50": "decimal(12,2)",
    "rsi_14": "decimal(6,2)",
    "macd": "decimal(12,4)",
    "volatility": "decimal(10,6)",
    **_AUDIT_FIELDS,
    "adj_close": "decimal(12,2)",
}

ALERTS = {
    "alert_id": "bigint",
    "ticker": "string",
    "feature": "string",
    "p_value": "double",
    "statistic": "double",
    "alpha": "double",
    "baseline_sample_size": "int",
    "current_sample_size": "int",
    "detected_at": "timestamp",
    "drift_score": "decimal(5,4)",
    "severity": "string",
    "psi": "decimal(6,4)",
    "acknowledged": "boolean",
    "acknowledged_by": "string",
    "acknowledged_at": "timestamp",
}

JOBS = {
    "job_id": "bigint",
    "ticker": "string",
    "triggered_at": "timestamp",
    "triggered_by": "string",
    "drift_severity": "string",
    "ml_job_id": "string",
    "ml_api_status": "string",
    "ml_api_response": "string",
    "completed_at": "timestamp",
    "status": "string",
    "error_message": "string",
}

CALLS = {
    "call_id": "bigint",
    "ticker": "string",
    "call_type": "string",
    "called_at": "timestamp",
    "caller": "string",
    "reason": "string",
    "drift_severity": "string",
    "outcome": "string",
    "response_body": "string",
    "error_message": "string",
}

POLICIES = {
    "ticker": "string",
    "auto_retrain_enabled": "boolean",
    "requires_approval": "boolean",
    "drift_threshold": "decimal(4,3)",
    "psi_threshold": "decimal(4,3)",
    "min_retrain_interval_hours": "int",
    "last_retrain_at": "timestamp",
    "is_critical": "boolean",
    "enabled": "boolean",
    **_AUDIT_FIELDS,
}

POLICY_SETTINGS = {
    name: dtype
    for name, dtype in POLICIES.items()
    if name not in ("ticker", *_AUDIT_FIELDS)
}

POLICY_CHANGES = {
    "change_id": "bigint",
    "ticker": "string",
    "changed_at": "timestamp",
    **POLICY_SETTINGS,
    "drift_threshold": "double",
    "psi_threshold": "double",
}

DECISIONS = {
    "run_at": "timestamp",
    "ticker": "string",
    "severity": "string",
    "drifted_features": "string",
    "decision": "string",
    "last_pending_at": "timestamp",
    "hours_remaining": "double",
}

RUN_LOG = {
    "run_id": "string",
    "ticker": "string",
    "succeeded": "boolean",
    "row_count": "bigint",
    "started_at": "timestamp",
    "finished_at": "timestamp",
}

PRICE_UPDATES = {
    "ticker": "string",
    "last_ts": "timestamp",
    "last_price": "double",
    "previous_price": "double",
    "price_change": "double",
    "batch_id": "bigint",
}

TICK_BARS = {
    "ticker": "string",
    "bar_start": "timestamp",
    **_PRICE_FIELDS,
    "tick_count": "bigint",
}

HEALTH_CHECKS = {
    "ticker": "string",
    "check_at": "timestamp",
    "alert_count": "bigint",
    "critical_count": "bigint",
    "latest_detected_at": "timestamp",
}

INPUT_TABLES = {
    "daily_bars": DAILY_ARRIVALS,
    "intraday_bars": INTRADAY_ARRIVALS,
    "raw_files": RAW_FILES,
    "fx_rates": FX_RATES,
    "price_ticks": TICKS,
    "feature_snapshots": FEATURE_SNAPSHOTS,
    "stock_features": SERVING,
    "model_health_alerts": ALERTS,
    "retraining_jobs": JOBS,
    "control_calls": CALLS,
    "ticker_config": POLICIES,
    "run_log": RUN_LOG,
    "intraday_files": RAW_FILES,
    "config_changes": POLICY_CHANGES,
}
