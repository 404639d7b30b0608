"""On-call monitoring queries: data freshness, run metrics, model health and alerts."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.operators import alerts, csv_files, health
from tapemill.plans import upkeep
from tapemill.queries.common import NOW, read_serving_table
from tapemill.sources.inputs import read_input
from tapemill.sources.lake import Lake


def _read_ticker_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ticker_config")


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_health_alerts")


def file_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each configured ticker's raw file exists and is at most 24 hours old."""
    files_df = csv_files.key_files_by_name(read_input(spark, data_dir, "raw_files"))
    return health.check_file_freshness(
        _read_ticker_config(spark, data_dir), files_df, NOW
    )


def row_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how recently the serving table's latest rows were updated."""
    return health.check_row_freshness(read_serving_table(spark, data_dir), NOW)


def health_score(
    spark: SparkSession, data_dir: str, *, store_ok: bool = True
) -> DataFrame:
    """Compute each configured ticker's health score from the time since its last sync."""
    return health.compute_health_scores(
        _read_ticker_config(spark, data_dir),
        read_serving_table(spark, data_dir),
        NOW,
        store_ok,
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency, throughput and success rate for each logged daily run."""
    return health.compute_run_metrics(read_input(spark, data_dir, "run_log"))


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker's model as drifted or stable based on alerts from the last 24 hours."""
    return alerts.model_health(
        _read_alerts(spark, data_dir), _read_ticker_config(spark, data_dir), NOW
    )


def overall_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the model status, alert count and latest alert across all tickers in the last 24 hours."""
    return alerts.compute_overall_model_health(_read_alerts(spark, data_dir), NOW)


def ticker_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard of freshness, data quality, drift and model health for each configured ticker."""
    return health.build_health_dashboard(
        _read_ticker_config(spark, data_dir),
        read_serving_table(spark, data_dir),
        _read_alerts(spark, data_dir),
        NOW,
    )


def recent_alerts(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` alerts for each ticker."""
    return alerts.get_latest_alerts_per_ticker(_read_alerts(spark, data_dir), limit)


def alert_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    feature: str | None = "sma_20",
    limit: int = 50
) -> DataFrame:
    """Return the latest alerts across all tickers, optionally filtered by ticker or feature."""
    return alerts.get_alert_feed(_read_alerts(spark, data_dir), ticker, feature, limit)


def acknowledge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply operator acknowledgements and return every alert with the ID of the call that acknowledged it, if any."""
    lake = Lake.scratch(spark, adopt_from=data_dir, log_split="month")
    acknowledged_df = upkeep.acknowledge(
        lake, read_input(spark, data_dir, "control_calls")
    )
    alerts_df = lake.alerts.read().select(
        "alert_id", "ticker", "acknowledged", "acknowledged_by", "acknowledged_at"
    )
    return alerts_df.join(
        acknowledged_df.select("alert_id", "call_id"), "alert_id", "left"
    )
