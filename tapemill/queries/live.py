"""Tick and streaming queries. Each stream replays a stored table until all available data is processed."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.columns import BAR_VALUES, INTRADAY_KEY
from tapemill.operators import drift, ticks
from tapemill.plans.intraday import DEFAULT_PERIOD_DAYS
from tapemill.plans.intraday_files import INTERVALS
from tapemill.plans.retraining import read_decision_log
from tapemill.queries.common import AUTO_RETRAIN_SETTINGS, NOW, read_snapshot
from tapemill.schemas import FEATURE_SNAPSHOTS
from tapemill.sources.inputs import read_input
from tapemill.sources.lake import Lake
from tapemill.sources.polling import Poller, PollSchedule
from tapemill.sources.recorded import create_replay_client
from tapemill.streaming.arrivals import drain_and_stop, read_file_stream, replay
from tapemill.streaming.health import follow_model_health
from tapemill.streaming.intraday import follow_intraday, start_intraday_stream
from tapemill.streaming.sync import StreamingSync
from tapemill.streaming.ticks import (
    follow_last_price,
    follow_tick_bars,
    follow_tick_buffer,
    read_published_prices,
    tick_buffer,
)
from tapemill.workspace import create_temp_folder

NINE_MIDNIGHTS = PollSchedule(
    first=NOW - timedelta(days=8), every=timedelta(days=1), last=NOW
)

# Maps each batch's offset in hours from NOW to the predicate that selects its feature rows.
DELIVERIES = {
    0: "trade_date < DATE '2025-12-24'",
    3: "trade_date >= DATE '2025-12-24' AND trade_date < DATE '2025-12-31'",
    6: "trade_date >= DATE '2025-12-31'",
}


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "price_ticks")


def tick_ema_series(
    spark: SparkSession, data_dir: str, *, period: int = 20
) -> DataFrame:
    """Compute the EMA at each tick over its ticker's full history, regardless of length."""
    return ticks.compute_tick_ema(_read_ticks(spark, data_dir), period)


def tick_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outlier ticks per ticker, using IQR fences from approximate quartiles."""
    return ticks.count_outlier_ticks(_read_ticks(spark, data_dir))


def stream_tick_buffer(
    spark: SparkSession, data_dir: str, *, size: int = 100
) -> DataFrame:
    """Return the latest ``size`` live prices for each ticker."""
    lake = Lake.scratch(spark)
    follow_tick_buffer(
        lake, replay(_read_ticks(spark, data_dir)), size
    ).awaitTermination()
    return tick_buffer(lake)


def stream_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last published price and its change from the previous tick."""
    lake = Lake.scratch(spark)
    follow_last_price(lake, replay(_read_ticks(spark, data_dir))).awaitTermination()
    return read_published_prices(lake)


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into five-minute bars."""
    lake = Lake.scratch(spark)
    follow_tick_bars(lake, replay(_read_ticks(spark, data_dir))).awaitTermination()
    return lake.tick_bars.read()


def stream_intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetched bars and corrections, and return the resulting intraday features."""
    lake = Lake.scratch(spark)
    follow_intraday(
        lake, replay(read_input(spark, data_dir, "intraday_bars"))
    ).awaitTermination()
    return lake.intraday_features.read()


def stream_vendor_intraday(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: PollSchedule = NINE_MIDNIGHTS,
    intervals: Sequence[str] = INTERVALS,
    period_days: int = DEFAULT_PERIOD_DAYS,
) -> DataFrame:
    """Poll the recorded vendor feed and return the configured tickers' stored bars, poll timestamps and indicators."""
    lake = Lake.scratch(spark)
    client = create_replay_client(read_input(spark, data_dir, "intraday_bars"))
    poller = Poller(
        client,
        intervals,
        period_days,
        connections=spark.sparkContext.defaultParallelism,
    )
    drain_and_stop(
        start_intraday_stream(
            lake, poller, read_input(spark, data_dir, "ticker_config"), schedule
        )
    )
    bars = lake.intraday_raw.read().select(
        *INTRADAY_KEY, *BAR_VALUES, "first_polled_at", "last_polled_at"
    )
    return bars.join(
        lake.intraday_features.read().drop(*BAR_VALUES), list(INTRADAY_KEY), "left"
    )


def stream_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's alerts over a 24-hour window that slides every six hours."""
    lake = Lake.scratch(spark)
    follow_model_health(
        lake, replay(read_input(spark, data_dir, "model_health_alerts"))
    ).awaitTermination()
    return lake.health_checks.read()


def stream_sync_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current dataset into the serving table, and return serving and drift statistics per ticker."""
    sync = StreamingSync(
        Lake.scratch(spark, adopt_from=data_dir),
        read_snapshot(spark, data_dir, "baseline"),
        lambda: NOW,
    )
    sync.follow(replay(read_snapshot(spark, data_dir, "current"))).awaitTermination()
    drift_summary = drift.summarize_drift_by_ticker(sync.monitor().alerts).select(
        "ticker", "drifted_count", "severity"
    )
    serving_stats = (
        sync.lake.serving.read()
        .groupBy("ticker")
        .agg(
            F.count("*").alias("serving_rows"),
            F.max("trade_date").alias("last_date"),
            F.max_by("close_price", "trade_date").alias("last_close"),
        )
    )
    return serving_stats.join(drift_summary, "ticker", "left").fillna(
        {"drifted_count": 0}
    )


def stream_sync_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current dataset in three batches, and return the retraining decisions, requests and messages."""
    lake = Lake.scratch(spark, adopt_from=data_dir)
    landing_dir = create_temp_folder(spark, "deliveries")
    baseline = read_snapshot(spark, data_dir, "baseline")
    current = read_snapshot(spark, data_dir, "current")

    def sync_new_files(run_at: datetime) -> None:
        sync = StreamingSync(lake, baseline, lambda: run_at, AUTO_RETRAIN_SETTINGS)
        sync.follow(
            read_file_stream(spark, landing_dir, FEATURE_SNAPSHOTS)
        ).awaitTermination()

    for offset_hours, date_predicate in DELIVERIES.items():
        current.filter(date_predicate).write.mode("append").parquet(landing_dir)
        sync_new_files(NOW + timedelta(hours=offset_hours))
    return read_decision_log(lake)
