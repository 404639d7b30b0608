"""Compute model health for each scheduled check from a stream of alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapemill.operators.alerts import health_checks
from tapemill.operators.keyed import upsert
from tapemill.sources.lake import Lake
from tapemill.streaming.arrivals import start


def follow_model_health(
    lake: Lake,
    alerts: DataFrame,
    max_lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts a sliding-window aggregate of alerts into ``lake.health_checks``.

    The state is one small row per ticker and check. By default it never expires, so late alerts are never
    dropped. A ``max_lateness`` such as '30 days' sets a watermark that lets Spark evict older checks.
    """
    table = lake.health_checks

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        updates_df.persist()
        try:
            table.update(
                lambda existing_df: upsert(
                    existing_df, updates_df, ["ticker", "check_at"]
                ),
                table.periods_of(updates_df),
            )
        finally:
            updates_df.unpersist()

    stream_df = (
        alerts.withWatermark("detected_at", max_lateness) if max_lateness else alerts
    )
    return start(
        health_checks(stream_df),
        upsert_batch,
        lake.stream_checkpoint("model_health"),
        every,
        mode="update",
    )
