"""Streaming queries for live prices: recent tick buffers, last prices and bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.operators.keyed import get_latest_by_key, upsert
from tapemill.operators.ticks import (
    BAR_MINUTES,
    bar_start,
    filter_priced_ticks,
    tick_bars,
)
from tapemill.sources.lake import Lake
from tapemill.streaming.arrivals import start
from tapemill.streaming.tick_state import (
    buffer_ticks,
    read_buffered_prices,
    read_buffered_ticks,
)
from tapemill.workspace import materialize

MIN_BUFFER_SIZE = 10


def follow_tick_buffer(
    lake: Lake, ticks: DataFrame, size: int = 100, every: str | None = None
) -> StreamingQuery:
    """Buffer each ticker's latest ``size`` ticks for :func:`tick_buffer`, inserting late ticks in event-time order."""
    if size < MIN_BUFFER_SIZE:
        raise ValueError(f"A buffer holds at least {MIN_BUFFER_SIZE} ticks")

    def update_state_only(quotes_df: DataFrame, _: int) -> None:
        quotes_df.write.format("noop").mode("append").save()

    return start(
        buffer_ticks(ticks, size),
        update_state_only,
        lake.stream_checkpoint("tick_buffer"),
        every,
        "update",
    )


def tick_buffer(lake: Lake) -> DataFrame:
    """Read the buffered ticks directly from the state store. The buffer is not copied to a table."""
    return read_buffered_ticks(lake.spark, lake.stream_checkpoint("tick_buffer"))


def follow_last_price(
    lake: Lake, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the last price and price change of each ticker in a micro-batch to ``lake.price_updates``."""

    def publish_prices(quotes_df: DataFrame, batch_id: int) -> None:
        lake.price_updates.append(
            quotes_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    return start(
        buffer_ticks(ticks, 2),
        publish_prices,
        lake.stream_checkpoint("last_price"),
        every,
        "update",
    )


def current_prices(lake: Lake) -> DataFrame:
    """Read each ticker's last price from the state store, avoiding a scan of the growing update log."""
    return read_buffered_prices(lake.spark, lake.stream_checkpoint("last_price"))


def read_published_prices(lake: Lake) -> DataFrame:
    """Read each ticker's last price from the update log, as a subscriber would see it."""
    return read_prices_since(lake, 0).drop("batch_id")


def read_prices_since(lake: Lake, batch_id: int) -> DataFrame:
    """Read each ticker's latest update from ``batch_id`` on, so a subscriber can catch up. Skips older folders."""
    return get_latest_by_key(
        lake.price_updates.between(batch_id), ["ticker"], "batch_id"
    )


def follow_tick_bars(
    lake: Lake, ticks: DataFrame, minutes: int = BAR_MINUTES, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``lake.tick_bars``, handling arbitrarily late and duplicate ticks.

    Ticks are partitioned by hour, and each micro-batch recomputes only the affected bars from their partitions.
    Deduplicating in the state store instead would require retaining every tick ID indefinitely.
    """
    if minutes < 1 or 60 % minutes:
        raise ValueError("Bars must divide the hour")
    bar_key = ["ticker", "bar_start"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        priced_df = filter_priced_ticks(batch_df)
        lake.ticks.append(priced_df, batch_id)
        hour_partitions = lake.ticks.periods_of(priced_df)
        affected_keys_df = priced_df.select(
            "ticker", bar_start(minutes).alias("bar_start")
        ).distinct()
        affected_ticks_df = (
            lake.ticks.read(hour_partitions)
            .withColumn("bar_start", bar_start(minutes))
            .join(affected_keys_df, bar_key, "left_semi")
        )
        bars_df = materialize(tick_bars(affected_ticks_df, minutes), "tick-bars")
        lake.tick_bars.update(
            lambda existing_df: upsert(existing_df, bars_df, bar_key), hour_partitions
        )

    return start(ticks, process_batch, lake.stream_checkpoint("tick_bars"), every)
