"""Buffer each ticker's latest ticks as keyed state in Spark's state store.

To limit skew, each task first reduces fixed-size chunks of its input to the latest ticks per ticker. A hot ticker
therefore shuffles only a few rows per chunk to the stateful operator, which merges them into a single buffer.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapemill import files
from tapemill.operators.ticks import filter_priced_ticks
from tapemill.schemas import to_ddl
from tapemill.sources.inputs import create_empty_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field order defines the tick sort order. Timestamps are epoch microseconds to avoid time zone conversion.
_TICK = np.dtype([("micros", np.int64), ("tick_id", np.int64), ("price", np.float64)])
_STATE = {
    "micros": "array<bigint>",
    "tick_id": "array<bigint>",
    "price": "array<double>",
}
_QUOTE = {
    "ticker": "string",
    "micros": "bigint",
    "last_price": "double",
    "previous_price": "double",
}

RUN_ROWS = 100_000


def get_latest_ticks_per_chunk(
    batches: Iterator[pd.DataFrame], size: int
) -> Iterator[pd.DataFrame]:
    """Yield each ticker's latest ``size`` distinct ticks per chunk of about ``RUN_ROWS`` rows, bounding memory use."""
    for first_batch in batches:
        chunk_batches = [first_batch]
        row_count = len(first_batch)
        while row_count < RUN_ROWS and (batch := next(batches, None)) is not None:
            chunk_batches.append(batch)
            row_count += len(batch)
        sorted_pdf = (
            pd.concat(chunk_batches).drop_duplicates().sort_values(list(_TICK.names))
        )
        yield sorted_pdf.groupby("ticker", sort=False, dropna=False).tail(size)


def buffer_ticks(ticks_df: DataFrame, size: int) -> DataFrame:
    """Keep only each ticker's latest ``size`` distinct priced ticks, by event time, in the state store.

    The output stream has one row per ticker in each micro-batch, with its last price and price change.
    """

    def update_buffer(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        buffer = (
            np.rec.fromarrays(state.get, _TICK) if state.exists else np.empty(0, _TICK)
        )
        for batch in batches:
            new_ticks = np.rec.fromarrays([batch[name] for name in _TICK.names], _TICK)
            buffer = np.unique(np.concatenate((buffer, new_ticks)))[-size:]
        state.update(tuple(buffer[name].tolist() for name in _TICK.names))
        *_, previous_price, last_price = None, *buffer["price"]
        yield pd.DataFrame(
            [(*key, buffer["micros"][-1], last_price, previous_price)],
            columns=list(_QUOTE),
        )

    valid_df = (
        filter_priced_ticks(ticks_df)
        .dropna(subset=["tick_id", "ts"])
        .withColumn("micros", F.unix_micros("ts"))
    )
    projected_df = valid_df.select("ticker", *_TICK.names)
    grouped_ticks = projected_df.mapInPandas(
        lambda batches: get_latest_ticks_per_chunk(batches, size), projected_df.schema
    ).groupBy("ticker")
    quotes_df = grouped_ticks.applyInPandasWithState(
        update_buffer,
        to_ddl(_QUOTE),
        to_ddl(_STATE),
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return _with_price_change(quotes_df)


def read_buffered_ticks(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the buffered ticks as of the last committed micro-batch. ``slot_no`` starts at 1 for the oldest tick."""
    exploded_df = _read_state_buffers(spark, checkpoint).select(
        "ticker", F.posexplode(F.arrays_zip(*_STATE)).alias("slot", "tick")
    )
    return exploded_df.selectExpr(
        "ticker",
        "slot + 1 AS slot_no",
        "tick.tick_id",
        "timestamp_micros(tick.micros) AS ts",
        "tick.price",
    )


def read_buffered_prices(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read each ticker's last price and price change from the state store."""
    price_exprs = (
        "element_at(price, -1) AS last_price",
        "try_element_at(price, -2) AS previous_price",
    )
    return _with_price_change(
        _read_state_buffers(spark, checkpoint).selectExpr(
            "ticker", "array_max(micros) AS micros", *price_exprs
        )
    )


def _read_state_buffers(spark: SparkSession, checkpoint: str) -> DataFrame:
    if not files.count(spark, f"{checkpoint}/commits", "[0-9]*"):
        return create_empty_df(spark, {"ticker": "string", **_STATE})
    return (
        spark.read.format("statestore")
        .load(checkpoint)
        .select("key.ticker", "value.groupState.*")
    )


def _with_price_change(quotes_df: DataFrame) -> DataFrame:
    price_exprs = (
        "last_price",
        "previous_price",
        "last_price - previous_price AS price_change",
    )
    return quotes_df.selectExpr(
        "ticker", "timestamp_micros(micros) AS last_ts", *price_exprs
    )
