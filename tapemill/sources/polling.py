"""Spark data source that polls a vendor client. Partitions are groups of tickers and stream offsets are poll times."""

import json
import logging
import sys
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from tapemill import files
from tapemill.columns import PRICES
from tapemill.schemas import to_ddl
from tapemill.sources.vendor import parse_response
from tapemill.workspace import create_temp_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

POLLED_BARS_SCHEMA = {
    "ticker": "string",
    "bar_interval": "string",
    "polled_at": "timestamp",
    "bar_ts": "timestamp_ntz",
    **dict.fromkeys(PRICES, "double"),
    "volume": "bigint",
}


@dataclass(frozen=True)
class PollSchedule:
    """A fixed-interval schedule from ``first`` to ``last`` inclusive, or unbounded if ``last`` is None.

    The interval ``every`` is truncated to whole seconds.
    """

    first: datetime
    every: timedelta
    last: datetime | None = None

    def __post_init__(self) -> None:
        if self.every < timedelta(seconds=1):
            raise ValueError("Polls must be at least a second apart")

    def between(self, start: int, end: int) -> range:
        """Return the poll times in ``[start, end)``. All values are epoch seconds."""
        stop = min(end, int(self.last.timestamp()) + 1) if self.last else end
        poll_times = range(
            int(self.first.timestamp()), stop, int(self.every.total_seconds())
        )
        return poll_times[bisect_left(poll_times, start) :]


@dataclass(frozen=True)
class Poller:
    """A vendor client with its per-ticker request parameters and maximum number of concurrent tasks.

    ``client(ticker, interval=, period=, end=)`` returns the latest trading sessions as of ``end``, as a pandas
    DataFrame indexed by time with Open, High, Low, Close and Volume columns. Each series is requested once per poll;
    a failed request or empty response skips only that series.
    """

    client: Callable[..., pd.DataFrame]
    intervals: Sequence[str]
    period_days: int
    connections: int = 8

    def replies(
        self, ticker_file: str, poll_times: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch bars for each ticker in ``ticker_file``, for every interval and poll time. Runs in a Spark task."""
        tickers = (
            name
            for batch in ds.dataset(ticker_file).to_batches()
            for name in batch["ticker"].to_pylist()
        )
        for ticker in tickers:
            for interval, epoch_seconds in product(
                dict.fromkeys(self.intervals), poll_times
            ):
                polled_at = datetime.fromtimestamp(epoch_seconds, UTC)
                try:
                    response = self.client(
                        ticker,
                        interval=interval,
                        period=f"{self.period_days}d",
                        end=polled_at,
                    )
                    bar_batches = (
                        []
                        if response.empty
                        else [
                            _response_to_record_batch(
                                response, ticker, interval, polled_at
                            )
                        ]
                    )
                except Exception:
                    logger.exception(
                        "The poll of %s for %s bars of %s failed",
                        polled_at,
                        interval,
                        ticker,
                    )
                else:
                    yield from bar_batches


def read_single_poll(
    poller: Poller, tickers_df: DataFrame, polled_at: datetime
) -> DataFrame:
    """Read the bars from a single poll. Every evaluation calls the client again, so materialize the result."""
    return tickers_df.sparkSession.read.format(
        _register_data_source(poller, tickers_df)
    ).load(at=int(polled_at.timestamp()))


def read_poll_stream(
    poller: Poller,
    tickers_df: DataFrame,
    schedule: PollSchedule,
    checkpoint_dir: str,
    polls_per_batch: int,
) -> DataFrame:
    """Stream the bars from each scheduled poll. A lagging stream runs up to ``polls_per_batch`` per micro-batch."""
    spark = tickers_df.sparkSession
    format_name = _register_data_source(poller, tickers_df, schedule)
    return spark.readStream.format(format_name).load(
        planned=_read_last_offset(spark, checkpoint_dir), polls=polls_per_batch
    )


def _register_data_source(
    poller: Poller, tickers_df: DataFrame, schedule: PollSchedule | None = None
) -> str:
    """Register a poller as a data source and return its format name. Tasks read tickers from files, not the driver."""
    spark = tickers_df.sparkSession
    format_name = f"vendor_{uuid.uuid4().hex}"
    schema_ddl = to_ddl(POLLED_BARS_SCHEMA)
    tickers_dir = create_temp_folder(spark, "polled-tickers")
    valid_tickers_df = tickers_df.select("ticker").where("ticker != ''")
    sorted_df = (
        valid_tickers_df.repartition(poller.connections, "ticker")
        .distinct()
        .sortWithinPartitions("ticker")
    )
    sorted_df.write.parquet(tickers_dir, "append")
    ticker_files = [
        files.to_arrow_uri(spark, f"{tickers_dir}/{file}")
        for file in files.matching(spark, tickers_dir, "*.parquet")
    ]

    class VendorSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return schema_ddl

        def reader(self, schema: StructType) -> DataSourceReader:
            return _PollReader(poller, ticker_files, int(self.options["at"]))

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _PollStreamReader(
                poller,
                ticker_files,
                schedule,
                int(self.options["planned"]),
                int(self.options["polls"]),
            )

    spark.dataSource.register(VendorSource)
    return format_name


@dataclass
class _PollReader(DataSourceReader):
    poller: Poller
    groups: Sequence[str]
    at: int

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(ticker_file) for ticker_file in self.groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.poller.replies(partition.value, [self.at])


@dataclass
class _PollStreamReader(DataSourceStreamReader):
    """Offsets are exclusive upper bounds on poll time, in epoch seconds, so they stay valid if the schedule changes."""

    poller: Poller
    groups: Sequence[str]
    schedule: PollSchedule
    planned: int
    polls_per_batch: int

    def initialOffset(self) -> dict:
        return {"until": 0}

    def latestOffset(self) -> dict:
        if due_polls := self.schedule.between(self.planned, int(time.time()) + 1)[
            : self.polls_per_batch
        ]:
            self.planned = due_polls[-1] + 1
        return {"until": self.planned}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        poll_times = self.schedule.between(start["until"], end["until"])
        return [
            InputPartition((ticker_file, poll_times)) for ticker_file in self.groups
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.poller.replies(*partition.value)


def _read_last_offset(spark: SparkSession, checkpoint_dir: str) -> int:
    """Read the stream's last offset from its checkpoint.

    After a restart, Spark requests a Python source's next offset without passing it the previous one.
    """
    batch_ids = [
        int(name)
        for name in files.matching(spark, f"{checkpoint_dir}/offsets", "[0-9]*")
        if name.isdigit()
    ]
    if not batch_ids:
        return 0
    return json.loads(
        spark.read.text(f"{checkpoint_dir}/offsets/{max(batch_ids)}").tail(1)[0].value
    )["until"]


def _response_to_record_batch(
    response: pd.DataFrame, ticker: str, interval: str, polled_at: datetime
) -> pa.RecordBatch:
    """Convert a response to a ``POLLED_BARS_SCHEMA`` batch, keeping the last row for duplicate timestamps."""
    timestamps, values = parse_response(response)
    float_values = {
        name: column.to_numpy(float, na_value=np.nan) for name, column in values.items()
    }
    fits_int64 = np.abs(float_values["volume"]) < 2**63
    columns = [
        *(
            pa.repeat(pa.scalar(value, pa.string()), len(timestamps))
            for value in (ticker, interval)
        ),
        pa.repeat(pa.scalar(polled_at, pa.timestamp("us", "UTC")), len(timestamps)),
        pa.array(timestamps.to_numpy().astype("M8[us]")),
        *(pa.array(float_values[name], from_pandas=True) for name in PRICES),
        pc.if_else(
            fits_int64,
            pa.array(values["volume"]).cast(pa.int64(), safe=False),
            pa.scalar(None, pa.int64()),
        ),
    ]
    return pa.record_batch(columns, list(POLLED_BARS_SCHEMA)).filter(
        timestamps.notna() & ~timestamps.duplicated(keep="last")
    )
