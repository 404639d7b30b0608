"""Vendor client that replays a recorded intraday feed, for backfilling or testing a polling stream."""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill import files
from tapemill.columns import INTRADAY_KEY, INTRADAY_SERIES, PRICES
from tapemill.functions.parsing import parse_wall_clock
from tapemill.workspace import create_temp_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_GROUP_BYTES = 1 << 20
_HELD_ROWS = 500_000

_VERSION = np.dtype(
    [
        ("bar_ts", "M8[us]"),
        ("known_from", "i8"),
        *((name, "f8") for name in PRICES),
        ("volume", "i8"),
        ("blank", "?"),
    ]
)

BarVersions = dict[tuple[str, str], np.ndarray]


@dataclass(frozen=True)
class ReplayClient:
    """Replays point-in-time vendor responses. Each record is visible from its ``fetched_at`` onward.

    The feed is sorted by series, bar timestamp and arrival ID. Recently read row groups are cached up to a row
    limit, so calls made in ticker order avoid repeated reads.
    """

    address: str
    _held: dict[int, tuple[int, BarVersions]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __call__(
        self, ticker: str, *, interval: str, period: str, end: datetime
    ) -> pd.DataFrame:
        """Return the latest version of each bar in the series' most recent sessions, as of ``end``."""
        bars, as_of_micros, days = (
            None,
            round(end.timestamp() * 1e6),
            int(period.removesuffix("d")),
        )
        for versions in self._versions(ticker, interval):
            if len(
                visible_versions := versions[versions["known_from"] <= as_of_micros]
            ):
                bars = _get_latest_bars(
                    (
                        visible_versions
                        if bars is None
                        else np.concatenate((bars, visible_versions))
                    ),
                    days,
                )
        if bars is None:
            return self._no_bars.copy(deep=False)
        volume = pd.arrays.IntegerArray(bars["volume"], bars["blank"])
        timestamps = pd.DatetimeIndex(bars["bar_ts"].copy(), name="bar_ts")
        return pd.DataFrame(
            {**{name: bars[name] for name in PRICES}, "volume": volume}, timestamps
        )

    @cached_property
    def _no_bars(self) -> pd.DataFrame:
        """An empty DataFrame, cached because copying one is much faster than constructing one."""
        return pd.DataFrame()

    @cached_property
    def _row_groups(self) -> list[tuple[str, str, ds.Fragment]]:
        """The feed's row groups in order, as ``(min_ticker, max_ticker, row_group)`` tuples."""
        fragments = sorted(
            ds.dataset(self.address).get_fragments(), key=lambda fragment: fragment.path
        )
        return [
            (*_get_ticker_range(row_group), row_group)
            for fragment in fragments
            for row_group in fragment.split_by_row_group()
        ]

    def _versions(self, ticker: str, interval: str) -> Iterator[np.ndarray]:
        row_groups, cache = self._row_groups, self._held
        start = bisect_left(row_groups, ticker, key=itemgetter(1))
        stop = bisect_right(row_groups, ticker, key=itemgetter(0))
        for index in range(start, stop):
            if index not in cache:
                while sum(row_count for row_count, _ in cache.values()) > _HELD_ROWS:
                    del cache[next(iter(cache))]
                rows = row_groups[index][2].to_table(use_threads=False)
                cache[index] = len(rows), _by_series(rows)
            if (versions := cache[index][1].get((ticker, interval))) is not None:
                yield versions


def create_replay_client(arrivals_df: DataFrame) -> ReplayClient:
    """Write a sorted feed to shared storage and return its client. Records with unparseable timestamps are dropped."""
    spark = arrivals_df.sparkSession
    sort_cols = [*INTRADAY_KEY, F.asc_nulls_last("arrival_id")]
    parsed_df = arrivals_df.withColumn("bar_ts", parse_wall_clock("bar_time")).dropna(
        subset=[*INTRADAY_KEY, "fetched_at"]
    )
    feed_df = parsed_df.orderBy(*sort_cols).select(
        *INTRADAY_KEY,
        *PRICES,
        F.unix_micros("fetched_at").alias("known_from"),
        # Store a null mask: NumPy has no nullable integer, and a double would lose precision on large volumes.
        F.zeroifnull("volume").alias("volume"),
        F.isnull("volume").alias("blank"),
    )
    feed_dir = create_temp_folder(spark, "recorded-feed")
    feed_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        feed_dir, "append"
    )
    return ReplayClient(files.to_arrow_uri(spark, feed_dir))


def _get_ticker_range(row_group: ds.Fragment) -> tuple[str, str]:
    """Return the min and max ticker, using Parquet footer statistics unless they were omitted for very long names."""
    stats = row_group.row_groups[0].metadata.column(0).statistics
    if stats is not None and stats.has_min_max:
        return stats.min, stats.max
    tickers = row_group.to_table(columns=["ticker"], use_threads=False)["ticker"]
    return tickers[0].as_py(), tickers[-1].as_py()


def _by_series(rows: pa.Table) -> BarVersions:
    versions = np.asarray(
        np.rec.fromarrays([rows[name].to_numpy() for name in _VERSION.names], _VERSION)
    )
    key_changed = pc.or_(
        *(pc.not_equal(rows[name][1:], rows[name][:-1]) for name in INTRADAY_SERIES)
    )
    split_indices = np.flatnonzero(key_changed.to_numpy()) + 1
    series_keys = zip(
        *(rows[name].take([0, *split_indices]).to_pylist() for name in INTRADAY_SERIES)
    )
    return dict(zip(series_keys, np.split(versions, split_indices)))


def _get_latest_bars(versions: np.ndarray, days: int) -> np.ndarray:
    """Return the latest version of each bar on the last ``days`` distinct dates. ``versions`` must be sorted."""
    timestamps = versions["bar_ts"]
    latest_indices = np.flatnonzero(np.append(timestamps[1:] != timestamps[:-1], True))
    session_dates = timestamps[latest_indices].astype("M8[D]")
    return versions[
        latest_indices[session_dates >= np.unique(session_dates)[-days:][0]]
    ]
