"""Market data vendors, which take a DataFrame of requests and return a DataFrame of bars."""

import logging
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import Protocol

import pandas as pd
from py4j.protocol import Py4JError
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.columns import BAR_VALUES, DAILY_KEY, INTRADAY_KEY
from tapemill.operators.bars import (
    deduplicate_daily_bars,
    deduplicate_intraday_bars,
    parse_intraday_times,
    nullify_non_finite_prices,
)
from tapemill.operators.keyed import top_n_per_group
from tapemill.operators.layouts import COLUMN_ALIASES
from tapemill.schemas import DAILY_BARS, to_ddl
from tapemill.sources.inputs import create_empty_df
from tapemill.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

MAX_DAILY_ATTEMPTS = 3

# Vendor symbol for the USD/INR exchange rate (rupees per dollar).
FX_RATE_SYMBOL = "USDINR=X"
FX_HISTORY_START_DATE = date(1900, 1, 1)

_RESPONSE_SCHEMA = {
    "ticker": "string",
    "bar_ts": "timestamp_ntz",
    "arrival_id": "bigint",
    **dict.fromkeys(BAR_VALUES, "double"),
}


class Vendor(Protocol):
    """A source of OHLCV bars. Tickers whose requests fail are omitted from the result."""

    retry_seconds: float
    """Delay between retries, in seconds."""

    def daily_bars(self, requests_df: DataFrame) -> DataFrame:
        """Return one bar per day for each ``(ticker, fetch_start, fetch_end)`` request. The end date is exclusive."""

    def intraday_bars(
        self, tickers_df: DataFrame, interval: str, period_days: int
    ) -> DataFrame:
        """Return each ticker's bars at ``interval`` for its last ``period_days`` trading sessions."""


def fetch_and_materialize(
    fetch: Callable[[], DataFrame], description: str
) -> DataFrame | None:
    """Fetch and materialize a vendor response, or return None on failure. Cluster and storage errors propagate."""
    try:
        return materialize(fetch(), "vendor-replies")
    except Py4JError:
        raise
    except Exception:
        logger.exception("The download of %s failed", description)
        return None


def download_daily_bars(
    vendor: Vendor, requests_df: DataFrame, max_attempts: int = MAX_DAILY_ATTEMPTS
) -> DataFrame:
    """Download each ticker's date range, retrying requests that fail or return no rows.

    Tickers with no data after ``max_attempts`` are omitted. Each attempt's response is materialized
    before use, so a later executor loss never repeats a download.
    """
    bars_df, pending_df = (
        create_empty_df(requests_df.sparkSession, DAILY_BARS),
        requests_df,
    )
    for attempt in range(max_attempts):
        if pending_df.isEmpty():
            break
        if attempt:
            time.sleep(vendor.retry_seconds)
        response_df = fetch_and_materialize(
            lambda: vendor.daily_bars(pending_df),
            f"daily bars (attempt {attempt + 1} of {max_attempts})",
        )
        if response_df is not None:
            bars_df, pending_df = bars_df.unionByName(response_df), pending_df.join(
                response_df, "ticker", "left_anti"
            )
    return bars_df


def download_fx_rates(spark: SparkSession, vendor: Vendor, end: date) -> DataFrame:
    """Download all daily closing FX rates before ``end``, since stored bars of any age need the rate for their date."""
    request_df = spark.range(1).select(
        F.lit(FX_RATE_SYMBOL).alias("ticker"),
        F.lit(FX_HISTORY_START_DATE).alias("fetch_start"),
        F.lit(end).alias("fetch_end"),
    )
    return download_daily_bars(vendor, request_df).selectExpr(
        "trade_date AS rate_date", "close_price AS rate"
    )


@dataclass(frozen=True)
class BulkFeedVendor:
    """A vendor backed by bulk feed tables, deduplicated to the latest version of each bar."""

    daily: DataFrame | None = None
    intraday: DataFrame | None = None
    retry_seconds: float = 0

    def daily_bars(self, requests_df: DataFrame) -> DataFrame:
        """Return the requested bars. Catalyst filters before deduplicating if the requests can be broadcast."""
        ranges_df = requests_df.selectExpr(
            "ticker AS requested", "fetch_start", "fetch_end"
        )
        in_range = F.expr(
            "ticker = requested AND trade_date >= fetch_start AND trade_date < fetch_end"
        )
        return (
            deduplicate_daily_bars(self.daily)
            .join(ranges_df, in_range, "left_semi")
            .drop("arrival_id")
        )

    def intraday_bars(
        self, tickers_df: DataFrame, interval: str, period_days: int
    ) -> DataFrame:
        """Return all bars from each ticker's last ``period_days`` distinct dates that have data at ``interval``."""
        parsed_df = parse_intraday_times(
            self.intraday.where(F.col("bar_interval") == interval)
        )
        bars_df = parsed_df.withColumn("session", F.to_date("bar_ts"))
        sessions_df = (
            bars_df.select("ticker", "session")
            .distinct()
            .join(tickers_df.select("ticker"), "ticker", "left_semi")
        )
        latest_sessions_df = top_n_per_group(
            sessions_df, ["ticker"], [F.desc("session")], period_days
        )
        return (
            deduplicate_intraday_bars(bars_df)
            .join(latest_sessions_df, ["ticker", "session"], "left_semi")
            .drop("session")
        )


@dataclass(frozen=True)
class ClientVendor:
    """A vendor that calls a client once per ticker, from up to ``connections`` concurrent tasks.

    ``client(ticker, start=, end=)`` and ``client(ticker, interval=, period=)`` return a pandas DataFrame
    indexed by time with Open, High, Low, Close and Volume columns, as most market data libraries do.
    """

    client: Callable[..., pd.DataFrame]
    connections: int = 8
    retry_seconds: float = 5

    def daily_bars(self, requests_df: DataFrame) -> DataFrame:
        """Fetch daily bars, dropping any outside the requested range so they cannot overwrite stored data."""
        responses_df = self._ask(
            requests_df.selectExpr(
                "ticker", "string(fetch_start) AS start", "string(fetch_end) AS end"
            )
        )
        bars_df = responses_df.withColumn("trade_date", F.to_date("bar_ts"))
        return (
            BulkFeedVendor(daily=bars_df)
            .daily_bars(requests_df)
            .select(*DAILY_KEY, *BAR_VALUES)
        )

    def intraday_bars(
        self, tickers_df: DataFrame, interval: str, period_days: int
    ) -> DataFrame:
        """Fetch intraday bars once per ticker, materializing the responses so reuse does not repeat the requests."""
        requests_df = tickers_df.select(
            "ticker",
            F.lit(interval).alias("interval"),
            F.lit(f"{period_days}d").alias("period"),
        )
        responses_df = materialize(
            self._ask(requests_df), "vendor-replies"
        ).withColumns(
            {
                "bar_interval": F.lit(interval),
                "volume": F.col("volume").try_cast("bigint"),
            }
        )
        return deduplicate_intraday_bars(
            nullify_non_finite_prices(
                responses_df.select(*INTRADAY_KEY, "arrival_id", *BAR_VALUES)
            )
        )

    def _ask(self, requests_df: DataFrame) -> DataFrame:
        """Call the client once per row, passing every column except ``ticker`` as a keyword argument."""
        client = self.client

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for request in (
                request for batch in batches for request in batch.to_dict("records")
            ):
                ticker = request.pop("ticker")
                try:
                    bars_pdf = _response_to_bars(ticker, client(ticker, **request))
                except Exception:
                    logger.exception("The request for %s failed", ticker)
                else:
                    yield bars_pdf

        return requests_df.repartition(self.connections, "ticker").mapInPandas(
            fetch_partition, to_ddl(_RESPONSE_SCHEMA)
        )


def parse_response(
    response_pdf: pd.DataFrame,
) -> tuple[pd.DatetimeIndex, dict[str, pd.Series]]:
    """Parse a client response into timezone-naive timestamps (including NaT) and numeric OHLCV columns."""
    headers = (
        str(header).lower() for header in response_pdf.columns.get_level_values(0)
    )
    columns_by_name = {
        COLUMN_ALIASES.get(header, header): column
        for header, (_, column) in zip(headers, response_pdf.items())
    }
    if len(columns_by_name) < len(response_pdf.columns):
        raise ValueError("The reply has two columns of one name")

    def get_numeric_column(name: str) -> pd.Series:
        column = (
            columns_by_name[name]
            if name in columns_by_name
            else pd.Series(index=response_pdf.index, dtype=float)
        )
        return (
            column
            if column.dtype.kind in "iuf"
            else pd.to_numeric(column, errors="coerce")
        )

    return pd.DatetimeIndex(response_pdf.index).tz_localize(None), {
        name: get_numeric_column(name) for name in BAR_VALUES
    }


def _response_to_bars(ticker: str, response_pdf: pd.DataFrame) -> pd.DataFrame:
    (timestamps, columns), received_ns = parse_response(response_pdf), time.time_ns()
    float_columns = {
        name: column.astype(float).to_numpy() for name, column in columns.items()
    }
    bars_pdf = pd.DataFrame({"bar_ts": timestamps, **float_columns})[timestamps.notna()]
    return bars_pdf.assign(
        ticker=ticker, arrival_id=range(received_ns, received_ns + len(bars_pdf))
    )[list(_RESPONSE_SCHEMA)]
