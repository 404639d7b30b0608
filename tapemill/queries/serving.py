"""Serving table loads and application-facing queries."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY
from tapemill.operators import lookups, market
from tapemill.operators.constraints import rejected_rows, preview_sync
from tapemill.plans import serving_database
from tapemill.plans.sync import sync_features
from tapemill.queries.common import NOW, TODAY, read_serving_table, read_snapshot
from tapemill.schemas import SERVING
from tapemill.settings import HISTORY_START
from tapemill.sources import catalog
from tapemill.sources.database import Database
from tapemill.sources.inputs import read_input
from tapemill.sources.lake import Lake
from tapemill.workspace import new_scratch_path


def serving_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the current feature dataset, upsert it into the serving table and return the updated table."""
    lake = Lake.scratch(spark, adopt_from=data_dir)
    sync_features(lake, read_snapshot(spark, data_dir, "current"), NOW)
    return lake.serving.read()


def serving_sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of what ``serving_sync`` would do, without writing any data."""
    return preview_sync(
        read_snapshot(spark, data_dir, "current"), read_serving_table(spark, data_dir)
    )


def sync_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feature rows that violate the serving table's constraints, and return each row's violations."""
    quarantine = Lake.scratch(spark).quarantine
    quarantine.replace(rejected_rows(read_snapshot(spark, data_dir, "current")))
    return quarantine.read().select("row_id", *DAILY_KEY, "violations")


def serving_database_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the serving table into the session's database, then read it back and aggregate by ticker."""
    database = Database.from_session(spark)
    database.upsert(
        read_serving_table(spark, data_dir),
        "stock_features",
        DAILY_KEY,
        series=["ticker"],
    )
    return (
        database.read(
            "stock_features",
            {name: SERVING[name] for name in (*DAILY_KEY, "close_price")},
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("row_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("close_price").alias("close_count"),
            F.sum("close_price").alias("close_sum"),
        )
    )


def serving_database_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2024, 7, 1),
    end: date = date(2025, 10, 31),
    tickers: Sequence[str] = (),
    top_count: int = 10,
    recent_count: int = 30,
) -> DataFrame:
    """Load the database's serving table and return the union of three queries against it.

    The queries fetch training data, the top tickers by return, and those tickers' recent rows for charting.
    """
    table = serving_database.get_serving_table(
        spark, serving_database.get_shared_database_url(spark)
    )
    if not table.exists():
        serving_database.create_table(table)
    serving_database.load(
        Lake.scratch(spark), table, read_serving_table(spark, data_dir)
    )
    top_returns_df = serving_database.read_top_returns(
        table, top_count, tickers=tickers
    )
    top_tickers = [ticker for (ticker,) in top_returns_df.select("ticker").collect()]
    results = {
        "training": serving_database.read_training_rows(
            table, start, end, tickers
        ).withColumn("row_no", F.lit(None)),
        "top": top_returns_df,
        "recent": serving_database.recent_rows(table, top_tickers, recent_count),
    }
    labeled_dfs = (
        df.select(F.lit(name).alias("request_name"), "row_no", *SERVING)
        for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def stored_quarter_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2025, 10, 1),
    end: date = date(2025, 12, 31),
) -> DataFrame:
    """Write the serving table partitioned by month, and filter its daily summary view by date.

    Partition pruning limits the scan to the requested quarter's files.
    """
    serving_table = Lake(spark, new_scratch_path(spark, "lake")).serving
    serving_table.replace(read_serving_table(spark, data_dir))
    return catalog.register_view(serving_table.dated(), "daily_market_summary").filter(
        F.col("trade_date").between(start, end)
    )


def training_data_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2024, 7, 1),
    end: date | None = date(2025, 10, 31),
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Return the serving rows in a date range. ``end=None`` means today, and empty ``tickers`` means all tickers."""
    return lookups.get_training_data(
        read_serving_table(spark, data_dir), start, end, tickers
    )


def trailing_training_data(
    spark: SparkSession, data_dir: str, *, days: int = 90
) -> DataFrame:
    """Return each ticker's serving rows from the last ``days`` calendar days, numbered oldest first."""
    return lookups.add_row_number_by_date(
        lookups.filter_trailing_days(read_serving_table(spark, data_dir), TODAY, days)
    )


def changed_since(
    spark: SparkSession,
    data_dir: str,
    *,
    last_sync: datetime = datetime(2025, 12, 31, tzinfo=UTC),
) -> DataFrame:
    """Return the serving rows written after a consumer's last sync."""
    return lookups.filter_changed_since(read_serving_table(spark, data_dir), last_sync)


def ticker_series(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = date(2024, 6, 3),
    limit: int | None = 100,
) -> DataFrame:
    """Return each ticker's earliest ``limit`` rows on or after ``start``."""
    return lookups.get_ticker_series(read_serving_table(spark, data_dir), start, limit)


def recent_bars(spark: SparkSession, data_dir: str, *, count: int = 30) -> DataFrame:
    """Return each ticker's latest ``count`` bars from the serving table for charting."""
    return lookups.get_recent_bars(read_serving_table(spark, data_dir), count)


def latest_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest serving row from the ``latest_stock_data`` view."""
    return catalog.register_view(
        read_serving_table(spark, data_dir), "latest_stock_data"
    )


def latest_snapshot(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Preview the latest rows of ``limit`` tickers, using the feature dataset if the serving table is empty."""
    return lookups.get_latest_snapshot(
        read_serving_table(spark, data_dir),
        read_snapshot(spark, data_dir, "current"),
        limit,
    )


def top_performers(
    spark: SparkSession, data_dir: str, *, day: date | None = None, count: int = 10
) -> DataFrame:
    """Return the top ``count`` tickers by return on ``day``, which defaults to the latest trading day."""
    return lookups.get_top_performers(read_serving_table(spark, data_dir), day, count)


def top_performers_by_day(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` tickers by return for each trading day."""
    return lookups.get_top_performers_by_day(read_serving_table(spark, data_dir), count)


def rsi_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    zones: Mapping[str, tuple[float, float]] = lookups.RSI_ZONES,
    day: date | None = None,
) -> DataFrame:
    """Return oversold and overbought RSI values for ``day``, or for all dates if it is omitted."""
    return lookups.screen_by_rsi(read_serving_table(spark, data_dir), zones, day)


def paginate_features(
    spark: SparkSession,
    data_dir: str,
    *,
    page: int = 2,
    size: int = 100,
    sort_column: str = "trade_date",
) -> DataFrame:
    """Return one page of the serving table, sorted by descending trade date by default."""
    return lookups.page(read_serving_table(spark, data_dir), page, size, sort_column)


def ticker_range_function(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2025, 10, 1),
    end: date = date(2025, 12, 15),
) -> DataFrame:
    """Call the SQL table function ``get_ticker_data`` for each critical ticker, and number the rows newest first."""
    catalog.register_range_function(read_serving_table(spark, data_dir))
    bars_df = spark.sql(
        "SELECT critical.ticker, bars.* "
        "FROM {critical} AS critical, LATERAL get_ticker_data(critical.ticker, :start, :end) AS bars",
        args={"start": start, "end": end},
        critical=read_input(spark, data_dir, "ticker_config").filter("is_critical"),
    )
    return lookups.add_row_number_by_date(bars_df, newest_first=True)


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``daily_market_summary`` view: market breadth, mean return, dispersion and maximum volume per day."""
    return catalog.register_view(
        read_serving_table(spark, data_dir), "daily_market_summary"
    )


def ticker_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    end: date = TODAY,
) -> DataFrame:
    """Compute return, risk, volume and Sharpe ratio for each ticker over a date range."""
    return market.compute_ticker_stats(read_serving_table(spark, data_dir), start, end)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for the serving table."""
    return market.compute_market_overview(read_serving_table(spark, data_dir))


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and RSI histograms for both the latest rows and the full history."""
    return market.compute_latest_and_historic_histograms(
        read_serving_table(spark, data_dir)
    )
