"""Dataset exports for consumers outside the lake."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY
from tapemill.functions.numeric import finite_or_null
from tapemill.operators.bars import repartition_by_ticker, clean_daily_bars
from tapemill.operators.csv_files import RAW_SUFFIX, render_files
from tapemill.operators.drift import summarize_features
from tapemill.operators.layouts import to_modeller_names
from tapemill.operators.lookups import filter_by_tickers
from tapemill.plans.features import rupee_features
from tapemill.settings import DAILY_INDICATORS, IndicatorConfig
from tapemill.sources.baseline import freeze_baseline
from tapemill.sources.dataset import Dataset
from tapemill.sources.lake import TRADE_YEAR_PARTITION
from tapemill.sources.text_folder import write_text_folder


def export_for_modellers(
    raw_bars: DataFrame,
    rates: DataFrame,
    tickers: Sequence[str] | DataFrame,
    start: date,
    end: date,
    path: str,
    indicators: IndicatorConfig = DAILY_INDICATORS,
) -> DataFrame:
    """Compute features and write the range ``[start, end)`` to a new folder, using the modellers' column names.

    The date filter is applied after the indicators are computed over the full history. Returns the exported
    rows with the library's column names.
    """
    bars = repartition_by_ticker(
        filter_by_tickers(clean_daily_bars(raw_bars), tickers),
        filter_by_tickers(raw_bars, tickers),
    )
    features = rupee_features(bars, rates, indicators).drop("currency")
    trade_date = F.col("trade_date")
    export_df = features.filter(
        (trade_date >= F.lit(start)) & (trade_date < F.lit(end))
    ).toDF(*to_modeller_names(features.columns))
    export_df.write.mode("errorifexists").parquet(path)
    return (
        raw_bars.sparkSession.read.schema(export_df.schema)
        .parquet(path)
        .toDF(*features.columns)
    )


def export_by_year(dataset: DataFrame, path: str) -> DataFrame:
    """Export a dataset partitioned by year, overwriting any previous export, and return its manifest."""
    export = Dataset(dataset.sparkSession, path, TRADE_YEAR_PARTITION, DAILY_KEY)
    export.replace(dataset)
    return (
        export.read()
        .groupBy(F.year("trade_date").alias("trade_year"), "ticker")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trade_date").alias("date_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.min(finite_or_null("close_price")).alias("min_close"),
            F.max(finite_or_null("close_price")).alias("max_close"),
        )
    )


def export_csv_files(df: DataFrame, folder: str, suffix: str = RAW_SUFFIX) -> int:
    """Write a daily layer to a new folder as one ``<ticker><suffix>`` file per ticker, and return the file count."""
    return write_text_folder(render_files(df, suffix), folder)


def create_baseline(dataset: DataFrame, path: str) -> DataFrame:
    """Snapshot a dataset as a drift baseline and return a summary of the snapshot's key features."""
    return summarize_features(freeze_baseline(dataset, path))
