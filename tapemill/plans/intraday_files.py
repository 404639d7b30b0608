"""Intraday CSV files: import and incrementally update the raw layer, and write the cleaned and final layers.

A series can grow without bound, so every layer is partitioned into one file per series and week, named
``<monday>_<ticker>_<interval><suffix>``. The raw layer keeps these in its ``weeks`` subfolder. They take precedence
over a series' unpartitioned ``<ticker>_<interval>_raw.csv``, which is read in splits and never modified.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.columns import BAR_VALUES, INTRADAY_KEY, INTRADAY_SERIES
from tapemill.operators import csv_files
from tapemill.operators.bars import is_complete
from tapemill.operators.csv_files import (
    CLEANED_SUFFIX,
    FINAL_SUFFIX,
    RAW_SUFFIX,
    bar_week,
    render_weekly_files,
)
from tapemill.operators.indicators import intraday_features
from tapemill.operators.keyed import anti_join_null_safe, upsert
from tapemill.operators.lookups import filter_by_tickers
from tapemill.plans.intraday import (
    DEFAULT_PERIOD_DAYS,
    merge_fetched_bars,
    warn_of_short_series,
)
from tapemill.plans.runs import run_concurrently
from tapemill.schemas import INTRADAY_BARS
from tapemill.settings import INTRADAY_INDICATORS, QualityPolicy
from tapemill.sources.inputs import create_empty_df
from tapemill.sources.lake import Lake
from tapemill.sources.text_folder import (
    read_text_folder,
    scan_text_folder,
    write_text_files,
)
from tapemill.sources.vendor import Vendor, fetch_and_materialize
from tapemill.workspace import materialize

INTERVALS = ("1m", "5m", "15m", "60m")

_BAR = [*INTRADAY_KEY, *BAR_VALUES]
_SERIES = list(INTRADAY_SERIES)


@dataclass(frozen=True)
class CsvLayers:
    """Folder paths of the raw, cleaned and final layers."""

    raw: str
    cleaned: str
    final: str


def read_unpartitioned_lines(
    spark: SparkSession, folder: str, tickers: DataFrame | None = None
) -> DataFrame:
    """Parse ``<ticker>_<interval>_raw.csv`` files of any size into typed rows, optionally filtered by ticker."""
    files = scan_text_folder(spark, folder, lambda name: name.endswith(RAW_SUFFIX))
    return csv_files.parse_splits(
        files._replace(
            splits=filter_by_tickers(
                csv_files.select_intraday_files(files.splits), tickers
            )
        )
    )


def read_raw_lines(
    spark: SparkSession, folder: str, tickers: DataFrame | None = None
) -> DataFrame:
    """Read all lines of a raw layer. Weekly line numbers are offset to sort after those of unpartitioned files."""
    weekly_files = filter_by_tickers(
        csv_files.select_weekly_files(
            read_text_folder(spark, _weekly_files_path(folder)), RAW_SUFFIX
        ),
        tickers,
    )
    weekly_lines = csv_files.parse_lines(weekly_files).withColumn(
        "line_no", F.col("line_no") + 2**32
    )
    return read_unpartitioned_lines(spark, folder, tickers).unionByName(weekly_lines)


def read_raw_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Read a raw layer's bars, including refreshed ones, as input records for the typed layers."""
    return materialize(
        csv_files.to_intraday_arrivals(read_raw_lines(spark, folder)), "filed-bars"
    )


def import_files(lake: Lake, folder: str) -> DataFrame:
    """Import a raw CSV layer into ``lake.intraday_raw`` and return the keys of the 'added' or 'revised' bars.

    Only weeks containing those bars are rewritten, so importing an unchanged folder writes nothing. Bars fetched
    directly into the lake and bars no longer present in the folder are left unchanged.
    """
    csv_bars = read_raw_arrivals(lake.spark, folder)
    stored = lake.intraday_raw.read().select(
        *INTRADAY_KEY, F.struct(*csv_bars.columns).alias("stored")
    )
    is_revised = (F.col("stored.arrival_id") <= F.col("arrival_id")) & ~F.expr(
        " AND ".join(
            f"stored.{name} <=> {name}" for name in (*BAR_VALUES, "filed_volume")
        )
    )
    change_type = F.when(F.isnull("stored"), "added").when(is_revised, "revised")
    compared = csv_bars.join(stored, list(INTRADAY_KEY), "left").withColumn(
        "change_type", change_type
    )
    changes = materialize(
        compared.dropna(subset="change_type").drop("stored"), "imported-bars"
    )
    merge_fetched_bars(lake, changes.drop("change_type"))
    return changes.select(*INTRADAY_KEY, "change_type")


def refresh_files(
    lake: Lake,
    layers: CsvLayers,
    tickers: DataFrame,
    vendor: Vendor,
    intervals: Sequence[str] = INTERVALS,
    period_days: int = DEFAULT_PERIOD_DAYS,
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Refresh every series for the given tickers and intervals, and return the keys of the fetched bars.

    A fetched bar fully replaces the stored one. Only weeks with changed bars are written, plus all later weeks
    in the final layer, so a rerun writes no files.
    """
    merged, fetched = update_raw_weekly_files(
        layers.raw, tickers, vendor, intervals, period_days
    )
    run_concurrently(
        lake.spark,
        lambda: _write_derived_layers(layers, merged),
        lambda: warn_of_short_series(lake, merged, policy),
    )
    return fetched.select(*INTRADAY_KEY)


def update_raw_weekly_files(
    folder: str,
    tickers: DataFrame,
    vendor: Vendor,
    intervals: Sequence[str] = INTERVALS,
    period_days: int = DEFAULT_PERIOD_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Upsert vendor bars into a raw layer, writing only changed weeks. Returns ``(merged bars, fetched bars)``."""
    stored = materialize(stored_bars(folder, tickers, intervals), "stored-bars")
    fetched = _download_intervals(
        vendor, _select_non_empty_tickers(tickers), intervals, period_days
    )
    merged = materialize(upsert(stored, fetched, INTRADAY_KEY), "merged-bars")
    changed_weeks = (
        anti_join_null_safe(fetched, stored, _BAR)
        .select(*_SERIES, bar_week().alias("week"))
        .distinct()
    )
    bars_to_write = (
        merged.withColumn("week", bar_week())
        .join(changed_weeks, [*_SERIES, "week"], "left_semi")
        .select(_BAR)
    )
    write_text_files(
        render_weekly_files(bars_to_write, RAW_SUFFIX, F.lit(True)),
        _weekly_files_path(folder),
    )
    return merged, fetched


def stored_bars(
    folder: str, tickers: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Read raw bars for the given tickers and intervals, keeping the last line per timestamp within a file."""
    lines = read_raw_lines(
        tickers.sparkSession, folder, _select_non_empty_tickers(tickers)
    )
    return csv_files.deduplicate_intraday_lines(
        lines.filter(F.col("bar_interval").isin(list(intervals)))
    )


def read_stored_indicators(spark: SparkSession, layers: CsvLayers) -> DataFrame:
    """Read the indicators of every bar in the final layer."""
    indicator_columns = INTRADAY_INDICATORS.columns
    files = csv_files.select_weekly_files(
        read_text_folder(spark, layers.final), FINAL_SUFFIX
    )
    return csv_files.parse_lines(files, extra_columns=indicator_columns).select(
        *INTRADAY_KEY, *indicator_columns
    )


def _write_derived_layers(layers: CsvLayers, bars: DataFrame) -> None:
    """Rewrite the cleaned files of stale weeks, and the final files from each series' first stale week onward.

    A week is stale if its cleaned file differs from its bars or its final file is missing. The cleaned files
    are written last, so the same weeks are still detected as stale after an interruption.
    """
    spark = bars.sparkSession
    cleaned_digests = read_text_folder(spark, layers.cleaned).select(
        "file_name", F.md5("csv_text").alias("digest")
    )
    final_files = read_text_folder(spark, layers.final).select(
        F.col("file_name").alias("final_name")
    )
    stale_weeks = materialize(
        render_weekly_files(bars, CLEANED_SUFFIX, is_complete())
        .join(cleaned_digests, "file_name", "left")
        .join(
            final_files,
            F.col("final_name") == csv_files.week_file_name(FINAL_SUFFIX),
            "left",
        )
        .filter("final_name IS NULL OR NOT digest <=> md5(csv_text)"),
        "stale-weeks",
    )
    first_stale_weeks = stale_weeks.groupBy(_SERIES).agg(
        F.min("week").alias("first_week")
    )
    indicators = intraday_features(
        bars.join(first_stale_weeks, _SERIES, "left_semi").filter(is_complete())
    ).drop(*BAR_VALUES)
    affected_bars = (
        bars.join(first_stale_weeks, _SERIES)
        .filter(bar_week() >= F.col("first_week"))
        .select(_BAR)
    )
    final_df = affected_bars.join(indicators, list(INTRADAY_KEY), "left")
    write_text_files(
        render_weekly_files(final_df, FINAL_SUFFIX, F.isnotnull("rsi_14")), layers.final
    )
    write_text_files(stale_weeks, layers.cleaned)


def _weekly_files_path(raw_folder: str) -> str:
    return f"{raw_folder}/weeks"


def _select_non_empty_tickers(tickers: DataFrame) -> DataFrame:
    return tickers.select("ticker").filter("ticker != ''")


def _download_intervals(
    vendor: Vendor, tickers: DataFrame, intervals: Sequence[str], period_days: int
) -> DataFrame:
    """Fetch each distinct interval once and materialize the responses. A failed interval does not block the others."""
    responses = (
        fetch_and_materialize(
            partial(vendor.intraday_bars, tickers, interval, period_days),
            f"{interval} bars",
        )
        for interval in dict.fromkeys(intervals)
    )
    fetched_dfs = [
        response.select(_BAR) for response in responses if response is not None
    ]
    bars = reduce(
        DataFrame.unionByName,
        fetched_dfs,
        create_empty_df(tickers.sparkSession, INTRADAY_BARS).select(_BAR),
    )
    return bars.withColumn("volume", F.col("volume").cast("double"))
