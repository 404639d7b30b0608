"""Bar ingestion queries: raw files, vendor downloads, merges and currency conversion."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.columns import BAR_VALUES, DAILY_KEY, INTRADAY_KEY, PRICES
from tapemill.operators import csv_files, sketches
from tapemill.operators.bars import deduplicate_daily_bars, parse_intraday_times
from tapemill.operators.currency import convert_to_rupees
from tapemill.plans import daily, exports, features, intraday, intraday_files
from tapemill.queries.common import (
    NOW,
    TODAY,
    clean_bars,
    build_daily_sources,
    read_restored_files,
    restore_archive,
)
from tapemill.settings import HISTORY_START
from tapemill.sources.inputs import read_input
from tapemill.sources.lake import Lake
from tapemill.sources.text_folder import read_text_folder
from tapemill.sources.vendor import BulkFeedVendor
from tapemill.workspace import materialize, new_scratch_path


def raw_files_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the per-ticker CSV files into a typed row, regardless of column order."""
    return csv_files.parse_lines(
        csv_files.ticker_files(read_restored_files(spark, data_dir))
    ).drop("has_adj_close")


def raw_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's valid lines and those dropped for invalid dates, duplicates or missing values."""
    return csv_files.audit_lines(
        csv_files.ticker_files(read_input(spark, data_dir, "raw_files"))
    )


def raw_files_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated vendor bars to one CSV file per ticker and read them back."""
    export_dir = new_scratch_path(spark, "csv-export")
    exports.export_csv_files(
        deduplicate_daily_bars(read_input(spark, data_dir, "daily_bars")).drop(
            "arrival_id"
        ),
        export_dir,
    )
    return daily.filed_bars(
        csv_files.ticker_files(read_text_folder(spark, export_dir))
    ).drop("adj_close")


def incremental_fetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range still to be fetched from the vendor for each configured ticker."""
    lines = csv_files.parse_lines(
        csv_files.key_files_by_name(read_input(spark, data_dir, "raw_files"))
    )
    return csv_files.fetch_ranges(
        read_input(spark, data_dir, "ticker_config"), lines, HISTORY_START, TODAY
    )


def daily_fetch_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new vendor bars and return the updated raw layer for the configured tickers."""
    return daily.refresh_raw_bars(
        Lake.scratch(spark),
        build_daily_sources(spark, data_dir),
        HISTORY_START,
        TODAY,
        NOW,
    )


def daily_files_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new vendor bars to the raw files, and return the action taken and file statistics per ticker."""
    return daily.update_raw_files(
        Lake.scratch(spark),
        build_daily_sources(spark, data_dir),
        HISTORY_START,
        TODAY,
        NOW,
    )


def daily_files_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layer, priced in INR, from the raw files only."""
    lake = Lake.scratch(spark)
    daily.clean_raw_files(
        lake,
        read_restored_files(spark, data_dir),
        read_input(spark, data_dir, "fx_rates"),
        NOW,
    )
    return lake.clean_bars.read()


def daily_bars_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_from: datetime = datetime(2025, 12, 24, tzinfo=UTC),
) -> DataFrame:
    """Upsert bars fetched since ``batch_from`` and return all stored bars labelled 'kept', 'inserted' or 'replaced'."""
    lake = Lake.scratch(spark)
    vendor_bars = read_input(spark, data_dir, "daily_bars")
    in_batch = F.col("fetched_at") >= F.lit(batch_from)
    features.store_arrivals(lake, vendor_bars.filter(~in_batch))
    changes = features.overwrite_bars(lake, vendor_bars.filter(in_batch))
    return (
        lake.vendor_bars.read()
        .join(changes, list(DAILY_KEY), "left")
        .fillna({"change_type": "kept"})
    )


def fx_asof_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean vendor bars with USD prices converted to INR at the FX rate as of each trade date."""
    return convert_to_rupees(
        clean_bars(spark, data_dir), read_input(spark, data_dir, "fx_rates")
    )


def vendor_intraday_download(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str = intraday.DEFAULT_INTERVAL,
    period_days: int = intraday.DEFAULT_PERIOD_DAYS,
) -> DataFrame:
    """Download each configured ticker's intraday bars for the last ``period_days`` trading sessions."""
    vendor = BulkFeedVendor(intraday=read_input(spark, data_dir, "intraday_bars"))
    bars = vendor.intraday_bars(
        read_input(spark, data_dir, "ticker_config"), interval, period_days
    )
    return bars.drop("bar_interval", "arrival_id")


def intraday_files_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each intraday CSV data line into a typed row. Rows with a timestamp are also merged into the raw layer."""
    parsed = intraday_files.read_unpartitioned_lines(
        spark, restore_archive(spark, data_dir, "intraday_files")
    )
    lines = materialize(parsed.drop("has_adj_close"), "intraday-lines")
    intraday.merge_fetched_bars(
        Lake.scratch(spark), csv_files.to_intraday_arrivals(lines)
    )
    return lines


def intraday_files_reimport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, update and reimport the intraday files, and return each stored bar with its change type."""
    lake = Lake.scratch(spark)
    raw_dir = restore_archive(spark, data_dir, "intraday_files")
    vendor = BulkFeedVendor(intraday=read_input(spark, data_dir, "intraday_bars"))
    intraday_files.import_files(lake, raw_dir)
    intraday_files.update_raw_weekly_files(
        raw_dir, read_input(spark, data_dir, "ticker_config"), vendor
    )
    changes = intraday_files.import_files(lake, raw_dir)
    bars = lake.intraday_raw.read().selectExpr(
        *INTRADAY_KEY, *PRICES, "filed_volume AS volume"
    )
    return bars.join(changes, list(INTRADAY_KEY), "left").fillna(
        {"change_type": "unchanged"}
    )


def intraday_fetch_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    later_from: datetime = datetime(2025, 12, 31, tzinfo=UTC),
) -> DataFrame:
    """Load bars fetched before ``later_from``, upsert the rest, and return the raw intraday layer."""
    lake = Lake.scratch(spark)
    vendor_bars = read_input(spark, data_dir, "intraday_bars")
    is_later = F.col("fetched_at") >= F.lit(later_from)
    for batch in (vendor_bars.filter(~is_later), vendor_bars.filter(is_later)):
        intraday.merge_fetched_bars(lake, parse_intraday_times(batch))
    return lake.intraday_raw.read().select(*INTRADAY_KEY, *BAR_VALUES)


def feed_census_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor feed's row count and approximate distinct ticker and bar counts per month."""
    return sketches.compute_monthly_counts(read_input(spark, data_dir, "daily_bars"))
