"""Scheduled daily pipeline: ingest per-ticker raw files and new vendor bars, clean them and compute features.

The CSV files are the raw layer. ``lake.raw_bars`` only caches their parsed rows, so a file is not parsed
again until it changes.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY
from tapemill.operators import csv_files, health, quality
from tapemill.operators.bars import (
    repartition_by_ticker,
    filter_complete_bars,
    is_complete,
)
from tapemill.operators.currency import convert_to_rupees
from tapemill.operators.keyed import find_changed_keys
from tapemill.operators.lookups import filter_by_tickers
from tapemill.plans.daily_changes import (
    begin_refresh,
    filter_from_date,
    record_pending_change,
    compute_input_checksums,
)
from tapemill.plans.features import publish_warnings, update_features
from tapemill.plans.runs import run_id, run_concurrently
from tapemill.schemas import DAILY_BARS, PARSED_FILES
from tapemill.settings import IndicatorConfig, QualityPolicy, Settings
from tapemill.sources.inputs import create_empty_df
from tapemill.sources.lake import Lake
from tapemill.sources.text_folder import find_files, read_text_folder, write_text_files
from tapemill.sources.vendor import Vendor, download_daily_bars
from tapemill.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sources:
    """Inputs to a run: distinct tickers, the raw file folder, the data vendor and exchange rates."""

    tickers: DataFrame
    folder: str
    vendor: Vendor
    rates: DataFrame

    def ticker_files(self) -> DataFrame:
        """Read the current raw files for the run's tickers."""
        files = read_text_folder(self.tickers.sparkSession, self.folder)
        return filter_by_tickers(csv_files.ticker_files(files), self.tickers)


@dataclass(frozen=True)
class RunReport:
    """Summary of a daily run. Per-ticker outcomes are recorded in the run log."""

    processed_count: int
    failed_count: int
    feature_rows: int

    @property
    def success(self) -> bool:
        """Whether any ticker was processed."""
        return self.processed_count > 0


def filed_bars(ticker_files: DataFrame) -> DataFrame:
    """Parse raw files into deduplicated bars with adjusted close, including incomplete bars."""
    return csv_files.deduplicate_daily_lines(
        csv_files.parse_lines(ticker_files)
    ).select(*DAILY_BARS, "adj_close")


def download_missing_bars(
    tickers: DataFrame, vendor: Vendor, stored_bars: DataFrame, start: date, end: date
) -> DataFrame:
    """Download each ticker's bars after its last stored date, up to ``end`` (exclusive)."""
    requests = csv_files.fetch_ranges(tickers, stored_bars, start, end).filter(
        "needs_fetch"
    )
    return download_daily_bars(vendor, materialize(requests, "fetch-ranges"))


def refresh_raw_bars(
    lake: Lake, sources: Sources, start: date, end: date, now: datetime
) -> DataFrame:
    """Append new vendor bars to the raw files and return all bars for the run's tickers.

    Only files for tickers with new bars are written, with their modification time set to ``now``. Vendor data
    never overwrites a stored bar, and a rerun fetches nothing. Files are written first, so after an
    interrupted run they are detected as changed and parsed again.
    """
    merged_bars, fetched_bars = _fetch_and_merge_bars(lake, sources, start, end)
    record_pending_change(lake, fetched_bars)
    _store_fetched_bars(lake, sources, merged_bars, fetched_bars, now)
    return filter_by_tickers(lake.raw_bars.read(), sources.tickers).drop("adj_close")


def update_raw_files(
    lake: Lake, sources: Sources, start: date, end: date, now: datetime
) -> DataFrame:
    """Incrementally update the raw files and report the action taken and resulting file state per ticker.

    ``file_action`` is 'updated' or 'created' if bars were fetched, otherwise 'unchanged' or 'absent'.
    """
    tickers = sources.tickers.select("ticker").filter("ticker != ''")
    file_names = tickers.select(
        F.concat("ticker", F.lit(csv_files.RAW_SUFFIX)).alias("file_name")
    )

    def list_existing_files() -> DataFrame:
        return materialize(
            csv_files.key_files_by_name(find_files(file_names, sources.folder)),
            "file-times",
        )

    had_file = list_existing_files().select("ticker", F.lit(True).alias("had_file"))
    previously_fetched = lake.raw_bars.read().filter("origin = 'fetched'")
    watermarks = materialize(
        previously_fetched.groupBy("ticker").agg(F.max("trade_date").alias("old")),
        "earlier-fetches",
    )
    fetched_bars = (
        refresh_raw_bars(lake, sources, start, end, now)
        .filter("origin = 'fetched'")
        .join(watermarks, "ticker", "left")
    )
    fetch_counts = fetched_bars.groupBy("ticker").agg(
        F.expr("count_if(old IS NULL OR trade_date > old) AS fetched_bars")
    )

    file_stats = materialize(
        csv_files.file_contents(csv_files.parse_lines(sources.ticker_files())),
        "file-contents",
    )
    freshness = health.check_file_freshness(
        tickers, list_existing_files(), now
    ).selectExpr("ticker", "status AS freshness")
    report = csv_files.fetch_ranges(tickers, file_stats, start, end)
    for ticker_stats in (had_file, fetch_counts, file_stats, freshness):
        report = report.join(ticker_stats, "ticker", "left")
    count_columns = ["fetched_bars", "data_lines", "complete_lines", "adjusted_lines"]
    action_expr = "IF(fetched_bars > 0, IF(had_file, 'updated', 'created'), IF(had_file, 'unchanged', 'absent'))"
    return report.fillna(0, count_columns).selectExpr(
        "ticker",
        f"{action_expr} AS file_action",
        *count_columns,
        "last_stored_date",
        "last_close",
        "needs_fetch",
        "freshness",
    )


def clean_raw_files(
    lake: Lake,
    files: DataFrame,
    rates: DataFrame,
    now: datetime,
    policy: QualityPolicy = QualityPolicy(),
) -> None:
    """Rebuild the cleaned layer for the tickers in the given raw files, without downloading anything.

    The vendor provides no adjusted close, so incrementally fetched bars count as complete without one.
    """
    ticker_files = csv_files.ticker_files(files)
    daily_lines = csv_files.deduplicate_daily_lines(csv_files.parse_lines(ticker_files))
    fetched_keys = (
        lake.raw_bars.read().filter("origin = 'fetched'").select(*DAILY_KEY, "origin")
    )
    is_valid = csv_files.is_complete_line() | (is_complete() & F.isnotnull("origin"))
    complete_lines = daily_lines.join(fetched_keys, list(DAILY_KEY), "left").filter(
        is_valid
    )
    bars = repartition_by_ticker(
        materialize(complete_lines.select(*DAILY_BARS, "adj_close"), "filed-bars")
    )
    record_pending_change(lake)
    run_concurrently(
        lake.spark,
        lambda: lake.clean_bars.replace_groups(
            ticker_files.select("ticker"), convert_to_rupees(bars, rates)
        ),
        lambda: _publish_quality_warnings(lake, bars, ticker_files, now, policy),
    )


def refresh(
    lake: Lake, sources: Sources, now: datetime, settings: Settings = Settings()
) -> RunReport:
    """Write the raw, cleaned and feature layers, and log each ticker's outcome.

    A ticker without bars is logged as failed and does not block the others. If no ticker has bars, the feature
    dataset is left unchanged. Downstream layers are built concurrently with the raw file writes; after an
    interruption, the next run fetches any bars missing from the files and rebuilds those layers.

    Bars are converted and compared only from the first period with a new bar or rate. An edited file or a change
    in tickers or settings triggers a full refresh; if nothing has changed, no layer is recomputed.
    """
    started_at = datetime.now(UTC)
    tickers = sources.tickers.select("ticker")
    merged_bars, fetched_bars = _fetch_and_merge_bars(
        lake, sources, settings.start_date, settings.fetch_end(now.date())
    )
    raw_bars = filter_by_tickers(merged_bars, tickers).drop("adj_close")

    def log_run(features: DataFrame) -> RunReport:
        return _log_run(
            lake,
            health.compute_ticker_outcomes(tickers, raw_bars, features),
            run_id(now),
            started_at,
        )

    def publish_cleaning_warnings() -> None:
        publish_warnings(
            lake.quality_warnings,
            quality.build_cleaning_warnings(
                repartition_by_ticker(bars, merged_bars), settings.quality
            ),
        )

    bars = filter_complete_bars(raw_bars)
    checksums = compute_input_checksums(lake, tickers, sources.rates, settings)
    if raw_bars.isEmpty():
        record_pending_change(lake)
        publish_cleaning_warnings()
        return log_run(create_empty_df(lake.spark, DAILY_BARS))
    if since := begin_refresh(lake, checksums, fetched_bars, bars, sources.rates):
        run_concurrently(
            lake.spark,
            lambda: _write_layers(lake, sources, bars, settings.indicators, since),
            lambda: _store_fetched_bars(lake, sources, merged_bars, fetched_bars, now),
            publish_cleaning_warnings,
        )
    report, _ = run_concurrently(
        lake.spark,
        lambda: log_run(lake.features.read()),
        lambda: lake.daily_inputs.replace(checksums),
    )
    return report


def _write_layers(
    lake: Lake,
    sources: Sources,
    bars: DataFrame,
    indicators: IndicatorConfig,
    since: date,
) -> None:
    tickers = sources.tickers.select("ticker")
    clean_table = lake.clean_bars
    changed_dates = None
    converted_bars = convert_to_rupees(
        repartition_by_ticker(filter_from_date(bars, since)), sources.rates
    )
    if clean_table.exists():
        changed_dates = find_changed_keys(
            filter_by_tickers(filter_from_date(clean_table.read(), since), tickers),
            converted_bars,
            "trade_date",
        )
    clean_table.replace_groups(tickers, converted_bars, changed_dates)
    update_features(
        lake,
        filter_by_tickers(clean_table.read(), tickers).select(*DAILY_BARS, "currency"),
        indicators,
        since,
    )


def _fetch_and_merge_bars(
    lake: Lake, sources: Sources, start: date, end: date
) -> tuple[DataFrame, DataFrame]:
    """Fetch new vendor bars and return (all raw bars including the new ones, new bars only)."""
    _parse_changed_files(lake, sources)
    stored_bars = lake.raw_bars.read()
    fetched_bars = download_missing_bars(
        sources.tickers, sources.vendor, stored_bars, start, end
    ).withColumn("origin", F.lit("fetched"))
    return stored_bars.unionByName(fetched_bars, allowMissingColumns=True), fetched_bars


def _store_fetched_bars(
    lake: Lake,
    sources: Sources,
    merged_bars: DataFrame,
    fetched_bars: DataFrame,
    now: datetime,
) -> None:
    updated_tickers = fetched_bars.select("ticker").filter("ticker != ''").distinct()
    rendered_files = csv_files.render_files(
        filter_by_tickers(merged_bars.drop("origin"), updated_tickers)
    )
    file_count = write_text_files(
        rendered_files.withColumn("modified_at", F.lit(now)), sources.folder
    )
    bar_count = lake.raw_bars.append(fetched_bars)
    if file_count:
        lake.parsed_files.replace_groups(
            updated_tickers,
            filter_by_tickers(sources.ticker_files(), updated_tickers).select(
                *PARSED_FILES
            ),
        )
    logger.info("Fetched %d bars into %d files", bar_count, file_count)


def _parse_changed_files(lake: Lake, sources: Sources) -> None:
    """Sync ``lake.raw_bars`` with new, modified or deleted files, detected by modification time and size."""
    files = sources.ticker_files()
    changed_tickers = sources.tickers.select("ticker")
    if lake.parsed_files.exists():
        parsed_files = filter_by_tickers(lake.parsed_files.read(), sources.tickers)
        changed_tickers = materialize(
            find_changed_keys(parsed_files, files.select(*PARSED_FILES), "ticker"),
            "changed-files",
        )
        if changed_tickers.isEmpty():
            return
        files = filter_by_tickers(files, changed_tickers)
        # Use a literal lower bound so the scan skips older files without opening them.
        min_modified_micros = (
            files.agg(F.min(F.unix_micros("modified_at"))).first()[0] or 0
        )
        files = files.filter(
            F.col("modified_at") >= F.timestamp_micros(F.lit(min_modified_micros))
        )
    fetched_keys = filter_by_tickers(
        lake.raw_bars.read().filter("origin = 'fetched'"), changed_tickers
    ).select(*DAILY_KEY, "origin")
    bars = (
        filed_bars(files)
        .join(fetched_keys, list(DAILY_KEY), "left")
        .fillna({"origin": "stored"})
    )
    record_pending_change(lake)
    lake.raw_bars.replace_groups(changed_tickers, bars)
    lake.parsed_files.replace_groups(changed_tickers, files.select(*PARSED_FILES))


def _publish_quality_warnings(
    lake: Lake,
    bars: DataFrame,
    ticker_files: DataFrame,
    now: datetime,
    policy: QualityPolicy,
) -> None:
    freshness = health.check_file_freshness(
        ticker_files, ticker_files, now, policy.max_file_age_hours
    )
    stale_warnings = freshness.filter("status = 'stale'").selectExpr(
        "ticker", "'stale_file' AS warning", "1L AS occurrences"
    )
    publish_warnings(
        lake.quality_warnings,
        quality.build_cleaning_warnings(bars, policy).unionByName(stale_warnings),
    )


def _log_run(
    lake: Lake, outcomes: DataFrame, name: str, started_at: datetime
) -> RunReport:
    """Log each ticker's outcome, replacing entries from any earlier attempt of the same run."""
    run_metadata = {
        "run_id": F.lit(name),
        "started_at": F.lit(started_at),
        "finished_at": F.lit(datetime.now(UTC)),
    }
    run_log = lake.run_log
    entries = outcomes.withColumns(run_metadata)
    is_current_run = F.col("run_id") == name
    periods = run_log.periods_of(lake.spark.range(1).withColumns(run_metadata))
    run_log.update(
        lambda existing: existing.filter(~is_current_run).unionByName(entries), periods
    )
    logged_entries = run_log.read(periods).filter(is_current_run)
    report = RunReport(
        *health.summarize_run(logged_entries)
        .select("processed_count", "failed_count", "feature_rows")
        .first()
    )
    logger.info("Daily run %s: %s", name, report)
    return report
