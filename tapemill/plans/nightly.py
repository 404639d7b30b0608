"""Nightly workflow: build, check for drift, sync and monitor."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.operators.lookups import filter_by_tickers
from tapemill.operators.moments import split_half_drift
from tapemill.plans import daily, intraday
from tapemill.plans.features import publish_warnings
from tapemill.plans.retraining import monitor_and_respond
from tapemill.plans.runs import run_concurrently
from tapemill.plans.sync import sync_features
from tapemill.settings import Settings
from tapemill.sources.lake import Lake

logger = logging.getLogger(__name__)

MEASURES = (
    "raw_bars",
    "clean_bars",
    "feature_rows",
    "drift_warnings",
    "rejected_rows",
    "serving_rows",
    "alerts",
)


@dataclass(frozen=True)
class Stages:
    """Which stages to run. Setting an ``intraday`` interval selects the intraday build and disables the drift check."""

    build: bool = True
    intraday: str | None = None
    check_drift: bool = False
    sync: bool = False
    dry_run: bool = False


@dataclass
class NightlyReport:
    """Result of a nightly run: the serving table, each stage's output (empty if skipped) and the failed stages."""

    outputs: dict[str, DataFrame]
    failed_stages: list[str] = field(default_factory=list)

    def totals(self) -> DataFrame:
        """Return the row count of each output as a ``(measure_name, total)`` row."""
        counts = (
            df.agg(F.lit(name).alias("measure_name"), F.count("*").alias("total"))
            for name, df in self.outputs.items()
        )
        return reduce(DataFrame.union, counts)

    def raise_if_crashed(self) -> None:
        """Raise if a stage after the build failed, since its totals would otherwise look like a normal run's."""
        if downstream_failures := sorted(set(self.failed_stages) - {"build"}):
            raise RuntimeError(
                f"These stages failed, and what the others wrote stands: {', '.join(downstream_failures)}"
            )

    @contextmanager
    def tolerating(self, stage: str) -> Iterator[None]:
        """Log and record a stage failure without raising, since the output of earlier stages is still valid."""
        try:
            yield
        except Exception:
            logger.exception("The %s stage failed", stage)
            self.failed_stages.append(stage)


def run_nightly(
    lake: Lake,
    sources: daily.Sources | None,
    baseline: DataFrame | None,
    now: datetime,
    stages: Stages = Stages(),
    settings: Settings = Settings(),
) -> NightlyReport:
    """Run the selected stages, each on the output of the build. ``sources`` is only required for the build.

    The workflow exits early if the build processes no tickers. After an early exit or interruption, rerun it
    with the same ``now``: every stage is idempotent, so no rows or alerts are duplicated.
    """
    report = NightlyReport(
        dict.fromkeys(MEASURES, lake.spark.range(0))
        | {"serving_rows": lake.serving.read()}
    )
    if stages.build and stages.intraday:
        fetched = sources.vendor.intraday_bars(
            sources.tickers, stages.intraday, intraday.DEFAULT_PERIOD_DAYS
        )
        intraday.run_intraday(lake, fetched, policy=settings.quality)
    elif stages.build:
        if not daily.refresh(lake, sources, now, settings).success:
            report.failed_stages.append("build")
            return report
        report.outputs.update(
            raw_bars=filter_by_tickers(lake.raw_bars.read(), sources.tickers),
            clean_bars=filter_by_tickers(lake.clean_bars.read(), sources.tickers),
            feature_rows=lake.features.read(),
        )

    tasks = []
    if stages.check_drift and not stages.intraday:
        tasks.append(
            lambda: _check_drift(lake, sources.tickers if sources else None, report)
        )
    if stages.sync:
        tasks.append(
            lambda: _sync_and_monitor(
                lake, baseline, now, stages.dry_run, settings, report
            )
        )
    run_concurrently(lake.spark, *tasks)
    report.outputs["serving_rows"] = lake.serving.read()
    return report


def monitor_after_sync(
    lake: Lake,
    baseline: DataFrame | None,
    dataset: DataFrame,
    now: datetime,
    settings: Settings,
) -> DataFrame | None:
    """Monitor a synced dataset for drift, then handle and return the alerts. On failure, log it and return None."""
    try:
        report, _ = monitor_and_respond(lake, baseline, dataset, now, settings)
    except Exception:
        logger.exception("The drift monitor failed; the sync stands")
        return None
    return report.alerts


def _check_drift(lake: Lake, tickers: DataFrame | None, report: NightlyReport) -> None:
    with report.tolerating("drift check"):
        drift_results = split_half_drift(
            filter_by_tickers(lake.clean_bars.read(), tickers)
        )
        publish_warnings(lake.drift_warnings, drift_results.filter("verdict != 'none'"))
        report.outputs["drift_warnings"] = lake.drift_warnings.read()


def _sync_and_monitor(
    lake: Lake,
    baseline: DataFrame | None,
    now: datetime,
    dry_run: bool,
    settings: Settings,
    report: NightlyReport,
) -> None:
    with report.tolerating("sync"):
        dataset = lake.features.read()
        sync_result = sync_features(lake, dataset, now, dry_run)
        if not dry_run:
            report.outputs["rejected_rows"] = lake.quarantine.read()
        if not sync_result.wrote_rows:
            return
        if (
            alerts := monitor_after_sync(lake, baseline, dataset, now, settings)
        ) is None:
            report.failed_stages.append("monitor")
        else:
            report.outputs["alerts"] = alerts
