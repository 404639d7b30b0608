"""Drift monitor: test every ticker against the baseline and log an alert for each drifted feature."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.columns import DAILY_KEY
from tapemill.operators import drift
from tapemill.operators.keyed import assign_surrogate_ids
from tapemill.operators.profiles import SortedBaseline
from tapemill.plans.runs import run_id
from tapemill.schemas import ALERTS
from tapemill.settings import DriftPolicy
from tapemill.sources.inputs import create_empty_df
from tapemill.sources.lake import Lake

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonitorReport:
    """Result of a monitor run: its status ('ok' or the reason it was skipped) and the alerts it logged."""

    status: str
    alerts: DataFrame = field(repr=False)
    alerts_created: int = 0
    tickers_with_drift: int = 0


def run_monitor(
    lake: Lake,
    baseline: DataFrame | SortedBaseline | None,
    current: DataFrame | None,
    now: datetime,
    policy: DriftPolicy = DriftPolicy(),
    run_name: str | None = None,
    first_attempt_at: datetime | None = None,
) -> MonitorReport:
    """Detect drift and append this run's alerts to the log, without deduplicating against other runs.

    A run is identified by ``run_name``, or by ``now`` if unnamed. Reruns are idempotent: they append nothing and
    return the original alerts with the same IDs. The lookup only scans periods from ``first_attempt_at`` onward,
    or from ``now`` for an unnamed run; a named run without ``first_attempt_at`` scans the whole log.
    """
    since = first_attempt_at if run_name else now.replace(microsecond=0)
    report = _detect_and_log_drift(
        lake, baseline, current, now, policy, run_name or run_id(now), since
    )
    logger.log(
        logging.INFO if report.status == "ok" else logging.WARNING,
        "Drift monitor: %s",
        report,
    )
    return report


def _detect_and_log_drift(
    lake: Lake,
    baseline: DataFrame | SortedBaseline | None,
    current: DataFrame | None,
    now: datetime,
    policy: DriftPolicy,
    run_name: str,
    since: datetime | None,
) -> MonitorReport:
    sorted_baseline, baseline = (
        (baseline, baseline.rows)
        if isinstance(baseline, SortedBaseline)
        else (None, baseline)
    )
    if skip_reason := _get_skip_reason(baseline, current):
        return MonitorReport(skip_reason, create_empty_df(lake.spark, ALERTS))

    def read_run_alerts() -> DataFrame:
        alert_log = lake.alerts.between(since) if since else lake.alerts.read()
        return alert_log.filter(F.col("run_id") == run_name).drop("run_id")

    if read_run_alerts().isEmpty():
        samples = drift.build_monitor_samples(baseline, current, policy)
        new_alerts = drift.to_alerts(
            drift.drifted_features(
                drift.compute_feature_drift(samples, policy, sorted_baseline)
            ),
            now,
            policy,
        )
        alerts_with_ids = assign_surrogate_ids(
            new_alerts, ["ticker", "feature"], lake.alerts.read(), "alert_id"
        )
        appended_count = lake.alerts.append(
            alerts_with_ids.withColumn("run_id", F.lit(run_name))
        )
        if not appended_count and drift.find_common_tickers(samples).isEmpty():
            return MonitorReport(
                _diagnose_no_common_tickers(baseline, current),
                create_empty_df(lake.spark, ALERTS),
            )
    alerts = read_run_alerts()
    return MonitorReport(
        "ok", alerts, *alerts.agg(F.count("*"), F.count_distinct("ticker")).first()
    )


def _diagnose_no_common_tickers(baseline: DataFrame, current: DataFrame) -> str:
    if baseline.isEmpty():
        return "baseline_missing"
    return "current_missing" if current.isEmpty() else "no_common_tickers"


def _get_skip_reason(
    baseline: DataFrame | None, current: DataFrame | None
) -> str | None:
    if baseline is None:
        return "baseline_missing"
    if current is None:
        return "current_missing"
    if not set(DAILY_KEY) <= set(current.columns):
        return "bad_schema"
    return None if "ticker" in baseline.columns else "no_common_tickers"
