"""Drift response. Requests and notifications are written to outbox tables, so task retries never send duplicates."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.operators import drift, notifications, retraining
from tapemill.operators.constraints import JOB_RULES, enforce_constraints
from tapemill.operators.keyed import assign_surrogate_ids
from tapemill.operators.lookups import filter_by_tickers
from tapemill.operators.profiles import SortedBaseline
from tapemill.plans.monitor import MonitorReport, run_monitor
from tapemill.plans.runs import run_concurrently
from tapemill.schemas import DECISIONS
from tapemill.settings import RetrainPolicy, Settings
from tapemill.sources.inputs import create_empty_df
from tapemill.sources.lake import Lake
from tapemill.workspace import materialize

logger = logging.getLogger(__name__)

_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class RetrainingOutcome:
    """Counts of the retraining decisions and notifications resulting from one monitor run."""

    retraining_triggered: int = 0
    awaiting_approval: int = 0
    in_cooldown: int = 0
    messages_queued: int = 0


def decide_from_stored_state(
    lake: Lake, drifted_tickers: DataFrame, now: datetime, policy: RetrainPolicy
) -> DataFrame:
    """Decide whether to retrain each drifted ticker, based on the stored policies and job log.

    Requests queued by earlier runs count as pending jobs, so the cooldown starts before a response arrives.
    With automatic retraining enabled, a missing table is an error: treating it as empty would bypass all checks.
    """
    for table in (lake.policies, lake.jobs):
        if policy.automatic and not table.exists():
            raise FileNotFoundError(
                f"Automatic retraining needs the table {table.path}"
            )
    jobs = lake.jobs.read().select("ticker", "triggered_at", "status")
    if lake.requests.exists():
        queued_requests = _filter_automatic(lake.requests.read()).filter(
            F.col("triggered_at") < F.lit(now)
        )
        jobs = jobs.union(
            queued_requests.select("ticker", "triggered_at", F.lit("pending"))
        )
    return retraining.decide_retraining(
        drifted_tickers, lake.policies.read(), jobs, now, policy
    )


def enqueue_requests(lake: Lake, requests: DataFrame) -> int:
    """Append requests that are not already in the outbox and return the number added."""
    return lake.requests.append_new(requests, retraining.REQUEST_KEY)


def enqueue_messages(lake: Lake, messages: DataFrame) -> int:
    """Append notifications that are not already in the outbox and return the number added."""
    return lake.notifications.append_new(messages, notifications.MESSAGE_KEY)


def log_attempts(lake: Lake, calls: DataFrame) -> DataFrame:
    """Idempotently append retraining calls to the job log and return the log rows for those calls."""
    attempts = retraining.build_attempt_rows(calls)
    job_log = lake.jobs.read()
    new_attempts = enforce_constraints(
        attempts.join(job_log, "call_id", "left_anti"), JOB_RULES
    )
    lake.jobs.append(assign_surrogate_ids(new_attempts, ["call_id"], job_log, "job_id"))
    return lake.jobs.read().join(
        calls.select("call_id").distinct(), "call_id", "left_semi"
    )


def export_training_sets(
    lake: Lake, decisions: DataFrame, today: date, days: int = 90
) -> DataFrame:
    """Export recent serving rows for triggered tickers, sorted by ticker and date, and return the manifest."""
    triggered_tickers = materialize(
        decisions.filter("decision = 'trigger'").select("ticker", "severity"),
        "triggered",
    )
    recent_rows = filter_by_tickers(
        lake.serving.between(today - timedelta(days=days)), triggered_tickers
    )
    lake.training_sets.replace(recent_rows.repartition("ticker"))
    return retraining.build_training_manifest(
        triggered_tickers, lake.training_sets.read()
    )


def respond_to_alerts(
    lake: Lake, alerts: DataFrame, now: datetime, settings: Settings = Settings()
) -> RetrainingOutcome:
    """Queue notifications and retraining requests, where enabled, for one monitor run's alerts.

    Decisions are logged first, with ``now`` as ``run_at``, and all later steps read from that log. Retries are
    therefore idempotent: they write no duplicates and report the same counts, even if state has since changed.
    """
    if not (settings.notify or settings.retraining.automatic):
        return RetrainingOutcome()
    new_decisions = decide_from_stored_state(
        lake,
        drift.summarize_drift_by_ticker(alerts, settings.drift),
        now,
        settings.retraining,
    )
    lake.decisions.append_new(
        new_decisions.withColumn("run_at", F.lit(now)), ["run_at", "ticker"]
    )
    decisions = lake.decisions.between(now, now)

    def enqueue_notifications() -> int:
        if not settings.notify:
            return 0
        enqueue_messages(
            lake, notifications.build_decision_notifications(decisions, now)
        )
        return _filter_automatic(lake.notifications.between(now, now)).count()

    def request_retraining() -> int:
        if (
            not settings.retraining.automatic
            or decisions.filter("decision = 'trigger'").isEmpty()
        ):
            return 0
        export_training_sets(lake, decisions, now.date())
        enqueue_requests(lake, retraining.build_automatic_requests(decisions, now))
        return _filter_automatic(lake.requests.between(now, now)).count()

    deferred_summary = decisions.selectExpr(
        "count_if(decision = 'needs_approval')", "count_if(decision = 'cooldown')"
    )
    request_count, deferred_counts, message_count = run_concurrently(
        lake.spark, request_retraining, deferred_summary.first, enqueue_notifications
    )
    outcome = RetrainingOutcome(request_count, *deferred_counts, message_count)
    logger.info("Acted on drift: %s", outcome)
    return outcome


def monitor_and_respond(
    lake: Lake,
    baseline: DataFrame | SortedBaseline | None,
    current: DataFrame | None,
    now: datetime,
    settings: Settings = Settings(),
    name: str | None = None,
    first_attempt_at: datetime | None = None,
) -> tuple[MonitorReport, RetrainingOutcome]:
    """Run drift detection, log the alerts and respond to them.

    A run with a ``name`` can be retried with a later ``now``; the response uses the alerts' original detection time.
    """
    report = run_monitor(
        lake, baseline, current, now, settings.drift, name, first_attempt_at
    )
    if not report.alerts_created:
        return report, RetrainingOutcome()
    if name:
        now = _EPOCH + timedelta(
            microseconds=report.alerts.select(F.unix_micros("detected_at")).first()[0]
        )
    return report, respond_to_alerts(lake, report.alerts, now, settings)


def read_decision_log(lake: Lake) -> DataFrame:
    """Return all logged decisions with their request and notification counts from the outboxes."""
    decisions = (
        lake.decisions.read()
        if lake.decisions.exists()
        else create_empty_df(lake.spark, DECISIONS)
    )
    decision_log = decisions.select(*DECISIONS)
    for outbox, timestamp_column, count_column in (
        (lake.requests, "triggered_at", "request_count"),
        (lake.notifications, "occurred_at", "message_count"),
    ):
        entries = (
            _filter_automatic(outbox.read()).withColumnRenamed(
                timestamp_column, "run_at"
            )
            if outbox.exists()
            else decisions.limit(0)
        )
        counts = entries.groupBy("run_at", "ticker").agg(
            F.count("*").alias(count_column)
        )
        decision_log = decision_log.join(counts, ["run_at", "ticker"], "left").fillna(
            {count_column: 0}
        )
    return decision_log


def record_calls(lake: Lake, calls: DataFrame) -> None:
    """Queue manual requests from control calls, log all attempts and queue notifications for automatic ones."""
    enqueue_requests(lake, retraining.build_manual_requests(calls))
    enqueue_messages(
        lake, notifications.build_attempt_notifications(log_attempts(lake, calls))
    )


def _filter_automatic(entries: DataFrame) -> DataFrame:
    return entries.filter(F.isnull("call_id"))
