"""Sync a feature dataset into the serving table."""

import logging
import time
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tapemill.operators.constraints import (
    accepted_rows,
    rejected_rows,
    preview_sync,
    upsert_serving_rows,
)
from tapemill.plans.runs import run_concurrently
from tapemill.sources.lake import Lake
from tapemill.workspace import materialize, temporary_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Row counts and throughput for one sync."""

    total_rows: int
    accepted_rows: int
    rejected_rows: int
    rows_per_second: float
    dry_run: bool

    @property
    def wrote_rows(self) -> bool:
        """Whether any rows were written to the serving table."""
        return self.accepted_rows > 0 and not self.dry_run


def serve(
    lake: Lake,
    valid_rows: DataFrame,
    now: datetime,
    partitions: Collection[str] | None = None,
) -> None:
    """Upsert validated rows into the serving table, rewriting only the given partitions if the rows fall within them.

    The rows are materialized first so that Spark knows their size and a small sync avoids shuffling existing rows.
    """
    with temporary_scope():
        incoming = materialize(valid_rows, "accepted-rows")
        lake.serving.update(
            lambda existing: upsert_serving_rows(existing, incoming, now), partitions
        )


def sync_features(
    lake: Lake, dataset: DataFrame, now: datetime, dry_run: bool = False
) -> SyncReport:
    """Upsert rows that satisfy the serving table's constraints and quarantine the rest. A dry run only counts rows."""
    start_time = time.monotonic()
    if dry_run:
        total_count, rejected_count = (
            preview_sync(dataset, lake.serving.read())
            .select("total_records", "error_count")
            .first()
        )
    else:
        _, total_count, rejected_count = run_concurrently(
            lake.spark,
            lambda: serve(
                lake, accepted_rows(dataset), now, lake.serving.periods_of(dataset)
            ),
            dataset.count,
            lambda: lake.quarantine.replace(rejected_rows(dataset)),
        )
    accepted_count = total_count - rejected_count
    report = SyncReport(
        total_count,
        accepted_count,
        rejected_count,
        accepted_count / (time.monotonic() - start_time),
        dry_run,
    )
    logger.log(logging.WARNING if rejected_count else logging.INFO, "Sync: %s", report)
    return report
