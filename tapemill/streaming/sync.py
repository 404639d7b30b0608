"""Stream feature rows into the serving table and run the drift monitor after each micro-batch."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.columns import DAILY_KEY
from tapemill.operators.constraints import accepted_rows, rejected_rows
from tapemill.operators.profiles import SortedBaseline
from tapemill.plans.monitor import MonitorReport
from tapemill.plans.retraining import monitor_and_respond
from tapemill.plans.runs import run_concurrently
from tapemill.plans.sync import serve
from tapemill.settings import Settings
from tapemill.sources.baseline import get_or_create_sorted_baseline
from tapemill.sources.lake import Lake
from tapemill.sources.periods import NO_PARTITIONING
from tapemill.streaming.arrivals import start

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamingSync:
    """Syncs the serving table with a stream of feature rows versioned by ``row_id``."""

    lake: Lake
    baseline: DataFrame | None
    clock: Callable[[], datetime]
    settings: Settings = Settings()

    def follow(self, features: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query that syncs ``features`` to the serving table."""
        return start(features, self.apply, self.lake.stream_checkpoint("sync"), every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch, quarantine its rejected rows, upsert the rest, and run the drift monitor."""
        lake = self.lake
        rejected_df = rejected_rows(batch_df)
        now = self.clock()
        ingested_df = batch_df.withColumns(
            {"batch_id": F.lit(batch_id), "received_at": F.lit(now)}
        )
        total_count, rejected_count = run_concurrently(
            lake.spark,
            lambda: lake.streamed_features.append(ingested_df, batch_id),
            lambda: lake.streamed_quarantine.append(rejected_df, batch_id),
        )
        if total_count == rejected_count:
            return
        periods = lake.streamed_features.periods_of(batch_df)
        latest_df = batch_df.join(
            self._winning_ids(batch_df, periods), "row_id", "left_semi"
        )
        serve(lake, accepted_rows(latest_df), now, periods)
        try:
            self.monitor(periods)
        except Exception:
            logger.exception(
                "The drift monitor failed after batch %d; the sync stands", batch_id
            )

    def monitor(self, periods: Collection[str] | None = None) -> MonitorReport:
        """Check the streamed rows (unrounded, including rejected ones) for drift and take the configured actions.

        The run ID comes from the latest batch in the ``periods`` partitions, so the same rows trigger alerts,
        notifications and retraining requests only once.
        """
        latest_batch = F.max(F.struct("batch_id", F.unix_seconds("received_at")))
        batch_id, received_seconds = self.lake.streamed_features.read(periods).agg(
            latest_batch
        ).first()[0] or (None, 0)
        run_metadata = f"batch-{batch_id}", datetime.fromtimestamp(
            received_seconds, UTC
        )
        baseline = self.presorted or self.baseline
        return monitor_and_respond(
            self.lake,
            baseline,
            self.recent_rows(),
            self.clock(),
            self.settings,
            *run_metadata,
        )[0]

    @cached_property
    def presorted(self) -> SortedBaseline | None:
        """The lake's bucketed, sorted copy of the baseline, which avoids a shuffle in every micro-batch."""
        features = self.settings.drift.features
        if (
            self.baseline is None
            or "ticker" not in self.baseline.columns
            or not features
        ):
            return None
        return get_or_create_sorted_baseline(
            self.baseline, f"{self.lake.root}/live/baselines", features
        )

    def recent_rows(self) -> DataFrame:
        """Read streamed rows from partitions overlapping the lookback window, without listing files in older ones."""
        table = self.lake.streamed_features
        latest_period = max(
            (table.periods() or set()) - {NO_PARTITIONING}, default=NO_PARTITIONING
        )
        lookback_start = F.date_sub(
            F.max("trade_date"), self.settings.drift.lookback_days
        ).alias("trade_date")
        return table.read(
            table.periods_from(table.read({latest_period}).agg(lookback_start))
        )

    def _winning_ids(
        self, batch_df: DataFrame, periods: Collection[str] | None
    ) -> DataFrame:
        """Return the highest accepted ``row_id`` for each key in the batch, which may come from an earlier batch."""
        history_df = self.lake.streamed_features.read(periods).join(
            batch_df, list(DAILY_KEY), "left_semi"
        )
        accepted_df = history_df.join(
            self.lake.streamed_quarantine.read(), "row_id", "left_anti"
        )
        return accepted_df.groupBy(*DAILY_KEY).agg(F.max("row_id").alias("row_id"))
