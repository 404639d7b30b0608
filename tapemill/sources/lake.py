"""Definitions of all tables maintained by the jobs, stored under one root directory.

Large tables are partitioned by time and sorted by ticker within each file. Incremental writes therefore touch few
partitions, lookups skip most row groups, and no table needs a file per ticker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.columns import DAILY_KEY, INTRADAY_KEY
from tapemill.sources.dataset import Dataset
from tapemill.sources.inputs import get_input_path
from tapemill.sources.periods import PartitionSpec
from tapemill.workspace import new_scratch_path


def _to_utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def _format_utc_hour(instant: Column) -> Column:
    hour = F.pmod(F.floor(F.unix_seconds(instant) / 3600), 24)
    return F.concat(
        _to_utc_date(instant).cast("string"), F.format_string("T%02d", hour)
    )


def _format_year(day: Column) -> Column:
    return F.replace(F.trunc(day, "year").cast("string"), F.lit("-01-01"))


TRADE_YEAR_PARTITION = PartitionSpec("trade_year", "trade_date", _format_year)
DAILY_PARTITION_SPECS = {
    "year": TRADE_YEAR_PARTITION,
    "month": PartitionSpec("month", "trade_date", lambda day: F.trunc(day, "month")),
    "day": PartitionSpec("day", "trade_date", lambda day: day),
}
RUN_DAY_PARTITION = PartitionSpec(
    "day", "run_id", lambda run_id: F.regexp_substr(run_id, F.lit("[0-9]{8}"))
)
BAR_WEEK_PARTITION = PartitionSpec(
    "bar_week", "bar_ts", lambda ts: F.trunc(ts.cast("date"), "week")
)
TICK_HOUR_PARTITION = PartitionSpec("hour", "ts", _format_utc_hour)
HOURLY_PARTITIONING = PartitionSpec("hour", "bar_start", _format_utc_hour)
BATCH_RANGE_PARTITIONING = PartitionSpec(
    "batches",
    "batch_id",
    lambda batch_id: F.format_string("%012d", F.floor(batch_id / 100) * 100),
)


def _utc_partitioning(granularity: str, instant: str) -> PartitionSpec:
    return PartitionSpec(
        granularity,
        instant,
        lambda ts: DAILY_PARTITION_SPECS[granularity].span(_to_utc_date(ts)),
    )


class Lake:
    """The data lake tables of one deployment.

    If ``adopt_from`` is set, the serving table, logs and policies are initialized from the input tables of the
    same name in that directory, without copying data. ``daily_split`` is the partition granularity of the daily
    tables: finer partitions mean less data rewritten per merge, but more files in a full build.
    ``log_split`` is the partition granularity of the logs and outboxes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        adopt_from: str | None = None,
        daily_split: str = "month",
        log_split: str = "day",
    ) -> None:
        self.spark, self.root = spark, root
        daily_spec = DAILY_PARTITION_SPECS[daily_split]

        def define_table(
            name: str,
            schema: schemas.Schema | None = None,
            partition_spec: PartitionSpec | None = None,
            sort_by: Sequence[str] = (),
        ) -> Dataset:
            source_path = (
                get_input_path(adopt_from, name)
                if adopt_from and name in schemas.INPUT_TABLES
                else None
            )
            return Dataset(
                spark, f"{root}/{name}", partition_spec, sort_by, schema, source_path
            )

        self.vendor_bars = define_table(
            "vendor_bars", schemas.VENDOR_BARS, daily_spec, DAILY_KEY
        )
        self.raw_bars = define_table(
            "raw_bars", schemas.RAW_BARS, daily_spec, DAILY_KEY
        )
        self.parsed_files = define_table("parsed_files", schemas.PARSED_FILES)
        self.daily_inputs = define_table("daily_inputs", schemas.DAILY_INPUTS)
        self.clean_bars = define_table("clean_bars", None, daily_spec, DAILY_KEY)
        self.features = define_table("features", None, daily_spec, DAILY_KEY)
        self.feature_marks = define_table("feature_marks", None, daily_spec)
        self.quality_warnings = define_table("quality_warnings")
        self.drift_warnings = define_table("drift_warnings")
        self.run_log = define_table("run_log", schemas.RUN_LOG, RUN_DAY_PARTITION)

        self.intraday_raw = define_table(
            "intraday/raw_bars", schemas.INTRADAY_RAW, BAR_WEEK_PARTITION, INTRADAY_KEY
        )
        self.intraday_clean = define_table(
            "intraday/clean_bars", None, BAR_WEEK_PARTITION, INTRADAY_KEY
        )
        self.intraday_features = define_table(
            "intraday/features", None, BAR_WEEK_PARTITION, INTRADAY_KEY
        )
        self.intraday_marks = define_table(
            "intraday/marks", schemas.INTRADAY_CHECKPOINTS, BAR_WEEK_PARTITION
        )
        self.intraday_warnings = define_table("intraday/quality_warnings")

        self.serving = define_table(
            "stock_features", schemas.SERVING, daily_spec, DAILY_KEY
        )
        self.quarantine = define_table("quarantine")
        self.database_refusals = define_table("database_refusals")
        self.streamed_features = define_table(
            "live/features", schemas.STREAMED_FEATURES, daily_spec
        )
        self.streamed_quarantine = define_table("live/quarantine")

        alert_log_schema = {**schemas.ALERTS, "run_id": "string"}
        self.alerts = define_table(
            "model_health_alerts",
            alert_log_schema,
            _utc_partitioning(log_split, "detected_at"),
        )
        self.acknowledgements = define_table("acknowledgements")
        self.jobs = define_table(
            "retraining_jobs", {**schemas.JOBS, "call_id": "bigint"}
        )
        self.policies = define_table("ticker_config", schemas.POLICIES)
        self.refused_changes = define_table("refused_policy_changes")
        self.decisions = define_table(
            "retrain_decisions", None, _utc_partitioning(log_split, "run_at")
        )
        self.requests = define_table(
            "outbox/retrain_requests",
            None,
            _utc_partitioning(log_split, "triggered_at"),
        )
        self.notifications = define_table(
            "outbox/notifications", None, _utc_partitioning(log_split, "occurred_at")
        )
        self.training_sets = define_table("training_sets", sort_by=DAILY_KEY)
        self.return_models = define_table("models/next_day_return")
        self.return_model_errors = define_table("models/next_day_return_errors")

        self.ticks = define_table("live/ticks", schemas.TICKS, TICK_HOUR_PARTITION)
        self.price_updates = define_table(
            "live/price_updates", schemas.PRICE_UPDATES, BATCH_RANGE_PARTITIONING
        )
        self.tick_bars = define_table(
            "live/tick_bars", schemas.TICK_BARS, HOURLY_PARTITIONING
        )
        self.health_checks = define_table(
            "live/health_checks",
            schemas.HEALTH_CHECKS,
            _utc_partitioning("month", "check_at"),
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, adopt_from: str | None = None, log_split: str = "day"
    ) -> "Lake":
        """Create a lake in shared scratch storage for a one-off run. Yearly partitions suffice for its full builds."""
        return cls(
            spark, new_scratch_path(spark, "lake"), adopt_from, "year", log_split
        )

    def tables(self) -> dict[str, Dataset]:
        """Return all tables, keyed by attribute name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Dataset)
        }

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables whose contents it tracks."""
        return f"{self.root}/streams/{stream_name}"
