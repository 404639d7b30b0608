"""Table maintenance: alert acknowledgement, policy updates, compaction and schema migration."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill import files
from tapemill.operators import alerts
from tapemill.operators.constraints import (
    POLICY_RULES,
    enforce_constraints,
    validate_policy_changes,
)
from tapemill.operators.layouts import add_missing_columns
from tapemill.operators.retraining import apply_policy_changes, with_policy_defaults
from tapemill.plans.features import publish_warnings
from tapemill.plans.runs import run_concurrently
from tapemill.sources.dataset import Dataset
from tapemill.sources.lake import Lake
from tapemill.sources.staging import get_archive_path
from tapemill.workspace import materialize

logger = logging.getLogger(__name__)

# Columns missing from older table schemas, mapped to the default used to backfill existing rows.
ADDED_ALERT_COLUMNS = {
    "drift_score": None,
    "severity": None,
    "psi": None,
    "acknowledged": False,
    "acknowledged_by": None,
    "acknowledged_at": None,
}
ADDED_SERVING_COLUMNS = {"adj_close": None}

# Partitions with an average file size below this threshold are candidates for compaction.
SMALL_FILE_BYTES = 8 << 20


def acknowledge(lake: Lake, calls: DataFrame) -> DataFrame:
    """Close the open alerts matched by 'acknowledge' calls and return the call-to-alert matches.

    The number of alerts closed per ticker is written to ``lake.acknowledgements``.
    """
    alert_log = lake.alerts
    matches = materialize(
        alerts.match_acknowledgements(alert_log.read(), calls), "acknowledgements"
    )
    _, ticker_count = run_concurrently(
        lake.spark,
        lambda: alert_log.update(
            lambda existing: alerts.apply_acknowledgements(existing, matches),
            alert_log.periods_of(matches),
        ),
        lambda: lake.acknowledgements.replace(
            matches.groupBy("ticker").agg(F.count("*").alias("acknowledged_count"))
        ),
    )
    logger.info(
        "Acknowledged alerts of %d tickers, counted in %s",
        ticker_count,
        lake.acknowledgements.path,
    )
    return matches


def seed_default_policies(lake: Lake, now: datetime) -> int:
    """Insert the default policy for each ticker in the serving table that has none, and return the number added."""
    defaults = with_policy_defaults(
        lake.serving.read().select("ticker").distinct(), now
    )
    return lake.policies.append_new(
        enforce_constraints(defaults, POLICY_RULES), ["ticker"]
    )


def update_policies(lake: Lake, changes: DataFrame, now: datetime) -> int:
    """Apply valid policy changes, quarantine the rest in ``lake.refused_changes`` and return the rejected count.

    Each change holds a ticker and its new settings. Multiple changes to the same ticker require a ``changed_at``
    or ``change_id`` to order them.
    """
    checked_changes = validate_policy_changes(changes)
    rejected_changes = (
        checked_changes.filter("violations != ''")
        .select("original.*", "violations")
        .distinct()
    )
    _, rejected_count = run_concurrently(
        lake.spark,
        lambda: lake.policies.update(
            lambda existing: apply_policy_changes(
                existing, checked_changes.filter("violations = ''"), now
            )
        ),
        lambda: publish_warnings(lake.refused_changes, rejected_changes),
    )
    return rejected_count


def find_fragmented_partitions(
    table: Dataset, small_bytes: int = SMALL_FILE_BYTES
) -> set[str] | None:
    """Return partitions with small files from multiple writes, or None (the whole table) if it is unpartitioned."""

    def is_fragmented(partition: str) -> bool:
        partition_path = f"{table.path}/{table.period.folder(partition)}"
        has_small_files = files.size(
            table.spark, partition_path
        ) < small_bytes * files.count(table.spark, partition_path, "*.parquet")
        return has_small_files and table.writes_in(partition) > 1

    partitions = table.periods()
    return None if partitions is None else set(filter(is_fragmented, partitions))


def compact(table: Dataset, partitions: Collection[str] | None = None) -> None:
    """Compact the given partitions, or the whole table by default. The table's stream must have stopped cleanly."""

    def rebalance(df: DataFrame) -> DataFrame:
        if not table.period:
            return df.hint("rebalance")
        return (
            df.withColumn("_period", table.period.label)
            .hint("rebalance", "_period")
            .drop("_period")
        )

    table.update(rebalance, partitions)


def list_superseded_versions(table: Dataset) -> dict[str, int]:
    """Map the path of each superseded version to its size in bytes.

    Expiring them is left to their owner, because a run never deletes another run's files.
    """
    archive_path = get_archive_path(table.path)
    version_paths = (
        f"{archive_path}/{name}"
        for name in files.matching(table.spark, archive_path, "*")
    )
    return {path: files.size(table.spark, path) for path in version_paths}


def migrate_added_columns(table: Dataset, added_columns: Mapping[str, object]) -> int:
    """Import and backfill the table's origin data if it lacks any of ``added_columns``; return the migrated row count.

    Rows written by the table itself already have every column and keep their values, including nulls.
    Rerunning the migration is therefore a no-op.
    """
    origin_rows = (
        table.spark.read.parquet(table.origin) if table.reads_origin() else None
    )
    if origin_rows is None or set(added_columns) <= set(origin_rows.columns):
        return 0
    table_rows = replace(table, origin=None).read()
    table.replace(
        table_rows.unionByName(
            add_missing_columns(origin_rows, table.schema, added_columns).select(
                table_rows.columns
            )
        )
    )
    return origin_rows.count()


def migrate(lake: Lake) -> None:
    """Migrate the alert log and the serving table to their current schemas."""
    counts = run_concurrently(
        lake.spark,
        lambda: migrate_added_columns(lake.alerts, ADDED_ALERT_COLUMNS),
        lambda: migrate_added_columns(lake.serving, ADDED_SERVING_COLUMNS),
    )
    logger.info("Migrated %d alerts and %d served rows", *counts)


def build_migration_report(lake: Lake) -> DataFrame:
    """Return the row count, null count and (for booleans) false count of each added column."""

    def build_table_report(
        table_name: str, table: Dataset, added_columns: Mapping[str, object]
    ) -> DataFrame:
        def build_column_counts(column: str) -> Column:
            is_boolean = table.schema[column] == "boolean"
            return F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(column)).alias("null_count"),
                (
                    F.count_if(~F.col(column))
                    if is_boolean
                    else F.lit(None).cast("bigint")
                ).alias("false_count"),
            )

        totals = table.read().agg(
            F.array(*map(build_column_counts, added_columns)).alias("counts")
        )
        return totals.select(F.lit(table_name).alias("table_name"), F.inline("counts"))

    alerts_report = build_table_report(
        "model_health_alerts", lake.alerts, ADDED_ALERT_COLUMNS
    )
    return alerts_report.unionByName(
        build_table_report("stock_features", lake.serving, ADDED_SERVING_COLUMNS)
    )
