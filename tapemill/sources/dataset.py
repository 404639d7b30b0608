"""Plain Parquet datasets, partitioned by period, that Spark, pandas or any other reader can open by path.

Spark handles file listing and partition pruning. Writes are staged next to the dataset and committed by rename (see
``staging``), so an interrupted write either has no effect or is completed by the next job. A dataset supports only
one writer at a time, and a DataFrame read before a write must not be used after it.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.operators.keyed import anti_join_null_safe, with_groups_replaced
from tapemill.operators.layouts import add_missing_columns
from tapemill.schemas import Schema, to_ddl
from tapemill.sources import staging
from tapemill.sources.inputs import create_empty_df
from tapemill.sources.periods import NO_PARTITIONING, PartitionSpec, write_partitioned

Transform = Callable[[DataFrame], DataFrame]

# Marks a dataset whose files are appended to the origin data instead of replacing it.
_EXTENDS_ORIGIN_MARKER = "_extends_origin"

# Spark includes the UUID of each write in its output file names.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@dataclass
class Dataset:
    """A Parquet dataset stored at ``path``. Counts returned by write methods are input row counts.

    ``origin`` points to existing Parquet data that provides the initial contents and is never modified. If no
    ``schema`` is declared, it is taken from the written data, so the dataset cannot be read before the first write.
    """

    spark: SparkSession
    path: str
    period: PartitionSpec | None = None
    sort_by: Sequence[str] = ()
    schema: Schema | None = None
    origin: str | None = None
    _written_schema: Schema | None = field(default=None, init=False, repr=False)
    _own_writes: dict[str, str] = field(default_factory=dict, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether the dataset has been written or is backed by origin data."""
        return not self._is_unwritten() or self.reads_origin()

    def reads_origin(self) -> bool:
        """Return whether reads include the origin data, which they do until existing rows are rewritten."""
        if not self.origin or (
            (entries := self._entries()) and _EXTENDS_ORIGIN_MARKER not in entries
        ):
            return False
        return files.exists(self.spark, self.origin)

    def periods(self) -> set[str] | None:
        """Return the stored partition values, or None if the data is not partitioned by ``period``."""
        parsed_entries = [
            entry.partition("=")
            for entry in self._entries()
            if not entry.startswith(("_", "."))
        ]
        is_partitioned = (
            self.period
            and parsed_entries
            and all(name == self.period.name for name, _, _ in parsed_entries)
        )
        return {value for _, _, value in parsed_entries} if is_partitioned else None

    def periods_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partitions that ``rows`` fall in, or None (meaning all) if the dataset is not partitioned by period."""
        return self.period.among(rows) if self.periods() else None

    def periods_from(self, rows: DataFrame) -> set[str] | None:
        """Return the partitions from ``periods_of``, plus every stored partition after the earliest of them."""
        partitions = self.periods_of(rows)
        return partitions and partitions | {
            value for value in self.periods() if value > min(partitions)
        }

    def writes_in(self, partition: str) -> int:
        """Count the distinct writes that produced the files in a partition."""
        file_names = files.matching(
            self.spark, f"{self.path}/{self.period.folder(partition)}", "*.parquet"
        )
        return len(
            {
                match[0] if (match := _WRITE_ID_PATTERN.search(name)) else name
                for name in file_names
            }
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the files of any others."""
        df = self._scan(partitions)
        return df.drop(self.period.name) if self.period else df

    def between(self, start: date | int, end: date | int | None = None) -> DataFrame:
        """Read an inclusive range of dates, timestamps or batch IDs. Spark prunes partitions outside the range."""
        source_col = F.col(self.period.column)
        partition_col = F.col(self.period.name)
        predicate = (
            (source_col >= start)
            & (partition_col >= self.period.label_of(F.lit(start)))
            & (partition_col != NO_PARTITIONING)
        )
        if end is not None:
            predicate &= (source_col <= end) & (
                partition_col <= self.period.label_of(F.lit(end))
            )
        return self._scan().where(predicate).drop(self.period.name)

    def dated(self) -> DataFrame:
        """Read a date-partitioned dataset so that any filter on the date column prunes partitions.

        Spark cannot derive the partition value from a date, so rows are joined to a calendar table with both columns
        (a few hundred rows per year). Catalyst propagates the filter to it, which enables dynamic partition pruning.
        """
        partitions = (self.periods() or set()) - {NO_PARTITIONING}
        if (
            not partitions
            or self.reads_origin()
            or not all(value[:4].isdigit() for value in partitions)
        ):
            return self.read()
        partition_col = self.period.name
        date_col = self.period.column
        years = sorted({int(value[:4]) for value in partitions})
        days_df = self.spark.range(0, 366, 1, 1).select(
            "id", F.explode(F.lit(years)).alias("year")
        )
        calendar_df = days_df.selectExpr(
            f"make_date(year, 1, 1) + int(id) AS {date_col}"
        ).withColumn(partition_col, self.period.label)
        df = self._scan()
        null_date_df = df.where(F.col(partition_col) == NO_PARTITIONING).withColumn(
            date_col, F.lit(None).cast("date")
        )
        return null_date_df.unionByName(
            df.join(F.broadcast(calendar_df), [date_col, partition_col], "left_semi")
        ).drop(partition_col)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the entire dataset with ``rows``."""
        return self._publish(rows, staging.WHOLE)

    def overwrite(self, rows: DataFrame, partitions: Collection[str] | None) -> int:
        """Overwrite the given partitions (all if None) with ``rows``, which must fall within them.

        Other partitions are rewritten only if the dataset still reads its origin, or its partitioning or schema differs.
        """
        if partitions is None or not self.exists():
            return self.replace(rows)
        stored_partitions = self.periods()
        schema_changed = not self.schema and dict(rows.dtypes) != self._schema()
        if stored_partitions is None or self.reads_origin() or schema_changed:
            unchanged_df = self.read().where(~self.period.label.isin(list(partitions)))
            return self.replace(
                unchanged_df.unionByName(rows, allowMissingColumns=True)
            )
        return (
            self.replace(rows)
            if stored_partitions <= set(partitions)
            else self._publish(rows, staging.PARTITIONS, partitions)
        )

    def update(
        self, transform: Transform, partitions: Collection[str] | None = None
    ) -> int:
        """Apply ``transform`` to the given partitions (all if None) and overwrite them with the result."""
        return (
            self.overwrite(transform(self.read(partitions)), partitions)
            if partitions is None or partitions
            else 0
        )

    def replace_groups(
        self,
        group_keys_df: DataFrame,
        rows: DataFrame,
        changes_df: DataFrame | None = None,
    ) -> None:
        """Replace the groups identified by ``group_keys_df`` with ``rows``, leaving other groups unchanged.

        If ``changes_df`` is given, partitions before the earliest change are not modified.
        """
        if not self.exists():
            self.replace(rows)
        elif changes_df is None or not self.period:
            self.update(
                lambda existing_df: with_groups_replaced(
                    existing_df, group_keys_df, rows
                )
            )
        elif changed_partitions := self.period.among(changes_df):
            stored_partitions = self.periods() or self.period.among(self.read())
            partitions = changed_partitions | {
                value for value in stored_partitions if value > min(changed_partitions)
            }
            replacement_df = rows.where(self.period.label >= min(changed_partitions))
            self.update(
                lambda existing_df: with_groups_replaced(
                    existing_df, group_keys_df, replacement_df
                ),
                partitions,
            )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append rows. Micro-batch file names include the batch ID, so a replayed batch is not appended twice."""
        query_id = (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        )
        prefix = "" if batch_id is None else f"batch-{batch_id}-{query_id[:8]}-"
        return self._publish(rows, staging.FILES, prefix=prefix)

    def append_new(self, rows: DataFrame, key_columns: Sequence[str]) -> int:
        """Append rows whose key is not stored yet. If the key includes the time column, only their partitions are read."""
        if not self.exists():
            return self.append(rows)
        partitions = (
            self.periods_of(rows)
            if self.period and self.period.column in key_columns
            else None
        )
        return self.append(
            anti_join_null_safe(rows, self.read(partitions), key_columns)
        )

    def _is_unwritten(self) -> bool:
        staging.recover_staged_commit(self.spark, self.path)
        return files.is_empty(self.spark, self.path)

    def _entries(self) -> list[str]:
        staging.recover_staged_commit(self.spark, self.path)
        return files.matching(self.spark, self.path, "*")

    def _schema(self) -> Schema:
        if known_schema := self.schema or self._written_schema:
            return known_schema
        partition_columns = {
            entry.partition("=")[0] for entry in self._entries() if "=" in entry
        }
        return dict(read_dataset(self.spark, self.path).drop(*partition_columns).dtypes)

    def _scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read rows with the partition column, deriving it for data that is not partitioned by period."""
        schema, period = self._schema(), self.period

        def read_unpartitioned(path: str | None) -> DataFrame:
            df = (
                self.spark.read.schema(to_ddl(schema)).parquet(path)
                if path
                else create_empty_df(self.spark, schema)
            )
            return df.select(
                *schema, *([period.label.alias(period.name)] if period else [])
            )

        if (stored_partitions := self.periods()) is None:
            df = read_unpartitioned(self.path if self._entries() else None)
        else:
            selected_dirs = (
                [""]
                if partitions is None
                else map(
                    period.folder, sorted(stored_partitions.intersection(partitions))
                )
            )
            paths = [f"{self.path}/{name}" for name in selected_dirs]
            reader = self.spark.read.schema(
                to_ddl({**schema, period.name: "string"})
            ).option("basePath", self.path)
            df = reader.parquet(*paths) if paths else read_unpartitioned(None)
        if self.reads_origin():
            df = df.union(read_unpartitioned(self.origin))
        return (
            df
            if partitions is None
            else df.where(F.col(period.name).isin(list(partitions)))
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        if not self.schema or rows.dtypes == list(self.schema.items()):
            return rows
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.schema.items()
        )
        return add_missing_columns(rows, self.schema).selectExpr(*casts)

    def _publish(
        self,
        rows: DataFrame,
        mode: str,
        partitions: Collection[str] = (),
        prefix: str = "",
    ) -> int:
        spark, typed_df = self.spark, self._typed(rows)
        is_first_append = mode == staging.FILES and self._is_unwritten()
        mode = staging.WHOLE if is_first_append else mode
        with files.create_unique_folder(
            spark, f"{self.path.rstrip('/')}.draft"
        ) as temp_dir:
            staging_dir = f"{temp_dir}/copy/{mode}"
            row_count = write_partitioned(
                typed_df, staging_dir, self.period, self.sort_by
            )
            if mode == staging.PARTITIONS:
                self._stage_emptied(staging_dir, partitions)
            elif mode == staging.WHOLE and self.period and not row_count:
                # Readers need at least one file to infer the schema.
                typed_df.limit(0).write.parquet(
                    f"{staging_dir}/{self.period.folder(NO_PARTITIONING)}"
                )
            if is_first_append and self.reads_origin():
                files.create_folder(spark, f"{staging_dir}/{_EXTENDS_ORIGIN_MARKER}")
            is_new_batch = not prefix or self._label_batch(staging_dir, prefix)
            if mode != staging.FILES or (row_count and is_new_batch):
                write_ids = (
                    {} if mode == staging.FILES else self._write_ids(staging_dir)
                )
                staging.publish(spark, f"{temp_dir}/copy", self.path, self._is_own)
                self._own_writes = (
                    write_ids if mode == staging.WHOLE else self._own_writes | write_ids
                )
        if mode == staging.WHOLE:
            self._written_schema = dict(typed_df.dtypes)
        return row_count

    def _stage_emptied(self, staging_dir: str, partitions: Collection[str]) -> None:
        """Stage an empty directory for each target partition with no rows. Raise if another partition would be overwritten."""
        target_dirs = set(map(self.period.folder, partitions))
        staged_dirs = set(files.matching(self.spark, staging_dir, "*"))
        if conflicting_dirs := (staged_dirs - target_dirs).intersection(
            self._entries()
        ):
            raise ValueError(
                f"Rows of {', '.join(sorted(conflicting_dirs))} lie outside the periods that they are to replace"
            )
        for name in target_dirs - staged_dirs:
            files.create_folder(self.spark, f"{staging_dir}/{name}")

    def _label_batch(self, staging_dir: str, prefix: str) -> bool:
        """Add ``prefix`` to each staged file name. Return False if files with that prefix are already committed."""
        entries = [
            entry.rpartition("/")
            for entry in files.matching(self.spark, staging_dir, "{*,*/*}.parquet")
        ]
        if entries and files.matching(
            self.spark, f"{self.path}/{entries[0][0]}", f"{prefix}*"
        ):
            return False
        for parent, _, name in entries:
            files.move(
                self.spark,
                f"{staging_dir}/{parent}/{name}",
                f"{staging_dir}/{parent}/{prefix}{name}",
            )
        return True

    def _write_ids(self, staging_dir: str) -> dict[str, str]:
        """Map each staged partition directory to the ID of the write that produced it."""
        partition_dirs = files.matching(self.spark, staging_dir, "*=*") or [""]
        file_names = (
            file
            for name in partition_dirs
            for file in files.matching(self.spark, f"{staging_dir}/{name}", "*.parquet")
        )
        match = _WRITE_ID_PATTERN.search(next(file_names, ""))
        return dict.fromkeys(partition_dirs, match[0]) if match else {}

    def _is_own(self, replaced_dir: str) -> bool:
        """Return whether this instance wrote every file in a replaced directory, in which case it can be deleted."""
        write_ids = ",".join(set(self._own_writes.values()))
        own_file_count = write_ids and files.count(
            self.spark, replaced_dir, f"{{*,*/*}}{{{write_ids}}}*"
        )
        return bool(own_file_count) and own_file_count == files.count(
            self.spark, replaced_dir
        )


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset owned by another job. Raise if it is missing or has an incomplete commit."""
    if files.exists(spark, staging.get_staging_path(path)):
        raise RuntimeError(
            f"A change to {path} is under way or was stopped; let the job that writes it finish"
        )
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No dataset at {path}")
    return spark.read.parquet(path)
