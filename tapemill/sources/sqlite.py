"""A table that already exists in a SQLite file, which every task opens for itself.

It does what a JDBC table does, on a cluster that has no database server. The file must lie on a mounted file system
whose locks hold across the machines. Tasks read side by side and take turns to write, and no row passes through
Spark's driver.
"""

import sqlite3
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import batched, pairwise
from typing import ClassVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.operators.groups import spread
from tapemill.schemas import Schema, to_ddl
from tapemill.sources.jdbc import to_sql_literal
from tapemill.workspace import materialize, new_scratch_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_PREFIX = "sqlite3:"

_LOCK_TIMEOUT_SECONDS = 600
_CACHE_SIZE_KIB = 32_768
_FETCH_SIZE = 10_000

# SQLite stores decimals as doubles, which round-trip this many significant digits exactly.
_MAX_EXACT_DIGITS = 15

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def create_shared_db_url(spark: SparkSession) -> str | None:
    """Return the URL of a new database in shared storage, or None if that storage is not a mounted file system."""
    db_dir = files.qualified(spark, new_scratch_path(spark, "database"))
    if not db_dir.startswith("file:"):
        return None
    files.create_folder(spark, db_dir)
    return f"{URL_PREFIX}{db_dir.removeprefix('file:')}/market.db"


@dataclass(frozen=True)
class SqliteTable:
    """The table ``name`` in the database at ``path``. ``schema`` is required because SQLite does not enforce types.

    ``renamed`` maps DataFrame column names to database column names where they differ. Matching is case-insensitive.
    """

    spark: SparkSession
    path: str
    name: str
    schema: Schema
    renamed: Mapping[str, str] = field(default_factory=dict)

    # Use large batches: each commit rewrites every index page it touched, and a rejected row does not fail its batch.
    batch_rows: ClassVar[int] = 25_000

    def quoted(self, column: str) -> str:
        """Return a column's database name in backticks, since SQLite treats unknown double-quoted names as strings."""
        return f"`{self.renamed.get(column, column)}`"

    def literal(self, value: str | date) -> str:
        """Format a string or date as a SQL literal."""
        return to_sql_literal(str(value)).replace("\0", "' || char(0) || '")

    def equals(self, column: str, *values: str) -> str:
        """Build a predicate matching any of ``values`` exactly, regardless of the column's collation."""
        return f"{self.quoted(column)} COLLATE BINARY IN ({', '.join(map(self.literal, values))})"

    def read(self) -> DataFrame:
        """Read over one connection, mapping column names."""
        return self._select(["1 = 1"])

    def between(
        self, column: str, start: date, end: date, **filters: Sequence[str]
    ) -> DataFrame:
        """Read an inclusive date range, partitioned across tasks.

        ``filters`` maps other columns to their allowed values and is also pushed down. An empty list means no filter.
        """
        num_days = (end - start).days + 1
        if num_days < 1:
            return self._select([])
        num_partitions = min(num_days, self.spark.sparkContext.defaultParallelism)
        predicates = [
            self.equals(name, *values) for name, values in filters.items() if values
        ]

        def build_range_condition(start_offset: int, end_offset: int) -> str:
            lower, upper = (
                self.literal(start + timedelta(offset))
                for offset in (start_offset, end_offset - 1)
            )
            return " AND ".join(
                [f"{self.quoted(column)} BETWEEN {lower} AND {upper}", *predicates]
            )

        return self._select(
            [
                build_range_condition(*bounds)
                for bounds in pairwise(
                    num_days * i // num_partitions for i in range(num_partitions + 1)
                )
            ]
        )

    def highest(self, column: str, limit: int, conditions: Sequence[str]) -> DataFrame:
        """Return the top ``limit`` rows by non-null ``column`` for each SQL condition, including ties.

        The filter, sort and limit are pushed down to the database.
        """
        order_col = self.quoted(column)

        def build_top_n_condition(condition: str) -> str:
            ranked_sql = f"SELECT {order_col} FROM {self.name} WHERE ({condition}) AND {order_col} IS NOT NULL ORDER BY {order_col} DESC"
            return f"({condition}) AND {order_col} >= (SELECT MIN({order_col}) FROM ({ranked_sql} LIMIT {limit:d}))"

        return self._select(
            list(map(build_top_n_condition, conditions)) if limit > 0 else []
        )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements, such as the table's DDL, in a single transaction."""
        with closing(_connect(self.path)) as connection, connection:
            connection.execute("BEGIN IMMEDIATE")
            for statement in statements:
                connection.execute(statement)

    def exists(self) -> bool:
        """Return whether the table exists."""
        with closing(_connect(self.path)) as connection:
            return (
                connection.execute(
                    "SELECT 1 FROM pragma_table_info(?)", [self.name]
                ).fetchone()
                is not None
            )

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], batch_rows: int = batch_rows
    ) -> DataFrame:
        """Upsert rows by key and return the rejected rows, with the reason in a ``refusal`` column.

        The table's schema and its other rows and columns are unchanged. Each batch is one idempotent transaction,
        so task retries are safe. If interrupted, rerun the upsert.
        """
        path = self.path
        statement = self._upsert_statement(df.columns, key_cols)
        output_schema = {**dict(df.dtypes), "refusal": "string"}
        storage_types = _get_storage_types(output_schema)

        def upsert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                record
                for batch in batches
                for record in zip(*batch.to_pydict().values())
            )
            with closing(_connect(path)) as connection:
                for batch in batched(records, batch_rows):
                    if rejected_records := _execute_batch(connection, statement, batch):
                        yield _to_record_batch(rejected_records, storage_types)

        sorted_df = spread(df, key_cols[:1], df.count()).sortWithinPartitions(*key_cols)
        params_df = sorted_df.select(
            *(
                _to_storage_type(name, dtype).cast(storage_types[name])
                for name, dtype in df.dtypes
            )
        )
        rejected_df = materialize(
            params_df.mapInArrow(upsert_partition, to_ddl(storage_types)),
            "refused-rows",
        )
        return rejected_df.select(
            *map(_as_ours, output_schema, output_schema.values())
        ).distinct()

    def _upsert_statement(self, columns: Sequence[str], key_cols: Sequence[str]) -> str:
        """Build the upsert statement. It is a no-op if a different key conflicts only under the table's collation."""
        quoted_cols = list(map(self.quoted, columns))
        quoted_keys = list(map(self.quoted, key_cols))
        set_clause = ", ".join(
            f"{name} = excluded.{name}"
            for name in quoted_cols
            if name not in quoted_keys
        )
        key_condition = " AND ".join(
            f"{name} COLLATE BINARY = excluded.{name}" for name in quoted_keys
        )
        return (
            f"INSERT INTO {self.name} ({', '.join(quoted_cols)}) VALUES ({', '.join('?' * len(quoted_cols))}) "
            f"ON CONFLICT ({', '.join(quoted_keys)}) DO UPDATE SET {set_clause} WHERE {key_condition}"
        )

    def _select(self, conditions: Sequence[str]) -> DataFrame:
        """Read the rows matching each SQL condition, distributing the conditions across tasks."""
        path = self.path
        storage_types = _get_storage_types(self.schema)
        select_sql = (
            f"SELECT {', '.join(map(self.quoted, storage_types))} FROM {self.name}"
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(_connect(path)) as connection:
                for index in (
                    index for batch in batches for index in batch["id"].to_pylist()
                ):
                    cursor = connection.execute(
                        f"{select_sql} WHERE {conditions[index]}"
                    )
                    while records := cursor.fetchmany(_FETCH_SIZE):
                        yield _to_record_batch(records, storage_types)

        num_partitions = (
            min(len(conditions), self.spark.sparkContext.defaultParallelism) or 1
        )
        raw_df = self.spark.range(
            len(conditions), numPartitions=num_partitions
        ).mapInArrow(read_partition, to_ddl(storage_types))
        return raw_df.select(*map(_as_ours, self.schema, self.schema.values()))


def _connect(path: str) -> sqlite3.Connection:
    connection = sqlite3.connect(
        path, timeout=_LOCK_TIMEOUT_SECONDS, isolation_level=None
    )
    connection.execute(f"PRAGMA cache_size = -{_CACHE_SIZE_KIB}")
    return connection


def _execute_batch(
    connection: sqlite3.Connection, statement: str, records: Sequence[tuple]
) -> list[tuple]:
    """Execute a statement for each record in one transaction and return the rejected records with their reasons."""
    rejected_records = []
    with connection, closing(connection.cursor()) as cursor:
        cursor.execute("BEGIN IMMEDIATE")
        for record in records:
            try:
                if not cursor.execute(statement, record).rowcount:
                    rejected_records.append(
                        (*record, "duplicate key under the table's collation")
                    )
            except sqlite3.IntegrityError as error:
                # If the table rolled back the transaction (e.g. ON CONFLICT ROLLBACK), earlier records were undone too.
                if not connection.in_transaction:
                    raise
                rejected_records.append((*record, str(error)))
    return rejected_records


def _get_storage_types(schema: Schema) -> dict[str, str]:
    """Map each column to the Spark type matching its SQLite storage class: bigint, double or string."""

    def get_storage_type(kind: str) -> str:
        base_type, _, type_params = kind.partition("(")
        if (
            base_type == "decimal"
            and int(type_params.partition(",")[0]) > _MAX_EXACT_DIGITS
        ):
            raise ValueError(f"SQLite cannot hold a {kind} exactly")
        return {
            "int": "bigint",
            "bigint": "bigint",
            "decimal": "double",
            "double": "double",
        }.get(base_type, "string")

    return {name: get_storage_type(dtype) for name, dtype in schema.items()}


def _to_storage_type(name: str, kind: str) -> Column:
    """Convert timestamps to timezone-naive UTC, matching SQLite's date functions. Other types pass through."""
    utc_expr = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(`{name}`) * INTERVAL '0.000001' SECOND"
    return F.expr(utc_expr).alias(name) if kind == "timestamp" else F.col(name)


def _as_ours(name: str, kind: str) -> Column:
    """Cast a stored column to its Spark type, treating timestamps without a time zone as UTC."""
    value = (
        F.regexp_replace(name, r"[ T][\d:.]+$", "$0Z")
        if kind == "timestamp"
        else F.col(name)
    )
    return value.cast(kind).alias(name)


def _to_record_batch(records: Sequence[tuple], storage_types: Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, _ARROW_TYPES[dtype])
        for values, dtype in zip(zip(*records), storage_types.values())
    ]
    return pa.record_batch(columns, list(storage_types))
