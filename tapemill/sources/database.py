"""Mirror a keyed table to a relational database.

Spark's JDBC writer only supports inserts, and one rejected row fails the whole job. Instead, each task opens its own
connection through a Python DB-API driver, upserts its partition in batches, and returns the batch results as rows.
Upserts use ``INSERT ... ON CONFLICT``, which both PostgreSQL and SQLite support.
"""

import importlib
import logging
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.schemas import Schema, to_ddl
from tapemill.workspace import materialize, new_scratch_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

DATABASE_URL_CONF_KEY = "spark.tapemill.database"
BATCH_SIZE = 1_000

# Each row stores a hash of its key or series columns. Parallel reads are partitioned by ranges of this hash.
_KEY_HASH_COLUMN = "key_hash"
_HASH_RANGE = 2**31 - 1

# SQLite allows only one writer at a time, so tasks need a long lock timeout.
_CONNECT_OPTIONS = {"sqlite3": {"timeout": 600}}

# Spark types that have a different name in SQL databases. TEXT has no length limit.
_SQL_TYPES = {
    "string": "TEXT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


@dataclass(frozen=True)
class LoadReport:
    """Row and batch counts for one database load."""

    total_rows: int
    loaded_rows: int
    batches: int
    failed_batches: int

    @property
    def failed_rows(self) -> int:
        """Number of rows in batches that the database rejected."""
        return self.total_rows - self.loaded_rows


@dataclass(frozen=True)
class Database:
    """Client for a database reachable from every executor, with a limit on concurrent connections.

    ``address`` has the form ``<DB-API module>:<connect argument>``, as in ``psycopg:dbname=market``.
    """

    spark: SparkSession
    address: str = field(repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database set in ``spark.tapemill.database``, defaulting to a new SQLite file in the shared directory.

        The SQLite fallback requires a mounted file system whose file locks work across nodes.
        """
        if address := spark.conf.get(DATABASE_URL_CONF_KEY, None):
            return cls(spark, address)
        db_dir = files.qualified(spark, new_scratch_path(spark, "database"))
        if not db_dir.startswith("file:"):
            raise RuntimeError(
                f"Set {DATABASE_URL_CONF_KEY} to a database that every executor can reach"
            )
        files.create_folder(spark, db_dir)
        return cls(spark, f"sqlite3:{db_dir.removeprefix('file:')}/mirror.db")

    def read(self, table: str, schema: Schema, where: str = "TRUE") -> DataFrame:
        """Read the ``schema`` columns of a mirrored table in parallel, pushing the ``where`` predicate down to the database."""
        address = self.address
        columns = list(schema)
        stride = _HASH_RANGE // self.connections + 1
        query = f"SELECT {_format_column_list(columns)} FROM {table} WHERE ({where})"

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(_connect(address)) as connection, closing(
                connection.cursor()
            ) as cursor:
                for lower_bound in (
                    bound for batch in batches for bound in batch["id"].to_pylist()
                ):
                    cursor.execute(
                        f"{query} AND {_KEY_HASH_COLUMN} >= {lower_bound} AND {_KEY_HASH_COLUMN} < {lower_bound + stride}"
                    )
                    while records := cursor.fetchmany(10 * BATCH_SIZE):
                        string_columns = (
                            [None if value is None else str(value) for value in values]
                            for values in zip(*records)
                        )
                        yield pa.record_batch(
                            [
                                pa.array(column, pa.string())
                                for column in string_columns
                            ],
                            columns,
                        )

        ranges_df = self.spark.range(0, _HASH_RANGE, stride, self.connections)
        raw_df = ranges_df.mapInArrow(
            read_partition, to_ddl(dict.fromkeys(columns, "string"))
        )
        return raw_df.select(
            *(F.col(name).cast(dtype) for name, dtype in schema.items())
        )

    def upsert(
        self,
        df: DataFrame,
        table: str,
        key_columns: Sequence[str],
        batch_rows: int = BATCH_SIZE,
        series: Sequence[str] = (),
    ) -> LoadReport:
        """Upsert rows by key, creating the table if it does not exist.

        Each batch of ``batch_rows`` rows is one idempotent transaction, so task retries are safe. A rejected
        batch is logged and counted without stopping the load. ``series`` lists leading key columns to cluster
        rows by, so that each batch touches few index pages regardless of table size.
        """
        hashed_df = df.withColumn(
            _KEY_HASH_COLUMN, F.pmod(F.xxhash64(*(series or key_columns)), _HASH_RANGE)
        )
        address = self.address
        dtypes = dict(hashed_df.dtypes)
        self._create(table, dtypes, key_columns)

        def upsert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                record
                for batch in batches
                for record in zip(*batch.to_pydict().values())
            )
            db_driver = _import_driver(address)
            statement = _upsert_statement(
                table,
                list(dtypes),
                key_columns,
                "?" if db_driver.paramstyle == "qmark" else "%s",
            )
            with closing(_connect(address)) as connection, closing(
                connection.cursor()
            ) as cursor:
                for batch in batched(records, batch_rows):
                    error_message = None
                    try:
                        cursor.executemany(statement, batch)
                        connection.commit()
                    except db_driver.DatabaseError as error:
                        connection.rollback()
                        error_message = str(error)
                    yield pa.record_batch(
                        {
                            "size": [len(batch)],
                            "refusal": pa.array([error_message], pa.string()),
                        }
                    )

        sorted_df = hashed_df.repartition(
            self.connections, _KEY_HASH_COLUMN
        ).sortWithinPartitions(_KEY_HASH_COLUMN, *key_columns)
        params_df = sorted_df.select(*map(_to_bind_parameter, dtypes, dtypes.values()))
        results_df = materialize(
            params_df.mapInArrow(upsert_partition, "size bigint, refusal string"),
            "load-outcomes",
        )
        *counts, sample_error = results_df.selectExpr(
            "coalesce(sum(size), 0)",
            "coalesce(sum(IF(refusal IS NULL, size, 0)), 0)",
            "count(*)",
            "count(refusal)",
            "min(refusal)",
        ).first()
        report = LoadReport(*counts)
        logger.info("Loaded %s: %s", table, report)
        if sample_error:
            logger.error(
                "%d batches were refused, one of them with: %s",
                report.failed_batches,
                sample_error,
            )
        return report

    def _create(
        self, table: str, dtypes: Mapping[str, str], key_columns: Sequence[str]
    ) -> None:
        schema_ddl = ", ".join(
            f'"{name}" {_SQL_TYPES.get(dtype, dtype)}{" NOT NULL" if name in key_columns else ""}'
            for name, dtype in dtypes.items()
        )
        with closing(_connect(self.address)) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.execute(
                f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}, PRIMARY KEY ({_format_column_list(key_columns)}))"
            )
            cursor.execute(
                f"CREATE INDEX IF NOT EXISTS {table.rpartition('.')[2]}_by_hash ON {table} ({_KEY_HASH_COLUMN})"
            )
            connection.commit()


def _import_driver(address: str) -> Any:
    return importlib.import_module(address.partition(":")[0])


def _connect(address: str) -> Any:
    driver_name, _, dsn = address.partition(":")
    return _import_driver(address).connect(dsn, **_CONNECT_OPTIONS.get(driver_name, {}))


def _to_bind_parameter(name: str, kind: str) -> Column:
    """Convert dates, timestamps and decimals to strings so that drivers do not round them or shift time zones."""
    if kind == "timestamp":
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX").alias(name)
    return (
        F.col(name).cast("string")
        if kind.startswith(("date", "decimal"))
        else F.col(name)
    )


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _upsert_statement(
    table: str, columns: Sequence[str], key_columns: Sequence[str], placeholder: str
) -> str:
    updates = ", ".join(
        f'"{name}" = excluded."{name}"' for name in columns if name not in key_columns
    )
    return (
        f"INSERT INTO {table} ({_format_column_list(columns)}) VALUES ({', '.join([placeholder] * len(columns))}) "
        f"ON CONFLICT ({_format_column_list(key_columns)}) DO UPDATE SET {updates}"
    )
