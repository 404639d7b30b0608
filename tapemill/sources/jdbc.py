"""A table that already exists in a relational database, through Spark's JDBC source and sink.

Reads leave as much as they can to the database. Spark's writer can only insert, so a load goes to a staging table,
from all tasks at once, and the database merges it in. The SQL is standard, and no row passes through Spark's driver.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, reduce
from itertools import batched
from typing import ClassVar

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.workspace import is_local, materialize, new_scratch_path

JDBC_URL_CONF_KEY = "spark.tapemill.jdbcUrl"
BATCH_SIZE = 1_000

_CONDITIONS_PER_QUERY = 16

# Spark types whose standard SQL names differ. Staged strings use Derby's maximum VARCHAR length.
_SQL_TYPES = {"string": "VARCHAR(32672)", "double": "DOUBLE PRECISION"}

# SQLSTATE classes caused by bad rows: cardinality violation, data exception and integrity constraint violation.
_ROW_ERROR_SQLSTATE_CLASSES = ("21", "22", "23")


def get_session_jdbc_url(spark: SparkSession) -> str:
    """Return ``spark.tapemill.jdbcUrl``, falling back to a new embedded Derby database in local mode."""
    if url := spark.conf.get(JDBC_URL_CONF_KEY, None):
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_CONF_KEY} to a database that every executor can reach"
        )
    files.create_folder(
        spark, db_dir := new_scratch_path(spark, "database").removeprefix("file:")
    )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_dir}/derby.log"
    )
    return f"jdbc:derby:{db_dir}/market;create=true"


def to_sql_literal(value: str | date) -> str:
    """Format a string or date as a SQL literal."""
    return (
        f"CAST('{value}' AS DATE)"
        if isinstance(value, date)
        else "'" + value.replace("'", "''") + "'"
    )


@dataclass(frozen=True)
class JdbcTable:
    """The table ``name`` at a JDBC ``url``, with read and write parallelism limited by ``connections``.

    ``renamed`` maps DataFrame column names to database column names where they differ. Matching is case-insensitive.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    batch_rows: ClassVar[int] = BATCH_SIZE

    def quoted(self, column: str) -> str:
        """Return the quoted database identifier for a DataFrame column."""
        return f'"{self._stored_names[column]}"'

    def literal(self, value: str | date) -> str:
        """Format a string or date as a SQL literal."""
        return to_sql_literal(value)

    def equals(self, column: str, *values: str) -> str:
        """Build a predicate matching any of ``values`` exactly, even in databases that ignore trailing spaces."""
        return " OR ".join(
            _exact_match_condition(self.quoted(column), to_sql_literal(value))
            for value in values
        )

    def read(self) -> DataFrame:
        """Read over one connection, mapping column names. Spark pushes down filters and column pruning."""
        return self._as_ours(self._load(self.name))

    def between(
        self, column: str, start: date, end: date, **filters: Sequence[str]
    ) -> DataFrame:
        """Read an inclusive date range, partitioned across connections.

        ``filters`` maps other columns to their allowed values and is also pushed down. An empty list means no filter.
        """
        partition_options = {
            "partitionColumn": self._stored_names[column],
            "numPartitions": self.connections,
        }
        df = self._load(
            self.name, **partition_options, lowerBound=start, upperBound=max(start, end)
        )
        predicates = (
            F.col(name).isin(list(values)) for name, values in filters.items() if values
        )
        return reduce(
            DataFrame.where,
            predicates,
            self._as_ours(df).filter(F.col(column).between(start, end)),
        )

    def highest(self, column: str, limit: int, conditions: Sequence[str]) -> DataFrame:
        """Return the top ``limit`` rows by non-null ``column`` for each SQL condition, including ties.

        The filter, sort and limit are written in SQL because Spark only pushes limits down to some databases.
        Tie-breaking is left to the caller, since string collation varies between databases.
        """
        order_col = self.quoted(column)

        def build_top_n_query(condition: str) -> str:
            ranked_sql = f"SELECT {order_col} FROM {self.name} WHERE ({condition}) AND {order_col} IS NOT NULL ORDER BY {order_col} DESC"
            cutoff_sql = f"SELECT MIN({order_col}) FROM ({ranked_sql} FETCH FIRST {limit:d} ROWS ONLY) places"
            return f"SELECT * FROM {self.name} WHERE ({condition}) AND {order_col} >= ({cutoff_sql})"

        if limit < 1 or not conditions:
            return self.read().limit(0)
        queries = (
            " UNION ALL ".join(map(build_top_n_query, batch))
            for batch in batched(conditions, _CONDITIONS_PER_QUERY)
        )
        result_df = reduce(
            DataFrame.union, (self._load(f"({query}) best") for query in queries)
        )
        return self._as_ours(result_df.coalesce(self.connections))

    def execute(self, *statements: str) -> None:
        """Execute SQL statements, such as the table's DDL, in a single transaction."""
        with self._connection() as connection:
            _execute_transaction(connection, *statements)

    def exists(self) -> bool:
        """Return whether the table exists."""
        try:
            self.execute(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _get_sql_state(error).startswith("42"):
                return False
            raise
        return True

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], batch_rows: int = BATCH_SIZE
    ) -> DataFrame:
        """Upsert rows by key and return the rejected rows, with the reason in a ``refusal`` column.

        The table's schema and its other rows and columns are unchanged. Each batch is one transaction. A rejected
        batch is bisected to isolate the bad rows, which also separates any duplicates staged by a task retry.
        If interrupted, rerun the upsert.
        """
        sql_types = {
            self._stored_names[name]: _SQL_TYPES.get(dtype, dtype)
            for name, dtype in df.dtypes
        }
        columns_ddl = ", ".join(
            f'"{name}" {sql_type}' for name, sql_type in sql_types.items()
        )
        staging_ddl = f'{columns_ddl}, "_refusal" VARCHAR(2000), "_entry" BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY'
        with self._own_table(staging_ddl) as staging_table, self._own_table(
            columns_ddl
        ) as batch_table, self._connection() as connection:
            sorted_df = (
                df.coalesce(self.connections)
                .sortWithinPartitions(*key_cols)
                .toDF(*sql_types)
            )
            sorted_df.write.option("batchsize", batch_rows).jdbc(
                self.url, staging_table, "append"
            )
            column_list = ", ".join(map(self.quoted, df.columns))
            merge_statements = self._merge_statements(batch_table, df, key_cols)

            def merge_range(start_id: int, end_id: int) -> None:
                range_condition = f'"_entry" >= {start_id} AND "_entry" < {end_id}'
                try:
                    insert_sql = f"INSERT INTO {batch_table} SELECT {column_list} FROM {staging_table} WHERE {range_condition}"
                    _execute_transaction(
                        connection,
                        insert_sql,
                        *merge_statements,
                        f"TRUNCATE TABLE {batch_table}",
                    )
                except Py4JJavaError as error:
                    if not _get_sql_state(error).startswith(
                        _ROW_ERROR_SQLSTATE_CLASSES
                    ):
                        raise
                    if end_id - start_id > 1:
                        merge_range(start_id, (start_id + end_id) // 2)
                        merge_range((start_id + end_id) // 2, end_id)
                    else:
                        reason = to_sql_literal(
                            error.java_exception.getMessage()[:1000]
                        )
                        _execute_transaction(
                            connection,
                            f'UPDATE {staging_table} SET "_refusal" = {reason} WHERE {range_condition}',
                        )

            min_id, max_id = self._load(
                f'(SELECT MIN("_entry") AS a, MAX("_entry") AS z FROM {staging_table}) ends'
            ).first()
            for batch_start in range(min_id, max_id + 1, batch_rows) if max_id else ():
                merge_range(batch_start, min(batch_start + batch_rows, max_id + 1))
            rejected_df = (
                self._load(staging_table)
                .filter(F.isnotnull("_refusal"))
                .drop("_entry")
                .distinct()
            )
            return materialize(rejected_df.toDF(*df.columns, "refusal"), "refused-rows")

    @cached_property
    def _stored_names(self) -> dict[str, str]:
        db_to_df_names = {
            db_name.lower(): name for name, db_name in self.renamed.items()
        }
        return {
            db_to_df_names.get(db_name.lower(), db_name.lower()): db_name
            for db_name in self._load(self.name).columns
        }

    def _load(self, table: str, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, dbtable=table, fetchsize=10_000, **options)
            .load()
        )

    def _as_ours(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                df[db_name].alias(name, metadata={})
                for name, db_name in self._stored_names.items()
            )
        )

    def _merge_statements(
        self, batch_table: str, df: DataFrame, key_cols: Sequence[str]
    ) -> tuple[str, str]:
        """Build separate update and insert statements, since Derby skips constraint checks for inserts in a MERGE."""

        def build_key_condition(name: str) -> str:
            operands = f"t.{self.quoted(name)}", f"s.{self.quoted(name)}"
            return (
                _exact_match_condition(*operands)
                if dict(df.dtypes)[name] == "string"
                else " = ".join(operands)
            )

        merge_condition = " AND ".join(map(build_key_condition, key_cols))
        column_list = ", ".join(map(self.quoted, df.columns))
        set_clause = ", ".join(
            f"{self.quoted(name)} = s.{self.quoted(name)}"
            for name in df.columns
            if name not in key_cols
        )
        insert_condition = (
            f"NOT EXISTS (SELECT 1 FROM {self.name} t WHERE {merge_condition})"
        )
        return (
            f"MERGE INTO {self.name} t USING {batch_table} s ON {merge_condition} WHEN MATCHED THEN UPDATE SET {set_clause}",
            f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {batch_table} s WHERE {insert_condition}",
        )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a connection with Spark's connection factory, which resolves the same JDBC drivers as Spark tasks."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap({"url": self.url, "dbtable": self.name})
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(settings)
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            yield connection

    @contextmanager
    def _own_table(self, columns_ddl: str) -> Iterator[str]:
        temp_table = f"tapemill_{uuid.uuid4().hex}"
        self.execute(f"CREATE TABLE {temp_table} ({columns_ddl})")
        try:
            yield temp_table
        finally:
            self.execute(f"DROP TABLE {temp_table}")


def _execute_transaction(connection: JavaObject, *statements: str) -> None:
    try:
        with closing(connection.createStatement()) as cursor:
            for statement in statements:
                cursor.execute(statement)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise


def _exact_match_condition(left: str, right: str) -> str:
    return f"{left} = {right} AND LENGTH({left}) = LENGTH({right})"


def _get_sql_state(error: Py4JJavaError) -> str:
    cause = error.java_exception
    return (cause.getSQLState() if "getSQLState" in dir(cause) else None) or ""
