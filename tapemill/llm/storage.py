"""Materialize intermediate tables in the shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, and feeds its next join through a plain shuffle,
which is the only plan shape where adaptive query execution splits skewed partitions.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.workspace import create_temp_folder, temporary_scope

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20

_COMPACT = {"compression": "zstd"}
_PLAIN = {"compression": "none", "parquet.enable.dictionary": "false"}
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back, so it is computed only once."""
    return materialize_result(rows.sparkSession, purpose, lambda: rows)


def materialize_result(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables it created."""
    return _write_and_reload(create_temp_folder(spark, purpose), compute, _COMPACT)


def materialize_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the persistent table at ``path``, first computing and atomically committing it if it does not exist."""
    if not files.exists(spark, path):
        with files.create_unique_folder(spark, f"{path}.draft") as staging_dir:
            _write_and_reload(f"{staging_dir}/rows", compute, _COMPACT)
            files.move(spark, f"{staging_dir}/rows", path)
    return spark.read.parquet(path)


def materialize_lookup_table(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``materialize_result``, but add a join hint: broadcast if the table is small enough, otherwise shuffle hash.

    The table is written uncompressed so that its size on disk also bounds its size in memory.
    """
    path = create_temp_folder(spark, purpose)
    df = _write_and_reload(path, compute, _PLAIN)
    can_broadcast = (
        files.size(spark, path) <= MAX_BROADCAST_BYTES
        and df.count() <= MAX_BROADCAST_ROWS
    )
    return F.broadcast(df) if can_broadcast else hint_shuffle_join(df)


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, to avoid broadcasting a narrow side that grows with the corpus or sorting the wide side."""
    return rows.hint("shuffle_hash")


def _write_and_reload(
    path: str, compute: Callable[[], DataFrame], options: Mapping[str, str]
) -> DataFrame:
    with temporary_scope():
        df = compute()
        with _shuffle_cleanup(df.sparkSession):
            df.write.mode("append").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which are unused after a write but otherwise kept until garbage collection."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)
