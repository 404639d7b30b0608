"""Shared storage for intermediate results, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tapemill import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("temporary_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tapemill-')}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for the output of a one-off run."""
    return f"{shared_folder(spark)}/tapemill/{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared storage that is removed when the enclosing scope or the application exits."""
    folder = files.create_unique_folder(
        spark, f"{shared_folder(spark)}/tapemill/{purpose}"
    )
    folder.remove_at_exit()
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def temporary_scope() -> Iterator[None]:
    """Remove temporary folders created inside the block on exit, so streaming queries do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back to truncate lineage.

    Unlike a checkpoint, the copy is columnar and has a known size, which Spark needs to choose a join strategy.
    """
    path = create_temp_folder(rows.sparkSession, purpose)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
