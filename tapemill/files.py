"""Hadoop FileSystem helpers for operations that Spark has no API for. The file system is resolved from each path."""

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory is missing or empty. Fetches only the first page of a paginated listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return not (fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext())


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so any library resolves it from any working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a PyArrow-compatible URI for tasks that open files directly."""
    return quote(qualified(spark, path), safe=":/@").replace("s3a://", "s3://", 1)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory, raising FileExistsError if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, raising FileExistsError if the target exists or the rename fails."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"Cannot move {source} to {target}")


class OwnedPath:
    """A file or directory created by the current run. The library never deletes any other paths.

    As a context manager, it returns the path on entry and deletes it on exit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the path recursively and cancel any pending delete-on-exit."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Schedule the path for deletion when the application exits, unless it is removed earlier."""
        self._system.deleteOnExit(self._location)


def create_unique_folder(spark: SparkSession, prefix: str) -> OwnedPath:
    """Create a directory whose path is ``prefix`` followed by a UUID suffix."""
    create_folder(spark, path := f"{prefix}-{uuid.uuid4().hex}")
    return OwnedPath(spark, path)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``. Empty if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    base_path = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    return sorted(
        status.getPath().toUri().getPath()[len(base_path) + 1 :]
        for status in _glob(spark, folder, pattern)
    )


def count(spark: SparkSession, folder: str, pattern: str | None = None) -> int:
    """Count the files under a directory recursively, or the paths matching a glob pattern if one is given."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        len(_glob(spark, folder, pattern))
        if pattern
        else fs.getContentSummary(hadoop_path).getFileCount()
    )


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or ()
