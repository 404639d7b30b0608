"""Crash-safe dynamic partition overwrite: only the partitions present in the staged output are replaced.

Spark's commit protocol deletes a partition before renaming the new one into place, and discards its staging directory
on failure, so a crash can lose rows that a rerun cannot recompute. Here the completed output is first renamed to
``<path>.staged``, where it survives a failed run. The next process to open the path completes any pending renames.
"""

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tapemill import files

# The staged output's subdirectory sets the write mode: full overwrite, partition overwrite or file append.
WHOLE = "whole"
PARTITIONS = "partitions"
FILES = "files"

_locks: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


def get_staging_path(path: str) -> str:
    """Return the directory that holds a pending write to ``path`` until it is fully committed."""
    return f"{path.rstrip('/')}.staged"


def get_archive_path(path: str) -> str:
    """Return the archive location for replaced directories.

    A run never deletes another run's output, so retention is up to the table's owner.
    """
    return f"{path.rstrip('/')}.superseded"


def publish(
    spark: SparkSession, copy: str, path: str, is_own: Callable[[str], bool]
) -> None:
    """Commit the completed output at ``copy`` to ``path``.

    Replaced directories are moved to ``copy`` if they all satisfy ``is_own``, and are archived otherwise.
    """
    with _locks[path]:
        _recover_staged_commit(spark, path)
        files.move(spark, copy, get_staging_path(path))
        replaced_paths = _apply_staged_renames(spark, path)
        files.move(
            spark,
            get_staging_path(path),
            copy if all(map(is_own, replaced_paths)) else _new_archive_entry_path(path),
        )


def recover_staged_commit(spark: SparkSession, path: str) -> None:
    """Complete any staged commit left by an interrupted run."""
    with _locks[path]:
        _recover_staged_commit(spark, path)


def _recover_staged_commit(spark: SparkSession, path: str) -> None:
    if files.exists(spark, get_staging_path(path)):
        _apply_staged_renames(spark, path)
        files.move(spark, get_staging_path(path), _new_archive_entry_path(path))


def _apply_staged_renames(spark: SparkSession, path: str) -> list[str]:
    """Apply the pending renames and return the backup paths of the replaced directories.

    An empty staged directory removes its target without replacing it.
    """
    staging_dir = get_staging_path(path)
    replaced_paths = []
    for entry in files.matching(spark, staging_dir, f"{{{WHOLE},{PARTITIONS}/*}}"):
        source_path = f"{staging_dir}/{entry}"
        backup_path = f"{staging_dir}/replaced/{entry}"
        target_path = path if entry == WHOLE else f"{path}/{entry.partition('/')[2]}"
        if not files.exists(spark, backup_path) and files.exists(spark, source_path):
            if files.exists(spark, target_path):
                files.move(spark, target_path, backup_path)
                replaced_paths.append(backup_path)
            else:
                files.create_folder(spark, backup_path)
        if files.count(spark, source_path):
            files.move(spark, source_path, target_path)
    for entry in files.matching(spark, f"{staging_dir}/{FILES}", "{*,*/*}.parquet"):
        files.move(spark, f"{staging_dir}/{FILES}/{entry}", f"{path}/{entry}")
    return replaced_paths


def _new_archive_entry_path(path: str) -> str:
    return f"{get_archive_path(path)}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
