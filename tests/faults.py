"""Fault injection helpers that crash jobs midway and corrupt files to verify that a job does not read them."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest

from tapemill import files


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException so that jobs do not catch it."""


def crash_before_rename(
    rename_index: int, job: Callable[[], object], only: str = ""
) -> bool:
    """Run ``job``, crashing before rename ``rename_index`` of paths containing ``only``. Return whether it crashed."""
    rename_counter = count()
    original_move = files.move

    def move_or_crash(spark, source: str, target: str) -> None:
        if only in source and next(rename_counter) >= rename_index:
            raise SimulatedCrash
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(files, "move", move_or_crash)
        try:
            job()
        except SimulatedCrash:
            return True
    return False


def list_parquet_files(folder: str) -> set[Path]:
    """List all Parquet files under a folder recursively. Every write produces new file names."""
    return set(Path(folder).rglob("*.parquet"))


def corrupt_parquet_files(folder: str, subfolder_glob: str) -> None:
    """Overwrite the Parquet files in matching subfolders with invalid bytes, so reading one raises an error."""
    paths = list(Path(folder).glob(f"{subfolder_glob}/*.parquet"))
    assert paths
    for path in paths:
        path.write_bytes(b"junk" * 100)
