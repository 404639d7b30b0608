"""Tests that dataset writes are atomic and rewrite only the affected partitions."""

import shutil
from dataclasses import replace
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapemill import files
from tapemill.columns import DAILY_KEY
from tapemill.operators.keyed import upsert
from tapemill.plans.runs import run_concurrently
from tapemill.plans.upkeep import (
    compact,
    find_fragmented_partitions,
    list_superseded_versions,
)
from tapemill.schemas import PRICE_UPDATES
from tapemill.sources.baseline import freeze_baseline, load_baseline
from tapemill.sources.dataset import Dataset, read_dataset
from tapemill.sources.lake import DAILY_PARTITION_SPECS, TRADE_YEAR_PARTITION
from tapemill.streaming.ticks import read_prices_since
from tapemill.workspace import shared_folder, create_temp_folder, temporary_scope
from tests.builders import day, rows, table
from tests.faults import list_parquet_files, corrupt_parquet_files, crash_before_rename

SCHEMA = {"ticker": "string", "trade_date": "date", "macd": "double"}
OLDEST = ("A", day(-400), 0)
LAST_YEAR = ("A", day(-1), 1)
THIS_YEAR = ("A", day(0), 2)
NEXT_YEAR = ("B", day(400), 4)
UNDATED = ("B", None, 3)


@pytest.fixture
def stored(spark, tmp_path):
    dataset = Dataset(
        spark, str(tmp_path / "table"), TRADE_YEAR_PARTITION, DAILY_KEY, SCHEMA
    )
    dataset.replace(table(spark, SCHEMA, [LAST_YEAR, THIS_YEAR]))
    return dataset


def test_upsert_rewrites_only_affected_partitions(spark, stored):
    files_before = list_parquet_files(stored.path)
    incoming_df = table(spark, SCHEMA, [("A", day(0), 9)])
    stored.update(
        lambda df: upsert(df, incoming_df, DAILY_KEY), stored.periods_of(incoming_df)
    )
    assert rows(stored.read()) == [LAST_YEAR, ("A", day(0), 9)]
    assert [
        path.parent.name for path in files_before & list_parquet_files(stored.path)
    ] == ["trade_year=2024"]


def test_failed_write_leaves_dataset_unchanged_and_can_be_retried(stored):
    with pytest.raises(Exception, match="made-up failure"):
        stored.update(
            lambda df: df.withColumn("macd", F.raise_error("made-up failure"))
        )
    assert rows(stored.read()) == [LAST_YEAR, THIS_YEAR]
    stored.update(lambda df: df.where("macd = 2"))
    assert rows(stored.read()) == [THIS_YEAR]


@pytest.mark.parametrize(
    ("change", "kept"),
    [
        (Dataset.replace, []),
        (lambda dataset, df: dataset.overwrite(df, {"2024", "2025", "2026"}), [OLDEST]),
        (
            lambda dataset, df: dataset.append(df, batch_id=7),
            [OLDEST, LAST_YEAR, THIS_YEAR],
        ),
    ],
    ids=["replace", "overwrite", "append"],
)
def test_write_is_atomic_and_retryable_after_crash_at_any_rename(
    spark, stored, tmp_path, change, kept
):
    stored.append(table(spark, SCHEMA, [OLDEST]))
    new_rows = [("B", day(0), 5), NEXT_YEAR]
    for step in count():
        dataset = replace(
            stored, path=str(shutil.copytree(stored.path, tmp_path / f"stop-{step}"))
        )
        if not crash_before_rename(
            step, lambda: change(dataset, table(spark, SCHEMA, new_rows))
        ):
            break
        next_run = replace(dataset)
        assert rows(next_run.read()) in (
            [OLDEST, LAST_YEAR, THIS_YEAR],
            kept + new_rows,
        )
        change(next_run, table(spark, SCHEMA, new_rows))
        assert rows(read_dataset(spark, dataset.path), *SCHEMA) == kept + new_rows
    assert step >= 4


def test_read_dataset_rejects_partially_committed_write(spark, stored):
    assert crash_before_rename(2, lambda: stored.update(lambda df: df, {"2025"}))
    with pytest.raises(RuntimeError, match="under way"):
        read_dataset(spark, stored.path)


def test_partition_can_be_emptied_but_not_overwritten_implicitly(spark, stored):
    with pytest.raises(ValueError, match="trade_year=2024"):
        stored.overwrite(table(spark, SCHEMA, [("B", day(-1), 7)]), {"2025"})
    stored.update(lambda df: df.limit(0), {"2025"})
    assert (rows(stored.read()), stored.periods()) == ([LAST_YEAR], {"2024"})


def test_appends_are_idempotent_and_read_only_affected_partitions(spark, stored):
    incoming_df = table(spark, SCHEMA, [UNDATED])
    assert [stored.append(incoming_df, batch_id=1) for _ in range(2)] == [1, 1]
    assert stored.read().count() == 3
    corrupt_parquet_files(stored.path, "trade_year=2*")
    assert stored.append_new(incoming_df, DAILY_KEY) == 0
    assert rows(stored.read({"none"})) == [UNDATED]


def test_date_filter_prunes_partitions(spark, stored, capsys):
    stored.append(table(spark, SCHEMA, [OLDEST, NEXT_YEAR, UNDATED]))
    assert rows(stored.dated()) == rows(stored.read())
    corrupt_parquet_files(stored.path, "trade_year=*[!5]")
    stored.dated().createOrReplaceTempView("dated_rows")
    for filtered_df in (
        stored.between(day(0), day(9)),
        stored.dated().where(F.col("trade_date").isin(day(0), day(3))),
        spark.sql(
            "SELECT * FROM dated_rows WHERE trade_date BETWEEN '2025-01-01' AND '2025-06-30'"
        ),
    ):
        assert rows(filtered_df) == [THIS_YEAR]
        filtered_df.explain("formatted")
        assert "PartitionFilters: [" in capsys.readouterr().out


def test_compaction_preserves_rows_and_reports_superseded_version(spark, stored):
    stored.append(table(spark, SCHEMA, [THIS_YEAR]))
    assert list_superseded_versions(stored) == {}
    compact(replace(stored))
    assert len(list_parquet_files(stored.path)) == 2
    assert rows(stored.read()) == [LAST_YEAR, THIS_YEAR, THIS_YEAR]
    [(version_path, size)] = list_superseded_versions(stored).items()
    assert len(list_parquet_files(version_path)) == 3 and size > 0


def test_compaction_rewrites_only_fragmented_partitions_once(spark, stored):
    stored.append(table(spark, SCHEMA, [THIS_YEAR]), batch_id=3)
    files_before = list_parquet_files(stored.path)
    assert (
        find_fragmented_partitions(stored),
        find_fragmented_partitions(stored, small_bytes=1),
    ) == ({"2025"}, set())
    for _ in range(2):
        compact(replace(stored), find_fragmented_partitions(stored))
    assert [
        path.parent.name for path in files_before & list_parquet_files(stored.path)
    ] == ["trade_year=2024"]
    assert rows(stored.read()) == [LAST_YEAR, THIS_YEAR, THIS_YEAR]
    assert [
        len(list_parquet_files(version_path))
        for version_path in list_superseded_versions(stored)
    ] == [2]


def test_price_log_appends_without_listing_and_reads_from_given_batch(
    spark, lake, monkeypatch
):
    log = lake.price_updates
    listed_paths = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_paths.append(args[1]) or original_matching(*args),
    )
    for ticker, batch_id in [("A", 0), ("B", 99), ("B", 100), ("A", 1000), ("A", 1000)]:
        update = dict.fromkeys(PRICE_UPDATES) | {"ticker": ticker, "batch_id": batch_id}
        log.append(table(spark, PRICE_UPDATES, [tuple(update.values())]), batch_id)
    assert log.path not in listed_paths
    assert log.read().count() == 4
    corrupt_parquet_files(log.path, "batches=000000000000")
    assert rows(read_prices_since(lake, 100), "ticker", "batch_id") == [
        ("A", 1000),
        ("B", 100),
    ]


def test_run_expires_only_its_own_superseded_versions(spark, stored, tmp_path):
    later_run = replace(stored)
    earlier_run_files = {path.name for path in list_parquet_files(stored.path)}
    for partitions in ({"2025"}, {"2025"}, {"2024"}, None, {"2025"}, None):
        later_run.update(lambda df: df, partitions)
    assert len(list_superseded_versions(stored)) == 2
    assert {
        path.name for path in list_parquet_files(f"{stored.path}.superseded")
    } == earlier_run_files
    stored.append(table(spark, SCHEMA, [THIS_YEAR]))
    later_run.update(lambda df: df, {"2025"})
    assert len(list_superseded_versions(stored)) == 3
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "table",
        "table.superseded",
    ]
    assert rows(stored.read()) == [LAST_YEAR, THIS_YEAR, THIS_YEAR]


def test_all_readers_see_latest_committed_rows_after_failed_write(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "dataset"), TRADE_YEAR_PARTITION)
    for records in ([LAST_YEAR, THIS_YEAR], [], [THIS_YEAR]):
        dataset.replace(table(spark, SCHEMA, records))
        with pytest.raises(Exception, match="made-up failure"):
            dataset.replace(
                table(spark, SCHEMA, [LAST_YEAR]).where(
                    "assert_true(macd > 5, 'made-up failure') IS NULL"
                )
            )
        assert (
            rows(replace(dataset).read())
            == rows(spark.read.parquet(dataset.path), *SCHEMA)
            == records
        )
        assert len(pd.read_parquet(dataset.path)) == len(records)


def test_replace_groups_leaves_earlier_partitions_untouched(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "dataset"), TRADE_YEAR_PARTITION)
    other_ticker_row = ("B", day(0), 5)
    dataset.replace(table(spark, SCHEMA, [LAST_YEAR, THIS_YEAR, other_ticker_row]))
    files_before = set(tmp_path.glob("dataset/*2024/*"))
    changes = table(spark, SCHEMA, [("A", day(1), 9)])
    dataset.replace_groups(changes.select("ticker"), changes, changes)
    assert rows(dataset.read()) == [LAST_YEAR, ("A", day(1), 9), other_ticker_row]
    assert set(tmp_path.glob("dataset/*2024/*")) == files_before


def test_write_from_stale_read_fails_without_data_loss(stored):
    stale_df = stored.read()
    replace(stored).update(lambda df: df.withColumn("macd", F.lit(9)))
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stored.replace(stale_df)
    assert rows(stored.read(), "macd") == [(9,), (9,)]


def test_origin_data_is_read_but_never_modified(spark, tmp_path):
    origin = str(tmp_path / "origin")
    table(spark, SCHEMA, [LAST_YEAR, THIS_YEAR]).write.parquet(origin)
    dataset = Dataset(
        spark,
        str(tmp_path / "table"),
        TRADE_YEAR_PARTITION,
        schema=SCHEMA,
        origin=origin,
    )
    dataset.append(table(spark, SCHEMA, [NEXT_YEAR]))
    assert rows(dataset.between(day(0))) == [THIS_YEAR, NEXT_YEAR]
    dataset.update(lambda df: df.where("macd != 2"), {"2025"})
    assert (
        rows(dataset.read())
        == rows(read_dataset(spark, dataset.path), *SCHEMA)
        == [LAST_YEAR, NEXT_YEAR]
    )
    assert rows(read_dataset(spark, origin)) == [LAST_YEAR, THIS_YEAR]


def test_dataset_copy_is_independent_and_can_be_repartitioned_by_month(
    stored, tmp_path
):
    copy = replace(
        stored,
        path=str(shutil.copytree(stored.path, tmp_path / "copy")),
        period=DAILY_PARTITION_SPECS["month"],
    )
    copy.update(lambda df: df, {"2025-01-01"})
    assert sorted(path.name for path in Path(copy.path).iterdir()) == [
        "month=2024-12-01",
        "month=2025-01-01",
    ]
    assert rows(copy.read()) == rows(stored.read()) == [LAST_YEAR, THIS_YEAR]


def test_reading_missing_dataset_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        Dataset(spark, str(tmp_path / "nowhere")).read()


def test_frozen_baseline_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "baseline.parquet")
    freeze_baseline(table(spark, SCHEMA, [THIS_YEAR]), path)
    with pytest.raises(Exception, match="already exists"):
        freeze_baseline(table(spark, SCHEMA, [LAST_YEAR]), path)
    assert rows(load_baseline(spark, path), *SCHEMA, "rsi_14") == [(*THIS_YEAR, None)]


def test_load_baseline_infers_format_from_extension_or_returns_none(spark, tmp_path):
    for name in ("baseline.json", "baseline.txt"):
        (tmp_path / name).write_text(
            '[{"ticker": "A", "trade_date": "2025-01-01", "macd": 2},\n {"ticker": "B"}]'
        )
    assert rows(load_baseline(spark, str(tmp_path / "baseline.json")), *SCHEMA) == [
        THIS_YEAR,
        ("B", None, None),
    ]
    assert load_baseline(spark, str(tmp_path / "baseline.txt")) is None
    assert load_baseline(spark, str(tmp_path / "missing.json")) is None


def test_temporary_scope_removes_only_folders_created_inside_it(spark):
    unscoped_folder = create_temp_folder(spark, "test")
    with temporary_scope():
        scoped_folders = run_concurrently(
            spark, lambda: create_temp_folder(spark, "test")
        ) + [create_temp_folder(spark, "test")]
        assert all(files.exists(spark, folder) for folder in scoped_folders)
    assert [
        files.exists(spark, folder) for folder in (unscoped_folder, *scoped_folders)
    ] == [True, False, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
