"""WARC archives round-trip, are byte-for-byte reproducible and are unreadable until committed. All pages are synthetic."""

import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tapemill import files
from tapemill.llm import storage
from tapemill.llm.warc import ArchiveLayout, read_archive, restore_pages, write_archive
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
DATE = datetime(2026, 1, 1, tzinfo=UTC)
SMALL_LAYOUT = ArchiveLayout(file_bytes=8000, split_bytes=2500, shard_bytes=60_000)
HOT = generate_text(0, 80)
PAGES = [
    (
        n - 20,
        f"https://example.org/{n}",
        HOT if n % 3 == 1 else generate_text(n + 1, 80),
    )
    for n in range(200)
]


def write(spark, rows, directory, partitions: int = 3):
    return write_archive(
        spark.createDataFrame(rows, PAGE_SCHEMA).repartition(partitions),
        str(directory),
        DATE,
        SMALL_LAYOUT,
    )


def read_warc_bytes(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_files_are_sorted_rolled_by_compressed_size_and_listed_in_manifest(
    spark, tmp_path
):
    manifest = write(spark, PAGES, tmp_path).orderBy("file_name").collect()
    file_contents = read_warc_bytes(tmp_path)
    assert [(row.file_name, row.n_bytes, row.sha256) for row in manifest] == [
        (name, len(content), sha256(content).hexdigest())
        for name, content in file_contents.items()
    ]
    ids_per_file = [
        list(map(int, re.findall(rb"\nPage-ID: (\S+)", gzip.decompress(content))))
        for content in file_contents.values()
    ]
    assert sum(ids_per_file, []) == [page_id for page_id, *_ in PAGES]
    assert [row[1:4] for row in manifest] == [
        (len(ids), ids[0], ids[-1]) for ids in ids_per_file
    ]

    last_file_by_shard = {row.file_name.split("-")[1]: row for row in manifest}
    assert 1 < len(last_file_by_shard) < len(manifest)
    rolled_files = [row for row in manifest if row not in last_file_by_shard.values()]
    assert all(
        SMALL_LAYOUT.file_bytes <= row.n_bytes < SMALL_LAYOUT.file_bytes + 1000
        and len(row.splits) > 1
        for row in rolled_files
    )
    assert not list(tmp_path.glob(".*.open"))


def test_output_bytes_are_independent_of_row_order_partitioning_and_join_strategy(
    spark, tmp_path, monkeypatch
):
    write(spark, PAGES, tmp_path / "first")
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
    write(spark, PAGES[::-1], tmp_path / "second", partitions=7)
    assert read_warc_bytes(tmp_path / "first") == read_warc_bytes(tmp_path / "second")


def test_edge_case_pages_round_trip(spark, tmp_path):
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    rows = [
        *PAGES,
        *(
            (1000 + n, "https://example.org/é", text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, fake_headers])
        ),
    ]
    rows += [
        PAGES[0],
        PAGES[0],
        PAGES[1],
        (None, "u", HOT),
        (None, "v", "other"),
        (2**63 - 1, "w", generate_text(9, 900_000)),
    ]
    extra_columns = dict.fromkeys(
        ("payload", "key", "digest", "shard", "original", "size"), F.lit("extra")
    )
    write_archive(
        spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(extra_columns),
        str(tmp_path),
        DATE,
        SMALL_LAYOUT,
    )
    records = read_archive(spark, str(tmp_path))
    assert records.select("record_id").distinct().count() == len(rows)
    restored = Counter(map(tuple, restore_pages(records).collect()))
    assert restored == Counter(
        (page_id, url, html or "") for page_id, url, html in rows
    )


def test_only_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    long_html, short_html = "é" * 50, "x" * 99
    rows = [
        (5, "a", long_html),
        (-3, None, long_html),
        (-3, None, long_html),
        (1, "b\r\nX: y", short_html),
        (2, "", short_html),
        (7, "c", None),
    ]
    write(spark, rows, tmp_path)
    records = read_archive(spark, str(tmp_path)).orderBy("page_id", "record_type")
    assert records.select(
        "page_id", "url", "record_type", "refers_to", "payload_bytes"
    ).collect() == [
        (-3, "about:blank", "response", None, 100),
        (-3, "about:blank", "revisit", -3, 100),
        (1, "b%0D%0AX:%20y", "response", None, 99),
        (2, "about:blank", "response", None, 99),
        (5, "a", "revisit", -3, 100),
        (7, "c", "response", None, 0),
    ]


def test_interrupted_write_is_unreadable_and_retry_matches_uninterrupted_write(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    write(spark, PAGES, tmp_path / "unbroken")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", raise_interrupt)
        write(spark, PAGES, tmp_path / "stopped")
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path / "stopped"))
    write(spark, PAGES, tmp_path / "stopped")
    assert read_warc_bytes(tmp_path / "stopped") == read_warc_bytes(
        tmp_path / "unbroken"
    )
    with pytest.raises(FileExistsError):
        write(spark, PAGES[:1], tmp_path / "stopped")


def test_reading_truncated_file_raises(spark, tmp_path):
    entry = write(spark, PAGES, tmp_path).orderBy("file_name").first()
    (path := tmp_path / entry.file_name).write_bytes(
        path.read_bytes()[: entry.splits[-1]]
    )
    with pytest.raises(PythonException, match="shorter than its manifest"):
        read_archive(spark, str(tmp_path)).count()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        write(spark, [], tmp_path).collect()
        == read_archive(spark, str(tmp_path)).collect()
        == []
    )
