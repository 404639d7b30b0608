"""Write web pages to sharded WARC archives and read them back. The same input produces byte-identical files.

Pages are range-partitioned and sorted by id, using deterministic bounds instead of Spark's random sampling. Each
task streams its shard to temporary files and renames them when complete. Retries are idempotent because they write
the same bytes to the same paths. The manifest is committed last, and readers only open the files it lists.
"""

import gzip
import io
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapemill import files
from tapemill.functions.numeric import count_matching_prefix
from tapemill.llm.expressions import require_integer_id, or_empty
from tapemill.llm.storage import materialize_lookup_table, materialize
from tapemill.llm.warc_records import (
    Capture,
    Record,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from tapemill.workspace import temporary_scope

MIN_REVISIT_BYTES = 100
MAX_SHARDS = 32_768

_SAMPLES_PER_SHARD = 16
_HEADER_BYTES = 512
_NUM_SALTS = 1024
_MAX_BATCH_BYTES = 4 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "n_records": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "splits": pa.list_(pa.int64()),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """File, split and shard size settings for an archive.

    A file rolls over after the record that brings its compressed size to ``file_bytes``, and can be read in parallel
    in splits of about ``split_bytes``. A shard holds up to about ``shard_bytes`` of pages. Small crawls use smaller
    shards for parallelism, and crawls that would exceed ``MAX_SHARDS`` use larger ones.
    """

    prefix: str = "pages"
    file_bytes: int = 1 << 30
    split_bytes: int = 16 << 20
    shard_bytes: int = 8 << 30
    compression_level: int = 6

    def shards(self, total_bytes: int) -> int:
        """Return the number of shards for a crawl of ``total_bytes``."""
        return min(
            max(
                math.ceil(total_bytes / self.shard_bytes),
                math.isqrt(total_bytes >> 19),
                1,
            ),
            MAX_SHARDS,
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per row of integer ``page_id``, ``url`` and ``html``, and return the file manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id becomes a response record and the rest become revisit records. Null ids
    sort first, ties are broken by URL hash, and duplicate rows each get a record. A missing URL is written as
    ``about:blank``. Other columns are ignored, and empty input produces an empty manifest.

    To retry an interrupted write, call again with the same folder. A committed archive is never overwritten.
    """
    spark = pages.sparkSession
    if files.exists(spark, _manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds an archive")
    uri = files.to_arrow_uri(spark, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard(
                _serialize_records(shard_rows, date), uri, shard, date, layout
            )
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    with temporary_scope(), files.create_unique_folder(
        spark, f"{folder}/_draft"
    ) as staging_dir:
        sharded_pages = _partition_into_shards(
            _described(pages), layout, min_revisit_bytes
        )
        sharded_pages.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.parquet(f"{staging_dir}/manifest")
        files.move(spark, f"{staging_dir}/manifest", _manifest_path(folder))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a committed archive: name, record count, id range, size, SHA-256 and split offsets."""
    if not files.exists(spark, _manifest_path(folder)):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        _manifest_path(folder)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every page's ``Record`` and verify its digests. A corrupt or missing file raises an error."""
    return read_archive_files(read_manifest(spark, folder), folder)


def read_archive_files(manifest_entries: DataFrame, folder: str) -> DataFrame:
    """Like ``read_archive``, but open only the files listed in ``manifest_entries``."""
    uri = files.to_arrow_uri(manifest_entries.sparkSession, folder)
    split_ends = F.array_append(
        F.slice("splits", 2, F.size("splits")), F.col("n_bytes")
    )
    byte_ranges = F.inline(F.arrays_zip("splits", split_ends)).alias("start", "end")
    splits = manifest_entries.select("file_name", byte_ranges)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{split['file_name']}") as file:
                gzip_members = file.read_at(
                    split["end"] - split["start"], split["start"]
                )
            if len(gzip_members) < split["end"] - split["start"]:
                raise ValueError(
                    f"{split['file_name']} is shorter than its manifest says"
                )
            yield from _iter_record_batches(
                read_records(gzip.GzipFile(fileobj=io.BytesIO(gzip_members)))
            )

    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id, url, html`` for every record, resolving each revisit to its response's payload.

    The join is salted to avoid skew on heavily revisited pages: a response is replicated once per salt its revisits use.
    """
    records = materialize(records, "records")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", "refers_to_record", _salt_column("record_id")
    )
    payloads = responses.select(F.col("record_id").alias("refers_to_record"), "payload")
    salted_payloads = (
        revisits.select("refers_to_record", "salt")
        .distinct()
        .join(payloads, "refers_to_record")
    )
    resolved_revisits = revisits.join(
        salted_payloads, ["refers_to_record", "salt"], "left"
    )
    page_columns = ("page_id", "url", F.col("payload").cast("string").alias("html"))
    return responses.select(*page_columns).unionByName(
        resolved_revisits.select(*page_columns)
    )


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest"


def _salt_column(key: str) -> Column:
    return F.pmod(F.xxhash64(key), _NUM_SALTS).alias("salt")


def _described(pages: DataFrame) -> DataFrame:
    """Return the pages with their payload size, payload digest and a string ``key`` that sorts in page id order."""
    normalized_pages = pages.select(
        require_integer_id(pages, "page_id"),
        F.make_valid_utf8("url").alias("url"),
        or_empty("html").cast("binary").alias("payload"),
    )
    unsigned_id = F.col("page_id").bitwiseXOR(F.lit(-(2**63)))
    sort_key = F.concat(
        F.coalesce(F.lpad(F.hex(unsigned_id), 16, "0"), F.lit("-")),
        F.hex(F.xxhash64("url")),
    )
    return normalized_pages.withColumns(
        {
            "key": sort_key,
            "size": F.octet_length("payload"),
            "digest": F.sha2("payload", 256),
        }
    )


def _partition_into_shards(
    pages: DataFrame, layout: ArchiveLayout, min_revisit_bytes: int
) -> DataFrame:
    """Repartition pages into one sorted partition per shard, first dropping the payloads of known revisits."""
    metadata = materialize(pages.drop("payload"), "page-outline")
    originals = materialize_lookup_table(
        pages.sparkSession,
        "originals",
        lambda: _find_original_pages(metadata, min_revisit_bytes),
    )
    bounds = _compute_shard_bounds(metadata, layout)
    is_known_revisit = F.col("original") != F.struct("key", "page_id", "url")
    return (
        pages.select("*", _salt_column("key"))
        .join(originals, ["digest", "salt"], "left")
        .withColumn(
            "payload", F.when(is_known_revisit, F.lit(b"")).otherwise(F.col("payload"))
        )
        .withColumn("shard", _shard_index(F.col("key"), bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "key", "url", "digest")
        .drop("key", "salt")
    )


def _find_original_pages(metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the first page for each duplicated payload, with one row per salt used by its copies."""
    digest_window = Window.partitionBy("digest")
    return (
        metadata.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest", _salt_column("key"))
        .agg(
            F.min(F.struct("key", "page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {
                "original": F.min("original").over(digest_window),
                "copies": F.sum("copies").over(digest_window),
            }
        )
        .where("copies > 1")
        .drop("copies")
    )


def _compute_shard_bounds(metadata: DataFrame, layout: ArchiveLayout) -> list[str]:
    """Compute shard start keys as quantiles of a hash-based sample weighted by page size."""
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = metadata.agg(F.sum(weight)).first()[0] or 0
    n_shards = layout.shards(total_bytes)
    sample_interval = max(total_bytes // (n_shards * _SAMPLES_PER_SHARD), 1)
    sampled_keys = (
        metadata.where(
            F.pmod(F.xxhash64(F.lit("bound"), "key"), sample_interval) < weight
        )
        .select("key")
        .distinct()
    )
    sorted_keys = sorted(key for (key,) in sampled_keys.collect())
    return sorted(
        {
            sorted_keys[shard * len(sorted_keys) // n_shards]
            for shard in range(1, n_shards)
            if sorted_keys
        }
    )


def _shard_index(key: Column, bounds: list[str]) -> Column:
    """Count the sorted bounds less than or equal to ``key``, using binary search over a single constant array."""
    bounds_array = F.array_remove(F.split(F.lit(" ".join(bounds)), " "), "")
    return count_matching_prefix(bounds_array, lambda bound: bound <= key, len(bounds))


def _serialize_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each sorted row's page id and record. Duplicate rows are adjacent, and only the first can be the original."""
    for page, duplicates in groupby(
        rows, lambda row: Capture(row["page_id"], row["url"], row["digest"])
    ):
        for duplicate_index, row in enumerate(duplicates):
            original = row["original"] and Capture(
                row["original"]["page_id"], row["original"]["url"], page.digest
            )
            refers_to = None if original == page and not duplicate_index else original
            yield page.page_id, build_page_record(
                page, duplicate_index, row["payload"], row["size"], refers_to, date
            )


def _write_shard(
    records: Iterator[tuple[int | None, bytes]],
    uri: str,
    shard: int,
    date: str,
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write one gzip member per record, rolling over at the file size limit, and yield a manifest entry per file."""
    fs, folder = FileSystem.from_uri(uri)
    for file_index, (first_id, first_record) in enumerate(records):
        name = f"{layout.prefix}-{shard:05d}-{file_index:05d}.warc.gz"
        initial_records = [
            (None, build_warcinfo_record(name, date)),
            (first_id, first_record),
        ]
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
        digest = sha256()
        splits = [0]
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for n_records, (last_id, record) in enumerate(
                chain(initial_records, records)
            ):
                if file.tell() - splits[-1] >= layout.split_bytes:
                    splits.append(file.tell())
                file.write(
                    gzip_member := gzip.compress(
                        record, layout.compression_level, mtime=0
                    )
                )
                digest.update(gzip_member)
                if (n_bytes := file.tell()) >= layout.file_bytes and n_records:
                    break
        fs.move(temp_path, f"{folder}/{name}")
        yield dict(
            zip(
                _MANIFEST_SCHEMA.names,
                (
                    name,
                    n_records,
                    first_id,
                    last_id,
                    n_bytes,
                    digest.hexdigest(),
                    splits,
                ),
            )
        )


def _iter_record_batches(records: Iterator[Record]) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches of bounded size, regardless of the split's compression ratio."""
    for first_record in records:
        buffer, buffered_bytes = [], 0
        for record in chain([first_record], records):
            buffer.append(record)
            if (
                buffered_bytes := buffered_bytes
                + len(record.payload or b"")
                + _HEADER_BYTES
            ) >= _MAX_BATCH_BYTES:
                break
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=_RECORD_SCHEMA)
