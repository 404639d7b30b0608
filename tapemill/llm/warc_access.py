"""Use an archive's manifest to look up pages without a full scan and to verify file integrity."""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.functions.numeric import count_matching_prefix
from tapemill.llm.expressions import require_integer_id
from tapemill.llm.storage import (
    materialize_lookup_table,
    materialize,
    materialize_result,
)
from tapemill.llm.warc import read_archive_files, read_manifest, restore_pages

_CHUNK_BYTES = 4 << 20


def fetch_pages(ids: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id, url, html`` for every archived record whose ``page_id`` appears in ``ids``.

    The archive is sorted by id, so only files whose range contains a requested id are read, followed by those with
    the responses that any revisits refer to. Requested ids are deduplicated and matched with null-safe equality.
    Ids missing from the archive produce no rows. Other columns are ignored.
    """
    spark = ids.sparkSession
    manifest = read_manifest(ids.sparkSession, folder)

    def build_id_lookup(page_ids: DataFrame) -> DataFrame:
        return materialize_lookup_table(
            spark, "wanted-pages", lambda: page_ids.toDF("wanted").distinct()
        )

    def filter_by_ids(df: DataFrame, page_ids: DataFrame) -> DataFrame:
        return df.join(page_ids, F.expr("page_id <=> wanted"), "left_semi")

    def read_matching_records(page_ids: DataFrame) -> DataFrame:
        return filter_by_ids(
            read_archive_files(
                materialize(_prune_manifest(manifest, page_ids), "wanted-files"), folder
            ),
            page_ids,
        )

    def fetch() -> DataFrame:
        requested_ids = build_id_lookup(ids.select(require_integer_id(ids, "page_id")))
        records = materialize(read_matching_records(requested_ids), "wanted-records")
        referenced_ids = build_id_lookup(
            records.filter("record_type = 'revisit'")
            .select("refers_to")
            .subtract(requested_ids)
        )
        responses = read_matching_records(referenced_ids).filter(
            "record_type = 'response'"
        )
        return filter_by_ids(
            restore_pages(records.unionByName(responses)), requested_ids
        )

    return materialize_result(spark, "fetched-pages", fetch)


def verify_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed file's id range and ``status``: 'intact', 'missing', 'wrong_size' or 'wrong_digest'.

    Unlike reading, this continues past corrupt files and does not decompress. Each file is streamed by its own task.
    """
    uri = files.to_arrow_uri(spark, folder)
    manifest = read_manifest(spark, folder).drop("splits")

    def check_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            statuses = [
                _check_file_status(fs, f"{path}/{entry['file_name']}", entry)
                for entry in batch.to_pylist()
            ]
            yield batch.append_column("status", pa.array(statuses, pa.string()))

    schema = manifest.withColumn("status", F.lit(None).cast("string")).schema
    file_statuses = manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        check_files, schema
    )
    return file_statuses.select(
        "file_name", "status", "n_records", "first_page_id", "last_page_id"
    )


def _check_file_status(fs: FileSystem, path: str, entry: dict) -> str:
    if not (file_info := fs.get_file_info(path)).is_file:
        return "missing"
    if file_info.size != entry["n_bytes"]:
        return "wrong_size"
    digest = sha256()
    with fs.open_input_stream(path, compression=None) as file:
        while chunk := file.read(_CHUNK_BYTES):
            digest.update(chunk)
    return "intact" if digest.hexdigest() == entry["sha256"] else "wrong_digest"


def _prune_manifest(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the manifest entries whose id range contains a requested id.

    Each id is mapped to its shards by binary search and joined only to the files in those shards.
    The driver collects one row per shard, up to ``warc.MAX_SHARDS`` rows.
    """
    shard = F.regexp_extract("file_name", r"-(\d+)-\d+\.warc\.gz\z", 1).cast("long")
    file_ranges = manifest.withColumns(
        {
            "shard": shard,
            "low": _page_id_sort_key("first_page_id"),
            "high": _page_id_sort_key("last_page_id"),
        }
    )
    if not (
        shard_ranges := sorted(
            file_ranges.groupBy("shard").agg(F.min("low"), F.max("high")).collect()
        )
    ):
        return manifest
    shard_ids, min_ids, max_ids = (
        F.split(F.lit(" ".join(map(str, values))), " ").cast("array<long>")
        for values in zip(*shard_ranges)
    )
    lookup_key = F.col("sought")
    start_index = count_matching_prefix(
        max_ids, lambda max_id: max_id < lookup_key, len(shard_ranges)
    )
    end_index = count_matching_prefix(
        min_ids, lambda min_id: min_id <= lookup_key, len(shard_ranges)
    )
    shard_spans = requested_ids.select(
        _page_id_sort_key("wanted").alias("sought")
    ).select(lookup_key, start_index.alias("ended"), end_index.alias("begun"))
    candidate_shards = shard_spans.select(
        lookup_key,
        F.explode(
            F.slice(shard_ids, F.expr("ended + 1"), F.expr("begun - ended"))
        ).alias("at"),
    )
    join_condition = F.expr("shard = at AND sought BETWEEN low AND high")
    return file_ranges.join(
        materialize(candidate_shards, "sought-pages"), join_condition, "left_semi"
    ).select(manifest.columns)


def _page_id_sort_key(id_column: str) -> Column:
    """Map null ids to the minimum 64-bit integer, since nulls sort first in the archive."""
    return F.coalesce(id_column, F.lit(-(2**63)))
