"""Compute shingle sets for texts and find the PartEnum signatures shared between them."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapemill.llm import parcels
from tapemill.llm.arrays import (
    hash_windows,
    hash_words,
    lengths_to_offsets,
    slice_batches,
    split_words,
)
from tapemill.llm.partenum import PartEnum

SIGNATURES_PER_SHARD = 1_000_000

_SIGNATURE_BATCH_BYTES = 8 << 20
_WITNESS = -1


def shingle_sets(batch: pa.RecordBatch, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes for each ``text``, with ASCII letters lowercased.

    A shingle has ``shingle_size`` words. A shorter text produces one shingle, and a text with no words produces none.
    """
    for chunk in slice_batches([batch]):
        words, offsets = split_words(pc.ascii_lower(chunk["text"]))
        word_hashes = hash_words(words)
        window_hashes = hash_windows(word_hashes, shingle_size)
        for start, end in pairwise(offsets.tolist()):
            if end - start < shingle_size:
                yield hash_windows(word_hashes[start:end], max(end - start, 1))
            else:
                sorted_hashes = np.sort(window_hashes[start : end - shingle_size + 1])
                yield sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]


def with_set_sizes(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Add an ``n_shingles`` column with the number of distinct shingles in each text."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.append_column(
                "n_shingles",
                pa.array(map(len, shingle_sets(batch, shingle_size)), pa.int64()),
            )

    return texts.mapInArrow(
        count_shingles,
        StructType([*texts.schema, StructField("n_shingles", LongType())]),
    )


def to_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Convert ``(node, text)`` rows to ``(node, shingles)`` rows."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = list(shingle_sets(batch, shingle_size))
            offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(
                np.int32
            )
            shingles = pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def shared_signatures(
    texts: DataFrame, shingle_size: int, scheme: PartEnum
) -> DataFrame:
    """Return ``(signature, node)`` for signatures that occur more than once in ``(node, text, n_shingles)`` rows.

    There is roughly one signature per shingle and almost all are unique, so they are packed into binary blobs for
    the shuffle, with enough shards that each fits in memory. A signature duplicated within a batch is already known
    to be shared: its rows go to a salted shard and its unsalted shard gets only a sentinel row, which prevents skew.
    """
    n_shingles = texts.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = max(
        n_shingles // SIGNATURES_PER_SHARD + 1,
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SIGNATURE_BATCH_BYTES):
            row_signatures = [
                np.concatenate(list(scheme.signatures(shingles)))
                for shingles in shingle_sets(batch, shingle_size)
            ]
            signatures, nodes = np.concatenate(row_signatures), np.repeat(
                batch["node"].to_numpy(), list(map(len, row_signatures))
            )
            is_duplicate = _is_repeated(signatures)
            sentinels = np.unique(signatures[is_duplicate])
            salt = np.bitwise_xor.reduce(signatures) % n_shards
            shards = (
                np.concatenate((signatures % n_shards + salt * is_duplicate, sentinels))
                % n_shards
            )
            signatures = np.concatenate((signatures, sentinels))
            nodes = np.concatenate((nodes, np.full(len(sentinels), _WITNESS)))
            order, shard_ids, offsets = parcels.route_to_shards(shards)
            packed = (
                parcels.pack_values(values[order], offsets)
                for values in (signatures, nodes)
            )
            yield pa.record_batch(
                [shard_ids, *packed], ["shard", "signatures", "nodes"]
            )

    def filter_shared_signatures(shard: pa.Table) -> pa.Table:
        signatures, nodes = (
            parcels.unpack_values(shard[name], np.int64)[0]
            for name in ("signatures", "nodes")
        )
        is_shared = _is_repeated(signatures) & (nodes != _WITNESS)
        return pa.table({"signature": signatures[is_shared], "node": nodes[is_shared]})

    return (
        texts.filter("n_shingles > 0")
        .select("node", "text")
        .mapInArrow(partition_signatures, "shard long, signatures binary, nodes binary")
        .groupBy("shard")
        .applyInArrow(filter_shared_signatures, "signature long, node long")
    )


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = values.argsort()
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate
