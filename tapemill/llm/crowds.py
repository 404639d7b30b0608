"""Candidate pair generation for skewed buckets, where most pairs overlap heavily but few are near-duplicates.

This happens, for example, when pages fill one template from a few values. Signatures and prefixes cannot separate
such texts, so their pairs are not enumerated by a join. Texts connected by hot prefix shingles form a cluster (the
``family`` column), which is split into blocks. Each pair of blocks is compared in one task using parity sketches of a
few bits per shingle. The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric
difference (Sandes, Teodoro and Melo 2017), so the task has no false negatives and emits only the pairs that may meet
the similarity threshold.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.llm.components import connected_components
from tapemill.llm.overlaps import prefix_filter_pairs, compute_shingle_costs
from tapemill.llm.parcels import unpack_values
from tapemill.llm.storage import hint_shuffle_join, materialize

BLOCK_TEXTS = 4096

# Below this estimated number of pairs per prefix entry, an exact count is not worth computing.
_FEW_PAIRS_PER_OPENING = 8

# Approximate number of sketch comparisons that cost as much as joining one pair of prefix entries.
_COMPARISONS_PER_JOINED_PAIR = 10
_BITS_PER_DIFFERENCE = 8
_ROWS_AT_ONCE = 32


def generate_candidate_pairs(
    prefixes: DataFrame,
    shingle_sets: DataFrame,
    threshold_percent: int,
    cost: tuple[int, float],
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` that include every true match ``prefix_filter_pairs`` would find.

    ``cost`` is the result of ``estimate_pairing_cost``. A shingle is hot if it generates more pairs than it has prefix
    entries. If the pairs from hot shingles outnumber all prefix entries, each cluster is compared in blocks whenever
    that is cheaper than joining its prefix entries.
    """
    n_prefix_entries, n_pairs = cost
    if n_pairs <= _FEW_PAIRS_PER_OPENING * n_prefix_entries:
        return prefix_filter_pairs(prefixes, threshold_percent)
    hot_shingles = materialize(
        compute_shingle_costs(prefixes, threshold_percent).filter("pairs > openings"),
        "crowded-shingles",
    )
    if (hot_shingles.agg(F.sum("pairs")).first()[0] or 0) <= n_prefix_entries:
        return prefix_filter_pairs(prefixes, threshold_percent)
    hot_nodes = (
        prefixes.join(hint_shuffle_join(hot_shingles), "shingle")
        .select("node", "component", "first_node")
        .distinct()
    )
    hot_nodes = materialize(hot_nodes, "crowd-holders")
    edges = hot_nodes.filter("node != first_node").selectExpr(
        "node AS a", "first_node AS b"
    )
    cluster_members = materialize(
        connected_components(edges).toDF("node", "family"), "families"
    )

    cluster_shingles = hot_shingles.join(
        hint_shuffle_join(cluster_members.toDF("first_node", "family")), "first_node"
    )
    blocked_clusters = (
        cluster_shingles.groupBy("family")
        .agg(F.sum("pairs").alias("pairs"))
        .join(cluster_members.groupBy("family").count(), "family")
        .filter(F.pow("count", 2) / 2 <= _COMPARISONS_PER_JOINED_PAIR * F.col("pairs"))
        .select("family", F.ceil(F.col("count") / BLOCK_TEXTS).alias("blocks"))
    )
    blocked_clusters = materialize(blocked_clusters, "blocked-families")
    covered_shingles = materialize(
        cluster_shingles.join(
            hint_shuffle_join(blocked_clusters), "family", "left_semi"
        ).select("shingle"),
        "settled-shingles",
    )
    nodes_to_sketch = (
        hot_nodes.drop("first_node")
        .distinct()
        .join(
            hint_shuffle_join(
                cluster_members.join(hint_shuffle_join(blocked_clusters), "family")
            ),
            "node",
        )
    )
    sketch_pairs = _find_similar_sketch_pairs(
        materialize(
            _compute_sketches(
                shingle_sets.join(hint_shuffle_join(nodes_to_sketch), "node"),
                threshold_percent,
            ),
            "sketches",
        ),
        threshold_percent,
    )
    remaining_prefixes = materialize(
        prefixes.join(hint_shuffle_join(covered_shingles), "shingle", "left_anti"),
        "uncrowded-openings",
    )
    return (
        prefix_filter_pairs(remaining_prefixes, threshold_percent)
        .union(sketch_pairs)
        .distinct()
    )


def parity_sketch(shingles: np.ndarray, threshold_percent: int) -> bytes:
    """Build a bitmap of the parity of each bucket's hash count. Its width is a power of two that grows with the set."""
    max_distance = (
        len(shingles) * 2 * (100 - threshold_percent) // (100 + threshold_percent)
    )
    n_bits = 1 << max(_BITS_PER_DIFFERENCE * max_distance, 63).bit_length()
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def _compute_sketches(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [
                parity_sketch(shingles.values.to_numpy(), threshold_percent)
                for shingles in batch["shingles"]
            ]
            yield batch.drop_columns("shingles").append_column(
                "sketch", pa.array(sketches, pa.binary())
            )

    sets_with_size = shingle_sets.selectExpr(
        "node",
        "component",
        "family",
        "blocks",
        "bigint(size(shingles)) AS size",
        "shingles",
    )
    return sets_with_size.mapInArrow(
        sketch_batches,
        "node long, component long, family long, blocks long, size long, sketch binary",
    )


def _find_similar_sketch_pairs(
    sketches: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the pairs in each cluster that pass the sketch filter. Sketches are replicated per block of their cluster."""

    def compare_blocks(lower: pa.Table, upper: pa.Table) -> pa.Table:
        pair_batches = [
            pairs
            for sides in product(_split_by_width(lower), _split_by_width(upper))
            for pairs in _compare_sketch_blocks(*sides, threshold_percent)
        ]
        endpoints = np.sort(
            np.concatenate([np.empty((2, 0), np.int64), *pair_batches], axis=1), axis=0
        )
        return pa.table({"a": endpoints[0], "b": endpoints[1]})

    block_id = F.pmod(F.xxhash64("node"), "blocks")
    last_block_id = F.col("blocks") - 1
    lower_sketches = sketches.withColumns(
        {"low": block_id, "high": F.explode(F.sequence(block_id, last_block_id))}
    )
    upper_sketches = sketches.withColumns(
        {"low": F.explode(F.sequence(F.lit(0), block_id)), "high": block_id}
    )
    # Re-alias the columns to avoid ambiguous references, since both sides derive from the same DataFrame.
    lower, upper = (
        side.toDF(*side.columns).groupBy("family", "low", "high")
        for side in (lower_sketches, upper_sketches)
    )
    return lower.cogroup(upper).applyInArrow(compare_blocks, "a long, b long")


def _split_by_width(block: pa.Table) -> list[pa.Table]:
    widths = pc.binary_length(block["sketch"])
    return [block.filter(pc.equal(widths, width)) for width in pc.unique(widths)]


def _compare_sketch_blocks(
    left: pa.Table, right: pa.Table, threshold_percent: int
) -> Iterator[np.ndarray]:
    """Yield candidate node pairs from different components. Wider sketches are XOR-folded to the narrower width."""
    words = [
        unpack_values(side["sketch"], np.uint64)[0].reshape(len(side), -1)
        for side in (left, right)
    ]
    width = min(side.shape[1] for side in words)
    left_words, right_words = (
        np.bitwise_xor.reduce(side.reshape(len(side), -1, width), axis=1).T.copy()
        for side in words
    )
    nodes, components, sizes = (
        [side[name].to_numpy() for side in (left, right)]
        for name in ("node", "component", "size")
    )
    for start in range(0, len(left), _ROWS_AT_ONCE):
        rows = slice(start, start + _ROWS_AT_ONCE)
        hamming_distances = np.zeros((len(nodes[0][rows]), len(right)), np.int32)
        for left_word, right_word in zip(left_words, right_words):
            hamming_distances += np.bitwise_count(left_word[rows, None] ^ right_word)
        max_distances = (
            (sizes[0][rows, None] + sizes[1])
            * (100 - threshold_percent)
            // (100 + threshold_percent)
        )
        lower_bounds = np.maximum(
            hamming_distances, np.abs(sizes[0][rows, None] - sizes[1])
        )
        left_indices, right_indices = np.nonzero(
            (lower_bounds <= max_distances)
            & (components[0][rows, None] != components[1])
        )
        yield np.stack((nodes[0][rows][left_indices], nodes[1][right_indices]))
