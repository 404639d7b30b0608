"""Tests that lookup-table dot products are exact and tiled mining matches a brute-force search."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapemill.llm.bit_planes import SubsetSums, to_padded_matrix, pack_planes
from tapemill.llm.hard_negatives import MiningConfig, TilingConfig, mine_hard_negatives

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
SMALL_TILING = TilingConfig(anchors=8, candidates=60, block=16)


def dot_product(left, right) -> int:
    return sum(x * y for x, y in zip(left, right))


def brute_force_triplets(
    rows, anchor_stride: int, mining: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid_rows = sorted(
        (vec_id, label, [math.floor(mining.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    vectors = {vec_id: (label, vector) for vec_id, label, vector in valid_rows}
    triplets = []
    for anchor_id, (label, vector) in (
        (vec_id, row) for vec_id, row in vectors.items() if vec_id % anchor_stride == 0
    ):
        ranked = sorted(
            (-dot_product(vector, row[1]), vec_id, row[0])
            for vec_id, row in vectors.items()
            if vec_id != anchor_id
        )
        for pos_id, pos_score in [
            (vec_id, -distance)
            for distance, vec_id, vec_label in ranked
            if vec_label == label
        ][: mining.positives]:
            candidates = [
                (vec_id, -distance)
                for distance, vec_id, vec_label in ranked
                if vec_label != label
                and mining.min_percent * pos_score
                <= -100 * distance
                <= mining.max_percent * pos_score
            ]
            hard_negatives = enumerate(candidates[: mining.negatives], 1)
            triplets += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_id, neg_score) in hard_negatives
            ]
    return sorted(triplets)


def collect_mined_triplets(embeddings, anchor_stride: int, **options) -> list[tuple]:
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                embeddings, F.col("vec_id") % anchor_stride == 0, **options
            ).collect(),
        )
    )


def integer_vectors(bits: int):
    return st.lists(
        st.lists(st.integers(-(2**bits), 2**bits), max_size=20), min_size=1, max_size=6
    )


@settings(deadline=None)
@given(
    st.sampled_from([0, 3, 7, 14, 28]).flatmap(
        lambda bits: st.tuples(*[integer_vectors(bits)] * 2)
    )
)
def test_lookup_scores_match_dot_products_for_any_sign_bit_width_and_length(vectors):
    anchors, candidates = (
        to_padded_matrix(pa.array(batch, pa.list_(pa.int64()))) for batch in vectors
    )
    scores = SubsetSums.of(anchors).scores(pack_planes(candidates))
    assert scores.tolist() == [
        [dot_product(anchor, candidate) for anchor in vectors[0]]
        for candidate in vectors[1]
    ]


def test_dot_product_raises_on_int64_overflow():
    large_values = np.full((1, 8), 2**40)
    with pytest.raises(OverflowError):
        SubsetSums.of(large_values).scores(pack_planes(large_values))


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), SMALL_TILING], ids=["one tile", "many tiles"]
)
def test_mining_matches_brute_force_with_ties_skew_and_edge_cases(spark, tiling):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-3, 3) / 8 for _ in range(11)], rng.choice([0, 0, 1, 2]))
        for n in range(-50, 200)
    ]
    rows += [(n, [0.25] * 11, n % 3) for n in range(200, 330)]
    rows += [
        *rows[:20],
        (0, [0.5] * 11, 2),
        (None, [0.1] * 11, 1),
        (400, None, 1),
        (410, [0.1] * 11, None),
        (420, [0.1, None], 1),
        (430, [0.1, math.nan], 1),
        (440, [0.1, -math.inf], 1),
        (450, [], 1),
        (460, [0.3, -0.001], 2),
        (470, [900.0] * 30, 0),
        (480, [0.2] * 11, 99),
        (2**62 + 1, [0.24] * 11, 1),
    ]
    conflicting_columns = ("id", "vector", "is_anchor", "row", "anchor_id", "rank")
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("extra"))
    )
    expected = brute_force_triplets(rows, 10)
    assert len(expected) > 1500
    assert collect_mined_triplets(embeddings, 10, tiling=tiling) == expected


def test_score_range_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    negatives = [
        (vec_id, [float(score)], 1)
        for vec_id, score in enumerate((29, 30, 90, 91, -5), 3)
    ]
    rows = [(0, [1.0], 0), (1, [100.0], 0), (2, [-10.0], 0), *negatives]
    triplets = collect_mined_triplets(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), 100, mining=MiningConfig(scale=1)
    )
    assert triplets == [(0, 1, 1, 5, 100, 90), (0, 1, 2, 4, 100, 30)]


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)], [(1, [1.0], 0), (2, [1.0], 1)]]
)
def test_returns_no_triplets_without_anchors(spark, rows):
    assert (
        collect_mined_triplets(spark.createDataFrame(rows, EMBEDDING_SCHEMA), 100) == []
    )
