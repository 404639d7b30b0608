"""Tests that the signature join yields the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapemill.llm import crowds, near_duplicates
from tapemill.llm.components import connected_components
from tapemill.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tapemill.llm.overlaps import similar
from tapemill.llm.partenum import PartEnum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    perturb_text,
    generate_text,
    sliding_windows,
    with_conflicting_columns,
    split_words,
)


def extract_shingles(text: str | None, width: int) -> set:
    words = split_words(text, lower=True)
    return set(sliding_windows(words, min(width, len(words)))) - {()}


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([30, 50, 75, 90, 100]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_guaranteed_signatures(
    n_common, left_fraction, percent, seed
):
    n_different = n_common * (100 - percent) // percent
    elements = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_different, np.uint64
    )
    n_left_only = int(left_fraction * n_different)
    sets = (elements[: n_left_only + n_common], elements[n_left_only:])
    scheme = PartEnum(percent)
    left, right = (
        np.concatenate(list(scheme.signatures(np.sort(values)))) for values in sets
    )
    assert (
        len(np.intersect1d(left, right))
        >= scheme.guaranteed((min(map(len, sets)) - 1).bit_length())
        >= 1
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (1, 50)])
def test_components_match_all_pairs_comparison(spark, width, percent):
    original = generate_text(1, 150)
    shared_prefix = generate_text(2, 100)
    chain_words = split_words(generate_text(3, 500))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "one two THREE",
        *(perturb_text(original, seed, 1 + seed % 8) for seed in range(120)),
        *(f"{shared_prefix} {generate_text(10 + n, 10 + n)}" for n in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 400, 12)),
        *(" ".join(chain_words[:length]) for length in (7, 8, 34, 44, 58)),
        *(
            generate_text(seed, 6 + seed % 9, 2 if width > 1 else 25, 99)
            for seed in range(150)
        ),
        generate_text(4, 30_000),
        perturb_text(generate_text(4, 30_000), 0, 500),
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = [extract_shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x & y and 100 * len(x & y) >= percent * len(x | y)
    ]
    expected = reference_connected_components(len(texts), edges)
    actual = sort_by_doc_id(
        near_duplicate_groups(documents(spark, texts), width, percent)
    )
    assert [row.n_shingles for row in actual] == list(map(len, shingle_sets))
    assert [(row.component_id, row.component_size) for row in actual] == [
        (label, expected.count(label)) for label in expected
    ]


def test_connects_large_groups_without_enumerating_pairs_when_leader_pass_is_disabled(
    spark, monkeypatch
):
    pair_counts = []

    def spy_similar(pairs, sets, percent):
        pair_counts.append(pairs.count())
        return similar(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_LEADERS_TRIED_FIRST", 0)
    monkeypatch.setattr(near_duplicates, "similar", spy_similar)
    texts = [
        f"{generate_text(group, 60)} copy{n}" for group in range(2) for n in range(400)
    ]
    actual = sort_by_doc_id(near_duplicate_groups(documents(spark, texts)))
    assert [row.component_id for row in actual] == [0] * 400 + [400] * 400
    assert sum(pair_counts) <= 5 * len(texts)


@pytest.mark.parametrize("n_pages", [100, 200])
def test_compares_templated_pages_in_blocks_and_verifies_only_matching_pairs(
    spark, monkeypatch, n_pages
):
    def spy_similar(pairs, sets, percent):
        pair_counts.append(pairs.count())
        return similar(pairs, sets, percent)

    def render_page(values):
        return " ".join(
            f"{generate_text(slot, 13, line_words=13)} slot{slot}x{value}"
            for slot, value in enumerate(values)
        )

    pair_counts, rng = [], random.Random(0)
    monkeypatch.setattr(near_duplicates, "_LEADERS_TRIED_FIRST", 0)
    monkeypatch.setattr(near_duplicates, "_CHEAP_PAIRS_PER_OPENING", 10**9)
    monkeypatch.setattr(near_duplicates, "similar", spy_similar)
    monkeypatch.setattr(crowds, "BLOCK_TEXTS", 32)
    slot_values = [
        rng.choices(range(4), k=rng.choice([60, 70])) for _ in range(n_pages)
    ]
    texts = [
        *map(render_page, slot_values),
        *(
            render_page(rng.choices(range(4), k=28) + values[28:60])
            for values in slot_values[::5]
        ),
    ]
    pairs = combinations(enumerate(extract_shingles(text, 5) for text in texts), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 75 * len(x | y)]
    actual = sort_by_doc_id(near_duplicate_groups(documents(spark, texts)))
    assert [row.component_id for row in actual] == reference_connected_components(
        len(texts), edges
    )
    assert 3 < len(edges) <= sum(pair_counts) <= 5 * len(texts)


def test_jaccard_join_finds_all_similar_pairs_of_distinct_texts(spark):
    original = generate_text(1, 150)
    shared_prefix = generate_text(2, 100)
    variants = [perturb_text(original, seed, 1 + seed % 8) for seed in range(40)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 3,
        *variants,
        *(f"{shared_prefix} {generate_text(10 + n, 10 + n)}" for n in range(20)),
    ]
    shingles_by_text = {text or "": extract_shingles(text, 5) for text in texts}

    def is_similar(x: set, y: set) -> bool:
        return bool(x) and 100 * len(x & y) >= 75 * len(x | y)

    edges, members = jaccard_join(with_conflicting_columns(documents(spark, texts)))
    members = sort_by_doc_id(members)
    text_by_key = {
        bytes(row.text_key): text or ""
        for row, text in zip(members, texts, strict=True)
    }
    actual = [
        (*sorted(text_by_key[bytes(key)] for key in row[:2]), *row[2:])
        for row in edges.collect()
    ]
    pairs = combinations(sorted(shingles_by_text.items()), 2)
    assert sorted(actual) == [
        (a, b, len(x & y), len(x | y)) for (a, x), (b, y) in pairs if is_similar(x, y)
    ]
    row_shingles = [shingles_by_text[text or ""] for text in texts]
    assert [row.n_links for row in members] == [
        sum(is_similar(x, y) for y in row_shingles) - bool(x) for x in row_shingles
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    expected = [
        (1, ""),
        (2, ""),
        (3, None),
        (5, perturb_text(text_a, 0, 1)),
        (5, text_b),
        (None, text_c),
    ]
    duplicates = [(9, text_a), (None, text_a), (5, text_b), (None, text_c)]
    docs = spark.createDataFrame(duplicates + expected, "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == sorted(
        expected, key=str
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(5000, n) for n in range(1000, 2000)]
        + [(-1, -2)]
    )
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert all(labels[a] == labels[b] for a, b in edges)
    assert len(set(labels.values())) == 3
