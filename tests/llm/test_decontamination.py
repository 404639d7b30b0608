"""Tests that positional index searches match a brute-force scan of every document."""

import re
from collections import Counter

import pytest

from tapemill.llm import storage
from tapemill.llm.decontamination import benchmark_overlap, decontaminate
from tapemill.llm.phrase_index import find_phrases, read_index, write_index
from tests.faults import corrupt_parquet_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    sort_by_doc_id,
    documents,
    generate_text,
    sliding_windows,
)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_overlap(text: str | None, items: list[tuple], width: int) -> tuple:
    terms = extract_terms(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        length = min(width, len(extract_terms(item)))
        item_ngrams = set(sliding_windows(extract_terms(item), length)) - {()}
        for start, window in enumerate(sliding_windows(terms, length)):
            if window in item_ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(terms),
        sorted(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(terms),
    )


def brute_force_near_match_count(
    text: str | None,
    items: list[tuple],
    width: int,
    term_counts: Counter,
    slop: int = 2,
) -> int:
    """Count terms covered by a benchmark window with its rarest term aligned and the rest within ``slop`` positions."""
    terms = dict(enumerate(extract_terms(text)))
    covered = set()
    for item_terms in (extract_terms(item) for _, item in items if extract_terms(item)):
        for window in set(sliding_windows(item_terms, min(width, len(item_terms)))):
            rarest_offset = min(
                range(len(window)), key=lambda offset: term_counts[window[offset]]
            )
            for start in (
                pos - rarest_offset
                for pos, term in terms.items()
                if term == window[rarest_offset]
            ):
                aligned_terms = enumerate(window, start)
                if all(
                    term in map(terms.get, range(pos - slop, pos + slop + 1))
                    for pos, term in aligned_terms
                ):
                    covered.update(range(start, start + len(window)))
    return len(covered & terms.keys())


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_benchmark_overlap_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", broadcast_rows)
    items = [(n, generate_text(100 + n, 3 + n, 3)) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (23, "again " * 9),
        (None, "école"),
        (24, "never seen"),
        items[5],
    ]
    long_text = f"{generate_text(7, 30_000)} {items[11][1].upper()}"
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 4 * seed, 3) for seed in range(25)),
        long_text,
    ]
    actual = sort_by_doc_id(
        benchmark_overlap(documents(spark, texts), benchmark(spark, items), width=6)
    )
    assert [
        (row.n_words, row.hit_positions, row.item_ids, row.contaminated)
        for row in actual
    ] == [brute_force_overlap(text, items, 6) for text in texts]
    assert all(
        len(row.hit_positions) == row.n_hit <= row.n_near <= row.n_words
        for row in actual
    )
    term_counts = Counter(term for text in texts for term in extract_terms(text))
    assert [row.n_near for row in actual] == [
        brute_force_near_match_count(text, items, 6, term_counts) for text in texts
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text(1, 13)
    docs = documents(
        spark,
        [
            f"{item} {generate_text(2, 247)}",
            f"{item} {generate_text(2, 248)}",
            " ".join(item.split()[:12]),
            None,
        ],
    )
    assert (
        sort_by_doc_id(decontaminate(docs, benchmark(spark, [(1, item)])))
        == sort_by_doc_id(docs)[1:]
    )


def test_phrase_and_proximity_queries_prune_unused_index_buckets(spark, tmp_path):
    texts = [
        "so: Red green blue",
        "red and green blue",
        "green red blue",
        "red a b c d e green blue",
        "red blue",
    ]
    docs = documents(spark, texts)
    write_index(docs, path := str(tmp_path / "index"), bucket_bits=6)
    query_buckets = spark.sql(
        "SELECT hash(col) >>> 26 FROM explode(array('red', 'green', 'blue'))"
    ).collect()
    for partition in {
        entry.name for entry in tmp_path.glob("index/postings/bucket=*")
    } - {f"bucket={n}" for (n,) in query_buckets}:
        corrupt_parquet_files(f"{path}/postings", partition)
    phrases = spark.createDataFrame(
        [("colours", ["red", "green", "blue"])], "name string, terms array<string>"
    )
    matches = sort_by_doc_id(
        find_phrases(read_index(spark, path), docs, phrases, slop=2)
    )
    assert [(row.doc_id, row.name, row.exact) for row in matches] == [
        (n, "colours", n == 0) for n in range(3)
    ]
    assert matches[0].start == 1
