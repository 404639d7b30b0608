"""The compacted graph finds exactly the same repeated n-grams as a brute-force count."""

from collections import Counter

import pytest

from tapemill.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    perturb_text,
    generate_text,
    sliding_windows,
    split_words,
)


def brute_force_removed_positions(
    texts: list[str | None], window: int
) -> list[set[int]]:
    ngrams_per_text = [sliding_windows(split_words(text), window) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_per_text
    ]


@pytest.mark.parametrize("window", [1, 8, 35])
def test_removal_matches_brute_force(spark, window):
    passage = split_words(generate_text(1, 120))
    original = generate_text(2, 400)
    excerpts = {n: " ".join(passage[n : n + 30 + n % 12]) for n in range(0, 90, 5)}
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 10 * seed, 2, 999) for seed in range(20)),
        *(
            f"{generate_text(100 + n, n)} {excerpt} {generate_text(200 + n, n % 7)}"
            for n, excerpt in excerpts.items()
        ),
        *(perturb_text(original, seed, seed) for seed in range(8)),
        *[generate_text(3, 50)] * 3,
        *[generate_text(4, 34)] * 2,
        f"{generate_text(3, 50)} {generate_text(5, 40_000)} {' '.join(passage)}",
        f"{generate_text(6, 36)} between {generate_text(6, 36)}",
        "a b c " * 13,
    ]
    actual = sort_by_doc_id(remove_repeats(documents(spark, texts), window))
    for text, row, removed in zip(
        texts, actual, brute_force_removed_positions(texts, window), strict=True
    ):
        assert [
            position for span in row.removed_spans for position in range(*span)
        ] == sorted(removed)
        assert row.n_removed == len(removed)
        assert split_words(row.text) == [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed
        ]


def test_matching_ignores_whitespace_and_removal_preserves_surrounding_whitespace(
    spark,
):
    texts = ["Title\n\na b c d\nlast  line\n", "a\tb\nc  d", "A b c d", None]
    actual = sort_by_doc_id(remove_repeats(documents(spark, texts), window=4))
    assert [row.text for row in actual] == [
        "Title\n\nlast  line\n",
        "",
        "A b c d",
        None,
    ]
