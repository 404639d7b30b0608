"""Tests that sharded automaton scores match a reference implementation of the smoothing formula."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapemill.llm import likelihood, queries
from tapemill.llm.automaton import DirichletSmoothing
from tapemill.llm.likelihood import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    generate_text,
    split_words,
)

END = " "


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return one n-gram per token: up to ``order - 1`` context tokens followed by the token."""
    tokens = [END, *split_words(text, lower=True), END]
    return [
        tuple(tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)
    ]


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        ngrams = [ngram for text in texts for ngram in extract_ngrams(text, order)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.n_tokens = len(ngrams)
        self.n_types = len({ngram[-1] for ngram in ngrams})

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.n_tokens + 0.5 * (self.n_types + 1)
            )
        backoff_prob = self.probability(ngram[1:])
        context_count = self.counts[ngram[:-1]]
        prior = (
            DirichletSmoothing().strength * context_count ** DirichletSmoothing().growth
        )
        return (
            (self.counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    def score(self, text: str | None, order: int) -> float:
        return sum(
            math.log10(self.probability(ngram)) for ngram in extract_ngrams(text, order)
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model_across_blocks_and_shards(
    spark, monkeypatch, order
):
    monkeypatch.setattr(likelihood, "BLOCK_BYTES", 900)
    monkeypatch.setattr(likelihood, "SHARD_NGRAMS", 900)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(seed, 7 * seed, 2 + seed) for seed in range(30)),
        generate_text(0, 20_000),
    ]
    reference = ReferenceLanguageModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], order
    )
    actual = sort_by_doc_id(
        score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0, order)
    )
    for text, row in zip(texts, actual, strict=True):
        in_vocab = [reference.counts[token] > 0 for token in extract_ngrams(text, 1)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(in_vocab),
            sum(in_vocab),
            reference.n_tokens,
        )
        assert row.base_score == pytest.approx(reference.score(text, 1), rel=1e-9)
        assert row.score == pytest.approx(reference.score(text, order), rel=1e-9)


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(
        [generate_text(seed, 50, 4) for seed in range(5)], 3
    )
    tokens = [ngram for ngram in reference.counts if len(ngram) == 1] + [("unseen",)]
    for context in [(END,), ("w1", "w2"), ("unseen", "w1")]:
        assert sum(
            reference.probability(context + token) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("texts", [["a b", "b"], [None, ""]])
def test_scores_are_zero_without_training_rows(spark, texts):
    rows = score_texts(documents(spark, texts), F.lit(None).cast("boolean")).collect()
    assert [(row.n_known, row.train_tokens, row.score) for row in rows] == [
        (0, 0, 0)
    ] * 2


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    totals = (
        queries.text_likelihood(spark, data_dir)
        .filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert 0 > totals[0] > totals[1]
