"""Tests that code lengths are exact and discriminate between languages."""

import math
import random
from collections import Counter, defaultdict
from string import ascii_letters

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapemill.llm import queries
from tapemill.llm.language import (
    compute_code_lengths,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, documents

ORDER = 3

# Synthetic sentences written for these tests.
TRAINING_SAMPLES = [
    ("en", "the cat sat on the mat and the dog slept"),
    ("en", "then they thought that the weather was fine"),
    ("de", "die Katze saß auf der Matte und der Hund schlief"),
    ("de", "über den Dächern zogen die Wolken"),
]


def iter_contexts(text: str):
    padded = b"\xff" * ORDER + text.encode()
    for pos in range(ORDER, len(padded)):
        yield [padded[pos - length : pos] for length in range(ORDER, -1, -1)], padded[
            pos
        ]


def reference_code_length(language: str, text: str) -> float:
    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        step
        for lang, sample in TRAINING_SAMPLES
        if lang == language
        for step in iter_contexts(sample)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            denominator = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / denominator)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_df(
            spark,
            [
                *TRAINING_SAMPLES,
                TRAINING_SAMPLES[0],
                (None, "zzz"),
                ("fr", None),
                ("es", ""),
            ],
        ),
        ORDER,
    )


def test_predictions_match_reference_code_lengths(spark, model):
    texts = ["the thin cat", "der Hund saß", "q", "12 + 3", *EDGE_CASE_TEXTS]
    for text, row in zip(
        texts,
        sort_by_doc_id(identify_languages(documents(spark, texts), model)),
        strict=True,
    ):
        if not any(map(str.isalpha, text or "")):
            assert (row.lang_pred, row.score, row.bits_per_byte, row.margin) == (
                "und",
                0,
                None,
                None,
            )
            continue
        (best_bits, language), (runner_up_bits, _) = sorted(
            (reference_code_length(language, text), language)
            for language in ("de", "en")
        )
        assert row.lang_pred == language
        assert row.bits_per_byte == pytest.approx(best_bits / len(text.encode()))
        assert row.score == pytest.approx(1 / (1 + 2 ** (best_bits - runner_up_bits)))
        assert row.margin == pytest.approx(
            (runner_up_bits - best_bits) / len(text.encode())
        )


def test_margin_detects_mixed_language_text_when_score_saturates(spark, model):
    english = TRAINING_SAMPLES[0][1] + " "
    german = TRAINING_SAMPLES[2][1] + " "
    monolingual, mixed = sort_by_doc_id(
        identify_languages(
            documents(spark, [english * 50, english * 30 + german * 20]), model
        )
    )
    assert monolingual.score == mixed.score == 1
    assert mixed.margin < monolingual.margin / 4


def test_margin_is_null_for_single_language_model(spark):
    row = identify_languages(
        documents(spark, ["text"]),
        fit_language_model(make_labelled_df(spark, TRAINING_SAMPLES[:1])),
    ).first()
    assert (row.lang_pred, row.score, row.margin) == ("en", 1, None)


@pytest.mark.parametrize("context", [b"the", b"xhe", b"qqq", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(
        -compute_code_lengths(model.trees["en"], ngrams)
    ).sum() == pytest.approx(1)


def test_ties_break_alphabetically_and_tiny_sample_retains_all_languages(spark):
    tied_model = fit_language_model(
        make_labelled_df(spark, [("b", "same text"), ("a", "same text")]),
        sample_bytes=1,
    )
    row = identify_languages(documents(spark, ["some text"]), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_counts_all_sampled_ngrams_despite_language_imbalance(spark):
    # Synthetic random letters: over a million distinct n-grams, each more frequent than those in the sentence.
    random_text = "".join(random.Random(0).choices(ascii_letters, k=1_100_000)) * 2
    sentence = TRAINING_SAMPLES[3][1]
    fitted_model = fit_language_model(
        make_labelled_df(spark, [("xx", random_text), ("de", sentence)])
    )
    level_totals = {
        language: {level.counts.sum() for level in tree}
        for language, tree in fitted_model.trees.items()
    }
    assert level_totals == {"de": {len(sentence.encode())}, "xx": {len(random_text)}}
    predictions = sort_by_doc_id(
        identify_languages(
            documents(spark, ["über den Wolken", random_text[:50]]), fitted_model
        )
    )
    assert [row.lang_pred for row in predictions] == ["de", "xx"]


def test_long_text_is_classified_without_truncation(spark):
    fitted_model = fit_language_model(
        make_labelled_df(spark, [("a", "abab abab"), ("x", "xyxy xyxy")])
    )
    texts = [
        "abab " * 400_000 + "xyxy " * 401_000,
        "xyxy " * 400_000 + "abab " * 401_000,
    ]
    assert [
        row.lang_pred
        for row in sort_by_doc_id(
            identify_languages(documents(spark, texts), fitted_model)
        )
    ] == ["x", "a"]


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = fit_language_model(make_labelled_df(spark, [(None, "text")]))
    assert (
        identify_languages(documents(spark, ["text"]), empty_model).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, data_dir):
    held_out_df = queries.language_predictions(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(queries.read_documents(spark, data_dir), "doc_id")
    assert labelled_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97
