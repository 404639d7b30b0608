"""Tests for line-level quality rules, document metrics and filtering decisions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapemill.llm.quality import (
    BOILERPLATE_PHRASES,
    QualityRules,
    assess_quality,
    first_violated_rule,
    keep_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    generate_text,
    sliding_windows,
    split_words,
)

# Synthetic lines mapped to the rule they violate, or None if they pass.
LINE_CASES = {
    "A plain sentence, with a comma.": None,
    'She said: "It works!"': None,
    "これは文です。": None,
    "A finished sentence that is long enough. Then a cut": None,
    "What a day!! We walked home along the river and talked until it was dark.": None,
    "": None,
    "Home | News | About us | Contact": "navigation",
    "Start » Shoes » Boots.": "navigation",
    "Read our Privacy Policy.": "boilerplate",
    "The court read the privacy policy "
    + "and thought about it " * 10
    + "at length.": None,
    "Share this article": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "cheap### pills$$$ today%%% only.": "punctuation",
}


def measures(text: str | None) -> tuple:
    words = split_words(text)
    nonblank_lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 5)
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 5 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated),
        failed,
    )


def test_reports_expected_rule_violation_for_each_line(spark):
    violations_df = documents(spark, LINE_CASES).select(
        "text", first_violated_rule(F.col("text"), QualityRules())
    )
    assert dict(violations_df.collect()) == LINE_CASES


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LINE_CASES,
        generate_text(0, 60_000),
        *(generate_text(seed, 5 * seed, 3, 4) for seed in range(40)),
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = sort_by_doc_id(assess_quality(documents(spark, texts)))
    assert [tuple(row[column] for column in columns) for row in actual] == list(
        map(measures, texts)
    )
    assert not any(row.kept and row.base_failed for row in actual)


@pytest.mark.parametrize(("junk_chars", "kept"), [(0, True), (40, True), (41, False)])
def test_drops_document_when_cleaning_removes_over_half_of_its_text(
    spark, junk_chars, kept
):
    sentence = "a b c d e f g h i j k l m n o p q r s t."
    actual = keep_quality(
        documents(spark, [f"{sentence}\n{'x' * junk_chars}"])
    ).collect()
    assert [row.text.strip() for row in actual] == [sentence] * kept


def test_document_fails_when_repeated_words_exceed_20_percent(spark):
    texts = [
        f"a b c d e {generate_text(1, n_filler_words, line_words=99)} a b c d e"
        for n_filler_words in (40, 39)
    ]
    assert [
        row.base_failed
        for row in sort_by_doc_id(assess_quality(documents(spark, texts)))
    ] == [False, True]


def test_filter_decisions_agree_with_quality_labels(spark, data_dir):
    assessed_df = assess_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).filter("NOT base_failed")
    labelled_df = assessed_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99
    assert retention_rates[0] < 0.05


def violates_line_rule(line: str) -> bool:
    def has_high_symbol_density(count: int) -> bool:
        return count >= 2 and 30 * count >= len(line)

    terminators = ".!?…。！？؟।"
    n_trailing_chars = len(line) - 1 - max(map(line.rfind, terminators))
    is_unterminated = not line[-4:].rstrip("\"'”’»)]").endswith(
        (*terminators, ":")
    ) and 2 * n_trailing_chars > len(line)
    is_boilerplate = len(line) <= 200 and any(
        phrase in line.lower() for phrase in BOILERPLATE_PHRASES
    )
    symbol_counts = sum(map(line.count, "|»›•·")), len(
        re.findall("[!?#*$%&<>~^=]{2,}", line)
    )
    return (
        is_unterminated
        or is_boilerplate
        or any(map(has_high_symbol_density, symbol_counts))
    )


def test_cleaning_and_filtering_match_line_by_line_reference(spark, data_dir):
    assessed = assess_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).collect()
    for row in assessed:
        lines = [(line, line.strip(" \t\x0b\x0c\r")) for line in row.text.split("\n")]
        n_removed_chars = sum(
            len(content) for _, content in lines if violates_line_rule(content)
        )
        assert row.clean_text == "\n".join(
            line for line, content in lines if not violates_line_rule(content)
        )
        assert row.kept == (
            not row.base_failed
            and 2 * n_removed_chars <= sum(len(content) for _, content in lines)
        )
    assert sum(not (row.kept or row.base_failed) for row in assessed) > 10
