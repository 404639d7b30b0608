"""Per-section token counts agree with the character offsets from an independent tokenizer."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapemill.llm import queries
from tapemill.llm.token_counts import (
    count_section_tokens,
    concat_fields_with_sections,
    split_into_sections,
    section,
)
from tapemill.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "A lead 😀😀. More of it.\nThe body\nThe end",
    "Only a lead. And a body",
    generate_text(0, 3000),
]


@pytest.fixture(scope="module")
def ranks_file():
    return resolve_vocabulary_path(queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def spans_of():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        range(*span)
        for span in tokenizer.encode(text or "", add_special_tokens=False).offsets
    ]


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_section_token_counts_match_brute_force(spark, ranks_file, spans_of, rule):
    bounds = [
        (0, 2),
        (2, 4),
        (1, 21),
        (5, 5),
        (9, 3),
        (-4, 7),
        (None, 12),
        (12, None),
        (900, 10**9),
    ]
    sections = F.array(
        *(section(str(index), *pair) for index, pair in enumerate(bounds))
    )
    rows = count_section_tokens(
        documents(spark, TEXTS), sections, ranks_file, rule
    ).collect()
    assert len(rows) == len(TEXTS) * len(bounds)
    for row in rows:
        token_spans, section_span = spans_of(TEXTS[row.doc_id]), range(
            row.start, row.end
        )
        anchor_offsets = [
            span[{"first": 0, "middle": len(span) // 2, "last": -1}[rule]]
            for span in token_spans
        ]
        overlap_ratios = [
            sum(offset in section_span for offset in span) / len(span)
            for span in token_spans
        ]
        assert row.n_tokens == sum(offset in section_span for offset in anchor_offsets)
        assert (row.n_inside, row.n_crossing) == (
            overlap_ratios.count(1),
            sum(0 < ratio < 1 for ratio in overlap_ratios),
        )
        assert row.doc_tokens == len(token_spans)


def test_sections_cover_full_text_and_preserve_token_count(spark, ranks_file):
    texts = [*TEXTS, "a" + " " * 1_200_000 + "b"]
    rows = count_section_tokens(
        documents(spark, texts), split_into_sections(F.col("text")), ranks_file
    ).collect()
    parts = [
        [(text or "")[row.start : row.end] for row in rows if row.doc_id == n]
        for n, text in enumerate(texts)
    ]
    assert ["".join(part) for part in parts] == [text or "" for text in texts]
    assert ["A lead 😀😀. ", "More of it.\nThe body\n", "The end"] in parts
    assert sum(row.n_tokens for row in rows) == sum(
        row.doc_tokens for row in rows if row.section == "lead"
    )
    assert rows[-1].doc_tokens == 1_200_001


def test_counts_tokens_per_field_in_concatenated_text(spark, ranks_file):
    schema = "doc_id long, title string, by string, body string"
    records = spark.createDataFrame([(1, "Hello", None, "big world")], schema)
    text, sections = concat_fields_with_sections(["title", "by", "body"], " ")
    rows = count_section_tokens(
        records.withColumn("text", text), sections, ranks_file
    ).collect()
    counts = [(row.section, row.n_tokens, row.n_crossing) for row in rows]
    assert counts == [("title", 1, 0), ("by", 0, 0), ("body", 2, 1)]


def test_counts_tokens_for_documents_without_sections(spark, ranks_file):
    empty_or_null_sections = F.when(
        F.col("doc_id") == 0, F.slice(split_into_sections(F.col("text")), 1, 0)
    )
    rows = count_section_tokens(
        documents(spark, ["a b", "a b c"]), empty_or_null_sections, ranks_file
    ).collect()
    assert [(row.section, row.n_tokens, row.doc_tokens) for row in rows] == [
        (None, 0, 2),
        (None, 0, 3),
    ]
