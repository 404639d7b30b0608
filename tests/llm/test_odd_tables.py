"""Every operator handles empty tables, null and duplicate ids, and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapemill.llm import queries
from tapemill.llm.boilerplate import remove_boilerplate
from tapemill.llm.decontamination import benchmark_overlap
from tapemill.llm.language import fit_language_model, identify_languages
from tapemill.llm.licenses import scan_licenses
from tapemill.llm.likelihood import score_texts
from tapemill.llm.near_duplicates import jaccard_join, near_duplicate_groups
from tapemill.llm.quality import assess_quality
from tapemill.llm.repeats import remove_repeats
from tapemill.llm.token_counts import count_section_tokens, split_into_sections
from tapemill.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)

DUPLICATED_TEXT = generate_text(1, 60)
TEXTS_WITH_HEADER = [
    f"All rights reserved.\n{generate_text(seed, 40)}" for seed in (2, 3, 4)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    DUPLICATED_TEXT,
    DUPLICATED_TEXT,
    perturb_text(DUPLICATED_TEXT, 0, 1),
    *TEXTS_WITH_HEADER,
]


def overlap(docs):
    benchmark_df = docs.sparkSession.createDataFrame(
        [(1, DUPLICATED_TEXT)], "item_id long, text string"
    )
    return benchmark_overlap(docs, with_conflicting_columns(benchmark_df))


def section_counts(docs):
    return count_section_tokens(
        docs,
        split_into_sections(F.col("text")),
        resolve_vocabulary_path(queries.COUNTING_VOCABULARY),
    )


# Each operator, paired with the output columns that do not depend on doc_id values.
OPERATORS = {
    "boilerplate": (
        lambda docs: remove_boilerplate(docs, F.col("source")),
        "text n_dropped_lines",
    ),
    "overlap": (overlap, "text n_words n_hit n_near contaminated"),
    "language": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        "lang_pred score bits_per_byte",
    ),
    "licenses": (scan_licenses, "string(notices)"),
    "packing": (queries.pack_documents, "doc_tokens length"),
    "token counts": (section_counts, "section n_tokens doc_tokens"),
    "repeats": (remove_repeats, "text n_removed"),
    "near duplicates": (near_duplicate_groups, "n_shingles component_size"),
    "jaccard join": (lambda docs: jaccard_join(docs).members, "n_shingles n_links"),
    "quality": (assess_quality, "n_words kept clean_text"),
    "likelihood": (
        lambda docs: score_texts(docs, F.lit(True)),
        "n_tokens n_known score",
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, columns = OPERATORS[name]
    assert operator(documents(spark, [])).selectExpr(*columns.split()).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_all_null_row_produces_output(spark, name):
    null_df = spark.createDataFrame([(None,) * 5], documents(spark, []).schema)
    assert {row.doc_id for row in OPERATORS[name][0](null_df).collect()} == {None}


@pytest.mark.parametrize("name", ["licenses", "packing", "token counts"])
def test_text_decoding_operators_tolerate_invalid_utf8(spark, name):
    # The text deliberately contains invalid UTF-8 bytes.
    corrupted_df = documents(spark, [""]).withColumn(
        "text", F.lit(b"All rights \xff reserved \xc3").cast("string")
    )
    assert OPERATORS[name][0](corrupted_df).select("doc_id").first() == (0,)


@pytest.mark.parametrize("name", OPERATORS)
def test_null_ids_duplicate_rows_and_conflicting_columns_do_not_affect_results(
    spark, name
):
    operator, columns = OPERATORS[name]

    def collect_results(docs):
        return Counter(operator(docs).selectExpr(*columns.split()).collect())

    baseline_df = documents(spark, TEXTS)
    edge_case_df = with_conflicting_columns(
        baseline_df.withColumn("doc_id", F.when(F.col("doc_id") > 3, 7))
    )
    assert collect_results(edge_case_df) == collect_results(baseline_df)


@pytest.mark.parametrize(
    "name", ["language", "licenses", "packing", "token counts", "likelihood"]
)
def test_operators_requiring_integer_ids_reject_string_ids(spark, name):
    with pytest.raises(TypeError, match="doc_id must be an integer"):
        OPERATORS[name][0](
            documents(spark, ["text"]).withColumn("doc_id", F.lit("page-1"))
        )
