"""Each corpus pipeline stage applies its filters and retains clean documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapemill.llm.storage import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "Thanks for reading."
BENCHMARK_TEXT = generate_text(99, 30)


def write_benchmark(spark, directory):
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{directory}/benchmark.parquet")


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(4)]
    texts = [
        *(f"{text}\n{FOOTER}" for text in clean_texts[:3]),
        f"Home | News | Contact\n{clean_texts[3]}",
        f"{generate_text(5, 100)}\n{BENCHMARK_TEXT}",
        perturb_text(clean_texts[0], 0, 2),
        clean_texts[1],
        "too short",
        "spam " * 50,
        None,
    ]
    edge_case_rows = [
        (3, texts[3], "en", "site", len(texts[3])),
        (None, generate_text(6, 50), None, None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts).union(
            spark.createDataFrame(edge_case_rows, DOCUMENT_SCHEMA)
        )
    )
    write_benchmark(spark, tmp_path)

    input_dtypes, ids_per_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        ids_per_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
        assert docs.dtypes == input_dtypes
    assert ids_per_stage == [[None, 0, 1, 2, 3, 3, 4, 5, 6]] * 2 + [
        [None, 0, 1, 2, 3, 4],
        [None, 0, 1, 2, 3],
    ]
    remaining = docs.orderBy("doc_id").select("text", "n_chars", "kept").collect()
    assert remaining[1:] == [(text, len(text), "extra") for text in clean_texts]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    completeness_df = pieces.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert dict(completeness_df.collect()) == dict.fromkeys(ids_per_stage[-1], True)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_line_dedup_keeps_one_full_article_copy_and_removes_footer(spark):
    article = generate_text(0, 240)
    other_texts = [generate_text(seed, 60) for seed in range(1, 98)]
    versions = [f"{article}\nUpdated on day {day}." for day in range(3)]
    docs = documents(spark, [f"{text}\n{FOOTER}" for text in other_texts + versions])
    assert [
        row.text for row in sort_by_doc_id(corpus_pipeline.line_dedup(spark, docs, ""))
    ] == [*other_texts, versions[0]]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_null_empty_and_very_long_texts(spark, tmp_path, name):
    write_benchmark(spark, tmp_path)
    texts = [generate_text(0, 200_000, vocabulary=10**6), *EDGE_CASE_TEXTS]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, texts), str(tmp_path)
    )
    retained_ids = {row.doc_id for row in result.select("doc_id").collect()}
    if name == "quality_rules":
        assert retained_ids & {0, 1, 2} == {0}
    else:
        assert retained_ids == set(range(len(texts)))


def test_rerun_with_output_directory_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    def make_stage(name):
        def run(spark, docs, _):
            started.append(name)
            return (
                docs.filter("assert_true(false, 'made-up stop') IS NULL")
                if len(started) == 2
                else docs
            )

        return name, run

    started, output_dir = [], tmp_path / "output"
    documents(spark, ["kept"]).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(Exception, match="made-up stop"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir)).first().text
        == "kept"
    )
    assert (started, sorted(path.name for path in output_dir.iterdir())) == (
        ["first", "second", "second"],
        started[:2],
    )
