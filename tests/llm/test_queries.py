"""Compare the corpus queries with brute-force reference SQL and check their physical plans."""

import re

import duckdb
import pytest

from tapemill.llm import queries, queries_sql
from tapemill.llm.expressions import WORD_PATTERN
from tapemill.llm.phrase_index import TERM_PATTERN, postings_of
from tapemill.llm.quality import keep_quality
from tests.compare import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.site_boilerplate, queries_sql.SITE_BOILERPLATE),
        (queries.benchmark_contamination, queries_sql.EXACT_BENCHMARK_HITS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.quality_verdicts, queries_sql.QUALITY_MEASURES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_tables_equal(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.license_notices,
        queries.packed_sequences,
        queries.section_tokens,
    ],
)
def test_per_document_queries_do_not_shuffle(spark, data_dir, capsys, query):
    query(spark, data_dir).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("operator", "pattern"),
    [(keep_quality, WORD_PATTERN), (postings_of, TERM_PATTERN)],
    ids=["words", "terms"],
)
def test_text_is_tokenized_once_in_the_jvm(spark, data_dir, capsys, operator, pattern):
    operator(queries.read_documents(spark, data_dir)).explain()
    plan = capsys.readouterr().out
    assert plan.count(pattern) == 1
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
