"""Tests for per-host boilerplate line removal."""

from pyspark.sql import functions as F

from tapemill.llm import storage
from tapemill.llm.boilerplate import remove_boilerplate, url_host
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, documents


def cleaned(
    spark, pages: list[tuple[str | None, str | None]], **thresholds
) -> list[str | None]:
    df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)],
        "doc_id long, site string, text string",
    )
    return [
        row.text
        for row in sort_by_doc_id(remove_boilerplate(df, F.col("site"), **thresholds))
    ]


def test_removes_line_only_on_hosts_where_it_exceeds_ratio(spark):
    above_ratio = [("a", f" Menu\r\nstory {n}\n\nMenu") for n in range(3)] + [
        ("a", "other")
    ]
    at_ratio = [("b", f"Menu\nstory {n}") for n in range(3)] + [
        ("b", f"other {n}") for n in range(3)
    ]
    null_host = [(None, f"Menu\nstory {n}") for n in range(4)]
    actual = cleaned(spark, above_ratio + at_ratio + null_host, ratio=0.5)
    assert actual == [
        *(f"story {n}\n" for n in range(3)),
        "other",
        *(text for _, text in at_ratio + null_host),
    ]


def test_duplicate_pages_and_repeats_within_a_page_are_not_boilerplate(spark):
    pages = [("a", "fetched often")] * 9 + [
        ("a", "chorus\nchorus\nchorus"),
        ("b", "twice\n1"),
        ("b", "twice\n2"),
    ]
    assert cleaned(spark, pages) == [text for _, text in pages]


def test_boilerplate_only_page_is_kept_as_empty_text_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
    template = "\n".join(f"link {n}" for n in range(30_000))
    assert cleaned(
        spark, [("a", template), ("a", f"{template}\nx"), ("a", f"y\n{template}")]
    ) == ["", "x", "y"]


def test_edge_case_texts_are_unchanged(spark):
    actual = sort_by_doc_id(
        remove_boilerplate(documents(spark, EDGE_CASE_TEXTS), F.col("source"))
    )
    assert [(row.text, row.n_dropped_lines) for row in actual] == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.com:8080/a?b",
        "http://m.example.org",
        "not a url",
        None,
    ]
    hosts = sort_by_doc_id(
        documents(spark, urls).select("doc_id", url_host(F.col("text")).alias("host"))
    )
    assert [row.host for row in hosts] == ["example.com", "m.example.org", None, None]
