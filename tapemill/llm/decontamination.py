"""Benchmark decontamination by searching a training corpus's positional index for every benchmark n-gram."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.llm.expressions import let, unnest_doc, nest_doc
from tapemill.llm.phrase_index import (
    InvertedIndex,
    count_terms,
    document_key,
    find_phrases,
    terms,
    write_index,
)
from tapemill.llm.storage import materialize_lookup_table
from tapemill.workspace import create_temp_folder

WINDOW_WORDS = 13
SLOP = 2
CONTAMINATED_PERCENT = 5


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(item_id, terms)`` for each distinct sliding window of ``width`` terms. A shorter item is one window."""

    def build_windows(item_terms: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(item_terms) - width + 1, F.lit(1))
        )
        return F.when(
            F.size(item_terms) > 0,
            F.transform(starts, lambda start: F.slice(item_terms, start, width)),
        )

    return benchmark.select(
        "item_id", F.explode(let(terms(F.col("text")), build_windows)).alias("terms")
    ).distinct()


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = SLOP,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    index: InvertedIndex | None = None,
) -> DataFrame:
    """Add columns measuring each document's overlap with ``benchmark`` (``item_id``, ``text``).

    * ``n_words``: number of terms in the document.
    * ``n_hit``: number of terms covered by an exact match of a benchmark window.
    * ``hit_positions``: zero-based positions of those terms.
    * ``item_ids``: sorted ids of the benchmark items with exact matches.
    * ``n_near``: number of terms covered by exact or proximity matches, which can indicate paraphrased items.
    * ``contaminated``: whether there are hits and they cover at least ``contaminated_percent`` of the terms.

    ``index`` is the result of ``write_index`` for ``docs``. If omitted, a temporary index is built and then deleted.
    Null and empty texts have no terms in either input. Duplicate items count once, and an item with a null id
    produces hits but is omitted from ``item_ids``. Duplicate documents get identical results.
    """

    def aggregate_hits() -> DataFrame:
        search_index = index or write_index(
            docs, create_temp_folder(docs.sparkSession, "index")
        )
        matches = find_phrases(
            search_index, docs, benchmark_windows(benchmark, width), slop
        )
        span = F.struct("start", F.size("terms").alias("length"))
        return matches.groupBy("doc_key").agg(
            F.collect_set(F.when(F.col("exact"), span)).alias("exact_spans"),
            F.collect_set(span).alias("spans"),
            F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("item_ids"),
        )

    hits = materialize_lookup_table(docs.sparkSession, "benchmark-hits", aggregate_hits)
    docs_with_hits = nest_doc(docs, doc_key=document_key()).join(
        hits, "doc_key", "left"
    )
    n_words = count_terms(F.col("doc.text"))
    n_hit = F.size("hit_positions").cast("long")

    def count_covered_terms(doc_length: Column) -> Column:
        return F.size(
            F.filter(
                _covered_positions(F.col("spans")),
                lambda position: position.between(0, doc_length - 1),
            )
        )

    return unnest_doc(
        docs_with_hits.withColumn(
            "hit_positions", _covered_positions(F.col("exact_spans"))
        ),
        n_words=n_words,
        n_hit=n_hit,
        hit_positions=F.col("hit_positions"),
        item_ids=F.coalesce(F.sort_array("item_ids"), F.array()),
        n_near=F.when(F.col("spans").isNull(), 0)
        .otherwise(let(n_words, count_covered_terms))
        .cast("long"),
        contaminated=F.when(
            n_hit > 0, 100 * n_hit >= contaminated_percent * n_words
        ).otherwise(False),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that ``benchmark_overlap`` flags as contaminated and return the rest unchanged."""
    nested_docs = nest_doc(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return unnest_doc(
        benchmark_overlap(nested_docs, benchmark, slop=0).filter(~F.col("contaminated"))
    )


def _covered_positions(spans: Column) -> Column:
    span_positions = F.transform(
        spans,
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    return F.coalesce(
        F.sort_array(F.array_distinct(F.flatten(span_positions))), F.array()
    )
