"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. Null and empty texts are filtered out in the first stage and duplicate rows in the
third, but every stage accepts them, and empty input produces empty output. Texts are never truncated, regardless of
length.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.llm.boilerplate import remove_boilerplate
from tapemill.llm.decontamination import decontaminate
from tapemill.llm.expressions import unnest_doc, nest_doc
from tapemill.llm.near_duplicates import drop_near_duplicates
from tapemill.llm.quality import QualityRules, keep_quality
from tapemill.llm.queries import pack_documents, read_benchmark, read_documents
from tapemill.llm.storage import materialize_once, materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, too repetitive or mostly low quality."""
    return _recompute_n_chars(keep_quality(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated across many pages of a source, and drop documents that become too short.

    If an article's lines are frequent only because of its near-duplicates, the copy with the smallest id stays intact.
    """
    nested_df = nest_doc(docs, text=F.col("text"))
    cleaned_df = remove_boilerplate(
        nested_df, host=F.col("doc.source"), spare_first=F.col("doc.doc_id")
    )
    has_enough_words = F.col("text").rlike(
        rf"\A(?:\s*+\S++){{{QualityRules.min_words}}}"
    )
    return _recompute_n_chars(
        unnest_doc(
            cleaned_df.filter((F.col("n_dropped_lines") == 0) | has_enough_words),
            text=F.col("text"),
        )
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the one with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, returning one row per segment with its token ids."""
    return pack_documents(docs)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    If ``output`` is set, each result is persisted there under its stage name and a rerun skips completed stages, so
    use a new directory for new input. Otherwise the results are temporary and last only until the application exits.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if output:
            docs = materialize_once(
                spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
            )
        else:
            docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
