"""Queries that run the corpus operators on the tables in a data directory, using production parameters."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.llm.boilerplate import remove_boilerplate
from tapemill.llm.decontamination import benchmark_overlap
from tapemill.llm.expressions import words
from tapemill.llm.language import fit_language_model, identify_languages
from tapemill.llm.licenses import scan_licenses
from tapemill.llm.likelihood import score_texts
from tapemill.llm.near_duplicates import near_duplicate_groups
from tapemill.llm.packing import SequenceCapacity, pack_examples
from tapemill.llm.quality import assess_quality
from tapemill.llm.repeats import remove_repeats
from tapemill.llm.storage import materialize
from tapemill.llm.token_counts import count_section_tokens, split_into_sections
from tapemill.llm.vocabularies import resolve_vocabulary_path
from tapemill.llm.warc import read_archive, write_archive
from tapemill.sources.inputs import get_input_path
from tapemill.workspace import create_temp_folder

NUM_FOLDS = 5
LANGUAGE_TEST_FOLD = 0
LIKELIHOOD_TEST_FOLD = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_PADDING = 8
INSTRUCTION_CAPACITY = SequenceCapacity(tokens=2048, segments=8, loss_tokens=1664)

# Pages have no fetch timestamp, so all WARC records use the crawl date.
CRAWL_DATE = datetime(2026, 1, 1, tzinfo=UTC)

_MIN_TASK_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single small file is repartitioned, since one row group would run as only one task."""
    path = get_input_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    if (
        len(docs.inputFiles()) == 1
        and 2 * _MIN_TASK_BYTES <= (size := files.size(spark, path)) <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(
            min(size // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism)
        )
    return docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must not appear in the training data."""
    return spark.read.parquet(get_input_path(data_dir, "benchmark"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack plain documents into 2,048-token sequences and return each segment with a checksum of its token IDs."""
    segments = pack_examples(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY), max_padding=MAX_PADDING
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "token_ids",
    )


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(docs, host=F.col("source"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a digest of the matched item IDs."""
    overlap = benchmark_overlap(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    digest_cols = (
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
    )
    return overlap.select(
        "doc_id", "n_words", "n_hit", *digest_cols, "contaminated", "n_near"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one fold out of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(_fold_id() != LANGUAGE_TEST_FOLD))
    )
    return predictions.select(
        "doc_id",
        _is_held_out(LANGUAGE_TEST_FOLD),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice. Documents without a notice get one row with null notice fields."""
    notices = scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", F.inline_outer("notices")
    )
    return notices.withColumns(
        {name: F.array_join(name, " ") for name in ("missing_words", "added_words")}
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(_read_texts(spark, data_dir)).drop("token_ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``conversations`` as instruction data within ``INSTRUCTION_CAPACITY`` and return the segment positions.

    Each assistant turn is an example whose prompt is the previous turn (the minimum text if that turn is duplicated).
    """
    turns = spark.read.parquet(get_input_path(data_dir, "conversations"))
    join_keys = ["conv_id", "turn"]
    prompts = turns.groupBy("conv_id", (F.col("turn") + 1).alias("turn")).agg(
        F.min("text").alias("question")
    )
    answers = turns.filter("role = 'assistant'").select(
        *join_keys, "text", F.xxhash64(*join_keys).alias("doc_id")
    )
    examples = answers.join(materialize(prompts, "prompts"), join_keys, "left")
    segments = pack_examples(
        examples,
        resolve_vocabulary_path(PACKING_VOCABULARY),
        INSTRUCTION_CAPACITY,
        F.col("question"),
    )
    segment_metadata = materialize(
        segments.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        "answer-pieces",
    )
    return (
        materialize(answers.select("doc_id", *join_keys).distinct(), "answers")
        .join(segment_metadata, "doc_id")
        .drop("doc_id")
    )


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead, body and closing line."""
    return count_section_tokens(
        _read_texts(spark, data_dir),
        split_into_sections(F.col("text")),
        resolve_vocabulary_path(COUNTING_VOCABULARY),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in duplicate passages per document, with a digest of the remaining words."""
    deduplicated = remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id", "n_removed", words(F.col("text")).alias("kept")
    )
    return deduplicated.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and pass/fail flag."""
    return assess_quality(_read_texts(spark, data_dir)).drop("text", "clean_text")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained with one fold held out."""
    scores = score_texts(
        _read_texts(spark, data_dir), train=_fold_id() != LIKELIHOOD_TEST_FOLD
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select("doc_id", _is_held_out(LIKELIHOOD_TEST_FOLD), *metric_cols)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``pages`` table as WARC files, read them back and return each page's record metadata."""
    folder = create_temp_folder(spark, "warc")
    write_archive(
        spark.read.parquet(get_input_path(data_dir, "pages")), folder, CRAWL_DATE
    )
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _fold_id() -> Column:
    """Hash ``doc_id`` to a fold. A null ID yields null, excluding the document from both training and test sets."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS


def _is_held_out(fold: int) -> Column:
    return _fold_id().eqNullSafe(fold).alias("held_out")
