"""Positional inverted index with phrase and proximity search, implemented without Python UDFs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.llm.expressions import ascii_lower, fingerprint, let, or_empty, words
from tapemill.llm.storage import materialize_lookup_table

# Matches runs of ASCII letters, digits and non-ASCII characters. Separators are listed individually so that the JVM
# compiles them into a single table lookup; character ranges take three times as long.
TERM_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

BUCKET_BITS = 4


class InvertedIndex(NamedTuple):
    """Index tables: ``postings``, partitioned by term ``bucket``, and ``counts``, each term's bucket and frequency."""

    postings: DataFrame
    counts: DataFrame


def terms(text: Column) -> Column:
    """Tokenize the text into an ordered array of terms, lowercasing ASCII letters only."""
    return words(ascii_lower(text), TERM_PATTERN)


def count_terms(text: Column) -> Column:
    """Count the terms in the text."""
    return F.regexp_count(or_empty(text), F.lit(TERM_PATTERN)).cast("long")


def document_key() -> Column:
    """Return the document's index key. The hash includes the text because ``doc_id`` may be null or duplicated."""
    return fingerprint(F.col("text"), F.col("doc_id"))


def postings_of(docs: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Return one ``(doc_key, postings, bucket)`` row per document and non-empty term bucket.

    A posting packs the term hash into its high 32 bits and the position into its low 32 bits. Its leading bits
    determine the bucket. Colliding terms share a posting list, which is safe because matches are verified
    against the text.
    """

    def encode_posting(term: Column, position: Column) -> Column:
        return F.shiftleft(F.hash(term).cast("long"), 32).bitwiseOR(
            position.cast("long")
        )

    def get_bucket(posting: Column) -> Column:
        return F.shiftrightunsigned(posting, 64 - bucket_bits)

    def split_by_bucket(postings: Column) -> Column:
        def slice_buckets(starts: Column) -> Column:
            ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(postings))
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.slice(postings, start + 1, end - start),
            )

        def is_bucket_start(i: Column) -> Column:
            return (i == 0) | (get_bucket(postings[i].bitwiseXOR(postings[i - 1])) != 0)

        return F.when(
            F.size(postings) > 0,
            let(
                F.filter(F.sequence(F.lit(0), F.size(postings) - 1), is_bucket_start),
                slice_buckets,
            ),
        )

    sorted_postings = F.sort_array(F.transform(terms(F.col("text")), encode_posting))
    doc_postings = docs.select(
        document_key().alias("doc_key"), sorted_postings.alias("ordered")
    )
    # Use explode_outer: with explode, the optimizer adds a non-empty check that tokenizes each text a second time.
    bucketed = doc_postings.select(
        "doc_key", F.explode_outer(split_by_bucket(F.col("ordered"))).alias("postings")
    )
    return bucketed.filter(F.isnotnull("postings")).withColumn(
        "bucket", get_bucket(F.col("postings")[0]).cast("int")
    )


def write_index(
    docs: DataFrame, folder: str, bucket_bits: int = BUCKET_BITS
) -> InvertedIndex:
    """Write a reusable index to a new folder. More buckets reduce the data scanned by small searches.

    Each task writes directly to the bucket partitions, so writing the postings needs no shuffle.
    """
    if not 1 <= bucket_bits <= 16:
        raise ValueError("An index has from 1 to 16 bits of buckets")
    spark = docs.sparkSession
    postings_of(docs, bucket_bits).write.partitionBy("bucket").parquet(
        f"{folder}/postings", compression="zstd"
    )
    _explode_postings(_read_postings(spark, folder)).groupBy(
        "bucket", "term"
    ).count().write.parquet(f"{folder}/counts")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> InvertedIndex:
    """Read an index written by ``write_index``."""
    counts = spark.read.schema("bucket int, term int, count long").parquet(
        f"{folder}/counts"
    )
    return InvertedIndex(_read_postings(spark, folder), counts)


def _read_postings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(
        "doc_key binary, postings array<long>, bucket int"
    ).parquet(f"{folder}/postings")


def _explode_postings(postings: DataFrame) -> DataFrame:
    decode_exprs = (
        "int(posting >> 32) AS term",
        f"int(posting & {2**32 - 1}) AS position",
    )
    return postings.select("*", F.explode("postings").alias("posting")).selectExpr(
        "doc_key", "bucket", *decode_exprs
    )


def find_phrases(
    index: InvertedIndex, docs: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all matches of ``phrases`` (rows with a non-empty ``terms`` array) in the indexed ``docs``.

    Returns ``doc_key``, ``doc_id``, ``start`` (zero-based term offset), ``exact`` and the columns of ``phrases``.
    A proximity match is anchored on the phrase's rarest term, with every other term within ``slop`` of its
    expected position, so it tolerates inserted and swapped words. Duplicate rows produce duplicate matches.
    """
    spark = docs.sparkSession
    phrase_key = fingerprint(F.array_join("terms", " "))
    keyed_phrases = materialize_lookup_table(
        spark, "phrases", lambda: phrases.withColumn("phrase", phrase_key)
    )
    candidates = materialize_lookup_table(
        spark,
        "places",
        lambda: _intersect_postings(
            index, _find_rarest_terms(index, keyed_phrases), slop
        ),
    )

    def extract_excerpts(text_terms: Column) -> Column:
        def add_excerpt(candidate: Column) -> Column:
            positions = F.sequence(
                candidate["start"] - slop,
                candidate["start"] + candidate["length"] - 1 + slop,
            )
            return candidate.withField(
                "excerpt",
                F.transform(positions, lambda position: F.get(text_terms, position)),
            )

        return F.transform("places", add_excerpt)

    def is_within_slop(term: Column, offset: Column) -> Column:
        return F.array_contains(F.slice("excerpt", offset + 1, 2 * slop + 1), term)

    is_exact = F.slice("excerpt", slop + 1, F.col("length")) == F.col("terms")
    return (
        docs.select(document_key().alias("doc_key"), "doc_id", "text")
        .join(candidates, "doc_key")
        .select(
            "doc_key", "doc_id", F.inline(let(terms(F.col("text")), extract_excerpts))
        )
        .join(keyed_phrases, "phrase")
        .filter(
            F.forall(F.transform("terms", is_within_slop), lambda is_match: is_match)
        )
        .select("doc_key", "doc_id", "start", is_exact.alias("exact"), *phrases.columns)
    )


def _find_rarest_terms(index: InvertedIndex, phrases: DataFrame) -> DataFrame:
    """Return each phrase's two rarest terms as rows with ``role`` 0 and 1, skipping phrases with unindexed terms."""
    spark = phrases.sparkSession
    phrase_terms = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "word"),
    )
    phrase_terms = phrase_terms.withColumn("term", F.hash("word"))
    distinct_terms = materialize_lookup_table(
        spark, "phrase-terms", lambda: phrase_terms.select("term").distinct()
    )
    counts = materialize_lookup_table(
        spark,
        "term-counts",
        lambda: index.counts.join(distinct_terms, "term", "left_semi"),
    )
    terms_by_frequency = F.sort_array(
        F.collect_set(F.struct("count", "offset", "term", "bucket"))
    )
    anchors = F.posexplode(
        F.array(F.element_at("rarest", 1), F.element_at("rarest", -1))
    ).alias("role", "anchor")
    rarest_terms = (
        phrase_terms.join(counts, "term", "left")
        .groupBy("phrase", "length")
        .agg(F.slice(terms_by_frequency, 1, 2).alias("rarest"))
        .filter(F.col("rarest")[0]["count"].isNotNull())
        .select("phrase", "length", anchors)
        .select(
            "phrase", "length", "role", "anchor.offset", "anchor.term", "anchor.bucket"
        )
    )
    return materialize_lookup_table(spark, "rarest-terms", lambda: rarest_terms)


def _intersect_postings(
    index: InvertedIndex, anchors: DataFrame, slop: int
) -> DataFrame:
    """Return candidate matches per document, where both anchor terms imply the same phrase start within ``slop``.

    Both posting lists are read in a single scan, pruned to the anchors' bucket partitions.
    """
    buckets = [bucket for (bucket,) in anchors.select("bucket").distinct().collect()]
    return (
        _explode_postings(index.postings.filter(F.col("bucket").isin(buckets)))
        .join(anchors.drop("bucket"), "term")
        .select(
            "doc_key",
            "phrase",
            "length",
            "role",
            F.expr("position - offset AS implied"),
        )
        .repartition("doc_key", "phrase")
        .withColumn(
            "start",
            F.explode(
                F.expr(f"sequence(implied - role * {slop}, implied + role * {slop})")
            ),
        )
        .groupBy("doc_key", "phrase", "length", "start")
        .agg(F.expr("min(role) < max(role) AS agreed"))
        .filter("agreed")
        .groupBy("doc_key")
        .agg(F.collect_list(F.struct("phrase", "start", "length")).alias("places"))
    )
