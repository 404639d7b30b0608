"""Find near-duplicate pairs and clusters with an exact Jaccard self-join of word shingles on PartEnum signatures.

Any two similar texts share at least one signature bucket, but a bucket may hold millions of texts, so its pairs
are never enumerated. For clustering, each text is compared with the most central members (leaders) of its buckets,
which connects nearly all similar texts in linear time. Only buckets that still span multiple components are searched
further, and only for cross-component pairs.
"""

from itertools import count
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.llm.components import connected_components, compose_labels, relabel_edges
from tapemill.llm.crowds import generate_candidate_pairs
from tapemill.llm.expressions import fingerprint, or_empty, unnest_doc, nest_doc
from tapemill.llm.overlaps import (
    build_prefix_postings,
    estimate_pairing_cost,
    sample_probe_pairs,
    similar,
)
from tapemill.llm.partenum import BAND_SHIFT, BANDS, PartEnum
from tapemill.llm.shingles import to_shingle_sets, shared_signatures, with_set_sizes
from tapemill.llm.storage import hint_shuffle_join, materialize, materialize_result

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

_LEADERS_TRIED_FIRST = 2
_CHEAP_PAIRS_PER_OPENING = 50


class JaccardJoin(NamedTuple):
    """The similar pairs of a corpus. Rows with identical text share a key, so exact duplicates are never paired."""

    links: DataFrame
    """One row per similar pair of distinct texts: ``left_key`` < ``right_key``, ``n_shared`` and ``n_union``."""
    members: DataFrame
    """One row per input row: ``doc_id``, ``text_key``, ``n_shingles`` and ``n_links`` (count of other similar rows)."""


def jaccard_join(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> JaccardJoin:
    """Return every link defined by ``near_duplicate_groups``, for audits or rules other than connected components.

    The link count is quadratic in the number of distinct, mutually similar texts, so prefer the groups where they
    suffice. Exact duplicates and repeated rows count toward each other's ``n_links``, unless their text is null or
    has no words.
    """
    spark = docs.sparkSession
    texts = _deduplicate_texts(docs, width)

    def build_verified_links() -> DataFrame:
        _, shingle_sets = _find_candidates(texts, width, percent)
        singletons = shingle_sets.withColumn("component", F.col("node"))
        postings = materialize_result(
            spark, "openings", lambda: build_prefix_postings(singletons, percent)
        )
        node_keys = texts.select("node", "text_key")
        return (
            similar(
                generate_candidate_pairs(
                    postings,
                    shingle_sets,
                    percent,
                    estimate_pairing_cost(postings, percent),
                ),
                shingle_sets,
                percent,
            )
            .join(hint_shuffle_join(node_keys.toDF("a", "one")), "a")
            .join(hint_shuffle_join(node_keys.toDF("b", "other")), "b")
            .selectExpr(
                "least(one, other) AS left_key",
                "greatest(one, other) AS right_key",
                "n_shared",
                "n_union",
            )
        )

    links = materialize_result(spark, "text-links", build_verified_links)
    neighbor_counts = (
        links.selectExpr(
            "stack(2, left_key, right_key, right_key, left_key) AS (text_key, partner)"
        )
        .join(
            hint_shuffle_join(texts.selectExpr("text_key AS partner", "copies")),
            "partner",
        )
        .groupBy("text_key")
        .agg(F.sum("copies").alias("partners"))
    )
    text_stats = texts.join(
        hint_shuffle_join(neighbor_counts), "text_key", "left"
    ).selectExpr(
        "text_key",
        "n_shingles",
        "IF(n_shingles > 0, copies - 1 + coalesce(partners, 0), 0) AS n_links",
    )
    members = _join_text_attributes(docs, materialize(text_stats, "text-classes"))
    return JaccardJoin(
        links, members.select("doc_id", "text_key", "n_shingles", "n_links")
    )


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets (see ``to_shingle_sets``) is at least
    ``percent``. Each connected component includes repeated rows and is identified by its smallest ``doc_id``, which
    is null only if all its ids are null. A text that is null or has no words is never linked. Shingles are compared
    by 64-bit hash.
    """
    texts = materialize_result(
        docs.sparkSession, "text-groups", lambda: _cluster_texts(docs, width, percent)
    )
    has_shingles = F.col("n_shingles") > 0
    return _join_text_attributes(docs, texts).select(
        "doc_id",
        "n_shingles",
        F.when(has_shingles, F.col("keeper.doc_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_shingles, F.col("component_size"))
        .otherwise(1)
        .alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each component of ``near_duplicate_groups``.

    Null ids sort last, and ties between different texts with the same id are broken by fingerprint. Rows without
    words are only deduplicated on id and text.
    """
    texts = materialize_result(
        docs.sparkSession, "text-groups", lambda: _cluster_texts(docs, width, percent)
    )
    canonical_keys = texts.filter(F.col("text_key") == F.col("keeper.text_key")).select(
        _row_key(F.col("keeper.doc_id"), F.col("text_key")).alias("row_key"),
        F.lit(True).alias("is_keeper"),
    )
    distinct_docs = nest_doc(
        docs, row_key=_row_key(F.col("doc_id"), fingerprint(F.col("text")))
    ).dropDuplicates(["row_key"])
    is_blank = ~or_empty("doc.text").rlike(r"\S")
    return unnest_doc(
        distinct_docs.join(hint_shuffle_join(canonical_keys), "row_key", "left").filter(
            F.col("is_keeper") | is_blank
        )
    )


def _row_key(doc_id: Column, text_key: Column) -> Column:
    return F.concat(text_key, or_empty(doc_id.cast("string")).cast("binary"))


def _join_text_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    return docs.select("doc_id", fingerprint(F.col("text")).alias("text_key")).join(
        hint_shuffle_join(attributes), "text_key"
    )


def _deduplicate_texts(docs: DataFrame, width: int) -> DataFrame:
    """Return one ``node`` per distinct text, with its smallest ``doc_id``, row count (``copies``) and ``n_shingles``."""
    distinct_texts = (
        docs.groupBy(fingerprint(F.col("text")).alias("text_key"))
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first(or_empty("text")).alias("text"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    return materialize(with_set_sizes(distinct_texts, width), "distinct-texts")


def _cluster_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each distinct text's ``n_shingles``, with its component's size and canonical document (``keeper``)."""
    texts = _deduplicate_texts(docs, width)
    members = (
        texts.drop("text")
        .join(
            hint_shuffle_join(_find_components(texts, width, percent)), "node", "left"
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    members = materialize(members, "members")
    components = members.groupBy("component").agg(
        F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
        ).alias("keeper"),
        F.sum("copies").alias("component_size"),
    )
    clustered = members.join(
        hint_shuffle_join(materialize(components, "groups")), "component"
    )
    return clustered.select("text_key", "n_shingles", "keeper", "component_size")


def _find_candidates(
    texts: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the leader assignments and shingle sets of texts that share a bucket with another text."""
    spark = texts.sparkSession
    scheme = PartEnum(percent)
    assignments = materialize_result(
        spark,
        "followers",
        lambda: _assign_bucket_leaders(shared_signatures(texts, width, scheme), scheme),
    )
    return assignments, materialize(
        to_shingle_sets(
            texts.join(
                hint_shuffle_join(assignments.select("node").distinct()), "node"
            ),
            width,
        ),
        "sets",
    )


def _find_components(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``(node, component)`` for every text that shares a bucket with another text."""
    assignments, shingle_sets = _find_candidates(texts, width, percent)
    leader_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("buckets"), "leader")
    )
    top_leaders = (
        assignments.filter("node != leader")
        .withColumn("rank", leader_rank)
        .filter(F.col("rank") <= _LEADERS_TRIED_FIRST)
    )
    singletons = shingle_sets.select("node", F.col("node").alias("component"))
    initial_links = similar(
        top_leaders.selectExpr("node AS a", "leader AS b"), shingle_sets, percent
    )
    labels = materialize(
        compose_labels(singletons, connected_components(initial_links)), "labels"
    )
    return _merge_remaining_components(labels, assignments, shingle_sets, percent)


def _merge_remaining_components(
    labels: DataFrame, assignments: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Merge components connected by any remaining links and return the updated labels.

    One link is enough to merge two large components. While there are many candidate pairs, only a few per text are
    sampled, as long as each round at least halves the candidate count. The final pass always checks every remaining
    pair.
    """

    def build_unresolved_postings() -> DataFrame:
        return build_prefix_postings(
            shingle_sets.join(
                hint_shuffle_join(_find_unresolved_bucket_members(assignments, labels)),
                "node",
            ),
            percent,
        )

    prev_n_pairs = inf
    for seed in count():
        postings = materialize_result(
            shingle_sets.sparkSession, "openings", build_unresolved_postings
        )
        n_postings, n_pairs = cost = estimate_pairing_cost(postings, percent)
        should_sample = (
            _CHEAP_PAIRS_PER_OPENING * n_postings < n_pairs <= prev_n_pairs / 2
        )
        pairs = (
            sample_probe_pairs(postings, percent, seed)
            if should_sample
            else generate_candidate_pairs(postings, shingle_sets, percent, cost)
        )
        merged_labels = compose_labels(
            labels,
            connected_components(
                relabel_edges(similar(pairs, shingle_sets, percent), labels)
            ),
        )
        if not should_sample:
            return merged_labels
        labels, prev_n_pairs = materialize(merged_labels, "labels"), n_pairs


def _assign_bucket_leaders(signatures: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``(node, leader, buckets)``, counting the node's buckets in which that leader is the most central member.

    If similar texts are guaranteed to share g signatures, they still share one after each is dropped from its g - 1
    largest buckets. This prunes buckets caused only by boilerplate. Centrality is the total size of a text's
    buckets, which favors the original among near duplicates.
    """
    signatures = materialize(signatures, "shared-signatures")
    bucket_sizes = materialize(
        signatures.groupBy("signature").agg(F.count("*").alias("crowd")), "crowds"
    )
    rank_window = Window.partitionBy("node", "band").orderBy(
        F.desc("crowd"), "signature"
    )
    min_shared = F.lit([scheme.guaranteed(band) for band in range(BANDS)])[
        F.col("band")
    ]
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_break = F.hash("node") / 2.0**33
    buckets = materialize(
        signatures.join(hint_shuffle_join(bucket_sizes), "signature")
        .withColumn("band", F.shiftright("signature", BAND_SHIFT).cast("int"))
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "centrality": F.sum("crowd").over(unbounded_window) + tie_break,
            }
        )
        .filter(F.col("rank") >= min_shared)
        .select("signature", "node", "centrality"),
        "buckets",
    )
    leaders = (
        buckets.groupBy("signature")
        .agg(
            F.max_by("node", "centrality").alias("leader"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
        .drop("members")
    )
    with_leaders = buckets.join(
        hint_shuffle_join(materialize(leaders, "leaders")), "signature"
    )
    return with_leaders.groupBy("node", "leader").agg(F.count("*").alias("buckets"))


def _find_unresolved_bucket_members(
    assignments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``(node, component)`` for nodes assigned to any leader whose nodes still span multiple components."""
    labeled = materialize(
        assignments.join(hint_shuffle_join(labels), "node"), "labelled-followers"
    )
    unresolved_leaders = (
        labeled.groupBy("leader")
        .agg(F.expr("min(component) != max(component) AS split"))
        .filter("split")
    )
    unresolved_members = labeled.join(
        hint_shuffle_join(materialize(unresolved_leaders, "straddling")),
        "leader",
        "left_semi",
    )
    return materialize(
        unresolved_members.select("node", "component").distinct(), "undecided"
    )
