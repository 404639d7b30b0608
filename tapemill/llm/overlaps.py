"""Prefix filtering and exact Jaccard verification of shingle sets, applied after signature blocking.

Only shingles that occur in at least two components can link them. With shingles ordered rarest first, the position
of a pair's first shared shingle gives an upper bound on its overlap (Xiao et al. 2008), which prunes nearly all
pairs. Each shingle in a text's prefix yields a *posting* (an "opening" in column names), and ``reach`` counts the
shingles from that position onward.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.llm.storage import hint_shuffle_join, materialize

_POSTING_COLUMNS = ("node", "component", "size", "reach")


def similar(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Keep pairs ``(a, b)`` whose sets ``(node, shingles)`` meet the threshold, adding ``n_shared`` and ``n_union``."""
    n_shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    sizes = (F.size("of_a"), F.size("of_b"))
    return (
        pairs.join(shingle_sets.toDF("a", "of_a").hint("merge"), "a")
        .join(shingle_sets.toDF("b", "of_b").hint("merge"), "b")
        .filter(_meets_jaccard_threshold(n_shared, *sizes, percent))
        .select(
            "a",
            "b",
            n_shared.alias("n_shared"),
            (sum(sizes) - n_shared).alias("n_union"),
        )
    )


def build_prefix_postings(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build prefix postings from ``(node, component, shingles)``, with each shingle's ``dominant`` component."""
    exploded = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    all_postings = materialize(exploded, "holdings")
    # Break ties consistently across shingles so that probes select the same candidates.
    dominant_component = F.max_by(
        "component", F.col("count") + F.hash("component") / 2.0**33
    )
    cross_component_shingles = (
        all_postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("holders"),
            dominant_component.alias("dominant"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return (
        all_postings.join(
            hint_shuffle_join(
                materialize(cross_component_shingles, "contested-shingles")
            ),
            "shingle",
        )
        .withColumn("reach", F.row_number().over(frequency_window))
        .filter(
            _meets_jaccard_threshold(
                F.col("reach"), F.col("size"), F.col("reach"), percent
            )
        )
        .select("shingle", "dominant", *_POSTING_COLUMNS)
    )


def estimate_pairing_cost(postings: DataFrame, percent: int) -> tuple[int, float]:
    """Return the posting count and an upper bound on the pairs that ``prefix_filter_pairs`` would generate.

    The smaller text of a pair must have enough ``reach`` to match a text of its own size.
    """
    is_non_dominant = F.col("component") != F.col("dominant")
    can_match_same_size = _meets_jaccard_threshold(
        F.col("reach"), F.col("size"), F.col("size"), percent
    )

    def count_where(condition: Column) -> Column:
        return F.count_if(condition).cast("double")

    max_pairs = count_where(is_non_dominant & can_match_same_size) * F.count(
        "*"
    ) + count_where(is_non_dominant & ~can_match_same_size) * count_where(
        can_match_same_size
    )
    shingle_costs = postings.groupBy("shingle").agg(
        F.count("*").alias("openings"), max_pairs.alias("pairs")
    )
    n_postings, n_pairs = shingle_costs.agg(F.sum("openings"), F.sum("pairs")).first()
    return n_postings or 0, n_pairs or 0.0


def compute_shingle_costs(postings: DataFrame, percent: int) -> DataFrame:
    """Return each shingle's posting count (``openings``), ``first_node`` and exact number of generated ``pairs``.

    This is much tighter than ``estimate_pairing_cost``, but requires joining the postings to their distinct
    ``(size, reach)`` values.
    """
    size_reach_counts = (
        postings.select("shingle", *_other_posting_columns())
        .groupBy("shingle", "other_size", "other_reach")
        .count()
    )
    pair_counts = (
        _join_with_overlap_bound(postings, size_reach_counts, percent)
        .groupBy("shingle")
        .agg(F.sum("count").alias("pairs"))
    )
    posting_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("openings"), F.min("node").alias("first_node")
    )
    return posting_stats.join(hint_shuffle_join(pair_counts), "shingle")


def prefix_filter_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return all cross-component candidate pairs ``(a, b)`` that pass the prefix filter.

    The overlap bound is checked on distinct ``(size, reach)`` values before texts are paired, and texts in a
    shingle's dominant component are never paired with each other. This avoids a quadratic blowup on common templates
    and very large components.
    """
    other_postings = postings.select("shingle", *_other_posting_columns())
    join_keys = ["shingle", "other_size", "other_reach"]
    matched_keys = _join_with_overlap_bound(
        postings, other_postings.select(join_keys).distinct(), percent
    )
    return _cross_component_pairs(
        matched_keys.join(other_postings.hint("merge"), join_keys)
    )


def sample_probe_pairs(postings: DataFrame, percent: int, seed: int) -> DataFrame:
    """Sample up to two candidate pairs per posting: one with a text in the dominant component and one outside it.

    The node with the lowest hash is chosen, so the shingles of a group mostly select the same one.
    """
    probe = F.min_by(
        F.struct(*_other_posting_columns()), F.xxhash64(F.lit(seed), "node")
    )
    probes = postings.groupBy("shingle", F.col("component") == F.col("dominant")).agg(
        probe.alias("scout")
    )
    return _cross_component_pairs(
        _join_with_overlap_bound(
            postings,
            materialize(probes.select("shingle", "scout.*"), "scouts"),
            percent,
        )
    )


def _other_posting_columns() -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in _POSTING_COLUMNS]


def _join_with_overlap_bound(
    postings: DataFrame, other_postings: DataFrame, percent: int
) -> DataFrame:
    posting_pairs = postings.filter("component != dominant").join(
        hint_shuffle_join(other_postings), "shingle"
    )
    return posting_pairs.filter(
        _meets_jaccard_threshold(
            F.least("reach", "other_reach"), F.col("size"), F.col("other_size"), percent
        )
    )


def _cross_component_pairs(posting_pairs: DataFrame) -> DataFrame:
    pair_cols = (
        F.least("node", "other_node").alias("a"),
        F.greatest("node", "other_node").alias("b"),
    )
    return (
        posting_pairs.filter("component != other_component")
        .select(*pair_cols)
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return (100 + percent) * overlap.cast("long") >= percent * (
        size.cast("long") + other_size
    )
