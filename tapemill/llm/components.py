"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.llm.storage import hint_shuffle_join, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node, given edges ``(a, b)`` with long ids and no self-loops.

    Each component is labelled with the id of one of its nodes. Each iteration maps every node to the node with the
    lowest hash within two hops, which contracts a star in one step and shortens any path by a constant factor.
    Neighbours are aggregated rather than collected into lists, so a node may have any degree.
    """
    contractions: list[DataFrame] = []
    remaining_edges = materialize(edges.select("a", "b"), "links")
    for seed in count():
        if remaining_edges.isEmpty():
            break
        contractions.append(materialize(_moves(remaining_edges, seed), "moves"))
        remaining_edges = materialize(
            relabel_edges(remaining_edges, contractions[-1]), "links"
        )

    components = (
        contractions.pop()
        if contractions
        else remaining_edges.toDF("node", "component")
    )
    for labels in reversed(contractions):
        components = compose_labels(labels, components)
    return components


def compose_labels(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap ``(node, component)`` labels through ``merges``, leaving unmatched components unchanged."""
    merged = labels.join(
        hint_shuffle_join(merges.toDF("component", "merged")), "component", "left"
    )
    return merged.select("node", F.coalesce("merged", "component").alias("component"))


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct edges between different components. ``labels`` must cover every endpoint."""
    return (
        edges.join(hint_shuffle_join(labels.toDF("a", "left")), "a")
        .join(hint_shuffle_join(labels.toDF("b", "right")), "b")
        .filter(F.col("left") != F.col("right"))
        .select(
            F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")
        )
        .distinct()
    )


def _moves(edges: DataFrame, seed: int) -> DataFrame:
    def min_by_hash(column_name: str) -> Column:
        return F.min_by(column_name, F.xxhash64(F.lit(seed), column_name)).alias(
            "component"
        )

    pairs = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src in "ab"
        for dst in "ab"
    )
    neighbours = edges.select(F.inline(F.array(*pairs)))
    one_hop_labels = materialize(
        neighbours.groupBy("node").agg(min_by_hash("neighbour")), "nearest"
    ).toDF("neighbour", "reached")
    return (
        neighbours.join(hint_shuffle_join(one_hop_labels), "neighbour")
        .groupBy("node")
        .agg(min_by_hash("reached"))
    )
