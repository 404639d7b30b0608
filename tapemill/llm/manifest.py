"""Build a Merkle manifest of a corpus: a root hash that commits to every row, and an inclusion proof per row.

Each source has a Merkle tree over its rows, and a top-level tree combines the sources. Trees are split into
superblocks (complete subtrees of a few thousand nodes) whose roots form the next tier. Only the tiers are
materialized. Proofs are built top-down: each superblock is cogrouped with its proof path to the root, and a single
task rebuilds its internal nodes, completes the proofs and recomputes the root from them. This avoids shuffling
per-row proofs or loading an entire source into one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapemill.llm.storage import (
    materialize_lookup_table,
    hint_shuffle_join,
    materialize,
    materialize_result,
)

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TIER_SCHEMA = "tree string, place long, width long, node string"
_PROOF_PATH_SCHEMA = "left array<string>, right array<string>, subroot string"


@dataclass(frozen=True)
class TreeShape:
    """Tree arity and levels per superblock. The latter only controls task size and does not affect digests."""

    arity: int = 3
    superblock_levels: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or self.superblock_levels < 1:
            raise ValueError(
                "A node needs two children or more, and a superblock one level or more"
            )

    @property
    def superblock(self) -> int:
        """Number of bottom-level nodes in a full superblock."""
        return self.arity**self.superblock_levels


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (None if it is empty) and its tiers, each list ordered bottom-up."""

    root: str | None
    fields: Sequence[str]
    shape: TreeShape
    row_tiers: Sequence[DataFrame]
    source_tiers: Sequence[DataFrame]

    @property
    def subroots(self) -> DataFrame:
        """The ``subroot`` of each ``source``. Comparing two manifests' subroots shows which sources differ."""
        return self.source_tiers[0].select("source", F.col("node").alias("subroot"))


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Hash a row. Each field is serialized as ``-`` if null, else ``<bytes>:<text>``, so the encoding is unambiguous."""
    string_cols = (F.col(name).cast("string") for name in fields)
    encoded_cols = (
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in string_cols
    )
    return F.sha2(F.concat(*encoded_cols), 256)


def compute_root_from_proof(leaf: Column, left: Column, right: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof, without needing the manifest."""
    steps = F.zip_with(
        left,
        right,
        lambda left_siblings, right_siblings: F.array(left_siblings, right_siblings),
    )
    return F.aggregate(
        steps, leaf, lambda acc, step: F.sha2(F.concat(step[0], acc, step[1]), 256)
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a Merkle manifest over the ``fields`` of all rows. Digests are SHA-256, as lowercase hex strings.

    Within each ``source``, leaves are sorted by ``doc_id`` (nulls first), then by digest; duplicate rows each get
    a leaf. Each group of ``arity`` consecutive nodes, including a final partial group, is hashed into a parent until
    one node remains. The subroots, sorted by source (nulls first, then byte order), are combined into the root in
    the same way. The result is independent of other columns, row order and partitioning.
    """
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"),
        "doc_id",
        leaf_digest(fields).alias("node"),
    )
    row_tiers = _build_tiers(_assign_positions(leaves, ["doc_id", "node"]), shape)
    subroots = _build_parent_tier(row_tiers[-1], shape).select(
        F.lit("").alias("tree"), F.col("tree").alias("source"), "node"
    )
    source_tiers = _build_tiers(_assign_positions(subroots, ["source"]), shape)
    root_row = _build_parent_tier(source_tiers[-1], shape).first()
    return Manifest(
        root_row and root_row.node, tuple(fields), shape, row_tiers, source_tiers
    )


def audit_corpus(manifest: Manifest, corpus_copy: DataFrame) -> DataFrame:
    """Verify a copy of the corpus, returning one row per manifest leaf with its proof and recomputed root.

    The columns are ``doc_id, source, leaf, subroot, root``, then the proof as ``left`` and ``right`` (the
    concatenated sibling digests on each side, per level, bottom-up), then ``folded_root`` and ``verified``. A leaf
    is verified if the copy contains its row unchanged. Otherwise ``folded_root`` is recomputed from the copy's row
    with the same id (matched null-safely, taking the smallest digest if several match), or is null if there is none.
    """
    digests = materialize(
        corpus_copy.select(
            "doc_id", leaf_digest(manifest.fields).alias("node")
        ).distinct(),
        "copy-digests",
    )
    unchanged = digests.select("node", F.col("node").alias("unchanged"))
    min_digest_by_id = digests.groupBy(F.col("doc_id").alias("copy_id")).agg(
        F.min("node").alias("changed")
    )
    leaves = (
        manifest.row_tiers[0]
        .join(hint_shuffle_join(unchanged), "node", "left")
        .join(hint_shuffle_join(min_digest_by_id), F.expr("doc_id <=> copy_id"), "left")
        .select(
            *manifest.row_tiers[0].columns,
            F.coalesce("unchanged", "changed").alias("presented"),
        )
    )
    empty_paths = corpus_copy.sparkSession.createDataFrame(
        [], f"tree string, place long, {_PROOF_PATH_SCHEMA}"
    )
    source_paths = _propagate_proof_paths(
        manifest.source_tiers, empty_paths, manifest.shape
    )
    parent_paths = source_paths.selectExpr(
        "source AS tree", "0L AS place", "left", "right", "node AS subroot"
    )
    root = F.lit(manifest.root).cast("string")
    return _propagate_proof_paths(
        [leaves, *manifest.row_tiers[1:]], parent_paths, manifest.shape
    ).select(
        "doc_id",
        F.col("tree").alias("source"),
        F.col("node").alias("leaf"),
        "subroot",
        root.alias("root"),
        "left",
        "right",
        F.col("presented").alias("folded_root"),
        F.col("presented").eqNullSafe(root).alias("verified"),
    )


def find_unlisted_rows(manifest: Manifest, corpus_copy: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for the copy's rows that are not in the manifest, i.e. added or modified rows."""
    manifest_leaves = manifest.row_tiers[0].select(F.col("node").alias("leaf"))
    digests = corpus_copy.select("doc_id", leaf_digest(manifest.fields).alias("leaf"))
    return digests.join(hint_shuffle_join(manifest_leaves), "leaf", "left_anti").select(
        "doc_id", "leaf"
    )


def _assign_positions(nodes: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add each node's index (``place``) and its tree's ``width``, using a range sort and per-partition prefix sums."""
    spark = nodes.sparkSession
    sort_cols = ["tree", *order_cols]

    def compute_positions() -> DataFrame:
        # Materialize first, because sampling the range boundaries scans the input an extra time.
        sorted_nodes = (
            materialize(nodes, "nodes")
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        index_cols = {
            "part": F.spark_partition_id(),
            "row": F.monotonically_increasing_id(),
        }
        indexed_nodes = materialize(sorted_nodes.withColumns(index_cols), "runs")
        tree_window = Window.partitionBy("run.tree")
        run_key = F.struct("tree", "part").alias("run")
        offsets = (
            indexed_nodes.groupBy(run_key)
            .agg(F.count("*").alias("length"), F.max("row").alias("last"))
            .select(
                "run",
                (
                    F.sum("length").over(tree_window.orderBy("run.part"))
                    - 1
                    - F.col("last")
                ).alias("shift"),
                F.sum("length").over(tree_window).alias("width"),
            )
        )
        with_offsets = indexed_nodes.select("*", run_key).join(
            materialize_lookup_table(spark, "run-offsets", lambda: offsets), "run"
        )
        return with_offsets.select(
            *nodes.columns, F.expr("row + shift AS place"), "width"
        )

    return materialize_result(spark, "placed-nodes", compute_positions)


def _build_tiers(bottom_tier: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build tiers upward from ``bottom_tier`` until every tree fits in a single superblock."""
    tiers = [bottom_tier]
    width = bottom_tier.agg(F.max("width")).first()[0] or 0
    while width > shape.superblock:
        tiers.append(materialize(_build_parent_tier(tiers[-1], shape), "tier"))
        width = -(-width // shape.superblock)
    return tiers


def _group_by_superblock(tier: DataFrame, shape: TreeShape) -> GroupedData:
    return tier.withColumn(
        "superblock", F.expr(f"place div {shape.superblock}")
    ).groupBy("tree", "superblock")


def _build_parent_tier(tier: DataFrame, shape: TreeShape) -> DataFrame:
    """Reduce each superblock of a tier to its root to form the next tier."""

    def reduce_superblock(nodes: pd.DataFrame) -> pd.DataFrame:
        first_row, [root] = (
            nodes.iloc[0],
            _build_levels(nodes.sort_values("place"), shape)[-1],
        )
        return pd.DataFrame(
            [
                (
                    first_row["tree"],
                    first_row["superblock"],
                    -(-first_row["width"] // shape.superblock),
                    root,
                )
            ]
        )

    return _group_by_superblock(
        tier.select("tree", "place", "width", "node"), shape
    ).applyInPandas(reduce_superblock, _TIER_SCHEMA)


def _propagate_proof_paths(
    tiers: Sequence[DataFrame], paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return the bottom tier with proof paths, replacing any ``presented`` digest with the root recomputed from it."""

    def complete_proofs(nodes: pd.DataFrame, outer_path: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place").drop(columns="superblock")
        outer_left, outer_right, subroot = (
            outer_path.iloc[0][["left", "right", "subroot"]]
            if len(outer_path)
            else ([], [], None)
        )
        levels = _build_levels(nodes, shape)
        left, right = _build_proof_paths(levels, outer_left, outer_right, shape.arity)
        if "presented" in nodes:
            # Unchanged nodes are already hashed up to the superblock root, so hash the remaining path only once.
            expected_root = _hash_proof_path(levels[-1][0], outer_left, outer_right)
            nodes["presented"] = [
                (
                    expected_root
                    if actual == expected
                    else actual and _hash_proof_path(actual, *path)
                )
                for actual, expected, *path in zip(
                    nodes["presented"], levels[0], left, right
                )
            ]
        return nodes.assign(left=list(left), right=list(right), subroot=subroot)

    for tier in reversed(tiers):
        # Cast ids to string: pandas converts integer columns with nulls to float, losing precision on large values.
        id_type = dict(tier.dtypes).get("doc_id")
        string_id_tier = (
            tier.withColumn("doc_id", F.col("doc_id").cast("string"))
            if id_type
            else tier
        )
        outer_paths = paths.selectExpr(
            "tree AS outer_tree", "place AS outer_place", "left", "right", "subroot"
        )
        cogrouped = _group_by_superblock(string_id_tier, shape).cogroup(
            outer_paths.groupBy("outer_tree", "outer_place")
        )
        paths = cogrouped.applyInPandas(
            complete_proofs,
            StructType(
                [*string_id_tier.schema, *StructType.fromDDL(_PROOF_PATH_SCHEMA)]
            ),
        )
        paths = (
            paths.withColumn("doc_id", F.col("doc_id").cast(id_type))
            if id_type
            else paths
        )
    return paths


def _build_levels(nodes: pd.DataFrame, shape: TreeShape) -> list[list[str]]:
    """Compute a sorted superblock's digests level by level, stopping early only if the whole tree is down to one node."""
    levels = [nodes["node"].tolist()]
    width = int(nodes["width"].iloc[0])
    while width > 1 and len(levels) <= shape.superblock_levels:
        children = levels[-1]
        levels.append(
            [
                _sha256_hex("".join(children[i : i + shape.arity]))
                for i in range(0, len(children), shape.arity)
            ]
        )
        width = -(-width // shape.arity)
    return levels


def _build_proof_paths(
    levels: list[list[str]],
    outer_left: Sequence[str],
    outer_right: Sequence[str],
    arity: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right sibling digests at every level for each bottom-level node."""
    inner_depth = len(levels) - 1
    n_leaves = len(levels[0])
    left, right = np.empty((2, n_leaves, inner_depth + len(outer_left)), object)
    left[:, inner_depth:], right[:, inner_depth:] = outer_left, outer_right
    for height, level in enumerate(levels[:-1]):
        positions = ((i, i - i % arity) for i in range(len(level)))
        siblings = np.array(
            [
                ("".join(level[start:i]), "".join(level[i + 1 : start + arity]))
                for i, start in positions
            ],
            object,
        )
        left[:, height], right[:, height] = siblings[
            np.arange(n_leaves) // arity**height
        ].T
    return left, right


def _hash_proof_path(digest: str, left: Sequence[str], right: Sequence[str]) -> str:
    for left_siblings, right_siblings in zip(left, right):
        digest = _sha256_hex(left_siblings + digest + right_siblings)
    return digest


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()
