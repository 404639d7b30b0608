"""Hard negative mining for contrastive training: find rows with another label that score almost as high as a positive.

The search is exact, so its cost is O(anchors * candidates). The cross product is partitioned, regardless of label,
into tiles of a few thousand anchors and tens of thousands of packed candidates. Each tile emits only the top-k rows
for each anchor, and no vectors are broadcast or collected. One pass finds the positives and a second their negatives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapemill.functions.numeric import is_finite
from tapemill.llm.bit_planes import SubsetSums, to_padded_matrix, pack_planes
from tapemill.llm.expressions import require_integer_id
from tapemill.llm.storage import materialize
from tapemill.operators.keyed import top_n_per_group

_ANCHORS_PER_TABLE = 128

_BLOCK_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int64()),
        "labels": pa.list_(pa.string()),
        "n_planes": pa.int32(),
        "planes": pa.binary(),
    }
)
_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives per anchor, the number of negatives per positive, and the score range for negatives.

    The range is ``min_percent`` to ``max_percent`` of the positive's score, inclusive. Negatives below it provide
    little training signal, and those above it are likely to be mislabelled positives.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256


@dataclass(frozen=True)
class TilingConfig:
    """Average anchors and candidates per tile, and candidates per packed block. These sizes do not affect results."""

    anchors: int = 4096
    candidates: int = 32_768
    block: int = 1024


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return triplets as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` rows.

    ``embeddings`` must have an integer ``vec_id``, an ``embedding`` and a ``label``; other columns are ignored. Each
    component x is quantised to ``floor(scale * x)``, and a row's score is its integer inner product with the anchor.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top-ranked other rows with
    the same label. A positive's negatives are the top-ranked rows with a different label within its score range,
    which is empty if the positive's score is below zero.

    Rows are skipped if their id, label or vector is null, or if any component is null or non-finite. Rows are
    deduplicated by id, keeping the greatest by label and vector. Short or empty vectors are zero-padded. Empty input
    gives no triplets. Vectors whose inner products might exceed 64 bits raise an error rather than silently overflow.
    """
    vectors = materialize(
        _quantise_embeddings(embeddings, is_anchor, mining.scale), "quantised-vectors"
    )
    n_vectors, n_anchors = vectors.agg(F.count("*"), F.count_if("is_anchor")).first()
    grid = _TileGrid(
        blocks=materialize(_pack_blocks(vectors, tiling.block), "bit-planes"),
        rows=max(math.ceil(n_anchors / tiling.anchors), 1),
        columns=max(math.ceil(n_vectors / tiling.candidates), 1),
    )
    anchors = vectors.where("is_anchor").select(
        F.col("id").alias("anchor_id"), "label", "vector"
    )

    positive_candidates = grid.sweep(
        anchors, lambda tile: _select_positives(tile, mining), _POSITIVE_COLUMNS
    )
    positives = top_n_per_group(
        positive_candidates,
        ["anchor_id"],
        [F.desc("positive_score"), "positive_id"],
        mining.positives,
    )
    positives_by_anchor = positives.groupBy("anchor_id").agg(
        F.collect_list(F.array(*_POSITIVE_COLUMNS[1:])).alias("positives")
    )
    anchors_with_positives = materialize(
        anchors.join(positives_by_anchor, "anchor_id"), "anchor-positives"
    )

    negative_candidates = grid.sweep(
        anchors_with_positives,
        lambda tile: _select_negatives(tile, mining),
        _NEGATIVE_COLUMNS,
    )
    negative_order = [F.desc("negative_score"), "negative_id"]
    triplets = top_n_per_group(
        negative_candidates,
        ["anchor_id", "positive_id"],
        negative_order,
        mining.negatives,
        "rank",
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    vectors = embeddings.select(
        require_integer_id(embeddings, "vec_id").alias("id"),
        F.col("label").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    valid_vectors = vectors.dropna(subset=["id", "label"]).where(
        F.forall("vector", is_finite)
    )
    quantised = valid_vectors.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )
    deduplicated = quantised.groupBy("id").agg(
        F.max(F.struct("label", "vector", "is_anchor")).alias("row")
    )
    return deduplicated.selectExpr(
        "id", "string(row.label) AS label", "row.vector", "row.is_anchor"
    )


def _pack_blocks(vectors: DataFrame, block_size: int) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                ids, labels, components = batch.slice(start, block_size).columns
                planes = pack_planes(to_padded_matrix(components))
                values = (
                    ids.to_pylist(),
                    labels.to_pylist(),
                    len(planes),
                    planes.tobytes(),
                )
                yield pa.record_batch(
                    [[value] for value in values], schema=_BLOCK_SCHEMA
                )

    return vectors.select("id", "label", "vector").mapInArrow(
        pack_batches, from_arrow_schema(_BLOCK_SCHEMA)
    )


class _Tile:
    """The anchors and candidate blocks of one tile. Labels are dictionary-encoded, with -1 for those not in ``anchors``."""

    def __init__(self, anchors: pa.Table, blocks: pa.Table) -> None:
        anchor_labels = pc.unique(anchors["label"])
        self.anchors = anchors.drop_columns("label").append_column(
            "label", pc.index_in(anchors["label"], anchor_labels)
        )
        self.ids = pc.list_flatten(blocks["ids"]).to_numpy()
        self.labels = (
            pc.index_in(pc.list_flatten(blocks["labels"]), anchor_labels)
            .fill_null(-1)
            .to_numpy()
        )
        block_sizes = pc.list_value_length(blocks["ids"]).to_numpy()
        self._cuts = block_sizes.cumsum()[:-1]
        self._planes = [
            np.frombuffer(planes.as_buffer(), np.uint8).reshape(
                n_planes.as_py(), -1, size
            )
            for planes, n_planes, size in zip(
                blocks["planes"], blocks["n_planes"], block_sizes
            )
        ]

    def scored(
        self, anchors: pa.Table, candidate_mask: np.ndarray
    ) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield each anchor with its scores for the candidates selected by ``candidate_mask``."""
        blocks = [
            planes.compress(mask, axis=2)
            for planes, mask in zip(self._planes, np.split(candidate_mask, self._cuts))
        ]
        for batch in anchors.combine_chunks().to_batches(_ANCHORS_PER_TABLE):
            subset_sums = SubsetSums.of(to_padded_matrix(batch["vector"]))
            scores = np.concatenate(
                [
                    np.ascontiguousarray(subset_sums.scores(planes).T)
                    for planes in blocks
                ],
                axis=1,
            )
            yield from zip(batch.drop_columns("vector").to_pylist(), scores)


class _TileGrid(NamedTuple):
    """Packed candidate blocks and the number of hash partitions for anchors (``rows``) and candidates (``columns``)."""

    blocks: DataFrame
    rows: int
    columns: int

    def sweep(
        self,
        anchors: DataFrame,
        selector: Callable[[_Tile], Iterator[tuple]],
        column_names: tuple[str, ...],
    ) -> DataFrame:
        """Apply ``selector`` to each tile and return its integer tuples as a DataFrame with the given column names."""
        schema = pa.schema(dict.fromkeys(column_names, pa.int64()))

        def search_tile(tile_anchors: pa.Table, tile_blocks: pa.Table) -> pa.Table:
            matches = (
                list(selector(_Tile(tile_anchors, tile_blocks)))
                if len(tile_anchors) and len(tile_blocks)
                else []
            )
            return pa.table(
                list(np.array(matches, np.int64).reshape(-1, len(column_names)).T),
                schema=schema,
            )

        def hash_partition(n_partitions: int, key: Column) -> Column:
            return F.pmod(F.xxhash64(key), n_partitions).cast("int")

        def explode_partitions(n_partitions: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

        replicated_anchors = anchors.withColumns(
            {
                "row": hash_partition(self.rows, F.col("anchor_id")),
                "column": explode_partitions(self.columns),
            }
        )
        replicated_blocks = self.blocks.withColumns(
            {
                "row": explode_partitions(self.rows),
                "column": hash_partition(self.columns, F.col("ids")[0]),
            }
        )
        tiles = replicated_anchors.groupBy("row", "column").cogroup(
            replicated_blocks.groupBy("row", "column")
        )
        return tiles.applyInArrow(search_tile, from_arrow_schema(schema))


def _select_positives(tile: _Tile, mining: MiningConfig) -> Iterator[tuple]:
    """Yield each anchor's top positives in the tile, scoring only candidates with the same label."""
    for label in np.unique(tile.labels[tile.labels >= 0]):
        has_same_label = tile.labels == label
        ids = tile.ids[has_same_label]
        for anchor, scores in tile.scored(
            tile.anchors.filter(pc.equal(tile.anchors["label"], label)), has_same_label
        ):
            for positive in _top_k(
                ids, scores, ids != anchor["anchor_id"], mining.positives
            ):
                yield anchor["anchor_id"], *positive


def _select_negatives(tile: _Tile, mining: MiningConfig) -> Iterator[tuple]:
    for anchor, scores in tile.scored(tile.anchors, np.ones(len(tile.ids), bool)):
        has_different_label = tile.labels != anchor["label"]
        for positive_id, positive_score in anchor["positives"]:
            min_score = -(-positive_score * mining.min_percent // 100)
            max_score = positive_score * mining.max_percent // 100
            for negative in _top_k(
                tile.ids,
                scores,
                has_different_label & (scores >= min_score) & (scores <= max_score),
                mining.negatives,
            ):
                yield anchor["anchor_id"], positive_id, positive_score, *negative


def _top_k(
    ids: np.ndarray, scores: np.ndarray, is_eligible: np.ndarray, k: int
) -> Iterator[tuple[int, int]]:
    """Return the ids and scores of the top ``k`` eligible rows. Only rows at or above the k-th best score are sorted."""
    indices = np.flatnonzero(is_eligible)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    indices = indices[np.lexsort((ids[indices], -scores[indices]))[:k]]
    return zip(ids[indices].tolist(), scores[indices].tolist())
