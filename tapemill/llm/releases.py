"""Publish and load persistent manifests, and diff two releases of a corpus.

A published manifest is a folder containing its tiers as Parquet and a one-line JSON summary. It stores no text.
Diffing two releases requires neither corpus and only shuffles the leaves of sources whose subroots differ.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.llm.manifest import Manifest, TreeShape
from tapemill.llm.storage import materialize_lookup_table

_SUMMARY_SCHEMA = "root string, fields array<string>, arity int, superblock_levels int, row_tiers int, source_tiers int"


def publish_manifest(manifest: Manifest, folder: str) -> Manifest:
    """Write a manifest to a folder that does not exist yet and return the persisted copy.

    The output is staged and moved into place only when complete, so an interrupted call is safe to retry.
    """
    spark = manifest.subroots.sparkSession
    folder = folder.rstrip("/")
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    shape = manifest.shape
    tiers_by_kind = {"rows": manifest.row_tiers, "sources": manifest.source_tiers}
    summary = (
        manifest.root,
        list(manifest.fields),
        shape.arity,
        shape.superblock_levels,
        *map(len, tiers_by_kind.values()),
    )
    with files.create_unique_folder(spark, f"{folder}.draft") as staging_dir:
        for kind, tiers in tiers_by_kind.items():
            for height, tier in enumerate(tiers):
                tier.write.parquet(
                    f"{staging_dir}/whole/{kind}-{height}", compression="zstd"
                )
        spark.createDataFrame([summary], _SUMMARY_SCHEMA).coalesce(1).write.json(
            f"{staging_dir}/whole/summary"
        )
        files.move(spark, f"{staging_dir}/whole", folder)
    return open_manifest(spark, folder)


def open_manifest(
    spark: SparkSession, folder: str, trusted_root: str | None = None
) -> Manifest:
    """Load a published manifest from a folder.

    Pass a separately stored ``trusted_root`` to audit an untrusted folder: a manifest declaring a different root
    is rejected here, and a tampered leaf or internal node will not hash to the trusted root during the audit.
    """
    if not files.exists(spark, f"{folder}/summary"):
        raise FileNotFoundError(f"{folder} holds no published manifest")
    summary = spark.read.json(
        f"{folder}/summary", _SUMMARY_SCHEMA, mode="FAILFAST"
    ).first()
    if trusted_root not in (None, summary.root):
        raise ValueError(
            f"The manifest in {folder} has the root {summary.root}, not {trusted_root}"
        )

    def read_tiers(kind: str, count: int) -> list[DataFrame]:
        return [
            spark.read.parquet(f"{folder}/{kind}-{height}") for height in range(count)
        ]

    return Manifest(
        root=summary.root,
        fields=tuple(summary.fields),
        shape=TreeShape(summary.arity, summary.superblock_levels),
        row_tiers=read_tiers("rows", summary.row_tiers),
        source_tiers=read_tiers("sources", summary.source_tiers),
    )


def changed_sources(old: Manifest, new: Manifest) -> DataFrame:
    """Return each changed ``source`` with its ``old_subroot`` and ``new_subroot`` (null if absent from that release).

    A null source is treated as a regular key. Both manifests must have the same fields and arity.
    """
    if (tuple(old.fields), old.shape.arity) != (tuple(new.fields), new.shape.arity):
        raise ValueError("Only manifests of the same fields and arity can be compared")
    all_subroots = old.subroots.withColumnRenamed("subroot", "old_subroot").unionByName(
        new.subroots.withColumnRenamed("subroot", "new_subroot"),
        allowMissingColumns=True,
    )
    subroot_pairs = all_subroots.groupBy("source").agg(
        *(F.max(name).alias(name) for name in ("old_subroot", "new_subroot"))
    )
    return subroot_pairs.filter("NOT old_subroot <=> new_subroot")


def find_changed_documents(old: Manifest, new: Manifest) -> DataFrame:
    """Return each changed ``doc_id`` with its removed (``n_removed``) and added (``n_added``) row counts.

    ``change`` is 'removed', 'added', or 'changed' if both apply (e.g. a move to another source). Duplicate rows are
    counted, so an extra copy is an addition. A null ID is treated as a regular key, and either corpus may be empty.
    """
    changed_keys = changed_sources(old, new).select("source")
    sources = materialize_lookup_table(
        changed_keys.sparkSession, "changed-sources", lambda: changed_keys
    )

    def get_leaf_deltas(manifest: Manifest, sign: int) -> DataFrame:
        leaves = manifest.row_tiers[0].join(
            sources, F.expr("tree <=> source"), "left_semi"
        )
        return leaves.select("doc_id", "node", F.lit(sign).alias("gain"))

    delta, zero = F.col("gain"), F.lit(0)
    change_type = F.expr(
        "CASE WHEN n_added = 0 THEN 'removed' WHEN n_removed = 0 THEN 'added' ELSE 'changed' END"
    )
    return (
        get_leaf_deltas(old, -1)
        .unionByName(get_leaf_deltas(new, 1))
        .groupBy("doc_id", "node")
        .agg(F.sum(delta).alias("gain"))
        .filter(delta != 0)
        .groupBy("doc_id")
        .agg(
            F.sum(F.greatest(-delta, zero)).alias("n_removed"),
            F.sum(F.greatest(delta, zero)).alias("n_added"),
        )
        .select("doc_id", change_type.alias("change"), "n_removed", "n_added")
    )
