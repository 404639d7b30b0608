"""Tests that the tiered manifest matches an in-memory Merkle tree and that audits detect every change."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tapemill.llm.manifest import (
    TreeShape,
    audit_corpus,
    build_manifest,
    compute_root_from_proof,
    find_unlisted_rows,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof path of left and right sibling hashes per level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for path, pos in zip(paths, positions):
            group, offset = groups[pos // arity], pos % arity
            path.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], paths


def brute_force_proofs(rows, arity: int = 3) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, path)`` for every row."""
    sources = sorted(
        {row[3] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    source_leaves = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(row))
            for row in rows
            if row[3] == source
        )
        for source in sources
    ]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in leaves], arity)
        for leaves in source_leaves
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, (*path, *subroot_path))
        for leaves, (subroot, paths), subroot_path in zip(
            source_leaves, subtrees, subroot_paths
        )
        for (_, doc_id, leaf), path in zip(leaves, paths)
    ]


def collect_proofs(audit_df) -> Counter:
    return Counter(
        (r.doc_id, r.leaf, r.subroot, r.root, tuple(zip(r.left, r.right)))
        for r in audit_df.collect()
    )


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)], ids=str
)
def test_proofs_match_reference_merkle_tree(spark, shape):
    sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "B": 4,
        "nine": 9,
        "ten": 10,
        "hot": 83,
        "é": 28,
        "\uffff": 1,
        "😀": 27,
    }
    rows = [
        (n * 7 % 101 - 9, f"text {n}", "en", source, n)
        for source, size in sizes.items()
        for n in range(size)
    ]
    rows += [(None, text, None, "odd", None) for text in EDGE_CASE_TEXTS]
    rows += [*rows[:3], (None,) * 5, (2**62 + 1, "x" * 300_000, "-", "odd", 0)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).withColumn("node", F.lit(1))
    audit_df = audit_corpus(
        build_manifest(docs.repartition(5), shape=shape), docs
    ).persist()
    assert collect_proofs(audit_df) == Counter(brute_force_proofs(rows, shape.arity))
    recomputed_root = compute_root_from_proof(
        F.col("leaf"), F.col("left"), F.col("right")
    )
    assert audit_df.filter(
        F.col("verified") & (recomputed_root == F.col("root"))
    ).count() == len(rows)


def test_audit_distinguishes_changed_missing_and_added_rows(spark):
    docs = documents(spark, [f"text {n}" for n in range(30)])
    manifest = build_manifest(docs.filter("doc_id < 29"), shape=TreeShape(3, 2))
    # Deliberately corrupt a copy of the corpus to exercise the audit.
    corrupted_docs = docs.filter("doc_id != 5").withColumns(
        {
            "text": F.expr("IF(doc_id = 7, NULL, text)"),
            "source": F.expr("IF(doc_id = 28, 'moved', source)"),
        }
    )
    unlisted_df = find_unlisted_rows(manifest, corrupted_docs).withColumnRenamed(
        "leaf", "presented"
    )
    assert sorted(row.doc_id for row in unlisted_df.collect()) == [7, 28, 29]
    failed_df = (
        audit_corpus(manifest, corrupted_docs)
        .filter("NOT verified")
        .join(unlisted_df, "doc_id", "left")
    )
    recomputed_root = compute_root_from_proof(
        F.col("presented"), F.col("left"), F.col("right")
    )
    outcomes = failed_df.select(
        "doc_id", F.col("folded_root") == recomputed_root
    ).collect()
    assert sorted(outcomes) == [(5, None), (7, True), (28, True)]


def test_single_leaf_is_its_own_subroot_and_root(spark):
    docs = documents(spark, ["only"])
    manifest = build_manifest(docs)
    leaf = compute_leaf_hash(docs.first())
    assert (manifest.root, manifest.subroots.collect()) == (leaf, [("site", leaf)])
    assert audit_corpus(manifest, docs).collect() == [
        (0, "site", leaf, leaf, leaf, [], [], leaf, True)
    ]


def test_empty_corpus_has_no_root(spark):
    manifest = build_manifest(documents(spark, []))
    assert manifest.root is None
    assert audit_corpus(manifest, documents(spark, ["stray"])).collect() == []
