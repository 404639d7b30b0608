"""Tests for auditing corpus copies and diffing releases with a published manifest. All corruption is simulated."""

from collections import Counter
from dataclasses import replace

import pytest

from tapemill.llm.manifest import TreeShape, audit_corpus, build_manifest
from tapemill.llm.releases import (
    find_changed_documents,
    changed_sources,
    open_manifest,
    publish_manifest,
)
from tapemill.workspace import temporary_scope
from tests.faults import crash_before_rename
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.llm.test_manifest import collect_proofs, brute_force_proofs

TREE_SHAPE = TreeShape(3, 2)
ROWS = [
    (n, f"text {n}", "en", (None, "hot", "hot", "same", "gone")[n % 5], n)
    for n in range(40)
] + [(None,) * 5]


def make_manifest(spark, rows):
    return build_manifest(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), shape=TREE_SHAPE
    )


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> str:
    """Publish a manifest, drop its temporary tables and return its directory."""
    directory = str(tmp_path_factory.mktemp("releases") / "first")
    with temporary_scope():
        publish_manifest(make_manifest(spark, ROWS), directory)
    return directory


def test_published_manifest_proofs_match_brute_force(spark, published):
    expected = brute_force_proofs(ROWS)
    manifest = open_manifest(spark, published, trusted_root=expected[0][3])
    assert collect_proofs(
        audit_corpus(manifest, spark.createDataFrame(ROWS, DOCUMENT_SCHEMA)).filter(
            "verified"
        )
    ) == Counter(expected)


def test_forged_tiers_and_roots_fail_trusted_root_verification(spark, published):
    rows = [(7, "forged", "en", "hot", 7) if row[0] == 7 else row for row in ROWS]
    forged_manifest = make_manifest(spark, rows)
    with pytest.raises(ValueError, match="has the root"):
        open_manifest(spark, published, trusted_root=forged_manifest.root)
    spoofed_root_manifest = replace(
        forged_manifest, root=open_manifest(spark, published).root
    )
    assert (
        audit_corpus(
            spoofed_root_manifest, spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        )
        .filter("verified")
        .isEmpty()
    )


def test_release_diff_reports_exactly_the_changed_rows(spark, published):
    rows = [row for row in ROWS if row[3] != "gone" and row[0] not in (1, 5, 6, None)]
    rows += [
        (1, None, "en", "hot", 1),
        (6, "text 6", "en", "new", 6),
        ROWS[2],
        (99, "", None, "new", 0),
    ]
    old = open_manifest(spark, published)
    new = make_manifest(spark, rows)
    sources = {
        source: (bool(before), bool(after))
        for source, before, after in changed_sources(old, new).collect()
    }
    assert sources == {
        None: (True, True),
        "hot": (True, True),
        "gone": (True, False),
        "new": (False, True),
    }
    assert {
        row.doc_id: row[1:] for row in find_changed_documents(old, new).collect()
    } == {
        **dict.fromkeys([None, 5, *range(4, 40, 5)], ("removed", 1, 0)),
        **dict.fromkeys([1, 6], ("changed", 1, 1)),
        **dict.fromkeys([2, 99], ("added", 0, 1)),
    }
    assert find_changed_documents(old, old).isEmpty()
    with pytest.raises(ValueError, match="same fields"):
        find_changed_documents(old, replace(new, fields=("text",)))


def test_publish_is_atomic_and_write_once_even_for_empty_corpus(
    spark, published, tmp_path
):
    empty_manifest = make_manifest(spark, [])
    directory = str(tmp_path / "empty")
    assert crash_before_rename(0, lambda: publish_manifest(empty_manifest, directory))
    with pytest.raises(FileNotFoundError):
        open_manifest(spark, directory)
    stored_manifest = publish_manifest(empty_manifest, directory)
    assert stored_manifest.root is None
    assert find_changed_documents(
        stored_manifest, open_manifest(spark, published)
    ).filter("change = 'added'").count() == len(ROWS)
    with pytest.raises(FileExistsError):
        publish_manifest(empty_manifest, directory)
