"""Test stored manifests against in-memory reference Merkle trees and counts, using synthetic rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickembed.llm.stored_manifest import (
    ADDED,
    CHANGED,
    INTACT,
    MISSING,
    ManifestLayout,
    StoredManifest,
)
from clickembed.operators.validation import DataError
from clickembed.sources.staging import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, make_edge_case_rows
from tests.llm.test_manifest import (
    FIELDS,
    SCHEMA,
    make_document,
    reference_manifest_entries,
    leaf_of,
)

INITIAL_DOCS = [make_document(i, ["web", "books", None][i % 3]) for i in range(60)]
INITIAL_DOCS += [
    make_document(doc_id, "odd", text)
    for doc_id, text in make_edge_case_rows(random.Random(0))
]


def reference_manifest_diff(expected: list[dict], actual: list[dict]) -> list[tuple]:
    statuses = {
        (False, False): INTACT,
        (True, False): MISSING,
        (False, True): ADDED,
        (True, True): CHANGED,
    }
    rows = []
    for key in {(doc["source"], doc["doc_id"]) for doc in expected + actual}:
        docs_by_side = (
            [doc for doc in docs if (doc["source"], doc["doc_id"]) == key]
            for docs in (expected, actual)
        )
        old_leaves, new_leaves = (Counter(map(leaf_of, docs)) for docs in docs_by_side)
        counts = (
            (old_leaves & new_leaves).total(),
            (old_leaves - new_leaves).total(),
            (new_leaves - old_leaves).total(),
        )
        rows.append((*key, *counts, statuses[counts[1] > 0, counts[2] > 0]))
    return rows


def make_documents_df(spark, docs: list[dict]):
    extra_columns = [
        F.lit(0).alias(name) for name in (*COLLIDING_COLUMN_NAMES, "leaf", "group")
    ]
    return create_local_df(spark, docs, SCHEMA).select("*", *extra_columns)


@pytest.fixture(scope="module")
def first(spark, tmp_path_factory):
    return StoredManifest.write(
        make_documents_df(spark, INITIAL_DOCS),
        str(tmp_path_factory.mktemp("manifest")),
        ManifestLayout(FIELDS),
    )


def test_audit_reports_all_changed_missing_and_added_rows(spark, first):
    # Simulate corruption: missing rows, a dropped duplicate, an added duplicate, an edit,
    # a null text replaced with an empty string, and a new row.
    corrupted_docs = [
        doc for doc in INITIAL_DOCS[3:] if doc["doc_id"] not in (9001, 9007)
    ]
    corrupted_docs += [
        INITIAL_DOCS[-3],
        INITIAL_DOCS[10],
        INITIAL_DOCS[0] | {"text": "ab"},
        make_document(9001, "odd", ""),
        make_document(None, None),
    ]
    rows = first.audit(make_documents_df(spark, corrupted_docs)).collect()
    assert_same_rows(rows, reference_manifest_diff(INITIAL_DOCS, corrupted_docs))
    assert Counter(row.status for row in rows if row.status != INTACT) == {
        CHANGED: 2,
        MISSING: 3,
        ADDED: 2,
    }
    assert first.tree.root == reference_manifest_entries(INITIAL_DOCS)[0]["root"]


def test_extended_manifest_matches_full_rebuild_and_reports_changes(
    spark, first, tmp_path
):
    appended_docs = [
        make_document(-5, None),
        make_document(1000, "news"),
        INITIAL_DOCS[0],
    ]
    extended_manifest = first.extended(
        make_documents_df(spark, appended_docs), str(tmp_path)
    )
    assert (
        extended_manifest.tree.root
        == reference_manifest_entries(INITIAL_DOCS + appended_docs)[0]["root"]
    )
    expected = [
        row
        for row in reference_manifest_diff(INITIAL_DOCS, INITIAL_DOCS + appended_docs)
        if row[-1] != INTACT
    ]
    assert_same_rows(extended_manifest.changes_since(first).collect(), expected)


def test_open_rejects_incomplete_or_tampered_manifest(spark, tmp_path):
    manifest_dir = str(tmp_path)
    layout = ManifestLayout(FIELDS)
    with pytest.raises(DataError, match="no finished manifest"):
        StoredManifest.open(spark, manifest_dir)
    StoredManifest.write(make_documents_df(spark, []), manifest_dir, layout)
    manifest = StoredManifest.open(spark, manifest_dir)
    assert (
        manifest.tree.root is None
        and manifest.layout == layout
        and manifest.audit(make_documents_df(spark, [])).collect() == []
    )

    # Simulate tampering by appending a leaf after the root hash was recorded.
    layout.leaves(make_documents_df(spark, INITIAL_DOCS[:1])).write.mode(
        "append"
    ).parquet(f"{manifest_dir}/leaves")
    with pytest.raises(DataError, match="lead to the root"):
        StoredManifest.open(spark, manifest_dir)
    assert (
        StoredManifest.open(
            spark, manifest_dir, trusted_root=leaf_of(INITIAL_DOCS[0])
        ).leaves.count()
        == 1
    )
