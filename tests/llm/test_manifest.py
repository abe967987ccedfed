"""Test manifests and bitmap ranks against in-memory reference implementations, on synthetic rows."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from clickembed.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from clickembed.llm import manifest
from clickembed.llm.bitmap_ranks import rank_within_groups
from clickembed.llm.manifest import build_manifest, compute_root_from_proof
from clickembed.llm.queries import verify_document_copies
from clickembed.sources.staging import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    make_edge_case_rows,
    get_executed_plan,
)

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = (
    "doc_id long, source string, lang string, n_chars long, text string, copy string"
)


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc: dict) -> str:
    return sha256_hex(
        *(
            "-" if doc[name] is None else f"{len(str(doc[name]).encode())}:{doc[name]}"
            for name in FIELDS
        )
    )


def nulls_first_key(value) -> tuple:
    return (
        (0,)
        if value is None
        else (1, value.encode() if isinstance(value, str) else value)
    )


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of the nodes and an inclusion proof for each node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for position, proof in zip(positions, proofs):
            siblings = sibling_groups[position // arity]
            proof.append(
                (
                    "".join(siblings[: position % arity]),
                    "".join(siblings[position % arity + 1 :]),
                )
            )
        nodes, positions = [sha256_hex(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest_entries(docs: list[dict], arity: int = 3) -> list[dict]:
    sorted_docs = sorted(
        docs,
        key=lambda doc: (
            nulls_first_key(doc["source"]),
            nulls_first_key(doc["doc_id"]),
            leaf_of(doc),
        ),
    )
    groups = [
        list(members)
        for _, members in itertools.groupby(sorted_docs, lambda doc: doc["source"])
    ]
    trees = [
        build_merkle_tree(list(map(leaf_of, members)), arity) for members in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        doc
        | {
            "position": position,
            "subroot": subroot,
            "root": root,
            "proof": proofs[position] + subroot_proof,
        }
        for members, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for position, doc in enumerate(members)
    ]


def reference_audit(docs: list[dict]) -> list[tuple]:
    rows = []
    for entry in reference_manifest_entries(docs):
        node = leaf_of(entry | {"text": entry["copy"]})
        for left, right in entry["proof"]:
            node = sha256_hex(left, node, right)
        digests = (
            leaf_of(entry),
            entry["subroot"],
            entry["root"],
            sha256_hex(*itertools.chain(*entry["proof"])),
        )
        rows.append((entry["doc_id"], *digests, node, node == entry["root"]))
    return rows


def make_document(
    doc_id: int | None, source: str | None, text: str | None = "a\nb"
) -> dict:
    return {
        "doc_id": doc_id,
        "source": source,
        "lang": None,
        "n_chars": -3,
        "text": text,
        "copy": text,
    }


def test_only_corrupted_copies_fail_verification_with_edge_case_rows(spark):
    rng = random.Random(0)
    group_sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "B": 243,
        "b": 244,
        "é": 9,
        "￿": 10,
        "😀": 800,
    }
    ids = iter(rng.sample(range(-20_000, 8000), sum(group_sizes.values())))
    docs = [
        make_document(next(ids), source)
        for source, size in group_sizes.items()
        for _ in range(size)
    ]
    docs += [
        make_document(doc_id, source, text)
        for doc_id, text in make_edge_case_rows(rng)
        for source in ("😀", "odd")
    ]
    # Simulate corruption: drop a newline from one copy and set another to null.
    docs[5]["copy"], docs[700]["copy"] = "ab", None

    df = create_local_df(spark, docs, SCHEMA).repartition(3)
    colliding_columns = [
        *COLLIDING_COLUMN_NAMES,
        "leaf",
        "group",
        "root",
        "container",
        "payload",
        "row_id",
    ]
    rows = verify_document_copies(
        df.select("*", *[F.lit(0).alias(name) for name in colliding_columns]), "copy"
    ).collect()
    assert_same_rows(rows, reference_audit(docs))
    assert {row.doc_id for row in rows if not row.verified} == {
        docs[5]["doc_id"],
        docs[700]["doc_id"],
    }


@pytest.mark.parametrize(
    ("arity", "limits"), [(2, {}), (3, {BROADCAST_BYTES: 0, HOT_KEY_ROWS: 50})]
)
def test_manifest_matches_reference_with_many_tiers_and_groups(
    spark, set_limits, monkeypatch, arity, limits
):
    set_limits(limits)
    monkeypatch.setattr(manifest, "BLOCK_SLOTS", 9)
    docs = [make_document(7 * i, "hot" if i % 3 else f"s{i % 40}") for i in range(130)]
    result = build_manifest(
        create_local_df(spark, docs, SCHEMA).repartition(3), FIELDS, arity=arity
    )

    expected = reference_manifest_entries(docs, arity)
    columns = ["source", "doc_id", "position", "subroot", "root", "proof"]
    assert_same_rows(
        result.entries.drop("leaf").collect(),
        [tuple(map(entry.get, columns)) for entry in expected],
    )
    assert result.root == expected[0]["root"]
    assert dict(result.groups.drop("n_rows").collect()) == {
        entry["source"]: entry["subroot"] for entry in expected
    }


def test_single_leaf_is_the_root_and_proofs_are_not_shuffled(spark):
    result = build_manifest(
        create_local_df(spark, [make_document(1, "a")], SCHEMA), FIELDS
    )
    (row,) = result.entries.withColumn(
        "folded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    assert (
        result.root == row.subroot == row.folded == leaf_of(make_document(1, "a"))
        and row.proof == []
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(result.entries)


def test_empty_input_has_no_root(spark):
    result = build_manifest(create_local_df(spark, [], SCHEMA), FIELDS)
    assert (
        result.root is None
        and result.entries.collect() == result.groups.collect() == []
    )


def test_ranks_match_sort_order_for_dense_sparse_and_extreme_keys(spark):
    rng = random.Random(1)
    keys = {
        "dense": range(-5000, 5000),
        "sparse": [rng.getrandbits(64) - 2**63 for _ in range(500)],
    }
    keys |= {None: [-(2**63), -64, -1, 0, 63, 64, 4095, 4096, 2**63 - 1]}
    df = create_local_df(
        spark,
        [(group, key) for group in keys for key in keys[group]],
        "g string, k long",
    )
    ranking = rank_within_groups(df.repartition(5), F.col("g"), F.col("k"), F.col("k"))
    assert sorted(ranking.rows.collect()) == [
        (group_index, len(keys[group]), position, key)
        for group_index, group in enumerate([None, "dense", "sparse"])
        for position, key in enumerate(sorted(keys[group]))
    ]
