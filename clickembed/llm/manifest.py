"""Merkle manifest: a single root hash that commits to a whole dataset, plus a short inclusion proof for each row.

Each group has its own tree, whose leaves are the rows ordered by id. The group roots (*subroots*) are the leaves of a
top-level tree. While a level has more than one node, every ``arity`` consecutive nodes are hashed into a parent: the
SHA-256 of their concatenated hex digests. The last parent may have fewer children, or just one.

Bitmap ranking assigns each leaf its tree and position. Nodes are then grouped by *block*, a subtree of bounded size
stored as an array of slots, so one shuffle reduces several levels and a large group is spread over many tasks. Proofs
are built top-down and only reach their full size in the last stage, so complete proofs are never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.llm.bitmap_ranks import rank_within_groups
from clickembed.operators.joins import lookup_join
from clickembed.sources.staging import materialise, stage

# A block spans as many tree levels as fit within this number of slots.
BLOCK_SLOTS = 256

# Each proof step holds the concatenated digests of a node's left and right siblings.
_PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class Manifest:
    """The Merkle root of a dataset, with its per-group subroots and per-row proofs.

    ``root`` is None for an empty table. ``groups`` has one row per ``group``, with ``n_rows`` and ``subroot``.
    ``entries`` has one row per input row, with ``group``, ``id``, ``position`` within the group, ``leaf``, ``subroot``,
    ``root``, ``proof`` and, if requested, the pass-through column ``carried``.
    """

    root: str | None
    groups: DataFrame
    entries: DataFrame


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of a row. Nulls are encoded as ``-`` and other values as ``<UTF-8 byte length>:<text>``."""

    def encode_field(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's digests, concatenated bottom-up and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str],
    group_col: str = "source",
    id_col: str = "doc_id",
    arity: int = 3,
    carried: Column | None = None,
) -> Manifest:
    """Build a Merkle manifest over the ``fields`` of every row.

    The fields are read once. Only their digest is passed downstream, along with the optional ``carried`` column.

    Groups are sorted bytewise, with null as its own group, first. Ids must be integers, and null ids sort first. Rows
    with the same id, including exact duplicates, are separate leaves ordered by digest. Null and empty strings hash
    differently, and very long strings are hashed in full. Other columns are ignored, regardless of their names.
    """
    return build_manifest_from_leaves(
        rows, leaf_digest(*fields), group_col, id_col, arity, carried
    )


def build_manifest_from_leaves(
    rows: DataFrame,
    leaf: Column,
    group_col: str,
    id_col: str,
    arity: int,
    carried: Column | None = None,
) -> Manifest:
    """Build a manifest like :func:`build_manifest`, using the given ``leaf`` digest column."""
    if arity < 2:
        raise ValueError(f"a tree needs an arity of at least 2, got {arity}")
    payload_fields = {
        "leaf": leaf,
        "id": F.col(id_col),
        "carried": F.lit(False) if carried is None else carried,
    }
    payload = F.struct(*[value.alias(name) for name, value in payload_fields.items()])
    ranking = rank_within_groups(rows, F.col(group_col), F.col(id_col), payload)

    leaves = ranking.rows.selectExpr(
        "group_number AS tree",
        "group_size AS n_nodes",
        "position",
        "payload.leaf AS digest",
        "payload AS content",
    )
    group_trees = _Forest.reduce(leaves, ranking.largest_group, arity)
    groups = lookup_join(
        group_trees.tops.withColumnRenamed("tree", "group_number"),
        ranking.groups,
        "group_number",
    )
    subroots = groups.select(
        F.lit(0).alias("tree"),
        F.lit(ranking.groups.rows).alias("n_nodes"),
        F.col("group_number").alias("position"),
        "digest",
        F.struct(F.col("content").alias("block"), "group").alias("content"),
    )
    top_tree = _Forest.reduce(subroots, ranking.groups.rows, arity)
    root = top_tree.tops.agg(F.max("digest")).first()[0]

    group_proofs = top_tree.prove(
        top_tree.tops.select("content", F.array().cast(_PROOF_TYPE).alias("proof"))
    )
    group_proofs = group_proofs.selectExpr(
        "content.block AS content", "proof", "content.group", "digest AS subroot"
    )
    entries = group_trees.prove(group_proofs).withColumn(
        "root", F.lit(root).cast("string")
    )
    columns = [
        "group",
        "content.id",
        "position",
        "content.leaf",
        "subroot",
        "root",
        "proof",
    ]
    return Manifest(
        root,
        groups.selectExpr("group", "group_size AS n_rows", "digest AS subroot"),
        entries.select(columns if carried is None else [*columns, "content.carried"]),
    )


@dataclass(frozen=True)
class _Forest:
    """Merkle trees stored bottom-up as ``tiers`` of blocks, with the root node of each tree in ``tops``.

    A node has the columns ``tree``, ``n_nodes`` (the node count at its level of that tree), ``position``, ``digest``
    and ``content``. For a non-leaf node, ``content`` is the key of the block that it is the root of.
    """

    tiers: list[DataFrame]
    tops: DataFrame
    arity: int

    @classmethod
    def reduce(cls, nodes: DataFrame, max_nodes: int, arity: int) -> "_Forest":
        tiers, depth = [], _block_depth(arity)
        while max_nodes > 1 or not tiers:
            tiers.append(
                materialise(
                    _with_merkle_levels(
                        _group_nodes_into_blocks(nodes, arity**depth), arity
                    )
                )
            )
            nodes = tiers[-1].selectExpr(
                "block.tree",
                f"(n_nodes - 1) div {arity**depth} + 1 AS n_nodes",
                "block.number AS position",
                f"level_{depth}[0] AS digest",
                "block AS content",
            )
            max_nodes = math.ceil(max_nodes / arity**depth)
        return cls(tiers, nodes, arity)

    def prove(self, roots: DataFrame) -> DataFrame:
        """Return each leaf's ``content``, ``proof``, ``position`` and ``digest``.

        ``roots`` has the ``content`` and ``proof`` of each tree's root. Any other columns are propagated to its leaves.
        """
        nodes = roots
        passthrough_cols = roots.drop("content", "proof").columns
        for blocks in reversed(self.tiers):
            parents = stage(
                nodes.select(
                    F.col("content").alias("block"),
                    F.col("proof").alias("above"),
                    *passthrough_cols,
                )
            )
            slots = lookup_join(blocks, parents, "block").select(
                F.inline(self._proven_slots()), "above", *passthrough_cols
            )
            nodes = slots.withColumn("proof", F.concat("proof", "above")).drop("above")
        return nodes

    def _proven_slots(self) -> Column:
        """Return an array of a block's slots, each with the proof steps that fall within the block."""
        arity = self.arity
        depth = _block_depth(self.arity)

        def build_proof_step(slot: Column, level: int) -> Column:
            node_idx = F.floor(slot / arity**level).cast("int")
            left = F.slice(
                f"level_{level}", node_idx - node_idx % arity + 1, node_idx % arity
            )
            right = F.slice(
                f"level_{level}", node_idx + 2, arity - 1 - node_idx % arity
            )
            siblings = F.struct(
                F.array_join(left, "").alias("left"),
                F.array_join(right, "").alias("right"),
            )
            return F.when(_has_multiple_nodes(level, arity), siblings)

        def build_slot_entry(content: Column, slot: Column) -> Column:
            return F.struct(
                content.alias("content"),
                (F.col("block.number") * arity**depth + slot).alias("position"),
                F.get("level_0", slot).alias("digest"),
                F.array_compact(
                    F.array(*[build_proof_step(slot, level) for level in range(depth)])
                ).alias("proof"),
            )

        return F.transform("contents", build_slot_entry)


def _block_depth(arity: int) -> int:
    return max(1, math.floor(math.log2(BLOCK_SLOTS) / math.log2(arity)))


def _group_nodes_into_blocks(nodes: DataFrame, n_slots: int) -> DataFrame:
    """Return one row per ``block``, with its node digests (``level_0``) and ``contents`` as arrays in slot order."""
    block = F.struct("tree", F.expr(f"position div {n_slots}").alias("number")).alias(
        "block"
    )
    slot_entry = F.struct(
        (F.col("position") % n_slots).cast("int"), F.struct("digest", "content")
    )
    blocks = nodes.groupBy(block, "n_nodes").agg(
        F.map_from_entries(F.collect_list(slot_entry)).alias("by_slot")
    )
    slots = F.transform(
        F.sequence(F.lit(0), F.size("by_slot") - 1),
        lambda slot: F.element_at("by_slot", slot),
    )
    with_slots = blocks.withColumn("slots", slots)
    return with_slots.selectExpr(
        "block", "n_nodes", "slots.content AS contents", "slots.digest AS level_0"
    )


def _with_merkle_levels(blocks: DataFrame, arity: int) -> DataFrame:
    """Add a column for each higher level of a block. Once a tree is down to one node, it passes through unchanged."""

    def compute_parents(nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(arity))
        return F.transform(
            starts,
            lambda start: F.sha2(F.array_join(F.slice(nodes, start, arity), ""), 256),
        )

    for level in range(_block_depth(arity)):
        nodes = F.col(f"level_{level}")
        next_level = F.when(
            _has_multiple_nodes(level, arity), compute_parents(nodes)
        ).otherwise(nodes)
        blocks = blocks.withColumn(f"level_{level + 1}", next_level)
    return blocks


def _has_multiple_nodes(level: int, arity: int) -> Column:
    """Check whether the whole tree, not just this block, has more than one node at the given level of the block."""
    return F.col("n_nodes") > arity**level
