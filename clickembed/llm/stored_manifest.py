"""Publish a dataset's Merkle manifest, and verify later copies and versions against it.

A stored manifest consists of one leaf digest per row and a commit record with the root, which is written last. Opening
it recomputes the root, which detects changed, added or removed leaves. Proofs are served without reading the texts.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.llm.manifest import Manifest, leaf_digest, build_manifest_from_leaves
from clickembed.operators.joins import lookup_join
from clickembed.operators.validation import DataError
from clickembed.sources.snapshots import Snapshots
from clickembed.sources.staging import stage

INTACT = "intact"
CHANGED = "changed"
MISSING = "missing"
ADDED = "added"


@dataclass(frozen=True)
class ManifestLayout:
    """The fields hashed into each leaf and the tree structure; see :func:`clickembed.llm.manifest.build_manifest`."""

    fields: Sequence[str]
    group_col: str = "source"
    id_col: str = "doc_id"
    arity: int = 3

    def leaves(self, df: DataFrame) -> DataFrame:
        return df.select(self.group_col, self.id_col, leaf_digest(*self.fields)).toDF(
            "group", "id", "leaf"
        )


@dataclass(frozen=True)
class StoredManifest:
    """``leaves`` holds each row's ``group``, ``id`` and ``leaf``; ``tree`` provides the root, subroots and proofs."""

    layout: ManifestLayout
    leaves: DataFrame
    tree: Manifest

    @classmethod
    def write(
        cls, df: DataFrame, folder: str, layout: ManifestLayout
    ) -> "StoredManifest":
        """Write a manifest of all rows to a new folder. Edge cases match ``build_manifest``; no rows means no root."""
        return cls._publish(layout.leaves(df), folder, layout)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, trusted_root: str | None = None
    ) -> "StoredManifest":
        """Load a manifest. Raise unless its leaves hash to ``trusted_root``, if given, or else to the recorded root."""
        if (record := Snapshots(spark, folder).record()) is None:
            raise DataError(f"{folder} holds no finished manifest")
        stored = cls._read(spark, folder, ManifestLayout(**record["layout"]))
        expected = trusted_root or record["root"]
        if stored.tree.root != expected:
            raise DataError(
                f"the leaves in {folder} lead to the root {stored.tree.root}, not to {expected}"
            )
        return stored

    def extended(self, df: DataFrame, folder: str) -> "StoredManifest":
        """Write a manifest with the rows of ``df`` appended to a new folder, without re-reading existing texts."""
        return self._publish(
            self.leaves.union(self.layout.leaves(df)), folder, self.layout
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Reconcile a copy of the dataset with the manifest, returning one row per ``group`` and ``id`` in either.

        ``n_intact`` counts matching rows, ``n_missing`` rows only in the manifest, and ``n_added`` rows only in the
        copy. The ``status`` is intact, missing, added, or changed if there are both missing and added rows. Null is
        a valid group or id, and duplicate rows must occur the same number of times on both sides. Columns outside
        the layout are ignored, and no text is shuffled.
        """
        return _diff_entries(self.leaves, self.layout.leaves(df))

    def changes_since(self, older: "StoredManifest") -> DataFrame:
        """Diff two versions, as in :meth:`audit`. Only groups whose subroots differ are compared row by row."""
        if list(older.layout.fields) != list(self.layout.fields):
            raise ValueError(
                f"leaves of {older.layout.fields} cannot be compared with leaves of {self.layout.fields}"
            )
        # Wrap the join key in a struct to make the join null-safe.
        key = F.struct("group").alias("key")
        subroots = (
            older.tree.groups.union(self.tree.groups)
            .groupBy("group", "subroot")
            .count()
        )
        changed_keys = stage(
            subroots.filter(F.col("count") == 1).select(key).distinct()
        )
        sides = [
            lookup_join(side.leaves.select("*", key), changed_keys, "key", "left_semi")
            for side in (older, self)
        ]
        return _diff_entries(*sides).filter(F.col("status") != INTACT)

    @classmethod
    def _publish(
        cls, leaves: DataFrame, folder: str, layout: ManifestLayout
    ) -> "StoredManifest":
        leaves.write.parquet(f"{folder}/leaves", compression="zstd")
        stored = cls._read(leaves.sparkSession, folder, layout)
        Snapshots(leaves.sparkSession, folder).commit(
            0, {"root": stored.tree.root, "layout": asdict(layout)}
        )
        return stored

    @classmethod
    def _read(
        cls, spark: SparkSession, folder: str, layout: ManifestLayout
    ) -> "StoredManifest":
        leaves = spark.read.parquet(f"{folder}/leaves")
        return cls(
            layout,
            leaves,
            build_manifest_from_leaves(
                leaves, F.col("leaf"), "group", "id", layout.arity
            ),
        )


def _diff_entries(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Diff two sets of leaves by union and count instead of a join, so any number of rows may share an id."""
    combined = expected.withColumn("is_found", F.lit(False)).unionByName(
        actual.withColumn("is_found", F.lit(True))
    )
    n_expected = F.count_if(~F.col("is_found"))
    n_actual = F.count_if("is_found")
    n_intact = F.least(n_expected, n_actual)
    counts = {
        "n_intact": n_intact,
        "n_missing": n_expected - n_intact,
        "n_added": n_actual - n_intact,
    }
    by_leaf = combined.groupBy("group", "id", "leaf").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    by_id = by_leaf.groupBy("group", "id").agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    has_missing = F.col("n_missing") > 0
    has_added = F.col("n_added") > 0
    status = (
        F.when(has_missing & has_added, CHANGED)
        .when(has_missing, MISSING)
        .when(has_added, ADDED)
        .otherwise(INTACT)
    )
    return by_id.withColumn("status", status)
