"""A keyed Parquet table that applies versioned batches of upserts exactly once.

Each batch adds a directory with the new rows for its keys; for each key hash, the rows with the latest version are
current. Data files are clustered by recency, since recent keys are the ones that get updated again, and each has a
Bloom filter. A batch therefore opens only the few files that contain its keys, regardless of key count or table size.
It also compacts files that are mostly superseded or too small; the table is never fully rewritten.

A manifest lists the live files. It is written last and nothing is modified in place, so an interrupted batch leaves
the table unchanged.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickembed.sources.folders import (
    claim_folder,
    list_committed_versions,
    release_folder,
)
from clickembed.sources.key_filters import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filters,
    find_candidate_files,
)
from clickembed.sources.staging import Sized, materialise, create_local_df, stage

MergeFn = Callable[[DataFrame], DataFrame]

# Metadata columns that locate a stored row.
_ROW_LOCATION_COLUMNS = ["key_hash", "version", "file"]

_MANIFEST_SCHEMA = "file string, version bigint, n_rows bigint, n_replaced bigint"


class _Manifest(NamedTuple):
    """The live ``files``, the ``versions`` that wrote them, and the file names due for compaction (``retiring``)."""

    files: DataFrame
    versions: list[int]
    retiring: list[str]


@dataclass(frozen=True)
class UpsertTable:
    """``recency`` is the SQL expression to cluster rows by, such as their last date; nulls sort as most recent."""

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: str
    recency: str | None = None
    keys_per_file: int = 100_000
    max_small_files: int = 16

    def last_version(self) -> int | None:
        return max(
            list_committed_versions(self.spark, self.path, "manifest"), default=None
        )

    def read(self) -> DataFrame:
        """Return the current rows. Only files with superseded rows are reconciled, and only against later files."""
        files = self._live_files().collect()
        df = self._scan(entry.file for entry in files if not entry.n_replaced)
        if stale_files := [entry for entry in files if entry.n_replaced]:
            min_version = min(entry.version for entry in stale_files)
            candidates = self._scan(
                entry.file
                for entry in files
                if entry.n_replaced or entry.version > min_version
            )
            versions = candidates.groupBy("key_hash").agg(
                F.min("version").alias("first"), F.max("version").alias("latest")
            )
            updated_keys = stage(versions.filter("first < latest").drop("first"))
            joined = self._scan(entry.file for entry in stale_files).join(
                updated_keys.join_side(), "key_hash", "left"
            )
            df = df.unionByName(
                joined.filter("version = coalesce(latest, version)").drop("latest")
            )
        return df.drop(*_ROW_LOCATION_COLUMNS)

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest batch, both upserted and compacted. All are current."""
        version = self.last_version()
        return self._scan([] if version is None else [f"batch-{version}"]).drop(
            *_ROW_LOCATION_COLUMNS
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. Hash collisions may add rows for other keys."""
        return self._find(self._manifest(), stage(self._hashes(keys).distinct())).drop(
            *_ROW_LOCATION_COLUMNS
        )

    def begin(self, version: int) -> "Upsert | None":
        """Start a batch, or return ``None`` if the table has already reached ``version``."""
        previous_version = self.last_version()
        return (
            Upsert(self, version, previous_version)
            if previous_version is None or version > previous_version
            else None
        )

    def upsert(
        self, version: int, changes: DataFrame, merge_fn: MergeFn | None = None
    ) -> None:
        """Apply a batch, unless the table has already reached ``version``.

        Without ``merge_fn``, the changes replace the existing rows for their keys. Otherwise ``merge_fn`` receives a
        superset of the existing rows for the changed keys and must return replacements for every key it receives.
        """
        if batch := self.begin(version):
            existing = batch.take(changes)
            keys = changes.select(F.struct(*self.key).alias("changed"))
            unchanged = existing.join(
                keys, F.struct(*self.key) == F.col("changed"), "left_anti"
            )
            batch.commit(
                merge_fn(existing) if merge_fn else changes.unionByName(unchanged)
            )

    def _live_files(self) -> DataFrame:
        if (version := self.last_version()) is None:
            return create_local_df(self.spark, [], _MANIFEST_SCHEMA)
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.path}/manifest-{version}"
        )

    def _manifest(self) -> _Manifest:
        files = self._live_files()
        conditions = "2 * n_replaced > n_rows", f"4 * n_rows < {self.keys_per_file}"
        file_lists = [
            F.collect_list(F.when(F.expr(condition), F.col("file")))
            for condition in conditions
        ]
        versions, stale, small = files.agg(
            F.collect_set("version"), *file_lists
        ).first()
        return _Manifest(
            files,
            versions,
            sorted({*stale, *small}) if len(small) > self.max_small_files else stale,
        )

    def _find(self, manifest: _Manifest, hashes: Sized) -> DataFrame:
        """Return the current rows for the given key hashes, including their location columns."""
        if not manifest.versions or not hashes.rows:
            return self._scan([])
        filters = self.spark.read.schema(BLOOM_FILTER_SCHEMA).parquet(
            *[f"{self.path}/filters-{n}" for n in manifest.versions]
        )
        candidate_files = manifest.files.join(
            find_candidate_files(filters, hashes).hint("merge"), "file", "left_semi"
        )
        df = self._scan(row.file for row in candidate_files.collect()).join(
            hashes.join_side(), "key_hash", "left_semi"
        )
        latest_version = F.max("version").over(Window.partitionBy("key_hash"))
        return materialise(
            df.withColumn("latest", latest_version)
            .filter("version = latest")
            .drop("latest")
        )

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, key_hash bigint, version bigint"
        if not (
            paths := [
                f"{self.path}/{relative_path}" for relative_path in relative_paths
            ]
        ):
            return create_local_df(self.spark, [], f"{schema}, file string")
        file_col = F.concat(
            F.lit("batch-"),
            F.col("version").cast("string"),
            F.lit("/"),
            "_metadata.file_name",
        )
        return (
            self.spark.read.schema(schema).parquet(*paths).withColumn("file", file_col)
        )

    def _hashes(self, df: DataFrame) -> DataFrame:
        return df.select(F.xxhash64(*self.key).alias("key_hash"))


class Upsert:
    """An in-progress batch that reads existing rows for update and commits their replacements."""

    def __init__(self, table: UpsertTable, version: int, previous_version: int | None):
        self._table = table
        self._version = version
        self._previous = previous_version
        self._manifest = table._manifest()
        self._taken: list[DataFrame] = []
        self._n_keys = 0

    def take(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the existing rows for these keys, excluding rows returned by earlier calls.

        The commit must replace every returned row.
        """
        table = self._table
        hashes = self._table._hashes(keys)
        for taken in self._taken:
            hashes = hashes.join(
                taken.select("key_hash").hint("merge"), "key_hash", "left_anti"
            )
        if not self._taken:
            hashes = hashes.union(
                table._scan(self._manifest.retiring).select("key_hash")
            )
        requested_hashes = stage(hashes.distinct())
        self._n_keys += requested_hashes.rows
        self._taken.append(table._find(self._manifest, requested_hashes))
        return self._taken[-1].drop(*_ROW_LOCATION_COLUMNS)

    def commit(self, df: DataFrame) -> None:
        """Write the rows and commit the batch.

        Every key must have gone through :meth:`take`, or a hash collision could shadow another key's rows.
        """
        table = self._table
        version = F.lit(self._version).cast("long")
        key_hash = F.xxhash64(*table.key)
        range_cols = (
            [F.expr(table.recency).asc_nulls_last(), key_hash]
            if table.recency
            else [key_hash]
        )
        df = df.repartitionByRange(
            max(1, math.ceil(self._n_keys / table.keys_per_file)), *range_cols
        )
        self._write("batch", df.withColumns({"key_hash": key_hash, "version": version}))
        filters_path = self._write(
            "filters", build_bloom_filters(table._scan([f"batch-{self._version}"]))
        )

        new_files = (
            table.spark.read.schema(BLOOM_FILTER_SCHEMA)
            .parquet(filters_path)
            .select("file", version, "n_rows", F.lit(0))
        )
        replaced_counts = [
            taken.select("file", "version", F.lit(0), F.lit(1)) for taken in self._taken
        ]
        files = reduce(
            DataFrame.union, [self._manifest.files, new_files, *replaced_counts]
        ).groupBy("file", "version")
        files = files.agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "n_replaced")]
        )
        self._write("manifest", files.filter("n_replaced < n_rows"))
        self._release_unused()

    def _write(self, prefix: str, df: DataFrame) -> str:
        output_path = claim_folder(
            self._table.spark, f"{self._table.path}/{prefix}-{self._version}"
        )
        df.write.mode("overwrite").parquet(output_path, compression="zstd")
        return output_path

    def _release_unused(self) -> None:
        """Delete unreferenced directories written by this process, retaining the previous version for its readers."""
        spark, path = self._table.spark, self._table.path
        retained = {
            "manifest": [self._previous],
            "batch": self._manifest.versions,
            "filters": self._manifest.versions,
        }
        for prefix, versions in retained.items():
            for version in list_committed_versions(spark, path, prefix).keys() - {
                self._version,
                *versions,
            }:
                release_folder(spark, f"{path}/{prefix}-{version}")
