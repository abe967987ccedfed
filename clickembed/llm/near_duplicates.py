"""Near-duplicate detection with MinHash LSH (Broder, 1997). Every match is verified on the full shingle sets.

1. Documents with identical shingle sets are linked directly, and one of them represents the rest.
2. Signatures are split into LSH bands. The minimum id in a bucket is its ``hub``, and all buckets with the same hub
   form a *neighbourhood*, so any two documents that match in a band share a neighbourhood.
3. Neighbourhoods are hash-partitioned into blocks of bounded weight. Each task compares the signatures in its block,
   verifies the candidate pairs and returns a spanning forest. Candidate pairs are never materialised as rows.
4. If a neighbourhood spans several blocks, the members still outside its largest component become *probes* (the
   ``seeks`` column) and are compared with all other members, block by block. A group of true duplicates has no probes.
5. If there are too many probes, as with pages that share a template, :mod:`clickembed.llm.overlap_bounds` selects a
   smaller set that finds the same edges. If there are still too many, it regroups their clusters (the ``crowd``
   column) by rare shingles.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_contiguous_array, to_list_array, to_matrix
from clickembed.functions.draws import DEFAULT_SEED, hash_bucket
from clickembed.llm.columns import (
    row_join_key,
    append_arrow_columns,
    temp_column_name,
    join_results,
)
from clickembed.llm.components import connected_components
from clickembed.llm.groups import with_group_aggregates
from clickembed.llm.overlap_bounds import group_by_prefix_filter, mark_probe_members
from clickembed.llm.words import (
    Words,
    combine_hashes,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    iter_text_chunks,
    hash_words,
)
from clickembed.operators.joins import lookup_join, shuffle_join
from clickembed.sources.staging import (
    Sized,
    materialise,
    compute_stats,
    short_lived_shuffles,
    stage,
)

# Maximum false negative rate for a pair exactly at the threshold. Applies separately to banding and the signature test.
MISS_PROBABILITY = 1e-5

# A member's weight is its shingle count plus a fixed overhead, so a block holds about 8 MB of sets or 1,000 members.
BLOCK_WEIGHT = 1 << 20
MEMBER_WEIGHT = 1 << 10

# Each probe block replicates its cluster's shingle sets once. Up to this many blocks, that is cheaper than pruning.
_PROBE_BLOCK_THRESHOLD = 3

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Documents are linked if their word shingle sets have Jaccard similarity >= ``threshold``.

    A-Z is lower-cased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words has
    a single shingle of all its words, and a text without words has none. Shingles are compared by 64-bit hash.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 256
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )

    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def band_rows(self) -> int:
        """Return the largest band width within ``MISS_PROBABILITY``. Wider bands give fewer false positives."""
        widths = range(1, self.n_hashes + 1)
        valid_widths = [
            rows
            for rows in widths
            if (1 - self.threshold**rows) ** (self.n_hashes // rows) <= MISS_PROBABILITY
        ]
        return max(valid_widths, default=1)

    def min_agreement(self) -> int:
        """Return the number of matching min-hashes that a pair at the threshold reaches, up to ``MISS_PROBABILITY``."""
        binomial_pmf = np.ones(1)
        for _ in range(self.n_hashes):
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.threshold, self.threshold]
            )
        return int(np.searchsorted(np.cumsum(binomial_pmf), MISS_PROBABILITY))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        hashes, offsets = hash_words(
            Words.of(pc.ascii_lower(chunk)) for chunk in iter_text_chunks(texts)
        )
        shingles = hash_ngrams(hashes, range(self.shingle_words))
        sets = []
        for start, n_words in zip(offsets.tolist(), np.diff(offsets).tolist()):
            if n_words >= self.shingle_words:
                doc_shingles = shingles[
                    start : start + n_words - self.shingle_words + 1
                ]
                doc_shingles.sort()
                sets.append(doc_shingles[mark_run_starts(doc_shingles)])
            else:
                sets.append(
                    hash_ngrams(
                        hashes[start : start + n_words], range(self.shingle_words)
                    )[:1]
                )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each set, using multiply-add-shift hashing (Dietzfelbinger, 1996)."""
        factors, addends = np.random.default_rng(self.seed).integers(
            1 << 64, size=(2, self.n_hashes), dtype=np.uint64
        )
        keys = np.concatenate(sets)
        keys >>= np.uint64(32)
        rows = np.repeat(
            np.arange(len(sets), dtype=np.int32), [len(shingles) for shingles in sets]
        )
        minima = np.full((self.n_hashes, len(sets)), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            batch_keys = keys[start : start + _SHINGLE_BATCH_SIZE]
            batch_rows = rows[start : start + _SHINGLE_BATCH_SIZE]
            row_starts = np.flatnonzero(mark_run_starts(batch_rows))
            hashed = np.empty_like(batch_keys)
            batch_minima = []
            for factor, addend in zip(factors, addends):
                np.add(np.multiply(batch_keys, factor, out=hashed), addend, out=hashed)
                batch_minima.append(np.minimum.reduceat(hashed, row_starts))
            minima[:, batch_rows[row_starts]] = np.minimum(
                minima[:, batch_rows[row_starts]], batch_minima
            )
        return (minima.T >> np.uint64(32)).astype(np.uint32, order="C")

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket hash for each band of each signature."""
        rows_per_band = self.band_rows()
        n_bands = self.n_hashes // rows_per_band
        bands = signatures[:, : n_bands * rows_per_band].reshape(
            len(signatures), n_bands, rows_per_band
        )
        return combine_hashes(
            [*np.moveaxis(bands, 2, 0), np.arange(n_bands, dtype=np.uint64)]
        ).view(np.int64)


def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the row's component) and ``kept`` (the row has that id).

    Null texts and texts without words never match. Rows with a null id never match either; they are kept, with a
    null component. Rows that share an id are treated as one document with the matches of all their texts.
    Empty input gives empty output. ``block_weight`` bounds per-task memory and does not affect the result.
    Existing columns with the same names as the output columns are overwritten.
    Very long texts are split into words in chunks. If one has a near-duplicate, both shingle sets must fit in one task.
    """
    with short_lived_shuffles(docs.sparkSession):
        sketches, roots = _cluster_documents(
            docs, minhash, id_col, text_col, block_weight
        )
    results = shuffle_join(sketches, roots, "id", "left").select(
        "address",
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )
    return join_results(
        docs, row_join_key(id_col, text_col), results.distinct().hint("merge")
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` marks as ``kept``, unchanged but deduplicated by id and text."""
    with short_lived_shuffles(docs.sparkSession):
        sketches, roots = _cluster_documents(
            docs, minhash, id_col, text_col, block_weight
        )
    key_col = temp_column_name()
    deduplicated = docs.join(
        compute_stats(roots.select(F.col("id").alias(key_col))).join_side(),
        F.col(id_col) == F.col(key_col),
        "anti",
    )
    if sketches.groupBy("address").count().filter("count > 1").count() == 0:
        return deduplicated
    return (
        deduplicated.withColumn(key_col, row_join_key(id_col, text_col))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str, block_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of every row, and the component root of each id that is not the minimum of its component."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = materialise(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")

    members = stage(
        _build_neighbourhoods(valid_sketches, block_weight),
        most_blocks=F.max("n_blocks"),
    )
    edges = _link_tiles(
        _build_diagonal_tiles(members.frame),
        _with_shingle_sets(texts, members, minhash),
        minhash,
    )
    if members.rows and members.stats["most_blocks"] > 1:
        edges = connected_components(edges)
        clusters = _find_unresolved_clusters(
            members.frame.filter("n_blocks > 1"), edges
        )
        if clusters.rows:
            edges = edges.union(
                _link_clusters(
                    clusters.frame,
                    _with_shingle_sets(texts, clusters, minhash),
                    minhash,
                    block_weight,
                )
            )

    exact_matches = with_group_aggregates(
        valid_sketches.select("id", "digest"), ["digest"], "id", root=F.min("id")
    )
    return sketches, connected_components(
        edges.union(exact_matches.select("id", "root"))
    ).toDF("id", "root")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(text_batch: pa.Array) -> dict:
        sets = minhash.shingle_sets(text_batch)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": to_list_array(minhash.buckets(minhash.signatures(sets))),
        }

    keyed_texts = texts.withColumn("address", row_join_key("id", "text"))
    return append_arrow_columns(
        keyed_texts,
        ["text"],
        "n_shingles long, digest binary, buckets array<long>",
        sketch_batch,
    ).drop("text")


def _with_shingle_sets(
    texts: DataFrame, candidates: Sized, minhash: MinHash
) -> DataFrame:
    """Compute shingle sets and signatures for the candidate ids. Recomputing these few is cheaper than storing all."""

    def shingle_batch(text_batch: pa.Array) -> dict:
        sets = minhash.shingle_sets(text_batch)
        signatures = to_list_array(minhash.signatures(sets).view(np.int32))
        return {
            "shingles": [shingles.view(np.int64) for shingles in sets],
            "signature": signatures,
        }

    candidate_texts = texts.join(
        compute_stats(candidates.frame.select("id")).join_side(), "id", "semi"
    ).distinct()
    return append_arrow_columns(
        candidate_texts,
        ["text"],
        "shingles array<long>, signature array<int>",
        shingle_batch,
    ).drop("text")


def _build_neighbourhoods(sketches: DataFrame, block_weight: int) -> DataFrame:
    """Return the members of each hub's neighbourhood, including the hub, with the number of blocks they need."""
    weight = (F.first("n_shingles") + MEMBER_WEIGHT).alias("weight")
    representatives = sketches.groupBy("digest").agg(
        F.min("id").alias("id"), weight, F.first("buckets").alias("all")
    )
    postings = representatives.select("id", "weight", F.explode("all").alias("bucket"))
    postings = with_group_aggregates(
        postings, ["bucket"], "id", hub=F.min("id"), size=F.count("*")
    )
    members = postings.filter("size > 1").select("hub", "id", "weight").distinct()
    return with_group_aggregates(
        members, ["hub"], "id", n_blocks=_count_blocks(F.sum("weight"), block_weight)
    )


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build the tiles that compare each block with itself. The hub is replicated to every block."""
    hashed_block = F.array(hash_bucket(F.col("n_blocks"), "hub", "id"))
    blocks = F.when(
        F.col("id") == F.col("hub"), F.sequence(F.lit(0), F.col("n_blocks") - 1)
    ).otherwise(hashed_block)
    assignments = members.withColumn("block", F.explode(blocks))
    return assignments.selectExpr(
        "id",
        "id AS component",
        "hub AS crowd",
        "block",
        "block AS low",
        "block AS high",
    )


def _find_unresolved_clusters(members: DataFrame, roots: DataFrame) -> Sized:
    """Return the members of neighbourhoods that still contain more than one component.

    Neighbourhoods with the same largest component overlap heavily, so they are merged into one cluster (``crowd``).
    """
    members = shuffle_join(members, roots.toDF("id", "root"), "id", "left")
    members = materialise(
        members.select(
            "hub", "id", "weight", F.coalesce("root", "id").alias("component")
        )
    )
    components = members.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_component = F.max_by("component", F.struct("weight", "component")).alias(
        "crowd"
    )
    unresolved_hubs = (
        components.groupBy("hub")
        .agg(largest_component, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return stage(
        lookup_join(members, stage(unresolved_hubs), "hub").drop("hub").distinct()
    )


def _link_clusters(
    members: DataFrame, sets: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Return edges that connect each cluster's components just as an all-pairs comparison would."""
    threshold = minhash.exact_threshold()
    assignments = _assign_cluster_blocks(
        members.withColumn("seeks", F.col("component") != F.col("crowd")), block_weight
    )
    if assignments.stats["most_outer"] > _PROBE_BLOCK_THRESHOLD:
        sets = materialise(sets)
        members = materialise(mark_probe_members(members, sets, threshold))
        assignments = _assign_cluster_blocks(members, block_weight)
    if assignments.stats["most_outer"] > _PROBE_BLOCK_THRESHOLD:
        # These clusters overlap heavily, so pool their members before regrouping.
        pooled = materialise(
            assignments.frame.groupBy("id", "component", "weight").agg(
                F.bool_or("seeks").alias("seeks")
            )
        )
        regrouped = _assign_cluster_blocks(
            materialise(group_by_prefix_filter(pooled, sets, threshold)), block_weight
        )
        assignments = min(
            assignments, regrouped, key=lambda plan: plan.stats["copied_weight"]
        )
    return _link_tiles(_block_pairs(assignments.frame), sets, minhash)


def _assign_cluster_blocks(members: DataFrame, block_weight: int) -> Sized:
    """Partition each cluster that has probes into ``outer`` probe blocks, followed by ``inner`` non-probe blocks."""
    is_probe = F.col("seeks")
    block_counts = members.groupBy("crowd").agg(
        _count_blocks(
            F.sum(F.when(is_probe, F.col("weight")).otherwise(0)), block_weight
        ).alias("outer"),
        _count_blocks(
            F.sum(F.when(~is_probe, F.col("weight")).otherwise(0)), block_weight
        ).alias("inner"),
    )
    block = F.when(is_probe, hash_bucket(F.col("outer"), "id")).otherwise(
        F.col("outer") + hash_bucket(F.col("inner"), "id")
    )
    assignments = lookup_join(
        members, stage(block_counts.filter(F.col("outer") > 0)), "crowd"
    ).withColumn("block", block)
    max_probe_blocks = F.max("outer")
    replicated_weight = F.sum(F.col("weight") * _n_partner_blocks())
    return compute_stats(
        assignments,
        most_outer=F.zeroifnull(max_probe_blocks),
        copied_weight=F.zeroifnull(replicated_weight),
    )


def _block_pairs(clusters: DataFrame) -> DataFrame:
    """Build the tiles that compare each probe block with every block in its cluster."""
    replicated = clusters.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), _n_partner_blocks() - 1))
    )
    low = F.least("block", "partner").alias("low")
    high = F.greatest("block", "partner").alias("high")
    return replicated.select("id", "component", "crowd", "block", low, high)


def _n_partner_blocks() -> Column:
    """Return the number of blocks that a member's block is compared with."""
    return F.col("outer") + F.when(
        F.col("block") < F.col("outer"), F.col("inner")
    ).otherwise(0)


def _count_blocks(weight: Column, block_weight: int) -> Column:
    return F.ceil(weight / block_weight).cast("int")


def _link_tiles(tiles: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return an edge from each component in a tile to the minimum component it is connected to within that tile."""
    min_agreement = minhash.min_agreement()
    threshold = minhash.exact_threshold()

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("component", "ascending")])
        components, labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        signatures = to_matrix(tile["signature"], None)
        tile_sets = _TileShingleSets(to_contiguous_array(tile["shingles"]), threshold)
        low_rows, high_rows = (
            np.flatnonzero(pc.equal(tile["block"], tile[side]))
            for side in ("low", "high")
        )
        roots = np.arange(len(components))
        for row in low_rows:
            candidates = tile_sets.within_reach(
                row,
                high_rows[
                    (high_rows > row) & (roots[labels[high_rows]] != roots[labels[row]])
                ],
            )
            candidates = candidates[
                np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
                >= min_agreement
            ]
            if len(candidates):
                merged_roots = roots[
                    labels[np.append(tile_sets.similar(row, candidates), row)]
                ]
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        is_non_root = roots != np.arange(len(roots))
        id_type = tile["component"].type
        endpoints = components[is_non_root], components[roots[is_non_root]]
        return pa.table([pa.array(ids, id_type) for ids in endpoints], ["node", "root"])

    schema = tiles.select(
        F.col("component").alias("node"), F.col("component").alias("root")
    ).schema
    return (
        shuffle_join(tiles, sets, "id")
        .groupBy("crowd", "low", "high")
        .applyInArrow(link_tile, schema)
    )


class _TileShingleSets:
    """The sorted shingle sets of a tile's rows, with Jaccard similarity checks in exact integer arithmetic."""

    def __init__(self, sets: pa.ListArray, threshold: Fraction) -> None:
        self.threshold = threshold
        self.shingles = sets.flatten().to_numpy().view(np.uint64)
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.sizes)
        _, inverse, doc_freqs = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        self.n_not_unique = np.diff(
            lengths_to_offsets(doc_freqs[inverse] > 1)[self.starts]
        )

    def within_reach(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Prune candidates that would miss the threshold even with the maximum overlap of non-unique shingles."""
        return self._passing(
            row,
            candidates,
            np.minimum(self.n_not_unique[row], self.n_not_unique[candidates]),
        )

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = self.shingles[self.starts[row] : self.starts[row + 1]]
        candidate_shingles = self.shingles[
            concat_ranges(self.starts[candidates], self.sizes[candidates])
        ]
        is_shared = (
            row_shingles[np.searchsorted(row_shingles[:-1], candidate_shingles)]
            == candidate_shingles
        )
        return self._passing(
            row,
            candidates,
            np.diff(
                lengths_to_offsets(is_shared)[
                    lengths_to_offsets(self.sizes[candidates])
                ]
            ),
        )

    def _passing(
        self, row: int, candidates: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        union = self.sizes[row] + self.sizes[candidates] - intersection
        return candidates[
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        ]
