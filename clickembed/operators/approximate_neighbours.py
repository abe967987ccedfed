"""Approximate nearest neighbours for every row of a large table, using an inverted file (IVF) of k-means cells.

1. Each point first queries its own cell. The distance to its k-th match is its *radius*.
2. It then probes the other cells whose boundary lies within ``probe_range`` times that radius. A probe
   range of 1 gives exact results; a smaller one trades recall for speed.
3. The probe range is calibrated by running an exact search for a few hundred sampled points. The
   smallest range that achieves the target recall on the sample is used for all points.

With about sqrt(n) cells, the cost is O(n^1.5). Oversized cells are split into tiles.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import (
    nest,
    pairwise_squared_distances,
    to_matrix,
    iter_row_slices,
)
from clickembed.functions.draws import DEFAULT_SEED, hash_bucket, bernoulli_by_key
from clickembed.functions.vectors import l2_normalize
from clickembed.limits import BROADCAST_BYTES, TILE_BYTES
from clickembed.operators.ordering import top_k_per_group
from clickembed.operators.ranking import masked_top_k_indices, top_k_indices
from clickembed.operators.tiles import cogroup_tiles, map_tiles
from clickembed.sources.staging import (
    Sized,
    materialise,
    compute_stats,
    create_local_df,
    stage,
)

DEFAULT_RECALL = 0.97

# Below this many points per cell, shuffling a query to a cell costs more than the distance computations it saves.
MIN_CELL_POINTS = 1024
TRAINING_POINTS_PER_CELL = 64
CALIBRATION_POINTS = 512
MAX_TILE_POINTS = 1 << 15

_MATCH_SCHEMA = "id bigint, neighbour_id bigint, neighbour_cell int, distance double"


def find_approximate_neighbours(
    points: DataFrame,
    k: int,
    recall: float = DEFAULT_RECALL,
    cells: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``id``, ``rank``, ``neighbour_id`` and exact Euclidean ``distance`` for ``k`` neighbours per point.

    ``points`` must have a unique bigint ``id`` and a ``vector``. Every point gets ``k`` neighbours, or all other
    points if there are fewer. ``recall`` is the approximate fraction of them that are true nearest neighbours.
    """
    staged = stage(points.select("id", "vector"))
    if staged.rows < 2:
        return create_local_df(
            points.sparkSession,
            [],
            "id bigint, rank int, neighbour_id bigint, distance double",
        )
    centroids = points.sparkSession.sparkContext.broadcast(
        _fit_centroids(staged, cells, seed)
    )
    return _search_cells(staged, centroids, k, recall, seed).select(
        "id", "rank", "neighbour_id", "distance"
    )


def find_approximate_cosine_neighbours(
    points: DataFrame, k: int, **options
) -> DataFrame:
    """Find approximate neighbours by ``cosine`` similarity, which decreases with distance for unit vectors."""
    normalized = points.withColumn("vector", l2_normalize(F.col("vector"), "float"))
    matches = find_approximate_neighbours(normalized, k, **options)
    return matches.withColumn("cosine", 1 - F.pow("distance", 2) / 2).drop("distance")


def _fit_centroids(points: Sized, cells: int | None, seed: int) -> np.ndarray:
    """Fit centroids on ``TRAINING_POINTS_PER_CELL`` sampled points each, capping their number to fit a broadcast."""
    cells = cells or math.ceil(
        points.rows / max(MIN_CELL_POINTS, math.sqrt(points.rows))
    )
    cells = max(
        2,
        min(
            cells,
            BROADCAST_BYTES.of(points.frame.sparkSession)
            // _avg_bytes_per_point(points),
        ),
    )
    fraction = min(1.0, cells * TRAINING_POINTS_PER_CELL / max(points.rows, 1))
    sample = stage(
        points.frame.filter(bernoulli_by_key(F.col("id"), fraction, "centres", seed))
        .select("vector")
        .distinct()
    )
    if sample.rows < 2:
        return np.array([points.frame.first()["vector"]])
    kmeans = KMeans(
        k=min(cells, sample.rows),
        initMode="random",
        maxIter=6,
        solver="block",
        seed=seed,
    )
    features = sample.spread(MIN_CELL_POINTS).select(
        array_to_vector(F.col("vector")).alias("features")
    )
    return np.stack(kmeans.fit(features).clusterCenters())


def _search_cells(
    points: Sized, centroids: Broadcast, k: int, recall: float, seed: int
) -> DataFrame:
    assigned = stage(
        points.spread().withColumn("cell", _assign_nearest_cell(centroids))
    )
    candidates = _cap_duplicate_vectors(assigned, k)
    own_cell_matches = materialise(
        _top_k_by_distance(_probe_cells(assigned.frame, candidates, k), k)
    )

    radii = compute_stats(
        own_cell_matches.filter(F.col("rank") == k).select(
            "id", F.col("distance").alias("radius")
        )
    )
    queries = assigned.narrowed(
        assigned.frame.join(radii.join_side(), "id", "left").fillna(
            {"radius": math.inf}
        )
    )
    probe_range = _calibrate_probe_range(
        queries, candidates, centroids.value, k, recall, seed
    )
    probes = materialise(
        queries.frame.withColumn("cell", _select_probe_cells(centroids, probe_range))
    )
    other_cell_matches = _probe_cells(
        probes.withColumn("cell", F.explode("cell")), candidates, k
    )
    return _top_k_by_distance(
        own_cell_matches.drop("rank").unionByName(other_cell_matches), k
    )


def _search_brute_force(queries: Sized, candidates: Sized, k: int) -> DataFrame:
    return _top_k_by_distance(
        map_tiles(
            queries, candidates, partial(_find_tile_neighbours, k=k), _MATCH_SCHEMA
        ).frame,
        k,
    )


def _cap_duplicate_vectors(points: Sized, k: int) -> Sized:
    """Keep at most ``k + 1`` copies of each vector as candidates, since no query can need more.

    The dropped points are still used as queries and match the retained copies.
    """
    hashed = points.frame.withColumn(
        "fingerprint", F.xxhash64(F.col("vector").cast("array<float>"))
    )
    return stage(
        top_k_per_group(hashed, ["fingerprint", "cell"], ["id"], k + 1).select(
            points.frame.columns
        )
    )


def _assign_nearest_cell(centroids: Broadcast) -> Column:
    @F.arrow_udf("int")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        chunks = iter_row_slices([vectors], len(centroids.value))
        nearest = [
            pairwise_squared_distances(to_matrix(chunk), centroids.value).argmin(axis=1)
            for chunk in chunks
        ]
        return pa.array(np.concatenate(nearest), pa.int32())

    return find_nearest_centroid("vector")


def _compute_boundary_distances(
    vectors: np.ndarray, own_cells: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the distance from each vector to the hyperplane halfway between its own centroid and every centroid."""
    sq_distances = pairwise_squared_distances(vectors, centroids)
    margins = sq_distances - np.take_along_axis(
        sq_distances, own_cells[:, None], axis=1
    )
    return margins / (
        2
        * np.sqrt(
            np.maximum(
                pairwise_squared_distances(centroids[own_cells], centroids), 1e-24
            )
        )
    )


def _select_probe_cells(centroids: Broadcast, probe_range: float) -> Column:
    def select_for_batch(batch: pa.RecordBatch) -> pa.Array:
        own_cells = batch["cell"].to_numpy()
        boundary_distances = _compute_boundary_distances(
            to_matrix(batch["vector"]), own_cells, centroids.value
        )
        rows, cells = np.nonzero(
            boundary_distances <= probe_range * batch["radius"].to_numpy()[:, None]
        )
        is_other_cell = cells != own_cells[rows]
        return nest(
            rows[is_other_cell], cells[is_other_cell].astype(np.int32), len(batch)
        )

    @F.arrow_udf("array<int>")
    def select_other_cells(queries: pa.Array) -> pa.Array:
        chunks = iter_row_slices(
            [pa.RecordBatch.from_struct_array(queries)], len(centroids.value)
        )
        return pa.concat_arrays([select_for_batch(chunk) for chunk in chunks])

    return select_other_cells(F.struct("vector", "cell", "radius"))


def _calibrate_probe_range(
    queries: Sized,
    candidates: Sized,
    centroids: np.ndarray,
    k: int,
    recall: float,
    seed: int,
) -> float:
    """Return the smallest probe range that achieves ``recall`` on a sample, using exact search as ground truth."""
    if recall >= 1:
        return 1.0
    is_sampled = bernoulli_by_key(
        F.col("id"), min(1.0, CALIBRATION_POINTS / queries.rows), "calibration", seed
    )
    sample = stage(queries.frame.filter(is_sampled))
    exact_matches = _search_brute_force(
        sample.narrowed(sample.frame.drop("radius")), candidates, k
    )
    ground_truth = exact_matches.join(sample.join_side(), "id").toArrow()

    distances = _compute_boundary_distances(
        to_matrix(ground_truth["vector"]), ground_truth["cell"].to_numpy(), centroids
    )
    required_distances = np.take_along_axis(
        distances, ground_truth["neighbour_cell"].to_numpy()[:, None], axis=1
    )[:, 0]
    required_ranges = required_distances / np.maximum(
        ground_truth["radius"].to_numpy(), 1e-12
    )
    return float(
        np.clip(np.quantile(required_ranges, recall, method="higher"), 1e-6, 1)
    )


def _probe_cells(queries: DataFrame, candidates: Sized, k: int) -> DataFrame:
    """Return the closest matches for each query among the candidates in the ``cell`` it probes."""
    tile_points = min(
        MAX_TILE_POINTS,
        TILE_BYTES.of(queries.sparkSession) // _avg_bytes_per_point(candidates) + 1,
    )

    def count_tiles_per_cell(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_points).alias(output_col)
        )

    grid = count_tiles_per_cell(queries, "lanes").join(
        count_tiles_per_cell(candidates.frame, "blocks"), "cell"
    )
    grid = stage(grid).join_side()
    n_lanes = F.col("lanes")
    n_blocks = F.col("blocks")
    query_df = queries.join(grid, "cell").withColumn("lane", hash_bucket(n_lanes, "id"))
    candidate_df = candidates.frame.join(grid, "cell").withColumn(
        "block", hash_bucket(n_blocks, "id")
    )
    return cogroup_tiles(
        query_df,
        candidate_df,
        n_lanes,
        n_blocks,
        partial(_find_tile_neighbours, k=k),
        _MATCH_SCHEMA,
        within=["cell"],
    )


def _find_tile_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest candidates, excluding itself and limited to its ``radius`` if present."""
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    cells = candidates["cell"].to_numpy()
    vectors = to_matrix(candidates["vector"])
    for batch in iter_row_slices(queries.to_batches(), len(ids)):
        query_vectors = to_matrix(batch["vector"])
        query_ids = batch["id"].to_numpy()
        scores = -pairwise_squared_distances(query_vectors, vectors)
        if "radius" in batch.schema.names:
            within_radius = scores > -np.square(batch["radius"].to_numpy())[:, None]
            rows, columns, _ = masked_top_k_indices(scores, within_radius, k)
        else:
            rows, columns, _ = top_k_indices(scores, k + 1)
        not_self = query_ids[rows] != ids[columns]
        rows, columns = rows[not_self], columns[not_self]
        distances = np.linalg.norm(query_vectors[rows] - vectors[columns], axis=1)
        yield pa.record_batch(
            {
                "id": query_ids[rows],
                "neighbour_id": ids[columns],
                "neighbour_cell": cells[columns],
                "distance": distances,
            }
        )


def _top_k_by_distance(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["id"], ["distance", "neighbour_id"], k)


def _avg_bytes_per_point(points: Sized) -> int:
    return max(1, points.bytes // max(points.rows, 1))
