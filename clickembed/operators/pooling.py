"""Mean pooling: embed a token sequence as the average of its token vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import (
    MAX_SLICE_CELLS,
    to_contiguous_array,
    to_list_array,
    to_matrix,
    unnest,
)
from clickembed.functions.vectors import concat_arrays_ordered_by
from clickembed.limits import BROADCAST_BYTES, MODEL_BYTES
from clickembed.operators.joins import lookup_join, shuffle_join
from clickembed.operators.sessions import split_by_segmentation
from clickembed.operators.sums import sum_vectors
from clickembed.sources.schemas import SESSION_KEY
from clickembed.sources.staging import Sized, stage, stage_with_row_ids


def mean_pool_vectors(
    rows: DataFrame, tokens: str, vectors: Sized, width: int
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``embedding`` for a token array, using a table of ``id`` and ``vector``.

    Repeated tokens count once per occurrence. Out-of-vocabulary tokens contribute a zero vector but count in
    the denominator, so the embedding shrinks as their share grows. An empty array yields a zero vector.
    A large vector table is first filtered to the tokens that occur in ``rows``.
    """
    if not (vectors.fits(BROADCAST_BYTES) and vectors.fits(MODEL_BYTES)):
        token_counts = (
            rows.select(F.explode(tokens).alias("id"))
            .groupBy("id")
            .agg(F.count("*").alias("uses"))
        )
        vectors = stage(
            shuffle_join(vectors.frame.select("id", "vector"), token_counts, "id")
        )
    pool_fn = _pool_by_broadcast if vectors.fits(MODEL_BYTES) else _pool_by_join
    return pool_fn(
        rows.withColumn("n_tokens", F.array_size(tokens)), tokens, vectors, width
    )


def merge_segment_means(pooled: DataFrame) -> DataFrame:
    """Merge per-segment :func:`mean_pool_vectors` output into one row per session with its key, counts and mean."""
    unsegmented, segments = split_by_segmentation(pooled)
    if segments is None:
        return unsegmented
    count_columns = ["n_tokens", "n_known"]
    exploded = segments.select(
        *SESSION_KEY,
        *count_columns,
        F.posexplode("embedding").alias("dimension", "value"),
    )
    weighted_mean = F.sum(F.col("value") * F.col("n_tokens")) / F.greatest(
        F.sum("n_tokens"), F.lit(1)
    )
    totals = [F.sum(name).cast("int").alias(name) for name in count_columns]
    means = exploded.groupBy(*SESSION_KEY, "dimension").agg(
        *totals, F.array(weighted_mean).alias("embedding")
    )
    merged = means.groupBy(*SESSION_KEY, *count_columns).agg(
        concat_arrays_ordered_by("dimension", "embedding")
    )
    return unsegmented.select(merged.columns).union(merged)


def _pool_by_broadcast(
    rows: DataFrame, tokens: str, vectors: Sized, width: int
) -> DataFrame:
    table = vectors.frame.select("id", "vector").toArrow()
    broadcast_vectors = rows.sparkSession.sparkContext.broadcast(
        (to_contiguous_array(table["id"]), to_contiguous_array(table["vector"]))
    )

    @F.arrow_udf("n_known int, embedding array<double>")
    def pool(token_lists: pa.Array) -> pa.Array:
        ids = broadcast_vectors.value[0]
        matrix = to_matrix(broadcast_vectors.value[1], dtype=None).reshape(-1, width)
        row_indices, flat_tokens = unnest(token_lists)
        vector_indices = pc.index_in(flat_tokens, ids)
        known_row_indices = row_indices[
            vector_indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        n_known = np.bincount(known_row_indices, minlength=len(token_lists)).astype(
            np.int32
        )
        means = np.zeros((len(token_lists), width))
        vector_indices = vector_indices.drop_null().to_numpy()
        for start in range(
            0, len(known_row_indices), step := max(1, MAX_SLICE_CELLS // width)
        ):
            unique_rows, row_starts = np.unique(
                known_row_indices[start : start + step], return_index=True
            )
            means[unique_rows] += np.add.reduceat(
                matrix[vector_indices[start : start + step]],
                row_starts,
                dtype=np.float64,
            )
        means /= np.maximum(np.bincount(row_indices, minlength=len(token_lists)), 1)[
            :, None
        ]
        return pa.StructArray.from_arrays(
            [pa.array(n_known), to_list_array(means)], ["n_known", "embedding"]
        )

    return rows.withColumn("pooled", pool(tokens)).select(*rows.columns, "pooled.*")


def _pool_by_join(
    rows: DataFrame, tokens: str, vectors: Sized, width: int
) -> DataFrame:
    """Pool rare tokens with a join and frequent tokens with a broadcast, so only rare vectors are shuffled."""
    frequent, rare = _split_by_frequency(vectors)
    rows_with_ids = stage_with_row_ids(rows).frame
    occurrences = rows_with_ids.select("row_id", F.explode(tokens).alias("id"))
    rare_sums = sum_vectors(
        lookup_join(occurrences, rare, "id"), "row_id"
    ).withColumnRenamed("vector", "total")
    mean = F.zip_with(
        "embedding",
        "total",
        lambda partial_mean, rare_sum: partial_mean + rare_sum / F.col("n_tokens"),
    )
    return _pool_by_broadcast(
        shuffle_join(rows_with_ids, rare_sums, "row_id", "left"),
        tokens,
        frequent,
        width,
    ).select(
        *rows.columns,
        (F.col("n_known") + F.zeroifnull("n_vectors")).cast("int").alias("n_known"),
        F.coalesce(mean, "embedding").alias("embedding"),
    )


def _split_by_frequency(vectors: Sized) -> tuple[Sized, Sized]:
    """Split vectors by ``uses`` into the most frequent, which fit in worker memory with headroom, and the rest."""
    max_broadcast_rows = (
        MODEL_BYTES.of(vectors.frame.sparkSession)
        // 4
        * vectors.rows
        // max(vectors.bytes, 1)
    )
    n_frequent, frequency_threshold = 0, 0
    # Safe to collect: n token occurrences have fewer than sqrt(2n) distinct frequencies.
    for frequency, count in sorted(
        vectors.frame.groupBy("uses").count().collect(), reverse=True
    ):
        if n_frequent + count > max_broadcast_rows:
            frequency_threshold = frequency
            break
        n_frequent += count
    is_frequent = F.col("uses") > frequency_threshold
    return vectors.subset(is_frequent, n_frequent), vectors.subset(
        ~is_frequent, vectors.rows - n_frequent
    )
