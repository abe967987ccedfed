"""Block matrix multiplication between two tables.

Scoring queries against a table of candidate vectors is a matrix product. Each task multiplies one block of
queries (keyed by ``lane``) by one block of candidates (keyed by ``block``) and immediately reduces the
product to a top-k or a sum, so the cross join is never materialised or shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.draws import hash_bucket
from clickembed.limits import MODEL_BYTES, TILE_BYTES
from clickembed.sources.staging import Sized

TileKernel = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


class PartialResults(NamedTuple):
    """A kernel's output. If ``whole`` is false, results are per candidate block and the caller must merge them."""

    frame: DataFrame
    whole: bool


def map_tiles(
    queries: Sized, candidates: Sized, kernel: TileKernel, schema: str
) -> PartialResults:
    """Call ``kernel(query_block, candidate_block)`` so that every query-candidate pair is processed exactly once.

    If the smaller side fits in worker memory, it is broadcast and the other side is streamed without a
    shuffle. For sides of similar size the candidates are broadcast, which avoids the merge step. If neither
    fits, both sides are partitioned into tiles. Neither side may contain duplicate rows.
    """
    if _can_broadcast(candidates) and candidates.rows <= 2 * queries.rows:
        return PartialResults(
            _map_with_broadcast(queries, candidates, kernel, schema), whole=True
        )
    if _can_broadcast(queries):
        return PartialResults(
            _map_with_broadcast(
                candidates,
                queries,
                lambda candidate_block, query_block: kernel(
                    query_block, candidate_block
                ),
                schema,
            ),
            whole=False,
        )
    n_query_blocks = F.lit(compute_tile_count(queries))
    n_candidate_blocks = F.lit(compute_tile_count(candidates))
    bucketed_queries = queries.frame.withColumn(
        "lane", hash_bucket(n_query_blocks, *queries.frame.columns)
    )
    bucketed_candidates = candidates.frame.withColumn(
        "block", hash_bucket(n_candidate_blocks, *candidates.frame.columns)
    )
    return PartialResults(
        cogroup_tiles(
            bucketed_queries,
            bucketed_candidates,
            n_query_blocks,
            n_candidate_blocks,
            kernel,
            schema,
        ),
        whole=False,
    )


def compute_tile_count(table: Sized) -> int:
    return max(1, math.ceil(table.bytes / TILE_BYTES.of(table.frame.sparkSession)))


def cogroup_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    n_query_blocks: Column,
    n_candidate_blocks: Column,
    kernel: TileKernel,
    schema: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Cogroup each query ``lane`` with each candidate ``block``, per ``within`` key, and apply ``kernel``."""

    def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        batches = (
            list(kernel(query_block, candidate_block))
            if query_block.num_rows and candidate_block.num_rows
            else []
        )
        return (
            pa.Table.from_batches(batches).combine_chunks() if batches else pa.table({})
        )

    tile_key = [*within, "lane", "block"]
    left = queries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_candidate_blocks.cast("int") - 1))
    )
    right = candidates.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_query_blocks.cast("int") - 1))
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    right = right.toDF(*right.columns)
    return (
        left.groupBy(tile_key)
        .cogroup(right.groupBy(tile_key))
        .applyInArrow(process_tile, schema)
    )


def _can_broadcast(table: Sized) -> bool:
    """Check that the table fits in worker memory at 4x its size, as kernels upcast to double and scale a copy."""
    return 4 * table.bytes <= MODEL_BYTES.of(table.frame.sparkSession)


def _map_with_broadcast(
    streamed_side: Sized, broadcast_side: Sized, kernel: TileKernel, schema: str
) -> DataFrame:
    broadcast_table = broadcast_side.frame.sparkSession.sparkContext.broadcast(
        broadcast_side.frame.toArrow().combine_chunks()
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if broadcast_table.value.num_rows:
                yield from kernel(pa.table(batch), broadcast_table.value)

    return streamed_side.spread().mapInArrow(process_partition, schema)
