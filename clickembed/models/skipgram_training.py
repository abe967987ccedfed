"""Skip-gram training with hierarchical softmax, using partitioned vectors that are never replicated or averaged.

A token predicts a context token through the branches on that token's path in a Huffman tree. The corpus likelihood
therefore depends only on aggregated (leaf, node) counts, called *cells*: how often a token's context tokens reach an
inner node, and how often they take its branch 0. Cells count every occurrence, but the training cost stops growing
once additional data produces few new cells.

Tokens and inner nodes are hash-partitioned into blocks. In each *round*, every task holds one block of each and runs
gradient descent on the cells between the two. No two tasks share a vector, so the result is equivalent to some
sequential order of updates. The node blocks then rotate by one task (stratified SGD: Gemulla et al., 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_list_array, to_matrix
from clickembed.functions.draws import DEFAULT_SEED, hash_bucket, random_normal_rows
from clickembed.limits import TILE_BYTES
from clickembed.operators.coviews import DEFAULT_WINDOW_SIZE
from clickembed.operators.sums import Batches
from clickembed.shipping import pickled_once
from clickembed.sources.folders import new_staging_path, release_folder
from clickembed.sources.staging import Sized, materialise, overwrite_partitioned, stage

# An epoch is split into cycles over the blocks, and cycles into sweeps. Each uses an equal fraction of every cell.
CYCLES_PER_EPOCH, MIN_SWEEPS_PER_EPOCH = 2, 96

# Upper bound on the sum of the learning rates of a vector's pairs in one epoch. Rare vectors train on each pair at the
# full rate. Frequent vectors weight all their pairs equally at a lower rate, so more data refines their direction
# without overfitting to noise.
MAX_CUMULATIVE_LEARNING_RATE = 60.0

# Adding a block is only worth the extra rounds if every task still gets this many cells per round.
CELLS_PER_TASK = 1 << 15

_MIN_BLOCKS = 2
_BATCH_TOKENS = 128
_INITIAL_VECTOR_NORM = 0.3
_CHECKPOINT_INTERVAL = 8

# With a large vocabulary, the tokens in a batch share few nodes, so a single dense matrix would be mostly zeros. Above
# this many entries per cell, a batch is split into strips of a few tokens to keep the cost proportional to the cells.
_MAX_ENTRIES_PER_CELL, _STRIP_TOKENS = 16, 8

# Up to this many entries per cell, the dense count matrices use at most twice the memory of the sparse counts and
# their indices, so they are cached instead of being rebuilt in every sweep.
_MAX_CACHED_ENTRIES_PER_CELL = 4

CELL_SCHEMA = pa.schema(
    {
        "leaf": pa.int32(),
        "node": pa.int32(),
        "n_pairs": pa.int64(),
        "n_zeros": pa.int64(),
    }
)
_CELL_SORT_KEYS = [("leaf", "ascending"), ("node", "ascending")]

# Number of cells a task buffers before serializing them by tile.
_CELLS_PER_PACK = 1 << 19


@dataclass(frozen=True)
class SkipGramSettings:
    """Skip-gram hyperparameters.

    By default, ``blocks`` is derived from the data size and core count. Set it for identical vectors on any cluster.
    """

    width: int = 300
    window: int = DEFAULT_WINDOW_SIZE
    min_occurrences: int = 20
    epochs: int = 1
    learning_rate: float = 0.025
    seed: int = DEFAULT_SEED
    blocks: int | None = None


def choose_block_count(n_tokens: int, width: int, cells: Sized) -> int:
    """Return enough blocks to fit a task's vectors and cells in a tile, or more if data size and cores allow."""
    spark = cells.frame.sparkSession
    for_memory = max(
        8 * width * n_tokens / TILE_BYTES.of(spark),
        math.sqrt(cells.bytes / TILE_BYTES.of(spark)),
    )
    for_parallelism = min(
        math.sqrt(cells.rows / CELLS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return math.ceil(max(_MIN_BLOCKS, for_memory, for_parallelism))


def train_vectors(
    nodes: DataFrame, n_tokens: int, cells: Sized, settings: SkipGramSettings
) -> Sized:
    """Add a trained ``vector`` to each ``leaf`` and inner ``node`` in ``nodes``, which must include ``occurrences``.

    ``cells`` has a ``leaf``, a ``node``, the ``n_pairs`` that reach the node and the ``n_zeros`` that take branch 0.
    """
    spark = nodes.sparkSession
    n_blocks = settings.blocks or choose_block_count(n_tokens, settings.width, cells)
    leaf_block = hash_bucket(n_blocks, "leaf")
    node_block = hash_bucket(n_blocks, "node")
    tile_id = (
        F.pmod(node_block - leaf_block, F.lit(n_blocks)).cast("long") * n_blocks
        + leaf_block
    )
    blobs = cells.frame.withColumn("tile", tile_id).mapInArrow(
        _serialize_cells, "tile bigint, cells binary"
    )
    assigned = blobs.selectExpr(
        f"tile div {n_blocks} AS shift",
        f"CAST(tile % {n_blocks} AS INT) AS task",
        "cells",
    )
    n_sweeps = math.ceil(MIN_SWEEPS_PER_EPOCH / (CYCLES_PER_EPOCH * n_blocks))

    staging_path = new_staging_path(spark, "cells")
    try:
        staged_cells = overwrite_partitioned(
            assigned.hint("rebalance", "shift"), staging_path, "shift"
        )
        vectors, n_rounds = (
            _with_random_vectors(nodes, settings),
            settings.epochs * CYCLES_PER_EPOCH * n_blocks,
        )
        train = partial(
            pickled_once(_train_partition),
            columns=vectors.columns,
            n_sweeps=n_sweeps,
            settings=settings,
        )
        schema = vectors.schema.toNullable()
        for round_idx in range(n_rounds):
            if round_idx and round_idx % _CHECKPOINT_INTERVAL == 0:
                vectors = materialise(vectors)
            task_id = F.coalesce(
                "task",
                F.nvl2(
                    "leaf", leaf_block, F.pmod(node_block - round_idx, F.lit(n_blocks))
                ),
            )
            rows = _union_with_cells(
                vectors, staged_cells.filter(F.col("shift") == round_idx % n_blocks)
            )
            share = (1 - round_idx / n_rounds) / (CYCLES_PER_EPOCH * n_sweeps)
            vectors = rows.repartitionById(n_blocks, task_id).mapInArrow(
                partial(train, share=share), schema
            )
        return stage(vectors)
    finally:
        release_folder(spark, staging_path)


def compute_log_likelihoods(vectors: Sized, width: int, cells: Sized) -> DataFrame:
    """Return the total ``log_likelihood`` of the pairs in each ``leaf``'s cells."""

    def score_tile(rows: pa.Table) -> pa.Table:
        tile = _Tile(rows, rows.select(CELL_SCHEMA.names).drop_null())
        log_likelihoods = np.zeros(len(tile.inputs))
        for batch in tile.batches:
            outputs = tile.outputs[batch.columns]
            for strip in batch.strips:
                logits, (n_pairs, n_zeros) = (
                    tile.inputs[strip.rows] @ outputs[strip.columns].T,
                    strip.counts(),
                )
                losses = n_zeros * np.logaddexp(0, -logits) + (
                    n_pairs - n_zeros
                ) * np.logaddexp(0, logits)
                log_likelihoods[strip.rows] = -losses.sum(axis=1, dtype=np.float64)
        return pa.table(
            {"leaf": tile.leaves["leaf"], "log_likelihood": log_likelihoods}
        )

    n_blocks = choose_block_count(vectors.rows // 2, width, cells)
    rows = _union_with_cells(
        vectors.frame.select("leaf", "node", "vector"), cells.frame
    )
    for key in ("leaf", "node"):
        # A cell belongs to one tile. A vector has a null leaf or node, and is replicated to every block on that axis.
        blocks = F.nvl2(
            key,
            F.array(hash_bucket(n_blocks, key)),
            F.sequence(F.lit(0), F.lit(n_blocks - 1)),
        )
        rows = rows.withColumn(f"{key}_block", F.explode(blocks))
    per_tile = rows.groupBy("leaf_block", "node_block").applyInArrow(
        score_tile, "leaf int, log_likelihood double"
    )
    return per_tile.groupBy("leaf").agg(F.sum("log_likelihood").alias("log_likelihood"))


def _serialize_cells(batches: Batches) -> Batches:
    """Serialize the ``cells`` of each ``tile`` as compressed Parquet.

    Cells are shuffled several times and would be much larger as individual rows.
    """

    def serialize(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = (
            pa.Table.from_batches(buffered)
            .combine_chunks()
            .sort_by([("tile", "ascending"), *_CELL_SORT_KEYS])
        )
        tile_ids, starts, lengths = np.unique(
            table["tile"].to_numpy(), return_index=True, return_counts=True
        )
        cells = table.select(CELL_SCHEMA.names).cast(CELL_SCHEMA)
        blobs = []
        encodings = {
            "use_dictionary": ["leaf", "n_pairs", "n_zeros"],
            "column_encoding": {"node": "BYTE_STREAM_SPLIT"},
        }
        for start, length in zip(starts, lengths):
            sink = pa.BufferOutputStream()
            pq.write_table(
                cells.slice(start, length),
                sink,
                compression="zstd",
                store_schema=False,
                **encodings,
            )
            blobs.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            {"tile": tile_ids, "cells": pa.array(blobs, pa.binary())}
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _CELLS_PER_PACK:
            yield serialize(buffered)
            buffered = []
    if buffered:
        yield serialize(buffered)


def _deserialize_cells(blobs: pa.ChunkedArray) -> pa.Table:
    tables = [
        pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read(use_threads=False)
        for blob in blobs
    ]
    return pa.concat_tables([CELL_SCHEMA.empty_table(), *tables]).combine_chunks()


def _union_with_cells(vectors: DataFrame, cells: DataFrame) -> DataFrame:
    # Use empty arrays instead of nulls: Spark takes quadratic time to send consecutive null arrays to Python.
    return vectors.unionByName(
        cells.withColumn("vector", F.array()), allowMissingColumns=True
    )


def _with_random_vectors(nodes: DataFrame, settings: SkipGramSettings) -> DataFrame:
    @F.arrow_udf("array<float>")
    def init_vectors(keys: pa.Array) -> pa.Array:
        values = random_normal_rows(keys.to_numpy(), settings.width, settings.seed)
        return to_list_array(
            (values * _INITIAL_VECTOR_NORM / math.sqrt(settings.width)).astype(
                np.float32
            )
        )

    return nodes.withColumn("vector", init_vectors(F.xxhash64("token", "node")))


class _Submatrix:
    """Cell counts for a group of tokens, restricted to the ``rows`` and ``columns`` of the vectors they use."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, *counts: np.ndarray):
        (self.rows, row_idx), (self.columns, col_idx) = (
            np.unique(ids, return_inverse=True) for ids in (rows, columns)
        )
        self._places = row_idx * len(self.columns) + col_idx
        self._counts = np.array(counts, np.float32)
        self.n_entries = len(self.rows) * len(self.columns)
        if self.n_entries <= _MAX_CACHED_ENTRIES_PER_CELL * len(rows):
            self._places, self._counts = None, self.counts()

    def counts(self) -> np.ndarray:
        """Return ``n_pairs`` and ``n_zeros`` as two dense matrices."""
        if self._places is None:
            return self._counts
        dense = np.zeros((2, self.n_entries), np.float32)
        for entries, counts in zip(dense, self._counts):
            entries[self._places] = counts
        return dense.reshape(2, len(self.rows), -1)


class _MiniBatch:
    """Cells of the tokens updated in one gradient step. Column indices in ``strips`` are relative to ``columns``."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, *counts: np.ndarray):
        matrix = _Submatrix(rows, columns, *counts)
        self.columns, matrix.columns, self.strips = (
            matrix.columns,
            slice(None),
            [matrix],
        )
        if matrix.n_entries > _MAX_ENTRIES_PER_CELL * len(rows):
            chunks = _chunk_by_tokens(
                _STRIP_TOKENS, rows, np.searchsorted(self.columns, columns), *counts
            )
            self.strips = [_Submatrix(*chunk) for chunk in chunks]


def _chunk_by_tokens(
    n_tokens: int, rows: np.ndarray, *arrays: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split cells into chunks at every multiple of ``n_tokens`` in ``rows``, which must be sorted ascending."""
    boundaries = np.flatnonzero(np.diff(rows // n_tokens)) + 1
    return zip(*(np.split(values, boundaries) for values in (rows, *arrays)))


class _Tile:
    """A block of ``leaves`` (vectors in ``inputs``), a block of ``nodes`` (vectors in ``outputs``) and their cells."""

    def __init__(self, vectors: pa.Table, cells: pa.Table):
        # Sort so that the update order is deterministic across task retries.
        blocks = (
            vectors.filter(pc.field(null_col).is_null())
            for null_col in ("node", "leaf")
        )
        self.leaves, self.nodes = (block.sort_by(_CELL_SORT_KEYS) for block in blocks)
        self.inputs, self.outputs = (
            to_matrix(block["vector"], np.float32).copy()
            for block in (self.leaves, self.nodes)
        )
        leaf_ids, node_ids, *counts = (
            values.to_numpy() for values in cells.sort_by(_CELL_SORT_KEYS).columns
        )
        rows = np.searchsorted(self.leaves["leaf"], leaf_ids)
        cols = np.searchsorted(self.nodes["node"], node_ids)
        self.batches = [
            _MiniBatch(*chunk)
            for chunk in _chunk_by_tokens(_BATCH_TOKENS, rows, cols, *counts)
            if len(rows)
        ]


def _train_partition(
    batches: Batches,
    columns: list[str],
    n_sweeps: int,
    share: float,
    settings: SkipGramSettings,
) -> Batches:
    """Train one partition for one round. Each sweep weights the counts by ``share``, which decays to 0 over the run."""
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    tile = _Tile(
        rows.filter(pc.field("cells").is_null()),
        _deserialize_cells(rows["cells"].drop_null()),
    )
    pair_counts = (
        2 * settings.window * block["occurrences"].to_numpy()
        for block in (tile.leaves, tile.nodes)
    )
    input_rates, output_rates = (
        share / (1 / settings.learning_rate + n / MAX_CUMULATIVE_LEARNING_RATE)
        for n in pair_counts
    )
    for batch in tile.batches * n_sweeps:
        _apply_gradient_step(tile, batch, input_rates, output_rates)
    for block, matrix in ((tile.leaves, tile.inputs), (tile.nodes, tile.outputs)):
        yield from block.drop_columns("vector").append_column(
            "vector", to_list_array(matrix)
        ).select(columns).to_batches()


def _apply_gradient_step(
    tile: _Tile, batch: _MiniBatch, input_rates: np.ndarray, output_rates: np.ndarray
) -> None:
    """Update the vectors in place, damping each step by the curvature of its loss to stay stable for any counts."""
    node_vectors = tile.outputs[batch.columns]
    updates = np.zeros_like(node_vectors)
    damping = 1 / output_rates[batch.columns]
    sq_norms = np.square(node_vectors).sum(axis=1)
    for strip in batch.strips:
        rows, columns, (n_pairs, n_zeros) = strip.rows, strip.columns, strip.counts()
        inputs = tile.inputs[rows]
        outputs = node_vectors[columns]
        probs = 0.5 + 0.5 * np.tanh(inputs @ outputs.T / 2)
        expected_zeros = n_pairs * probs
        grad = n_zeros - expected_zeros
        curvature = expected_zeros * (1 - probs)
        input_damping = _accumulate_damping(
            1 / input_rates[rows], grad, curvature, sq_norms[columns]
        )
        tile.inputs[rows] += (
            grad @ outputs / input_damping[:, None].astype(outputs.dtype)
        )
        updates[columns] += grad.T @ inputs
        damping[columns] = _accumulate_damping(
            damping[columns], grad.T, curvature.T, np.square(inputs).sum(axis=1)
        )
    updates /= damping[:, None].astype(updates.dtype)
    tile.outputs[batch.columns] = np.add(node_vectors, updates, out=updates)


def _accumulate_damping(
    damping: np.ndarray, grad: np.ndarray, curvature: np.ndarray, sq_norms: np.ndarray
) -> np.ndarray:
    return damping + curvature @ sq_norms + np.abs(grad).sum(axis=1)
