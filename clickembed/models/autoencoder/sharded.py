"""Sharded layout for vocabularies too large to broadcast: per-slot weights stay in a table, partitioned into blocks.

Each task processes one tile: a hash bucket of examples (``lane``) paired with a block of slots. Partial
results are summed in shuffles. Scores match those of the replicated layout.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_list_array, to_matrix, iter_row_slices
from clickembed.functions.draws import hash_bucket
from clickembed.models.autoencoder import network
from clickembed.models.autoencoder.checkpoint import from_slot_table
from clickembed.models.autoencoder.model import (
    LATENT_FIELDS,
    Autoencoder,
    EncodedKernel,
    compute_content_offsets,
    latent_to_struct_array,
)
from clickembed.models.autoencoder.network import Cells, Parameters
from clickembed.operators.joins import shuffle_join
from clickembed.operators.ranking import ScoreMatrix, ScoreReducer
from clickembed.operators.sums import Batches, sum_vectors
from clickembed.operators.tiles import PartialResults, cogroup_tiles, compute_tile_count
from clickembed.sources.staging import Sized, stage, stage_with_row_ids

BlockKernel = Callable[[Batches, Parameters, np.ndarray], Batches]


@dataclass(frozen=True)
class ShardedAutoencoder(Autoencoder):
    """Autoencoder with sharded parameters. ``slots`` has one row per ``slot`` with its packed ``weights``."""

    slots: Sized
    lifts: Broadcast

    @classmethod
    def of(
        cls,
        vocabulary: Sized,
        core_params: Parameters,
        slots: Sized,
        vectors: DataFrame,
        lookup: str,
    ) -> "ShardedAutoencoder":
        broadcast_offsets = vectors.sparkSession.sparkContext.broadcast(
            compute_content_offsets(vectors, core_params, slots.rows)
        )
        return cls(
            vocabulary,
            core_params,
            lookup,
            slots.narrowed(slots.frame.select("slot", "weights")),
            broadcast_offsets,
        )

    def release(self) -> None:
        self.lifts.destroy()

    def checkpoint(self) -> DataFrame:
        return from_slot_table(self.core, self.slots.frame)

    def encode(self, examples: DataFrame) -> DataFrame:
        core_params = network.cast_parameters(self.core, np.float64)

        @F.arrow_udf(LATENT_FIELDS)
        def encode_input(inputs: pa.Array) -> pa.Array:
            return latent_to_struct_array(
                network.encode(core_params, to_matrix(inputs))
            )

        input_df = self.with_encoder_input(examples).frame
        return input_df.withColumn("latent", encode_input("encoder_input")).select(
            *examples.columns, "latent.*"
        )

    def map_encoded(
        self, examples: DataFrame, kernel: EncodedKernel, schema: str
    ) -> PartialResults:
        def process_tile(
            batches: Batches, params: Parameters, slots: np.ndarray
        ) -> Batches:
            encoded = (
                (batch, network.encode(params, to_matrix(batch["encoder_input"])))
                for batch in batches
            )
            return kernel(encoded, params, slots)

        return PartialResults(
            self.map_blocks(self.with_encoder_input(examples), process_tile, schema),
            whole=False,
        )

    def map_decoded(
        self, latents: DataFrame, reducer: ScoreReducer, schema: str
    ) -> PartialResults:
        def score_tile(
            batches: Batches, params: Parameters, slots: np.ndarray
        ) -> Batches:
            return (
                reducer(
                    ScoreMatrix(
                        batch, network.decode(params, to_matrix(batch["z"])), slots
                    )
                )
                for batch in batches
            )

        return PartialResults(
            self.map_blocks(stage_with_row_ids(latents), score_tile, schema),
            whole=False,
        )

    def with_encoder_input(self, examples: DataFrame) -> Sized:
        """Add a ``row_id`` and the ``encoder_input``, summed across slot blocks."""
        broadcast_offsets = self.lifts
        lookup = self.lookup

        def compute_partial_inputs(
            batches: Batches, params: Parameters, slots: np.ndarray
        ) -> Batches:
            baseline = network.compute_baseline_input(params)
            for batch in batches:
                input_offsets = network.compute_input_offsets(
                    params,
                    Cells.of(batch["active"], lookup).within(slots),
                    broadcast_offsets.value,
                )
                yield pa.record_batch(
                    {
                        "row_id": batch["row_id"],
                        "vector": to_list_array(baseline + input_offsets),
                    }
                )

        rows = stage_with_row_ids(examples)
        active_slots = rows.narrowed(rows.frame.select("row_id", "active"))
        sums_df = sum_vectors(
            self.map_blocks(
                active_slots,
                compute_partial_inputs,
                "row_id bigint, vector array<double>",
            ),
            "row_id",
        )
        return stage(
            shuffle_join(
                rows.frame,
                sums_df.select("row_id", F.col("vector").alias("encoder_input")),
                "row_id",
            )
        )

    def map_blocks(self, rows: Sized, kernel: BlockKernel, schema: str) -> DataFrame:
        """Call ``kernel(batches, params, slots)`` for every combination of row bucket and slot block."""
        core_params = network.cast_parameters(self.core, np.float64)

        def process_tile(bucket: pa.Table, block: pa.Table) -> Batches:
            block = block.sort_by("slot")
            params = core_params | network.unpack_slot_parameters(
                to_matrix(block["weights"])
            )
            return kernel(
                iter_row_slices(bucket.to_batches(), len(block)),
                params,
                block["slot"].to_numpy(),
            )

        # When sizing the buckets, include the memory for the hidden vector computed for each row.
        n_buckets = compute_tile_count(
            replace(
                rows,
                bytes=rows.bytes + 8 * len(core_params["encoder.bias"]) * rows.rows,
            )
        )
        n_blocks = compute_tile_count(self.slots)
        block_id = F.floor(F.col("slot") / math.ceil(self.slots.rows / n_blocks)).cast(
            "int"
        )
        rows_df = rows.frame.withColumn("lane", hash_bucket(n_buckets, "row_id"))
        slots_df = self.slots.frame.withColumn("block", block_id)
        return cogroup_tiles(
            rows_df, slots_df, F.lit(n_buckets), F.lit(n_blocks), process_tile, schema
        )
