"""Replicated layout for models that fit in worker memory: the model is broadcast, so examples are not shuffled."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import (
    single_threaded_matvec,
    to_matrix,
    iter_row_slices,
)
from clickembed.models.autoencoder import network
from clickembed.models.autoencoder.adam import AdamState
from clickembed.models.autoencoder.batches import Batch
from clickembed.models.autoencoder.checkpoint import from_parameters
from clickembed.models.autoencoder.learner import (
    Learner,
    Objective,
    Tally,
    census,
    noise_of,
)
from clickembed.models.autoencoder.model import (
    LATENT_FIELDS,
    Autoencoder,
    EncodedKernel,
    latent_to_struct_array,
)
from clickembed.models.autoencoder.network import Cells, LatentDistribution, Parameters
from clickembed.models.autoencoder.stretches import core_piece, open_core, relay
from clickembed.operators.ranking import ScoreMatrix, ScoreReducer
from clickembed.operators.sums import NamedArrays, Batches, accumulate_arrays
from clickembed.operators.tiles import PartialResults
from clickembed.shipping import pickled_once
from clickembed.sources.staging import Sized


@dataclass(frozen=True)
class ReplicatedAutoencoder(Autoencoder):
    """Autoencoder with broadcast parameters. Inference takes a single pass with no shuffle."""

    parameters: Parameters
    shared: Broadcast

    @classmethod
    def of(
        cls, vocabulary: Sized, params: Parameters, lifts: np.ndarray, lookup: str
    ) -> Autoencoder:
        float64_params = network.cast_parameters(params, np.float64)
        float64_params |= {
            "lifts": lifts,
            "resting": network.compute_baseline_input(float64_params),
        }
        broadcast_params = vocabulary.frame.sparkSession.sparkContext.broadcast(
            float64_params
        )
        return cls(
            vocabulary,
            network.get_core_parameters(params),
            lookup,
            params,
            broadcast_params,
        )

    def release(self) -> None:
        self.shared.destroy()

    def checkpoint(self) -> DataFrame:
        return from_parameters(self.vocabulary.frame.sparkSession, self.parameters)

    def encode(self, examples: DataFrame) -> DataFrame:
        broadcast_params = self.shared
        lookup = self.lookup

        @F.arrow_udf(LATENT_FIELDS)
        def encode_active(active: pa.Array) -> pa.Array:
            chunks = iter_row_slices([active], len(broadcast_params.value["lifts"]))
            return pa.concat_arrays(
                [
                    latent_to_struct_array(
                        _encode(broadcast_params.value, chunk, lookup)
                    )
                    for chunk in chunks
                ]
            )

        return examples.withColumn("latent", encode_active("active")).select(
            *examples.columns, "latent.*"
        )

    def map_encoded(
        self, examples: DataFrame, kernel: EncodedKernel, schema: str
    ) -> PartialResults:
        broadcast_params = self.shared
        lookup = self.lookup

        def process_partition(batches: Batches) -> Batches:
            params = broadcast_params.value
            slots = np.arange(len(params["lifts"]), dtype=np.int32)
            chunks = iter_row_slices(batches, len(slots))
            return kernel(
                ((batch, _encode(params, batch["active"], lookup)) for batch in chunks),
                params,
                slots,
            )

        return PartialResults(
            examples.mapInArrow(process_partition, schema), whole=True
        )

    def map_decoded(
        self, latents: DataFrame, reducer: ScoreReducer, schema: str
    ) -> PartialResults:
        broadcast_params = self.shared

        def score_partition(batches: Batches) -> Batches:
            slots = np.arange(len(broadcast_params.value["lifts"]), dtype=np.int32)
            for batch in iter_row_slices(batches, len(slots)):
                yield reducer(
                    ScoreMatrix(
                        batch,
                        network.decode(broadcast_params.value, to_matrix(batch["z"])),
                        slots,
                    )
                )

        return PartialResults(latents.mapInArrow(score_partition, schema), whole=True)


@dataclass(frozen=True)
class ReplicatedTrainer(Learner):
    """Trainer for models small enough that a broadcast costs less than the shuffles of a sharded step.

    In a single step, tasks receive the weights and each slot's content offset, and return only gradients.
    """

    content: np.ndarray

    @classmethod
    def of(cls, objective: Objective, adam: AdamState) -> Learner:
        table = (
            objective.content.frame.select("item_index", "embedding")
            .toArrow()
            .sort_by("item_index")
        )
        content = to_matrix(table["embedding"], adam.weights["encoder.bias"].dtype)
        return cls(objective, adam, content)

    def step(self, batch: Batch, seed: int | None = None) -> tuple[Learner, Tally]:
        weights = self.adam.weights
        gradient_fn = pickled_once(_sum_gradients)
        task_weights = {
            name: values
            for name, values in weights.items()
            if name != "content1.weights"
        }
        lifts = single_threaded_matvec(
            self.content, network.compute_content_projection(weights)
        )
        task_args = task_weights, lifts, self.objective.lookup, seed, self.adam.steps
        broadcast_args = self.objective.spark.sparkContext.broadcast(task_args)
        try:
            sums = batch.sum(
                lambda batches: gradient_fn(batches, *broadcast_args.value)
            )
        finally:
            broadcast_args.destroy()
        if not sums:
            return self, Tally()
        sums |= network.compute_content_gradients(
            weights, single_threaded_matvec(self.content.T, sums["lifts"]), sums["base"]
        )
        return replace(
            self, adam=self.adam.copy().update(sums, self.objective.learning_rate)
        ), Tally.of_batch(sums)

    def steps(
        self, batch_groups: Iterable[RDD], seed: int | None = None
    ) -> tuple[Learner, list[Tally]]:
        sc = self.objective.spark.sparkContext
        adam_parts = self.adam.parts().items()
        encoder = {
            name: params["encoder.columns"].copy() for name, params in adam_parts
        }
        decoder = {
            name: np.column_stack([params["decoder2.weights"], params["decoder2.bias"]])
            for name, params in adam_parts
        }
        state_rdd = sc.parallelize(
            [
                core_piece(self.adam.copy()),
                ("encoder", 0, encoder),
                ("decoder", 0, decoder),
            ],
            1,
        )
        content_rdd = sc.parallelize([(0, {"content": self.content})], 1)
        new_state = {
            kind: data
            for kind, _, data in relay(
                state_rdd, content_rdd, batch_groups, self.objective, seed
            ).collect()
        }
        adam, step_metrics = open_core(new_state["core"])
        for name, part in adam.parts().items():
            part |= network.unpack_slot_parameters(
                np.hstack([new_state["encoder"][name], new_state["decoder"][name]])
            )
        return replace(self, adam=adam.copy()), step_metrics

    def model(self) -> Autoencoder:
        weights = self.adam.weights
        lifts = self.content @ network.compute_content_projection(
            network.cast_parameters(network.get_core_parameters(weights), np.float64)
        )
        return ReplicatedAutoencoder.of(
            self.objective.vocabulary, weights, lifts, self.objective.lookup
        )

    def checkpoint(self, part: str = "weights") -> DataFrame:
        return from_parameters(self.objective.spark, self.adam.parts()[part])


def _encode(params: Parameters, active: pa.Array, lookup: str) -> LatentDistribution:
    return network.encode(
        params,
        params["resting"]
        + network.compute_input_offsets(
            params, Cells.of(active, lookup), params["lifts"]
        ),
    )


def _sum_gradients(
    batches: Batches,
    params: Parameters,
    lifts: np.ndarray,
    lookup: str,
    seed: int | None,
    steps: int,
) -> NamedArrays:
    sums = {}
    for examples in iter_row_slices(batches, len(lifts)):
        cells = Cells.of(examples["active"], lookup)
        accumulate_arrays(
            sums,
            network.compute_batch_gradients(
                params, lifts, cells, noise_of(examples, params, seed, steps)
            )
            | census(cells),
        )
    return sums
