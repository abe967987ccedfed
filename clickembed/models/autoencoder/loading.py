"""Factories for models and learners. They validate shapes, then choose the replicated or sharded layout by size."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_list_array
from clickembed.limits import MODEL_BYTES, STEP_BYTES
from clickembed.models.autoencoder.adam import PARTS, AdamState
from clickembed.models.autoencoder.checkpoint import (
    check_shapes,
    collect_core_parameters,
    collect_parameters,
    to_slot_table,
    unpack_slot_layers,
)
from clickembed.models.autoencoder.learner import Learner, Objective
from clickembed.models.autoencoder.model import Autoencoder, compute_content_offsets
from clickembed.models.autoencoder.network import (
    FIRST_ITEM,
    LayerWidths,
    get_core_parameters,
    cast_parameters,
    init_core_parameters,
    init_slot_parameters,
    unpack_slot_parameters,
)
from clickembed.models.autoencoder.replicated import (
    ReplicatedAutoencoder,
    ReplicatedTrainer,
)
from clickembed.models.autoencoder.sharded import ShardedAutoencoder
from clickembed.models.autoencoder.sharded_learner import ShardedLearner
from clickembed.operators.content import get_slot_vectors
from clickembed.operators.joins import shuffle_join
from clickembed.operators.vocabulary import stage_and_validate_vocabulary
from clickembed.sources.datasets import read_vocabulary
from clickembed.sources.staging import Sized, create_local_df, stage


def autoencoder_from_checkpoint(
    checkpoint: DataFrame,
    vocabulary: Sized,
    content: DataFrame | None,
    lookup: str = FIRST_ITEM,
) -> Autoencoder:
    """Build a model from a checkpoint table, its vocabulary and the content catalog.

    ``content`` can be ``None`` if the model is only used to decode existing latents.
    """
    n_slots = vocabulary.rows + 1
    widths = check_shapes(checkpoint, n_slots)
    if content is None:
        vectors = create_local_df(
            checkpoint.sparkSession, [], "item_index int, vector array<float>"
        )
    else:
        vectors = get_slot_vectors(content, vocabulary, widths.content)
    if 8 * widths.n_parameters(n_slots) > MODEL_BYTES.of(checkpoint.sparkSession):
        slots = stage(to_slot_table(checkpoint))
        return ShardedAutoencoder.of(
            vocabulary, collect_core_parameters(checkpoint), slots, vectors, lookup
        )
    parameters = collect_parameters(checkpoint)
    content_offsets = compute_content_offsets(
        vectors, get_core_parameters(parameters), n_slots
    )
    return ReplicatedAutoencoder.of(vocabulary, parameters, content_offsets, lookup)


def load_autoencoder(model_dir: str, content: DataFrame) -> Autoencoder:
    """Load a model saved by :meth:`Autoencoder.save`."""
    spark = content.sparkSession
    vocabulary = stage_and_validate_vocabulary(
        read_vocabulary(spark, f"{model_dir}/vocabulary")
    )
    checkpoint = spark.read.parquet(f"{model_dir}/weights")
    return autoencoder_from_checkpoint(
        checkpoint, vocabulary, content, checkpoint.select("lookup").first()[0]
    )


def init_learner(objective: Objective, widths: LayerWidths, seed: int) -> Learner:
    """Create a learner with random float32 weights, identical in both layouts, and zero Adam moments."""
    n_slots = objective.n_slots
    core = init_core_parameters(widths, n_slots, seed)
    if _can_broadcast_per_step(objective, widths, np.float32):
        slot_weights = unpack_slot_parameters(
            init_slot_parameters(widths, n_slots, np.arange(n_slots), seed)
        )
        return ReplicatedTrainer.of(
            objective, AdamState.at_rest(core | slot_weights).copy()
        )

    @F.arrow_udf("array<float>")
    def init_slot_weights(slots: pa.Array) -> pa.Array:
        return to_list_array(
            init_slot_parameters(widths, n_slots, slots.to_numpy(), seed)
        )

    slots = objective.spark.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    return ShardedLearner.of(
        objective,
        AdamState.at_rest(core),
        slots.withColumn("weights", init_slot_weights("slot")),
    )


def restore_learner(objective: Objective, state_df: DataFrame, dtype: type) -> Learner:
    """Restore a learner in ``dtype`` precision from a saved state, or from a plain checkpoint with zero moments."""
    has_moments = "part" in state_df.columns
    tables = (
        [unpack_slot_layers(state_df.filter(F.col("part") == part)) for part in PARTS]
        if has_moments
        else [state_df]
    )
    can_broadcast = _can_broadcast_per_step(
        objective, check_shapes(tables[0], objective.n_slots), dtype
    )
    parts = [
        cast_parameters(
            (
                collect_parameters(table)
                if can_broadcast
                else collect_core_parameters(table)
            ),
            dtype,
        )
        for table in tables
    ]
    adam_state = (
        AdamState(*parts, state_df.select("steps").first()[0])
        if has_moments
        else AdamState.at_rest(*parts)
    )
    if can_broadcast:
        return ReplicatedTrainer.of(objective, adam_state)

    slot_tables = [
        to_slot_table(table).withColumnRenamed("weights", part)
        for part, table in zip(PARTS, tables)
    ]
    return ShardedLearner.of(
        objective, adam_state, reduce(partial(shuffle_join, on="slot"), slot_tables)
    )


def _can_broadcast_per_step(
    objective: Objective, widths: LayerWidths, dtype: type
) -> bool:
    """Return whether the vocabulary-sized weights are small enough to broadcast on every training step."""
    n_bytes = objective.n_slots * (2 * widths.hidden + 1) * np.dtype(dtype).itemsize
    return n_bytes <= STEP_BYTES.of(
        objective.spark
    ) and n_bytes + objective.content.bytes <= MODEL_BYTES.of(objective.spark)
