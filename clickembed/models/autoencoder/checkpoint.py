"""A checkpoint is a table with one row per output unit: ``layer``, ``unit``, ``weights`` and ``bias``."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_list_array, to_matrix
from clickembed.functions.vectors import concat_arrays_ordered_by, zeros
from clickembed.limits import MIB
from clickembed.models.autoencoder.network import (
    Parameters,
    LayerWidths,
    get_core_parameters,
)
from clickembed.operators.joins import shuffle_join
from clickembed.operators.validation import DataError
from clickembed.sources.staging import materialise

LAYERS = tuple(LayerWidths().layer_shapes(n_slots=0))

# In a saved training state, this layer holds slot table rows in place of the two vocabulary-sized layers.
PACKED_SLOTS = "slots"

# The encoder matrix is transposed in blocks of this many slots.
_TRANSPOSE_BLOCK_SLOTS = 4096

# Approximate size of each checkpoint file.
_FILE_BYTES = 8 * MIB


def check_shapes(checkpoint: DataFrame, n_slots: int | None = None) -> LayerWidths:
    """Validate the layer shapes against each other and ``n_slots``, if given, and return the layer widths."""
    n_inputs = F.coalesce(F.array_size("weights"), F.lit(0))
    layer_stats = (
        checkpoint.filter(F.col("layer").isin(*LAYERS))
        .groupBy("layer")
        .agg(
            F.count("*").alias("units"),
            F.max(n_inputs).alias("inputs"),
            (F.min(n_inputs) == F.max(n_inputs)).alias("is_rectangular"),
            F.array(F.min("unit"), F.max("unit"), F.count_distinct("unit")).alias(
                "numbering"
            ),
        )
        .collect()
    )
    shapes = {row.layer: (row.units, row.inputs) for row in layer_stats}
    for row in layer_stats:
        if not row.is_rectangular or row.numbering != [0, row.units - 1, row.units]:
            raise DataError(
                f"layer {row.layer} must hold each unit once, with equally many weights"
            )
    if missing := [layer for layer in LAYERS if layer not in shapes]:
        raise DataError(f"the checkpoint lacks the layers {missing}")

    (item, content), (hidden, latent) = shapes["content1"], shapes["decoder1"]
    widths = LayerWidths(content, item, hidden, latent)
    for layer, expected_shape in widths.layer_shapes(
        n_slots or shapes["decoder2"][0]
    ).items():
        if shapes[layer] != expected_shape:
            raise DataError(
                f"layer {layer} has {shapes[layer]} units and inputs, but {expected_shape} are needed"
            )
    return widths


def pad_slots(checkpoint: DataFrame, n_slots: int, n_added: int) -> DataFrame:
    """Validate that the checkpoint has ``n_slots`` slots, then append ``n_added`` with zero weights and biases."""
    hidden = check_shapes(checkpoint, n_slots).hidden
    padded_weights = F.when(
        F.col("layer") == "encoder", F.concat("weights", zeros(n_added, "float"))
    )
    padded_df = checkpoint.select(
        "layer", "unit", F.coalesce(padded_weights, "weights").alias("weights"), "bias"
    )
    new_units = checkpoint.sparkSession.range(n_slots, n_slots + n_added)
    return padded_df.union(
        new_units.select(
            F.lit("decoder2"), "id", zeros(hidden, "float"), F.lit(0).cast("float")
        )
    )


def collect_parameters(checkpoint: DataFrame) -> Parameters:
    """Collect all weights to the driver as float64 arrays. The caller must check their shapes and size first."""
    table = (
        checkpoint.filter(F.col("layer").isin(*LAYERS))
        .select("layer", "unit", "weights", "bias")
        .toArrow()
    )
    parameters = {}
    for layer in LAYERS:
        units = table.filter(pc.field("layer") == layer).sort_by("unit")
        parameters[f"{layer}.weights"] = to_matrix(units["weights"])
        parameters[f"{layer}.bias"] = units["bias"].to_numpy().astype(np.float64)
    parameters["encoder.columns"] = parameters.pop("encoder.weights").T.copy()
    return parameters


def collect_core_parameters(checkpoint: DataFrame) -> Parameters:
    """Collect only the weights whose size does not depend on the vocabulary."""
    weights = F.when(F.col("layer") != "encoder", F.col("weights")).otherwise(F.array())
    core_df = checkpoint.filter(F.col("layer") != "decoder2").withColumn(
        "weights", weights
    )
    return get_core_parameters(collect_parameters(core_df))


def to_slot_table(checkpoint: DataFrame) -> DataFrame:
    """Pack the vocabulary-sized weights into one row per ``slot``: encoder column, decoder row and decoder bias."""

    def transpose(block: pa.Table) -> pa.Table:
        columns = to_matrix(block.sort_by("unit")["piece"], dtype=None).T
        slots = np.arange(len(columns), dtype=np.int32) + block["start"][0].as_py()
        return pa.table({"slot": slots, "column": to_list_array(columns)})

    block_starts = F.sequence(
        F.lit(0), F.size("weights") - 1, F.lit(_TRANSPOSE_BLOCK_SLOTS)
    )
    encoder = checkpoint.filter(F.col("layer") == "encoder").withColumn(
        "start", F.explode(block_starts)
    )
    row_slices = encoder.select(
        "start",
        "unit",
        F.slice("weights", F.col("start") + 1, _TRANSPOSE_BLOCK_SLOTS).alias("piece"),
    )
    columns = row_slices.groupBy("start").applyInArrow(
        transpose, f"slot int, column {dict(row_slices.dtypes)['piece']}"
    )
    decoder = checkpoint.filter(F.col("layer") == "decoder2").withColumn(
        "slot", F.col("unit").cast("int")
    )
    packed = F.concat("column", "weights", F.array("bias"))
    return shuffle_join(columns, decoder, "slot").select(
        "slot", packed.alias("weights")
    )


def from_parameters(spark: SparkSession, parameters: Parameters) -> DataFrame:
    """Convert parameter arrays to checkpoint rows. Without slot parameters, the encoder rows have empty weights."""
    encoder_bias = parameters["encoder.bias"]
    columns = parameters.get(
        "encoder.columns", np.empty((0, len(encoder_bias)), encoder_bias.dtype)
    )
    arrays = parameters | {"encoder.weights": columns.T}
    layer_tables = [
        pa.table(
            {
                "layer": [layer] * len(bias),
                "unit": np.arange(len(bias)),
                "weights": to_list_array(arrays[f"{layer}.weights"]),
                "bias": bias,
            }
        )
        for layer in LAYERS
        if (bias := arrays.get(f"{layer}.bias")) is not None
    ]
    table = pa.concat_tables(layer_tables)
    return spark.createDataFrame(table).coalesce(math.ceil(table.nbytes / _FILE_BYTES))


def from_state_parts(spark: SparkSession, parts: dict[str, Parameters]) -> DataFrame:
    """Apply :func:`from_parameters` to each ``part`` of a training state and union the results."""
    part_dfs = [
        from_parameters(spark, arrays).withColumn("part", F.lit(part))
        for part, arrays in parts.items()
    ]
    return reduce(DataFrame.unionByName, part_dfs)


def unpack_slot_layers(part_df: DataFrame) -> DataFrame:
    """Convert one part of a training state to a checkpoint, unpacking ``PACKED_SLOTS`` rows if present."""
    slots = part_df.filter(F.col("layer") == PACKED_SLOTS).selectExpr(
        "CAST(unit AS INT) AS slot", "weights"
    )
    return (
        part_df
        if slots.isEmpty()
        else materialise(from_slot_table(collect_core_parameters(part_df), slots))
    )


def from_slot_table(core: Parameters, slots: DataFrame) -> DataFrame:
    """Inverse of :func:`collect_core_parameters` and :func:`to_slot_table`."""
    hidden = len(core["encoder.bias"])

    def transpose(block: pa.Table) -> pa.Table:
        row_slices = to_list_array(
            to_matrix(block.sort_by("slot")["column"], dtype=None).T
        )
        return pa.table(
            {
                "unit": np.arange(hidden),
                "block": pa.repeat(block["block"][0], hidden),
                "piece": row_slices,
            }
        )

    block_id = F.floor(F.col("slot") / _TRANSPOSE_BLOCK_SLOTS).alias("block")
    columns = slots.select(
        block_id, "slot", F.slice("weights", 1, hidden).alias("column")
    )
    schema = f"unit bigint, block bigint, piece {dict(slots.dtypes)['weights']}"
    row_weights = concat_arrays_ordered_by("block", "piece").alias("weights")
    encoder_rows = (
        columns.groupBy("block")
        .applyInArrow(transpose, schema)
        .groupBy("unit")
        .agg(row_weights)
    )

    core_df = from_parameters(slots.sparkSession, core)
    encoder = shuffle_join(
        core_df.filter(F.col("layer") == "encoder").drop("weights"),
        encoder_rows,
        "unit",
    )
    decoder = slots.select(
        F.lit("decoder2").alias("layer"),
        F.col("slot").cast("long").alias("unit"),
        F.slice("weights", hidden + 1, hidden).alias("weights"),
        F.element_at("weights", -1).alias("bias"),
    )
    return (
        core_df.filter(F.col("layer") != "encoder")
        .unionByName(encoder)
        .unionByName(decoder)
    )
