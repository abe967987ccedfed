"""Column expressions over numeric arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickembed.functions.arrays import (
    to_list_array,
    to_matrix,
    unit_rows,
    iter_row_slices,
)


def all_finite(vector: Column) -> Column:
    """Check that a non-empty array contains no null, NaN or infinite elements.

    ``array_contains`` returns null rather than false when the array contains a null. Unlike ``forall``,
    these functions support code generation.
    """
    no_null_or_nan = F.array_contains(
        vector, F.lit(float("nan")).cast("float")
    ).eqNullSafe(False)
    return (
        no_null_or_nan
        & (F.array_min(vector) > float("-inf"))
        & (F.array_max(vector) < float("inf"))
    )


def is_nonzero_vector(vector: Column) -> Column:
    """Check whether a vector has a non-zero element, which is required for cosine similarity to be defined."""
    return (F.array_min(vector) != 0) | (F.array_max(vector) != 0)


def zeros(width: int, element_type: str = "double") -> Column:
    return F.array_repeat(F.lit(0).cast(element_type), width)


def mean_vector(vector: Column, width: int) -> Column:
    """Aggregate low-dimensional vectors to their element-wise mean, with map-side partial aggregation."""
    return F.array(*[F.avg(vector[position]) for position in range(width)])


def concat_arrays_ordered_by(order_col: str, array_col: str) -> Column:
    """Aggregate a group's arrays by concatenating them in ``order_col`` order."""
    return F.flatten(
        F.sort_array(F.collect_list(F.struct(order_col, array_col)))[array_col]
    ).alias(array_col)


def squared_distance(left: Column, right: Column) -> Column:
    diffs = F.zip_with(left, right, lambda a, b: a - b)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def l2_normalize(vector: Column, element_type: str = "double") -> Column:
    """Scale a vector to unit L2 norm, returning ``float`` or ``double`` elements."""
    dtype = {"float": np.float32, "double": np.float64}[element_type]

    @F.arrow_udf(f"array<{element_type}>")
    def normalize(vectors: pa.Array) -> pa.Array:
        return to_list_array(unit_rows(to_matrix(vectors)).astype(dtype, copy=False))

    return normalize(vector)


def affine_transform(vector: Column, weights: np.ndarray, bias: np.ndarray) -> Column:
    """Compute ``weights @ vector + bias`` in double precision, for a matrix whose size is fixed by the model."""

    @F.arrow_udf("array<double>")
    def apply_affine(vectors: pa.Array) -> pa.Array:
        outputs = np.empty((len(vectors), len(weights)))
        offset = 0
        for chunk in iter_row_slices([vectors], weights.shape[1]):
            outputs[offset : offset + len(chunk)] = to_matrix(chunk) @ weights.T + bias
            offset += len(chunk)
        return to_list_array(outputs)

    return apply_affine(vector)
