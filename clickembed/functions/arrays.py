"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

# Size of each score matrix slice: small enough to fit in the CPU cache,
# with enough rows for efficient matrix multiplication.
MAX_SLICE_CELLS = 1 << 19
MIN_SLICE_ROWS = 64

ListColumn = pa.Array | pa.ChunkedArray
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def to_contiguous_array(column: ListColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(lists: ListColumn, dtype: type | None = np.float64) -> np.ndarray:
    """Convert a column of equal-length, non-null lists to a matrix with one row per list."""
    values = np.asarray(to_contiguous_array(lists).flatten(), dtype)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel())
    )


def unnest(lists: ListColumn) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's parent row index and the elements."""
    lists = to_contiguous_array(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def nest(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Inverse of :func:`unnest`; ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def single_threaded_matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ vector`` on one thread. BLAS threads would busy-wait afterwards, competing with Spark tasks."""
    return np.einsum("ij,j->i", matrix, vector)


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances between all rows of ``left`` and ``right`` with one matrix product."""
    augmented_left = np.column_stack(
        [-2 * left, np.square(left).sum(axis=1), np.ones(len(left))]
    )
    augmented_right = np.column_stack(
        [right, np.ones(len(right)), np.square(right).sum(axis=1)]
    )
    return augmented_left @ augmented_right.T


def iter_row_slices(batches: Iterable[Rows], width: int) -> Iterator[Rows]:
    """Split ``batches`` into slices that bound the size of a ``rows x width`` matrix."""
    rows_per_slice = max(MIN_SLICE_ROWS, MAX_SLICE_CELLS // max(width, 1))
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {**dict(zip(batch.schema.names, batch.columns)), **columns}
    )
