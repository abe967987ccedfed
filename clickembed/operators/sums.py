"""Element-wise sums of wide vectors and matrices, for which Spark has no built-in aggregate."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickembed.functions.arrays import to_list_array, to_matrix

NamedArrays = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]

_VALUES_PER_CHUNK = 1 << 17
_CHUNK_SCHEMA = (
    "name string, start bigint, shape array<bigint>, dtype string, data binary"
)


def accumulate_arrays(totals: NamedArrays, arrays: NamedArrays) -> NamedArrays:
    for name, array in arrays.items():
        totals[name] = totals[name] + array if name in totals else array
    return totals


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], NamedArrays]
) -> NamedArrays:
    """Run ``partition_fn`` on every partition and return the element-wise sums of the named arrays it returns.

    The arrays are split into chunks that are summed in parallel on the executors, so the
    driver receives one copy of the result regardless of the number of partitions.
    """

    def compute_chunks(batches: Batches) -> Batches:
        for name, array in partition_fn(batches).items():
            values = array.ravel()
            for start in range(0, len(values), _VALUES_PER_CHUNK):
                yield _serialize_chunk(
                    name, start, array.shape, values[start : start + _VALUES_PER_CHUNK]
                )

    def sum_chunks(batches: Batches) -> Batches:
        totals = {}
        for chunk_key, values in _deserialize_chunks(batches):
            accumulate_arrays(totals, {chunk_key: values})
        for chunk_key, values in totals.items():
            yield _serialize_chunk(*chunk_key, values)

    chunks = (
        df.mapInArrow(compute_chunks, _CHUNK_SCHEMA)
        .repartition("name", "start")
        .mapInArrow(sum_chunks, _CHUNK_SCHEMA)
    )
    sums = {}
    for (name, start, shape), values in _deserialize_chunks(
        chunks.toArrow().to_batches()
    ):
        if name not in sums:
            sums[name] = np.empty(shape, values.dtype)
        sums[name].reshape(-1)[start : start + len(values)] = values
    return sums


def _serialize_chunk(
    name: str, start: int, shape: tuple, values: np.ndarray
) -> pa.RecordBatch:
    shapes = pa.array([shape], pa.list_(pa.int64()))
    return pa.record_batch(
        {
            "name": [name],
            "start": [start],
            "shape": shapes,
            "dtype": [values.dtype.str],
            "data": [values.tobytes()],
        }
    )


def _deserialize_chunks(batches: Batches) -> Iterator[tuple[tuple, np.ndarray]]:
    for batch in batches:
        for chunk in batch.to_pylist():
            chunk_key = (chunk["name"], chunk["start"], tuple(chunk["shape"]))
            yield chunk_key, np.frombuffer(chunk["data"], chunk["dtype"])


def sum_vectors(df: DataFrame, key: str) -> DataFrame:
    """Return the count ``n_vectors`` and the double-precision sum ``vector`` per non-null integer ``key``.

    Vectors are aggregated as a stream sorted by key, so no group has to fit in memory.
    """

    def sum_sorted_groups(batches: Batches) -> Batches:
        pending_group = None
        for batch in batches:
            columns = [
                batch[key].to_numpy(),
                np.ones(batch.num_rows, np.int64),
                to_matrix(batch["vector"]),
            ]
            if pending_group:
                columns = [np.concatenate(pair) for pair in zip(pending_group, columns)]
            keys, group_starts = np.unique(columns[0], return_index=True)
            totals = np.stack(
                [group.sum(axis=0) for group in np.split(columns[2], group_starts[1:])]
            )
            aggregated = [keys, np.add.reduceat(columns[1], group_starts), totals]
            pending_group = [column[-1:] for column in aggregated]
            yield to_record_batch(*[column[:-1] for column in aggregated])
        if pending_group:
            yield to_record_batch(*pending_group)

    def to_record_batch(
        keys: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                key: keys.astype(np.int64),
                "n_vectors": counts,
                "vector": to_list_array(totals),
            }
        )

    sorted_vectors = df.select(key, "vector").repartition(key).sortWithinPartitions(key)
    return sorted_vectors.mapInArrow(
        sum_sorted_groups, f"{key} bigint, n_vectors bigint, vector array<double>"
    )
