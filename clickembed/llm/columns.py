"""Helpers for appending result columns to text DataFrames."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from clickembed.llm.words import bounded_slices, iter_text_chunks
from clickembed.operators.sums import Batches

# Bytes of text that a task processes at once. The index arrays take roughly a dozen times as much memory.
SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
_ROW_OVERHEAD_BYTES = 256

# Spark's default allows batches of tens of megabytes, and the executor and worker each hold several off-heap copies.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES


def append_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    fields: str | StructType,
    compute_fields: Callable[..., dict],
) -> DataFrame:
    """Append ``fields`` to every row, replacing existing columns with the same names.

    ``compute_fields`` receives the ``inputs`` for a slice of rows as Arrow arrays, text column first, and returns
    an array for each field. The other columns never leave the JVM.
    """
    struct_type = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    arrow_schema = to_arrow_schema(struct_type)
    _configure_arrow_batch_size(df.sparkSession)

    @F.arrow_udf(struct_type)
    def compute_fields_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in (batch.flatten() for batch in batches):
            for row_slice in _slice_by_bytes(columns[0], SLICE_BYTES):
                field_arrays = compute_fields(
                    *[column[row_slice] for column in columns]
                )
                yield pa.RecordBatch.from_pydict(
                    field_arrays, arrow_schema
                ).to_struct_array()

    return with_struct_fields(
        df, compute_fields_udf(F.struct(*inputs)), struct_type.names
    )


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow`` with an Arrow batch size suited to text data."""
    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Append a struct's fields as columns, evaluating it only once regardless of later projections or filters."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct))).drop(*field_names)
    return with_struct.select("*", f"{temp_col}.*").drop(temp_col)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``max_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def iter_corpus_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the ``text`` column in bounded chunks, split at whitespace, for corpus-wide counts."""
    return (
        chunk
        for batch in iter_text_slices(batches)
        for chunk in iter_text_chunks(batch["text"])
    )


def row_join_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key from the id and a text hash, to distinguish rows with null or duplicate ids."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` where its ``address`` equals ``join_key``, replacing columns with the same names."""
    temp_col = temp_column_name()
    results = results.withColumnRenamed("address", temp_col)
    df = df.withColumn(temp_col, join_key).drop(
        *[name for name in results.columns if name != temp_col]
    )
    return df.join(results, temp_col, "left").drop(temp_col)


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )
