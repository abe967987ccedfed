"""DataFrame checkpointing and size estimation. The library only broadcasts data that has been measured here."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from clickembed.limits import BROADCAST_BYTES, ConfigLimit
from clickembed.sources.folders import get_shared_root

_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 24

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Sized:
    """A DataFrame with its row count, estimated in-memory size and any additional statistics."""

    frame: DataFrame
    rows: int
    bytes: int
    stats: dict = field(default_factory=dict)

    def fits(self, limit: ConfigLimit) -> bool:
        return self.bytes <= limit.of(self.frame.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return self.frame.hint("broadcast" if self.fits(BROADCAST_BYTES) else "merge")

    def spread(self, min_rows_per_task: int = 256) -> DataFrame:
        """Repartition the DataFrame if needed to parallelise CPU-intensive work across the available cores."""
        return spread(self.frame, math.ceil(self.rows / min_rows_per_task))

    def narrowed(self, df: DataFrame) -> "Sized":
        """Wrap a filter or projection of this table, keeping the existing size statistics as upper bounds."""
        return replace(self, frame=df)

    def subset(self, condition: Column, n_rows: int) -> "Sized":
        """Filter by a condition known to match ``n_rows`` rows, scaling the size on the assumption of uniform rows."""
        return Sized(
            self.frame.where(condition),
            n_rows,
            math.ceil(self.bytes / max(self.rows, 1)) * n_rows,
        )


def spread(df: DataFrame, max_tasks: int | None = None) -> DataFrame:
    """Repartition a stored table if it would use fewer than half of the cores; large tables are left unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores if max_tasks is None else min(n_cores, max_tasks)
    return (
        df.repartition(n_tasks)
        if n_tasks > 2 and 2 * df.rdd.getNumPartitions() < n_tasks
        else df
    )


def compute_stats(df: DataFrame, **stats: Column) -> Sized:
    """Compute statistics for a DataFrame that is cheap to rescan, such as a stored table."""
    return _to_sized(df, df.agg(*_build_stats_aggregates(df, stats)).first().asDict())


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    # Without new column expression IDs, Spark can fail to join the result back to its source DataFrame.
    return df.toDF(*df.columns).checkpoint()


def stage(df: DataFrame, **stats: Column) -> Sized:
    """Materialise a DataFrame and collect its statistics in the same pass."""
    observation = Observation()
    checkpointed_df = materialise(
        df.observe(observation, *_build_stats_aggregates(df, stats))
    )
    return _to_sized(checkpointed_df, dict(observation.get))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files as soon as the query ends, for the duration of the block.

    Otherwise the files remain until garbage collection, so a job that materialises its steps sequentially needs
    disk space for all steps combined rather than only for the largest.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stage_with_row_ids(df: DataFrame, id_col: str = "row_id") -> Sized:
    """Stage a DataFrame with unique row IDs, which are checkpointed and therefore stable across retries.

    Operators use the default column name internally, so choose another for IDs that must pass through an operator.
    """
    return stage(df.withColumn(id_col, F.monotonically_increasing_id()))


def overwrite_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite all partitions of a Parquet directory, regardless of the session's overwrite mode, and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partitionBy=partition_col
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as per-epoch metrics, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def _build_stats_aggregates(df: DataFrame, stats: dict[str, Column]) -> list[Column]:
    column_sizes = [
        _estimate_value_bytes(df[column.name], column.dataType) for column in df.schema
    ]
    row_bytes = sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("long"))
    aggregates = {"rows": F.count("*"), "bytes": F.sum(row_bytes), **stats}
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _to_sized(df: DataFrame, metrics: dict) -> Sized:
    return Sized(df, metrics.pop("rows"), metrics.pop("bytes") or 0, metrics)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = F.lit(_WORD_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=FloatType() | IntegerType()):
            payload_bytes = F.array_size(value).cast("long") * 4
        case ArrayType(elementType=NumericType()):
            payload_bytes = F.array_size(value) * word_bytes
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value,
                word_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case StructType(fields=fields):
            payload_bytes = sum(
                (
                    _estimate_value_bytes(value[subfield.name], subfield.dataType)
                    for subfield in fields
                ),
                word_bytes,
            )
        case _:
            return word_bytes
    return word_bytes + F.coalesce(payload_bytes, F.lit(0))
