"""Split an ordered table into contiguous shards of nearly equal size, using global prefix sums.

Rows are range-partitioned by the sort order. The per-partition totals give each partition its offset, and a running
sum within the partition completes the prefix sum. This needs only the sizes, so the full rows are shuffled just
once. Only DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickembed.llm.columns import temp_column_name
from clickembed.llm.groups import with_group_aggregates
from clickembed.sources.staging import materialise


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    order: Sequence[Column | str],
    group: Column | None = None,
    max_group_share: float = 0.5,
) -> DataFrame:
    """Append a zero-based ``shard`` and ``slot``, the row's zero-based, consecutive position within its shard.

    Rows are sorted by ``order``, their cumulative size is split into ``n_shards`` equal intervals, and each row is
    assigned to the interval containing its midpoint. No shard differs from the mean size by more than the largest row.

    With ``group``, rows are sorted by it first, and each group is assigned as a single unit. A group larger than
    ``max_group_share`` of a shard may be split across shards, so that a hot group cannot cause skew; its rows are
    flagged with ``in_hot_group``.

    Nulls sort first, and tied or duplicate rows get consecutive positions. A null or negative size counts as 0.
    Shards stay empty if there are too few rows or a single row spans them. Empty input produces empty output.
    Existing columns with the same names as the output columns are replaced.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, got {n_shards}")
    keys = [
        F.col(key) if isinstance(key, str) else key
        for key in ([] if group is None else [group]) + list(order)
    ]
    # Break ties by source partition, so that even large numbers of identical rows are spread across range partitions.
    keys.append(F.spark_partition_id())
    key_cols = [f"key_{index}" for index in range(len(keys))]
    row_col = temp_column_name()
    result_col = temp_column_name()
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    keyed = df.select(
        F.struct("*").alias(row_col),
        size,
        *[key.alias(name) for key, name in zip(keys, key_cols)],
    )
    # Materialise so that the partitioning and tie order are the same for every consumer and after executor loss.
    row_ids = {
        "range": F.spark_partition_id(),
        "arrival": F.monotonically_increasing_id(),
    }
    partitioned = materialise(
        keyed.repartitionByRange(*key_cols)
        .sortWithinPartitions(*key_cols)
        .withColumns(row_ids)
    )

    offsets = _with_prefix_sums(partitioned.drop(row_col))
    twice_midpoint = 2 * F.col("start") + F.col("size")
    hot_group = F.lit(None).cast("long")
    if group is not None:
        group_aggs = {"group_start": F.min("start"), "group_size": F.sum("size")}
        offsets = offsets.withColumn("group", F.struct(key_cols[0]))
        offsets = with_group_aggregates(offsets, ["group"], "arrival", **group_aggs)
        is_small_group = F.col("group_size") <= F.col("total") * (
            max_group_share / n_shards
        )
        twice_midpoint = F.when(
            is_small_group, 2 * F.col("group_start") + F.col("group_size")
        ).otherwise(twice_midpoint)
        hot_group = F.when(~is_small_group, F.col("group_start"))
    twice_total = F.greatest(2 * F.col("total"), F.lit(1))
    shard = F.call_function(
        "div", twice_midpoint.cast("decimal(20)") * n_shards, twice_total
    )
    boundaries = _compute_shard_boundaries(
        offsets.withColumn("shard", F.least(shard, F.lit(n_shards - 1)).cast("int")),
        hot_group,
    )

    assigned = partitioned.join(F.broadcast(boundaries), "range").filter(
        "arrival BETWEEN first AND last"
    )
    is_hot = F.exists(
        "hot_runs", lambda run: F.col("arrival").between(run["first"], run["last"])
    )
    assignment = F.struct(
        "shard",
        F.expr("first_slot + arrival - first AS slot"),
        is_hot.alias("in_hot_group"),
    )
    assigned = assigned.select(f"{row_col}.*", assignment.alias(result_col)).drop(
        "shard", "slot", "in_hot_group"
    )
    return assigned.select("*", f"{result_col}.*").drop(result_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new folder partitioned as ``shard=<n>``. Reading files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add each row's ``start``, the summed size of all preceding rows, and ``total``, the sum of all sizes."""
    totals = df.groupBy("range").agg(F.sum("size").alias("size"))
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    offsets = totals.select(
        "range",
        offset.alias("offset"),
        F.sum("size").over(global_window).alias("total"),
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("range").orderBy("arrival")
    ) - F.col("size")
    return df.join(F.broadcast(offsets), "range").withColumn(
        "start", F.col("offset") + local_offset
    )


def _compute_shard_boundaries(df: DataFrame, hot_group: Column) -> DataFrame:
    """Return the ``arrival`` interval for each range partition and shard, with its sub-intervals in hot groups.

    The result is small: there are fewer intervals than partitions plus shards, and a shard fits only a few hot groups.
    """
    bounds = F.min("arrival").alias("first"), F.max("arrival").alias("last")
    runs = (
        df.groupBy("range", "shard", hot_group.alias("hot_group"))
        .agg(*bounds)
        .groupBy("range", "shard")
    )
    hot_runs = F.collect_list(
        F.when(F.isnotnull("hot_group"), F.struct("first", "last"))
    ).alias("hot_runs")
    runs = runs.agg(
        F.min("first").alias("first"), F.max("last").alias("last"), hot_runs
    )
    length = F.col("last") - F.col("first") + 1
    return runs.withColumn(
        "first_slot",
        F.sum(length).over(Window.partitionBy("shard").orderBy("range")) - length,
    )
