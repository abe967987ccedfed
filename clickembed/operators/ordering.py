"""Global row numbers, running totals and top-k per group, computed without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickembed.sources.staging import materialise

TOP_K_SALT_BUCKETS = 256


def add_running_totals(
    rows: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer column in ``amounts``.

    Rows are range-partitioned by ``order``. Each partition is summed independently and offset by the
    total of the preceding partitions; the offset table has one entry per shuffle partition.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialise(partitioned)
    partition_sums = partitioned.groupBy("range").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    partition_sums = {row["range"]: row for row in partition_sums.collect()}

    running_window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {}
    for name, amount in amounts.items():
        offsets = [0]
        for partition_id in range(max(partition_sums, default=0)):
            offsets.append(
                offsets[-1]
                + (
                    partition_sums[partition_id][name]
                    if partition_id in partition_sums
                    else 0
                )
            )
        running_totals[name] = (
            F.sum(amount).over(running_window) + F.lit(offsets)[F.col("range")]
        )
    return partitioned.withColumns(running_totals).drop("range")


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], column_name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, sorted by ``order``, which must not have ties."""
    numbered = add_running_totals(rows, order, **{column_name: F.lit(1)})
    return numbered.withColumn(
        column_name, (F.col(column_name) + (first - 1)).cast("int")
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Each group is limited to ``k`` rows before the final shuffle, so hot keys do not cause skew. Spark
    does this automatically up to its window group limit threshold; for larger ``k`` the keys are salted.
    """

    def rank_and_limit(df: DataFrame, *salt_columns: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys, *salt_columns).orderBy(*order)
        )
        return (
            df.withColumn("rank", rank).filter(F.col("rank") <= k).drop(*salt_columns)
        )

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows.withColumn("salt", F.spark_partition_id() % TOP_K_SALT_BUCKETS), "salt"
        )
    return rank_and_limit(rows)
