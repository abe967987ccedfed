"""Tests for joins, row numbering, aggregation and staging."""

import threading

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from clickembed.concurrency import in_background, run_concurrently
from clickembed.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from clickembed.operators.joins import lookup_join
from clickembed.operators.ordering import add_row_numbers, top_k_per_group
from clickembed.operators.sums import sum_over_partitions, sum_vectors
from clickembed.sources.folders import new_staging_path, get_shared_root
from clickembed.sources.staging import compute_stats, create_local_df, stage
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 50)
    return spark.range(0, 2000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, set_limits, how):
    set_limits({BROADCAST_BYTES: 0, HOT_KEY_ROWS: 60})
    lookup_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key bigint, name string",
    )
    joined_df = lookup_join(skewed, compute_stats(lookup_df), "key", how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_hot_key_is_spread_across_partitions(spark, skewed, set_limits, configure):
    set_limits({BROADCAST_BYTES: 0, HOT_KEY_ROWS: 60})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = lookup_join(skewed, compute_stats(spark.range(1).toDF("key")), "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 500


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values_df = (
        spark.range(3000)
        .select((F.col("id") * F.col("id") * F.col("id")).alias("value"))
        .repartition(5)
    )
    numbered_df = add_row_numbers(values_df, [F.desc("value")], "place", first=7)
    assert sorted(numbered_df.collect(), reverse=True) == [
        ((2999 - n) ** 3, 7 + n) for n in range(3000)
    ]


def test_top_k_is_unchanged_when_groups_are_salted(skewed, configure):
    expected = top_k_per_group(skewed, ["key"], [F.desc("id")], 3).collect()
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert_same_rows(
        top_k_per_group(skewed, ["key"], [F.desc("id")], 3).collect(), expected
    )


def test_vector_sums_handle_groups_spanning_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(200).select(
        F.least("id", F.lit(20)).alias("key"), F.array("id", F.lit(1.0)).alias("vector")
    )
    expected = [(key, 1, [key, 1]) for key in range(20)] + [
        (20, 180, [sum(range(20, 200)), 180])
    ]
    assert sorted(sum_vectors(df, "key").collect()) == expected


def test_partition_sums_count_a_retried_task_once(spark):
    def flaky_task(batches):
        total = sum(batch["id"].to_numpy().sum() for batch in batches)
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("a made-up loss of an executor")
        return {
            "large": np.full((500, 700), total) * np.arange(700.0),
            "small": np.ones(1, np.float32),
        }

    sums = sum_over_partitions(spark.range(0, 100, numPartitions=3), flaky_task)
    np.testing.assert_array_equal(
        sums["large"], np.full((500, 700), 4950) * np.arange(700.0)
    )
    assert sums["small"].tolist() == [3]


def test_size_stats_are_computed_from_column_values(spark):
    df = create_local_df(
        spark,
        [("x" * 1000, [1.0] * 500), (None, None)],
        "text string, vector array<double>",
    )
    staged = stage(df, longest=F.max(F.length("text")))
    assert (staged.rows, staged.stats) == (2, {"longest": 1000})
    assert 5000 < staged.bytes == compute_stats(df).bytes < 5200
    assert (stage(df.filter("text = ''")).rows, stage(df.limit(0)).bytes) == (0, 0)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_staged_result_joins_back_to_its_source(skewed, configure, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive})
    frequent_keys = stage(skewed.groupBy("key").count().filter("count > 100"))
    assert lookup_join(skewed, frequent_keys, "key").count() == 1000


def test_concurrent_actions_do_not_share_job_properties(spark):
    barrier = threading.Barrier(2, timeout=30)

    def action(name: str) -> str:
        spark.sparkContext.setLocalProperty("owner", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(spark, lambda: action("a"), lambda: action("b")) == [
        "a",
        "b",
    ]


def test_background_actions_run_in_order_and_propagate_errors(spark):
    results = []
    with pytest.raises(ZeroDivisionError), in_background(spark) as submit:
        submit(lambda: results.append(spark.range(5).count()))
        submit(lambda: results.append(0))
        submit(lambda: 1 / 0)
    assert results == [5, 0]


def test_staging_paths_are_unique_and_under_shared_root(spark):
    assert new_staging_path(spark, "a").startswith(
        get_shared_root(spark)
    ) and new_staging_path(spark, "a") != new_staging_path(spark, "a")
