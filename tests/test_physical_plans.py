"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from clickembed.limits import BROADCAST_BYTES
from clickembed.plans.datasets import load_clicks
from clickembed.queries import (
    datasets,
    logs,
    scores,
    similarity,
    sizing,
    tables,
    vocabularies,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(
    spark, data_dir, plan_of
):
    plan = plan_of(vocabularies.visitors_per_item(spark, data_dir))
    assert (
        "GreaterThan(item_id,0)" in plan
        and "GreaterThanOrEqual(date,2024-05-01)" in plan
    )
    assert (
        "ReadSchema: struct<item_id:bigint,user:struct<visitor_id:string>,date:date>"
        in plan
    )


def test_date_partitioned_log_uses_partition_pruning(
    spark, data_dir, tmp_path, plan_of
):
    log_df = tables.read_logs(spark, data_dir, "item_views").filter(F.day("date") < 3)
    log_df.write.partitionBy("date").parquet(str(tmp_path / "log"))
    plan = plan_of(
        load_clicks(spark, "2024-05-02", "2024-05-02", str(tmp_path / "log"))
    )
    assert "2024-05-02" in plan.partition("PartitionFilters:")[2].splitlines()[0]


def test_loading_clicks_needs_no_shuffle(spark, data_dir, plan_of):
    assert "Exchange" not in plan_of(logs.load_clicks_with_locations(spark, data_dir))


def test_narratives_use_one_shuffle_and_no_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(datasets.build_mixed_narratives(spark, data_dir))
    assert plan.count("hashpartitioning") == 1 and "Python" not in plan


def test_large_lookup_table_is_not_broadcast(spark, data_dir, set_limits, plan_of):
    assert "BroadcastHashJoin Inner" in plan_of(
        vocabularies.filter_popular_items(spark, data_dir)
    )
    set_limits({BROADCAST_BYTES: -1})
    plan = plan_of(vocabularies.filter_popular_items(spark, data_dir))
    assert "SortMergeJoin Inner" in plan
    broadcast_columns = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)#\w+, (\w+)#", plan
    )
    assert set(broadcast_columns) == {("hot_hash", "ways")}


@pytest.mark.parametrize(
    "report", [vocabularies.dense_item_index, sizing.session_length_profile]
)
def test_global_ordering_avoids_single_partition(spark, data_dir, plan_of, report):
    assert "SinglePartition" not in plan_of(report(spark, data_dir))


def test_top_k_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        similarity.coviewed_items(spark, data_dir)
    )


def test_filter_does_not_duplicate_token_lookup(spark, data_dir, plan_of):
    assert plan_of(scores.visitor_embeddings(spark, data_dir)).count("look_up(") == 1
