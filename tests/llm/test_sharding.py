import itertools
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickembed.llm import queries
from clickembed.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
)


@pytest.fixture(autouse=True)
def several_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def collect_in_shard_order(sharded) -> list:
    rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in itertools.groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


def test_shards_match_sequential_partitioning(spark):
    rng = random.Random(17)
    rows = [
        *make_edge_case_rows(rng),
        *[(rng.randrange(300), "x" * rng.randrange(9000)) for _ in range(600)],
    ]
    sharded = assign_shards(
        documents(spark, rows), 7, F.length("text"), ["doc_id", F.col("text")]
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] is not None, row[1]))
    sizes = [len(text or "") for _, text in rows]
    end_offsets = list(itertools.accumulate(sizes))
    expected = [
        (*row, (2 * end - size) * 7 // (2 * end_offsets[-1]))
        for row, size, end in zip(rows, sizes, end_offsets)
    ]
    assert [
        (row.doc_id, row.text, row.shard) for row in collect_in_shard_order(sharded)
    ] == expected
    assert_extra_columns_preserved(sharded, "shard")


def test_colocates_small_groups_and_splits_hot_group(spark):
    rows = [
        (doc_id, "hot text" if doc_id % 3 == 0 else f"text {doc_id % 100:03}")
        for doc_id in range(3000)
    ]
    actual = collect_in_shard_order(
        assign_shards(
            documents(spark, rows),
            11,
            F.length("text"),
            ["doc_id"],
            group=F.col("text"),
        )
    )
    shard_counts_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in actual}
    )
    assert shard_counts_by_text.pop("hot text") >= 4 and set(
        shard_counts_by_text.values()
    ) == {1}
    assert all(row.in_hot_group == (row.text == "hot text") for row in actual)
    assert all(
        abs(count - 3000 / 11) <= 20
        for count in Counter(row.shard for row in actual).values()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None)]])
def test_handles_zero_total_size(spark, rows):
    sharded = assign_shards(
        documents(spark, rows), 4, F.length("text"), ["doc_id"], group=F.col("text")
    )
    assert [row.shard for row in collect_in_shard_order(sharded)] == [0] * len(rows)


def test_write_shards_preserves_sort_order(spark, tmp_path):
    df = spark.range(1000).withColumn("key", F.xxhash64("id"))
    write_shards(assign_shards(df, 3, F.lit(1), ["key"]), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    keys = [key for file in files for key in pq.read_table(file)["key"].to_pylist()]
    assert keys == sorted(row.key for row in df.collect())


def test_report_flags_the_only_split_group_as_hot(spark, tmp_path):
    rows = [
        (doc_id, "hot text" if doc_id % 3 == 0 else f"text {doc_id % 500}")
        for doc_id in range(3000)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assignments = {
        (row.text_crc32, row.in_hot_group, row.shard)
        for row in queries.shards(spark, str(tmp_path)).collect()
    }
    shard_counts_by_group = Counter(assignment[:2] for assignment in assignments)
    assert [group for group, count in shard_counts_by_group.items() if count > 1] == [
        (zlib.crc32(b"hot text"), True)
    ]


def test_report_balances_shards_without_python_udfs(spark, larger_data_dir):
    report = queries.shards(spark, larger_data_dir)
    assert "Python" not in get_executed_plan(
        report
    ) and "Arrow" not in get_executed_plan(report)
    rows = collect_in_shard_order(
        report.join(queries.read(spark, larger_data_dir, "documents"), "doc_id", "full")
    )
    shard_sizes = Counter()
    for row in rows:
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 8,
            zlib.crc32(row.text.encode()),
        )
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(24))
    assert all(
        abs(shard_size - shard_sizes.total() / 24) <= max(row.size for row in rows)
        for shard_size in shard_sizes.values()
    )
