"""Exact distinct visitor counts per item, and the date on which each item reached the popularity threshold.

Spark's state store holds one row per (item, visitor) pair, which spreads a hot item across all tasks.
Each micro-batch emits the pairs it updated. The threshold date is the first-visit date of an item's n-th
visitor, so only the n earliest visitors are retained: any other visitor can affect the result only through
a late-arriving row with an earlier date, in which case its pair is emitted again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickembed.operators.ordering import top_k_per_group
from clickembed.operators.popularity import MIN_VISITORS
from clickembed.sources.upsert_table import UpsertTable
from clickembed.streaming.runtime import StreamOptions, for_each_batch

_ITEM_VISITORS_SCHEMA = "item_id bigint, n_visitors bigint, earliest array<struct<date: date, visitor_id: string>>, reached_on date"


def track_popular_items(
    clicks: DataFrame,
    table_path: str,
    options: StreamOptions,
    min_visitors: int = MIN_VISITORS,
) -> StreamingQuery:
    """Maintain a table of per-item visitor statistics from a stream of clicks."""
    visitors_table = _get_item_visitors_table(clicks.sparkSession, table_path)
    # In a stream, current_timestamp() is the micro-batch timestamp, even on replay, so it identifies the batch.
    # Unlike dropDuplicates, an aggregation combines large numbers of duplicate clicks before the shuffle.
    visits = clicks.select(
        "item_id", "visitor_id", "date", F.current_timestamp().alias("batch_time")
    ).dropna()
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    pairs = visits.groupBy("item_id", "visitor_id").agg(
        F.min("date").alias("date"), is_new
    )

    def upsert_batch(batch_id: int, updates: DataFrame) -> None:
        visitors_table.upsert(
            batch_id,
            updates,
            lambda existing: _merge_visitor_counts(existing, updates, min_visitors),
        )

    return for_each_batch(pairs, upsert_batch, options)


def read_popular_items(spark: SparkSession, table_path: str) -> DataFrame:
    """Return ``item_id``, ``n_visitors`` and ``reached_on`` for the items that have reached the threshold."""
    return (
        _get_item_visitors_table(spark, table_path)
        .read()
        .filter(F.isnotnull("reached_on"))
        .drop("earliest")
    )


def _get_item_visitors_table(spark: SparkSession, table_path: str) -> UpsertTable:
    return UpsertTable(spark, table_path, ["item_id"], _ITEM_VISITORS_SCHEMA)


def _merge_visitor_counts(
    existing: DataFrame, updates: DataFrame, min_visitors: int
) -> DataFrame:
    def get_earliest_visits(visits: DataFrame, k: int) -> DataFrame:
        return top_k_per_group(visits, ["item_id"], ["date", "visitor_id"], k)

    existing_visits = existing.select("item_id", F.inline("earliest"))
    # A visitor appears at most twice per item here. After this single shuffle the rows stay partitioned by item.
    candidates = get_earliest_visits(
        updates.select(existing_visits.columns).union(existing_visits), 2 * min_visitors
    )
    first_visits = candidates.groupBy("item_id", "visitor_id").agg(
        F.min("date").alias("date")
    )
    agg_exprs = [
        F.collect_list(F.struct("date", "visitor_id")).alias("earliest"),
        F.max(F.when(F.col("rank") == min_visitors, F.col("date"))).alias("reached_on"),
    ]
    earliest = (
        get_earliest_visits(first_visits, min_visitors)
        .groupBy("item_id")
        .agg(*agg_exprs)
    )

    new_visitors = updates.filter("is_new").select(
        "item_id", F.lit(1).alias("n_visitors")
    )
    counts = existing.select("item_id", "n_visitors").union(new_visitors)
    return (
        counts.groupBy("item_id")
        .agg(F.sum("n_visitors").alias("n_visitors"))
        .join(earliest, "item_id")
    )
