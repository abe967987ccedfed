"""Item popularity, measured in distinct visitors so that reloads and crawlers cannot inflate it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.operators.joins import lookup_join
from clickembed.sources.staging import Sized, stage

# Minimum number of distinct visitors for an item to have enough signal to learn an embedding.
MIN_VISITORS = 500


def count_item_visitors(clicks: DataFrame) -> DataFrame:
    """Return ``n_clicks`` and ``n_visitors``, the exact count of distinct non-null visitors, per item.

    Clicks are pre-aggregated by (item, visitor), which spreads hot items across tasks and avoids skew.
    """
    return (
        clicks.filter(F.isnotnull("item_id"))
        .groupBy("item_id", "visitor_id")
        .count()
        .groupBy("item_id")
        .agg(
            F.sum("count").alias("n_clicks"), F.count("visitor_id").alias("n_visitors")
        )
    )


def get_popular_items(clicks: DataFrame, min_visitors: int = MIN_VISITORS) -> Sized:
    """Return ``item_id`` and ``n_visitors`` for items with at least ``min_visitors`` visitors, staged for reuse."""
    popular_items = count_item_visitors(clicks).filter(
        F.col("n_visitors") >= min_visitors
    )
    return stage(popular_items.select("item_id", "n_visitors"))


def join_clicks_to_items(clicks: DataFrame, items: Sized) -> DataFrame:
    """Inner join clicks to ``items`` on ``item_id``, appending the remaining item columns."""
    item_columns = [column for column in items.frame.columns if column != "item_id"]
    return lookup_join(clicks, items, "item_id").select(*clicks.columns, *item_columns)


def filter_popular_clicks(
    clicks: DataFrame, min_visitors: int = MIN_VISITORS
) -> DataFrame:
    """Drop the clicks on unpopular items and add ``n_visitors``; location clicks pass through."""
    popular_clicks = join_clicks_to_items(
        clicks, get_popular_items(clicks, min_visitors)
    )
    return popular_clicks.unionByName(
        clicks.filter(F.isnotnull("location_id")), allowMissingColumns=True
    )
