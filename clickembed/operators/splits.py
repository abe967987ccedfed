"""A train/test split with disjoint visitors and disjoint items.

Visitors and items are assigned independently. A click belongs to a side (train or test) only if both its
visitor and its item do, so a ratio of 0.1 leaves about 81% of the clicks in train and 1% in test. The
assignment is a deterministic function of the key, so splitting requires no join or shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.barriers import with_pushdown_barrier
from clickembed.functions.draws import DEFAULT_SEED, bernoulli_by_key
from clickembed.operators.joins import lookup_join
from clickembed.operators.narratives import MIN_TOKENS, with_narrative
from clickembed.operators.sessions import filter_by_min_length
from clickembed.sources.staging import Sized, stage

TRAIN, TEST, DROPPED = "train", "test", "dropped"


@dataclass(frozen=True)
class Split:
    test_ratio: float = 0.1
    seed: int = DEFAULT_SEED

    def side(self, role: str, key: Column) -> Column:
        """Assign a ``visitor`` or ``item`` key to train or test; return null for a null key."""
        is_test = bernoulli_by_key(key, self.test_ratio, role, self.seed)
        return F.when(is_test, TEST).when(key.isNotNull(), TRAIN)


def get_distinct_entities(clicks: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``role`` (visitor or item) and ``entity`` (its id as a string), including nulls."""
    entities = F.stack(
        F.lit(2),
        F.lit("visitor"),
        "visitor_id",
        F.lit("item"),
        F.col("item_id").cast("string"),
    )
    return clicks.select(entities.alias("role", "entity")).distinct()


def assign_entity_splits(clicks: DataFrame, split: Split = Split()) -> DataFrame:
    """Return the train/test ``side`` of every non-null visitor and item."""
    entity = F.col("entity")
    side = F.when(F.col("role") == "item", split.side("item", entity)).otherwise(
        split.side("visitor", entity)
    )
    return (
        get_distinct_entities(clicks)
        .filter(entity.isNotNull())
        .withColumn("side", side)
    )


def with_split_columns(clicks: DataFrame, split: Split = Split()) -> DataFrame:
    """Add ``visitor_side``, ``item_side`` and ``outcome``, which is the side if both match and otherwise ``dropped``.

    Existing side columns, such as one joined from an item table, are not recomputed.
    """
    missing_roles = [
        role for role in ("visitor", "item") if f"{role}_side" not in clicks.columns
    ]
    side_columns = {
        f"{role}_side": split.side(role, F.col(f"{role}_id")) for role in missing_roles
    }
    outcome = F.when(
        F.col("visitor_side") == F.col("item_side"), F.col("item_side")
    ).otherwise(DROPPED)
    return clicks.withColumns(side_columns).withColumn("outcome", outcome)


def split_clicks(
    clicks: DataFrame, split: Split = Split()
) -> tuple[DataFrame, DataFrame]:
    """Split clicks into train and test DataFrames, preserving all columns."""
    visitor_side = split.side("visitor", F.col("visitor_id"))
    item_side = split.side("item", F.col("item_id"))
    train, test = (
        clicks.filter((visitor_side == side) & (item_side == side))
        for side in (TRAIN, TEST)
    )
    return train, test


def get_test_clicks(
    clicks: DataFrame, items: Sized, split: Split = Split()
) -> DataFrame:
    """Return the test clicks on ``items``. Items are filtered first, so most clicks skip the split assignment."""
    test_items = items.frame.filter(split.side("item", F.col("item_id")) == TEST)
    # Without the barriers, Spark would push the split predicates below the join and evaluate them on every click.
    test_item_ids = stage(
        test_items.select(with_pushdown_barrier(F.col("item_id")).alias("item_id"))
    )
    candidate_clicks = lookup_join(clicks, test_item_ids, "item_id", "left_semi")
    for key in ("visitor_id", "item_id"):
        candidate_clicks = candidate_clicks.withColumn(
            key, with_pushdown_barrier(F.col(key))
        )
    return split_clicks(candidate_clicks, split)[1]


def extract_split_narratives(
    narratives: DataFrame,
    side: str,
    split: Split = Split(),
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Derive the train or test narratives by filtering the narratives built from all clicks.

    Splitting only removes events from a session, so this is equivalent to building narratives from that
    side's clicks, but avoids regrouping the log.
    """
    filtered_events = F.filter(
        "events", lambda event: split.side("item", event["item_id"]) == side
    )
    filtered_sessions = narratives.filter(
        split.side("visitor", F.col("visitor_id")) == side
    )
    return filter_by_min_length(
        with_narrative(filtered_sessions.withColumn("events", filtered_events)),
        min_tokens,
    )
