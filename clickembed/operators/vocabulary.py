"""Vocabularies that map item tokens to model indices. Index 0 is reserved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.tokens import item_token
from clickembed.limits import BROADCAST_BYTES
from clickembed.operators.ordering import add_row_numbers
from clickembed.operators.validation import DataError
from clickembed.sources.staging import Sized, stage


def assign_item_indices(items: DataFrame, first_index: int = 1) -> DataFrame:
    """Add ``item_token`` and a contiguous ``item_index`` to distinct items, ordered by numeric ID (t2 before t10)."""
    indexed_df = add_row_numbers(items, ["item_id"], "item_index", first_index)
    return indexed_df.withColumn("item_token", item_token(F.col("item_id")))


def build_vocabulary(clicks: DataFrame) -> DataFrame:
    """Build a vocabulary from the distinct non-null ``item_id`` values of a DataFrame."""
    return assign_item_indices(clicks.select("item_id").dropna().distinct()).select(
        "item_token", "item_index"
    )


def stage_and_validate_vocabulary(vocabulary: DataFrame) -> Sized:
    """Stage and validate a vocabulary. Staging prevents it from changing while a model uses it.

    Raises :class:`DataError` unless the tokens are unique and non-null and the indices are exactly 1..V.
    """
    staged = stage(vocabulary.select("item_token", F.col("item_index").cast("int")))
    valid_index = F.when(
        F.col("item_index").between(1, staged.rows), F.col("item_index")
    )
    # If the vocabulary is small enough to broadcast, count it in a single task to avoid two shuffles.
    entries_df = (
        staged.frame.coalesce(1) if staged.fits(BROADCAST_BYTES) else staged.frame
    )
    n_indices, n_tokens = entries_df.agg(
        F.count_distinct(valid_index), F.count_distinct("item_token")
    ).first()
    if n_indices != staged.rows:
        raise DataError(
            f"the indices of a vocabulary of {staged.rows} items must be exactly 1..{staged.rows}"
        )
    if n_tokens != staged.rows:
        raise DataError("the tokens of a vocabulary must be distinct and not null")
    return staged


def extend_vocabulary(vocabulary: Sized, items: DataFrame) -> DataFrame:
    """Append the distinct items missing from a vocabulary, preserving the existing indices that models rely on."""
    candidates_df = items.select(
        "item_id", item_token(F.col("item_id")).alias("item_token")
    )
    new_items_df = candidates_df.join(vocabulary.join_side(), "item_token", "left_anti")
    new_entries_df = assign_item_indices(new_items_df, first_index=vocabulary.rows + 1)
    return vocabulary.frame.unionByName(
        new_entries_df.select("item_token", "item_index")
    )


def compare_vocabularies(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each token's ``old_index``, ``new_index`` and ``status`` (added, dropped, same or moved)."""

    def select_indices(vocabulary: DataFrame, index_col: str) -> DataFrame:
        return vocabulary.select(
            "item_token", F.col("item_index").cast("int").alias(index_col)
        )

    status = (
        F.when(F.isnull("old_index"), "added")
        .when(F.isnull("new_index"), "dropped")
        .when(F.col("old_index") == F.col("new_index"), "same")
        .otherwise("moved")
    )
    joined_df = select_indices(old_df, "old_index").join(
        select_indices(new_df, "new_index"), "item_token", "full"
    )
    return joined_df.withColumn("status", status)
