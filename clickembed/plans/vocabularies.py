"""Append-only updates to a stored vocabulary that trained models depend on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.operators.popularity import MIN_VISITORS, get_popular_items
from clickembed.operators.vocabulary import (
    stage_and_validate_vocabulary,
    extend_vocabulary,
)
from clickembed.sources.datasets import append_to_vocabulary, read_vocabulary


def merge_into_vocabulary(
    path: str, clicks: DataFrame, min_visitors: int = MIN_VISITORS
) -> DataFrame:
    """Append the popular items missing from the vocabulary at ``path``, and return the updated vocabulary.

    Existing lines are never rewritten. The merge is idempotent: merging the same clicks again adds nothing.
    """
    spark = clicks.sparkSession
    existing_vocabulary = stage_and_validate_vocabulary(read_vocabulary(spark, path))
    extended_df = extend_vocabulary(
        existing_vocabulary, get_popular_items(clicks, min_visitors).frame
    )
    append_to_vocabulary(
        extended_df.filter(F.col("item_index") > existing_vocabulary.rows),
        path,
        existing_vocabulary.rows,
    )
    return read_vocabulary(spark, path)
