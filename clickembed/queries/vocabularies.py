"""Queries for item popularity and the vocabularies derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.tokens import item_token
from clickembed.models.skipgram import SkipGramSettings
from clickembed.operators.examples import build_item_slot_lookup
from clickembed.operators.joins import lookup_join
from clickembed.operators.narratives import compute_token_statistics
from clickembed.operators.popularity import (
    MIN_VISITORS,
    count_item_visitors,
    filter_popular_clicks,
    get_popular_items,
)
from clickembed.operators.vocabulary import (
    build_vocabulary,
    stage_and_validate_vocabulary,
    compare_vocabularies,
    assign_item_indices,
)
from clickembed.plans.vocabularies import merge_into_vocabulary
from clickembed.queries import shared_sql as sql
from clickembed.queries import tables
from clickembed.sources.datasets import read_vocabulary, write_vocabulary
from clickembed.sources.folders import new_staging_path
from clickembed.sources.staging import materialise


def visitors_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and exact distinct visitors per item, and flag the items that qualify for the vocabulary."""
    item_counts = count_item_visitors(tables.read_clicks(spark, data_dir))
    return item_counts.withColumn("is_popular", F.col("n_visitors") >= MIN_VISITORS)


VISITORS_PER_ITEM_SQL = f"WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE} SELECT *, n_visitors >= 500 AS is_popular FROM audiences"


def filter_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks on popular items, each with the item's visitor count."""
    return filter_popular_clicks(tables.read_clicks(spark, data_dir)).drop(
        "location_type", "location_id"
    )


POPULAR_CLICKS_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE} SELECT * EXCLUDE (location_type, location_id) FROM popular_clicks"""


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clicked items in vocabulary order: numerically by ID, not lexicographically by token."""
    items = tables.read_clicks(spark, data_dir).select("item_id").distinct()
    return items.withColumn("item_token", item_token(F.col("item_id"))).orderBy(
        "item_id"
    )


ORDERED_ITEMS_SQL = f"WITH {sql.CLICKS_CTE} SELECT DISTINCT item_id, 't' || item_id AS item_token FROM clicks ORDER BY 1"


def dense_item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive indices to all clicked items, regardless of popularity."""
    return assign_item_indices(
        tables.read_clicks(spark, data_dir).select("item_id").distinct()
    )


DENSE_ITEM_INDEX_SQL = f"""
SELECT item_id, (row_number() OVER (ORDER BY item_id))::INT AS item_index, item_token FROM ({ORDERED_ITEMS_SQL})"""


def build_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of popular items, write it and read it back."""
    return _round_trip_vocabulary(
        assign_item_indices(
            get_popular_items(tables.read_clicks(spark, data_dir)).frame
        )
    )


VOCABULARY_SQL = f"WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE} SELECT item_token, item_index FROM vocabulary"


def write_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of all clicked items with no popularity threshold, write it and read it back."""
    return _round_trip_vocabulary(build_vocabulary(tables.read_clicks(spark, data_dir)))


FULL_VOCABULARY_SQL = f"SELECT item_token, item_index FROM ({DENSE_ITEM_INDEX_SQL})"


def read_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each clicked item's index in a stored vocabulary; the index is null for unpopular items."""
    vocabulary = stage_and_validate_vocabulary(build_vocab(spark, data_dir))
    items = tables.read_clicks(spark, data_dir).select("item_id").distinct()
    return lookup_join(items, build_item_slot_lookup(vocabulary), "item_id", "left")


ITEM_INDICES_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE} SELECT item_id, item_index FROM audiences LEFT JOIN vocabulary USING (item_id)"""


def extend_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly popular items into a stored copy of the model's vocabulary and return the result."""
    vocabulary_dir = new_staging_path(spark, "vocabulary")
    original_size = write_vocabulary(
        tables.read(spark, data_dir, "model_vocab"), vocabulary_dir
    )
    merged_df = merge_into_vocabulary(
        vocabulary_dir, tables.read_clicks(spark, data_dir)
    )
    return merged_df.withColumn("is_new", F.col("item_index") > original_size)


EXTENDED_VOCABULARY_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE}
SELECT item_token, item_index::INT AS item_index, false AS is_new FROM model_vocab
UNION ALL
SELECT item_token, (row_number() OVER (ORDER BY item_id) + (SELECT count(*) FROM model_vocab))::INT, true
FROM vocabulary ANTI JOIN model_vocab USING (item_token)"""


def vocab_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a rebuilt vocabulary with the model's and count the clicks affected by each change."""
    item_counts = materialise(count_item_visitors(tables.read_clicks(spark, data_dir)))
    new_vocabulary = assign_item_indices(
        item_counts.filter(F.col("n_visitors") >= MIN_VISITORS)
    )
    click_counts = item_counts.select(
        item_token(F.col("item_id")).alias("item_token"), "n_clicks"
    )
    changes = compare_vocabularies(
        tables.read(spark, data_dir, "model_vocab"), new_vocabulary
    )
    changes_with_counts = changes.join(click_counts, "item_token", "left").fillna(
        {"n_clicks": 0}
    )
    return changes_with_counts.select(
        "item_token", "old_index", "new_index", "n_clicks", "status"
    )


VOCABULARY_DRIFT_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE}
SELECT item_token, stored.item_index::INT AS old_index, fresh.item_index AS new_index,
    coalesce(n_clicks, 0) AS n_clicks,
    CASE WHEN old_index IS NULL THEN 'added' WHEN new_index IS NULL THEN 'dropped'
         WHEN old_index = new_index THEN 'same' ELSE 'moved' END AS status
FROM model_vocab stored FULL JOIN vocabulary fresh USING (item_token)
LEFT JOIN (SELECT 't' || item_id AS item_token, n_clicks FROM audiences) USING (item_token)"""


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived token's counts, its vocabulary index and whether it meets skip-gram's minimum count."""

    def sum_fold_occurrences(fold: str) -> Column:
        return F.sum(
            F.when(F.col("fold") == fold, F.col("occurrences")).otherwise(0)
        ).alias(f"{fold}_occurrences")

    return (
        compute_token_statistics(
            tables.read_archived_narratives(spark, data_dir), "fold"
        )
        .groupBy("token")
        .agg(
            sum_fold_occurrences("train"),
            sum_fold_occurrences("validation"),
            F.sum("n_narratives").alias("n_narratives"),
        )
        .join(
            tables.vocabulary(spark, data_dir)
            .join_side()
            .withColumnRenamed("item_token", "token"),
            "token",
            "left",
        )
        .withColumn(
            "gets_vector",
            F.col("train_occurrences") >= SkipGramSettings.min_occurrences,
        )
    )


TOKEN_FREQUENCIES_SQL = f"""
WITH {sql.ARCHIVE_TOKENS_CTE}
SELECT token, count(*) FILTER (fold = 'train') AS train_occurrences,
    count(*) FILTER (fold = 'validation') AS validation_occurrences,
    count(DISTINCT narrative_id) AS n_narratives, item_index, train_occurrences >= 20 AS gets_vector
FROM archive_tokens WHERE token IS NOT NULL GROUP BY token, item_index"""


def _round_trip_vocabulary(vocabulary: DataFrame) -> DataFrame:
    vocabulary_dir = new_staging_path(vocabulary.sparkSession, "vocabulary")
    write_vocabulary(vocabulary, vocabulary_dir)
    return read_vocabulary(vocabulary.sparkSession, vocabulary_dir)
