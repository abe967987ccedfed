"""Nearest-neighbour, co-view and clustering queries for items and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.vectors import l2_normalize
from clickembed.operators import coviews
from clickembed.operators.approximate_neighbours import (
    find_approximate_cosine_neighbours,
    find_approximate_neighbours,
)
from clickembed.operators.clustering import cluster_vectors
from clickembed.operators.content import get_nonzero_vectors
from clickembed.operators.examples import build_item_slot_lookup
from clickembed.operators.joins import lookup_join
from clickembed.operators.narratives import build_narratives
from clickembed.operators.neighbours import find_nearest_neighbours
from clickembed.operators.popularity import filter_popular_clicks
from clickembed.queries import shared_sql as sql
from clickembed.queries import tables
from clickembed.queries.scores import load_model_and_examples
from clickembed.sources.staging import Sized, compute_stats, stage

N_SIMILAR_ITEMS = 10
N_COLD_START_NEIGHBOURS = 3
N_SIMILAR_SESSIONS = 5
N_ITEM_CLUSTERS = 20
N_SESSION_CLUSTERS = 12


def _neighbours_sql(condition: str, k: int, extra_columns: str = "") -> str:
    return f"""
WITH {sql.VECTORS_CTE}, items AS (FROM vectors LEFT JOIN model_vocab USING (item_token) WHERE list_dot_product(v, v) > 0)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, neighbour_id))::INT AS rank,
    neighbour_id, {extra_columns} cosine
FROM (SELECT a.item_id, b.item_id AS neighbour_id, b.item_index::INT AS neighbour_index,
          list_cosine_similarity(a.v, b.v) AS cosine
      FROM items a JOIN items b ON a.item_id <> b.item_id WHERE {condition})
QUALIFY rank <= {k}"""


def similar_items_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vocabulary item's nearest neighbours in the full catalog by description embedding."""
    catalog = _load_catalog_vectors(
        spark, data_dir, build_item_slot_lookup(tables.vocabulary(spark, data_dir))
    )
    vocab_items_df = catalog.frame.filter(F.isnotnull("item_index"))
    return find_nearest_neighbours(
        vocab_items_df, catalog, N_SIMILAR_ITEMS
    ).withColumnRenamed("id", "item_id")


SIMILAR_ITEMS_SQL = _neighbours_sql("a.item_index IS NOT NULL", N_SIMILAR_ITEMS)


def cold_item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest vocabulary items to use as cold-start substitutes for each out-of-vocabulary item."""
    slot_lookup = build_item_slot_lookup(tables.vocabulary(spark, data_dir))
    catalog_df = _load_catalog_vectors(spark, data_dir, slot_lookup).frame
    vocab_items = compute_stats(catalog_df.filter(F.isnotnull("item_index")))
    neighbours_df = find_nearest_neighbours(
        catalog_df.filter(F.isnull("item_index")), vocab_items, N_COLD_START_NEIGHBOURS
    )
    indexed_df = lookup_join(
        neighbours_df,
        slot_lookup.narrowed(slot_lookup.frame.toDF("neighbour_id", "neighbour_index")),
        "neighbour_id",
    )
    return indexed_df.select(
        F.col("id").alias("item_id"),
        "rank",
        "neighbour_id",
        "neighbour_index",
        "cosine",
    )


COLD_ITEM_NEIGHBOURS_SQL = _neighbours_sql(
    "a.item_index IS NULL AND b.item_index IS NOT NULL",
    N_COLD_START_NEIGHBOURS,
    "neighbour_index,",
)


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each catalog item's approximate nearest neighbours by description embedding."""
    vectors_df = get_nonzero_vectors(tables.content(spark, data_dir))
    return find_approximate_cosine_neighbours(
        vectors_df, N_SIMILAR_ITEMS
    ).withColumnRenamed("id", "item_id")


def approx_similar_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours in latent space for each narrative with an in-vocabulary item."""
    vectors_df = _encode_session_means(spark, data_dir).toDF("id", "vector")
    return find_approximate_neighbours(
        vectors_df, N_SIMILAR_SESSIONS
    ).withColumnRenamed("id", "narrative_id")


def coviewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's most frequently co-viewed items, as a baseline for learned similarity."""
    return coviews.get_top_coviewed_items(
        build_narratives(filter_popular_clicks(tables.read_clicks(spark, data_dir))),
        N_SIMILAR_ITEMS,
    )


COVIEWED_ITEMS_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE}, {sql.NARRATIVES_CTE},
views AS (
    SELECT ({sql.SESSION_KEY_COLUMNS}) AS session, unnest(narrative)[2:]::BIGINT AS item_id, generate_subscripts(narrative, 1) AS place
    FROM narratives),
pairs AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_pairs
    FROM (SELECT session, item_id, place + unnest(range(-5, 6)) AS place FROM views) a
    JOIN views b USING (session, place)
    WHERE a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY n_pairs DESC, neighbour_id))::INT AS rank,
    neighbour_id, n_pairs
FROM pairs QUALIFY rank <= {N_SIMILAR_ITEMS}"""


def cluster_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog items by their L2-normalized description embeddings."""
    normalized_df = get_nonzero_vectors(tables.content(spark, data_dir)).withColumn(
        "vector", l2_normalize(F.col("vector"))
    )
    return (
        cluster_vectors(normalized_df, "vector", N_ITEM_CLUSTERS)
        .drop("vector")
        .withColumnRenamed("id", "item_id")
    )


def cluster_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster narratives by their latent mean."""
    return cluster_vectors(
        _encode_session_means(spark, data_dir), "mu", N_SESSION_CLUSTERS
    )


def _load_catalog_vectors(
    spark: SparkSession, data_dir: str, slot_lookup: Sized
) -> Sized:
    """Stage the catalog as ``id``, ``vector`` and ``item_index`` (null for out-of-vocabulary items)."""
    vectors_df = get_nonzero_vectors(tables.content(spark, data_dir))
    return stage(
        vectors_df.join(
            slot_lookup.join_side().withColumnRenamed("item_id", "id"), "id", "left"
        )
    )


def _encode_session_means(spark: SparkSession, data_dir: str) -> DataFrame:
    model, examples_df = load_model_and_examples(spark, data_dir)
    return model.encode(examples_df.filter(F.size("active") > 0)).select(
        "narrative_id", "mu"
    )
