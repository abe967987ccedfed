"""Queries that run a streaming job over all available log data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from clickembed.queries import shared_sql as sql
from clickembed.queries import tables
from clickembed.queries.logs import ALL_VALID_EVENTS_SQL
from clickembed.sources.folders import new_staging_path
from clickembed.streaming.clicks import ingest_clicks, read_clicks
from clickembed.streaming.coverage import get_coverage_table, track_coverage
from clickembed.streaming.popularity import read_popular_items, track_popular_items
from clickembed.streaming.runtime import StreamOptions, read_click_stream
from clickembed.streaming.sessions import (
    embed_sessions,
    grow_narratives,
    get_narratives_table,
    get_session_embeddings_table,
)


def stream_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the item and location logs and return the resulting click table."""
    table_path, options = _new_stream_target(spark)
    log_paths = [
        tables.path(data_dir, name) for name in ("item_views", "location_views")
    ]
    ingest_clicks(spark, *log_paths, table_path, options).awaitTermination()
    return read_clicks(spark, table_path)


INGESTED_CLICKS_SQL = ALL_VALID_EVENTS_SQL


def stream_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that qualify for the vocabulary and the date each reached the popularity threshold."""
    table_path, options = _new_stream_target(spark)
    track_popular_items(
        _clicks(spark, data_dir, options), table_path, options
    ).awaitTermination()
    return read_popular_items(spark, table_path)


POPULAR_SINCE_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT item_id, count(*) AS n_visitors, list(first_date ORDER BY first_date)[500] AS reached_on
FROM (SELECT item_id, min(date) AS first_date FROM clicks WHERE visitor_id IS NOT NULL GROUP BY item_id, visitor_id)
GROUP BY item_id HAVING n_visitors >= 500"""


def stream_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narratives of sessions that meet the minimum length for training."""
    table_path, options = _new_stream_target(spark)
    grow_narratives(
        _clicks(spark, data_dir, options), table_path, options
    ).awaitTermination()
    return get_narratives_table(spark, table_path).read()


LONG_SESSIONS_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT {sql.SESSION_KEY_COLUMNS}, {sql.TOKEN_LIST_EXPR} AS narrative, max(timestamp) AS last_seen
FROM clicks WHERE {sql.IS_ITEM_VIEW} GROUP BY ALL HAVING count(*) >= 20"""


def stream_vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly share of clicks on items outside the saved model's vocabulary."""
    table_path, options = _new_stream_target(spark)
    vocabulary = tables.vocabulary(spark, data_dir)
    track_coverage(
        _clicks(spark, data_dir, options), vocabulary, table_path, options
    ).awaitTermination()
    return get_coverage_table(spark, table_path).read()


HOURLY_COVERAGE_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT date_trunc('hour', timestamp) AS hour_start, count(*) AS n_clicks,
    count(*) FILTER (item_index IS NULL) AS n_unknown, n_unknown / n_clicks AS unknown_share
FROM clicks LEFT JOIN model_vocab ON item_token = 't' || item_id WHERE timestamp IS NOT NULL GROUP BY 1"""


def stream_session_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest latent mean of each session that meets the minimum length."""
    table_path, options = _new_stream_target(spark)
    embed_sessions(
        _clicks(spark, data_dir, options),
        tables.model(spark, data_dir),
        table_path,
        options,
    ).awaitTermination()
    return get_session_embeddings_table(spark, table_path).read()


SESSION_EMBEDDINGS_SQL = f"""
WITH {sql.SESSION_EXAMPLES_CTE}, {sql.ENCODED_CTE} SELECT {sql.SESSION_KEY_COLUMNS}, n_tokens, mu FROM examples JOIN encoded USING (id)"""


def _new_stream_target(spark: SparkSession) -> tuple[str, StreamOptions]:
    staging_path = new_staging_path(spark, "stream")
    return f"{staging_path}/table", StreamOptions(f"{staging_path}/checkpoint")


def _clicks(spark: SparkSession, data_dir: str, options: StreamOptions) -> DataFrame:
    return read_click_stream(
        spark, tables.path(data_dir, "item_views"), tables.START, tables.END, options
    )
