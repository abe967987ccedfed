"""Exact and approximate statistics for choosing thresholds and training windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.operators import profiles, sketches
from clickembed.operators.popularity import MIN_VISITORS, filter_popular_clicks
from clickembed.plans.summaries import write_daily_summaries
from clickembed.queries import shared_sql as sql
from clickembed.queries import tables
from clickembed.sources.folders import new_staging_path

VISITOR_THRESHOLDS = [1, 10, 100, 500, 1000, 5000]
PERMILLES = [500, 900, 990, 999]


def popularity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vocabulary size and narrative count at each popularity threshold."""
    return profiles.popularity_threshold_sweep(
        tables.read_clicks(spark, data_dir), VISITOR_THRESHOLDS
    )


POPULARITY_SWEEP_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE},
levels AS (SELECT unnest({VISITOR_THRESHOLDS}) AS min_visitors),
passing AS (FROM levels JOIN audiences ON n_visitors >= min_visitors),
lengths AS (
    SELECT min_visitors, count(*) AS length FROM clicks JOIN passing USING (item_id) WHERE {sql.IS_ITEM_VIEW}
    GROUP BY min_visitors, {sql.SESSION_KEY_COLUMNS} HAVING length >= 20)
SELECT min_visitors, count(item_id) AS n_items, coalesce(sum(n_clicks), 0)::BIGINT AS n_clicks,
    count(length) AS n_narratives, coalesce(sum(length), 0)::BIGINT AS n_tokens
FROM (FROM levels UNION ALL BY NAME FROM passing UNION ALL BY NAME FROM lengths) GROUP BY min_visitors"""


def session_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and token share retained at each minimum narrative length."""
    return profiles.session_length_profile(
        filter_popular_clicks(tables.read_clicks(spark, data_dir))
    )


SESSION_LENGTH_PROFILE_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE},
lengths AS (SELECT count(*) AS n_tokens FROM popular_clicks WHERE {sql.IS_ITEM_VIEW} GROUP BY {sql.SESSION_KEY_COLUMNS})
SELECT n_tokens, count(*) AS n_sessions, (sum(count(*)) OVER longer)::BIGINT AS sessions_kept,
    sum(sum(n_tokens)) OVER longer / sum(sum(n_tokens)) OVER () AS token_share
FROM lengths GROUP BY n_tokens WINDOW longer AS (ORDER BY n_tokens DESC)"""


def approx_visitors_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per item and flag the items likely to qualify for the vocabulary."""
    visitor_counts_df = sketches.estimate_item_visitors(
        tables.read_clicks(spark, data_dir)
    )
    return visitor_counts_df.withColumn(
        "is_popular", F.col("est_visitors") >= MIN_VISITORS
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries and use them to estimate distinct visitors per item over a rolling 7-day window."""
    daily_summaries = write_daily_summaries(
        tables.read_clicks(spark, data_dir), new_staging_path(spark, "daily-summaries")
    )
    return sketches.estimate_rolling_visitors(daily_summaries, tables.START, tables.END)


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length quantiles per platform."""
    return sketches.estimate_session_length_quantiles(
        tables.read_clicks(spark, data_dir), PERMILLES
    )
