"""Queries that read, clean and audit the raw event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.tokens import item_token, location_token
from clickembed.operators import validation
from clickembed.operators.clicks import (
    project_click_columns,
    between_dates,
    flatten_log,
    extract_item_clicks,
    extract_location_clicks,
)
from clickembed.plans.audits import audit_events
from clickembed.queries import shared_sql as sql
from clickembed.queries import tables
from clickembed.sources.folders import new_staging_path


def load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reporting month's item views as flattened click rows."""
    return tables.read_clicks(spark, data_dir)


CLICKS_SQL = f"WITH {sql.CLICKS_CTE} SELECT * FROM clicks"


def load_clicks_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the reporting month's item views with valid location views from all dates."""
    return tables.read_clicks(spark, data_dir, with_locations=True)


CLICKS_WITH_LOCATIONS_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.LOCATION_EVENTS_CTE} SELECT * FROM clicks UNION ALL SELECT * FROM location_clicks"""


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current and legacy item logs as one flattened table with a merged schema."""
    envelope_cols = [
        "timestamp",
        "platform",
        "tracker_version",
        "visitor_id",
        "session_id",
        "locale_code",
        "date",
    ]
    events_df = flatten_log(
        tables.read_logs(spark, data_dir, "item_views", "legacy_item_views")
    )
    return events_df.select(*envelope_cols, "event_name", "item_id", "referrer")


MERGED_LOG_SQL = """
SELECT timestamp, platform, tracker_version, visitor_id, session_id, locale_code, date, event_name, item_id, referrer
FROM (SELECT unnest(event_properties), unnest(header), unnest("user"), * FROM item_views
      UNION ALL BY NAME
      SELECT unnest(event_properties), unnest(header), unnest("user"), * FROM legacy_item_views)"""


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the item log's nested fields into top-level columns, keeping every row."""
    return flatten_log(tables.read_logs(spark, data_dir, "item_views"))


FLAT_EVENTS_SQL = f"SELECT item_id, {sql.ENVELOPE_COLUMNS} FROM item_views"


def pad_location_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the unfiltered item log onto the click schema, filling the location columns with typed nulls."""
    return project_click_columns(tables.read_logs(spark, data_dir, "item_views"))


PADDED_EVENTS_SQL = f"WITH {sql.ITEM_EVENTS_CTE} SELECT * FROM item_events"


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the item log to the reporting month, keeping invalid rows."""
    return between_dates(
        pad_location_columns(spark, data_dir), tables.START, tables.END
    )


EVENTS_OF_MONTH_SQL = f"{PADDED_EVENTS_SQL} WHERE {sql.IN_MONTH}"


def filter_valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item log rows with a positive item ID, across all dates."""
    return extract_item_clicks(tables.read_logs(spark, data_dir, "item_views"))


VALID_ITEM_EVENTS_SQL = f"{PADDED_EVENTS_SQL} WHERE item_id > 0"


def filter_valid_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location log rows where both the location type and ID are non-null."""
    return extract_location_clicks(tables.read_logs(spark, data_dir, "location_views"))


VALID_LOCATION_EVENTS_SQL = (
    f"WITH {sql.LOCATION_EVENTS_CTE} SELECT * FROM location_clicks"
)


def union_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid rows of both logs across all dates, as the batch equivalent of the click stream."""
    return filter_valid_items(spark, data_dir).unionByName(
        filter_valid_locations(spark, data_dir)
    )


ALL_VALID_EVENTS_SQL = (
    f"({VALID_ITEM_EVENTS_SQL}) UNION ALL ({VALID_LOCATION_EVENTS_SQL})"
)


def item_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token and click count of each item clicked in the reporting month."""
    click_counts_df = (
        tables.read_clicks(spark, data_dir)
        .groupBy("item_id")
        .agg(F.count("*").alias("n_clicks"))
    )
    return click_counts_df.withColumn("token", item_token(F.col("item_id")))


ITEM_TOKENS_SQL = f"""
WITH {sql.CLICKS_CTE} SELECT item_id, count(*) AS n_clicks, 't' || item_id AS token FROM clicks GROUP BY item_id"""


def location_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token and click count per raw location type and ID; case variants share a token."""
    grouped_locations = filter_valid_locations(spark, data_dir).groupBy(
        "location_type", "location_id"
    )
    token_col = location_token(F.col("location_type"), F.col("location_id"))
    return grouped_locations.agg(F.count("*").alias("n_clicks")).withColumn(
        "token", token_col
    )


LOCATION_TOKENS_SQL = f"""
WITH {sql.LOCATION_EVENTS_CTE}
SELECT location_type, location_id, count(*) AS n_clicks, lower(location_type) || ';l' || location_id AS token
FROM location_clicks GROUP BY location_type, location_id"""


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per log, date and validation result, and quarantine rows that cannot be tokenized."""
    log_paths = {
        name: tables.path(data_dir, name) for name in ("item_views", "location_views")
    }
    return audit_events(
        spark, log_paths, new_staging_path(spark, "untokenizable-events")
    )


EVENT_VERDICTS_SQL = f"""
WITH {sql.ITEM_EVENTS_CTE}, {sql.LOCATION_EVENTS_CTE}
SELECT log_name, date,
    CASE WHEN {sql.IS_ITEM_VIEW} THEN if(item_id IS NULL, 'missing_item_id', 'ok')
         WHEN {sql.IS_LOCATION_VIEW} AND location_type IS NULL THEN 'missing_location_type'
         WHEN {sql.IS_LOCATION_VIEW} THEN if(location_id IS NULL, 'missing_location_id', 'ok')
         ELSE 'ignored' END AS verdict,
    count(*) AS n_rows
FROM (SELECT 'item_views' AS log_name, * FROM item_events UNION ALL SELECT 'location_views', * FROM location_events)
GROUP BY ALL"""


def daily_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the item log per day and platform."""
    return validation.compute_daily_log_quality(
        project_click_columns(tables.read_logs(spark, data_dir, "item_views"))
    )


DAILY_LOG_QUALITY_SQL = f"""
WITH {sql.ITEM_EVENTS_CTE}
SELECT date, platform, count(*) AS n_rows,
    count(*) FILTER (item_id IS NULL OR item_id <= 0) AS n_bad_item,
    count(*) FILTER (visitor_id IS NULL OR session_id IS NULL) AS n_no_session,
    count(*) FILTER (({sql.IS_ITEM_VIEW}) IS NOT TRUE) AS n_other_name,
    count(*) FILTER (timestamp IS NULL) AS n_no_time,
    count(*) FILTER (timestamp::DATE < date) AS n_late,
    count(*) - count(DISTINCT (timestamp, visitor_id, session_id, locale_code, event_name, item_id)) AS n_repeats
FROM item_events GROUP BY ALL"""
