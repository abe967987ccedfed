"""Queries for sessions, narratives, the train/test split and end-to-end dataset preparation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.limits import SEGMENT_EVENTS
from clickembed.operators import narratives, profiles, splits
from clickembed.operators.popularity import (
    join_clicks_to_items,
    filter_popular_clicks,
    get_popular_items,
)
from clickembed.operators.sessions import merge_segments, filter_by_min_length
from clickembed.plans import datasets
from clickembed.plans.audits import tokenize_with_validation
from clickembed.plans.rolling import WINDOW_DAYS, RollingDatasets
from clickembed.plans.session_table import SessionTable
from clickembed.queries import shared_sql as sql
from clickembed.queries import tables
from clickembed.queries.logs import CLICKS_WITH_LOCATIONS_SQL, MERGED_LOG_SQL
from clickembed.sources import datasets as storage
from clickembed.sources.folders import new_staging_path
from clickembed.sources.schemas import N_SEGMENTS, SEGMENT, SESSION_KEY
from clickembed.sources.staging import create_local_df

BACKFILL_START = "2024-04-01"
ROLLING_END_DATES = ("2024-05-28", "2024-05-29", "2024-05-30", "2024-05-31")

_SEGMENT_KEY = [*SESSION_KEY, SEGMENT, N_SEGMENTS]
_EVENT_ORDER_SQL = "ORDER BY " + ", ".join(
    f"{field} NULLS FIRST" for field in narratives.EVENT_ORDER
)
_EVENT_LIST_SQL = f"list(struct_pack(item_id, location_id, location_type, event_name) {_EVENT_ORDER_SQL})"


def prepare_monthly_datasets(
    spark: SparkSession, data_dir: str, *extra_logs: str
) -> tuple[datasets.Datasets, datasets.FunnelCounts]:
    log_paths = [tables.path(data_dir, name) for name in ("item_views", *extra_logs)]
    return datasets.publish_datasets(
        spark, tables.START, tables.END, log_paths, new_staging_path(spark, "datasets")
    )


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the month's datasets and return each stored session with its split and its tokens in that split."""
    outputs, _ = prepare_monthly_datasets(spark, data_dir)
    return outputs.sessions_with_sides()


SESSIONS_WITH_SIDES_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE}, {sql.NARRATIVES_CTE}, {sql.SPLIT_CLICKS_CTE}
SELECT {sql.SESSION_KEY_COLUMNS}, any_value(narrative) AS narrative, any_value(side) AS side,
    any_value(side_narrative) AS side_narrative
FROM (FROM narratives UNION ALL BY NAME FROM side_narratives) GROUP BY ALL"""


def backfill_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two months spanning a log schema change and return the stored vocabulary with item usage counts."""
    log_paths = [
        tables.path(data_dir, name) for name in ("item_views", "legacy_item_views")
    ]
    output_paths = datasets.DatasetPaths.under(new_staging_path(spark, "datasets"))
    outputs, _ = datasets.prepare_datasets(
        spark, BACKFILL_START, tables.END, log_paths, output_paths
    )
    return outputs.vocabulary_usage()


BACKFILLED_VOCABULARY_SQL = f"""
WITH clicks AS (
    FROM ({MERGED_LOG_SQL}) WHERE date BETWEEN DATE '{BACKFILL_START}' AND DATE '{tables.END}' AND item_id > 0),
{sql.POPULAR_CLICKS_CTE}, {sql.NARRATIVES_CTE}
SELECT item_token, item_index, count(session) AS n_tokens, count(DISTINCT session) AS n_narratives
FROM vocabulary
LEFT JOIN (SELECT ({sql.SESSION_KEY_COLUMNS}) AS session, unnest(narrative) AS item_token FROM narratives) USING (item_token)
GROUP BY ALL"""


def publish_rolling_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a four-week window for each of the month's last days and return item usage counts per version."""
    rolling_datasets = RollingDatasets(
        spark, new_staging_path(spark, "rolling-datasets")
    )
    for day in ROLLING_END_DATES:
        rolling_datasets.publish(day, WINDOW_DAYS, tables.path(data_dir, "item_views"))
    return rolling_datasets.vocabulary_history()


ROLLING_VOCABULARIES_SQL = " UNION ALL ".join(
    f"""(
WITH {sql.ITEM_EVENTS_CTE},
clicks AS (FROM item_events WHERE date > DATE '{day}' - {WINDOW_DAYS} AND date <= DATE '{day}' AND item_id > 0),
{sql.POPULAR_CLICKS_CTE}, {sql.NARRATIVES_CTE}, {sql.SPLIT_CLICKS_CTE},
tokens AS (
    SELECT ({sql.SESSION_KEY_COLUMNS}) AS session, 'all' AS side, unnest(narrative) AS item_token FROM narratives
    UNION ALL SELECT ({sql.SESSION_KEY_COLUMNS}), side, unnest(side_narrative) FROM side_narratives)
SELECT DATE '{day}' AS end_date, item_token, item_index, count(session) FILTER (side = 'all') AS n_tokens,
    count(DISTINCT session) FILTER (side = 'all') AS n_narratives,
    count(DISTINCT session) FILTER (side = 'train') AS n_train, count(DISTINCT session) FILTER (side = 'test') AS n_test
FROM vocabulary LEFT JOIN tokens USING (item_token) GROUP BY ALL)"""
    for day in ROLLING_END_DATES
)


def preparation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel counts of a preparation run without running it."""
    return profiles.preparation_counts(tables.read_clicks(spark, data_dir))


PREPARATION_COUNTS_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE}, {sql.NARRATIVES_CTE}, {sql.SPLIT_CLICKS_CTE}
SELECT (SELECT count(*) FROM audiences) AS n_items, (SELECT count(*) FROM popular) AS n_popular_items,
    (SELECT count(DISTINCT [visitor_id]) FROM popular_clicks) AS n_visitors,
    (SELECT count(*) FROM narratives) AS n_all,
    count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test
FROM side_narratives"""


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items before and after the popularity filter, and the visitors remaining after it."""
    return preparation_counts(spark, data_dir).select(
        "n_items", "n_popular_items", "n_visitors"
    )


FUNNEL_COUNTS_SQL = (
    f"SELECT n_items, n_popular_items, n_visitors FROM ({PREPARATION_COUNTS_SQL})"
)


def output_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the month's datasets and return the size of each of the four outputs, as counted during the write."""
    _, funnel = prepare_monthly_datasets(spark, data_dir)
    sizes = {
        "vocabulary": funnel.n_popular_items,
        "all": funnel.n_all,
        "train": funnel.n_train,
        "test": funnel.n_test,
    }
    return create_local_df(spark, list(sizes.items()), "output string, n_rows bigint")


OUTPUT_COUNTS_SQL = f"""
SELECT unnest(['vocabulary', 'all', 'train', 'test']) AS output,
    unnest([n_popular_items, n_all, n_train, n_test]) AS n_rows
FROM ({PREPARATION_COUNTS_SQL})"""


def collect_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the month's item events and all location events in viewing order, one row per session segment."""
    sessions = narratives.session_events(
        tables.read_clicks(spark, data_dir, with_locations=True)
    )
    return storage.with_segment_numbers(sessions).select(*_SEGMENT_KEY, "events")


_TOKENIZED_CLICKS_SQL = f"""(
    SELECT *, CASE WHEN {sql.IS_ITEM_VIEW} THEN 't' || item_id
                   WHEN {sql.IS_LOCATION_VIEW} THEN lower(location_type) || ';l' || location_id END AS token
    FROM ({CLICKS_WITH_LOCATIONS_SQL}))"""
_NARRATIVE_SQL = (
    f"coalesce(list(token {_EVENT_ORDER_SQL}) FILTER (token IS NOT NULL), [])"
)
_MIXED_SEGMENTS_SQL = f"""(
    SELECT {sql.SESSION_KEY_COLUMNS}, segment, n_segments, {_EVENT_LIST_SQL} AS events, {_NARRATIVE_SQL} AS narrative, n_tokens
    FROM (SELECT *, (row_number() OVER (session {_EVENT_ORDER_SQL}) - 1) // {SEGMENT_EVENTS.default} AS segment,
              ceil(count(*) OVER session / {SEGMENT_EVENTS.default})::BIGINT AS n_segments,
              count(token) OVER session AS n_tokens
          FROM {_TOKENIZED_CLICKS_SQL} WINDOW session AS (PARTITION BY {sql.SESSION_KEY_COLUMNS}))
    GROUP BY ALL)"""

SESSION_EVENTS_SQL = (
    f"SELECT * EXCLUDE (narrative, n_tokens) FROM {_MIXED_SEGMENTS_SQL}"
)


def tokenize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item and location tokens of each session segment, with no minimum length filter."""
    sessions = narratives.session_events(
        tables.read_clicks(spark, data_dir, with_locations=True)
    )
    return storage.with_segment_numbers(narratives.with_narrative(sessions)).select(
        *_SEGMENT_KEY, "narrative"
    )


SESSION_TOKENS_SQL = f"SELECT * EXCLUDE (events, n_tokens) FROM {_MIXED_SEGMENTS_SQL}"


def tokenize_logs_strictly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize both raw logs and return the long narratives plus the sessions rejected for a missing view payload."""
    log_paths = [
        tables.path(data_dir, name) for name in ("item_views", "location_views")
    ]
    valid_df, rejected_df = tokenize_with_validation(
        spark, log_paths, new_staging_path(spark, "strict-narratives")
    )
    valid_df = merge_segments(valid_df, "narrative").withColumn(
        "n_violations", F.lit(0)
    )
    return rejected_df.unionByName(valid_df, allowMissingColumns=True)


STRICT_NARRATIVES_SQL = f"""
WITH {sql.ITEM_EVENTS_CTE}, {sql.LOCATION_EVENTS_CTE},
judged AS (
    SELECT *,
        CASE WHEN {sql.IS_ITEM_VIEW} THEN 't' || item_id
             WHEN {sql.IS_LOCATION_VIEW} THEN lower(location_type) || ';l' || location_id END AS token,
        CASE WHEN {sql.IS_ITEM_VIEW} AND item_id IS NULL THEN 'missing_item_id'
             WHEN {sql.IS_LOCATION_VIEW} AND location_type IS NULL THEN 'missing_location_type'
             WHEN {sql.IS_LOCATION_VIEW} AND location_id IS NULL THEN 'missing_location_id' END AS violation
    FROM (FROM item_events UNION ALL FROM location_events))
SELECT {sql.SESSION_KEY_COLUMNS}, count(violation) AS n_violations,
    first(violation {_EVENT_ORDER_SQL}) FILTER (violation IS NOT NULL) AS error,
    if(n_violations = 0, {_NARRATIVE_SQL}, NULL) AS narrative
FROM judged GROUP BY {sql.SESSION_KEY_COLUMNS} HAVING n_violations > 0 OR count(token) >= 20"""


def filter_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived narratives that meet the minimum length for training."""
    return filter_by_min_length(
        tables.read_archived_narratives(spark, data_dir), narratives.MIN_TOKENS
    )


LONG_NARRATIVES_SQL = "SELECT * FROM archived_narratives WHERE len(narrative) >= 20"


def build_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the events and tokens of each long session, using only clicks on popular items."""
    stored_df = _round_trip_narratives(
        narratives.build_narratives(
            filter_popular_clicks(tables.read_clicks(spark, data_dir))
        )
    )
    return merge_segments(stored_df, "events", "narrative")


NARRATIVES_WITH_EVENTS_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE}
SELECT {sql.SESSION_KEY_COLUMNS}, {_EVENT_LIST_SQL} AS events, {sql.TOKEN_LIST_EXPR} FILTER ({sql.IS_ITEM_VIEW}) AS narrative
FROM popular_clicks GROUP BY ALL HAVING len(narrative) >= 20"""


def build_mixed_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build narratives of interleaved item and location tokens for long sessions, with no popularity filter."""
    mixed_df = narratives.build_narratives(
        tables.read_clicks(spark, data_dir, with_locations=True)
    )
    with_counts_df = mixed_df.withColumn("n_events", F.size("events").cast("long"))
    return merge_segments(
        with_counts_df, "narrative", n_events=F.sum("n_events")
    ).select(*SESSION_KEY, "n_events", "narrative")


MIXED_NARRATIVES_SQL = f"""
SELECT {sql.SESSION_KEY_COLUMNS}, count(*) AS n_events, {_NARRATIVE_SQL} AS narrative
FROM {_TOKENIZED_CLICKS_SQL} GROUP BY ALL HAVING count(token) >= 20"""


def write_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mixed narratives with their nested item and location events, and read them back one row per segment."""
    stored_df = _round_trip_narratives(
        narratives.build_narratives(
            tables.read_clicks(spark, data_dir, with_locations=True)
        )
    )
    return storage.with_segment_numbers(stored_df).select(
        *_SEGMENT_KEY, "events", "narrative"
    )


MIXED_NARRATIVES_WITH_EVENTS_SQL = (
    f"SELECT * EXCLUDE (n_tokens) FROM {_MIXED_SEGMENTS_SQL} WHERE n_tokens >= 20"
)


def upsert_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a session table from an initial load followed by daily upserts, and return its narratives."""
    session_table = SessionTable(spark, new_staging_path(spark, "session-table"))
    item_log = tables.read_logs(spark, data_dir, "item_views")
    for day in ROLLING_END_DATES:
        session_table.merge_days(item_log, tables.START, day)
    return session_table.narratives().drop("last_seen")


DATED_SESSIONS_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT {sql.SESSION_KEY_COLUMNS}, {sql.TOKEN_LIST_EXPR} AS narrative, min(date) AS first_date, max(date) AS last_date
FROM clicks WHERE {sql.IS_ITEM_VIEW} GROUP BY ALL"""


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's distinct visitors and items."""
    return splits.get_distinct_entities(tables.read_clicks(spark, data_dir))


DISTINCT_ENTITIES_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT 'visitor' AS role, visitor_id AS entity FROM clicks UNION SELECT 'item', item_id::VARCHAR FROM clicks"""


def split_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test assignment of every visitor and item."""
    return splits.assign_entity_splits(tables.read_clicks(spark, data_dir))


ENTITY_SIDES_SQL = f"""
SELECT *, {sql.side("role", "entity")} AS side FROM ({DISTINCT_ENTITIES_SQL}) WHERE entity IS NOT NULL"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write popular-item clicks as train, test or dropped; return each visitor-item pair's click count and outcome."""
    clicks = tables.read_clicks(spark, data_dir)
    split = splits.Split()
    popular_items = get_popular_items(clicks)
    labeled_items = popular_items.narrowed(
        popular_items.frame.withColumn(
            "item_side", split.side("item", F.col("item_id"))
        )
    )
    labeled_clicks = splits.with_split_columns(
        join_clicks_to_items(clicks, labeled_items), split
    ).drop("outcome", "n_visitors")
    stored_df = datasets.write_split_clicks(
        labeled_clicks, new_staging_path(spark, "split-clicks"), split
    )
    key_cols = ["visitor_id", "item_id"]
    split_cols = ["visitor_side", "item_side", "outcome"]
    return (
        stored_df.groupBy(*key_cols, *split_cols)
        .agg(F.count("*").alias("n_clicks"))
        .select(*key_cols, "n_clicks", *split_cols)
    )


SPLIT_OUTCOMES_SQL = f"""
WITH {sql.CLICKS_CTE}, {sql.POPULAR_CLICKS_CTE}, {sql.SPLIT_CLICKS_CTE}
SELECT visitor_id, item_id, count(*) AS n_clicks, visitor_side, item_side,
    if(visitor_side = item_side, item_side, 'dropped') AS outcome
FROM sided_clicks GROUP BY ALL"""


def _round_trip_narratives(narratives_df: DataFrame) -> DataFrame:
    staging_dir = new_staging_path(narratives_df.sparkSession, "narratives")
    storage.write_narratives(narratives_df, staging_dir)
    return storage.read_narratives(
        narratives_df.sparkSession,
        staging_dir,
        segmented=SEGMENT in narratives_df.columns,
    )
