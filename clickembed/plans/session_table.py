"""A session table that is updated incrementally by upserting each batch of clicks.

Each session has one *head* row, which is rewritten by every batch that extends the session. Once a session exceeds the
segment limit, its views move into *part* rows, bucketed by the hour of their timestamp, and the head only lists the
parts. Hours never overlap, so parts need no sorting on read, and a batch rewrites only the hours it adds views to,
including late-arriving ones. The cost of a batch is therefore independent of a session's history, even for crawlers.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickembed.functions.draws import hash_bucket
from clickembed.functions.tokens import is_item_view, item_token
from clickembed.limits import SEGMENT_EVENTS
from clickembed.operators.clicks import DateLike, parse_date, clean_clicks
from clickembed.operators.joins import lookup_join, shuffle_join
from clickembed.operators.sessions import (
    collect_segments,
    collect_unsegmented_sessions,
    merge_segments,
    filter_by_min_length,
    session_key_struct,
)
from clickembed.sources.datasets import with_segment_numbers
from clickembed.sources.schemas import (
    N_SEGMENTS,
    SEGMENT,
    SESSION_KEY_SCHEMA,
    SESSION_KEY,
)
from clickembed.sources.staging import Sized, stage
from clickembed.sources.upsert_table import Upsert, UpsertTable

# Keep the timestamp so that late-arriving views can be ordered among the stored ones.
VIEW_FIELDS = ["timestamp", "item_id", "date"]

# ``part`` is null for head rows, and ``parts`` is set only on the head row of an oversized session.
_PART_TYPE = "struct<hour: bigint, segment: bigint>"
_SCHEMA = (
    f"{SESSION_KEY_SCHEMA}, part {_PART_TYPE}, parts array<{_PART_TYPE}>, "
    "events array<struct<timestamp: timestamp_ntz, item_id: bigint, date: date>>"
)

# Views with a null timestamp sort first.
_NULL_HOUR_SENTINEL = -(1 << 62)

# Number of hash buckets per segment's worth of incoming views, used to detect oversized sessions.
_BUCKETS_PER_SEGMENT = 8


class SessionTable:
    """All sessions with at least one item view. Short sessions are kept because later batches may extend them."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark,
            path,
            [*SESSION_KEY, "part"],
            _SCHEMA,
            recency="array_max(events.date)",
        )

    def merge(self, version: int, clicks: DataFrame) -> None:
        """Upsert a batch of clicks, inserting new sessions and extending existing ones.

        A version that has already been merged is skipped. ``clicks`` is scanned only once.
        """
        if not (upsert := self._table.begin(version)):
            return
        new_views = stage(
            clicks.filter(is_item_view()).select(*SESSION_KEY, *VIEW_FIELDS)
        )
        stored_df = upsert.take(_as_head_rows(new_views.frame))
        views = _with_session_key(
            new_views.frame.unionByName(
                _explode_views(stored_df.filter(F.isnull("part")))
            )
        )
        oversized_sessions = _find_oversized_sessions(
            views, _with_session_key(stored_df), new_views.rows
        )
        short_session_views = (
            lookup_join(views, oversized_sessions, "session", "left_anti")
            if oversized_sessions.rows
            else views
        )
        # Repartition before aggregating: most sessions have few views, which are smaller to shuffle as rows than as lists.
        updates_df = _as_head_rows(
            collect_unsegmented_sessions(
                short_session_views.drop("session").repartition(*SESSION_KEY),
                VIEW_FIELDS,
            )
        )
        if oversized_sessions.rows:
            updates_df = updates_df.unionByName(
                _merge_views_into_parts(
                    upsert,
                    lookup_join(views, oversized_sessions, "session", "left_semi"),
                    stored_df,
                )
            )
        upsert.commit(updates_df)

    def merge_days(
        self, item_log: DataFrame, first_day: DateLike, last_day: DateLike
    ) -> None:
        """Update the table through ``last_day``, reading only the days of the log that have not been merged yet.

        An empty table starts at ``first_day``. Missed days are backfilled, never skipped.
        """
        last_version = self._table.last_version()
        start = (
            first_day
            if last_version is None
            else date.fromordinal(last_version) + timedelta(days=1)
        )
        self.merge(
            parse_date(last_day).toordinal(), clean_clicks(item_log, start, last_day)
        )

    def sessions(self, session_keys: DataFrame | None = None) -> DataFrame:
        """Return the session key and ordered ``events`` per segment, optionally filtered to ``session_keys``."""
        if session_keys is None:
            return self._in_segments(
                _with_session_key(self._table.read()), has_all_parts=True
            )
        staged_keys = stage(
            session_keys.select(session_key_struct().alias("session")).distinct()
        )
        stored_df = _with_session_key(
            self._table.lookup(_as_head_rows(staged_keys.frame.select("session.*")))
        )
        return self._in_segments(
            stored_df.join(staged_keys.join_side(), "session", "left_semi")
        )

    def narratives(
        self, min_tokens: int = 1, session_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per session with its key, ``narrative``, ``first_date``, ``last_date`` and ``last_seen``."""
        return _sessions_to_narratives(self.sessions(session_keys), min_tokens)

    def last_merged_narratives(self, min_tokens: int = 1) -> DataFrame:
        """Return :meth:`narratives` for the sessions written by the latest merge, without searching the table for them."""
        return _sessions_to_narratives(
            self._in_segments(_with_session_key(self._table.last_written())), min_tokens
        )

    def _in_segments(
        self, stored_df: DataFrame, has_all_parts: bool = False
    ) -> DataFrame:
        unsegmented_df = stored_df.filter(F.isnull("part") & F.isnull("parts")).select(
            *SESSION_KEY, "events"
        )
        segment_cols = F.posexplode("parts").alias(SEGMENT, "part"), F.size(
            "parts"
        ).alias(N_SEGMENTS)
        part_index = stage(
            stored_df.filter(F.isnotnull("parts")).select("session", *segment_cols)
        )
        if not part_index.rows:
            return unsegmented_df
        parts_df = (
            stored_df
            if has_all_parts
            else _with_session_key(
                self._table.lookup(part_index.frame.select("session.*", "part"))
            )
        )
        segments_df = parts_df.join(part_index.join_side(), ["session", "part"])
        return with_segment_numbers(unsegmented_df).unionByName(
            segments_df.select(*SESSION_KEY, "events", SEGMENT, N_SEGMENTS)
        )


def _sessions_to_narratives(sessions: DataFrame, min_tokens: int) -> DataFrame:
    segments_df = filter_by_min_length(sessions, min_tokens, "events").withColumns(
        {
            "narrative": F.transform("events.item_id", item_token),
            "first_date": F.array_min("events.date"),
            "last_date": F.array_max("events.date"),
            "last_seen": F.array_max("events.timestamp"),
        }
    )
    time_range_aggs = {
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
        "last_seen": F.max("last_seen"),
    }
    return merge_segments(segments_df, "narrative", **time_range_aggs)


def _find_oversized_sessions(
    views: DataFrame, stored_df: DataFrame, n_new_views: int
) -> Sized:
    """Return the keys of sessions that already have parts or whose views no longer fit in a head row.

    Views are first counted per hash bucket, since only a bucket over the limit can contain a session over the limit.
    """
    segment_limit = SEGMENT_EVENTS.of(views.sparkSession)
    views = views.withColumn(
        "bucket",
        hash_bucket(
            1 + _BUCKETS_PER_SEGMENT * n_new_views // segment_limit, *SESSION_KEY
        ),
    )
    oversized_buckets = stage(
        views.groupBy("bucket").count().filter(F.col("count") > segment_limit)
    )
    candidate_views = (
        lookup_join(views, oversized_buckets, "bucket", "left_semi")
        if oversized_buckets.rows
        else views.limit(0)
    )
    over_limit_df = (
        candidate_views.groupBy(*SESSION_KEY)
        .count()
        .filter(F.col("count") > segment_limit)
    )
    already_split_df = stored_df.filter(F.isnotnull("part") | F.isnotnull("parts"))
    return stage(
        _with_session_key(over_limit_df)
        .select("session")
        .union(already_split_df.select("session"))
        .distinct()
    )


def _merge_views_into_parts(
    upsert: Upsert, views: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Merge ``views`` into the hourly parts of oversized sessions and return the rows to upsert.

    The result contains the rebuilt parts, their head rows, and any other parts fetched by ``upsert.take``, unchanged.
    """
    hour = F.floor(
        F.timestamp_diff(
            "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "timestamp"
        )
        / 3600
    )
    views = views.drop("session").withColumn(
        "hour", F.coalesce(hour, F.lit(_NULL_HOUR_SENTINEL))
    )
    affected_hours = stage(views.select(_session_hour_key("hour")).distinct())

    def join_affected_hours(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df.select("*", _session_hour_key("part.hour")),
            affected_hours,
            "period",
            how,
        ).drop("period")

    stored_part_keys = stored_df.select(*SESSION_KEY, F.explode("parts").alias("part"))
    fetched_parts = stored_df.filter(F.isnotnull("part")).unionByName(
        upsert.take(join_affected_hours(stored_part_keys, "left_semi"))
    )
    affected_parts = join_affected_hours(fetched_parts, "left_semi")
    segments_df = collect_segments(
        views.unionByName(_explode_views(affected_parts, "part.hour")),
        VIEW_FIELDS,
        within=["hour"],
    )
    rebuilt_parts = segments_df.select(
        session_key_struct().alias("session"),
        F.struct("hour", SEGMENT).alias("part"),
        "events",
    )
    # If the segment limit was raised, an hour may need fewer parts than before. Keep the surplus parts with no events.
    rebuilt_parts = shuffle_join(
        rebuilt_parts,
        _with_session_key(affected_parts).select("session", "part"),
        ["session", "part"],
        "full",
    )
    rebuilt_parts = rebuilt_parts.select(
        "session.*", "part", F.coalesce("events", F.array()).alias("events")
    )

    head_rows = stored_part_keys.union(rebuilt_parts.drop("events")).groupBy(
        *SESSION_KEY
    )
    head_rows = head_rows.agg(F.sort_array(F.collect_set("part")).alias("parts"))
    unchanged_rows = join_affected_hours(fetched_parts, "left_anti").unionByName(
        upsert.take(rebuilt_parts)
    )
    return unchanged_rows.unionByName(
        rebuilt_parts, allowMissingColumns=True
    ).unionByName(head_rows, allowMissingColumns=True)


def _session_hour_key(hour_col: str) -> Column:
    return F.struct(*SESSION_KEY, F.col(hour_col).alias("hour")).alias("period")


def _with_session_key(df: DataFrame) -> DataFrame:
    return df.withColumn("session", session_key_struct())


def _as_head_rows(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "part": F.lit(None).cast(_PART_TYPE),
            "parts": F.lit(None).cast(f"array<{_PART_TYPE}>"),
        }
    )


def _explode_views(stored_df: DataFrame, *extra_cols: str) -> DataFrame:
    return stored_df.select(*SESSION_KEY, *extra_cols, F.inline("events"))
