"""Group clicks into ordered sessions with bounded memory per task.

A crawler, or the null key shared by all anonymous traffic, can account for a large part of a log. Sessions are
therefore split into *segments* of a fixed number of events, each a row with its ``segment`` number and the session's
``n_segments``; all but the largest sessions have just one. Stored datasets always have both columns. An in-memory
DataFrame may omit them when every session has one segment, in which case these operators skip segment handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickembed.functions.vectors import concat_arrays_ordered_by
from clickembed.limits import SEGMENT_EVENTS
from clickembed.operators.joins import lookup_join
from clickembed.sources.datasets import with_segment_numbers
from clickembed.sources.schemas import N_SEGMENTS, SEGMENT, SESSION_KEY
from clickembed.sources.staging import Sized, materialise, stage

# The session key with its most selective column first. Spark uses sort-based aggregation to collect
# lists, and that sort is fast only if the first column has high cardinality.
GROUPING_KEY = ["visitor_id", "session_id", "platform", "locale_code"]


def session_key_struct() -> Column:
    """Return the session key as a struct, for use as a null-safe join key that matches ``groupBy`` semantics."""
    return F.struct(*SESSION_KEY)


def count_session_clicks(clicks: DataFrame, *group_columns: str) -> DataFrame:
    """Return the ``count`` of clicks per ``session_hash`` and any session key columns in ``group_columns``."""
    return clicks.groupBy(
        F.xxhash64(*SESSION_KEY).alias("session_hash"), *group_columns
    ).count()


def collect_sessions(
    clicks: DataFrame,
    fields: Sequence[str],
    min_events: int = 1,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Collect each session's ``events`` as structs of ``fields``, sorted by those fields with nulls first.

    A first pass counts clicks per session key hash, unless ``counts`` is given. The counts identify oversized
    sessions and avoid collecting the many that are shorter than ``min_events``. A hash collision can let a
    short session through, so apply :func:`filter_by_min_length` afterwards to enforce an exact minimum.
    """
    if counts is None:
        counts = count_session_clicks(clicks)
    else:
        counts = counts.groupBy("session_hash").agg(F.sum("count").alias("count"))
    clicks = clicks.select(
        F.xxhash64(*SESSION_KEY).alias("session_hash"), *SESSION_KEY, *fields
    )
    is_oversized = F.col("count") > SEGMENT_EVENTS.of(clicks.sparkSession)
    size_filter = F.col("count") >= min_events if min_events > 1 else is_oversized
    session_sizes = stage(
        counts.filter(size_filter), oversized=F.count_if(is_oversized)
    )

    def filter_and_collect(df: DataFrame) -> DataFrame:
        if min_events <= 1:
            return collect_unsegmented_sessions(df, fields)
        # If this join shuffles, including the hash in the grouping key reuses that shuffle.
        return collect_unsegmented_sessions(
            df.join(session_sizes.join_side(), "session_hash", "left_semi"),
            fields,
            "session_hash",
        )

    if not session_sizes.stats["oversized"]:
        return filter_and_collect(clicks)
    oversized = session_sizes.subset(is_oversized, session_sizes.stats["oversized"])
    segments = collect_segments(
        lookup_join(clicks, oversized, "session_hash", "left_semi"), fields
    )
    unsegmented = filter_and_collect(
        lookup_join(clicks, oversized, "session_hash", "left_anti")
    )
    return with_segment_numbers(unsegmented).unionByName(segments)


def collect_unsegmented_sessions(
    clicks: DataFrame, fields: Sequence[str], *leading_keys: str
) -> DataFrame:
    """Return one row of sorted ``events`` per session. The input must not contain oversized sessions."""
    return (
        clicks.groupBy(*leading_keys, *GROUPING_KEY)
        .agg(_collect_sorted_events(fields))
        .select(*SESSION_KEY, "events")
    )


def collect_segments(
    clicks: DataFrame, fields: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Globally sort the clicks of oversized sessions and collect them into fixed-size segments.

    The ``within`` columns extend the session key, so each of their values is segmented and numbered independently.
    """
    segment_size = SEGMENT_EVENTS.of(clicks.sparkSession)
    key_columns = [*SESSION_KEY, *within]
    # The source partition id is a tie-breaker, so that even large numbers of duplicate clicks span partitions.
    tagged_clicks = materialise(
        clicks.select(*key_columns, *fields, F.spark_partition_id().alias("source"))
    )
    run_key = F.struct(
        F.struct(*key_columns).alias("session"), F.spark_partition_id().alias("range")
    )
    position_columns = {"stretch": run_key, "arrival": F.monotonically_increasing_id()}
    # Materialise the sort, since recomputing it could sample different range boundaries.
    sorted_clicks = materialise(
        tagged_clicks.orderBy(tagged_clicks.columns).withColumns(position_columns)
    )

    # A session has one contiguous run of rows (`stretch`) per range partition. The run lengths give the
    # offsets that convert a click's monotonic id (`arrival`) into its position in the session.
    runs = sorted_clicks.groupBy("stretch").agg(
        F.min("arrival").alias("first"), F.count("*").alias("length")
    )
    session_window = Window.partitionBy("stretch.session")
    n_preceding = F.sum("length").over(session_window.orderBy("first")) - F.col(
        "length"
    )
    n_segments = F.ceil(F.sum("length").over(session_window) / segment_size).alias(
        N_SEGMENTS
    )
    offsets = stage(
        runs.select(
            "stretch", (n_preceding - F.col("first")).alias("shift"), n_segments
        )
    )
    segmented_clicks = lookup_join(sorted_clicks, offsets, "stretch").withColumn(
        SEGMENT, F.expr(f"(arrival + shift) div {segment_size}")
    )
    return materialise(
        segmented_clicks.groupBy(SEGMENT, *key_columns, N_SEGMENTS).agg(
            _collect_sorted_events(fields)
        )
    )


def _collect_sorted_events(fields: Sequence[str]) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields))).alias("events")


def split_by_segmentation(sessions: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into single-segment and multi-segment sessions; the latter is None without a segment column."""
    if SEGMENT not in sessions.columns:
        return sessions, None
    return sessions.filter(F.col(N_SEGMENTS) == 1), sessions.filter(
        F.col(N_SEGMENTS) > 1
    )


def filter_by_min_length(
    sessions: DataFrame, min_length: int, array_column: str = "narrative"
) -> DataFrame:
    """Keep the sessions whose ``array_column`` has at least ``min_length`` elements across all segments."""
    unsegmented, segments = split_by_segmentation(sessions)
    filtered = unsegmented.filter(F.size(array_column) >= min_length)
    if segments is None:
        return filtered
    segments = segments.withColumn("session", session_key_struct())
    lengths = segments.groupBy("session").agg(
        F.sum(F.size(array_column)).alias("length")
    )
    eligible_sessions = stage(lengths.filter(F.col("length") >= min_length))
    return filtered.unionByName(
        lookup_join(segments, eligible_sessions, "session", "left_semi").drop("session")
    )


def exclude_sessions(sessions: DataFrame, excluded_keys: Sized) -> DataFrame:
    """Remove the sessions whose key appears in the ``session`` column of ``excluded_keys``."""
    unsegmented, segments = split_by_segmentation(
        sessions.withColumn("session", session_key_struct())
    )
    remaining = unsegmented.join(excluded_keys.join_side(), "session", "left_anti")
    if segments is not None:
        # Few sessions are segmented, so their keys can be broadcast, which avoids shuffling a session to one task.
        excluded_oversized = stage(
            segments.select("session")
            .distinct()
            .join(excluded_keys.join_side(), "session", "left_semi")
        )
        remaining = remaining.unionByName(
            lookup_join(segments, excluded_oversized, "session", "left_anti")
        )
    return remaining.drop("session")


def merge_segments(
    sessions: DataFrame, *array_columns: str, **aggregates: Column
) -> DataFrame:
    """Merge segments into one row per session, concatenating ``array_columns`` and applying ``aggregates``.

    This is the only step that holds an entire session in memory, so apply it last, and only for outputs
    that require one row per session. Storage, counting and training all work on segments.
    """
    unsegmented, segments = split_by_segmentation(sessions)
    unsegmented = unsegmented.select(*SESSION_KEY, *array_columns, *aggregates)
    if segments is None:
        return unsegmented
    merged = segments.groupBy(*SESSION_KEY).agg(
        *[concat_arrays_ordered_by(SEGMENT, column) for column in array_columns],
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return unsegmented.unionByName(merged)


def get_distinct_session_keys(sessions: DataFrame) -> DataFrame:
    """Return the key of every session, deduplicated across segments."""
    unsegmented, segments = split_by_segmentation(sessions)
    keys = unsegmented.select(*SESSION_KEY)
    return (
        keys
        if segments is None
        else keys.unionByName(segments.select(*SESSION_KEY).distinct())
    )
