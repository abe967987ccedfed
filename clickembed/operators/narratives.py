"""Build narratives: per-session token sequences of page views, used as training sentences for the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.barriers import with_pushdown_barrier
from clickembed.functions.tokens import EventNames, tokenize
from clickembed.operators.sessions import (
    collect_sessions,
    filter_by_min_length,
    session_key_struct,
    split_by_segmentation,
)
from clickembed.operators.validation import validate_events
from clickembed.sources.schemas import EVENT_FIELDS

# Minimum number of tokens for a session to be used in training. There is no maximum.
MIN_TOKENS = 20

# Event sort order. The log has no event id, so the payload fields break ties between equal timestamps.
EVENT_ORDER = ["timestamp", *EVENT_FIELDS]


def session_events(
    clicks: DataFrame, min_events: int = 1, counts: DataFrame | None = None
) -> DataFrame:
    """Collect each session's ``events`` in chronological order, without deduplicating or filtering by event name."""
    sessions = collect_sessions(clicks, EVENT_ORDER, min_events, counts)
    payload_columns = [F.col(f"events.{field}").alias(field) for field in EVENT_FIELDS]
    return sessions.withColumn("events", F.arrays_zip(*payload_columns))


def with_narrative(
    sessions: DataFrame, event_names: EventNames = EventNames()
) -> DataFrame:
    return sessions.withColumn(
        "narrative", with_pushdown_barrier(tokenize(F.col("events"), event_names))
    )


def build_narratives(
    clicks: DataFrame,
    min_tokens: int = MIN_TOKENS,
    event_names: EventNames = EventNames(),
    strict: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the session key, ``events`` and ``narrative`` of every session with at least ``min_tokens`` tokens.

    A page view with a missing payload produces no token, or raises :class:`DataError` if ``strict`` is set.
    For segments and ``counts``, see :mod:`clickembed.operators.sessions`.
    """
    if strict:
        validate_events(clicks, strict, event_names)
    return filter_by_min_length(
        with_narrative(session_events(clicks, min_tokens, counts), event_names),
        min_tokens,
    )


def count_token_occurrences(narratives: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``token``."""
    tokens = narratives.select(F.explode("narrative").alias("token")).dropna()
    return tokens.groupBy("token").agg(F.count("*").alias("occurrences"))


def compute_token_statistics(narratives: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``occurrences`` and ``n_narratives`` for each non-null ``token``, grouped by ``group_columns``."""

    def build_count_struct(
        tokens: Column, occurrences: int, n_narratives: int
    ) -> Column:
        counts = [
            F.lit(occurrences).alias("occurrences"),
            F.lit(n_narratives).alias("holders"),
        ]
        return F.struct(tokens.alias("tokens"), *counts)

    # Unsegmented sessions are deduplicated within the row, so only one row per token and task is shuffled.
    unsegmented, segments = split_by_segmentation(narratives)
    count_structs = F.array(
        build_count_struct(F.col("narrative"), 1, 0),
        build_count_struct(F.array_distinct("narrative"), 0, 1),
    )
    token_counts = (
        unsegmented.select(*group_columns, F.inline(count_structs))
        .withColumn("token", F.explode("tokens"))
        .drop("tokens")
    )
    if segments is not None:
        tokens = segments.select(
            *group_columns,
            session_key_struct().alias("session"),
            F.explode("narrative").alias("token"),
        )
        session_counts = tokens.groupBy(tokens.columns).agg(
            F.count("*").alias("occurrences")
        )
        token_counts = token_counts.unionByName(
            session_counts.drop("session").withColumn("holders", F.lit(1))
        )
    return (
        token_counts.filter(F.isnotnull("token"))
        .groupBy("token", *group_columns)
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("holders").alias("n_narratives"),
        )
    )
