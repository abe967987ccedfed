"""Data quality checks for raw rows that preprocessing would fail on, drop, misgroup or double-count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.tokens import ITEM_VIEW, EventNames
from clickembed.limits import DISTINCT_ROWS


class DataError(ValueError):
    """Raised when input data fails validation in strict mode."""


def raise_if_any(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataError` if ``violations`` is not empty, formatting ``message`` with the first row's columns."""
    first_violation = violations.first()
    if first_violation is not None:
        raise DataError(message.format(**first_violation.asDict()))


def validate_events(
    events: DataFrame, strict: bool = False, event_names: EventNames = EventNames()
) -> DataFrame:
    """Add a ``verdict`` column to unfiltered clicks: ``ok``, ``ignored``, or ``missing_<field>``.

    A page view must have the fields required to build its token; other events are ignored. If
    ``strict`` is set, a missing field raises :class:`DataError`.
    """
    event_name = F.col("event_name")
    status = (
        F.when(
            (event_name == event_names.item_view) & F.isnull("item_id"),
            "missing_item_id",
        )
        .when(
            (event_name == event_names.location_view) & F.isnull("location_type"),
            "missing_location_type",
        )
        .when(
            (event_name == event_names.location_view) & F.isnull("location_id"),
            "missing_location_id",
        )
        .when(event_name.isin(*event_names), "ok")
        .otherwise("ignored")
    )
    validated_events = events.withColumn("verdict", status)
    if strict:
        missing_field = F.replace("verdict", F.lit("missing_")).alias("field")
        raise_if_any(
            filter_violations(validated_events).select("event_name", missing_field),
            "an event {event_name} lacks its {field}",
        )
    return validated_events


def filter_violations(validated_events: DataFrame) -> DataFrame:
    return validated_events.filter(F.col("verdict").startswith("missing_"))


def compute_daily_log_quality(events: DataFrame) -> DataFrame:
    """Count each type of data quality issue in unfiltered item clicks, per ``date`` and ``platform``."""
    quality_checks = {
        "n_bad_item": F.isnull("item_id") | (F.col("item_id") <= 0),
        "n_no_session": F.isnull("visitor_id") | F.isnull("session_id"),
        "n_other_name": ~F.col("event_name").eqNullSafe(ITEM_VIEW),
        "n_no_time": F.isnull("timestamp"),
        "n_late": F.to_date("timestamp") < F.col("date"),
    }
    event_columns = [
        "timestamp",
        "visitor_id",
        "session_id",
        "locale_code",
        "event_name",
        "item_id",
    ]
    dedup_key = ["date", "platform", *event_columns]
    row_count = F.col("count")
    # Timestamped rows are nearly all distinct, so map-side aggregation would only hold a whole input split in memory.
    # Repartition them into bounded partitions first. Rows with a null timestamp can have any number of duplicates,
    # so they are aggregated before the shuffle.
    spark = events.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(events.count() / DISTINCT_ROWS.of(spark)),
    )
    timestamped_counts = (
        events.filter(F.isnotnull("timestamp"))
        .select(dedup_key)
        .repartition(n_partitions, *dedup_key)
        .groupBy(dedup_key)
        .count()
    )
    null_timestamp_counts = (
        events.filter(F.isnull("timestamp")).groupBy(dedup_key).count()
    )
    return (
        timestamped_counts.union(null_timestamp_counts)
        .groupBy("date", "platform")
        .agg(
            F.sum(row_count).alias("n_rows"),
            *[
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in quality_checks.items()
            ],
            F.sum(row_count - 1).alias("n_repeats"),
        )
    )
