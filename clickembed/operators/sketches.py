"""Approximate aggregates from mergeable sketches, for logs where exact counts need too expensive a shuffle."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.operators.clicks import DateLike, parse_date, between_dates
from clickembed.operators.profiles import session_lengths

# 2^14 registers give a standard error of 0.8% in at most 8 KB; low-cardinality sketches are much smaller.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_visitor_sketches(clicks: DataFrame, *keys: str) -> DataFrame:
    """Return exact ``n_clicks`` and a HyperLogLog ``sketch`` of the non-null visitors, per key."""
    # Sketches ignore empty strings, which are valid visitor ids here. A prefix makes them count; nulls stay null.
    prefixed_visitor_id = F.concat(F.lit("v"), "visitor_id")
    sketch = F.hll_sketch_agg(prefixed_visitor_id, HLL_PRECISION)
    return clicks.groupBy(*keys).agg(
        F.count("*").alias("n_clicks"), sketch.alias("sketch")
    )


def estimate_item_visitors(clicks: DataFrame) -> DataFrame:
    """Return ``n_clicks`` and the approximate distinct visitor count ``est_visitors`` per item."""
    return build_visitor_sketches(clicks, "item_id").select(
        "item_id", "n_clicks", _estimate_visitors(F.col("sketch"))
    )


def build_daily_summaries(clicks: DataFrame) -> DataFrame:
    """Build a storable click count and visitor sketch per item and day, ignoring clicks with a null visitor."""
    return build_visitor_sketches(
        clicks.filter(F.isnotnull("visitor_id")), "item_id", "date"
    )


def estimate_rolling_visitors(
    summaries: DataFrame, start: DateLike, end: DateLike, days: int = 7
) -> DataFrame:
    """Return ``n_clicks`` and ``est_visitors`` per item and ``end_date``, for every full window in the date range."""
    first_window_end = parse_date(start) + timedelta(days=days - 1)
    window_ends = F.sequence(F.col("date"), F.date_add("date", days - 1))
    return (
        between_dates(summaries, start, end)
        .withColumn("end_date", F.explode(window_ends))
        .filter(F.col("end_date").between(first_window_end, parse_date(end)))
        .groupBy("item_id", "end_date")
        .agg(
            F.sum("n_clicks").alias("n_clicks"),
            _estimate_visitors(F.hll_union_agg("sketch")),
        )
    )


def estimate_session_length_quantiles(
    clicks: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """Return exact ``n_sessions`` and the approximate quantile ``est_length`` per platform and ``permille``.

    Quantiles are not interpolated, so ``est_length`` is always an observed session length.
    """
    quantiles = F.percentile_approx(
        "n_tokens", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    return (
        session_lengths(clicks)
        .groupBy("platform")
        .agg(F.count("*").alias("n_sessions"), quantiles.alias("est_length"))
        .withColumn("permille", F.lit(list(permilles)))
        .select(
            "platform", "n_sessions", F.inline(F.arrays_zip("permille", "est_length"))
        )
        .select("platform", "permille", "n_sessions", "est_length")
    )


def _estimate_visitors(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).alias("est_visitors")
