"""Overlap bounds that prune candidate pairs in a cluster of similar documents without any pairwise comparison.

Pages that share a template collide in MinHash bands, even though their unique content keeps them below the threshold.
A shingle is *private* if it occurs in only one component of the cluster (the ``crowd`` column). A document with ``u``
private and ``s`` other shingles has *slack* ``(1 - t) * s - 2 * t * u``. Two documents from different components share
at most ``(s1 + s2) / 2`` shingles and differ in at least ``u1 + u2``, so they can reach Jaccard similarity ``t`` only
if the sum of their slacks is non-negative.

Pages assembled from shared fragments have few private shingles. However, two similar documents must share one of their
rarest shingles (prefix filtering: Xiao et al., 2008), so such a cluster splits into small groups keyed by those.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickembed.llm.groups import with_group_aggregates
from clickembed.operators.joins import lookup_join, shuffle_join
from clickembed.sources.staging import materialise, stage

# Slack is bucketed on a log scale, so a cluster of any size has fewer than 3,000 levels.
_LEVELS_PER_LOG = 64


def mark_probe_members(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add the probe flag ``seeks``, true for at least one endpoint of every edge between two components of a cluster.

    ``members`` has ``crowd, id, component, weight``, where ``crowd`` is the id of the cluster's largest component.
    ``sets`` has the ``shingles`` of each ``id``. For any cutoff >= 0, it is sufficient to flag the members of the
    largest component whose slack is above the cutoff, and all other members whose slack is at least the negated cutoff.
    Each cluster uses the cutoff that minimises the total weight of its probes.
    """
    is_outside_largest = F.col("component") != F.col("crowd")
    sign = F.when(is_outside_largest, -1).otherwise(1)
    level = F.ceil(
        _LEVELS_PER_LOG * F.log1p(F.greatest(sign * F.col("slack"), F.lit(0)))
    )
    members = materialise(
        _with_slack_bound(members, sets, threshold).withColumn("level", level)
    )

    savings = members.select("crowd", "level", (sign * F.col("weight")).alias("saved"))
    savings = savings.union(members.select("crowd", F.lit(0), F.lit(0)))
    savings = savings.groupBy("crowd", "level").agg(F.sum("saved").alias("saved"))
    savings = savings.withColumn(
        "saved", F.sum("saved").over(Window.partitionBy("crowd").orderBy("level"))
    )
    cutoffs = stage(
        savings.groupBy("crowd").agg(
            F.max_by("level", F.struct("saved", "level")).alias("cut")
        )
    )
    is_probe = is_outside_largest == (F.col("level") <= F.col("cut"))
    return (
        lookup_join(members, cutoffs, "crowd")
        .withColumn("seeks", is_probe)
        .drop("slack", "level", "cut")
    )


def group_by_prefix_filter(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Regroup members by prefix filtering, so that both endpoints of any edge share a cluster.

    ``members`` must be unique by ``id``. The result has one row per member and cluster (``crowd``) it belongs to.

    With shingles ordered by frequency, the first one that two similar sets share falls within the first ``1 - t`` of
    the larger set (the probing prefix) and the first ``(1 - t) / (1 + t)`` of the smaller (the indexing prefix). A
    shingle's group contains the members that have it in their probing prefix, and is kept only if at least one has it
    in its indexing prefix. Groups with the same minimum id form a cluster.
    """
    member_sets = _with_member_shingles(members, sets).withColumn(
        "size", F.size("shingles").cast("long")
    )
    postings = member_sets.select(
        "id", "holder", "size", F.explode("shingles").alias("shingle")
    )
    with_frequency = with_group_aggregates(
        postings, ["shingle"], "holder", frequency=F.count("*")
    )
    frequency_rank = (
        F.row_number()
        .over(Window.partitionBy("holder").orderBy("frequency", "shingle"))
        .cast("long")
        - 1
    )
    numerator, denominator = threshold.as_integer_ratio()
    prefix_bound = F.col("size") * (denominator - numerator)
    prefixes = with_frequency.withColumn("rarer", frequency_rank).filter(
        (F.col("rarer") * denominator <= prefix_bound) & (F.col("frequency") > 1)
    )

    in_indexing_prefix = F.col("rarer") * (denominator + numerator) <= prefix_bound
    group_aggs = {
        "crowd": F.min("id"),
        "can_link": F.bool_or(in_indexing_prefix) & (F.count("*") > 1),
    }
    grouped = with_group_aggregates(
        materialise(prefixes), ["shingle"], "holder", **group_aggs
    )
    clusters = grouped.filter("can_link").select("id", "crowd").distinct()
    return shuffle_join(members, clusters, "id")


def _with_member_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each member to the ``shingles`` of each of its texts, and add ``holder``, a hash key for that pair."""
    return shuffle_join(members, sets.select("id", "shingles"), "id").withColumn(
        "holder", F.xxhash64("id", "shingles")
    )


def _with_slack_bound(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add ``slack``, an upper bound on each member's slack, scaled by the threshold's denominator.

    Shingles are aggregated map-side and never joined back, so each task shuffles a template only once. As a result, a
    private shingle is counted for at most two of the sets containing it. An id with several texts gets their maximum
    slack.
    """
    member_sets = _with_member_shingles(members, sets)
    postings = member_sets.select(
        "crowd", "component", "holder", F.explode("shingles").alias("shingle")
    )
    shingles = postings.groupBy("crowd", "shingle").agg(
        (F.min("component") == F.max("component")).alias("private"),
        F.array_distinct(F.array(F.min("holder"), F.max("holder"))).alias("holders"),
    )
    private_postings = shingles.filter("private").select(
        "crowd", F.explode("holders").alias("holder")
    )
    sizes = member_sets.withColumn("size", F.size("shingles")).drop("shingles")
    with_private_counts = shuffle_join(
        sizes,
        private_postings.groupBy("crowd", "holder").count(),
        ["crowd", "holder"],
        "left",
    )

    n_private, (numerator, denominator) = (
        F.coalesce("count", F.lit(0)),
        threshold.as_integer_ratio(),
    )
    slack = (denominator - numerator) * (
        F.col("size") - n_private
    ) - 2 * numerator * n_private
    return with_private_counts.groupBy(*members.columns).agg(
        F.max(slack).alias("slack")
    )
