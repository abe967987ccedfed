"""Token co-occurrence within a sliding window. The cost is O(tokens * window size)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickembed.functions.tokens import token_item_id
from clickembed.operators.joins import shuffle_join
from clickembed.operators.ordering import top_k_per_group
from clickembed.operators.sessions import session_key_struct, split_by_segmentation
from clickembed.sources.schemas import SEGMENT

# Context window size: the maximum distance between two co-occurring tokens in a narrative.
DEFAULT_WINDOW_SIZE = 5


def generate_token_pairs(
    narratives: DataFrame, window: int = DEFAULT_WINDOW_SIZE, with_repeats: bool = False
) -> DataFrame:
    """Return ``token`` and ``next_token`` for every pair of tokens at most ``window`` positions apart.

    Pairs of identical tokens are only included if ``with_repeats`` is set.
    """
    unsegmented, segments = split_by_segmentation(narratives)
    sequences = unsegmented.select("narrative", F.col("narrative").alias("reach"))
    if segments is not None:
        sequences = sequences.unionByName(_add_segment_overlap(segments, window))
    shifted = {
        f"after_{offset}": F.slice("reach", offset + 1, F.size("narrative"))
        for offset in range(1, window + 1)
    }
    return (
        sequences.withColumns(shifted)
        .select(F.inline(F.arrays_zip("narrative", *shifted)))
        .select(
            F.col("narrative").alias("token"),
            F.explode(F.array(*shifted)).alias("next_token"),
        )
        .filter(
            F.isnotnull("next_token")
            if with_repeats
            else F.col("token") != F.col("next_token")
        )
    )


def _add_segment_overlap(segments: DataFrame, window: int) -> DataFrame:
    """Extend each segment with the tokens that follow it, so that pairs spanning a segment boundary are kept."""
    segments = segments.filter(F.size("narrative") > 0).withColumn(
        "session", session_key_struct()
    )
    lookahead_window = (
        Window.partitionBy("session").orderBy(SEGMENT).rowsBetween(1, window)
    )
    prefixes = segments.select(
        "session", SEGMENT, F.slice("narrative", 1, window).alias("head")
    )
    overlaps = prefixes.withColumn(
        "overhang", F.flatten(F.collect_list("head").over(lookahead_window))
    )
    extended = shuffle_join(segments, overlaps, ["session", SEGMENT])
    return extended.select(
        "narrative", F.concat("narrative", "overhang").alias("reach")
    )


def count_cooccurrences(
    narratives: DataFrame, window: int = DEFAULT_WINDOW_SIZE, with_repeats: bool = False
) -> DataFrame:
    """Return ``n_pairs`` for each ``token`` and ``partner`` that co-occur within the window, in either order."""
    pair_cols = ["token", "next_token"]
    pairs = generate_token_pairs(narratives, window, with_repeats)
    unordered_pairs = pairs.groupBy(
        F.least(*pair_cols).alias("a"), F.greatest(*pair_cols).alias("b")
    )
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias("token", "partner")
    return unordered_pairs.agg(F.count("*").alias("n_pairs")).select(
        symmetric_pairs, "n_pairs"
    )


def get_top_coviewed_items(
    narratives: DataFrame, k: int, window: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Return each item's ``k`` most frequently co-viewed items, breaking ties by lowest id."""
    pairs = count_cooccurrences(narratives, window).select(
        token_item_id(F.col("token")).alias("item_id"),
        token_item_id(F.col("partner")).alias("neighbour_id"),
        "n_pairs",
    )
    ranked = top_k_per_group(
        pairs.dropna(), ["item_id"], [F.desc("n_pairs"), "neighbour_id"], k
    )
    return ranked.select("item_id", "rank", "neighbour_id", "n_pairs")
