"""Rank rows by ascending id within each group, using compressed bitmaps instead of a sort.

A group's ids are split into *containers* of 64 words of 64 bits. Each task sets the bits for its rows, and the words
are merged with bitwise OR. A container stores its non-zero ``words``, a ``summary`` bitmask of which words are present,
and ``ranks``, the cumulative popcount before each word. Given a container's row offset, a rank takes two popcounts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.operators.joins import lookup_join
from clickembed.operators.ordering import add_running_totals
from clickembed.sources.staging import Sized, stage, stage_with_row_ids

_WORD_BITS, _WORD_SHIFT = 64, 6


class Ranking(NamedTuple):
    """Result of :func:`rank_within_groups`. Groups and rows are numbered from 0 in ascending order, nulls first.

    ``groups`` has ``group, group_number, group_size``; ``rows`` has ``group_number, group_size, position, payload``.
    """

    groups: Sized
    rows: DataFrame

    @property
    def largest_group(self) -> int:
        return self.groups.stats["largest"] or 0


def rank_within_groups(
    df: DataFrame, group: Column, row_key: Column, payload: Column
) -> Ranking:
    """Rank rows within each group by an integer key, with no limit on group size or the number of groups.

    A bitmap cannot represent null or duplicate keys. Containers that have them fall back to one entry per row,
    ordered by key and then payload, and included in the same running total as the other containers.
    """
    key = row_key.cast("long")
    high_bits = F.shiftright(key, 2 * _WORD_SHIFT).alias("high_bits")
    # Wrap the join key in a struct to make the join null-safe.
    container = F.struct(F.struct(group.alias("value")).alias("group"), high_bits)
    rows = stage_with_row_ids(
        df.select(
            container.alias("container"), key.alias("key"), payload.alias("payload")
        )
    )
    containers = _build_container_bitmaps(rows.frame)

    entries = containers.frame.filter("is_exact")
    order_cols = ["container"]
    if n_inexact := containers.stats["n_inexact"]:
        inexact = containers.narrowed(containers.frame.filter(~F.col("is_exact")))
        fallback_rows = lookup_join(
            rows.frame, inexact, "container", "left_semi"
        ).withColumn("n_rows", F.lit(1))
        entries = entries.unionByName(fallback_rows, allowMissingColumns=True)
        order_cols = [*order_cols, "key", "payload", "row_id"]
    entries = add_running_totals(
        entries, order_cols, rows_so_far=F.col("n_rows")
    ).withColumn("group", F.col("container.group"))

    groups = _assign_group_numbers(containers.frame)
    offset_in_group = (
        F.col("rows_so_far") - F.col("n_rows") - F.col("rows_before_group")
    )
    rank_index = stage(
        lookup_join(entries, groups, "group").withColumn("position", offset_in_group)
    )

    output_cols = ["group_number", "group_size", "position", "payload"]
    bitmaps = rank_index.frame.filter("is_exact").select(
        "container", "summary", "words", "ranks", *output_cols[:-1]
    )
    ranked = lookup_join(rows.frame, rank_index.narrowed(bitmaps), "container")
    ranked = ranked.withColumn(
        "position", F.col("position") + _rank_in_container()
    ).select(output_cols)
    if n_inexact:
        ranked = ranked.union(
            rank_index.frame.filter(F.isnull("is_exact")).select(output_cols)
        )
    unwrapped_groups = groups.frame.select(
        F.col("group.value").alias("group"), "group_number", "group_size"
    )
    return Ranking(groups.narrowed(unwrapped_groups), ranked)


def _build_container_bitmaps(df: DataFrame) -> Sized:
    """Build one bitmap row per ``container``. ``is_exact`` is true when its popcount equals its row count."""
    words = df.groupBy("container", _word_index().alias("number"))
    words = words.agg(
        F.bit_or(_bit_mask(_bit_index())).alias("word"), F.count("*").alias("n_rows")
    )
    containers = words.groupBy("container").agg(
        F.bit_or(_bit_mask(F.col("number"))).alias("summary"),
        F.map_from_entries(
            F.collect_list(F.when(F.isnotnull("number"), F.struct("number", "word")))
        ).alias("words"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.bit_count("word")).eqNullSafe(F.sum("n_rows")).alias("is_exact"),
    )
    word_indices = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
    ordered_words = F.array_compact(
        F.transform(word_indices, lambda index: F.try_element_at("words", index))
    )

    def append_cumulative_popcount(acc: Column, word: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + F.bit_count(word))

    ranks = F.aggregate(
        "words", F.array(F.lit(0)).cast("array<int>"), append_cumulative_popcount
    )
    containers = containers.withColumn("words", ordered_words).withColumn(
        "ranks", ranks
    )
    return stage(containers, n_inexact=F.count_if(~F.col("is_exact")))


def _assign_group_numbers(containers: DataFrame) -> Sized:
    sizes = containers.groupBy(F.col("container.group").alias("group")).agg(
        F.sum("n_rows").alias("group_size")
    )
    running_totals = add_running_totals(
        sizes, ["group"], groups_so_far=F.lit(1), rows_so_far=F.col("group_size")
    )
    numbered = running_totals.selectExpr(
        "group",
        "group_size",
        "groups_so_far - 1 AS group_number",
        "rows_so_far - group_size AS rows_before_group",
    )
    return stage(numbered, largest=F.max("group_size"))


def _rank_in_container() -> Column:
    """Count the keys in the row's container that are smaller than the row's key."""
    word_position = _count_set_bits_below(F.col("summary"), _word_index())
    return F.get("ranks", word_position) + _count_set_bits_below(
        F.get("words", word_position), _bit_index()
    )


def _word_index() -> Column:
    return F.shiftright("key", _WORD_SHIFT).bitwiseAND(_WORD_BITS - 1).cast("int")


def _bit_index() -> Column:
    return F.col("key").bitwiseAND(_WORD_BITS - 1).cast("int")


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _count_set_bits_below(word: Column, bit_index: Column) -> Column:
    high_mask = F.call_function("shiftleft", F.lit(-1).cast("long"), bit_index)
    return F.bit_count(word.bitwiseAND(F.bitwise_not(high_mask)))
