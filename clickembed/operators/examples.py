"""Encode token lists as model input: index lists and multi-hot examples.

Examples are stored in sparse form, as a sorted array ``active`` of the slots that are set to 1.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_contiguous_array, nest, unnest
from clickembed.functions.barriers import with_pushdown_barrier
from clickembed.functions.tokens import is_item_view, token_item_id
from clickembed.limits import BROADCAST_BYTES
from clickembed.operators.joins import lookup_join, shuffle_join
from clickembed.operators.narratives import MIN_TOKENS
from clickembed.operators.sessions import GROUPING_KEY, split_by_segmentation
from clickembed.operators.validation import raise_if_any
from clickembed.sources.schemas import SEGMENT, SESSION_KEY
from clickembed.sources.staging import Sized, stage_with_row_ids


def index_narratives(
    narratives: DataFrame, vocabulary: Sized, strict: bool = False
) -> DataFrame:
    """Add ``indices`` for in-vocabulary tokens and ``unknown_tokens`` for the rest, preserving order and duplicates.

    If ``strict`` is set, an unknown token raises :class:`DataError`.
    """
    index_fn = (
        _index_by_broadcast if vocabulary.fits(BROADCAST_BYTES) else _index_by_join
    )
    indexed = index_fn(narratives, vocabulary)
    if strict:
        unknown_tokens = indexed.select(F.explode("unknown_tokens").alias("token"))
        raise_if_any(unknown_tokens, "token {token!r} is not in the vocabulary")
    return indexed


def _index_by_broadcast(narratives: DataFrame, vocabulary: Sized) -> DataFrame:
    """Look up tokens in a broadcast vocabulary to avoid exploding and regrouping the narratives."""
    tokens_by_index = to_contiguous_array(
        vocabulary.frame.toArrow().sort_by("item_index")["item_token"]
    )
    broadcast_tokens = narratives.sparkSession.sparkContext.broadcast(tokens_by_index)

    @F.arrow_udf("indices array<int>, unknown_tokens array<string>")
    def index_tokens(token_lists: pa.Array) -> pa.Array:
        rows, tokens = unnest(token_lists)
        positions = pc.index_in(tokens, broadcast_tokens.value)
        is_known = positions.is_valid().to_numpy(zero_copy_only=False)
        indices = nest(
            rows[is_known], positions.drop_null().to_numpy() + 1, len(token_lists)
        )
        unknown_tokens = nest(
            rows[~is_known], tokens.filter(~is_known), len(token_lists)
        )
        return pa.StructArray.from_arrays(
            [indices, unknown_tokens], ["indices", "unknown_tokens"]
        )

    return narratives.withColumn(
        "found", with_pushdown_barrier(index_tokens("narrative"))
    ).select(*narratives.columns, "found.*")


def _index_by_join(narratives: DataFrame, vocabulary: Sized) -> DataFrame:
    def collect_ordered(column: str, condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("position", column)))
        )[column]

    narratives_with_ids = stage_with_row_ids(narratives).frame
    tokens = narratives_with_ids.select(
        "row_id", F.posexplode_outer("narrative").alias("position", "item_token")
    )
    is_known = F.isnotnull("item_index")
    indexed = (
        lookup_join(tokens, vocabulary, "item_token", "left")
        .groupBy("row_id")
        .agg(
            collect_ordered("item_index", is_known).alias("indices"),
            collect_ordered("item_token", ~is_known & F.isnotnull("position")).alias(
                "unknown_tokens"
            ),
        )
    )
    return shuffle_join(narratives_with_ids, indexed, "row_id").drop("row_id")


def to_active_slots(indices: Column | str) -> Column:
    return F.sort_array(F.array_distinct(indices))


def to_dense_multi_hot(active: Column, width: int) -> Column:
    """Convert active slots to a dense 0/1 vector, for consumers that do not support the sparse form."""
    previous_slots = F.concat(F.array(F.lit(-1)), active)

    def expand_slot(slot: Column, previous_slot: Column) -> Column:
        padding = F.array_repeat(
            F.lit(0), F.coalesce(slot, F.lit(width)) - previous_slot - 1
        )
        return F.when(slot.isNull(), padding).otherwise(F.array_append(padding, 1))

    return F.flatten(F.zip_with(active, previous_slots, expand_slot)).cast(
        "array<float>"
    )


def encode_multi_hot(
    narratives: DataFrame, vocabulary: Sized, strict: bool = False
) -> DataFrame:
    """Replace each row's ``narrative`` with its ``active`` slots and the ``last_slot`` viewed.

    Unknown tokens are ignored unless ``strict`` is set.
    """
    slot_cols = {
        "active": to_active_slots("indices"),
        "last_slot": F.try_element_at("indices", F.lit(-1)),
    }
    indexed = index_narratives(narratives, vocabulary, strict)
    return indexed.withColumns(slot_cols).drop("narrative", "indices", "unknown_tokens")


def build_session_examples(narratives: DataFrame, vocabulary: Sized) -> DataFrame:
    """Apply :func:`encode_multi_hot` to a narrative set, merging segments into one row per session."""
    unsegmented, segments = split_by_segmentation(narratives)
    examples = encode_multi_hot(
        unsegmented.select(*SESSION_KEY, "narrative"), vocabulary
    )
    if segments is None:
        return examples
    segment_examples = encode_multi_hot(
        segments.select(*SESSION_KEY, SEGMENT, "narrative"), vocabulary
    )
    last_slot = F.max_by(
        "last_slot", F.when(F.isnotnull("last_slot"), F.col(SEGMENT))
    ).alias("last_slot")
    slots = segment_examples.withColumn("item_index", F.explode_outer("active"))
    return examples.unionByName(
        slots.groupBy(*SESSION_KEY).agg(_collect_active_slots(), last_slot)
    )


def build_item_slot_lookup(vocabulary: Sized) -> Sized:
    """Key the vocabulary by ``item_id``, so that clicks use a numeric join key instead of a token."""
    item_id = token_item_id(F.col("item_token")).alias("item_id")
    return vocabulary.narrowed(vocabulary.frame.select(item_id, "item_index"))


def build_examples_from_clicks(
    clicks: DataFrame,
    vocabulary: Sized,
    min_tokens: int = MIN_TOKENS,
    **aggregates: Column
) -> DataFrame:
    """Return the key, ``n_tokens`` and ``active`` slots of sessions with at least ``min_tokens`` known-item views.

    No intermediate narrative is built, so memory per session is bounded by the vocabulary size.
    Additional ``aggregates`` are computed over the same views.
    """
    views = lookup_join(
        clicks.filter(is_item_view()), build_item_slot_lookup(vocabulary), "item_id"
    )
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    sessions = views.groupBy(GROUPING_KEY).agg(
        F.count("*").alias("n_tokens"), _collect_active_slots(), *extra_aggs
    )
    return sessions.filter(F.col("n_tokens") >= min_tokens).select(
        *SESSION_KEY, "n_tokens", "active", *aggregates
    )


def validate_lines(
    parsed_lines: DataFrame, vocabulary: Sized, strict: bool = False
) -> DataFrame:
    """Convert parsed lines to examples, recording the rejection reason for invalid lines in ``refusal``.

    Invalid lines are rejected entirely, never truncated, as ``blank``, ``malformed``, ``empty_narrative`` or
    ``unknown_token``. Every line gets a ``width``, and valid lines also get their ``active`` slots.
    """
    rejection_reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.size("unknown_tokens") > 0, "unknown_token")
        .when(F.size("indices") == 0, "empty_narrative")
    )
    validated = index_narratives(parsed_lines, vocabulary, strict).withColumn(
        "refusal", rejection_reason
    )
    active = F.when(F.isnull("refusal"), to_active_slots("indices"))
    return validated.withColumns(
        {"width": F.lit(vocabulary.rows + 1), "active": active}
    )


def _collect_active_slots() -> Column:
    return F.sort_array(F.collect_set("item_index")).alias("active")
