"""Reconstructions, losses, predictions and evaluation metrics.

A model scores every slot for every example. Except in :func:`score_slots`, the scores are reduced within
each task, so no vocabulary-sized rows are emitted. ``keys`` are the columns that identify an example.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import nest, to_list_array, to_matrix, with_columns
from clickembed.functions.vectors import concat_arrays_ordered_by
from clickembed.models.autoencoder import network
from clickembed.models.autoencoder.model import Autoencoder, EncodedBatches
from clickembed.models.autoencoder.top_slots import SlotSearch
from clickembed.operators.joins import lookup_join
from clickembed.operators.ordering import top_k_per_group
from clickembed.operators.ranking import ScoreMatrix, build_keyed_schema
from clickembed.operators.sums import Batches

# Minimum probability (inclusive) for a slot to count as predicted.
DEFAULT_THRESHOLD = 0.5

RESERVED_SLOT = 0
CONFUSION_COUNT_COLUMNS = ("n_active", "n_predicted", "n_correct")
_CONFUSION_COUNT_FIELDS = ", ".join(
    f"{name} bigint" for name in CONFUSION_COUNT_COLUMNS
)


def score_slots(
    model: Autoencoder, examples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each example's ``scores``: one probability per slot, starting with the reserved slot."""

    def reduce_scores(scores: ScoreMatrix) -> pa.RecordBatch:
        return with_columns(
            _select_block_rows(scores, keys), scores=to_list_array(scores.values)
        )

    schema = build_keyed_schema(examples, keys, "first_slot int, scores array<double>")
    blocks_df, is_complete = model.map_scores(
        examples.select(*keys, "active"), reduce_scores, schema
    )
    if is_complete:
        return blocks_df.drop("first_slot")
    return blocks_df.groupBy(*keys).agg(
        concat_arrays_ordered_by("first_slot", "scores")
    )


def compute_losses(
    model: Autoencoder, examples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each example's reconstruction loss ``bce``, KL divergence ``kld`` and their sum ``loss``."""

    def reduce_scores(scores: ScoreMatrix) -> pa.RecordBatch:
        return with_columns(
            scores.rows.select(keys),
            bce=network.binary_cross_entropy(scores.values, scores.cells("active")),
            kld=network.kl_divergence(
                to_matrix(scores.rows["mu"]), to_matrix(scores.rows["logvar"])
            ),
        )

    schema = build_keyed_schema(examples, keys, "bce double, kld double")
    losses_df, is_complete = model.map_scores(
        examples.select(*keys, "active"), reduce_scores, schema
    )
    if not is_complete:
        losses_df = losses_df.groupBy(*keys).agg(
            F.sum("bce").alias("bce"), F.max("kld").alias("kld")
        )
    return losses_df.withColumn("loss", F.col("bce") + F.col("kld"))


def predict_slots(
    model: Autoencoder,
    examples: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each example's ``active`` and ``predicted`` slots, both in ascending order."""
    passthrough_columns = [*keys, "active"]

    def reduce_scores(scores: ScoreMatrix) -> pa.RecordBatch:
        rows, columns = np.nonzero(scores.values >= threshold)
        return with_columns(
            _select_block_rows(scores, passthrough_columns),
            predicted=nest(rows, scores.ids[columns], len(scores.rows)),
        )

    schema = build_keyed_schema(
        examples, passthrough_columns, "first_slot int, predicted array<int>"
    )
    blocks_df, is_complete = model.map_scores(
        examples.select(passthrough_columns), reduce_scores, schema
    )
    if is_complete:
        return blocks_df.drop("first_slot")
    return blocks_df.groupBy(passthrough_columns).agg(
        concat_arrays_ordered_by("first_slot", "predicted")
    )


def decode_latents(
    model: Autoencoder,
    latents: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Decode each row's latent vector ``z``, sampled or user-supplied, into ``predicted`` slots in ascending order.

    If the input has an ``active`` column, also return the reconstruction loss ``bce`` against those slots.
    """
    target_columns = ["active"] if "active" in latents.columns else []

    def reduce_scores(scores: ScoreMatrix) -> pa.RecordBatch:
        rows, columns = np.nonzero(scores.values >= threshold)
        loss = (
            {"bce": network.binary_cross_entropy(scores.values, scores.cells("active"))}
            if target_columns
            else {}
        )
        predicted = nest(rows, scores.ids[columns], len(scores.rows))
        return with_columns(
            _select_block_rows(scores, keys), predicted=predicted, **loss
        )

    schema = build_keyed_schema(
        latents,
        keys,
        "first_slot int, predicted array<int>" + ", bce double" * len(target_columns),
    )
    blocks_df, is_complete = model.map_decoded(
        latents.select(*dict.fromkeys([*keys, "z", *target_columns])),
        reduce_scores,
        schema,
    )
    if is_complete:
        return blocks_df.drop("first_slot")
    total_loss = [F.sum("bce").alias("bce")] if target_columns else []
    return blocks_df.groupBy(*keys).agg(
        concat_arrays_ordered_by("first_slot", "predicted"), *total_loss
    )


def compute_precision_recall(
    model: Autoencoder,
    examples: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return ``n_narratives``, confusion counts and micro-averaged ``precision`` and ``recall`` for each group."""

    def reduce_scores(scores: ScoreMatrix) -> pa.RecordBatch:
        is_first_block = np.full(
            len(scores.rows), scores.ids[0] == RESERVED_SLOT, np.int64
        )
        return with_columns(
            scores.rows.select(by),
            n_narratives=is_first_block,
            **_compute_confusion_counts(scores, threshold, 0),
        )

    schema = build_keyed_schema(
        examples, by, f"n_narratives bigint, {_CONFUSION_COUNT_FIELDS}"
    )
    counts = model.map_scores(
        examples.select(*by, "active"), reduce_scores, schema
    ).frame
    return _with_precision_recall(
        counts.groupBy(*by).agg(*_sum_columns("n_narratives", *CONFUSION_COUNT_COLUMNS))
    )


def sweep_thresholds(
    model: Autoencoder, examples: DataFrame, percentages: Sequence[int]
) -> DataFrame:
    """Return confusion counts and micro-averaged ``precision`` and ``recall`` per ``threshold_pct`` in one scoring pass."""
    threshold_pcts = np.array(percentages, np.int32)

    def reduce_scores(scores: ScoreMatrix) -> pa.RecordBatch:
        active_scores = scores.values[scores.cells("active")]
        return pa.record_batch(
            {
                "threshold_pct": threshold_pcts,
                "n_active": np.full(len(threshold_pcts), len(active_scores)),
                "n_predicted": [
                    np.count_nonzero(scores.values >= threshold)
                    for threshold in threshold_pcts / 100
                ],
                "n_correct": [
                    np.count_nonzero(active_scores >= threshold)
                    for threshold in threshold_pcts / 100
                ],
            }
        )

    counts = model.map_scores(
        examples.select("active"),
        reduce_scores,
        f"threshold_pct int, {_CONFUSION_COUNT_FIELDS}",
    )
    thresholds_df = examples.sparkSession.createDataFrame(
        pa.table({"threshold_pct": threshold_pcts})
    )
    counts = counts.frame.unionByName(thresholds_df, allowMissingColumns=True)
    return _with_precision_recall(
        counts.groupBy("threshold_pct").agg(*_sum_columns(*CONFUSION_COUNT_COLUMNS))
    )


def compute_item_metrics(
    model: Autoencoder, examples: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return confusion counts, ``precision``, ``recall`` and ``mean_score`` for every vocabulary item."""

    def reduce_scores(scores: ScoreMatrix) -> pa.RecordBatch:
        totals = {
            "n_scores": np.full(len(scores.ids), len(scores.rows)),
            "score_sum": scores.values.sum(axis=0),
        }
        return pa.record_batch(
            {
                "item_index": scores.ids,
                **totals,
                **_compute_confusion_counts(scores, threshold, 1),
            }
        )

    schema = (
        f"item_index int, n_scores bigint, score_sum double, {_CONFUSION_COUNT_FIELDS}"
    )
    counts = model.map_scores(examples.select("active"), reduce_scores, schema).frame
    mean_score = (F.sum("score_sum") / F.sum("n_scores")).alias("mean_score")
    per_slot_df = counts.groupBy("item_index").agg(
        *_sum_columns(*CONFUSION_COUNT_COLUMNS), mean_score
    )
    return _with_precision_recall(
        model.vocabulary.frame.join(per_slot_df, "item_index", "left").fillna(
            0, list(CONFUSION_COUNT_COLUMNS)
        )
    )


def recommend(
    model: Autoencoder, examples: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return ``rank``, ``item_token`` and ``score`` for the top ``k`` items that each example has not viewed.

    The result is exact, although slots that cannot reach the top ``k`` are pruned; see :mod:`.top_slots`.
    """

    def search_top_k(
        encoded: EncodedBatches, params: network.Parameters, slots: np.ndarray
    ) -> Batches:
        index = SlotSearch.of(params)
        for batch, latent in encoded:
            excluded = network.Cells.of(batch["excluded"], network.PER_ITEM).within(
                slots
            )
            columns, scores, _ = index.best(
                network.compute_decoder_hidden(params, latent.mu),
                (excluded.rows, excluded.slots),
                k,
            )
            valid_indices = rows, positions = np.nonzero(np.isfinite(scores))
            ranks = (positions + 1).astype(np.int32)
            key_rows = batch.select(keys).take(rows)
            yield with_columns(
                key_rows,
                rank=ranks,
                item_index=slots[columns[valid_indices]],
                score=scores[valid_indices],
            )

    input_df = examples.select(
        *keys, "active", F.array_prepend("active", RESERVED_SLOT).alias("excluded")
    )
    top_k_df, is_complete = model.map_encoded(
        input_df,
        search_top_k,
        build_keyed_schema(input_df, keys, "rank int, item_index int, score double"),
    )
    if not is_complete:
        top_k_df = top_k_per_group(top_k_df, keys, [F.desc("score"), "item_index"], k)
    return lookup_join(top_k_df, model.vocabulary, "item_index").select(
        *keys, "rank", "item_token", "score"
    )


def _select_block_rows(scores: ScoreMatrix, columns: Sequence[str]) -> pa.RecordBatch:
    return with_columns(
        scores.rows.select(columns), first_slot=np.full(len(scores.rows), scores.ids[0])
    )


def _compute_confusion_counts(
    scores: ScoreMatrix, threshold: float, axis: int
) -> dict[str, np.ndarray]:
    """Count the active, predicted and correctly predicted cells per row (axis 0) or per slot (axis 1)."""
    active = scores.cells("active")
    predicted = scores.values >= threshold
    length = predicted.shape[axis]
    return {
        "n_active": np.bincount(active[axis], minlength=length),
        "n_predicted": np.count_nonzero(predicted, axis=1 - axis),
        "n_correct": np.bincount(active[axis][predicted[active]], minlength=length),
    }


def _sum_columns(*columns: str) -> list[Column]:
    return [F.zeroifnull(F.sum(column)).alias(column) for column in columns]


def _with_precision_recall(counts: DataFrame) -> DataFrame:
    divisors = {"precision": "n_predicted", "recall": "n_active"}
    return counts.withColumns(
        {
            metric: F.zeroifnull(F.try_divide("n_correct", divisor))
            for metric, divisor in divisors.items()
        }
    )
