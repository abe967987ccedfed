"""Test scoring and exact training steps in the replicated and sharded layouts against the dense reference."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickembed.limits import MODEL_BYTES, TILE_BYTES
from clickembed.models.autoencoder import network, scoring
from clickembed.models.autoencoder.checkpoint import (
    check_shapes,
    collect_core_parameters,
    collect_parameters,
    from_parameters,
    from_slot_table,
    to_slot_table,
)
from clickembed.models.autoencoder.latents import sample_latents
from clickembed.models.autoencoder.loading import (
    autoencoder_from_checkpoint,
    load_autoencoder,
)
from clickembed.models.autoencoder.network import (
    LOOKUP_MODES,
    PER_ITEM,
    Cells,
    LayerWidths,
)
from clickembed.models.autoencoder.sharded import ShardedAutoencoder
from clickembed.operators.validation import DataError
from clickembed.sources.staging import create_local_df
from tests.builders import make_content_df, make_vocabulary
from tests.comparison import assert_same_rows
from tests.dense_autoencoder import DenseAutoencoder

WIDTHS = LayerWidths(content=5, item=4, hidden=6, latent=3)
ACTIVE_INDICES = [[1, 2, 9], [], [9], [3, 4], [1, 2, 9], list(range(1, 10)), [5, 6, 8]]

# Slot 0 is reserved and item 3 has no description embedding.
CONTENT = np.random.default_rng(0).normal(size=(10, 5)).astype(np.float32).astype(float)
CONTENT[[0, 3]] = 0

SHARDED_LIMITS = {MODEL_BYTES: 0, TILE_BYTES: 600}
parametrize_layouts = pytest.mark.parametrize(
    "limits", [{}, SHARDED_LIMITS], ids=["replicated", "sharded"]
)


@pytest.fixture(scope="module")
def examples(spark):
    return create_local_df(
        spark, list(enumerate(ACTIVE_INDICES)), "id bigint, active array<int>"
    ).repartition(2)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return make_vocabulary(spark, range(1, 10))


@pytest.fixture(scope="module")
def content(spark):
    return make_content_df(
        spark,
        [
            (item_id, vector.tolist())
            for item_id, vector in enumerate(CONTENT)
            if vector.any()
        ],
    )


@parametrize_layouts
def test_scores_match_dense_model(
    spark, examples, vocabulary, content, set_limits, limits
):
    set_limits(limits)
    dense = DenseAutoencoder.random(WIDTHS, CONTENT)
    expected = dense.forward(ACTIVE_INDICES)
    model = autoencoder_from_checkpoint(dense.checkpoint(spark), vocabulary, content)
    assert isinstance(model, ShardedAutoencoder) == bool(limits)
    active = expected["x"] == 1
    predicted = expected["y"] >= 0.5

    scores = sorted(scoring.score_slots(model, examples, ["id"]).collect())
    np.testing.assert_allclose([row.scores for row in scores], expected["y"])
    losses = sorted(scoring.compute_losses(model, examples, ["id"]).collect())
    np.testing.assert_allclose(
        [row[1:3] for row in losses],
        np.column_stack([expected["bce"], expected["kld"]]),
    )
    predictions = sorted(scoring.predict_slots(model, examples, ["id"]).collect())
    assert [row.predicted for row in predictions] == [
        np.flatnonzero(row).tolist() for row in predicted
    ]
    counts = (
        len(ACTIVE_INDICES),
        active.sum(),
        predicted.sum(),
        (active & predicted).sum(),
    )
    assert scoring.compute_precision_recall(model, examples).first() == (
        *counts,
        counts[3] / counts[2],
        counts[3] / counts[1],
    )

    ranked_unseen = [
        [slot for slot in np.argsort(-y) if slot and slot not in seen]
        for y, seen in zip(expected["y"], ACTIVE_INDICES)
    ]
    expected_top_k = [
        (row_id, rank, f"t{slot}")
        for row_id, slots in enumerate(ranked_unseen)
        for rank, slot in enumerate(slots[:7], 1)
    ]
    assert_same_rows(
        scoring.recommend(model, examples, ["id"], k=7).drop("score").collect(),
        expected_top_k,
    )


@parametrize_layouts
def test_saved_model_preserves_lookup_mode(
    spark, examples, vocabulary, content, tmp_path, set_limits, limits
):
    set_limits(limits)
    dense = DenseAutoencoder.random(WIDTHS, CONTENT, PER_ITEM)
    autoencoder_from_checkpoint(
        dense.checkpoint(spark), vocabulary, content, PER_ITEM
    ).save(str(tmp_path))
    encoded = sorted(
        load_autoencoder(str(tmp_path), content).encode(examples).collect()
    )
    for column in ("mu", "logvar"):
        np.testing.assert_allclose(
            [row[column] for row in encoded], dense.forward(ACTIVE_INDICES)[column]
        )


@parametrize_layouts
def test_decodes_latents_without_content_embeddings(
    spark, vocabulary, set_limits, limits
):
    set_limits(limits)
    dense = DenseAutoencoder.random(WIDTHS, CONTENT)
    expected = dense.forward(
        ACTIVE_INDICES,
        np.random.default_rng(3).normal(size=(len(ACTIVE_INDICES), WIDTHS.latent)),
    )
    rows = list(
        zip(
            range(len(ACTIVE_INDICES)),
            expected["decoder1"][:, :-1].tolist(),
            ACTIVE_INDICES,
        )
    )
    latents = create_local_df(
        spark, rows, "id bigint, z array<double>, active array<int>"
    )
    decoder = autoencoder_from_checkpoint(
        dense.checkpoint(spark), vocabulary, content=None
    )

    expected_predictions = [
        (row_id, np.flatnonzero(y >= 0.5).tolist())
        for row_id, y in enumerate(expected["y"])
    ]
    assert (
        sorted(
            scoring.decode_latents(decoder, latents.drop("active"), ["id"]).collect()
        )
        == expected_predictions
    )
    decoded = sorted(scoring.decode_latents(decoder, latents, ["id"]).collect())
    np.testing.assert_allclose([row.bce for row in decoded], expected["bce"])


def test_metrics_are_zero_for_empty_input(spark, examples, vocabulary, content):
    model = autoencoder_from_checkpoint(
        DenseAutoencoder.random(WIDTHS, CONTENT).checkpoint(spark), vocabulary, content
    )
    empty_df = examples.filter("id < 0")
    assert scoring.compute_precision_recall(model, empty_df).collect() == [(0,) * 6]
    assert scoring.sweep_thresholds(model, empty_df, [50]).collect() == [
        (50, 0, 0, 0, 0, 0)
    ]
    item_metrics = scoring.compute_item_metrics(model, empty_df).select(
        "n_active", "recall", "mean_score"
    )
    assert item_metrics.collect() == [(0, 0, None)] * 9


def test_loss_is_bounded_for_saturated_probabilities():
    assert network.binary_cross_entropy(
        np.array([[0.0, 1.0, 0.0]]), ([0], [0])
    ).tolist() == [200]


@pytest.mark.parametrize(
    ("kept_rows", "n_slots", "message"),
    [
        ("true", 11, "layer encoder has"),
        ("layer <> 'enc_mu'", 10, "lacks the layers"),
        ("layer <> 'decoder1' OR unit <> 2", 10, "each unit once"),
    ],
)
def test_rejects_checkpoint_with_invalid_shape(spark, kept_rows, n_slots, message):
    with pytest.raises(DataError, match=message):
        check_shapes(
            DenseAutoencoder.random(WIDTHS, CONTENT)
            .checkpoint(spark)
            .filter(kept_rows),
            n_slots,
        )


def test_rejects_duplicate_units_even_if_index_sum_matches(spark):
    duplicate_units = F.expr(
        "IF(layer = 'decoder1', element_at(array(0, 0, 2, 3, 5, 5), CAST(unit AS INT) + 1), unit)"
    )
    with pytest.raises(DataError, match="each unit once"):
        check_shapes(
            DenseAutoencoder.random(WIDTHS, CONTENT)
            .checkpoint(spark)
            .withColumn("unit", duplicate_units)
        )


def test_checkpoint_round_trips_through_slot_table(spark):
    checkpoint = DenseAutoencoder.random(
        WIDTHS, np.zeros((9000, WIDTHS.content))
    ).checkpoint(spark)
    restored = from_slot_table(
        collect_core_parameters(checkpoint), to_slot_table(checkpoint)
    )
    assert sorted(restored.collect()) == sorted(checkpoint.collect())


def test_latent_noise_is_standard_normal_and_deterministic(spark):
    encoded = spark.range(4000).withColumns(
        {"mu": F.lit([1.0, -2.0]), "logvar": F.lit([0.0, np.log(4).item()])}
    )
    samples = sorted(sample_latents(encoded, F.col("id")).collect())
    noise = (np.array([row.z for row in samples]) - [1, -2]) / [1, 2]
    np.testing.assert_allclose(noise.mean(axis=0), 0, atol=0.06)
    np.testing.assert_allclose(np.cov(noise.T), np.eye(2), atol=0.08)
    assert (abs(noise) < 1).mean() == pytest.approx(0.683, abs=0.02)
    assert (
        sorted(sample_latents(encoded.repartition(3), F.col("id")).collect()) == samples
    )


@pytest.mark.parametrize("lookup", LOOKUP_MODES)
def test_gradients_match_finite_differences(spark, lookup):
    dense = DenseAutoencoder.random(WIDTHS, CONTENT, lookup)
    noise = np.random.default_rng(2).normal(size=(len(ACTIVE_INDICES), WIDTHS.latent))
    cells = Cells.of(pa.array(ACTIVE_INDICES), lookup)
    weights = collect_parameters(dense.checkpoint(spark))
    gradients = network.compute_batch_gradients(
        weights, CONTENT @ network.compute_content_projection(weights), cells, noise
    )
    gradients |= network.compute_content_gradients(
        weights, gradients["lifts"] @ CONTENT, gradients["base"]
    )

    def compute_perturbed_loss(layer: np.ndarray, index: tuple, delta: float) -> float:
        layer[index] += delta
        outputs = dense.forward(ACTIVE_INDICES, noise)
        layer[index] -= delta
        return (outputs["bce"] + outputs["kld"]).sum()

    for name, gradient in DenseAutoencoder.from_checkpoint(
        from_parameters(spark, gradients), CONTENT
    ).layers.items():
        layer = dense.layers[name]
        loss_diffs = [
            compute_perturbed_loss(layer, index, 1e-6)
            - compute_perturbed_loss(layer, index, -1e-6)
            for index in np.ndindex(layer.shape)
        ]
        np.testing.assert_allclose(
            gradient.ravel(), np.array(loss_diffs) / 2e-6, atol=1e-5
        )


def assert_same_weights(trainer, dense: DenseAutoencoder) -> None:
    actual = DenseAutoencoder.from_checkpoint(trainer.checkpoint(), CONTENT)
    for name, layer in dense.layers.items():
        np.testing.assert_allclose(actual.layers[name], layer, atol=1e-9)
