"""Test the steps within a training interval against reference full-batch gradients."""

import threading

import numpy as np
import pyarrow as pa
import pytest

from clickembed.models.autoencoder import network
from clickembed.models.autoencoder.network import Cells, LayerWidths

WIDTHS = LayerWidths(content=5, item=4, hidden=6, latent=3)
RATE = 0.01
SEED = 7


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize("extreme", [0.5, 0, 1, 1 - 1e-7])
def test_total_loss_matches_sum_of_row_losses_even_when_saturated(dtype, extreme):
    probabilities = np.random.default_rng(0).random((7, 13)).astype(dtype)
    positive_indices = ([0, 1, 6], [0, 1, 12])
    probabilities[::2] = extreme
    expected = network.binary_cross_entropy(probabilities, positive_indices).sum()
    assert network.total_binary_cross_entropy(
        probabilities, positive_indices
    ) == pytest.approx([expected], rel=1e-6)
