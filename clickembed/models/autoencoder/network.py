"""Forward and backward passes of the autoencoder over one batch of examples.

Slot ``j`` has the content score ``c(j) = content2(content1(description vector))``. The encoder takes
one score per slot: a viewed item's score for active slots, and the base score ``c(0)`` of a zero vector
for all others. Decomposing this dense input into ``c(0)`` plus a content offset ``c(j) - c(0)`` (``lifts``)
on the active slots makes it sparse, and each item is projected once instead of once per session.

Only ``SLOT_PARAMETERS`` grow with the vocabulary. Every function also accepts a single block of
these parameters, in which case its results are additive across blocks.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clickembed.functions.arrays import ListColumn, single_threaded_matvec, unnest
from clickembed.functions.draws import random_uniform_rows

Parameters = dict[str, np.ndarray]

# Which content score an active slot uses: that of the session's lowest slot, or its own.
FIRST_ITEM, PER_ITEM = "first_item", "per_item"
LOOKUP_MODES = (FIRST_ITEM, PER_ITEM)

# Parameters with one row per slot. The encoder weights are stored transposed to match this layout.
SLOT_PARAMETERS = ("encoder.columns", "decoder2.weights", "decoder2.bias")

# Cap on each slot's cross-entropy, so a saturated output cannot make the loss infinite.
MAX_SLOT_LOSS = 100.0

# Training clips the variance at this fraction of its dtype's exponent range (e^50 in float32). By then the gradient is
# too large to square, so clipping does not affect the Adam update, and it prevents overflow in the earlier layers.
_MAX_EXPONENT_SHARE = 0.56

# Likelihoods multiplied together per log call. One minus a probability is zero or above 1e-16, so no product underflows.
_FACTORS_PER_LOGARITHM = 16

# Initialisation gain for the two ReLU layers (He et al., 2015). Without it the decoder can ignore the latent
# for hundreds of steps, making the results of short runs unreliable.
_RELU_GAIN = 6**0.5


@dataclass(frozen=True)
class LayerWidths:
    content: int = 768
    item: int = 300
    hidden: int = 256
    latent: int = 20

    def layer_shapes(self, n_slots: int) -> dict[str, tuple[int, int]]:
        """Return the ``(fan_out, fan_in)`` weight shape of each layer."""
        return {
            "content1": (self.item, self.content),
            "content2": (1, self.item),
            "encoder": (self.hidden, n_slots),
            "enc_mu": (self.latent, self.hidden),
            "enc_logvar": (self.latent, self.hidden),
            "decoder1": (self.hidden, self.latent),
            "decoder2": (n_slots, self.hidden),
        }

    def n_parameters(self, n_slots: int) -> int:
        return sum(
            fan_out * (fan_in + 1)
            for fan_out, fan_in in self.layer_shapes(n_slots).values()
        )


class Cells(NamedTuple):
    """Coordinates of the nonzero cells in a multi-hot batch; ``sources`` is the slot whose offset each cell uses."""

    n_rows: int
    rows: np.ndarray
    slots: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, active: ListColumn, lookup: str) -> "Cells":
        rows, slots = unnest(active)
        slots = slots.to_numpy()
        return cls(
            len(active),
            rows,
            slots,
            slots if lookup == PER_ITEM else slots[np.searchsorted(rows, rows)],
        )

    def within(self, block: np.ndarray | range) -> "Cells":
        """Return the cells in a contiguous block of slots, with slot indices relative to the block start."""
        in_block = (self.slots >= block[0]) & (self.slots <= block[-1])
        return Cells(
            self.n_rows,
            self.rows[in_block],
            self.slots[in_block] - block[0],
            self.sources[in_block],
        )


class Usage(NamedTuple):
    """``cells`` reindexed over their distinct slots (``used``); ``places`` holds each cell's column index."""

    cells: Cells
    used: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, cells: Cells) -> "Usage":
        return cls(cells, *np.unique(cells.slots, return_inverse=True))

    def lift_matrix(self, offsets: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.cells.n_rows, len(self.used)), offsets.dtype)
        matrix[self.cells.rows, self.places] = offsets[self.cells.sources]
        return matrix

    def lift_gradient(
        self, columns: np.ndarray, offsets: np.ndarray, d_input: np.ndarray
    ) -> np.ndarray:
        d_cells = (d_input @ columns[self.used].T)[self.cells.rows, self.places]
        return np.bincount(self.cells.sources, d_cells, len(offsets)).astype(
            offsets.dtype
        )


class LatentDistribution(NamedTuple):
    hidden: np.ndarray
    mu: np.ndarray
    logvar: np.ndarray


def init_core_parameters(widths: LayerWidths, n_slots: int, seed: int) -> Parameters:
    """Initialise the fixed-size weights and biases uniformly within 1/sqrt(fan_in), with a gain for ReLU weights."""
    rng, params = np.random.default_rng(seed), {}
    for layer, (fan_out, fan_in) in widths.layer_shapes(0).items():
        bound = widths.layer_shapes(n_slots)[layer][1] ** -0.5
        params[f"{layer}.weights"] = rng.uniform(
            -bound, bound, (fan_out, fan_in)
        ).astype(np.float32)
        params[f"{layer}.bias"] = rng.uniform(-bound, bound, fan_out).astype(np.float32)
    params["decoder1.weights"] *= _RELU_GAIN
    del params["encoder.weights"]
    return get_core_parameters(params)


def init_slot_parameters(
    widths: LayerWidths, n_slots: int, slots: np.ndarray, seed: int
) -> np.ndarray:
    """Initialise packed weights for ``slots`` like the core parameters, independently of which others are requested."""
    bounds = np.repeat(
        [_RELU_GAIN * n_slots**-0.5, widths.hidden**-0.5],
        [widths.hidden, widths.hidden + 1],
    )
    return (
        (2 * random_uniform_rows(slots.astype(np.int64), len(bounds), seed) - 1)
        * bounds
    ).astype(np.float32)


def get_core_parameters(params: Parameters) -> Parameters:
    """Return the parameters whose size does not depend on the vocabulary."""
    return {
        name: values for name, values in params.items() if name not in SLOT_PARAMETERS
    }


def cast_parameters(params: Parameters, dtype: type) -> Parameters:
    return {name: values.astype(dtype, copy=False) for name, values in params.items()}


def pack_slot_parameters(params: Parameters) -> np.ndarray:
    return np.column_stack([params[name] for name in SLOT_PARAMETERS])


def unpack_slot_parameters(matrix: np.ndarray) -> Parameters:
    n_hidden = matrix.shape[1] // 2
    return dict(
        zip(
            SLOT_PARAMETERS,
            (matrix[:, :n_hidden], matrix[:, n_hidden:-1], matrix[:, -1]),
        )
    )


def compute_content_projection(params: Parameters) -> np.ndarray:
    """Collapse the two linear content layers into one vector, whose dot product with an embedding is its offset."""
    return single_threaded_matvec(
        params["content1.weights"].T, params["content2.weights"][0]
    )


def compute_base_score(params: Parameters) -> np.floating:
    return _linear_forward(params, "content2", params["content1.bias"])[0]


def compute_baseline_input(params: Parameters) -> np.ndarray:
    """Return the encoder input for a session with no active slots, before the bias is added."""
    return compute_base_score(params) * params["encoder.columns"].sum(axis=0)


def compute_input_offsets(
    params: Parameters, cells: Cells, offsets: np.ndarray
) -> np.ndarray:
    """Return what each row's active slots add to the baseline input."""
    usage = Usage.of(cells)
    return usage.lift_matrix(offsets) @ params["encoder.columns"][usage.used]


def encode(params: Parameters, encoder_input: np.ndarray) -> LatentDistribution:
    hidden = np.maximum(encoder_input + params["encoder.bias"], 0)
    return LatentDistribution(
        hidden,
        _linear_forward(params, "enc_mu", hidden),
        _linear_forward(params, "enc_logvar", hidden),
    )


def sample(latent: LatentDistribution, noise: np.ndarray | float) -> np.ndarray:
    return latent.mu + np.asarray(noise, latent.mu.dtype) * np.exp(
        _clip_logvar(latent.logvar) / 2
    )


def compute_decoder_hidden(params: Parameters, z: np.ndarray) -> np.ndarray:
    return np.maximum(_linear_forward(params, "decoder1", z), 0)


def compute_slot_probabilities(params: Parameters, hidden: np.ndarray) -> np.ndarray:
    values = _linear_forward(params, "decoder2", hidden)
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)


def decode(params: Parameters, z: np.ndarray) -> np.ndarray:
    """Decode latent vectors into per-slot probabilities."""
    return compute_slot_probabilities(params, compute_decoder_hidden(params, z))


def binary_cross_entropy(
    probabilities: np.ndarray, active_indices: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return each row's binary cross-entropy, summed over slots; ``active_indices`` locates the positive labels."""
    likelihoods = 1 - probabilities
    likelihoods[active_indices] = probabilities[active_indices]
    with np.errstate(divide="ignore"):
        log_likelihoods = np.log(likelihoods, out=likelihoods)
    return -np.maximum(log_likelihoods, -MAX_SLOT_LOSS, out=log_likelihoods).sum(
        axis=1, dtype=np.float64
    )


def total_binary_cross_entropy(
    probabilities: np.ndarray, active_indices: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return :func:`binary_cross_entropy` summed over all rows, using far fewer log evaluations."""
    inactive_likelihoods = np.subtract(1, probabilities, order="C")
    inactive_likelihoods[active_indices] = 1
    flat = inactive_likelihoods.ravel()
    remainder = inactive_likelihoods.size % _FACTORS_PER_LOGARITHM
    products = np.append(
        flat[remainder:]
        .reshape(_FACTORS_PER_LOGARITHM, -1)
        .prod(axis=0, dtype=np.float64),
        flat[:remainder],
    )
    if not products.all():
        return binary_cross_entropy(probabilities, active_indices).sum(keepdims=True)
    active_likelihoods = np.maximum(
        probabilities[active_indices], np.exp(-MAX_SLOT_LOSS), dtype=np.float64
    )
    return -np.log(np.append(products, active_likelihoods)).sum(keepdims=True)


def kl_divergence(mu: np.ndarray, logvar: np.ndarray) -> np.ndarray:
    """Return the Kullback-Leibler divergence of each row's distribution from the standard normal."""
    return (np.square(mu) + np.expm1(logvar) - logvar).sum(axis=1, dtype=np.float64) / 2


def compute_logit_gradients(
    params: Parameters, hidden: np.ndarray, cells: Cells
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the total cross-entropy with respect to each logit, and the total itself."""
    d_logits = compute_slot_probabilities(params, hidden)
    bce = total_binary_cross_entropy(d_logits, (cells.rows, cells.slots))
    d_logits[cells.rows, cells.slots] -= 1
    return d_logits, bce


def compute_output_gradients(hidden: np.ndarray, d_logits: np.ndarray) -> Parameters:
    return {
        "decoder2.weights": d_logits.T @ hidden,
        "decoder2.bias": d_logits.sum(axis=0),
    }


def compute_latent_gradients(
    params: Parameters,
    latent: LatentDistribution,
    z: np.ndarray,
    hidden: np.ndarray,
    d_hidden: np.ndarray,
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate from the decoder's hidden layer to the encoder input, including the KL divergence term.

    Returns the intermediate layers' gradients (with the total ``kld``) and the gradient of the encoder input.
    """
    logvar = _clip_logvar(latent.logvar)
    unclipped_logvar = (
        logvar
        if np.array_equal(logvar, latent.logvar)
        else latent.logvar.astype(np.float64)
    )
    gradients = {"kld": kl_divergence(latent.mu, unclipped_logvar).sum(keepdims=True)}
    d_z = _linear_backward(params, "decoder1", z, d_hidden * (hidden > 0), gradients)
    d_mu = d_z + latent.mu
    d_logvar = (d_z * (z - latent.mu) + np.expm1(logvar)) / 2
    d_input = _linear_backward(params, "enc_mu", latent.hidden, d_mu, gradients)
    d_input += _linear_backward(
        params, "enc_logvar", latent.hidden, d_logvar, gradients
    )
    d_input *= latent.hidden > 0
    gradients["encoder.bias"] = d_input.sum(axis=0)
    return gradients, d_input


def compute_input_gradients(
    params: Parameters, cells: Cells, offsets: np.ndarray, d_input: np.ndarray
) -> Parameters:
    """Backpropagate from the encoder input to its weights, the content offsets (``lifts``) and the ``base`` score."""
    columns = params["encoder.columns"]
    d_baseline = d_input.sum(axis=0)
    usage = Usage.of(cells)
    d_columns = np.tile(compute_base_score(params) * d_baseline, (len(columns), 1))
    d_columns[usage.used] += usage.lift_matrix(offsets).T @ d_input
    return {
        "encoder.columns": d_columns,
        "lifts": usage.lift_gradient(columns, offsets, d_input),
        "base": (columns @ d_baseline).sum(keepdims=True),
    }


def compute_content_gradients(
    params: Parameters, d_projection: np.ndarray, d_base: np.ndarray
) -> Parameters:
    """Backpropagate from the content projection and the base score into the two content layers."""
    content2_weights = params["content2.weights"][0]
    return {
        "content1.weights": np.outer(content2_weights, d_projection),
        "content1.bias": content2_weights * d_base,
        "content2.weights": (
            single_threaded_matvec(params["content1.weights"], d_projection)
            + params["content1.bias"] * d_base
        )[None],
        "content2.bias": d_base,
    }


def compute_batch_gradients(
    params: Parameters, offsets: np.ndarray, cells: Cells, noise: np.ndarray | float
) -> Parameters:
    """Return the gradients of a batch's total loss, back to ``lifts`` and ``base``, plus the ``bce`` and ``kld`` totals."""
    latent = encode(
        params,
        compute_baseline_input(params) + compute_input_offsets(params, cells, offsets),
    )
    z = sample(latent, noise)
    hidden = compute_decoder_hidden(params, z)
    d_logits, bce = compute_logit_gradients(params, hidden, cells)
    gradients, d_input = compute_latent_gradients(
        params, latent, z, hidden, d_logits @ params["decoder2.weights"]
    )
    return (
        gradients
        | compute_output_gradients(hidden, d_logits)
        | compute_input_gradients(params, cells, offsets, d_input)
        | {"bce": bce}
    )


def _clip_logvar(logvar: np.ndarray) -> np.ndarray:
    return np.minimum(logvar, _MAX_EXPONENT_SHARE * np.log(np.finfo(logvar.dtype).max))


def _linear_forward(params: Parameters, layer: str, inputs: np.ndarray) -> np.ndarray:
    outputs = inputs @ params[f"{layer}.weights"].T
    outputs += params[f"{layer}.bias"]
    return outputs


def _linear_backward(
    params: Parameters,
    layer: str,
    inputs: np.ndarray,
    d_outputs: np.ndarray,
    gradients: Parameters,
) -> np.ndarray:
    gradients[f"{layer}.weights"], gradients[f"{layer}.bias"] = (
        d_outputs.T @ inputs,
        d_outputs.sum(axis=0),
    )
    return d_outputs @ params[f"{layer}.weights"]
