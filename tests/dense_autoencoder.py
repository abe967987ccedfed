"""A dense NumPy reference implementation for validating the distributed autoencoder."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clickembed.models.autoencoder.network import FIRST_ITEM, LayerWidths
from clickembed.sources.staging import create_local_df


@dataclass
class DenseAutoencoder:
    """Each layer is a single weight matrix with the bias as its last column."""

    layers: dict[str, np.ndarray]
    content: np.ndarray
    lookup: str = FIRST_ITEM

    @classmethod
    def random(
        cls, widths: LayerWidths, content: np.ndarray, lookup: str = FIRST_ITEM
    ) -> "DenseAutoencoder":
        rng = np.random.default_rng(1)
        shapes = widths.layer_shapes(len(content)).items()
        return cls(
            {
                name: rng.normal(0, 0.4, (n_units, n_inputs + 1))
                for name, (n_units, n_inputs) in shapes
            },
            content,
            lookup,
        )

    @classmethod
    def from_checkpoint(
        cls, checkpoint: DataFrame, content: np.ndarray
    ) -> "DenseAutoencoder":
        layers = {}
        for row in sorted(checkpoint.collect(), key=lambda row: row.unit):
            layers.setdefault(row.layer, []).append([*row.weights, row.bias])
        return cls({name: np.array(units) for name, units in layers.items()}, content)

    def checkpoint(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, unit, params[:-1], params[-1])
            for name, matrix in self.layers.items()
            for unit, params in enumerate(matrix.tolist())
        ]
        return create_local_df(
            spark,
            rows[::-1],
            "layer string, unit bigint, weights array<double>, bias double",
        )

    def forward(
        self, batch: list[list[int]], noise: np.ndarray | float = 0.0
    ) -> dict[str, np.ndarray]:
        """Run the forward pass and return all intermediate values, with each layer's input keyed by layer name."""
        cache = {"x": np.zeros((len(batch), len(self.content)))}
        cache["shown"] = np.zeros(cache["x"].shape, int)
        for row, active_slots in enumerate(batch):
            cache["x"][row, active_slots] = 1
            cache["shown"][row, active_slots] = (
                min(active_slots, default=0)
                if self.lookup == FIRST_ITEM
                else active_slots
            )

        def linear(name: str, inputs: np.ndarray) -> np.ndarray:
            cache[name] = np.column_stack([inputs, np.ones(len(inputs))])
            return cache[name] @ self.layers[name].T

        scores = linear("content2", linear("content1", self.content))[:, 0]
        hidden = np.maximum(linear("encoder", scores[cache["shown"]]), 0)
        mu = linear("enc_mu", hidden)
        logvar = linear("enc_logvar", hidden)
        z = mu + noise * np.exp(logvar / 2)
        y = 1 / (1 + np.exp(-linear("decoder2", np.maximum(linear("decoder1", z), 0))))
        bce = -np.log(np.where(cache["x"] == 1, y, 1 - y)).sum(axis=1)
        kld = -0.5 * (1 + logvar - mu**2 - np.exp(logvar)).sum(axis=1)
        return cache | {"mu": mu, "logvar": logvar, "y": y, "bce": bce, "kld": kld}

    def gradients(self, batch: list[list[int]]) -> dict[str, np.ndarray]:
        """Return the per-layer gradients of the summed loss, without sampling noise."""
        cache, gradients = self.forward(batch), {}

        def backward(name: str, d_outputs: np.ndarray) -> np.ndarray:
            gradients[name] = d_outputs.T @ cache[name]
            return d_outputs @ self.layers[name][:, :-1]

        d_z = backward(
            "decoder1",
            backward("decoder2", cache["y"] - cache["x"])
            * (cache["decoder2"][:, :-1] > 0),
        )
        d_hidden = backward("enc_mu", d_z + cache["mu"]) + backward(
            "enc_logvar", (np.exp(cache["logvar"]) - 1) / 2
        )
        d_scores = np.zeros(len(self.content))
        np.add.at(
            d_scores,
            cache["shown"],
            backward("encoder", d_hidden * (cache["enc_mu"][:, :-1] > 0)),
        )
        backward("content1", backward("content2", d_scores[:, None]))
        return gradients

    def train(
        self, batch: list[list[int]], steps: int
    ) -> list[tuple[int, float, float]]:
        """Train with full-batch Adam and return the mean losses after 0, 1, ..., ``steps`` steps."""
        losses = [*self.train_on([batch] * steps), self.mean_losses(batch)]
        return [(step, *loss) for step, loss in enumerate(losses)]

    def train_on(self, batches: list[list[list[int]]]) -> list[tuple[float, float]]:
        """Run one Adam step per batch and return each batch's mean losses before its update."""
        first_moment = dict.fromkeys(self.layers, 0)
        second_moment = dict.fromkeys(self.layers, 0)
        losses = []
        for step, batch in enumerate(batches, start=1):
            losses.append(self.mean_losses(batch))
            for name, gradient in self.gradients(batch).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                denom = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
                self.layers[name] = (
                    self.layers[name]
                    - 1e-3 * first_moment[name] / (1 - 0.9**step) / denom
                )
        return losses

    def mean_losses(self, batch: list[list[int]]) -> tuple[float, float]:
        outputs = self.forward(batch)
        return float(outputs["bce"].mean()), float(outputs["kld"].mean())
