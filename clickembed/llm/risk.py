"""Empirical risk minimisation for a classifier over a full corpus, using few passes over the data.

Each pass aggregates the loss, gradient and Hessian bound over all examples, on the executors, at several candidate
points. The best candidate determines the next Newton step, so the line search needs no extra pass.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_matrix
from clickembed.llm.linear import sigmoid
from clickembed.operators.sums import Batches
from clickembed.operators.tiles import compute_tile_count
from clickembed.sources.staging import Sized

STEP_SIZES = (1 / 16, 1 / 4, 1 / 2, 1, 2, 4, 8)
MAX_PASSES, TOLERANCE = 30, 1e-4

# Maps logits to the per-example losses for the negative label and their derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def logistic_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, logits), sigmoid(logits)


def sigmoid_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    probs = sigmoid(logits)
    return probs, probs * (1 - probs)


class Term(NamedTuple):
    """A risk term at each candidate point: its ``value``, gradient (``slope``) and Hessian bound (``curvature``)."""

    value: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray

    def plus(self, other: "Term", weight: float = 1.0) -> "Term":
        return Term(
            *(
                left + factor * right
                for left, right, factor in zip(
                    self, other, (weight, weight, abs(weight))
                )
            )
        )


def mean_loss(examples: np.ndarray, points: np.ndarray, loss: Loss) -> Term:
    """Compute the mean loss over in-memory examples. Negate the examples to get the loss for the positive label."""
    logits = points @ examples.T
    losses, derivatives = loss(logits)
    hessians = np.array(
        [examples.T * weights @ examples for weights in sigmoid_loss(logits)[1]]
    )
    return Term(
        losses.mean(axis=1),
        derivatives @ examples / len(examples),
        hessians / len(examples),
    )


def corpus_loss(
    corpus: Sized,
    prepare: Callable[[np.ndarray], np.ndarray],
    points: np.ndarray,
    loss: Loss,
) -> Term:
    """Compute :func:`mean_loss` over all rows of a table, using ``prepare`` to convert ``features`` to examples."""
    n_rows, (n_points, n_params) = corpus.rows, points.shape

    def sum_partition(batches: Batches) -> Batches:
        totals = np.zeros(n_points * (1 + n_params + n_params**2))
        for batch in batches:
            term = mean_loss(prepare(to_matrix(batch["features"])), points, loss)
            totals += np.concatenate(term, axis=None) * (len(batch) / n_rows)
        yield pa.record_batch({"place": np.arange(len(totals)), "share": totals})

    n_tasks = max(
        compute_tile_count(corpus),
        corpus.frame.sparkSession.sparkContext.defaultParallelism,
    )
    partials = (
        corpus.frame.select("features")
        .coalesce(n_tasks)
        .mapInArrow(sum_partition, "place long, share double")
    )
    # Sum as decimals so that the result does not depend on the aggregation order.
    sums = partials.groupBy("place").agg(
        F.sum(F.col("share").cast("decimal(28, 18)")).cast("double").alias("sum")
    )
    totals = sums.toArrow().sort_by("place")["sum"].to_numpy()
    value, gradient, hessian = np.split(totals, [n_points, n_points + points.size])
    return Term(
        value,
        gradient.reshape(points.shape),
        hessian.reshape(n_points, n_params, n_params),
    )


def l2_penalty_term(points: np.ndarray, strength: float) -> Term:
    """Return the L2 penalty ``strength * ||w||^2 / 2``. The last parameter is the bias and is not regularised."""
    weights = np.append(np.full(points.shape[1] - 1, strength), 0)
    return Term(
        np.square(points) @ weights / 2,
        points * weights,
        np.array([np.diag(weights)] * len(points)),
    )


def minimise_clipped(
    compute_terms: Callable[[np.ndarray], tuple[Term, Term]], points: np.ndarray
) -> np.ndarray:
    """Minimise ``base + max(0, clipped)`` from the best initial point, until a pass gains less than ``TOLERANCE``."""
    best_point, best_risk = points[0], np.inf
    for _ in range(MAX_PASSES):
        base, clipped = compute_terms(points)
        risks = base.value + np.maximum(clipped.value, 0)
        best_idx, improvement = risks.argmin(), best_risk - risks.min()
        if improvement > 0:
            best_point = points[best_idx]
            best_risk = risks[best_idx]
        if improvement < TOLERANCE:
            break
        eigvals, eigvecs = np.linalg.eigh(
            base.curvature[best_idx] + clipped.curvature[best_idx]
        )
        base_dir, clip_dir = (
            eigvecs / (eigvals + 1e-6) @ eigvecs.T @ term.slope[best_idx]
            for term in (base, clipped)
        )
        steps = np.array(STEP_SIZES)[:, None]
        grad = clipped.slope[best_idx]
        # The clipped term has full weight if it stays positive after the step, otherwise just enough to keep it at 0.
        clip_weight = np.clip(
            (clipped.value[best_idx] / steps - grad @ base_dir)
            / max(grad @ clip_dir, 1e-12),
            0,
            1,
        )
        points = best_point - steps * (base_dir + clip_weight * clip_dir)
    return best_point
