"""Shared training utilities: bounded sampling of labelled documents and an Adam optimizer."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, target_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and the 0/1 ``target_cols``.

    Labels with a null id or target are dropped, and conflicting labels resolve to 1. If an id has several texts,
    the lexicographically largest is used. The broadcast is limited to ``max_rows`` rows.
    """
    labels_by_doc = labels.select("doc_id", *target_cols).dropna().groupBy("doc_id")
    deduplicated_labels = labels_by_doc.agg(
        *(F.max(F.col(name).cast("int")).alias(name) for name in target_cols)
    )
    matched_labels = deduplicated_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", *target_cols).agg(
        F.max("text").alias("text")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_layer_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return random weights of shape ``(..., fan_in, fan_out)``, scaled to preserve the input variance."""
    return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)


def minimize_with_adam(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Optimize the weights with Adam, decaying the learning rate linearly to zero."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
