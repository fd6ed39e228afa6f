"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, ICML 2018).

Labels are available only at the document level. The model encodes each passage, learns its relevance to the label
with gated attention, and scores the attention-weighted mean of the encodings.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from candlemill.llm.learning import (
    Weights,
    sample_labelled_docs,
    minimize_with_adam,
    init_layer_weights,
    sigmoid,
)
from candlemill.llm.passages import (
    NUM_PASSAGE_FEATURES,
    count_passages,
    encode_passages,
)
from candlemill.llm.tasks import map_texts, materialize_small_table
from candlemill.llm.words import split_words

THRESHOLD = 0.3

_ENCODING_DIM = 32
_ATTENTION_DIM = 16
_BATCH_ROWS = 64
_WEIGHT_DECAY = 2e-4


class Activations(NamedTuple):
    """Forward pass results. The first four arrays are per passage and the last two are per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Scores whole texts from 0 to 1. Scores depend only on the text, and null texts are treated as empty."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 4000,
        total_passages: int = 200_000,
        steps: int = 1200,
    ) -> Self:
        """Train on a sample to predict the ``quality`` column of ``labels`` (see ``sample_labelled_docs``).

        Sampled documents are never truncated. Sampling stops after ``max_rows`` documents, or after the document
        that brings the passage count to ``total_passages``. Each passage takes 740 bytes of memory. These limits do
        not apply to scoring. If there are no usable labels, every text scores 0.5.
        """

        def encode_bags(texts: pa.Array) -> pa.Array:
            features, counts = encode_passages(texts)
            return pack_lists(
                features.ravel(), sizes_to_offsets(counts * NUM_PASSAGE_FEATURES)
            )

        sample = _limit_by_passage_count(
            sample_labelled_docs(docs, labels, ["quality"], max_rows), total_passages
        )
        encoded = sample.select(
            "doc_id",
            "quality",
            map_texts("text", encode_bags, "array<float>").alias("bag"),
        )
        table = encoded.toArrow().sort_by("doc_id")
        values, offsets = unpack_lists(table["bag"].combine_chunks())
        features, offsets = (
            values.reshape(-1, NUM_PASSAGE_FEATURES),
            offsets // NUM_PASSAGE_FEATURES,
        )
        counts = np.diff(offsets)
        targets = table["quality"].to_numpy().astype(np.float32)
        rng = np.random.default_rng(0)

        def compute_batch_gradients(weights: Weights) -> Weights:
            doc_idx, sample_counts = np.unique(
                rng.integers(len(targets), size=_BATCH_ROWS), return_counts=True
            )
            batch = features[concat_ranges(offsets[doc_idx], counts[doc_idx])]
            gradients = compute_gradients(
                weights,
                batch,
                counts[doc_idx],
                targets[doc_idx],
                sample_counts.astype(np.float32),
            )
            return {
                name: gradient + _WEIGHT_DECAY * weights[name]
                for name, gradient in gradients.items()
            }

        return cls(
            minimize_with_adam(
                init_weights(rng),
                compute_batch_gradients,
                steps if len(targets) else 0,
                rate=0.02,
            )
        )

    def score(self, column: str = "text") -> Column:
        """Return a column with each text's predicted probability of label 1."""
        return map_texts(column, lambda texts: pa.array(self.predict(texts)), "double")

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, keeping all columns. Does not shuffle."""
        return docs.filter(self.score() >= threshold)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return quality scores for a batch of texts."""
        return forward(self.weights, *encode_passages(texts)).scores.astype(np.float64)


def _limit_by_passage_count(sample: DataFrame, total_passages: int) -> DataFrame:
    """Take whole documents in id hash order until the cumulative passage count reaches ``total_passages``."""
    passage_count = map_texts(
        "text",
        lambda texts: pa.array(count_passages(np.diff(split_words(texts)[1]))),
        "bigint",
    )
    docs_with_counts = materialize_small_table(
        sample.withColumns({"turn": F.xxhash64("doc_id"), "passages": passage_count})
    )
    doc_sizes = docs_with_counts.select("turn", "passages").toArrow().sort_by("turn")
    excluded_hashes = doc_sizes["turn"].to_numpy()[
        sizes_to_offsets(doc_sizes["passages"].to_numpy())[:-1] >= total_passages
    ]
    return (
        docs_with_counts.filter(F.col("turn") < int(excluded_hashes[0]))
        if len(excluded_hashes)
        else docs_with_counts
    )


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize the network weights."""
    return {
        "encoder": init_layer_weights(rng, NUM_PASSAGE_FEATURES, _ENCODING_DIM),
        "encoder_bias": np.zeros(_ENCODING_DIM, np.float32),
        "content": init_layer_weights(rng, _ENCODING_DIM, _ATTENTION_DIM),
        "gate": init_layer_weights(rng, _ENCODING_DIM, _ATTENTION_DIM),
        "attention": init_layer_weights(rng, _ATTENTION_DIM, 1),
        "output": np.zeros((_ENCODING_DIM, 1), np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, features: np.ndarray, counts: np.ndarray) -> Activations:
    """Run a forward pass. ``counts`` holds the number of passages in each document."""
    doc_starts = sizes_to_offsets(counts)[:-1]
    doc_idx = parent_indices(counts)
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, doc_starts)[doc_idx]
    )
    attention = exp_logits / np.add.reduceat(exp_logits, doc_starts)[doc_idx]
    pooled = np.add.reduceat(attention * encoded, doc_starts)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])[:, 0]
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights,
    features: np.ndarray,
    counts: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray | None = None,
) -> Weights:
    """Compute gradients of the mean per-document cross-entropy, optionally weighted by ``sample_weights``."""
    sample_weights = np.ones_like(targets) if sample_weights is None else sample_weights
    encoded, content, gate, attention, pooled, scores = forward(
        weights, features, counts
    )
    doc_idx = parent_indices(counts)
    d_logit = (sample_weights * (scores - targets))[:, None] / sample_weights.sum()
    d_pooled = (d_logit @ weights["output"].T)[doc_idx]
    d_attention_logits = attention * (d_pooled * (encoded - pooled[doc_idx])).sum(
        axis=1, keepdims=True
    )
    d_gated = d_attention_logits @ weights["attention"].T
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_attention_logits,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(axis=0),
    }
