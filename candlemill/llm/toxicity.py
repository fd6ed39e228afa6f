"""Toxicity classification with classifier chains (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model whose features are the terms of a text and the probabilities of all
earlier categories. Training uses out-of-fold probabilities, so later models weight them according to how reliable
they will be on unseen text.

Term features are binary and the size feature is capped at a few pages, so a long document cannot dilute a few abusive
words. Nearby words with the same stem add extra terms, which distinguishes sustained abuse from a passing mention.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    run_start_mask,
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
    sigmoid,
)
from candlemill.llm.tasks import map_texts
from candlemill.llm.words import hash_words, mix_hashes, split_words
from candlemill.sinks.scratch import materialize

THRESHOLD = 0.5

# Seed words used to derive abuse subcategories for documents that are only labelled as toxic.
SEED_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid".split(),
    "dehumanizing": "filth garbage parasite scum subhuman trash vermin".split(),
    "contempt": "despicable disgusting pathetic repulsive useless worthless".split(),
}

# Characters substituted for letters to evade filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_STEM_LENGTHS = (3, 4, 5, 7)
_PASSAGE_WORDS = 400
_COUNTED_WORDS = 3
_TERM_BITS = 44
_TERM_MASK = (1 << _TERM_BITS) - 1
_TYPICAL_TERMS = 600

# To be selected, a term must raise the odds of a category by at least this factor.
_MIN_ODDS_RATIO = 8


def terms_of(texts: pa.Array) -> pa.ListArray:
    """Return the distinct word and stem hashes of each text, after lowercasing and normalizing leetspeak.

    The second and third words that share a stem within a passage each add an extra term.
    """
    tokens, offsets = split_words(texts)
    encoded_tokens = tokens.dictionary_encode()
    words, word_offsets = _normalize_tokens(encoded_tokens.dictionary)
    stems = [
        mix_hashes(hash_words(pc.utf8_slice_codeunits(words.dictionary, 0, size)))
        for size in _STEM_LENGTHS
    ]
    hashes = (
        np.column_stack([hash_words(words.dictionary), *stems])
        >> np.uint64(64 - _TERM_BITS)
    ).view(np.int64)
    is_distinct = np.diff(hashes, prepend=-1) != 0

    passage_ids, passage_to_text = _split_passages(offsets)
    passage_ids, token_ids = _distinct_pairs(
        passage_ids, encoded_tokens.indices.to_numpy()
    )
    word_counts = np.diff(word_offsets)[token_ids]
    token_word_ids = words.indices.to_numpy()[
        concat_ranges(word_offsets[token_ids], word_counts)
    ]
    passage_ids, word_ids = _distinct_pairs(
        np.repeat(passage_ids, word_counts), token_word_ids
    )

    keys = np.sort(
        (passage_ids[:, None] << _TERM_BITS | hashes[word_ids])[is_distinct[word_ids]]
    )
    positions = np.arange(len(keys))
    occurrence_index = positions - np.maximum.accumulate(
        positions * run_start_mask(keys)
    )
    terms = (keys & _TERM_MASK) ^ np.minimum(occurrence_index, _COUNTED_WORDS - 1)
    text_ids, distinct_terms = _distinct_pairs(
        passage_to_text[keys >> _TERM_BITS], terms
    )
    return pack_lists(
        distinct_terms, sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    )


def _normalize_tokens(tokens: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return each token's normalized words and their offsets. Runs of 3+ @ or $ are separators, not leetspeak."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(tokens), r"[@$]{3,}", " ")
    for symbol, letter in _LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    words, offsets = split_words(
        pc.replace_substring_regex(normalized, r"[^\pL\pM]+", " ")
    )
    return words.dictionary_encode(), offsets


def _split_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into evenly sized passages. Return each token's passage index and each passage's text index."""
    lengths = np.diff(offsets)
    passage_counts = -(-lengths // _PASSAGE_WORDS)
    text_ids = parent_indices(lengths)
    local_passage_ids = (
        (np.arange(len(text_ids)) - offsets[text_ids])
        * passage_counts[text_ids]
        // lengths[text_ids]
    )
    return sizes_to_offsets(passage_counts)[
        text_ids
    ] + local_passage_ids, parent_indices(passage_counts)


def _distinct_pairs(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(group_ids << _TERM_BITS | values)
    keys = keys[run_start_mask(keys)]
    return keys >> _TERM_BITS, keys & _TERM_MASK


@dataclass(frozen=True)
class DesignMatrix:
    """Linear model features: sparse term indicators as (``row``, ``term``) index pairs, plus ``dense`` columns."""

    row: np.ndarray
    term: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, terms: pa.ListArray, sizes: np.ndarray, vocabulary: np.ndarray) -> Self:
        """Build features from in-vocabulary terms, an intercept and text size (term count, including unknown terms)."""
        index = (
            pc.index_in(terms.flatten(), pa.array(vocabulary, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.diff(unpack_lists(terms)[1])
        log_size = np.log(
            np.clip(sizes, _TYPICAL_TERMS / 30, _TYPICAL_TERMS * 4) / _TYPICAL_TERMS
        )
        return cls(
            parent_indices(counts)[index >= 0],
            index[index >= 0],
            np.column_stack([np.ones(len(terms)), log_size]),
        )

    def given(self, probabilities: np.ndarray) -> Self:
        """Return a copy with one category's probabilities appended as a dense feature."""
        return type(self)(
            self.row, self.term, np.column_stack([self.dense, probabilities])
        )

    def predict(self, weights: Weights) -> np.ndarray:
        """Return the predicted probability for each row."""
        sparse_logits = np.bincount(
            self.row, weights["terms"][self.term], len(self.dense)
        )
        return sigmoid(sparse_logits + self.dense @ weights["dense"])

    def fit(
        self, targets: np.ndarray, seen: np.ndarray, vocabulary_size: int
    ) -> Weights:
        """Fit logistic regression on the ``seen`` rows. Term weights are non-negative, so terms cannot cancel out."""

        def compute_gradients(weights: Weights) -> Weights:
            np.maximum(weights["terms"], 0, out=weights["terms"])
            errors = (self.predict(weights) - targets) * seen
            return {
                "terms": np.bincount(self.term, errors[self.row], vocabulary_size)
                + 0.05
                + 0.02 * weights["terms"],
                "dense": errors @ self.dense + 0.02 * (weights["dense"] - prior),
            }

        prior = np.append(-4.0, np.zeros(self.dense.shape[1] - 1))
        fitted = minimize_with_adam(
            {"terms": np.zeros(vocabulary_size), "dense": prior},
            compute_gradients,
            steps=150,
            rate=0.4,
        )
        return {**fitted, "terms": np.maximum(fitted["terms"], 0)}


@dataclass(frozen=True)
class ClassifierChain:
    """Predicts a document-level probability for each category. Null text is treated as empty."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[Weights, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        seed_words: Mapping[str, Sequence[str]] | None = None,
        max_rows: int = 20_000,
        max_terms: int = 4096,
        num_folds: int = 4,
    ) -> Self:
        """Fit the binary ``categories`` columns of ``labels``, in order, on a sample (see ``sample_labelled_docs``).

        ``seed_words`` prepends extra categories: a document is positive for one if it has the last label and contains
        one of its seed words. The vocabulary is the ``max_terms`` terms most strongly associated with any category.
        Texts are deduplicated to prevent leakage across folds, keeping the union of their labels.
        If there are no usable labels, all probabilities are near zero.
        """
        sample = sample_labelled_docs(docs, labels, categories, max_rows)
        words = F.regexp_extract_all(
            F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), 0
        )
        seed_labels = {
            name: (
                (F.col(categories[-1]) == 1)
                & F.arrays_overlap(words, F.lit(list(seeds)))
            ).cast("int")
            for name, seeds in (seed_words or {}).items()
        }
        targets = F.array(*map(F.max, [*seed_labels.values(), *categories]))
        terms = map_texts("text", terms_of, "array<bigint>")
        deduplicated = sample.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), targets.alias("targets")
        )
        examples = materialize(
            deduplicated.select("doc_id", "targets", terms.alias("terms"))
        )
        all_categories = (*seed_labels, *categories)
        vocabulary = _select_discriminative_terms(
            examples, len(all_categories), max_terms
        )
        vocabulary_col = F.from_json(
            F.lit(json.dumps(vocabulary.tolist())), "array<bigint>"
        )
        features = examples.withColumns(
            {
                "size": F.size("terms"),
                "known": F.array_intersect("terms", vocabulary_col),
            }
        )
        table = features.drop("terms").toArrow().sort_by("doc_id")

        design = DesignMatrix.of(
            table["known"].combine_chunks(), table["size"].to_numpy(), vocabulary
        )
        fold_ids = np.random.default_rng(0).permutation(len(table)) % num_folds
        chain_weights = []
        for target in (
            unpack_lists(table["targets"].combine_chunks())[0]
            .reshape(-1, len(all_categories))
            .T
        ):
            chain_weights.append(design.fit(target, fold_ids >= 0, len(vocabulary)))
            fold_probs = [
                design.predict(design.fit(target, fold_ids != k, len(vocabulary)))
                for k in range(num_folds)
            ]
            design = design.given(np.choose(fold_ids, fold_probs))
        return cls(all_categories, vocabulary, tuple(chain_weights))

    def probabilities(self, column: str = "text") -> Column:
        """Return a struct column with the probability of each category."""
        fields = ", ".join(f"`{name}`: double" for name in self.categories)
        return map_texts(column, self.predict, f"struct<{fields}>")

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict category probabilities for a batch of texts."""
        terms = terms_of(texts)
        design = DesignMatrix.of(
            terms, pc.list_value_length(terms).to_numpy(), self.vocabulary
        )
        for weights in self.links:
            design = design.given(design.predict(weights))
        return pa.StructArray.from_arrays(
            list(design.dense[:, -len(self.links) :].T), self.categories
        )


def _select_discriminative_terms(
    examples: DataFrame, num_categories: int, max_terms: int
) -> np.ndarray:
    """Select the terms that reach the minimum odds ratio for any category, ranked by a likelihood-ratio test.

    There is no minimum frequency: regularization in ``DesignMatrix.fit`` decides which terms get a nonzero weight.
    """
    label_means = examples.agg(
        *(F.avg(F.col("targets")[index]) for index in range(num_categories))
    ).first()
    base_rates = {
        index: rate for index, rate in enumerate(label_means) if rate and rate < 1
    }
    by_term = examples.select(F.explode("terms").alias("term"), "targets").groupBy(
        "term"
    )
    term_stats = by_term.agg(
        F.count("*").alias("rows"),
        *(F.avg(F.col("targets")[i]).alias(f"share{i}") for i in base_rates),
    )

    def score_term(share: Column, rate: float) -> Column:
        divergence = share * F.log(share / rate) + F.coalesce(
            (1 - share) * F.log((1 - share) / (1 - rate)), F.lit(0)
        )
        return F.when(
            share * (1 - rate) >= _MIN_ODDS_RATIO * (1 - share) * rate,
            2 * F.col("rows") * divergence,
        )

    max_score = F.array_max(
        F.array(
            F.lit(0.0),
            *(score_term(F.col(f"share{i}"), rate) for i, rate in base_rates.items()),
        )
    )
    scored = term_stats.select("term", max_score.alias("evidence")).filter(
        "evidence > 0"
    )
    return (
        scored.orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )
