"""Split texts into passages and encode each passage as a feature vector."""

import string

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import (
    run_start_mask,
    parent_indices,
    positions_within_rows,
    unpack_bytes,
)
from candlemill.llm.words import hash_words, mix_hashes, split_words

PASSAGE_WORDS = 64

_CHARACTER_CLASSES = [
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "'\"():;-",
]
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 2
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 64
_POSITION_MASK = np.uint64((1 << 28) - 1)

NUM_PASSAGE_FEATURES = (
    _NUM_CHARACTER_CLASSES * (_NUM_CHARACTER_CLASSES + 2)
    + _MAX_WORD_LENGTH
    + _WORD_BUCKETS
    + 6
)


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table from byte to character class. The last two classes are other ASCII and non-ASCII."""
    byte_classes = np.repeat(
        np.array([_NUM_CHARACTER_CLASSES - 2, _NUM_CHARACTER_CLASSES - 1], np.uint8),
        128,
    )
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_classes[list(characters.encode())] = class_id
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


def count_passages(word_counts: np.ndarray) -> np.ndarray:
    """Return the number of passages in each text, given its word count."""
    return np.maximum(1, -(-word_counts // PASSAGE_WORDS))


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words has one empty
    passage. Features include the relative frequencies of character class bigrams, first and last character classes,
    word lengths and hashed words, plus repetition rates within the passage and against the preceding text.
    """
    words, offsets = split_words(texts)
    word_bytes, word_offsets = unpack_bytes(words)
    word_counts = np.diff(offsets)
    word_lengths = np.diff(word_offsets)
    passage_counts = count_passages(word_counts)
    text_idx = parent_indices(word_counts)
    first_passage = np.cumsum(passage_counts) - passage_counts
    passage_idx = (
        first_passage[text_idx]
        + positions_within_rows(word_counts)
        * passage_counts[text_idx]
        // word_counts[text_idx]
    )
    num_passages = passage_counts.sum()

    def encode_histogram(
        row_idx: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * num_bins + values, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    byte_classes = _BYTE_CLASSES[word_bytes]
    hashes = hash_words(words)
    trigrams = mix_hashes(mix_hashes(np.roll(hashes, 2)) + np.roll(hashes, 1)) + hashes
    trigrams = np.where(
        positions_within_rows(word_counts) >= 2,
        trigrams,
        positions_within_rows(word_counts).astype(np.uint64),
    )
    repetition_masks = [
        ~run_start_mask(hashes) & ~run_start_mask(passage_idx),
        _flag_duplicates(hashes, passage_idx),
        _flag_duplicates(trigrams, passage_idx),
        _flag_duplicates(trigrams, text_idx),
    ]
    features = [
        encode_histogram(
            np.repeat(passage_idx, word_lengths),
            _encode_class_bigrams(byte_classes, word_offsets),
            _NUM_CHARACTER_CLASSES**2,
        ),
        encode_histogram(
            passage_idx, byte_classes[word_offsets[:-1]], _NUM_CHARACTER_CLASSES
        ),
        encode_histogram(
            passage_idx, byte_classes[word_offsets[1:] - 1], _NUM_CHARACTER_CLASSES
        ),
        encode_histogram(
            passage_idx,
            np.minimum(word_lengths, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        encode_histogram(
            passage_idx, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        *(encode_histogram(passage_idx, mask, 2)[:, 1:] for mask in repetition_masks),
        np.log1p(np.bincount(passage_idx, minlength=num_passages))[:, None] / 4,
        np.log1p(np.repeat(np.minimum(word_counts, 4 * PASSAGE_WORDS), passage_counts))[
            :, None
        ]
        / 4,
    ]
    return np.hstack(features, dtype=np.float32), passage_counts


def _encode_class_bigrams(
    byte_classes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Encode each byte's class and the preceding one as a bigram id. A word's first byte is paired with itself."""
    prev_classes = np.roll(byte_classes, 1)
    prev_classes[word_offsets[:-1]] = byte_classes[word_offsets[:-1]]
    return prev_classes * _NUM_CHARACTER_CLASSES + byte_classes


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that occurred earlier in the same group."""
    keys = (
        mix_hashes(mix_hashes(group_ids.astype(np.uint64)) + hashes) & ~_POSITION_MASK
    )
    keys = np.sort(keys | np.arange(len(keys), dtype=np.uint64))
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[keys & _POSITION_MASK] = ~run_start_mask(keys & ~_POSITION_MASK)
    return is_duplicate
