"""Word splitting and 64-bit word and shingle hashing for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from candlemill.llm.arrays import run_start_mask, sizes_to_offsets, concat_ranges

# The odd number nearest to 2**64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of each hash. The mapping is bijective, so it adds no collisions."""
    mixed = hashes * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, returning a flat array of words and each text's offsets into it."""
    word_lists = pc.utf8_split_whitespace(texts)
    is_non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_non_empty),
        sizes_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the hash of each word, computing it only once per distinct word."""
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[dict_encoded.indices.to_numpy()]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` lowercased words.

    A shorter or empty text is padded to produce a single shingle.
    """
    words, offsets = split_words(pc.utf8_lower(texts.fill_null("")))
    word_counts = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(words)
    shingles = padded_hashes
    for shift in range(1, shingle_size):
        shingles = mix_hashes(shingles[:-1]) + padded_hashes[shift:]
    shingles = mix_hashes(shingles)
    sorted_shingles = (
        np.sort(shingles[start : stop - shingle_size + 1])
        for start, stop in pairwise(padded_offsets.tolist())
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]
