"""Token ID cache that encodes each distinct word once, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    pack_bytes,
    pack_lists,
    slice_by_size,
    unpack_bytes,
    unpack_lists,
)

_MAX_WORDS = 650_000
_MAX_TOTAL_BYTES = 12 << 20
_BATCH_BYTES = 128 << 10


class WordCache:
    """Cache of token IDs by word, cleared when it exceeds its size limits.

    The cache holds no reference to its encoder: the reference cycle would outlive the task in Spark's reused
    Python workers.
    """

    def __init__(self) -> None:
        self._ids: dict[bytes, bytes] = {}
        self._total_bytes = 0

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.BinaryArray:
        """Return each word's token IDs packed as 32-bit integers, calling ``encode`` only for cache misses."""
        if len(self._ids) > _MAX_WORDS or self._total_bytes > _MAX_TOTAL_BYTES:
            self._ids, self._total_bytes = {}, 0
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.array([*map(self._ids.get, distinct_words), None], object)[:-1]
        miss_indices = np.flatnonzero(np.equal(packed_ids, None))
        new_words = dict_encoded.dictionary.take(miss_indices)
        for batch in slice_by_size(
            pc.binary_length(new_words).to_numpy(), _BATCH_BYTES
        ):
            ids, id_offsets = unpack_lists(encode(new_words[batch]))
            packed_ids[miss_indices[batch]] = pack_bytes(
                ids.astype(np.int32), 4 * id_offsets
            ).to_numpy(zero_copy_only=False)
        self._ids.update(
            zip(distinct_words[miss_indices], packed_ids[miss_indices], strict=True)
        )
        self._total_bytes += new_words.nbytes
        return pa.array(packed_ids, pa.binary()).take(dict_encoded.indices)


def concat_word_token_ids(
    packed_ids: pa.BinaryArray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate per-word token IDs into one list per text. ``offsets`` delimits each text's words."""
    data, word_offsets = unpack_bytes(packed_ids)
    return pack_lists(data.view(np.int32), word_offsets[offsets] // 4)
