"""SentencePiece encoding and decoding with the unigram model (Kudo, ACL 2018).

Encoding picks the segmentation with the highest total log score. A double-array trie finds the matching pieces at every
position, and the Viterbi algorithm finds the best path through them, vectorized over all uncached words in a batch.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from candlemill.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    pack_bytes,
    pack_lists,
    slice_by_size,
    unpack_bytes,
)
from candlemill.llm.double_array import DoubleArrayTrie
from candlemill.llm.tasks import SLICE_BYTES, map_texts
from candlemill.llm.word_cache import WordCache, concat_word_token_ids

# SentencePiece conventions: the space marker, the decoded text of the unknown piece, and the penalty subtracted from
# the lowest piece score to get the unknown piece's score.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer. ``byte_ids`` provide the byte fallback for characters that have no piece.

    Texts are not normalized. Encoding adds one leading space, which decoding removes, and a literal space marker in
    the input falls back to bytes. With byte pieces, every text therefore round-trips exactly; without them, each run
    of unknown characters becomes ``unknown_id``. Null and empty texts produce no ids.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.BinaryArray
    byte_ids: np.ndarray
    unknown_id: int
    crosses_words: bool

    @classmethod
    def load(cls, model_file: str) -> Self:
        """Load the vocabulary from a SentencePiece model file.

        BPE models store integer ranks instead of log scores. Their pieces are listed in descending frequency
        order, so log probabilities are estimated from that order using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        surfaces = []
        pieces = {}
        byte_ids = np.full(256, model.unk_id(), np.int32)
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif model.is_unknown(piece_id):
                surfaces.append(UNKNOWN_TEXT.encode())
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                pieces[surfaces[-1]] = piece_id
        piece_scores = np.array(model.get_score(list(pieces.values())))
        if (piece_scores == piece_scores.round()).all():
            frequencies = 1 / np.arange(1, len(pieces) + 1)
            piece_scores = np.log(frequencies / frequencies.sum())
        scores = np.full(len(model), piece_scores.min() - UNKNOWN_PENALTY)
        scores[list(pieces.values())] = piece_scores
        crosses_words = any(b" " in piece.lstrip(b" ") for piece in pieces)
        return cls(
            DoubleArrayTrie.build(pieces),
            scores,
            pa.array(surfaces),
            byte_ids,
            model.unk_id(),
            crosses_words,
        )

    def encode(self, column: str = "text") -> Column:
        """Encode each text as token ids, without truncation."""
        return map_texts(column, self.encode_texts, "array<int>")

    def encode_verified(self, column: str = "text") -> Column:
        """Encode and verify in one pass. Return a struct of ``ids`` and ``round_trip`` (the ids decode to the text)."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(self.decode_ids(ids), texts)], ["ids", "round_trip"]
            )

        return map_texts(
            column, encode_and_verify, "struct<ids: array<int>, round_trip: boolean>"
        )

    def decode(self, column: str = "ids") -> Column:
        """Decode each list of token ids to text (see ``decode_ids``)."""

        def decode_in_slices(id_lists: pa.Array) -> pa.Array:
            slices = slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            )
            return pa.concat_arrays(
                [self.decode_ids(id_lists[row_slice]) for row_slice in slices]
            )

        return F.arrow_udf(decode_in_slices, "string")(column)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts word by word, including leading spaces, unless a piece crosses word boundaries."""
        data, offsets = unpack_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + sizes_to_offsets(non_empty)
        is_space = data == ord(" ")
        is_word_start = is_space & run_start_mask(is_space) & (not self.crosses_words)
        is_word_start[offsets[:-1][non_empty]] = True
        word_starts = np.flatnonzero(is_word_start)
        words = pack_bytes(data, np.append(word_starts, len(data)))
        return concat_word_token_ids(
            self._words.look_up(words, self._segment),
            np.searchsorted(word_starts, offsets),
        )

    def decode_ids(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text.

        Null lists and control ids decode to empty strings, null or out-of-range ids to ``UNKNOWN_TEXT``, and invalid
        UTF-8 to U+FFFD.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, piece_offsets = unpack_bytes(self.surfaces.take(ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = (
            data[start:stop].tobytes().removeprefix(b" ")
            for start, stop in pairwise(text_offsets)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _words(self) -> WordCache:
        return WordCache()

    def _segment(self, words: pa.Array) -> pa.ListArray:
        data, offsets = unpack_bytes(words)
        start, stop, piece, score = self._lattice(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        path = _viterbi_path(len(data), start, stop, score)
        is_repeated_unknown = (
            (piece[path] == self.unknown_id)
            & ~run_start_mask(piece[path])
            & ~np.isin(start[path], offsets)
        )
        path = path[~is_repeated_unknown]
        return pack_lists(piece[path], np.searchsorted(start[path], offsets))

    def _lattice(self, data: np.ndarray, word_ends: np.ndarray) -> list[np.ndarray]:
        """Return the start, stop, piece and score of every edge. A character without a piece gets one edge per byte."""
        is_lead_byte = np.append(data & 0xC0 != 0x80, True)
        char_index = np.cumsum(is_lead_byte) - 1
        has_piece = np.zeros(char_index[-1], bool)
        edges = []
        for length, start, piece in self.trie.matches(data, word_ends):
            edges.append((start, start + length, piece, self.scores[piece]))
            has_piece[
                char_index[start][char_index[start + length] == char_index[start] + 1]
            ] = True
        start = np.flatnonzero(~has_piece[char_index[:-1]])
        edges.append(
            (
                start,
                start + 1,
                self.byte_ids[data[start]],
                is_lead_byte[start] * self.scores[self.unknown_id],
            )
        )
        return [np.concatenate(column) for column in zip(*edges, strict=True)]


def _viterbi_path(
    size: int, start: np.ndarray, stop: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Return the edge indices of the best path from 0 to ``size``, in order. Ties go to the longer last edge.

    Every path passes through the cut points, the positions that no edge spans. The segments between them are
    independent, so step ``t`` relaxes the edges that start ``t`` bytes into any segment.
    """
    span_counts = np.cumsum(
        np.bincount(start + 1, minlength=size + 1)
        - np.bincount(stop, minlength=size + 1)
    )
    is_cut_point = span_counts == 0
    step = start - np.maximum.accumulate(np.arange(size + 1) * is_cut_point)[start]
    order = np.argsort(
        step.astype(np.min_scalar_type(step.max(initial=0))), kind="stable"
    )
    best_score = np.full(size + 1, -np.inf)
    last_edge = np.zeros(size + 1, np.int64)
    for lo, hi in pairwise(sizes_to_offsets(np.bincount(step)).tolist()):
        edges = order[lo:hi]
        path_score = score[edges] + (best_score[start[edges]] if lo else 0)
        improved = path_score > best_score[stop[edges]]
        edges = edges[improved]
        best_score[stop[edges]], last_edge[stop[edges]] = path_score[improved], edges

    on_path = np.zeros(size + 1, bool)
    position = np.flatnonzero(is_cut_point)[1:]
    while len(position):
        on_path[position] = True
        position = start[last_edge[position]]
        position = position[~is_cut_point[position]]
    return last_edge[on_path]
