"""Brute-force comparison and round-trip tests for the double-array trie and the unigram encoder."""

import dataclasses
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from candlemill.llm import word_cache
from candlemill.llm.double_array import DoubleArrayTrie
from candlemill.llm.queries import PIECE_MODEL, resolve_tokenizer_path, with_piece_ids
from candlemill.llm.unigram import UnigramModel
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.prose import documents

texts = st.text(max_size=40) | st.text("the ran\n▁é𓀀", max_size=60)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def piece_scores(model):
    scored_pieces = list(zip(model.surfaces.to_pylist(), model.scores, strict=True))[
        model.byte_ids.max() + 1 :
    ]
    return {piece.decode(): score for piece, score in scored_pieces}


@settings(deadline=None, database=None)
@given(st.sets(st.text("ab\0ÿ", min_size=1, max_size=4)), st.text("ab\0ÿ", max_size=20))
def test_trie_finds_every_key_at_every_position(keys, text):
    values = {key.encode(): value for value, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie.build(values).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    actual = {
        (start, value)
        for _, starts, matched_values in matches
        for start, value in zip(starts, matched_values, strict=True)
    }
    assert actual == {
        (pos, values[key])
        for key in values
        for pos in range(len(data))
        if data.startswith(key, pos)
    }


@settings(max_examples=200, deadline=None, database=None)
@given(texts.filter(bool))
def test_encoder_selects_highest_scoring_segmentation(model, piece_scores, text):
    unknown_score = model.scores[model.unknown_id]
    prefixed_text = f" {text}"
    best_scores = [0.0]
    for stop in range(1, len(prefixed_text) + 1):
        candidate_scores = (
            best_scores[start] + piece_scores.get(prefixed_text[start:stop], -math.inf)
            for start in range(stop)
        )
        best_scores.append(max(*candidate_scores, best_scores[-1] + unknown_score))
    (ids,) = model.encode_texts(pa.array([text])).to_pylist()
    continuation_byte_ids = set(model.byte_ids[0x80:0xC0].tolist())
    assert sum(
        model.scores[piece_id]
        for piece_id in ids
        if piece_id not in continuation_byte_ids
    ) == pytest.approx(best_scores[-1])


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(texts, min_size=1, max_size=5))
def test_encode_decode_round_trip(model, batch):
    assert model.decode_ids(model.encode_texts(pa.array(batch))).to_pylist() == batch


def test_ids_are_compatible_with_sentencepiece(model):
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    text = "Hello  wörld,\nsaid the 𓀀"
    assert reference.decode(model.encode_texts(pa.array([text])).to_pylist()) == [text]
    assert model.decode_ids(
        pa.array([reference.encode(text, add_bos=True, add_eos=True)])
    ).to_pylist() == [text]
    assert model.encode_texts(pa.array(["Hello world"])).to_pylist() == [
        reference.encode("Hello world")
    ]


def test_consecutive_unknown_characters_become_one_token_without_byte_fallback(model):
    no_fallback_model = dataclasses.replace(
        model, byte_ids=np.full(256, model.unknown_id, np.int32)
    )
    assert no_fallback_model.decode_ids(
        no_fallback_model.encode_texts(pa.array(["a𓀀𓀁b"]))
    ).to_pylist() == ["a ⁇ b"]


def test_decode_handles_null_empty_and_invalid_ids(model):
    ids = pa.array(
        [None, [], [99_999, None], [int(model.byte_ids[0xC3])]], pa.list_(pa.int32())
    )
    assert model.decode_ids(ids).to_pylist() == ["", "", "⁇  ⁇ ", "�"]


def test_full_cache_does_not_change_token_ids(model, prose, monkeypatch):
    batch = pa.array([prose.text(200)])
    expected = model.encode_texts(batch)
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 10)
    assert model.encode_texts(batch) == expected


def test_dataframe_encode_decode_round_trip(spark, model, prose):
    rows = [
        (1, None),
        (2, ""),
        (3, " a "),
        (3, " a "),
        (4, prose.text(400_000)),
        (5, "a" * 20_000),
        (None, "▁"),
    ]
    encoded_df = with_piece_ids(documents(spark, rows))
    decoded_df = encoded_df.select(
        "doc_id", model.decode(), "round_trip", encoded_df["n_tokens"] > 0
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, text or "", True, bool(text)) for doc_id, text in rows
    )
    assert documents(spark, []).select(model.encode()).isEmpty()
