"""Tests for suffix arrays and substring deduplication against brute-force references."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.repeats import find_passages, find_repeats, remove_repeats
from candlemill.llm.suffix_array import (
    compute_lyndon_groups,
    compute_prefix_classes,
    build_suffix_array,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.prose import documents
from tests.llm.word_runs import repeated_ngram_masks

sequences = st.lists(st.integers(0, 2), max_size=60)


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            repeat_mask[pos : pos + length] |= (
                window_counts[text[pos : pos + length]] > 1
            )
        num_spans = int(np.diff(repeat_mask, prepend=False, append=False).sum()) // 2
        yield doc_id, len(text), num_spans, np.frombuffer(text, np.uint8)[
            ~repeat_mask
        ].tobytes()


@settings(max_examples=400, deadline=None, database=None)
@given(sequences)
def test_suffixes_are_sorted(symbols):
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


@settings(deadline=None, database=None)
@given(sequences)
def test_groups_suffixes_by_longest_lyndon_prefix(symbols):
    positions = range(len(symbols))
    ends = [
        next(
            end
            for end in range(pos + 1, len(symbols) + 1)
            if symbols[end:] < symbols[pos:]
        )
        for pos in positions
    ]
    prefixes = [symbols[pos:end] for pos, end in zip(positions, ends, strict=True)]
    assert compute_lyndon_groups(np.array(symbols))[0] == [
        sorted(prefixes).index(prefix) for prefix in prefixes
    ]


def test_prefix_classes_require_full_prefix_match():
    symbols = np.array([1, 2, 1, 2, 1, 2])
    classes = compute_prefix_classes(symbols, build_suffix_array(symbols), 3).tolist()
    assert (
        classes[0] == classes[2] and classes[1] == classes[3] and len(set(classes)) == 4
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(400, 1 << 20), (400, 3000), (53, 500)]
)
def test_repeats_match_brute_force(spark, like_a_cluster, prose, length, shard_bytes):
    passage = prose.text(150)
    base = prose.text(600)
    repeated_phrase = prose.text(30)
    excerpts = [
        passage[start : start + size]
        for start in (0, 7, 90)
        for size in (390, 420, 800)
    ]
    texts = [f"{prose.text(20)} {excerpt} {prose.text(20)}" for excerpt in excerpts]
    texts += [f"{prose.text(5)} {passage} {prose.text(5)}" for _ in range(25)]
    texts += [
        base,
        base,
        *(prose.edited(base, 4) for _ in range(4)),
        f"{repeated_phrase} " * 9,
        prose.text(12_000) + passage,
    ]
    texts += [
        None,
        "",
        "x" * length,
        "y" * (length + 1),
        "é" * 40_000,
        "abc" * 300 + "!",
        prose.text(100),
    ]
    rows = [
        *enumerate(texts),
        (0, prose.text(90)),
        (None, prose.text(90)),
        *[(99, prose.text(90))] * 2,
    ]
    repeats_df = find_repeats(documents(spark, rows), length, shard_bytes)
    summary_df = repeats_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    assert collect_sorted_rows(summary_df) == sort_rows(
        brute_force_repeats(rows, length)
    )


@pytest.mark.parametrize(("length", "words"), [(400, 51), (53, 3)])
def test_passages_match_brute_force(spark, like_a_cluster, prose, length, words):
    def make_text(num_words, separator=" "):
        return separator.join(word[:4] for word in prose.words(num_words))

    passage = make_text(words)
    base = make_text(600)
    nbsp_text = make_text(60, "\u00a0")
    repeated_phrase = make_text(55)
    below_threshold = make_text(words - 1)
    texts = [
        f"{make_text(30)} {passage} {make_text(30)}",
        f"«{passage}»",
        f"{passage}. Six",
        f"é\n{nbsp_text}",
        nbsp_text,
    ]
    texts += [
        base,
        base,
        " ".join(base.split()[200 : 200 + words]),
        *(prose.edited(base, 9) for _ in range(3)),
    ]
    texts += [
        f"{repeated_phrase} or {repeated_phrase}",
        f"yes {below_threshold} then",
        f"no {below_threshold} there",
        "ho " * (words + 1),
        "ha " * words,
    ]
    texts += [
        None,
        "",
        " \n",
        "y" * (length + 1),
        *(f"{'z ' * 25}samestart{suffix}{' x' * 25}" for suffix in "ab"),
    ]
    rows = [
        *enumerate(texts),
        (0, make_text(90)),
        (None, passage),
        *[(99, make_text(words))] * 2,
    ]
    encoded_texts = [(text or "").encode() for _, text in rows]
    expected = []
    window_counts = Counter(
        text[pos : pos + length]
        for text in encoded_texts
        for pos in range(len(text) - length + 1)
    )
    ngram_masks = repeated_ngram_masks(encoded_texts, words)
    for row, text, repeat_mask in zip(
        brute_force_repeats(rows, length), encoded_texts, ngram_masks, strict=True
    ):
        for pos in range(len(text) - length + 1):
            repeat_mask[pos : pos + length] |= (
                window_counts[text[pos : pos + length]] > 1
            )
        expected.append(
            (
                *row,
                np.flatnonzero(
                    np.diff(repeat_mask, prepend=False, append=False)
                ).tolist(),
            )
        )
    passages_df = find_passages(documents(spark, rows), length, min_words=words)
    boundaries_expr = (
        "flatten(transform(passages, span -> array(span.start, span.stop)))"
    )
    assert collect_sorted_rows(
        passages_df.selectExpr(
            "doc_id", "n_bytes", "size(spans)", "kept", boundaries_expr
        )
    ) == sort_rows(expected)


def test_matches_require_full_window_and_never_cross_documents(spark, prose):
    full_window, short_window, split_window = (
        prose.text(200).encode("ascii", "ignore").decode()[:size]
        for size in (400, 399, 400)
    )
    texts = [
        f"<{full_window}>",
        f"({full_window})",
        f"<{short_window}>",
        f"({short_window})",
        split_window[:200],
        split_window[200:],
        split_window,
    ]
    spans = dict(
        collect_sorted_rows(
            find_repeats(documents(spark, enumerate(texts))), "doc_id", "spans"
        )
    )
    assert spans == {
        doc_id: [{"start": 1, "stop": 401}] * (doc_id < 2) for doc_id in range(7)
    }


def test_removal_preserves_other_columns_and_utf8_boundaries(spark, prose):
    passage = prose.text(100)
    docs_df = documents(
        spark, [(1, f"a é{passage}é b"), (2, f"c ©{passage}è d"), (3, None), (4, "")]
    )
    result_df = remove_repeats(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, "a  b"),
        (2, "c  d"),
        (3, None),
        (4, ""),
    ]
    assert collect_sorted_rows(result_df.drop("text")) == collect_sorted_rows(
        docs_df.drop("text")
    )


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("texts", [[], [None, "two words"], ["a b c d e " * 6] * 2])
def test_short_texts_have_no_repeated_passages(spark, texts):
    assert collect_sorted_rows(
        find_passages(documents(spark, enumerate(texts))), "passages"
    ) == [([],)] * len(texts)


def test_rejects_too_small_min_words(spark):
    with pytest.raises(ValueError, match="a passage must have"):
        find_passages(documents(spark, []), min_words=2)


def test_rejects_too_small_window(spark):
    with pytest.raises(ValueError, match="a window must have"):
        find_repeats(documents(spark, []), 8)
