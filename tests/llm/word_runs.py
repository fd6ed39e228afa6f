"""Brute-force reference implementation of repeated word n-gram detection."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np


def repeated_ngram_masks(texts: list[bytes], ngram_size: int) -> Iterator[np.ndarray]:
    """Yield a byte mask per text marking word n-grams that repeat, with or without their surrounding punctuation."""
    spans_per_text = [_ngram_byte_spans(text.decode(), ngram_size) for text in texts]
    counts = Counter(
        text[start:stop]
        for text, spans in zip(texts, spans_per_text, strict=True)
        for start, stop in spans
    )
    for text, spans in zip(texts, spans_per_text, strict=True):
        mask = np.zeros(len(text), bool)
        for start, stop in spans:
            if counts[text[start:stop]] > 1:
                mask[start:stop] = True
        yield mask


def _ngram_byte_spans(text: str, ngram_size: int) -> set[tuple[int, int]]:
    byte_offsets = [0, *accumulate(len(character.encode()) for character in text)]
    word_spans = [word.span() for word in re.finditer(r"\S+", text)]
    stripped_spans = []
    for start, stop in word_spans:
        content_positions = [
            pos
            for pos in range(start, stop)
            if unicodedata.category(text[pos])[0] not in "PS"
        ]
        stripped_spans.append(
            (content_positions[0], content_positions[-1] + 1)
            if content_positions
            else (start, stop)
        )
    ngram_starts = range(len(word_spans) - ngram_size + 1)
    return {
        (byte_offsets[spans[i][0]], byte_offsets[spans[i + ngram_size - 1][1]])
        for spans in (word_spans, stripped_spans)
        for i in ngram_starts
    }
