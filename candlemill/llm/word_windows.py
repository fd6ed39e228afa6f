"""Task-local sliding windows of a fixed word count, for passages whose words are too short to fill a byte window."""

import unicodedata

import numpy as np

from candlemill.llm.arrays import run_start_mask
from candlemill.llm.words import mix_hashes

_SPACE, _MARK, _LETTER = range(3)
_POSITION_MASK = np.uint64((1 << 32) - 1)


def _classify_character(character: str) -> int:
    return (
        _SPACE
        if character.isspace()
        else _MARK if unicodedata.category(character)[0] in "PS" else _LETTER
    )


_BYTE_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(128)] + [_LETTER] * 128, np.uint8
)


def find_short_windows(
    data: np.ndarray, offsets: np.ndarray, window_words: int, byte_limit: int
) -> tuple[np.ndarray, ...]:
    """Find the windows of ``window_words`` words that are shorter than ``byte_limit`` bytes.

    Returns each window's text index and its start and stop offsets in ``data``.

    Words are delimited by whitespace. A window with leading or trailing punctuation is returned both with and
    without it, so that a passage still matches in quotes or before a full stop.
    """
    byte_classes = _classify_bytes(data)
    starts, stops = _find_flagged_runs(byte_classes != _SPACE, offsets)
    letter_starts, letter_stops = _find_flagged_runs(byte_classes == _LETTER, offsets)
    letter_run_offsets = np.append(
        np.searchsorted(letter_starts, starts), len(letter_starts)
    )
    words_with_letters = np.flatnonzero(np.diff(letter_run_offsets))
    trimmed_starts = starts.copy()
    trimmed_stops = stops.copy()
    trimmed_starts[words_with_letters] = letter_starts[
        letter_run_offsets[words_with_letters]
    ]
    trimmed_stops[words_with_letters] = letter_stops[
        letter_run_offsets[words_with_letters + 1] - 1
    ]

    window_stops = trimmed_stops[window_words - 1 :]
    window_indices = np.flatnonzero(
        window_stops - trimmed_starts[: len(window_stops)] < byte_limit
    )
    trimmed_spans = np.column_stack(
        [trimmed_starts[window_indices], window_stops[window_indices]]
    )
    full_spans = np.column_stack(
        [starts[window_indices], stops[window_indices + window_words - 1]]
    )
    span_starts, span_stops = np.vstack(
        [trimmed_spans, full_spans[(full_spans != trimmed_spans).any(axis=1)]]
    ).T
    text_indices = np.searchsorted(offsets, span_starts, "right") - 1
    is_valid = (span_stops <= offsets[text_indices + 1]) & (
        span_stops - span_starts < byte_limit
    )
    return text_indices[is_valid], span_starts[is_valid], span_stops[is_valid]


def find_seeded_runs(
    data: np.ndarray, offsets: np.ndarray, window_words: int
) -> tuple[np.ndarray, ...]:
    """Group all windows of ``window_words`` words into runs that share an anchor.

    Returns each run's text index, start and stop offsets in ``data``, and seed.

    A window's anchor is its minimizer (the leftmost n-gram with the lowest hash), and that hash is its seed. The
    first and last words are excluded, so identical windows get the same seed regardless of surrounding punctuation.
    """
    starts, stops = _find_flagged_runs(_classify_bytes(data) != _SPACE, offsets)
    if len(starts) < window_words:
        return tuple(np.empty((4, 0), np.int64))
    hashes, anchors = _anchors(
        _hash_word_prefixes(data, starts, stops), window_words - 2
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    window_indices = np.flatnonzero(
        text_indices[: 1 - window_words] == text_indices[window_words - 1 :]
    )
    is_run_start = run_start_mask(anchors[window_indices + 1])
    first = window_indices[is_run_start]
    last = window_indices[np.roll(is_run_start, -1)]
    return (
        text_indices[first],
        starts[first],
        stops[last + window_words - 1],
        hashes[anchors[first + 1]].view(np.int64),
    )


def _hash_word_prefixes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each word's length and first eight bytes. Collisions are safe because seeds only select match candidates."""
    sizes = (stops - starts).astype(np.uint64)
    prefixes = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=(1,))[starts]
    return mix_hashes(mix_hashes(prefixes << 8 * (8 - np.minimum(sizes, 8))) + sizes)


def _anchors(hashes: np.ndarray, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each word, and the minimizer position for each window of ``window_words`` words."""
    ngram_size = 1
    while 4 * ngram_size <= window_words:
        hashes = mix_hashes(mix_hashes(hashes[:-ngram_size]) + hashes[ngram_size:])
        ngram_size = 2 * ngram_size
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_words - ngram_size + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return hashes, (rolling_min & _POSITION_MASK).view(np.int64)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    byte_classes = _BYTE_CLASSES[data]
    lead_offsets = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for size in (2, 3, 4):
        byte_indices = lead_offsets[
            (sizes == size) & (lead_offsets + size <= len(data)), None
        ] + np.arange(size)
        codes, inverse = np.unique(
            data[byte_indices] @ 256 ** np.arange(size), return_inverse=True
        )
        char_classes = [
            _classify_character(
                code.to_bytes(size, "little").decode(errors="replace")[0]
            )
            for code in codes.tolist()
        ]
        byte_classes[byte_indices] = np.array(char_classes, np.uint8)[inverse, None]
    return byte_classes


def _find_flagged_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each run of flagged bytes, splitting runs at text boundaries."""
    is_boundary = np.append(run_start_mask(flags), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_flagged = flags[boundaries[:-1]]
    return boundaries[:-1][is_flagged], boundaries[1:][is_flagged]
