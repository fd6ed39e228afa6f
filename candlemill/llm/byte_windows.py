"""Task-local detection of duplicate byte windows, using seeds for partitioning and a suffix array for comparison."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.llm.arrays import run_start_mask, positions_within_rows, factorize_rows
from candlemill.llm.suffix_array import compute_prefix_classes, build_suffix_array
from candlemill.llm.words import mix_hashes

_MAX_SYMBOL_BYTES = 25
_MAX_RUN_WINDOWS = 1 << 13
_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes.

    A window's *anchor* is its minimizer: the leftmost substring of ``anchor_bytes`` bytes with the minimum hash.
    That hash is its *seed*. Both depend only on the window's contents, so identical windows share a seed, and a
    grid aligned to their anchors splits them into identical *symbols* of ``symbol_bytes`` bytes.
    """

    length: int

    def __post_init__(self) -> None:
        if not 16 <= self.length <= _CHUNK_WINDOWS:
            raise ValueError(
                f"a window must have 16 to {_CHUNK_WINDOWS} bytes, not {self.length}"
            )

    @property
    def anchor_bytes(self) -> int:
        """The largest power of two that is at most half the window length."""
        return 1 << (self.length.bit_length() - 2)

    @property
    def symbol_bytes(self) -> int:
        """The largest divisor of ``length`` that exceeds neither ``length // 4`` nor ``_MAX_SYMBOL_BYTES``."""
        return max(
            size
            for size in range(1, min(_MAX_SYMBOL_BYTES, self.length // 4) + 1)
            if self.length % size == 0
        )

    def runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """Group consecutive windows with the same seed into runs, and yield their text indices and columns.

        Each run has a ``start`` offset in its text and counts of ``windows`` and ``anchors``. Only periodic text
        has multiple anchors per run. ``phases`` is a bitmask of the anchor positions modulo the symbol size.
        """
        boundaries = np.sort(np.concatenate([offsets, offsets - self.length + 1]))
        for base in range(0, len(data) - self.length + 1, _CHUNK_WINDOWS):
            hashes, anchors = self._anchors(
                data[base : base + _CHUNK_WINDOWS + self.length - 1]
            )
            split_mask = run_start_mask(anchors)
            split_mask[::_MAX_RUN_WINDOWS] = True
            split_mask[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(split_mask)]))
                ]
                - base
            ] = True
            starts = np.flatnonzero(split_mask)
            sizes = np.diff(starts, append=len(split_mask))
            text_ids = np.searchsorted(offsets, base + starts, "right") - 1
            in_bounds = base + starts + self.length <= offsets[text_ids + 1]
            starts = starts[in_bounds]
            sizes = sizes[in_bounds]
            text_ids = text_ids[in_bounds]
            seeds = hashes[anchors[starts]]
            shifts = base - offsets[text_ids]
            run_starts = np.flatnonzero(
                run_start_mask(seeds)
                | run_start_mask(text_ids)
                | run_start_mask(starts // _MAX_RUN_WINDOWS)
            )
            yield text_ids[run_starts], {
                "seed": seeds[run_starts].view(np.int64),
                "start": (starts + shifts)[run_starts],
                "windows": np.add.reduceat(sizes, run_starts),
                "anchors": np.diff(run_starts, append=len(starts)),
                "phases": np.bitwise_or.reduceat(
                    1 << (anchors[starts] + shifts) % self.symbol_bytes, run_starts
                ),
            }

    def repeats(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        phases: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks of window starts in the runs' bytes: all duplicates, and all but the first occurrences.

        A window spans a *core* of complete symbols plus parts of the preceding and following symbols. The suffix
        array finds matching cores. Comparing the two partial symbols at each possible overhang confirms the matches.
        """
        symbol_size = self.symbol_bytes
        num_core_symbols = self.length // symbol_size - 1
        run_ids, positions = self._grid(offsets, starts, phases)
        symbols = sliding_window_view(np.pad(data, symbol_size), symbol_size)[
            positions + symbol_size
        ]
        symbol_ids = factorize_rows(symbols)
        class_ids = compute_prefix_classes(
            symbol_ids, build_suffix_array(symbol_ids), num_core_symbols
        )

        first_window = offsets[run_ids]
        last_window = offsets[run_ids + 1] - self.length
        core_starts = np.flatnonzero(
            (np.bincount(class_ids)[class_ids] > 1)
            & (positions >= first_window)
            & (positions - symbol_size < last_window)
        )
        positions = positions[core_starts]
        first_window = first_window[core_starts]
        last_window = last_window[core_starts]
        keys = np.hstack(
            [
                symbols[core_starts + num_core_symbols],
                class_ids[core_starts].view(np.uint8).reshape(-1, 4),
            ]
        )
        has_later_match, has_earlier_match = np.zeros((2, len(data)), bool)
        for overhang in range(symbol_size):
            if overhang:
                keys[:, symbol_size - overhang] = symbols[
                    core_starts - 1, symbol_size - overhang
                ]
            in_bounds = (first_window <= positions - overhang) & (
                positions - overhang <= last_window
            )
            window_starts = positions[in_bounds] - overhang
            group_ids = factorize_rows(keys[in_bounds])
            first_occurrence = np.full(len(group_ids), len(data))
            np.minimum.at(first_occurrence, group_ids, window_starts)
            is_repeat = window_starts > first_occurrence[group_ids]
            has_earlier_match[window_starts[is_repeat]] = True
            has_later_match[first_occurrence[group_ids[is_repeat]]] = True
        return has_later_match | has_earlier_match, has_earlier_match

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the hash at each position and each window's anchor, both by repeatedly doubling the span."""
        hashes = mix_hashes(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
        width = 8
        while width < self.anchor_bytes:
            hashes = mix_hashes(hashes[:-width]) + hashes[width:]
            width = 2 * width
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self.length - self.anchor_bytes + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return hashes, (minima & _POSITION_MASK).view(np.int64)

    def _grid(
        self, offsets: np.ndarray, starts: np.ndarray, phases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's run index and position. Each run is tiled once per phase, from just before its start."""
        symbol_size = self.symbol_bytes
        run_ids, phase_offsets = np.nonzero(
            phases[:, None] >> np.arange(symbol_size) & 1
        )
        grid_starts = (
            offsets[run_ids]
            + (phase_offsets - starts[run_ids]) % symbol_size
            - symbol_size
        )
        counts = -((grid_starts - offsets[run_ids + 1]) // symbol_size)
        return np.repeat(run_ids, counts), np.repeat(
            grid_starts, counts
        ) + symbol_size * positions_within_rows(counts)
