"""A double-array trie (Aoe, 1989) with lookup vectorized over all start positions in a text."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``. The root is state 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> Self:
        """Build a trie that maps non-empty keys to non-negative integers."""
        base, check, value = {}, {}, {}
        occupied = bytearray(
            b"\1" * _ALPHABET_SIZE + bytes(sum(map(len, entries)) + 2 * _ALPHABET_SIZE)
        )
        first_free = search_start = _ALPHABET_SIZE
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            branches = {
                label: list(child_keys)
                for label, child_keys in groupby(keys, lambda key, i=depth: key[i])
            }
            if not branches:
                continue
            # A single child fits any free slot. Multi-child states resume the search to skip gaps that already failed.
            min_label = min(branches)
            first_free = occupied.index(0, first_free)
            slot = first_free if len(branches) == 1 else occupied.index(0, search_start)
            while any(occupied[slot - min_label + label] for label in branches):
                slot = occupied.index(0, slot + 1)
            search_start = max(search_start, slot)
            occupied.extend(bytes(max(0, slot + 3 * _ALPHABET_SIZE - len(occupied))))
            base[state] = slot - min_label
            for label, child_keys in branches.items():
                occupied[base[state] + label], check[base[state] + label] = 1, state
                queue.append((base[state] + label, depth + 1, child_keys))
        size = max(base.values(), default=0) + _ALPHABET_SIZE
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, -1),
            _to_dense_array(value, size, -1),
        )

    def matches(
        self, data: np.ndarray, end_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each key length with the start positions and values of the matching keys of that length.

        A key that starts at position ``p`` must end at or before ``end_offsets[p]``.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            has_transition = self.check[next_states] == states
            starts = starts[has_transition]
            states = next_states[has_transition]
            length = length + 1
            values = self.value[states]
            yield length, starts[values >= 0], values[values >= 0]
            in_bounds = starts + length < end_offsets[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
