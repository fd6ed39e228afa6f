"""Non-recursive suffix sorting by Lyndon grouping (Baier, "Linear-time Suffix Sorting", CPM 2016).

Suffixes are initially grouped by their first symbol. The first phase refines the groups until all members of a group
share their longest Lyndon prefix; the second sorts the suffixes within each group.
"""

from itertools import chain

import numpy as np

from candlemill.llm.arrays import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of an integer sequence's suffixes in lexicographic order."""
    group, previous_smaller = compute_lyndon_groups(symbols)
    return np.array(_order_within_groups(group, previous_smaller), np.int64)


def compute_prefix_classes(
    symbols: np.ndarray, order: np.ndarray, length: int
) -> np.ndarray:
    """Assign two positions the same class id if and only if their next ``length`` symbols are equal.

    Such suffixes are contiguous in the suffix array ``order``, so only adjacent entries are compared.
    """
    terminated = np.append(symbols.astype(np.int64), -1)
    matching = np.arange(1, len(order))
    for offset in range(length):
        matching = matching[
            terminated[order[matching] + offset]
            == terminated[order[matching - 1] + offset]
        ]
    is_class_start = np.ones(len(order), bool)
    is_class_start[matching] = False
    classes = np.empty(len(order), np.int32)
    classes[order] = np.cumsum(is_class_start)
    return classes


def compute_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return, per position, its final group's first rank and the nearest earlier position in a lower group (or -1).

    Groups are ranges of ``members`` and are processed in descending order. A group's shared prefix extends the
    prefixes of its members' ``previous_smaller`` positions, so those positions move to a new group just above their
    old one. Positions with more extensions rank higher.
    """
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    initial_ranks = np.argsort(by_symbol)
    group_starts = np.maximum.accumulate(
        np.arange(n) * run_start_mask(symbols[by_symbol])
    )
    members = by_symbol.tolist()
    rank = initial_ranks.tolist()
    group_size = np.bincount(group_starts, minlength=n).tolist()
    group = [
        *group_starts[initial_ranks].tolist(),
        -1,
    ]  # Sentinel: position -1 ranks below every group
    previous_smaller = [-1] * n

    def split_groups(positions: list[int]) -> None:
        for position in positions:
            old_group = group[position]
            group_size[old_group] -= 1
            last_rank = old_group + group_size[old_group]
            old_rank = rank[position]
            displaced = members[last_rank]
            members[old_rank], rank[displaced] = displaced, old_rank
            members[last_rank], rank[position] = position, last_rank
        for position in positions:
            group[position] += group_size[group[position]]
        for position in positions:
            group_size[group[position]] += 1

    stop = n
    while stop:
        start = group[members[stop - 1]]
        extension_counts: dict[int, int] = {}
        for position in sorted(members[start:stop]):
            previous = position - 1
            while group[previous] >= start:
                previous = previous_smaller[previous]
            previous_smaller[position] = previous
            extension_counts[previous] = extension_counts.get(previous, 0) + 1
        extension_counts.pop(-1, None)
        extended, num_splits = list(extension_counts), 0
        while extended:
            split_groups(extended)
            num_splits += 1
            extended = [
                position
                for position in extended
                if extension_counts[position] > num_splits
            ]
        stop = start
    return group[:n], previous_smaller


def _order_within_groups(group: list[int], previous_smaller: list[int]) -> list[int]:
    """Scan the suffix array while filling it. Each suffix induces those whose Lyndon prefix ends just before it."""
    n = len(group)
    order, next_rank = [0] * n, list(range(n))
    is_pending = [True] * n + [False]
    for suffix in chain([n], order):
        position = suffix - 1
        while is_pending[position]:
            is_pending[position] = False
            order[next_rank[group[position]]] = position
            next_rank[group[position]] += 1
            position = previous_smaller[position]
    return order
