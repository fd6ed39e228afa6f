"""Brute-force reference implementations used to verify the Spark operators."""

import math
from collections import defaultdict
from collections.abc import Iterable

import pyarrow.parquet as pq

from candlemill.layout import OHLCV, VALUE_COLUMNS


def read_feed_by_symbol(folder: str) -> dict[str, list[dict]]:
    """Read each symbol's raw rows in arrival order, adding ``date`` and replacing non-finite values with ``None``."""
    grouped = defaultdict(list)
    for row in sorted(
        pq.read_table(f"{folder}/feed_bars.parquet").to_pylist(),
        key=lambda row: row["seq"],
    ):
        values = {
            name: (
                None if row[name] is None or not math.isfinite(row[name]) else row[name]
            )
            for name in VALUE_COLUMNS
        }
        grouped[row["symbol"]].append({**row, **values, "date": row["bar_ts"].date()})
    return dict(grouped)


def deduplicate_by_date(rows: Iterable[dict]) -> list[dict]:
    """Return the first row for each date, sorted by date."""
    first_by_date = {}
    for row in rows:
        first_by_date.setdefault(row["date"], row)
    return [first_by_date[day] for day in sorted(first_by_date)]


def cleaned(rows: list[dict], min_rows: int = 10) -> list[dict]:
    """Return one symbol's cleaned rows sorted by date, or an empty list if the symbol is rejected."""
    if len(rows) < min_rows or any(
        all(row[name] is None for row in rows) for name in OHLCV
    ):
        return []
    daily_rows = deduplicate_by_date(rows)
    cleaned_rows = []
    for index, row in enumerate(daily_rows):
        window = daily_rows[index : index + 4]
        values = {
            name: next(
                (other[name] for other in window if other[name] is not None), None
            )
            for name in VALUE_COLUMNS
        }
        if any(values[name] is not None for name in OHLCV):
            cleaned_rows.append({"date": row["date"], **values})
    return [] if any(row["volume"] is None for row in cleaned_rows) else cleaned_rows


def components(edges: Iterable[tuple[str, str]]) -> set[frozenset[str]]:
    """Compute connected components by merging sets."""
    groups: dict[str, set[str]] = {}
    for a, b in edges:
        smaller, larger = sorted(
            (groups.setdefault(a, {a}), groups.setdefault(b, {b})), key=len
        )
        larger |= smaller
        groups.update(dict.fromkeys(smaller, larger))
    return {frozenset(group) for group in groups.values()}
