"""Clean raw feed rows into daily price histories.

The raw rows can be heavily skewed by symbol, because a symbol can be fetched repeatedly. Nothing is partitioned
by symbol until ``deduplicate_days`` has reduced the rows, with partial aggregation, to one per symbol and day. After
that, a history's size is bounded by its date range, and all windows and aggregates share a single shuffle.

``by`` lists the key columns of a history: just the symbol, unless it is cleaned in several contexts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.prices import any_not_null, count_nulls
from candlemill.functions.scores import percent
from candlemill.functions.sql import (
    any_of,
    columns,
    with_columns,
    matching_condition_names,
)
from candlemill.layout import OHLCV, VALUE_TYPES, VALUE_COLUMNS
from candlemill.operators.history import normalize_feed
from candlemill.sources.settings import DEFAULT_MIN_ROWS

SYMBOL = ("symbol",)
MAX_FILL_ROWS = 3
EXTENT_COLUMNS = ("data_start_date", "data_end_date", "record_count")

DAY_TYPES = {
    "symbol": "string",
    "date": "date",
    **VALUE_TYPES,
    "seq": "bigint",
    "raw_rows": "bigint",
    "seen": "int",
}

# Bitmask with one bit per value column, set when the value is not null.
_COLUMN_BITS = {name: 1 << index for index, name in enumerate(VALUE_COLUMNS)}
_NON_NULL_MASK = " + ".join(
    f"IF({name} IS NULL, 0, {bit})" for name, bit in _COLUMN_BITS.items()
)
_REQUIRED_MASK = sum(_COLUMN_BITS[name] for name in OHLCV)

_DAY_COLUMNS = ("date", *VALUE_COLUMNS, "kept", "is_newest")

# Per-history aggregates used for validation, computed after gap filling.
_QUALITY_AGGREGATES = {
    "feed_rows": "sum(raw_rows)",
    "seen_anywhere": "bit_or(seen)",
    "lacks_volume": "bool_or(kept AND volume IS NULL)",
    "data_start_date": "min(IF(kept, date, NULL))",
    "data_end_date": "max(IF(kept, date, NULL))",
    "record_count": "count_if(kept)",
}


def first_per_day(
    rows: DataFrame, by: Sequence[str] = SYMBOL, order: str = "seq", **aggregates: str
) -> DataFrame:
    """Return the values of the row with the lowest ``order`` per history and date, plus any daily ``aggregates``.

    Rows that tie on ``order`` must be exact duplicates. This lets each column be selected independently, which
    allows a hash aggregate, whereas a struct of all values would require a sort aggregate.
    """
    return rows.groupBy(*by, "date").agg(
        *columns(
            **{name: f"min_by({name}, {order})" for name in VALUE_COLUMNS}, **aggregates
        )
    )


def daily_bars(feed: DataFrame) -> DataFrame:
    """Return the first bar received for each symbol and day."""
    return first_per_day(normalize_feed(feed))


def deduplicate_days(
    rows: DataFrame, by: Sequence[str] = SYMBOL, **aggregates: str
) -> DataFrame:
    """Deduplicate dated rows into daily bars, retaining the raw row statistics that the quality gate needs."""
    return first_per_day(
        rows,
        by,
        seq="min(seq)",
        raw_rows="count(*)",
        seen=f"bit_or({_NON_NULL_MASK})",
        **aggregates,
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Normalize a feed and deduplicate it to one row per symbol and day."""
    return deduplicate_days(normalize_feed(feed))


def merge_days(days: DataFrame) -> DataFrame:
    """Merge separately deduplicated batches, giving the same result as deduplicating all rows at once.

    Each batch has at most one row per symbol and day, so the rows can be repartitioned by symbol directly.
    ``validate_days`` then reuses that partitioning.
    """
    return first_per_day(
        days.repartition("symbol"),
        seq="min(seq)",
        raw_rows="sum(raw_rows)",
        seen="bit_or(seen)",
    )


def dedupe_report(feed: DataFrame) -> DataFrame:
    """Return the daily bars with the number of duplicates removed and whether any had conflicting values."""
    has_conflict = any_of(
        f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) < max({name}))"
        for name in VALUE_COLUMNS
    )
    days = first_per_day(
        normalize_feed(feed),
        seq="min(seq)",
        collapsed_rows="count(*) - 1",
        conflicting=has_conflict,
    )
    return days.select(
        "symbol", "date", "seq", *VALUE_COLUMNS, "collapsed_rows", "conflicting"
    )


def quality_gate(feed: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Check that each symbol has enough raw rows and at least one non-null value in every required column."""
    symbol_stats = (
        normalize_feed(feed)
        .groupBy("symbol")
        .agg(*columns(feed_rows="count(*)", seen_anywhere=f"bit_or({_NON_NULL_MASK})"))
    )
    all_null_conditions = {
        name: f"(seen_anywhere & {_COLUMN_BITS[name]}) = 0" for name in OHLCV
    }
    return with_columns(symbol_stats, reason=_gate_reason_expr(min_rows)).selectExpr(
        "symbol",
        "feed_rows",
        f"{matching_condition_names(all_null_conditions)} AS null_columns",
        "reason IS NULL AS passed",
        "reason",
    )


def fill_gaps(
    days: DataFrame, by: Sequence[str] = SYMBOL, causal: bool = False
) -> DataFrame:
    """Fill each null from the nearest original value within three rows, and count the ``filled_cells``.

    Ingestion fills backward from newer rows. That introduces look-ahead bias, so backtests should set ``causal``
    to fill forward from older rows.
    """
    window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY date {'ASC' if causal else 'DESC'})"
    fill_exprs = {
        name: f"coalesce({name}, {', '.join(f'lag({name}, {offset + 1}) {window}' for offset in range(MAX_FILL_ROWS))})"
        for name in VALUE_COLUMNS
    }
    filled_days = with_columns(days, **fill_exprs, gaps=count_nulls(VALUE_COLUMNS))
    return with_columns(
        filled_days, filled_cells=f"gaps - {count_nulls(VALUE_COLUMNS)}"
    ).drop("gaps")


def validate_days(
    days: DataFrame, by: Sequence[str] = SYMBOL, min_rows: int | str = DEFAULT_MIN_ROWS
) -> DataFrame:
    """Fill gaps in deduplicated days and annotate each row with the validation result for its history.

    ``kept`` flags days with at least one non-null required value; ``reason`` is null for an accepted history.
    ``min_rows`` is a number or the name of a column that is constant within a history.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}"
    window_exprs = {
        name: f"{aggregate} OVER ({partition_clause})"
        for name, aggregate in _QUALITY_AGGREGATES.items()
    }
    days_with_stats = with_columns(
        _fill_and_flag_days(days, by),
        **window_exprs,
        is_newest=f"date = max(date) OVER ({partition_clause})",
    )
    return with_columns(
        days_with_stats, reason=_rejection_reason_expr(min_rows)
    ).select(*by, *_DAY_COLUMNS, "feed_rows", "reason", *EXTENT_COLUMNS)


def accepted_rows(validated_days: DataFrame) -> DataFrame:
    """Return the rows to save: the days flagged as ``kept`` in accepted histories."""
    return validated_days.filter("reason IS NULL AND kept")


def summarize_validation(validated_days: DataFrame) -> DataFrame:
    """Return the validation results as one row per history."""
    return validated_days.filter("is_newest").drop(*_DAY_COLUMNS)


def rejected_symbols(validated_days: DataFrame) -> DataFrame:
    """Return each rejected symbol with its rejection reason and raw row count."""
    return (
        summarize_validation(validated_days)
        .filter("reason IS NOT NULL")
        .select("symbol", "reason", "feed_rows")
    )


def clean_bars(feed: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Return one gap-filled row per accepted symbol and trading day, with its history's date range and record count."""
    return accepted_rows(
        validate_days(deduplicate_feed(feed), min_rows=min_rows)
    ).select("symbol", "date", *VALUE_COLUMNS, *EXTENT_COLUMNS)


def validate_feed(feed: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Return each symbol's validation result and supporting counts, for callers that do not need the bars.

    Validation depends on which values are null, not on the values themselves. So only one bit per value is shuffled,
    and the same gap filling runs on placeholders.
    """
    days = deduplicate_days(
        normalize_feed(feed),
        present=f"min_by({_NON_NULL_MASK}, seq)",
        raw_nulls=f"sum({count_nulls(OHLCV)})",
    )
    placeholder_exprs = {
        name: f"IF((present & {bit}) != 0, true, NULL)"
        for name, bit in _COLUMN_BITS.items()
    }
    count_exprs = {
        "day_count": "count(*)",
        "raw_nulls": "sum(raw_nulls)",
        "final_nulls": f"sum({count_nulls(OHLCV)}) FILTER (WHERE kept)",
        "filled_cells": "sum(filled_cells) FILTER (WHERE kept)",
    }
    filled_days = _fill_and_flag_days(
        with_columns(days.repartition("symbol"), **placeholder_exprs), SYMBOL
    )
    symbol_stats = filled_days.groupBy("symbol").agg(
        *columns(**_QUALITY_AGGREGATES, **count_exprs)
    )
    return with_columns(symbol_stats, reason=_rejection_reason_expr(min_rows)).drop(
        "seen_anywhere", "lacks_volume"
    )


def cleaning_impact(feed: DataFrame) -> DataFrame:
    """Report the rows removed and cells filled by cleaning for each accepted symbol."""

    def completeness_expr(rows: str, nulls: str) -> str:
        return percent(f"{len(OHLCV)} * {rows} - {nulls}", f"{len(OHLCV)} * {rows}")

    accepted_symbols = validate_feed(feed).filter("reason IS NULL")
    return accepted_symbols.selectExpr(
        "symbol",
        "feed_rows AS raw_rows",
        "feed_rows - day_count AS collapsed_rows",
        "day_count - record_count AS dropped_rows",
        "record_count AS final_rows",
        "filled_cells",
        f"{completeness_expr('feed_rows', 'raw_nulls')} AS completeness_before",
        f"{completeness_expr('record_count', 'final_nulls')} AS completeness_after",
    )


def _fill_and_flag_days(days: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_columns(fill_gaps(days, by), kept=any_not_null(OHLCV))


def _gate_reason_expr(min_rows: int | str) -> str:
    return f"""CASE WHEN feed_rows < {min_rows} THEN 'too_few_rows'
                    WHEN (seen_anywhere & {_REQUIRED_MASK}) != {_REQUIRED_MASK} THEN 'all_null_column' END"""


def _rejection_reason_expr(min_rows: int | str) -> str:
    post_cleaning_reason = "CASE WHEN lacks_volume THEN 'volume_null' WHEN record_count = 0 THEN 'no_rows_left' END"
    return f"coalesce({_gate_reason_expr(min_rows)}, {post_cleaning_reason})"
