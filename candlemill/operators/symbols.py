"""Extract and validate the symbols in each source's list, and queue them for fetching.

``group_cols`` names the columns that identify a source, plus any other source columns to carry through to its symbols.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from candlemill.functions.scores import DAYS_PER_YEAR, days_since, percent
from candlemill.functions.sql import (
    columns,
    with_columns,
    with_columns_evaluated_once,
    sql_literal,
)
from candlemill.functions.tickers import clean_ticker, is_valid_ticker
from candlemill.operators.history import earliest_dates, filter_date_range
from candlemill.operators.ranking import with_row_number
from candlemill.sinks.scratch import materialize
from candlemill.sources.lists import SymbolLists
from candlemill.sources.settings import DEFAULT_START_DATE

SOURCE_KEY = ("source_name",)
VALIDATION_BATCH_SIZE = 50
CHUNK_SIZE = 25
ACTIVE_DAYS = 5


def source_entries(
    sources: DataFrame,
    symbol_lists: SymbolLists,
    group_cols: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Read and clean the non-null tickers from the rows that match each active source's filter.

    A filter is ignored if it has no values or its column is missing from the list.
    """
    active_sources = sources.filter("source_status = 'active'").selectExpr(
        *dict.fromkeys(
            [
                *group_cols,
                "file_id",
                "file_path",
                "header",
                "ticker_column",
                "filter_column",
            ]
        ),
        "IF(array_contains(header, filter_column) AND size(filter_values) > 0, filter_values, NULL) AS allowed",
    )
    rows = symbol_lists.read(
        active_sources, raw_ticker="ticker_column", filter_cell="filter_column"
    )
    filtered = rows.filter(
        "raw_ticker IS NOT NULL AND (allowed IS NULL OR array_contains(allowed, filter_cell))"
    )
    return with_columns_evaluated_once(
        filtered.select(*group_cols, "line_id", "raw_ticker"),
        symbol=clean_ticker("raw_ticker"),
    )


def well_formed_symbols(entries: DataFrame) -> DataFrame:
    """Return each source's distinct symbols with a valid format, whether or not they exist in the feed."""
    return (
        entries.filter(is_valid_ticker("symbol"))
        .drop("line_id", "raw_ticker")
        .distinct()
    )


def check_symbols(
    entries: DataFrame, feed: DataFrame, group_cols: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Deduplicate cleaned tickers per source and set ``status`` to valid, invalid_format or not_found."""
    distinct_symbols = entries.groupBy(*group_cols, "symbol").agg(
        *columns(first_line_id="min(line_id)", entries="count(*)")
    )
    return _with_status(distinct_symbols, feed)


def rejected_entries(entries: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the entries that fail validation, each with its ``reason``. A ticker may repeat on any number of lines."""
    invalid_symbols = materialize(
        _with_status(entries.select("symbol").distinct(), feed).filter(
            "status != 'valid'"
        )
    )
    return entries.join(invalid_symbols, "symbol").selectExpr(
        "source_name", "line_id", "raw_ticker", "symbol AS cleaned", "status AS reason"
    )


def _with_status(symbols: DataFrame, feed: DataFrame) -> DataFrame:
    return with_columns(
        symbols.join(earliest_dates(feed), "symbol", "left"),
        status=f"""CASE WHEN NOT {is_valid_ticker("symbol")} THEN 'invalid_format'
                        WHEN earliest_date IS NULL THEN 'not_found'
                        ELSE 'valid' END""",
    )


def valid_symbols(checked_symbols: DataFrame) -> DataFrame:
    """Return the checked symbols that are well formed and exist in the feed."""
    return checked_symbols.filter("status = 'valid'").drop("status", "entries")


def with_list_position(symbols: DataFrame) -> DataFrame:
    """Add each symbol's ``position`` within its source, ordered by first occurrence in the list."""
    return with_row_number(symbols, SOURCE_KEY, ["first_line_id"]).drop("group_rows")


def validation_summary(
    sources: DataFrame, checked_symbols: DataFrame, as_of: date
) -> DataFrame:
    """Summarize validation results and history length per source, including skipped sources."""
    count_exprs = {
        "raw_entries": "sum(entries)",
        "invalid_format": "sum(entries) FILTER (WHERE status = 'invalid_format')",
        "valid_symbols": "count_if(status = 'valid')",
        "not_found": "count_if(status = 'not_found')",
    }
    history_exprs = {
        "oldest_start": "min(start)",
        "newest_start": "max(start)",
        "mean_years": f"avg({days_since('start', as_of)}) / {DAYS_PER_YEAR}D",
    }
    with_start_date = with_columns(
        checked_symbols, start="IF(status = 'valid', earliest_date, NULL)"
    )
    source_stats = with_start_date.groupBy("source_name").agg(
        *columns(**count_exprs, **history_exprs)
    )
    return sources.join(source_stats, "source_name", "left").selectExpr(
        "source_name",
        "source_status",
        *[f"coalesce({name}, 0) AS {name}" for name in count_exprs],
        f"{percent('valid_symbols', 'raw_entries')} AS success_pct",
        *history_exprs,
    )


def validation_batches(
    checked_symbols: DataFrame, batch_size: int = VALIDATION_BATCH_SIZE
) -> DataFrame:
    """Summarize the existence check for consecutive batches of each source's well-formed symbols."""
    numbered = with_list_position(checked_symbols.filter("status != 'invalid_format'"))
    return numbered.groupBy(
        "source_name", *columns(batch_number=f"(position - 1) div {batch_size} + 1")
    ).agg(
        *columns(
            symbols="count(*)",
            found="count_if(status = 'valid')",
            not_found="count_if(status = 'not_found')",
            oldest_start="min(earliest_date)",
            newest_start="max(earliest_date)",
        )
    )


def pending_symbols(symbols: DataFrame, saved_histories: DataFrame) -> DataFrame:
    """Return the symbols that have no saved history for their source."""
    return symbols.join(saved_histories, ["source_name", "symbol"], "left_anti")


def build_fetch_queue(pending: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Queue each source's pending symbols in list order and split the queue into chunks."""
    return with_list_position(pending).selectExpr(
        "source_name",
        "symbol",
        "position AS queue_position",
        f"(position - 1) div {chunk_size} + 1 AS chunk_number",
        "earliest_date",
    )


def start_dates(
    symbols: DataFrame, feed: DataFrame, default_start: date = DEFAULT_START_DATE
) -> DataFrame:
    """Return each symbol's request start date: its earliest feed date, falling back to ``default_start``."""
    return symbols.join(earliest_dates(feed), "symbol", "left").selectExpr(
        "symbol",
        f"coalesce(earliest_date, {sql_literal(default_start)}) AS start_date",
        "IF(earliest_date IS NULL, 'configured', 'detected') AS origin",
    )


def flag_recently_active(
    symbols: DataFrame, feed: DataFrame, as_of: date, lookback_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Flag symbols with a bar in the ``lookback_days`` days ending on ``as_of``. Later bars are ignored."""
    bars_to_date = filter_date_range(feed, end=as_of + timedelta(days=1))
    last_dates = bars_to_date.groupBy("symbol").agg(
        *columns(last_date="date(max(bar_ts))")
    )
    return symbols.join(last_dates, "symbol", "left").selectExpr(
        "symbol",
        "last_date",
        f"coalesce({days_since('last_date', as_of)} < {lookback_days}, false) AS is_active",
    )
