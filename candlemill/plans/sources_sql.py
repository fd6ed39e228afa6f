"""DuckDB SQL equivalents of the queries in ``sources``. Queries that validate JSON configs have no SQL equivalent."""

from candlemill.plans.lists_sql import (
    FIRST_DATES,
    LIST_HEADERS,
    LIST_ROWS,
    clean_ticker,
    is_valid,
    list_cell,
)
from candlemill.plans.text_sql import TODAY, file_stem


def _entries_sql(registry: str) -> str:
    return f"""
    SELECT e.*, CASE WHEN is_valid THEN earliest_date END AS earliest_date
    FROM (
        SELECT source_name, line_id, {list_cell("ticker_column")} AS raw_ticker, {clean_ticker("raw_ticker")} AS symbol,
            {is_valid("symbol")} AS is_valid
        FROM {registry} JOIN ({LIST_ROWS}) USING (file_path)
        WHERE enabled AND CASE WHEN list_contains(header, filter_column) AND len(filter_values) > 0
            THEN list_contains(filter_values, {list_cell("filter_column")}) ELSE true END
    ) e LEFT JOIN ({FIRST_DATES}) USING (symbol)
    WHERE raw_ticker IS NOT NULL"""


def loaded_symbols_sql(registry: str) -> str:
    """Return SQL that selects the valid symbols of each source in a registry, in list order."""
    return f"""
    SELECT source_name, symbol, row_number() OVER (PARTITION BY source_name ORDER BY min(line_id)) AS position,
        min(line_id) AS first_line_id, earliest_date
    FROM ({_entries_sql(registry)}) WHERE earliest_date IS NOT NULL GROUP BY source_name, symbol, earliest_date"""


_ENTRIES = _entries_sql("source_registry")

_ACTIVE_SOURCES = f"""
SELECT source_name FROM source_registry JOIN ({LIST_HEADERS}) USING (file_path)
WHERE enabled AND list_contains(header, ticker_column)"""

REGISTRY_DISCOVER = f"""
SELECT *, 'Auto-discovered: ' || string_split(file_path, '/')[-1] AS description,
    'output/' || source_name || '_data' AS output_dir,
    CASE WHEN ticker_column IS NULL THEN 'no_ticker_column'
        WHEN count(ticker_column) OVER (PARTITION BY source_name ORDER BY file_path DESC) > 1 THEN 'replaced'
        ELSE 'registered' END AS status
FROM (
    SELECT file_path, replace(lower({file_stem("file_path")}), ' ', '_') AS source_name, detected_column AS ticker_column
    FROM ({LIST_HEADERS}) WHERE file_path LIKE '%.csv')"""

SYMBOLS_LOAD = loaded_symbols_sql("source_registry")

SYMBOL_REJECTS = f"""
SELECT source_name, line_id, raw_ticker, symbol AS cleaned,
    CASE WHEN is_valid THEN 'not_found' ELSE 'invalid_format' END AS reason
FROM ({_ENTRIES}) WHERE earliest_date IS NULL"""

SYMBOL_VALIDATION_SUMMARY = f"""
WITH entries AS (
    SELECT source_name, count(symbol) AS raw_entries, count(*) FILTER (NOT is_valid) AS invalid_format,
        count(DISTINCT symbol) FILTER (earliest_date IS NOT NULL) AS valid_symbols,
        count(DISTINCT symbol) FILTER (is_valid AND earliest_date IS NULL) AS not_found
    FROM ({_ACTIVE_SOURCES}) LEFT JOIN ({_ENTRIES}) USING (source_name) GROUP BY source_name
), depth AS (
    SELECT source_name, min(earliest_date) AS oldest_start, max(earliest_date) AS newest_start,
        avg({TODAY} - earliest_date) / 365.25 AS mean_years
    FROM ({SYMBOLS_LOAD}) GROUP BY source_name
)
SELECT entries.*, 100 * valid_symbols / nullif(raw_entries, 0) AS success_pct, oldest_start, newest_start, mean_years
FROM entries LEFT JOIN depth USING (source_name)"""

VALIDATION_BATCHES = f"""
SELECT source_name, ceil(place / 50)::BIGINT AS batch_number, count(*) AS symbols, count(earliest_date) AS found,
    count(*) - count(earliest_date) AS not_found, min(earliest_date) AS oldest_start, max(earliest_date) AS newest_start
FROM (
    SELECT source_name, earliest_date, row_number() OVER (PARTITION BY source_name ORDER BY min(line_id)) AS place
    FROM ({_ENTRIES}) WHERE is_valid GROUP BY source_name, symbol, earliest_date)
GROUP BY 1, 2"""

SYMBOLS_PENDING = f"""
SELECT source_name, symbol, row_number() OVER (PARTITION BY source_name ORDER BY position) AS queue_position,
    ceil(queue_position / 25)::BIGINT AS chunk_number, earliest_date
FROM ({SYMBOLS_LOAD}) l ANTI JOIN stored_bars s ON s.data_source = l.source_name AND s.symbol = l.symbol"""

ORPHAN_OUTPUTS = f"""
SELECT data_source, symbol,
    CASE WHEN data_source NOT IN (SELECT source_name FROM source_registry) THEN 'unknown_source'
        WHEN data_source NOT IN ({_ACTIVE_SOURCES}) THEN 'inactive_source'
        WHEN symbol NOT IN (SELECT symbol FROM feed_bars) THEN 'not_in_feed'
        ELSE 'not_listed' END AS reason,
    stored_rows, end_date
FROM (SELECT data_source, symbol, count(*) AS stored_rows, max(bar_date) AS end_date FROM stored_bars GROUP BY ALL) s
ANTI JOIN ({SYMBOLS_LOAD}) l ON s.data_source = l.source_name AND s.symbol = l.symbol"""
