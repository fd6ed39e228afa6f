"""DuckDB SQL equivalents of the queries in ``lists``."""

from candlemill.plans.bars_sql import CLEAN_EXTENTS
from candlemill.plans.snapshot import RAW_LIST_FOLDER
from candlemill.plans.text_sql import (
    WHITESPACE_PATTERN,
    TODAY,
    split_csv_line,
    file_stem,
    text,
)


def _split(line: str) -> str:
    return f"CASE WHEN file_path LIKE '%.txt' THEN string_split({line}, chr(9)) ELSE {split_csv_line(line)} END"


def list_cell(name: str) -> str:
    """Return SQL that looks up a cell in a ``LIST_ROWS`` row by exact header name."""
    return text(f"cells[list_position(header, {name})]")


def clean_ticker(ticker: str) -> str:
    """Return SQL that normalizes a ticker. Sharp s is expanded first because DuckDB does not uppercase it to SS."""
    without_prefix = f"regexp_replace(upper(replace({ticker}, 'ß', 'ss')), '^{WHITESPACE_PATTERN}*(TICKER:|SYMBOL:)', '')"
    return f"coalesce(regexp_replace({without_prefix}, '{WHITESPACE_PATTERN}', '', 'g'), '')"


def is_valid(ticker: str) -> str:
    """Return a SQL predicate that checks whether a normalized ticker is well formed."""
    return rf"regexp_full_match({ticker}, '[A-Z]{{1,5}}([-^][A-Z])?|[A-Z]{{1,4}}\.[A-Z]{{1,2}}')"


LIST_HEADERS = rf"""
SELECT *, regexp_matches(file_path, '\.(csv|txt)$') AS is_list,
    list_filter(['ticker', 'symbol', 'Ticker', 'Symbol', 'TICKER', 'SYMBOL'],
        lambda name: list_contains(header, name))[1] AS detected_column
FROM (
    SELECT file_id, file_path, header_line, CASE WHEN line = '' THEN [] ELSE {_split("line")} END AS header
    FROM (SELECT *, regexp_replace(header_line, '^\x{{FEFF}}|\r$', '', 'g') AS line FROM list_files))"""

LIST_ROWS = rf"""
SELECT *, {_split("line")} AS cells
FROM (SELECT line_id, file_id, regexp_replace(line_text, '\r$', '') AS line FROM list_lines)
JOIN ({LIST_HEADERS}) USING (file_id) WHERE line <> ''"""

FIRST_DATES = (
    "SELECT symbol, min(bar_ts)::DATE AS earliest_date FROM feed_bars GROUP BY symbol"
)

TICKERS_CLEAN = f"""
SELECT line_id, file_path, {list_cell("detected_column")} AS raw_ticker, {clean_ticker("raw_ticker")} AS cleaned,
    {is_valid("cleaned")} AS is_valid
FROM ({LIST_ROWS}) WHERE is_list AND detected_column IS NOT NULL"""

_LISTED_SYMBOLS = (
    f"SELECT DISTINCT cleaned AS symbol FROM ({TICKERS_CLEAN}) WHERE is_valid"
)

SYMBOL_START_DATES = f"""
SELECT symbol, coalesce(earliest_date, DATE '2000-01-01') AS start_date,
    CASE WHEN earliest_date IS NULL THEN 'configured' ELSE 'detected' END AS origin
FROM ({_LISTED_SYMBOLS}) LEFT JOIN ({FIRST_DATES}) USING (symbol)"""

SYMBOLS_RECENTLY_ACTIVE = f"""
SELECT symbol, max(bar_ts::DATE) FILTER (bar_ts::DATE <= {TODAY}) AS last_date,
    coalesce(last_date > {TODAY} - 5, false) AS is_active
FROM ({_LISTED_SYMBOLS}) LEFT JOIN feed_bars USING (symbol) GROUP BY symbol"""

LIST_VALUE_COUNTS = f"""
SELECT *, row_number() OVER (PARTITION BY file_path, column_name ORDER BY entries DESC, cell_value) AS value_rank
FROM (
    SELECT file_path, column_name, {list_cell("column_name")} AS cell_value, count(*) AS entries
    FROM (SELECT *, unnest(['Exchange', 'Source']) AS column_name FROM ({LIST_ROWS}) WHERE is_list) GROUP BY ALL)
WHERE cell_value IS NOT NULL"""

SYMBOL_LIST_PROFILE = f"""
SELECT file_path, coalesce(data_rows, 0) AS total_symbols,
    (strlen(header_line) + 1 + coalesce(line_bytes, 0)) / 1048576 AS file_size_mb, header AS column_names,
    detected_column AS ticker_column, coalesce(samples, []) AS sample_tickers, coalesce(leaders, []) AS top_exchanges,
    ceil(total_symbols / 5000)::BIGINT AS batches
FROM ({LIST_HEADERS})
LEFT JOIN (SELECT file_id, count(*) AS data_rows FROM ({LIST_ROWS}) GROUP BY 1) USING (file_id)
LEFT JOIN (SELECT file_id, sum(strlen(line_text) + 1) AS line_bytes FROM list_lines GROUP BY 1) USING (file_id)
LEFT JOIN (
    SELECT file_path, list(raw_ticker ORDER BY line_id)[:10] AS samples FROM ({TICKERS_CLEAN}) GROUP BY 1
) USING (file_path)
LEFT JOIN (
    SELECT file_path, list(cell_value ORDER BY value_rank)[:5] AS leaders
    FROM ({LIST_VALUE_COUNTS}) WHERE column_name = 'Exchange' GROUP BY 1
) USING (file_path)
WHERE is_list"""

LIST_OVERLAP = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY file_path) AS symbols
    FROM (SELECT DISTINCT file_path, cleaned FROM ({TICKERS_CLEAN}) WHERE is_valid)
)
SELECT a.file_path AS file_a, b.file_path AS file_b, a.symbols AS symbols_a, b.symbols AS symbols_b,
    count(*) AS shared, count(*) / (a.symbols + b.symbols - count(*)) AS overlap
FROM members a JOIN members b ON a.cleaned = b.cleaned AND a.file_path < b.file_path GROUP BY 1, 2, 3, 4"""

_IS_HOLDINGS_LIST = "file_path LIKE '%/IWB_holdings_250529.csv'"
_SYMBOL_HEADER = f"CASE WHEN {_IS_HOLDINGS_LIST} THEN 'Ticker' ELSE 'Symbol' END"
_DESCRIPTION_HEADER = f"CASE WHEN {_IS_HOLDINGS_LIST} THEN 'Name' WHEN file_path LIKE '%/etf_list.csv' THEN 'ETF Name' ELSE 'Description' END"

_LISTINGS = f"""
SELECT *, coalesce(list_position(['NYSE', 'NASDAQ', 'AMEX', 'LSE', 'TSX', 'ETF_list', 'IWB_holdings'], source), 99)
    AS trust
FROM (
    SELECT regexp_replace({list_cell(_SYMBOL_HEADER)}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS symbol,
        {list_cell(_DESCRIPTION_HEADER)} AS description, {list_cell("'Exchange'")} AS exchange, line_id,
        regexp_replace({file_stem("file_path")}, '^IWB_holdings_250529$', 'IWB_holdings') AS source
    FROM ({LIST_ROWS})
    WHERE is_list AND regexp_full_match(file_path, '{RAW_LIST_FOLDER}/[^/]*')
        AND file_path NOT LIKE '%/unified_symbols.csv')
WHERE symbol <> ''"""

SYMBOLS_UNIFY = f"""
WITH listings AS ({_LISTINGS})
SELECT * FROM (
    SELECT symbol, any_value(description ORDER BY trust, source, line_id) AS description,
        any_value(exchange ORDER BY trust, source, line_id) AS exchange
    FROM listings GROUP BY symbol
) JOIN (
    SELECT symbol, string_agg(source, ', ' ORDER BY trust, source) AS sources
    FROM (SELECT DISTINCT symbol, source, trust FROM listings) GROUP BY symbol
) USING (symbol)"""

BATCH_PLAN = f"""
SELECT *, min(symbol_index) OVER w AS start_index, max(symbol_index) OVER w + 1 AS end_index,
    count(*) OVER w AS symbol_count, printf('output/unified_symbols_batch_%02d', batch_number) AS output_dir
FROM (
    SELECT symbol, row_number() OVER (ORDER BY symbol) - 1 AS symbol_index, symbol_index // 5000 + 1 AS batch_number
    FROM ({SYMBOLS_UNIFY}))
WINDOW w AS (PARTITION BY batch_number)"""

UNIVERSE_COVERAGE = f"""
WITH listed AS (
    SELECT coalesce(exchange, 'Unknown') AS exchange, {clean_ticker("symbol")} AS ticker, count(*) AS spellings
    FROM ({SYMBOLS_UNIFY}) GROUP BY ALL
), formed AS (SELECT exchange, spellings, CASE WHEN {is_valid("ticker")} THEN ticker END AS symbol FROM listed)
SELECT exchange, sum(spellings)::BIGINT AS listed, count(symbol) AS well_formed, count(earliest_date) AS in_feed,
    count(record_count) AS usable, count(*) FILTER (data_end_date >= {TODAY} - 30) AS recent,
    coalesce(sum(record_count), 0)::BIGINT AS clean_rows, min(data_start_date) AS oldest_date
FROM formed LEFT JOIN ({FIRST_DATES}) USING (symbol) LEFT JOIN ({CLEAN_EXTENTS}) USING (symbol) GROUP BY exchange"""

ISSUER_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT symbol, lower(trim(regexp_replace(description, '{WHITESPACE_PATTERN}+', ' ', 'g'))) AS issuer FROM ({_LISTINGS})
), spokes AS (
    SELECT symbol, min(symbol) OVER (PARTITION BY issuer) AS hub FROM named WHERE issuer NOT IN ('', 'name withheld')
), links AS (
    SELECT symbol AS a, hub AS b FROM spokes UNION SELECT hub, symbol FROM spokes
), reached(symbol, origin) AS (
    SELECT symbol, symbol FROM named
    UNION
    SELECT b, origin FROM reached JOIN links ON a = symbol WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_symbol) AS group_size
FROM (SELECT symbol, min(origin) AS group_symbol FROM reached GROUP BY symbol)"""
