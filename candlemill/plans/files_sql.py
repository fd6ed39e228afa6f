"""DuckDB SQL equivalents of the queries in ``files``."""

from candlemill.layout import OHLC, OHLCV, UNIFIED_TYPES, VALUE_COLUMNS
from candlemill.plans.snapshot import STOCK_TREE
from candlemill.plans.text_sql import (
    TODAY,
    split_csv_line,
    day,
    integer,
    number,
    price_cell,
    price_files,
    price_rows,
    file_stem,
    text,
)

_DATE = day(price_cell("date"))
_BAD_DATE = f"({price_cell('date')} IS NOT NULL AND {_DATE} IS NULL)"

_SOURCE_FILES = rf"""
SELECT *, {file_stem("file_path")} AS symbol,
    CASE string_split(file_path, '/')[2]
        WHEN 'etf_list_data' THEN 'etf_list' WHEN 'etf_data' THEN 'etf_list' WHEN 'stock_data' THEN 'iwb_holdings'
        WHEN 'iwb_holdings_250529_data' THEN 'iwb_holdings_250529' ELSE string_split(file_path, '/')[2] END AS source,
    list_filter(['Date', 'Open', 'High', 'Low', 'Close', 'Volume'],
        lambda name: NOT list_contains(keys, lower(name))) AS missing_columns
FROM ({price_files("stock_files")}) WHERE regexp_full_match(file_path, '{STOCK_TREE}/[^/]+/[^/]+\.csv')"""

_VALID_ROWS = price_rows(f"SELECT * FROM ({_SOURCE_FILES}) WHERE missing_columns = []")

_VALID_FILES = f"""
SELECT file_path, {" + ".join(f"count({price_cell(name)})" for name in OHLCV)} AS filled,
    bool_or({_BAD_DATE}) AS has_bad_date, min({_DATE}) AS first_date, max({_DATE}) AS last_date
FROM ({_VALID_ROWS}) GROUP BY file_path"""

_ENRICHED = f"""
SELECT file_path, row_no, has_bad_date, symbol, source, {TODAY} AS download_date, {TODAY} AS transform_date,
    CASE WHEN NOT has_bad_date THEN first_date END AS data_start_date,
    CASE WHEN NOT has_bad_date THEN last_date END AS data_end_date, data_rows AS record_count,
    (100000 * filled // (5 * data_rows) + 5) // 10 / 100 AS data_quality_score, 'unknown' AS feed_version,
    {_DATE} AS date, {", ".join(f"{number(price_cell(name))} AS {name}" for name in VALUE_COLUMNS)}
FROM ({_VALID_ROWS}) JOIN ({_VALID_FILES}) USING (file_path)"""

STOCK_FILES_ENRICH = f"SELECT * EXCLUDE (row_no, has_bad_date) FROM ({_ENRICHED})"

FILE_COMPLETENESS = f"""
SELECT file_path,
    CASE WHEN missing_columns <> [] THEN 'missing_columns' WHEN data_rows = 0 THEN 'empty' ELSE 'ok' END AS status,
    missing_columns, data_rows AS record_count, 20 * filled / data_rows AS completeness_pct,
    CASE WHEN completeness_pct >= 95 THEN 'high' WHEN completeness_pct >= 80 THEN 'medium'
        WHEN completeness_pct >= 0 THEN 'low' END AS tier
FROM ({_SOURCE_FILES}) LEFT JOIN ({_VALID_FILES}) USING (file_path)"""

ENRICH_SUMMARY = f"""
SELECT grouping(s.source) = 1 AS is_total, coalesce(s.source, 'ALL') AS source, count(*) AS total_files,
    count(tier) AS successful, count(*) - count(tier) AS failed, 100 * count(tier) / nullif(count(*), 0) AS success_pct,
    coalesce(sum(record_count) FILTER (status = 'ok'), 0)::BIGINT AS rows_written, count(DISTINCT s.source) AS sources
FROM ({FILE_COMPLETENESS}) JOIN ({_SOURCE_FILES}) s USING (file_path) GROUP BY ROLLUP (s.source)"""

QUALITY_TIERS = f"""
SELECT tier, count(file_path) AS files, 100 * files / nullif(sum(count(file_path)) OVER (), 0) AS files_pct
FROM (SELECT unnest(['high', 'medium', 'low']) AS tier) LEFT JOIN ({FILE_COMPLETENESS}) USING (tier) GROUP BY tier"""

DRY_RUN_LISTING = f"""
SELECT source, row_number() OVER (PARTITION BY source ORDER BY file_path) AS position, file_path, symbol,
    count(*) OVER (PARTITION BY source) AS total_files, greatest(total_files - 5, 0) AS more_files
FROM ({_SOURCE_FILES}) QUALIFY position <= 5"""

SAMPLE_ROWS = f"""
SELECT file_path, row_no, symbol, source, record_count, date, close
FROM (
    SELECT * FROM ({_ENRICHED}) WHERE row_no <= 3
    QUALIFY dense_rank() OVER (PARTITION BY source ORDER BY file_path) <= 2)
QUALIFY dense_rank() OVER (ORDER BY source, file_path) <= 3"""

_EXPORT_NAME_PATTERN = r"'^historical_price_data_daily_([^_]+)_([A-Z0-9]+)\.csv$'"

_EXPORTS = f"""
SELECT *, nullif(regexp_extract(file_name, {_EXPORT_NAME_PATTERN}, 1), '') AS exchange,
    nullif(regexp_extract(file_name, {_EXPORT_NAME_PATTERN}, 2), '') AS trading_pair,
    coalesce(nullif(regexp_replace(trading_pair, '(USD|EUR|GBP)T?$', ''), ''), trading_pair) AS symbol,
    coalesce(list_filter(header, lambda h: h ILIKE '%volume%' AND h LIKE '%USD%')[1],
        list_filter(header, lambda h: h ILIKE '%volume%')[1]) AS volume_column
FROM ({price_files("crypto_files")}) WHERE file_name LIKE '%.csv'"""

CRYPTO_FILE_AUDIT = f"""
SELECT *, count(short_name) OVER (PARTITION BY short_name) > 1 AS name_clash
FROM (
    SELECT file_name,
        CASE WHEN exchange IS NULL THEN 'bad_name' WHEN data_rows = 0 THEN 'empty' WHEN has_bad_date THEN 'bad_date'
            ELSE 'ok' END AS status,
        exchange, trading_pair, symbol, volume_column, data_rows,
        CASE status WHEN 'ok' THEN symbol || '_' || exchange || '.csv' END AS short_name
    FROM ({_EXPORTS}) LEFT JOIN (
        SELECT file_name, bool_or({_BAD_DATE}) AS has_bad_date FROM ({price_rows(_EXPORTS)}) GROUP BY file_name
    ) USING (file_name))"""

_TITLED_EXCHANGE = r"""array_to_string(list_transform(string_split(exchange, ''), lambda c, i:
    CASE WHEN i > 1 AND regexp_matches(exchange[i - 1], '\pL') THEN lower(c) ELSE upper(c) END), '')"""

_USABLE_EXPORTS = f"""
SELECT * REPLACE ({_TITLED_EXCHANGE} AS exchange) FROM ({_EXPORTS})
WHERE file_name IN (SELECT file_name FROM ({CRYPTO_FILE_AUDIT}) WHERE status = 'ok')"""

STANDARD_CRYPTO_BY_FILE = f"""
SELECT file_name, {_DATE} AS date, {", ".join(f"{number(price_cell(name))} AS {name}" for name in OHLC)},
    {number("cells[list_position(header, volume_column)]")} AS volume, symbol, exchange, trading_pair,
    exchange || ' Exchange' AS data_source, {TODAY} AS download_date
FROM ({price_rows(_USABLE_EXPORTS)})"""

CRYPTO_STANDARDIZE = f"SELECT * EXCLUDE (file_name) FROM ({STANDARD_CRYPTO_BY_FILE})"

CRYPTO_SUMMARY = f"""
SELECT count(*) AS total_files, count(short_name) AS successful, count(*) - count(short_name) AS failed,
    count(*) FILTER (status = 'bad_name') AS bad_name_files, count(*) FILTER (status = 'empty') AS empty_files,
    count(*) FILTER (status = 'bad_date') AS bad_date_files, 100 * successful / nullif(count(*), 0) AS success_pct,
    coalesce(sum(data_rows) FILTER (status = 'ok'), 0)::BIGINT AS rows_written,
    count(DISTINCT lower(exchange)) FILTER (status = 'ok') AS exchanges,
    count(DISTINCT symbol) FILTER (status = 'ok') AS symbols
FROM ({CRYPTO_FILE_AUDIT})"""

CRYPTO_EXCHANGE_AGREEMENT = f"""
SELECT trading_pair, date, count(DISTINCT exchange) AS exchanges, min(close) AS min_close, max(close) AS max_close,
    100 * (max(close) - min(close)) / min(close) AS spread_pct,
    first(exchange ORDER BY close, exchange) AS lowest_exchange,
    first(exchange ORDER BY close DESC, exchange) AS highest_exchange
FROM ({CRYPTO_STANDARDIZE}) WHERE date IS NOT NULL AND close > 0 GROUP BY trading_pair, date HAVING exchanges >= 2"""

_FIRST_ROW = f"({split_csv_line('lines[1]')})"

_STAGED = f"""
SELECT *, CASE decided_by WHEN 'declared' THEN declared WHEN 'crypto_columns' THEN 'crypto'
    WHEN 'file_name' THEN 'crypto' ELSE 'stock' END AS asset_type
FROM (
    SELECT *,
        CASE WHEN declared IN ('stock', 'crypto') THEN 'declared'
            WHEN list_has_any(header, ['Exchange', 'Trading_Pair', 'exchange', 'trading_pair']) THEN 'crypto_columns'
            WHEN list_has_any(header, ['Adj Close', 'adj_close', 'symbol', 'source', 'feed_version'])
                THEN 'stock_columns'
            WHEN regexp_matches(lower(file_name), 'gemini|binance|bitstamp|bitfinex|coinbase') THEN 'file_name'
            ELSE 'default' END AS decided_by
    FROM (
        SELECT *, list_filter([{_FIRST_ROW}[list_position(header, 'asset_type')],
            {_FIRST_ROW}[list_position(header, 'Asset_Type')]], lambda x: x IN ('stock', 'crypto'))[1] AS declared
        FROM ({price_files("staged_files")}) WHERE file_name LIKE '%.csv'))"""

DETECT_ASSET_TYPE = f"SELECT file_name, asset_type, decided_by FROM ({_STAGED})"

_PARSERS_BY_TYPE = {"string": text, "double": number, "bigint": integer, "date": day}
_PARSED_COLUMNS = {
    name: _PARSERS_BY_TYPE[dtype](f"cells[list_position(keys, '{name}')]")
    for name, dtype in UNIFIED_TYPES.items()
}
_STOCK_COLUMNS = (
    "adj_close",
    "source",
    "transform_date",
    "data_start_date",
    "data_end_date",
    "record_count",
    "data_quality_score",
    "feed_version",
)
_UNIFIED_COLUMNS = {
    **_PARSED_COLUMNS,
    **{
        name: f"CASE asset_type WHEN 'stock' THEN {_PARSED_COLUMNS[name]} END"
        for name in _STOCK_COLUMNS
    },
    **{
        name: f"CASE asset_type WHEN 'crypto' THEN {_PARSED_COLUMNS[name]} END"
        for name in ("exchange", "trading_pair")
    },
    "asset_type": "asset_type",
    "data_source": f"""CASE WHEN asset_type = 'crypto' OR list_contains(keys, 'data_source')
        THEN {_PARSED_COLUMNS["data_source"]} WHEN list_contains(keys, 'source') THEN {_PARSED_COLUMNS["source"]} ELSE 'Unknown' END""",
}

SCHEMA_UNIFY = f"""
SELECT file_name, {", ".join(f"{expr} AS {name}" for name, expr in _UNIFIED_COLUMNS.items())}
FROM ({price_rows(_STAGED)}) QUALIFY NOT bool_or({_BAD_DATE}) OVER (PARTITION BY file_name)"""

UNIFY_SUMMARY = f"""
SELECT count(*) AS total_files, count(n) AS successful, count(*) - count(n) AS failed,
    count(n) FILTER (asset_type = 'stock') AS stock_files, count(n) FILTER (asset_type = 'crypto') AS crypto_files,
    coalesce(sum(n) FILTER (asset_type = 'stock'), 0)::BIGINT AS stock_rows,
    coalesce(sum(n) FILTER (asset_type = 'crypto'), 0)::BIGINT AS crypto_rows,
    100 * count(n) / nullif(count(*), 0) AS success_pct
FROM ({DETECT_ASSET_TYPE})
LEFT JOIN (SELECT file_name, count(*) AS n FROM ({SCHEMA_UNIFY}) GROUP BY 1) USING (file_name)"""

STAGED_METADATA_AUDIT = f"""
SELECT *,
    (claimed_rows, claimed_start, claimed_end) IS DISTINCT FROM (actual_rows, actual_start, actual_end) AS outdated
FROM (
    SELECT file_name, first({_PARSED_COLUMNS["record_count"]} ORDER BY row_no) AS claimed_rows,
        first({_PARSED_COLUMNS["data_start_date"]} ORDER BY row_no) AS claimed_start,
        first({_PARSED_COLUMNS["data_end_date"]} ORDER BY row_no) AS claimed_end,
        count(*) AS actual_rows, min({_DATE}) AS actual_start, max({_DATE}) AS actual_end
    FROM ({price_rows(_STAGED)}) WHERE list_contains(keys, 'record_count') GROUP BY file_name)"""

UNIFIED_STORE_BUILD = f"""
SELECT {", ".join(UNIFIED_TYPES)} FROM (
    SELECT *, 'stock' AS asset_type, source AS data_source FROM ({_ENRICHED}) WHERE NOT has_bad_date
    UNION ALL BY NAME
    SELECT *, 'crypto' AS asset_type FROM ({CRYPTO_STANDARDIZE}))"""
