"""DuckDB SQL equivalents of the queries in ``ingest``. The query that runs JSON configs has no SQL equivalent."""

from candlemill.layout import INGEST_TYPES
from candlemill.plans.bars_sql import (
    ANY_OHLCV,
    BARS_CLEAN,
    BARS_QUALITY_GATE,
    CLEAN_EXTENTS,
    DAILY_BARS,
    VALUE_LIST,
    WIDE_TO_LONG,
    cleaned,
    extents_sql,
)
from candlemill.plans.lists_sql import BATCH_PLAN, FIRST_DATES, clean_ticker, is_valid
from candlemill.plans.sources_sql import (
    REGISTRY_DISCOVER,
    SYMBOLS_LOAD,
    SYMBOLS_PENDING,
    loaded_symbols_sql,
)
from candlemill.plans.store_sql import ROUNDED_COVERAGE
from candlemill.plans.text_sql import TODAY

BARS_INGEST = f"""
SELECT date, open, high, low, close, volume, symbol, 'stock' AS asset_type, source_name AS data_source,
    {TODAY} AS download_date, adj_close, file_path AS source, {TODAY} AS transform_date, data_start_date,
    data_end_date, record_count, {ROUNDED_COVERAGE} AS data_quality_score, 'unknown' AS feed_version,
    NULL::VARCHAR AS exchange, NULL::VARCHAR AS trading_pair
FROM ({SYMBOLS_PENDING}) JOIN source_registry USING (source_name)
JOIN ({BARS_CLEAN}) USING (symbol) JOIN ({CLEAN_EXTENTS}) USING (symbol)"""

_DISCOVERED = f"""(
SELECT *, true AS enabled, NULL::VARCHAR AS filter_column, NULL::VARCHAR[] AS filter_values
FROM ({REGISTRY_DISCOVER}) WHERE status = 'registered')"""

INGEST_AUTO_DISCOVERED = f"""
SELECT source_name, symbol, output_dir, record_count, data_start_date, data_end_date
FROM ({loaded_symbols_sql(_DISCOVERED)}) JOIN {_DISCOVERED} USING (source_name) JOIN ({CLEAN_EXTENTS}) USING (symbol)"""

INGEST_RESTART = f"""
SELECT data_source, symbol, bar_date AS date, {VALUE_LIST}, download_date FROM stored_bars
UNION ALL
SELECT data_source, symbol, date, {VALUE_LIST}, download_date FROM ({BARS_INGEST})"""

_FRAME_KEY = "frame_id, symbol"
_FRAME_EXTENTS = extents_sql(
    cleaned(f"SELECT *, row_no AS seq FROM ({WIDE_TO_LONG})", _FRAME_KEY), _FRAME_KEY
)

INGEST_BULK_WITH_RETRY = f"""
SELECT frame_id, symbol,
    CASE WHEN b.record_count > 0 THEN 'bulk' WHEN r.record_count > 0 THEN 'retry' ELSE 'failed' END AS outcome,
    coalesce(b.record_count, r.record_count, 0) AS record_count,
    coalesce(b.data_start_date, r.data_start_date) AS data_start_date,
    coalesce(b.data_end_date, r.data_end_date) AS data_end_date
FROM (SELECT DISTINCT frame_id, unnest(requested) AS symbol FROM bulk_frames)
LEFT JOIN ({_FRAME_EXTENTS}) b USING (frame_id, symbol) LEFT JOIN ({CLEAN_EXTENTS}) r USING (symbol)
WHERE symbol IS NOT NULL"""

_OUTCOMES = ("invalid_format", "repeated", "not_found", "rejected", "saved")

INGEST_UNIFIED_UNIVERSE = f"""
SELECT batch_number, count(*) AS listed, {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in _OUTCOMES)},
    coalesce(sum(record_count) FILTER (fate = 'saved'), 0)::BIGINT AS saved_rows
FROM (
    SELECT batch_number, record_count,
        CASE WHEN NOT {is_valid("symbol")} THEN 'invalid_format'
            WHEN symbol_index > min(symbol_index) OVER (PARTITION BY symbol) THEN 'repeated'
            WHEN earliest_date IS NULL THEN 'not_found'
            WHEN record_count IS NULL THEN 'rejected'
            ELSE 'saved' END AS fate
    FROM (SELECT batch_number, symbol_index, {clean_ticker("symbol")} AS symbol FROM ({BATCH_PLAN}))
    LEFT JOIN ({FIRST_DATES}) USING (symbol) LEFT JOIN ({CLEAN_EXTENTS}) USING (symbol))
GROUP BY batch_number"""

LIMIT_PER_SOURCE = f"""
SELECT source_name, symbol, position, coalesce(record_count, 0) AS saved_rows
FROM ({SYMBOLS_LOAD}) LEFT JOIN ({CLEAN_EXTENTS}) USING (symbol) WHERE position <= 5"""

_FORMATS_BY_TYPE = {
    "date": "{0}::VARCHAR",
    "bigint": "{0}::VARCHAR",
    "double": "{0}::VARCHAR::DECIMAL(38, 6)::VARCHAR",
    "string": r"""CASE WHEN regexp_matches({0}, '[,"\r\n]') THEN '"' || replace({0}, '"', '""') || '"' ELSE {0} END""",
}
_CSV_CELLS = ", ".join(
    f"coalesce({_FORMATS_BY_TYPE[dtype].format(name)}, 'NULL')"
    for name, dtype in INGEST_TYPES.items()
)

DATABASE_CSV_EXPORT = f"SELECT data_source, symbol, date, concat_ws(',', {_CSV_CELLS}) AS csv_line FROM ({BARS_INGEST})"

INGEST_REJECTS = f"""
SELECT source_name, symbol,
    coalesce(reason, CASE WHEN symbol IN (SELECT symbol FROM ({DAILY_BARS}) WHERE {ANY_OHLCV})
        THEN 'volume_null' ELSE 'no_rows_left' END) AS reason,
    feed_rows
FROM ({SYMBOLS_PENDING}) JOIN ({BARS_QUALITY_GATE}) USING (symbol) ANTI JOIN ({CLEAN_EXTENTS}) USING (symbol)"""

RUN_SUMMARY = f"""
WITH facts AS (
    SELECT source_name, 1 AS listed FROM ({SYMBOLS_LOAD})
    UNION ALL BY NAME SELECT source_name, 1 AS pending FROM ({SYMBOLS_PENDING})
    UNION ALL BY NAME SELECT source_name, 1 AS rejected FROM ({INGEST_REJECTS})
    UNION ALL BY NAME
    SELECT data_source AS source_name, count(*) AS file_rows FROM ({INGEST_RESTART}) GROUP BY data_source, symbol
)
SELECT grouping(source_name) = 1 AS is_total, coalesce(source_name, 'ALL') AS source_name, count(listed) AS total,
    count(listed) - count(pending) AS already_stored, count(pending) AS processed,
    count(listed) - count(rejected) AS successful, count(rejected) AS failed,
    100 * successful / nullif(total, 0) AS success_pct, count(file_rows) AS output_files,
    coalesce(sum(file_rows), 0)::BIGINT AS output_rows
FROM source_registry SEMI JOIN list_files USING (file_path) LEFT JOIN facts USING (source_name)
WHERE enabled GROUP BY ROLLUP (source_name)"""
