"""DuckDB SQL for the final tables in ``streams``, except ``stream_ingest``, whose deduplication is nondeterministic."""

from candlemill.layout import OHLCV
from candlemill.plans.bars_sql import BARS_CLEAN, CLEAN_EXTENTS, FEED_ROWS, VALUE_LIST
from candlemill.plans.files_sql import STANDARD_CRYPTO_BY_FILE
from candlemill.plans.statistics_sql import HAS_OHLC_VIOLATION
from candlemill.plans.store_sql import STORED_DAILY_BARS, UPDATES

STREAM_STORE_UPSERT = f"""
SELECT data_source, symbol, date, {VALUE_LIST}, seq, fetched_at
FROM (({STORED_DAILY_BARS}) UNION ALL BY NAME ({UPDATES}))
QUALIFY row_number() OVER (PARTITION BY data_source, symbol, date ORDER BY seq NULLS LAST) = 1"""

STREAM_CLEAN_SYMBOLS = f"""
SELECT symbol, date, {VALUE_LIST}, data_start_date, data_end_date, record_count
FROM ({BARS_CLEAN}) JOIN ({CLEAN_EXTENTS}) USING (symbol)"""

STREAM_FEED_PROGRESS = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS bars, count(DISTINCT symbol) AS symbols,
    count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in OHLCV)}) AS incomplete_bars,
    count(*) FILTER ({HAS_OHLC_VIOLATION}) AS inconsistent_bars
FROM (SELECT DISTINCT ON (seq) * FROM ({FEED_ROWS})) GROUP BY 1"""

STREAM_CRYPTO_FILES = STANDARD_CRYPTO_BY_FILE
