"""DuckDB SQL equivalents of the queries in ``store``."""

from candlemill.layout import OHLCV, VALUE_COLUMNS
from candlemill.plans.bars_sql import (
    CLEAN_EXTENTS,
    DAILY_BARS,
    FEED_ROWS,
    FINITE_PRICES,
    VALUE_LIST,
    extents_sql,
)
from candlemill.plans.statistics_sql import VIOLATION_TYPE_COUNT
from candlemill.plans.text_sql import TODAY

STORED_ROWS = f"""
SELECT data_source, symbol, bar_date AS date, {FINITE_PRICES}, volume, download_date, line_no FROM stored_bars"""

STORED_DAILY_BARS = f"""
SELECT * FROM ({STORED_ROWS}) QUALIFY row_number() OVER (PARTITION BY data_source, symbol, date ORDER BY line_no) = 1"""

HISTORY_EXTENTS = extents_sql(STORED_ROWS, "data_source, symbol")

UPDATES = f"""
SELECT data_source, answers.* FROM (
    SELECT * FROM ({FEED_ROWS}) WHERE volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) = 1
) answers JOIN ({HISTORY_EXTENTS}) USING (symbol)"""

# Compute five decimal places exactly with integer arithmetic, then round half up to four.
ROUNDED_COVERAGE = """
least(1, (record_count * 1000000 // greatest(10, 7 * (data_end_date - data_start_date + 1)) + 5) // 10 / 10000)"""


def _null_safe_equal(column_names: tuple[str, ...]) -> str:
    return (
        "("
        + " AND ".join(
            f"s.{name} IS NOT DISTINCT FROM f.{name}" for name in column_names
        )
        + ")"
    )


COVERAGE_SCORES = f"""
SELECT *, (data_end_date - data_start_date + 1)::BIGINT AS span_days, {ROUNDED_COVERAGE} AS coverage_score
FROM ({HISTORY_EXTENTS})"""

STORE_RECENCY = f"""
SELECT *, count(*) OVER w AS source_symbols, count(*) FILTER (has_recent_data) OVER w AS source_recent_symbols
FROM (
    SELECT data_source, symbol, data_end_date AS end_date, ({TODAY} - data_end_date)::BIGINT AS days_since_last_update,
        days_since_last_update <= 30 AS has_recent_data
    FROM ({HISTORY_EXTENTS}))
WINDOW w AS (PARTITION BY data_source)"""

STORE_REVIEW = f"""
WITH bars AS (
    SELECT *, close / nullif(lag(close IGNORE NULLS) OVER (PARTITION BY data_source, symbol ORDER BY date), 0) - 1
        AS change
    FROM ({STORED_DAILY_BARS}) WHERE coalesce({VALUE_LIST}) IS NOT NULL
), measures AS (
    SELECT data_source, symbol, count(date) AS total_rows, min(date) AS start_date, max(date) AS end_date,
        (max(date) - min(date))::BIGINT AS date_range_days, {TODAY} - max(date) <= 30 AS has_recent_data,
        ({TODAY} - max(date))::BIGINT AS days_since_last_update,
        (6 * count(date) - sum(list_count([{VALUE_LIST}])))::BIGINT AS total_nulls,
        {VIOLATION_TYPE_COUNT} AS consistency_issues_count, min(close) AS min_price, max(close) AS max_price,
        avg(close) AS mean_price, avg(change) AS mean_daily_return
    FROM ({HISTORY_EXTENTS}) LEFT JOIN bars USING (data_source, symbol) GROUP BY data_source, symbol
)
SELECT data_source, symbol,
    greatest(0, 100 - 200 * total_nulls / nullif(6 * total_rows, 0) - 5 * consistency_issues_count
        - greatest(0, 100 - total_rows) / 2) AS quality_score,
    * EXCLUDE (data_source, symbol)
FROM measures"""

STORE_RECONCILE = f"""
WITH days AS (
    SELECT data_source, symbol, date, s.line_no IS NOT NULL AS in_store, f.seq IS NOT NULL AS in_feed,
        {_null_safe_equal(OHLCV)} AS same_trades, {_null_safe_equal(VALUE_COLUMNS)} AS same_values
    FROM ({STORED_DAILY_BARS}) s
    FULL JOIN (SELECT * FROM ({DAILY_BARS}) JOIN ({HISTORY_EXTENTS}) USING (symbol)) f USING (data_source, symbol, date)
)
SELECT data_source, symbol, count(*) FILTER (in_store AND in_feed AND same_values) AS equal_days,
    count(*) FILTER (in_store AND in_feed AND NOT same_trades) AS revised_days,
    count(*) FILTER (in_store AND in_feed AND same_trades AND NOT same_values) AS readjusted_days,
    count(*) FILTER (NOT in_feed) AS store_only_days,
    count(*) FILTER (NOT in_store AND date > data_end_date) AS new_days,
    count(*) FILTER (NOT in_store AND date < data_end_date) AS backfill_days
FROM days JOIN ({HISTORY_EXTENTS}) USING (data_source, symbol) GROUP BY ALL"""

STORE_CONSOLIDATE = f"""
SELECT symbol, date, {VALUE_LIST}, data_source, download_date, count(*) OVER w AS copies,
    count(DISTINCT data_source) OVER w AS sources
FROM ({STORED_ROWS}) WINDOW w AS (PARTITION BY symbol, date)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY download_date DESC, data_source, line_no) = 1"""

_KEEP_STORED_ROW = (
    f"(f.seq IS NULL OR s.line_no IS NOT NULL AND {_null_safe_equal(VALUE_COLUMNS)})"
)

STORE_UPSERT = f"""
SELECT data_source, symbol, date,
    {", ".join(f"CASE WHEN {_KEEP_STORED_ROW} THEN s.{name} ELSE f.{name} END AS {name}" for name in VALUE_COLUMNS)},
    CASE WHEN {_KEEP_STORED_ROW} THEN s.download_date ELSE {TODAY} END AS download_date,
    CASE WHEN {_KEEP_STORED_ROW} THEN 'kept' WHEN s.line_no IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM ({STORED_DAILY_BARS}) s FULL JOIN ({UPDATES}) f USING (data_source, symbol, date)"""

STORE_REFRESH_STALE = f"""
SELECT data_source, symbol,
    CASE WHEN s.data_end_date >= {TODAY} - 30 THEN 'fresh' WHEN c.record_count > 0 THEN 'replaced'
        ELSE 'unavailable' END AS action,
    s.record_count AS rows_before, s.data_end_date AS end_before,
    CASE action WHEN 'replaced' THEN c.record_count ELSE s.record_count END AS rows_after,
    CASE action WHEN 'replaced' THEN c.data_end_date ELSE s.data_end_date END AS end_after
FROM ({HISTORY_EXTENTS}) s LEFT JOIN ({CLEAN_EXTENTS}) c USING (symbol)"""

EARLIEST_DATE_UPSERT = """
SELECT symbol, arg_max(first_date, turn) AS earliest_date, arg_max(name, turn) AS written_by, count(*) AS writes
FROM (
    SELECT symbol, min(bar_date) AS first_date, 'stored' AS name, 1 AS turn FROM stored_bars GROUP BY symbol
    UNION ALL SELECT symbol, min(bar_ts)::DATE, 'feed', 2 FROM feed_bars GROUP BY symbol
    UNION ALL SELECT symbol, min(bar_ts)::DATE, 'fallback', 3 FROM fallback_bars GROUP BY symbol)
GROUP BY symbol"""
