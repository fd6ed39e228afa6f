"""DuckDB reference SQL for the queries in ``bars``."""

from candlemill.layout import OHLCV, PRICE_COLUMNS, VALUE_COLUMNS

VALUE_LIST = ", ".join(VALUE_COLUMNS)
FINITE_PRICES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in PRICE_COLUMNS
)
ANY_OHLCV = "coalesce(open, high, low, close, volume) IS NOT NULL"
OHLCV_COUNT = " + ".join(f"count({name})" for name in OHLCV)

FEED_ROWS = f"SELECT seq, symbol, bar_ts::DATE AS date, {FINITE_PRICES}, volume, fetched_at FROM feed_bars"


def deduplicate_days_sql(rows_sql: str, key: str = "symbol") -> str:
    """Build SQL that keeps the first ingested row for each key and date."""
    return f"SELECT * FROM ({rows_sql}) QUALIFY row_number() OVER (PARTITION BY {key}, date ORDER BY seq) = 1"


def fill_gaps_sql(rows_sql: str, key: str = "symbol", direction: str = "DESC") -> str:
    """Build SQL that fills nulls in daily rows from up to three rows away: ASC fills forward, DESC fills backward."""
    fill_exprs = ", ".join(
        f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in VALUE_COLUMNS
    )
    filled_count_expr = " + ".join(
        f"({name} IS NULL AND count({name}) OVER w > 0)::BIGINT"
        for name in VALUE_COLUMNS
    )
    return f"""
    SELECT {key}, date, {fill_exprs}, {filled_count_expr} AS filled_cells FROM ({deduplicate_days_sql(rows_sql, key)})
    WINDOW w AS (PARTITION BY {key} ORDER BY date {direction} ROWS 3 PRECEDING)"""


def cleaned(rows_sql: str, key: str = "symbol", min_rows: str = "10") -> str:
    """Build SQL that applies the quality gate, deduplication, gap filling and the volume check."""
    quality_gate_sql = f"""
    SELECT * FROM ({rows_sql}) WINDOW w AS (PARTITION BY {key})
    QUALIFY count(*) OVER w >= {min_rows} AND {" AND ".join(f"count({name}) OVER w > 0" for name in OHLCV)}"""
    return f"""
    SELECT {key}, date, {VALUE_LIST} FROM ({fill_gaps_sql(quality_gate_sql, key)}) WHERE {ANY_OHLCV}
    QUALIFY bool_and(volume IS NOT NULL) OVER (PARTITION BY {key})"""


def extents_sql(bars_sql: str, key: str = "symbol") -> str:
    """Build SQL that returns the row count and date range of each history."""
    return f"""
    SELECT {key}, count(*) AS record_count, min(date) AS data_start_date, max(date) AS data_end_date
    FROM ({bars_sql}) GROUP BY ALL"""


DAILY_BARS = deduplicate_days_sql(FEED_ROWS)

BARS_CLEAN = cleaned(FEED_ROWS)

CLEAN_EXTENTS = extents_sql(BARS_CLEAN)

BARS_FILL_CAUSAL = fill_gaps_sql(FEED_ROWS, direction="ASC")

BARS_QUALITY_GATE = f"""
SELECT symbol, feed_rows, null_columns, feed_rows >= 10 AND null_columns = [] AS passed,
    CASE WHEN feed_rows < 10 THEN 'too_few_rows' WHEN null_columns <> [] THEN 'all_null_column' END AS reason
FROM (
    SELECT symbol, count(*) AS feed_rows,
        list_filter([{", ".join(f"CASE WHEN count({name}) = 0 THEN '{name}' END" for name in OHLCV)}],
            lambda name: name IS NOT NULL) AS null_columns
    FROM ({FEED_ROWS}) GROUP BY symbol)"""

BARS_DEDUPE = f"""
SELECT symbol, date, seq, {VALUE_LIST}, collapsed_rows, conflicting
FROM ({DAILY_BARS}) JOIN (
    SELECT symbol, date, count(*) - 1 AS collapsed_rows, count(DISTINCT ({VALUE_LIST})) > 1 AS conflicting
    FROM ({FEED_ROWS}) GROUP BY ALL
) USING (symbol, date)"""

BARS_DATE_RANGE = f"""
SELECT * EXCLUDE (fetched_at) FROM ({FEED_ROWS}) WHERE date >= DATE '2020-01-01' AND date < DATE '2025-01-02'"""

CLEANING_IMPACT = f"""
WITH raw AS (
    SELECT symbol, count(*) AS raw_rows, count(DISTINCT date) AS days,
        100 * ({OHLCV_COUNT}) / (5 * count(*)) AS completeness_before
    FROM ({FEED_ROWS}) GROUP BY symbol
), final AS (
    SELECT symbol, count(*) AS final_rows, sum(filled_cells)::BIGINT AS filled_cells,
        100 * ({OHLCV_COUNT}) / (5 * count(*)) AS completeness_after
    FROM ({fill_gaps_sql(FEED_ROWS)}) SEMI JOIN ({BARS_CLEAN}) USING (symbol, date) GROUP BY symbol
)
SELECT symbol, raw_rows, raw_rows - days AS collapsed_rows, days - final_rows AS dropped_rows, final_rows,
    filled_cells, completeness_before, completeness_after
FROM raw JOIN final USING (symbol)"""

_FIELDS = dict(
    zip(
        VALUE_COLUMNS,
        ("Open", "High", "Low", "Close", "Adj Close", "Volume"),
        strict=True,
    )
)
_FRAME_CELLS = ", ".join(
    f"frame_row.cells[list_position(frame_columns, {{'ticker': symbol, 'field': '{field}'}})] AS {name}"
    for name, field in _FIELDS.items()
)

WIDE_TO_LONG = f"""
WITH asked AS (
    SELECT DISTINCT frame_id, unnest(requested) AS symbol FROM bulk_frames
), frame_rows AS (
    SELECT frame_id, frame_columns, unnest(frame_rows) AS frame_row,
        generate_subscripts(frame_rows, 1)::BIGINT AS row_no
    FROM bulk_frames
), picked AS (
    SELECT frame_id, row_no, symbol, frame_row.bar_ts::DATE AS date, {_FRAME_CELLS}
    FROM frame_rows JOIN asked USING (frame_id) WHERE symbol IS NOT NULL
)
SELECT * FROM (
    SELECT frame_id, row_no, symbol, date, {FINITE_PRICES}, CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM picked)
WHERE date IS NOT NULL AND coalesce({VALUE_LIST}) IS NOT NULL"""

HISTORY_SPANS = f"""
SELECT symbol, count(*) AS feed_rows, count(DISTINCT date) AS trading_days, min(date) AS first_date,
    max(date) AS last_date, (max(date) - min(date))::BIGINT AS span_days,
    (max(date) - min(date)) / 365.25::DOUBLE AS years
FROM ({FEED_ROWS}) GROUP BY symbol"""

HISTORY_GAPS = f"""
WITH days AS (
    SELECT DISTINCT symbol, date, dense_rank() OVER (ORDER BY date) AS trading_day FROM ({FEED_ROWS}) WHERE {ANY_OHLCV}
)
SELECT symbol, date AS last_before, lead(date) OVER w AS first_after,
    lead(trading_day) OVER w - trading_day - 1 AS missing_days
FROM days WINDOW w AS (PARTITION BY symbol ORDER BY date) QUALIFY missing_days > 0"""

LONGEST_HISTORY = """
WITH a AS (SELECT symbol, count(*) AS n, min(bar_ts)::DATE AS lo, max(bar_ts)::DATE AS hi FROM feed_bars GROUP BY 1),
b AS (SELECT symbol, count(*) AS n, min(bar_ts)::DATE AS lo, max(bar_ts)::DATE AS hi FROM fallback_bars GROUP BY 1)
SELECT symbol, CASE WHEN coalesce(a.n, 0) < 100 AND b.n > coalesce(a.n, 0) THEN 'fallback' ELSE 'feed' END AS chosen,
    coalesce(a.n, 0) AS feed_rows, coalesce(b.n, 0) AS fallback_rows,
    CASE chosen WHEN 'feed' THEN a.lo ELSE b.lo END AS first_date,
    CASE chosen WHEN 'feed' THEN a.hi ELSE b.hi END AS last_date
FROM a FULL JOIN b USING (symbol)"""

BARS_RESAMPLE = f"""
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start, min(date) AS first_date, max(date) AS last_date,
    count(*) AS trading_days, any_value(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
    any_value(close ORDER BY date DESC) AS close, any_value(adj_close ORDER BY date DESC) AS adj_close,
    try_cast(sum(volume) AS BIGINT) AS volume
FROM ({BARS_CLEAN}), (VALUES ('week'), ('month'), ('year')) AS periods(period) GROUP BY ALL"""

BACKTEST_SERIES = f"""
SELECT symbol, date, open * adj_close / close AS adj_open, high * adj_close / close AS adj_high,
    low * adj_close / close AS adj_low, adj_close, total_return,
    CASE WHEN count(*) OVER last_50 = 50 THEN avg(adj_close) OVER last_50 END AS average_50,
    CASE WHEN count(*) OVER last_200 = 200 THEN avg(adj_close) OVER last_200 END AS average_200,
    CASE WHEN count(total_return) OVER last_20 = 20 THEN stddev_samp(total_return) OVER last_20 END AS volatility_20,
    adj_close / max(adj_close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS drawdown
FROM (SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS total_return
      FROM ({DAILY_BARS}) WHERE close > 0 AND adj_close > 0)
WINDOW {", ".join(f"last_{n} AS (PARTITION BY symbol ORDER BY date ROWS {n - 1} PRECEDING)" for n in (20, 50, 200))}"""
