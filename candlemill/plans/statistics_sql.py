"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``statistics``."""

from candlemill.layout import VALUE_COLUMNS
from candlemill.plans.bars_sql import DAILY_BARS, FEED_ROWS, OHLCV_COUNT, VALUE_LIST

OHLC_NOT_NULL = (
    "open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"
)
OHLC_VIOLATIONS = {
    "high_below_low": "high < low",
    "high_below_open": "high < open",
    "high_below_close": "high < close",
    "low_above_open": "low > open",
    "low_above_close": "low > close",
}
HAS_OHLC_VIOLATION = f"{OHLC_NOT_NULL} AND ({' OR '.join(OHLC_VIOLATIONS.values())})"
VIOLATION_TYPE_COUNT = " + ".join(
    f"(count(*) FILTER ({OHLC_NOT_NULL} AND {condition}) > 0)::BIGINT"
    for condition in OHLC_VIOLATIONS.values()
)

PRICE_STATS = f"""
SELECT symbol, count(close) AS closes, min(close) AS min_price, max(close) AS max_price, avg(close) AS mean_price,
    median(close) AS median_price, stddev_samp(close) AS std_price, max(close) - min(close) AS price_range
FROM ({DAILY_BARS}) GROUP BY symbol"""

VOLUME_STATS = f"""
SELECT symbol, count(volume) AS volume_days, min(volume) AS min_volume, max(volume) AS max_volume,
    avg(volume) AS mean_volume, median(volume::DOUBLE) AS median_volume,
    count(*) FILTER (volume = 0) AS zero_volume_days
FROM ({DAILY_BARS}) GROUP BY symbol"""

DAILY_RETURNS = f"""
SELECT symbol, date, close, lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close,
    close / nullif(lag(close) OVER w, 0) - 1 AS daily_return
FROM ({DAILY_BARS}) WHERE close IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY date)"""

RETURN_STATS = f"""
SELECT symbol, count(daily_return) AS return_count, avg(daily_return) AS mean_daily_return,
    stddev_samp(daily_return) AS std_daily_return, min(daily_return) AS min_daily_return,
    max(daily_return) AS max_daily_return
FROM (SELECT DISTINCT symbol FROM feed_bars) LEFT JOIN ({DAILY_RETURNS}) USING (symbol) GROUP BY symbol"""

NULL_COUNTS = f"""
SELECT symbol, count(*) AS feed_rows, {", ".join(f"count(*) - count({name}) AS {name}_nulls" for name in VALUE_COLUMNS)},
    6 * count(*) - ({OHLCV_COUNT}) - count(adj_close) AS total_nulls,
    count(*) FILTER (coalesce({VALUE_LIST}) IS NULL) AS empty_rows, 100 * total_nulls / (6 * count(*)) AS null_pct
FROM ({FEED_ROWS}) GROUP BY symbol"""

OHLC_CONSISTENCY = f"""
SELECT symbol, count(*) FILTER ({OHLC_NOT_NULL}) AS checked_days,
    {", ".join(f"count(*) FILTER ({OHLC_NOT_NULL} AND {condition}) AS {name}" for name, condition in OHLC_VIOLATIONS.items())},
    count(*) FILTER ({HAS_OHLC_VIOLATION}) AS bad_days, {VIOLATION_TYPE_COUNT} AS issue_kinds
FROM ({DAILY_BARS}) GROUP BY symbol"""

QUALITY_SCORECARD = f"""
SELECT symbol, count(*) AS days,
    least(1, count(*) / greatest(1, 0.7::DOUBLE * (max(date) - min(date) + 1))) AS coverage_score,
    100 * ({OHLCV_COUNT}) / (5 * count(*)) AS completeness_pct, {VIOLATION_TYPE_COUNT} AS issue_kinds,
    greatest(0, 100 - 200 * (1 - ({OHLCV_COUNT} + count(adj_close)) / (6 * count(*)))
        - 5 * issue_kinds - greatest(0, 100 - count(*)) / 2) AS review_score
FROM ({DAILY_BARS}) WHERE coalesce({VALUE_LIST}) IS NOT NULL GROUP BY symbol"""

PRICE_SCALE_ERRORS = f"""
SELECT *, round(log10(close / previous_close))::INTEGER AS power_of_ten, close / 10 ** power_of_ten AS repaired_close
FROM (
    SELECT symbol, date, close, lag(close) OVER w AS previous_close, lead(close) OVER w AS next_close
    FROM ({DAILY_BARS}) WHERE close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date))
WHERE power_of_ten <> 0
    AND abs(log10(repaired_close / previous_close)) < 0.1 AND abs(log10(repaired_close / next_close)) < 0.1"""

RETURN_OUTLIERS_CLIPPED = f"""
WITH RECURSIVE sweep(symbol, return_count, sweeps, rest) AS (
    SELECT symbol, count(*), 0::BIGINT, list(daily_return)
    FROM ({DAILY_RETURNS}) WHERE daily_return IS NOT NULL GROUP BY symbol
    UNION ALL
    SELECT symbol, return_count, sweeps + 1, kept FROM (
        SELECT *, list_filter(rest, lambda r: abs(r - mean) <= 4 * deviation) AS kept
        FROM (SELECT *, list_avg(rest) AS mean, list_stddev_samp(rest) AS deviation FROM sweep)
        WHERE deviation > 0)
    WHERE len(kept) < len(rest)
)
SELECT symbol, return_count, return_count - len(rest) AS outliers, sweeps AS rounds, list_avg(rest) AS clipped_mean,
    list_stddev_samp(rest) AS clipped_std
FROM sweep QUALIFY sweeps = max(sweeps) OVER (PARTITION BY symbol)"""
