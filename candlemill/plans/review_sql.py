"""DuckDB SQL equivalents of the queries in ``review``."""

from candlemill.layout import VALUE_COLUMNS
from candlemill.plans.bars_sql import VALUE_LIST
from candlemill.plans.statistics_sql import VIOLATION_TYPE_COUNT
from candlemill.plans.text_sql import (
    TODAY,
    split_csv_line,
    day,
    number,
    price_cell,
    price_files,
    price_rows,
    file_stem,
    text,
)

_EXPECTED_HEADERS = "['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']"
_EXPECTED_KEYS = str(list(VALUE_COLUMNS))

_REPAIRED = rf"""
SELECT *, coalesce(list_position(keys, 'date'), 1) AS date_place
FROM (
    SELECT * REPLACE (
        CASE WHEN is_old THEN ['Date'] || {_EXPECTED_HEADERS} ELSE header END AS header,
        CASE WHEN is_old THEN ['date'] || {_EXPECTED_KEYS} ELSE keys END AS keys)
    FROM (
        SELECT *, len(header) = 7 AND len(list_filter(({split_csv_line("lines[1]")})[2:7], lambda x:
            length({text("x")}) <= 5 AND {number("x")} IS NULL
            AND regexp_matches(x, '\p{{Lu}}') AND NOT regexp_matches(x, '\p{{Ll}}'))) > 0 AS is_old
        FROM ({price_files("stock_files")}) WHERE file_path LIKE '%.csv'))"""

STOCK_FILES_PARSE = f"""
SELECT * FROM (
    SELECT file_path, row_no, {file_stem("file_path")} AS symbol, {day("cells[date_place]")} AS date,
        {", ".join(f"{number(price_cell(name))} AS {name}" for name in VALUE_COLUMNS)}
    FROM ({price_rows(_REPAIRED)}))
WHERE date IS NOT NULL AND coalesce({VALUE_LIST}) IS NOT NULL"""

_CELLS = f"""
SELECT file_path, column_name, value FROM (
    SELECT file_path, keys, unnest({_EXPECTED_KEYS}) AS column_name, unnest([{VALUE_LIST}]) AS value
    FROM ({STOCK_FILES_PARSE}) JOIN ({_REPAIRED}) USING (file_path))
WHERE list_contains(keys, column_name)"""

FILES_REVIEW = f"""
WITH bars AS ({STOCK_FILES_PARSE}), measures AS (
    SELECT file_path, count(*) AS total_rows, min(date) AS start_date, max(date) AS end_date,
        {VIOLATION_TYPE_COUNT} AS issues, min(close) AS min_price, max(close) AS max_price, avg(close) AS mean_price
    FROM bars GROUP BY file_path
), nulls AS (
    SELECT file_path, count(*) - count(value) AS total_nulls, count(*) AS cells FROM ({_CELLS}) GROUP BY file_path
), changes AS (
    SELECT file_path, avg(change) AS mean_daily_return FROM (
        SELECT file_path,
            close / nullif(lag(close) OVER (PARTITION BY file_path ORDER BY date, row_no), 0) - 1 AS change
        FROM bars WHERE close IS NOT NULL)
    GROUP BY file_path
)
SELECT file_path, {file_stem("file_path")} AS ticker,
    CASE WHEN total_rows IS NULL THEN 'No valid data rows found' END AS error,
    greatest(0, 100 - 200 * total_nulls / cells - 5 * issues - greatest(0, 100 - total_rows) / 2) AS quality_score,
    total_rows, CASE WHEN total_rows > 0 THEN strlen(file_text) / 1048576 END AS file_size_mb, start_date, end_date,
    (end_date - start_date)::BIGINT AS date_range_days, {TODAY} - end_date <= 30 AS has_recent_data,
    ({TODAY} - end_date)::BIGINT AS days_since_last_update, total_nulls, issues AS consistency_issues_count,
    min_price, max_price, mean_price, mean_daily_return
FROM stock_files LEFT JOIN measures USING (file_path) LEFT JOIN nulls USING (file_path)
LEFT JOIN changes USING (file_path) WHERE file_path LIKE '%.csv'"""

REVIEW_REPORT = f"""
SELECT count(*) AS total_files, count(score) AS analyzed_files, count(error) AS error_files, avg(score) AS mean_score,
    median(score) AS median_score, max(score) AS best_score, min(score) AS worst_score,
    count(*) FILTER (round(score, 9) >= 90) AS high_quality_files,
    100 * high_quality_files / nullif(count(score), 0) AS high_quality_pct,
    count(*) FILTER (round(score, 9) < 70) AS low_quality_files,
    min(start_date) AS earliest_start, max(start_date) AS latest_start,
    min(end_date) AS earliest_end, max(end_date) AS latest_end, count(*) FILTER (has_recent_data) AS recent_files,
    coalesce(sum(total_rows), 0)::BIGINT AS total_rows, coalesce(sum(file_size_mb), 0) AS total_size_mb,
    avg(total_rows) AS mean_rows, avg(file_size_mb) AS mean_size_mb,
    count(*) FILTER (consistency_issues_count > 0) AS files_with_issues,
    coalesce(sum(consistency_issues_count), 0)::BIGINT AS issue_kinds
FROM (SELECT *, CASE WHEN error IS NULL THEN quality_score END AS score FROM ({FILES_REVIEW}))"""

QUALITY_RANKING = f"""
WITH ranked AS (
    SELECT file_path, ticker, quality_score,
        row_number() OVER (ORDER BY round(quality_score, 9) DESC, ticker, file_path) AS from_top,
        row_number() OVER (ORDER BY round(quality_score, 9), ticker, file_path) AS from_bottom
    FROM ({FILES_REVIEW}) WHERE error IS NULL
)
SELECT list_name, position, file_path, ticker, quality_score FROM (
    SELECT 'top' AS list_name, from_top AS position, * FROM ranked
    UNION ALL SELECT 'bottom', from_bottom, * FROM ranked
    UNION ALL SELECT 'attention', from_bottom, * FROM ranked WHERE round(quality_score, 9) < 70)
WHERE position <= 5"""

PROFILE_LOOKUP = f"""
SELECT file_path, column_name, ticker, total_rows, start_date, end_date, quality_score,
    count(*) - count(value) AS null_count, 100 * (count(*) - count(value)) / count(*) AS null_pct,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value,
    stddev_samp(value) AS std_value
FROM ({_CELLS}) JOIN ({FILES_REVIEW}) USING (file_path) WHERE upper(ticker) = 'QZ' GROUP BY ALL"""

COLUMN_AUDIT = f"""
SELECT file_path, column_names,
    list_filter({_EXPECTED_HEADERS}, lambda name: NOT list_contains(found, replace(lower(name), ' ', '_'))) AS missing_columns,
    list_filter(column_names, lambda name, i: NOT list_contains({_EXPECTED_KEYS}, found[i])) AS extra_columns
FROM (
    SELECT file_path, list_filter(header, lambda name, i: i <> date_place) AS column_names,
        list_filter(keys, lambda name, i: i <> date_place) AS found
    FROM ({_REPAIRED}) SEMI JOIN ({STOCK_FILES_PARSE}) USING (file_path))"""

COLUMN_FREQUENCY = f"""
WITH audits AS ({COLUMN_AUDIT}), mentions AS (
    SELECT file_path, replace(lower(unnest(column_names)), ' ', '_') AS column_name FROM audits
    UNION SELECT NULL, unnest({_EXPECTED_KEYS})
)
SELECT column_name, list_contains({_EXPECTED_KEYS}, column_name) AS expected, count(file_path) AS present_in,
    CASE WHEN expected THEN (SELECT count(*) FROM audits) - count(file_path) END AS missing_in
FROM mentions GROUP BY column_name"""
