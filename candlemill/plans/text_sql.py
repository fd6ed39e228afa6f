"""Shared DuckDB SQL fragments for parsing delimited text."""

from candlemill.plans.snapshot import AS_OF

TODAY = f"DATE '{AS_OF.isoformat()}'"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def split_csv_line(line: str) -> str:
    """Return SQL that splits a CSV line into cells and unquotes them."""
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END)"""


def text(cell: str) -> str:
    """Return SQL that reads a cell as text, converting null markers to null."""
    return f"""CASE WHEN {cell} NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
        THEN {cell} END"""


def number(cell: str) -> str:
    """Return SQL that parses a cell as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({cell}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(trim({cell}) AS DOUBLE)) THEN try_cast(trim({cell}) AS DOUBLE) END"""


def integer(cell: str) -> str:
    """Return SQL that parses a cell as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN {number(cell)} % 1 = 0 THEN try_cast(trim({cell}) AS BIGINT) END"


def day(cell: str) -> str:
    """Return SQL that parses the ISO date prefix of a cell, or null if invalid."""
    return rf"""CASE WHEN regexp_matches({cell}, '^\d{{4}}-\d\d-\d\d') AND {cell} NOT LIKE '0000%'
        THEN try_cast(left({cell}, 10) AS DATE) END"""


def file_stem(path: str) -> str:
    """Return SQL that extracts the file name without its last extension."""
    return rf"regexp_replace(string_split({path}, '/')[-1], '\.[^.]*$', '')"


def price_cell(column_name: str) -> str:
    """Return SQL that looks up a cell in a ``price_rows`` row by normalized column name."""
    return text(f"cells[list_position(keys, '{column_name}')]")


def price_files(table: str) -> str:
    """Return a query that parses each file in ``table`` into its header, normalized ``keys`` and data lines."""
    return f"""
    SELECT *, list_transform(header, lambda h: replace(lower(h), ' ', '_')) AS keys, len(lines)::BIGINT AS data_rows
    FROM (
        SELECT * EXCLUDE (all_lines), coalesce({split_csv_line("all_lines[1]")}, []) AS header, all_lines[2:] AS lines
        FROM (
            SELECT *, list_filter(
                regexp_split_to_array(regexp_replace(file_text, '^\\x{{FEFF}}', '') || chr(10), '\\r?\\n'),
                lambda l: l <> '') AS all_lines
            FROM {table}))"""


def price_rows(files_query: str) -> str:
    """Return a query that explodes ``price_files`` into one row per data line, with ``cells`` and ``row_no``."""
    return f"""
    SELECT * EXCLUDE (line), {split_csv_line("line")} AS cells
    FROM (
        SELECT * EXCLUDE (lines, file_text), unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS row_no
        FROM ({files_query}))"""
