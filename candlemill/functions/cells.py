"""SQL expressions for parsing delimited text: lines, cells, header positions, numbers and dates."""

from collections.abc import Sequence

from candlemill.functions.prices import finite_or_null
from candlemill.functions.sql import sql_literal_list

# Cell values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_SHORT_DECIMAL = r"^-?\d{1,30}+(?:\.\d*+)?+\z"
_ANY_DECIMAL = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_ISO_DATE_PREFIX = r"^(?!0000)\d{4}-\d\d-\d\d"


def strip_bom(text: str) -> str:
    """Remove a leading byte order mark."""
    return rf"IF(startswith({text}, '\ufeff'), substring({text}, 2), {text})"


def strip_carriage_return(line: str) -> str:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def split_lines(text: str) -> str:
    """Split file content into non-empty lines, accepting LF and CRLF line endings."""
    return rf"array_remove(split(replace(concat({strip_bom(text)}, '\n'), '\r\n', '\n'), '\n'), '')"


def split_csv_line(line: str) -> str:
    """Split a CSV line into unquoted cells. Only lines that contain a quote use the slower regex path."""
    cells = f"regexp_extract_all(concat({line}, ','), r'({_QUOTED_CELL}|[^,]*+),', 1)"
    unquoted = """IF(raw LIKE '"%"', replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""IF(contains({line}, '"'), transform({cells}, raw -> {unquoted}), split({line}, ','))"""


def split_tsv_line(line: str) -> str:
    """Split a tab-separated line into cells, treating quotes as literal text."""
    return rf"split({line}, '\t')"


def normalize_header(name: str) -> str:
    """Normalize a price file header for comparison: lowercase it and replace spaces with underscores."""
    return f"replace(lower({name}), ' ', '_')"


def column_index(header: str, name: str) -> str:
    """Return the index of the first column called ``name``, or -1 if it is missing, for which ``get`` yields null."""
    return f"coalesce(int(array_position({header}, {name})) - 1, -1)"


def has_value(cell: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Check that a cell is not a null marker. Evaluates to null for a cell past the end of its row."""
    max_marker_bytes = max(len(marker.encode()) for marker in null_markers)
    return f"(octet_length({cell}) > {max_marker_bytes} OR {cell} NOT IN ({sql_literal_list(null_markers)}))"


def as_text(cell: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Return the cell unchanged, or null if it is a null marker."""
    return f"IF({has_value(cell, null_markers)}, {cell}, NULL)"


def as_number(cell: str) -> str:
    """Parse the cell as a finite double, or null. A plain cast would also accept ``1d``, ``0x1p3`` and ``Infinity``."""
    number = f"double({cell})"
    return (
        f"CASE WHEN {cell} RLIKE r'{_SHORT_DECIMAL}' THEN {number} "
        f"WHEN {cell} RLIKE r'{_ANY_DECIMAL}' THEN {finite_or_null(number)} END"
    )


def as_number_text(cell: str) -> str:
    """Return ``as_number`` as a string. Plain decimals pass through verbatim, without parsing and reformatting."""
    return f"IF({cell} RLIKE r'{_SHORT_DECIMAL}', {cell}, string({as_number(cell)}))"


def as_integer(cell: str) -> str:
    """Parse an in-range whole number, such as ``12`` or ``12.0``, as a bigint. Other values become null."""
    decimal_value = f"try_cast({cell} AS decimal(38, 18))"
    return (
        rf"CASE WHEN {cell} RLIKE r'^\d{{1,18}}\z' THEN bigint({cell}) "
        f"WHEN {cell} RLIKE r'{_ANY_DECIMAL}' AND {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS bigint) END"
    )


def as_date(cell: str) -> str:
    """Parse the cell's leading ISO date, or return null. Any trailing time or UTC offset is ignored."""
    return f"IF({cell} RLIKE r'{_ISO_DATE_PREFIX}', try_cast(left({cell}, 10) AS date), NULL)"


CELL_PARSERS = {
    "string": as_text,
    "double": as_number,
    "bigint": as_integer,
    "date": as_date,
}
