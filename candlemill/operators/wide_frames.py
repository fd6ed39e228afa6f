"""Operators for wide-format multi-ticker responses, which have one column per ticker and field."""

from pyspark.sql import DataFrame

from candlemill.functions.cells import column_index
from candlemill.functions.prices import finite_or_null, any_not_null
from candlemill.functions.sql import with_columns_evaluated_once, sql_literal
from candlemill.layout import VALUE_HEADERS, VALUE_COLUMNS


def requested_tickers(frames: DataFrame) -> DataFrame:
    """Return one row per frame and distinct requested ticker."""
    return frames.selectExpr(
        "frame_id", "explode(array_distinct(array_compact(requested))) AS symbol"
    )


def wide_to_long(frames: DataFrame) -> DataFrame:
    """Unpivot to one row per frame row and requested ticker, dropping the padding for days a ticker did not trade.

    Sorting the header makes each ticker's columns contiguous, so column indices are resolved once per frame and the
    cost scales with the number of cells. No shuffle is required.
    """
    sorted_header_expr = """sort_array(concat(
        transform(requested, ticker -> struct(ticker AS ticker, -1 AS at, string(NULL) AS field)),
        transform(frame_columns, (named, at) -> struct(named.ticker AS ticker, at AS at, named.field AS field))))"""
    with_header = with_columns_evaluated_once(frames, header=sorted_header_expr)
    offsets_expr = "filter(sequence(0, size(header)), at -> NOT get(header, at).ticker <=> get(header, at - 1).ticker)"
    with_offsets = with_columns_evaluated_once(with_header, firsts=offsets_expr)
    exploded = with_offsets.selectExpr(
        "*", "posexplode(array_remove(firsts, size(header))) AS (number, first)"
    )
    tickers = with_columns_evaluated_once(
        exploded, own="slice(header, first + 1, firsts[number + 1] - first)"
    )
    with_indices = with_columns_evaluated_once(
        tickers.filter("own[0].at = -1"),
        symbol="own[0].ticker",
        **{
            f"{name}_at": f"get(own, {column_index('own.field', sql_literal(VALUE_HEADERS[name]))}).at"
            for name in VALUE_COLUMNS
        },
    )
    rows = with_indices.selectExpr(
        "*", "posexplode(frame_rows) AS (index, frame_row)"
    ).selectExpr(
        "frame_id",
        "bigint(index + 1) AS row_no",
        "symbol",
        "date(frame_row.bar_ts) AS date",
        *[
            f"{finite_or_null(f'get(frame_row.cells, {name}_at)')} AS {name}"
            for name in VALUE_COLUMNS
        ],
    )
    return rows.filter(f"date IS NOT NULL AND {any_not_null(VALUE_COLUMNS)}")
