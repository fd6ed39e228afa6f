"""Data profiling for symbol lists, independent of the sources that use them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.cells import strip_carriage_return
from candlemill.functions.sql import (
    any_of,
    columns,
    with_columns,
    with_columns_evaluated_once,
    sql_literal,
)
from candlemill.functions.text import bytes_to_megabytes
from candlemill.functions.tickers import (
    clean_ticker,
    detect_ticker_column,
    is_valid_ticker,
)
from candlemill.operators.ranking import top_n_per_group, with_row_number
from candlemill.operators.universe import BATCH_SIZE
from candlemill.sinks.scratch import checkpoint
from candlemill.sources.lists import IS_LIST_FILE, SymbolLists

COUNTED_COLUMNS = ("Exchange", "Source")
SAMPLE_TICKERS = 10
TOP_EXCHANGES = 5


def _list_headers(lists: SymbolLists) -> DataFrame:
    return with_columns(
        lists.headers().filter(IS_LIST_FILE),
        ticker_column=detect_ticker_column("header"),
    )


def _raw_tickers(lists: SymbolLists) -> DataFrame:
    rows = lists.read(
        _list_headers(lists).filter("ticker_column IS NOT NULL"),
        raw_ticker="ticker_column",
    )
    return rows.select("line_id", "file_path", "raw_ticker")


def ticker_entries(lists: SymbolLists) -> DataFrame:
    """Return the raw ticker, cleaned ticker and validity flag for each row of the lists with a ticker column."""
    cleaned = with_columns_evaluated_once(
        _raw_tickers(lists), cleaned=clean_ticker("raw_ticker")
    )
    return with_columns(cleaned, is_valid=is_valid_ticker("cleaned"))


def listed_symbols(lists: SymbolLists) -> DataFrame:
    """Return the distinct valid symbols across all lists."""
    return (
        ticker_entries(lists)
        .filter("is_valid")
        .selectExpr("cleaned AS symbol")
        .distinct()
    )


def _cell_counts(lists: SymbolLists, column_names: Sequence[str]) -> DataFrame:
    matching_headers = lists.headers().filter(
        f"{IS_LIST_FILE} AND {any_of(f'array_contains(header, {sql_literal(n)})' for n in column_names)}"
    )
    projections = {
        f"cell_{index}": sql_literal(name) for index, name in enumerate(column_names)
    }
    stack_args = ", ".join(f"{name}, {alias}" for alias, name in projections.items())
    cells = lists.read(matching_headers, **projections).selectExpr(
        "file_path",
        f"stack({len(column_names)}, {stack_args}) AS (column_name, cell_value)",
    )
    return (
        cells.filter("cell_value IS NOT NULL")
        .groupBy("file_path", "column_name", "cell_value")
        .agg(*columns(entries="count(*)"))
    )


def value_counts(
    lists: SymbolLists, column_names: Sequence[str] = COUNTED_COLUMNS
) -> DataFrame:
    """Count the values of the given columns in each list and rank them by descending frequency."""
    order_by = [F.desc("entries"), "cell_value"]
    return with_row_number(
        _cell_counts(lists, column_names),
        ["file_path", "column_name"],
        order_by,
        "value_rank",
    ).drop("group_rows")


def profile_lists(lists: SymbolLists, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return one row per list with its size, columns, first tickers, top exchanges and batch count."""
    sizes = lists.lines.groupBy("file_id").agg(
        *columns(
            rows=f"count_if({strip_carriage_return('line_text')} != '')",
            line_bytes="sum(octet_length(line_text) + 1)",
        )
    )
    samples = top_n_per_group(
        _raw_tickers(lists), ["file_path"], ["line_id"], SAMPLE_TICKERS
    )
    exchange_counts = _cell_counts(lists, ["Exchange"])
    top_exchanges = top_n_per_group(
        exchange_counts, ["file_path"], [F.desc("entries"), "cell_value"], TOP_EXCHANGES
    )
    return (
        _list_headers(lists)
        .join(lists.files.select("file_id", "header_line"), "file_id")
        .join(sizes, "file_id", "left")
        .join(_collect_ordered(samples, "raw_ticker", "samples"), "file_path", "left")
        .join(
            _collect_ordered(top_exchanges, "cell_value", "leaders"),
            "file_path",
            "left",
        )
        .selectExpr(
            "file_path",
            "coalesce(rows, 0) AS total_symbols",
            f"{bytes_to_megabytes('octet_length(header_line) + 1 + coalesce(line_bytes, 0)')} AS file_size_mb",
            "header AS column_names",
            "ticker_column",
            "coalesce(samples, array()) AS sample_tickers",
            "coalesce(leaders, array()) AS top_exchanges",
            f"(coalesce(rows, 0) + {batch_size - 1}) div {batch_size} AS batches",
        )
    )


def _collect_ordered(ranked: DataFrame, value_col: str, output_col: str) -> DataFrame:
    collect_expr = (
        f"sort_array(collect_list(struct(position, {value_col}))).{value_col}"
    )
    return ranked.groupBy("file_path").agg(*columns(**{output_col: collect_expr}))


def list_overlap(lists: SymbolLists) -> DataFrame:
    """Compute the shared symbol count and Jaccard similarity for each pair of overlapping lists.

    Symbols are first aggregated by the set of lists that contain them. Pairs are generated once per distinct
    set, so the pair count scales with the number of lists rather than the number of symbols or lines.
    """
    memberships = (
        ticker_entries(lists)
        .filter("is_valid")
        .groupBy("cleaned")
        .agg(*columns(paths="sort_array(collect_set(file_path))"))
    )
    membership_counts = checkpoint(
        memberships.groupBy("paths").agg(*columns(symbols="count(*)"))
    )
    exploded = membership_counts.selectExpr(
        "paths", "symbols", "posexplode(paths) AS (index, file_a)"
    )
    sizes = exploded.groupBy("file_a").agg(*columns(symbols_a="sum(symbols)"))
    shared_counts = (
        exploded.selectExpr(
            "file_a",
            "symbols",
            "explode(slice(paths, index + 2, size(paths))) AS file_b",
        )
        .groupBy("file_a", "file_b")
        .agg(*columns(shared="sum(symbols)"))
    )
    pair_stats = shared_counts.join(sizes, "file_a").join(
        sizes.toDF("file_b", "symbols_b"), "file_b"
    )
    return pair_stats.selectExpr(
        "file_a",
        "file_b",
        "symbols_a",
        "symbols_b",
        "shared",
        "shared / (symbols_a + symbols_b - shared) AS overlap",
    )
