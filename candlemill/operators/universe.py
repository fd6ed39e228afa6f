"""Build the symbol universe by merging all exchange and fund lists."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.scores import is_recent
from candlemill.functions.sql import (
    columns,
    with_columns,
    with_columns_evaluated_once,
    sql_literal,
    sql_literal_list,
    lookup,
)
from candlemill.functions.text import (
    file_name,
    file_stem,
    normalize_whitespace,
    trim_whitespace,
)
from candlemill.functions.tickers import clean_ticker, is_valid_ticker
from candlemill.operators.components import connected_components
from candlemill.operators.ranking import with_row_number
from candlemill.sinks.scratch import checkpoint
from candlemill.sources.lists import IS_LIST_FILE, SymbolLists

BATCH_SIZE = 5000
UNIFIED_LIST_NAME = "unified_symbols.csv"

# Descriptions that do not identify an issuer.
PLACEHOLDER_DESCRIPTIONS = ("", "name withheld")


@dataclass(frozen=True)
class MergeRules:
    """Source priority, plus source name and column name overrides for non-standard lists."""

    priority: Sequence[str]
    source_names: Mapping[str, str]
    symbol_columns: Mapping[str, str]
    description_columns: Mapping[str, str]


# The exchange and fund lists in use, highest priority first, with header overrides for the two fund providers.
STANDARD_RULES = MergeRules(
    priority=("NYSE", "NASDAQ", "AMEX", "LSE", "TSX", "ETF_list", "IWB_holdings"),
    source_names={"IWB_holdings_250529": "IWB_holdings"},
    symbol_columns={"IWB_holdings_250529.csv": "Ticker"},
    description_columns={"IWB_holdings_250529.csv": "Name", "etf_list.csv": "ETF Name"},
)


def extract_listings(
    symbol_lists: SymbolLists, folder: str, rules: MergeRules = STANDARD_RULES
) -> DataFrame:
    """Read rows with a non-empty symbol from the lists directly in ``folder``, excluding any previously merged list."""
    in_folder = F.col("file_path") == F.concat(F.lit(f"{folder.rstrip('/')}/"), "name")
    files = with_columns(
        symbol_lists.headers(), name=file_name("file_path"), stem=file_stem("file_path")
    )
    input_files = files.filter(in_folder).filter(
        f"{IS_LIST_FILE} AND name != {sql_literal(UNIFIED_LIST_NAME)}"
    )
    with_source = with_columns(
        input_files, source=lookup("stem", rules.source_names, "stem")
    )
    source_ranks = {source: rank for rank, source in enumerate(rules.priority)}
    rows = symbol_lists.read(
        with_columns(
            with_source,
            source_rank=lookup("source", source_ranks, str(len(source_ranks))),
        ),
        raw_symbol=lookup("name", rules.symbol_columns, "'Symbol'"),
        description=lookup("name", rules.description_columns, "'Description'"),
        exchange="'Exchange'",
    )
    with_symbol = with_columns_evaluated_once(
        rows, symbol=trim_whitespace("raw_symbol")
    ).filter("symbol != ''")
    return with_symbol.select(
        "symbol", "description", "exchange", "source", "source_rank", "line_id"
    )


def merge_listings(listings: DataFrame) -> DataFrame:
    """Merge listings into one row per symbol, taking the first non-null value of each attribute by source priority.

    The aggregation buffer holds one description, one exchange and the distinct source names, regardless of the
    number of duplicates.
    """

    def first_non_null_by_priority(column: str) -> str:
        return f"min(IF({column} IS NULL, NULL, struct(source_rank, source, line_id, {column}))).{column}"

    return listings.groupBy("symbol").agg(
        *columns(
            description=first_non_null_by_priority("description"),
            exchange=first_non_null_by_priority("exchange"),
            sources="array_join(sort_array(collect_set(struct(source_rank, source))).source, ', ')",
        )
    )


def plan_batches(symbols: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Split distinct symbols into consecutive batches in code point order, and assign each batch an output folder."""
    batched = with_columns(
        with_row_number(symbols.select("symbol"), [], ["symbol"]),
        symbol_index="position - 1",
        batch_number=f"(position - 1) div {batch_size} + 1",
    )
    with_bounds = with_columns(
        batched,
        start_index=f"(batch_number - 1) * {batch_size}",
        end_index=f"least(batch_number * {batch_size}, group_rows)",
    )
    return with_bounds.selectExpr(
        "symbol",
        "symbol_index",
        "batch_number",
        "start_index",
        "end_index",
        "end_index - start_index AS symbol_count",
        "format_string('output/unified_symbols_batch_%02d', batch_number) AS output_dir",
    )


def with_ticker(symbols: DataFrame) -> DataFrame:
    """Add the ``cleaned`` symbol and a ``ticker`` column that holds the same value, or null if it is malformed."""
    cleaned = with_columns_evaluated_once(symbols, cleaned=clean_ticker("symbol"))
    return with_columns(
        cleaned, ticker=f"IF({is_valid_ticker('cleaned')}, cleaned, NULL)"
    )


def coverage_by_exchange(
    universe: DataFrame, quality_results: DataFrame, as_of: date
) -> DataFrame:
    """Count the listed symbols per exchange that are well formed, present in the feed, usable and up to date."""
    group_cols = columns(exchange="coalesce(exchange, 'Unknown')", symbol="cleaned")
    listing_counts = with_ticker(universe).groupBy(*group_cols, "ticker").count()
    in_feed = "ticker IS NOT NULL AND feed_rows IS NOT NULL"
    with_quality = with_columns(
        listing_counts.join(quality_results, "symbol", "left"),
        is_usable=f"{in_feed} AND reason IS NULL",
    )
    return with_quality.groupBy("exchange").agg(
        *columns(
            listed="sum(count)",
            well_formed="count(ticker)",
            in_feed=f"count_if({in_feed})",
            usable="count_if(is_usable)",
            recent=f"count_if(is_usable AND {is_recent('data_end_date', as_of)})",
            clean_rows="sum(IF(is_usable, record_count, 0))",
            oldest_date="min(data_start_date) FILTER (WHERE is_usable)",
        )
    )


def issuer_groups(listings: DataFrame) -> DataFrame:
    """Group symbols into connected components linked by matching descriptions.

    The graph has both symbol and description nodes, so a description shared by n symbols needs only n edges.
    """
    with_issuer = with_columns_evaluated_once(
        listings, issuer=f"lower({normalize_whitespace('description')})"
    )
    edges = with_issuer.selectExpr(
        "concat('s', symbol) AS a",
        f"IF(issuer NOT IN ({sql_literal_list(PLACEHOLDER_DESCRIPTIONS)}), concat('d', sha2(issuer, 224)), a) AS b",
    )
    members = connected_components(edges).filter("startswith(node, 's')")
    members = checkpoint(
        members.selectExpr("substring(node, 2) AS symbol", "component")
    )
    groups = members.groupBy("component").agg(
        *columns(group_symbol="min(symbol)", group_size="count(*)")
    )
    return members.join(checkpoint(groups), "component").drop("component")
