"""Download the histories of pending symbols into the landing table used for ingestion."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.sql import with_columns
from candlemill.operators import symbols
from candlemill.operators.download import (
    FETCHED_TYPES,
    RateLimitPolicy,
    download_report,
    fetch_histories,
)
from candlemill.operators.registry import resolve_sources
from candlemill.sinks.table import Table
from candlemill.sources.feed import PriceFeed
from candlemill.sources.lists import SymbolLists
from candlemill.sources.tables import FEED_TYPES

# seq holds the download number in its high bits and monotonically_increasing_id() in its low bits. The ID uses
# 33 bits for the row number and this many for the task's partition ID.
_TASK_BITS = 12


class LandingZone:
    """Raw feed responses, with one committed run per download. Failed requests are stored but excluded from ``bars``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, root, {"seq": "bigint", **FETCHED_TYPES})

    def bars(self) -> DataFrame:
        """Return all downloaded bars in the feed table schema."""
        return self.table.read().filter("bar_ts IS NOT NULL").select(*FEED_TYPES)

    def download(
        self, requested_symbols: DataFrame, feed: PriceFeed, rate_limit: RateLimitPolicy
    ) -> DataFrame:
        """Fetch each distinct requested symbol that has no bars yet, and return a per-symbol report."""
        if not 0 < rate_limit.connections <= 2**_TASK_BITS:
            raise ValueError(f"connections must be between 1 and {2**_TASK_BITS}")
        missing = requested_symbols.select("symbol").subtract(
            self.bars().select("symbol").distinct()
        )
        seq_offset = self.table.version() << (33 + _TASK_BITS)
        fetched = with_columns(
            fetch_histories(missing, feed, rate_limit),
            seq=f"{seq_offset}L + monotonically_increasing_id()",
        )
        return download_report(self.table.append(fetched))


def download_pending(
    registry: DataFrame,
    symbol_lists: SymbolLists,
    saved: DataFrame,
    feed: PriceFeed,
    landing_root: str,
    rate_limit: RateLimitPolicy,
) -> DataFrame:
    """Download every well-formed symbol that is listed by a source but not yet saved for it."""
    listed_symbols = symbols.well_formed_symbols(
        symbols.source_entries(resolve_sources(registry, symbol_lists), symbol_lists)
    )
    return LandingZone(registry.sparkSession, landing_root).download(
        symbols.pending_symbols(listed_symbols, saved), feed, rate_limit
    )
