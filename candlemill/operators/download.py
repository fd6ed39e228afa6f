"""Fetch price histories from a remote feed, using one rate-limited connection per task."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import columns
from candlemill.layout import to_ddl
from candlemill.operators.symbols import CHUNK_SIZE
from candlemill.sources.feed import RESPONSE_SCHEMA, PriceFeed
from candlemill.sources.tables import FEED_TYPES

FETCHED_TYPES = {
    **{name: data_type for name, data_type in FEED_TYPES.items() if name != "seq"},
    "retries": "int",
    "problem": "string",
}


@dataclass(frozen=True)
class RateLimitPolicy:
    """Throttling and retry settings. The connection count is bounded by the feed's rate limit, not by cluster size."""

    connections: int = 3
    chunk_size: int = CHUNK_SIZE
    chunk_pause_seconds: float = 5.0
    retry_pause_seconds: float = 2.0
    max_retries: int = 3


def fetch_histories(
    symbols: DataFrame, feed: PriceFeed, policy: RateLimitPolicy
) -> DataFrame:
    """Fetch symbols in chunks, individually retrying any symbol missing from its chunk's response.

    Returns the bars as received. A symbol with no bars gets a single row with the failure reason in ``problem``.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delay_seconds = 0.0
        for batch in batches:
            batch_symbols = batch["symbol"].to_pylist()
            for start in range(0, len(batch_symbols), policy.chunk_size):
                time.sleep(delay_seconds)
                delay_seconds = policy.chunk_pause_seconds
                yield from fetch_chunk(
                    batch_symbols[start : start + policy.chunk_size], feed, policy
                ).to_batches()

    partitioned_df = symbols.select("symbol").repartition(
        policy.connections, F.xxhash64("symbol")
    )
    return partitioned_df.mapInArrow(fetch_partition, to_ddl(FETCHED_TYPES))


def fetch_chunk(
    symbols: Sequence[str], feed: PriceFeed, policy: RateLimitPolicy
) -> pa.Table:
    """Fetch one chunk of symbols. If the request fails, retry each symbol individually to isolate the cause."""
    try:
        response = feed.fetch(symbols)
    except (OSError, ValueError):
        response = RESPONSE_SCHEMA.empty_table()
    received_symbols = set(response["symbol"].unique().to_pylist())
    retry_results = [
        _fetch_symbol_with_retry(symbol, feed, policy)
        for symbol in symbols
        if symbol not in received_symbols
    ]
    return pa.concat_tables(
        [_to_fetched_table(response, 0), *retry_results]
    ).combine_chunks()


def _fetch_symbol_with_retry(
    symbol: str, feed: PriceFeed, policy: RateLimitPolicy
) -> pa.Table:
    """Fetch one symbol, retrying errors with exponential backoff. An empty response is not retried."""
    failure_reason, retries = "no data", 0
    for retries in range(1, policy.max_retries + 1):
        time.sleep(policy.retry_pause_seconds * 2 ** (retries - 1))
        try:
            response = feed.fetch([symbol])
        except (OSError, ValueError) as error:
            failure_reason = f"{type(error).__name__}: {error}"
            continue
        if len(response):
            return _to_fetched_table(response, retries)
        failure_reason = "no data"
        break
    return _to_fetched_table(
        pa.Table.from_pylist([{"symbol": symbol}], RESPONSE_SCHEMA),
        retries,
        failure_reason,
    )


def _to_fetched_table(
    response: pa.Table, retries: int, failure_reason: str | None = None
) -> pa.Table:
    metadata = {
        "fetched_at": pa.scalar(
            datetime.now(timezone.utc).replace(tzinfo=None), pa.timestamp("us")
        ),
        "retries": pa.scalar(retries, pa.int32()),
        "problem": pa.scalar(failure_reason, pa.string()),
    }
    for name, value in metadata.items():
        response = response.append_column(name, pa.repeat(value, len(response)))
    return response


def download_report(fetched_df: DataFrame) -> DataFrame:
    """Report each symbol's download outcome (``chunk``, ``retry`` or ``failed``), bar count and date range."""
    return fetched_df.groupBy("symbol", "retries", "problem").agg(
        *columns(
            outcome="CASE WHEN problem IS NOT NULL THEN 'failed' WHEN retries > 0 THEN 'retry' ELSE 'chunk' END",
            bars="count(bar_ts)",
            first_date="date(min(bar_ts))",
            last_date="date(max(bar_ts))",
        )
    )
