"""Date coverage of raw feed histories: date ranges, spans, gaps and fallback selection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import FINITE_PRICES, any_not_null
from candlemill.functions.scores import DAYS_PER_YEAR
from candlemill.functions.sql import columns, with_columns
from candlemill.layout import OHLCV
from candlemill.sinks.scratch import checkpoint

# A response with fewer rows than this is compared with the response to a fallback request.
SHORT_ANSWER_ROWS = 100

_BLOCK_DAYS = 64


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Add each bar's calendar day as ``date`` and replace non-finite prices with null."""
    return with_columns(feed, date="date(bar_ts)", **FINITE_PRICES)


def filter_date_range(
    feed: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter the feed from ``start`` (inclusive) to ``end`` (exclusive). Both predicates push down to the scan."""
    if start is not None:
        feed = feed.filter(f"bar_ts >= TIMESTAMP_NTZ '{start.isoformat()}'")
    if end is not None:
        feed = feed.filter(f"bar_ts < TIMESTAMP_NTZ '{end.isoformat()}'")
    return feed


def extents(feed: DataFrame) -> DataFrame:
    """Return the row count, first date and last date for each symbol."""
    return feed.groupBy("symbol").agg(
        *columns(
            feed_rows="count(*)",
            first_date="date(min(bar_ts))",
            last_date="date(max(bar_ts))",
        )
    )


def earliest_dates(feed: DataFrame) -> DataFrame:
    """Return the date of the first bar for each symbol in the feed."""
    return extents(feed).selectExpr("symbol", "first_date AS earliest_date")


def _encode_date_bitmaps(df: DataFrame, **agg_exprs: str) -> DataFrame:
    """Encode each symbol's distinct dates as bitmaps, 64 days per row, to reduce shuffle size."""
    bitmap_expr = f"bit_or(shiftleft(1L, pmod(unix_date(date), {_BLOCK_DAYS})))"
    block_key = columns(
        block_start=f"date_sub(date, pmod(unix_date(date), {_BLOCK_DAYS}))"
    )
    return df.groupBy("symbol", *block_key).agg(*columns(days=bitmap_expr, **agg_exprs))


def _decode_date_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Explode bitmaps from ``_encode_date_bitmaps`` into one row per set bit, with its ``date``."""
    offsets = bitmaps.selectExpr(
        "*", f"explode(sequence(0, {_BLOCK_DAYS - 1})) AS offset"
    )
    return with_columns(
        offsets.filter("bit_get(days, offset) = 1"),
        date="date_add(block_start, offset)",
    )


def summarize_spans(feed: DataFrame) -> DataFrame:
    """Summarize the length of each symbol's history in rows, distinct days and years."""
    bitmaps = _encode_date_bitmaps(
        normalize_feed(feed),
        feed_rows="count(*)",
        first_date="min(date)",
        last_date="max(date)",
    )
    totals = bitmaps.groupBy("symbol").agg(
        *columns(
            feed_rows="sum(feed_rows)",
            trading_days="sum(bit_count(days))",
            first_date="min(first_date)",
            last_date="max(last_date)",
        )
    )
    span_expr = "bigint(datediff(last_date, first_date))"
    return with_columns(
        totals, span_days=span_expr, years=f"{span_expr} / {DAYS_PER_YEAR}D"
    )


def find_gaps(feed: DataFrame) -> DataFrame:
    """Find date ranges within each symbol's history where it did not trade but other symbols did.

    The trading calendar has one row per date, so regardless of feed size it is small enough to number in a
    single task and to broadcast.
    """
    bitmaps = checkpoint(
        _encode_date_bitmaps(normalize_feed(feed).filter(any_not_null(OHLCV)))
    )
    trading_days = _decode_date_bitmaps(
        bitmaps.groupBy("block_start").agg(*columns(days="bit_or(days)"))
    )
    calendar = trading_days.selectExpr(
        "date", "row_number() OVER (ORDER BY date) AS day_number"
    )
    symbol_window = "OVER (PARTITION BY symbol ORDER BY date)"
    # Decoding multiplies the row count, so set the partition count explicitly to stop AQE coalescing by encoded size.
    num_partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    symbol_dates = _decode_date_bitmaps(
        bitmaps.repartition(num_partitions, "symbol")
    ).join(F.broadcast(calendar), "date")
    intervals = symbol_dates.selectExpr(
        "symbol",
        f"lag(date) {symbol_window} AS last_before",
        "date AS first_after",
        f"bigint(day_number - lag(day_number) {symbol_window} - 1) AS missing_days",
    )
    return intervals.filter("missing_days > 0")


def choose_longest(
    feed: DataFrame, fallback: DataFrame, min_rows: int = SHORT_ANSWER_ROWS
) -> DataFrame:
    """Choose a source per symbol: the feed, unless it has fewer than ``min_rows`` rows and the fallback is longer."""
    combined = feed.selectExpr("symbol", "bar_ts", "true AS from_feed").unionByName(
        fallback.selectExpr("symbol", "bar_ts", "false AS from_feed")
    )
    use_feed = f"count_if(from_feed) >= least({min_rows}, count_if(NOT from_feed))"

    def chosen_date_expr(agg_func: str) -> str:
        ts_expr = f"{agg_func}(bar_ts)"
        return f"date(IF({use_feed}, {ts_expr} FILTER (WHERE from_feed), {ts_expr} FILTER (WHERE NOT from_feed)))"

    return combined.groupBy("symbol").agg(
        *columns(
            chosen=f"IF({use_feed}, 'feed', 'fallback')",
            feed_rows="count_if(from_feed)",
            fallback_rows="count_if(NOT from_feed)",
            first_date=chosen_date_expr("min"),
            last_date=chosen_date_expr("max"),
        )
    )


def chosen_rows(feed: DataFrame, fallback: DataFrame, choices: DataFrame) -> DataFrame:
    """Combine the rows from each symbol's chosen source into a single feed."""
    fallback_symbols = choices.filter("chosen = 'fallback'").select("symbol")
    return feed.join(fallback_symbols, "symbol", "left_anti").unionByName(
        fallback.join(fallback_symbols, "symbol", "left_semi")
    )
