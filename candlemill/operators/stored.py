"""Operators for price histories stored by earlier runs: statistics and reconciliation against the feed."""

from datetime import date

from pyspark.sql import DataFrame

from candlemill.functions import scores
from candlemill.functions.prices import FINITE_PRICES, any_column_differs
from candlemill.functions.sql import columns, with_columns
from candlemill.layout import OHLCV, VALUE_COLUMNS, conform_to_schema
from candlemill.operators.cleaning import daily_bars, first_per_day
from candlemill.operators.history import normalize_feed, earliest_dates
from candlemill.sinks.scratch import materialize
from candlemill.sources.tables import STORED_TYPES

HISTORY_KEY = ["data_source", "symbol"]
DAY_KEY = [*HISTORY_KEY, "date"]
HISTORY_AGGREGATES = {
    "record_count": "count(*)",
    "data_start_date": "min(bar_date)",
    "data_end_date": "max(bar_date)",
}
SCORE_DECIMALS = 4


def from_ingested(bars: DataFrame) -> DataFrame:
    """Convert ``BarStore`` bars to the stored-row schema that the other operators in this module expect."""
    line_no = "bigint(row_number() OVER (PARTITION BY data_source, symbol ORDER BY date DESC))"
    return conform_to_schema(
        with_columns(bars, line_no=line_no, bar_date="date"), STORED_TYPES
    )


def histories(stored: DataFrame) -> DataFrame:
    """Return the row count and date range for each source and symbol."""
    return stored.groupBy(*HISTORY_KEY).agg(*columns(**HISTORY_AGGREGATES))


def saved_histories(stored: DataFrame) -> DataFrame:
    """Return the history summaries with ``data_source`` renamed to ``source_name``, as ingestion expects."""
    return histories(stored).withColumnRenamed("data_source", "source_name")


def stored_days(stored: DataFrame) -> DataFrame:
    """Deduplicate bars by source, symbol and date, keeping the row with the lowest line number."""
    rows = with_columns(stored, date="bar_date", **FINITE_PRICES)
    return first_per_day(
        rows, HISTORY_KEY, "line_no", download_date="min_by(download_date, line_no)"
    )


def coverage_scores(stored: DataFrame) -> DataFrame:
    """Score each history by the fraction of expected trading days it covers."""
    return with_columns(
        histories(stored),
        span_days="bigint(datediff(data_end_date, data_start_date) + 1)",
        coverage_score=scores.coverage_ratio(
            "record_count", "data_start_date", "data_end_date", SCORE_DECIMALS
        ),
    )


def measure_staleness(stored: DataFrame, as_of: date) -> DataFrame:
    """Return the staleness of each history with per-source totals. The data may be heavily skewed toward one source."""
    staleness = histories(stored).selectExpr(
        *HISTORY_KEY,
        "data_end_date AS end_date",
        f"{scores.days_since('data_end_date', as_of)} AS days_since_last_update",
        f"{scores.is_recent('data_end_date', as_of)} AS has_recent_data",
    )
    source_totals = staleness.groupBy("data_source").agg(
        *columns(
            source_symbols="count(*)", source_recent_symbols="count_if(has_recent_data)"
        )
    )
    return staleness.join(source_totals, "data_source")


def latest_feed_rows(feed: DataFrame, target_histories: DataFrame) -> DataFrame:
    """Return the most recently fetched feed row with a non-null volume for each target history and date."""
    with_volume = normalize_feed(feed).filter("volume IS NOT NULL")
    latest = with_volume.groupBy("symbol", "date").agg(
        *columns(bar=f"max(struct(fetched_at, seq, {', '.join(VALUE_COLUMNS)}))")
    )
    return _join_to_histories(latest, target_histories).select(*DAY_KEY, "bar.*")


def _join_to_histories(bars: DataFrame, target_histories: DataFrame) -> DataFrame:
    """Join daily bars to every history with the same symbol. The semi join filters out other symbols early."""
    return bars.join(target_histories, "symbol", "left_semi").join(
        target_histories, "symbol"
    )


def reconcile(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the days in each history that match the feed, differ from it, or exist on only one side."""
    stored_bars = with_columns(stored_days(stored), is_stored="true").alias("ours")
    feed_bars = _join_to_histories(
        daily_bars(feed), materialize(histories(stored))
    ).alias("theirs")
    compared = stored_bars.join(feed_bars, DAY_KEY, "full").selectExpr(
        *HISTORY_KEY,
        f"""CASE WHEN data_end_date IS NULL THEN 'store_only'
                 WHEN is_stored IS NULL THEN IF(date > data_end_date, 'new', 'backfill')
                 WHEN {any_column_differs("ours", "theirs", OHLCV)} THEN 'revised'
                 WHEN {any_column_differs("ours", "theirs", ["adj_close"])} THEN 'readjusted'
                 ELSE 'equal' END AS finding""",
    )
    findings = ("equal", "revised", "readjusted", "store_only", "new", "backfill")
    count_exprs = {f"{name}_days": f"count_if(finding = '{name}')" for name in findings}
    return compared.groupBy(*HISTORY_KEY).agg(*columns(**count_exprs))


def consolidate(stored: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and date, preferring the latest download, then the lowest source name and line number.

    The aggregation buffer holds one bar and the distinct source names, regardless of the number of duplicates.
    """
    sort_key = f"struct(-unix_date(download_date), data_source, line_no, download_date, {', '.join(VALUE_COLUMNS)})"
    deduplicated = (
        with_columns(stored, date="bar_date", **FINITE_PRICES)
        .groupBy("symbol", "date")
        .agg(
            *columns(
                bar=f"min({sort_key})",
                copies="count(*)",
                sources="bigint(size(collect_set(data_source)))",
            )
        )
    )
    bar_fields = [
        f"bar.{name}" for name in (*VALUE_COLUMNS, "data_source", "download_date")
    ]
    return deduplicated.select("symbol", "date", *bar_fields, "copies", "sources")


def find_orphans(
    stored: DataFrame, sources: DataFrame, symbols: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the histories that no current source would produce, each with the first applicable reason.

    ``sources`` contains the resolved sources and ``symbols`` contains their distinct well-formed symbols.
    """
    listed_symbols = symbols.selectExpr(
        "source_name AS data_source", "symbol", "true AS is_listed"
    )
    joined = (
        histories(stored)
        .join(listed_symbols, HISTORY_KEY, "left")
        .join(earliest_dates(feed), "symbol", "left")
        .join(
            sources.selectExpr("source_name AS data_source", "source_status"),
            "data_source",
            "left",
        )
    )
    return joined.selectExpr(
        *HISTORY_KEY,
        """CASE WHEN source_status IS NULL THEN 'unknown_source'
                WHEN source_status != 'active' THEN 'inactive_source'
                WHEN earliest_date IS NULL THEN 'not_in_feed'
                WHEN is_listed IS NULL THEN 'not_listed' END AS reason""",
        "record_count AS stored_rows",
        "data_end_date AS end_date",
    ).filter("reason IS NOT NULL")
