"""Queries that clean and profile the raw feed responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.feed import clean_feed, dedupe_feed, merge_feed_responses
from candlemill.layout import VALUE_COLUMNS
from candlemill.operators import cleaning, history, series, wide_frames
from candlemill.sinks.runs import publish
from candlemill.sinks.scratch import new_scratch_path
from candlemill.sources.tables import TableReader


def _read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return TableReader(spark, folder).read("feed_bars")


def bars_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily bars for symbols that pass validation, and record rejected symbols with a reason."""
    bars, _ = clean_feed(_read_feed(spark, folder), new_scratch_path(spark, "clean"))
    return bars


def bars_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each symbol's raw feed data passes the quality gate."""
    return cleaning.quality_gate(_read_feed(spark, folder))


def bars_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate bars by symbol and date, keeping the first ingested and reporting duplicate counts and conflicts."""
    return dedupe_feed(_read_feed(spark, folder), new_scratch_path(spark, "deduped"))


def bars_fill_causal(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill short gaps in the daily bars, which avoids look-ahead bias in backtests."""
    return cleaning.fill_gaps(
        cleaning.daily_bars(_read_feed(spark, folder)), causal=True
    )


def bars_date_range(
    spark: SparkSession,
    folder: str,
    start: date | None = date(2020, 1, 1),
    end: date | None = date(2025, 1, 2),
) -> DataFrame:
    """Return the raw bars from ``start`` (inclusive) to ``end`` (exclusive). Pass None to omit either bound."""
    return history.normalize_feed(
        history.filter_date_range(_read_feed(spark, folder), start, end)
    ).select("seq", "symbol", "date", *VALUE_COLUMNS)


def cleaning_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the duplicates removed, cells filled and rows dropped by cleaning for each symbol."""
    return cleaning.cleaning_impact(_read_feed(spark, folder))


def wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide multi-ticker responses to one row per ticker and day."""
    return wide_frames.wide_to_long(TableReader(spark, folder).read("bulk_frames"))


def history_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the row count and date range of each symbol in the feed."""
    return history.summarize_spans(_read_feed(spark, folder))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive missing trading days within each symbol's history."""
    return history.find_gaps(_read_feed(spark, folder))


def longest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Select the primary or fallback response for each symbol, write the merged feed and return the selections."""
    fallback = TableReader(spark, folder).read("fallback_bars")
    selections, _ = merge_feed_responses(
        _read_feed(spark, folder), fallback, new_scratch_path(spark, "longest")
    )
    return selections


def bars_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the cleaned bars to weekly, monthly and yearly periods."""
    return series.resample(cleaning.clean_bars(_read_feed(spark, folder)))


def backtest_series(spark: SparkSession, folder: str) -> DataFrame:
    """Write adjusted prices with total return, moving averages, rolling volatility and drawdown."""
    adjusted = series.backtest_series(cleaning.daily_bars(_read_feed(spark, folder)))
    return publish(new_scratch_path(spark, "backtest"), series=adjusted)[0]
