"""Per-symbol statistics for prices, returns, volumes and data quality.

All functions except ``null_counts`` expect daily bars. With at most one row per symbol and calendar day, groups
stay small enough for exact medians and per-symbol windows.
"""

from pyspark.sql import DataFrame

from candlemill.functions import prices, scores
from candlemill.functions.sql import columns, with_columns
from candlemill.layout import OHLCV, VALUE_COLUMNS
from candlemill.operators.history import normalize_feed


def price_stats(bars: DataFrame) -> DataFrame:
    """Compute the min, max, mean, exact median, standard deviation and range of each symbol's closes."""
    return bars.groupBy("symbol").agg(
        *columns(
            closes="count(close)",
            min_price="min(close)",
            max_price="max(close)",
            mean_price="avg(close)",
            median_price="median(close)",
            std_price="stddev_samp(close)",
            price_range="max(close) - min(close)",
        )
    )


def volume_stats(bars: DataFrame) -> DataFrame:
    """Compute the min, max, mean and exact median volume, and the number of zero-volume days, per symbol."""
    return bars.groupBy("symbol").agg(
        *columns(
            volume_days="count(volume)",
            min_volume="min(volume)",
            max_volume="max(volume)",
            mean_volume="avg(volume)",
            median_volume="median(volume)",
            zero_volume_days="count_if(volume = 0)",
        )
    )


def with_returns(
    bars: DataFrame, partition_by: str = "symbol", order: str = "date"
) -> DataFrame:
    """Add the previous non-null close, its date and the simple return since that close to each bar."""
    preceding_window = f"OVER (PARTITION BY {partition_by} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_previous = with_columns(
        bars,
        previous_date=f"last(IF(close IS NULL, NULL, date), true) {preceding_window}",
        previous_close=f"last(close, true) {preceding_window}",
    )
    return with_columns(
        with_previous, daily_return=prices.simple_return("close", "previous_close")
    )


def daily_returns(bars: DataFrame, newest_first: bool = False) -> DataFrame:
    """Compute the return since the symbol's previous close for each bar with a non-null close.

    ``newest_first`` uses descending date order, matching a tool that reads a saved file from top to bottom.
    """
    closes = bars.filter("close IS NOT NULL").select("symbol", "date", "close")
    return with_returns(closes, order="date DESC" if newest_first else "date")


def return_stats(bars: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, min and max of each symbol's daily returns."""
    return (
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            *columns(
                return_count="count(daily_return)",
                mean_daily_return="avg(daily_return)",
                std_daily_return="stddev_samp(daily_return)",
                min_daily_return="min(daily_return)",
                max_daily_return="max(daily_return)",
            )
        )
    )


def null_counts(feed: DataFrame) -> DataFrame:
    """Count the missing values in each symbol's raw rows, per column and in total."""
    counts = (
        normalize_feed(feed)
        .groupBy("symbol")
        .agg(
            *columns(
                feed_rows="count(*)",
                **{
                    f"{name}_nulls": f"count_if({name} IS NULL)"
                    for name in VALUE_COLUMNS
                },
                total_nulls=f"sum({prices.count_nulls(VALUE_COLUMNS)})",
                empty_rows=f"count_if(NOT {prices.any_not_null(VALUE_COLUMNS)})",
            )
        )
    )
    return with_columns(
        counts,
        null_pct=scores.percent("total_nulls", f"{len(VALUE_COLUMNS)} * feed_rows"),
    )


def check_ohlc_consistency(bars: DataFrame) -> DataFrame:
    """Count the days per symbol where the high and low are inconsistent with each other, the open or the close."""
    return bars.groupBy("symbol").agg(
        *columns(
            checked_days=f"count_if({prices.HAS_OHLC})",
            **{
                name: f"count_if({condition})"
                for name, condition in prices.OHLC_VIOLATION_CONDITIONS.items()
            },
            bad_days=f"count_if({prices.HAS_OHLC_VIOLATION})",
            issue_kinds=prices.OHLC_VIOLATION_TYPE_COUNT,
        )
    )


def scorecard(bars: DataFrame) -> DataFrame:
    """Compute each symbol's coverage, completeness and review score, ignoring bars whose values are all null."""
    totals = (
        bars.filter(prices.any_not_null(VALUE_COLUMNS))
        .groupBy("symbol")
        .agg(
            *columns(
                days="count(*)",
                coverage_score=scores.coverage_ratio(
                    "count(*)", "min(date)", "max(date)"
                ),
                required_filled=" + ".join(f"count({name})" for name in OHLCV),
                nulls=f"sum({prices.count_nulls(VALUE_COLUMNS)})",
                issue_kinds=prices.OHLC_VIOLATION_TYPE_COUNT,
            )
        )
    )
    return totals.selectExpr(
        "symbol",
        "days",
        "coverage_score",
        f"{scores.percent('required_filled', f'{len(OHLCV)} * days')} AS completeness_pct",
        "issue_kinds",
        f"{scores.review_score('days', 'nulls', f'{len(VALUE_COLUMNS)} * days', 'issue_kinds')} AS review_score",
    )
