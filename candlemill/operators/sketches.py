"""Approximate aggregations using mergeable sketches, for groups too large to sort or count exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.sql import columns, sql_literal_list
from candlemill.operators.history import normalize_feed

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
MEDIAN_ACCURACY = 1_000
QUANTILE_ACCURACY = 10_000

# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8 percent.
REGISTER_BITS = 14


def symbol_medians(feed: DataFrame) -> DataFrame:
    """Compute the approximate median close and volume of each symbol's raw rows."""
    return (
        normalize_feed(feed)
        .groupBy("symbol")
        .agg(
            *columns(
                closes="count(close)",
                volumes="count(volume)",
                median_close=f"approx_percentile(close, 0.5D, {MEDIAN_ACCURACY})",
                median_volume=f"approx_percentile(double(volume), 0.5D, {MEDIAN_ACCURACY})",
            )
        )
    )


def return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of daily returns per year, across all symbols."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    yearly_stats = (
        returns.filter("daily_return IS NOT NULL")
        .groupBy(*columns(year="year(date)"))
        .agg(
            *columns(
                return_count="count(*)",
                estimates=f"approx_percentile(daily_return, array({quantiles}), {QUANTILE_ACCURACY})",
            )
        )
    )
    explode_expr = f"inline(arrays_zip(array({sql_literal_list(percentiles)}), estimates)) AS (percentile, estimate)"
    return yearly_stats.selectExpr("year", "return_count", explode_expr).select(
        "year", "percentile", "return_count", "estimate"
    )


def yearly_coverage(feed: DataFrame) -> DataFrame:
    """Compute the exact raw row count and approximate distinct counts of symbols and daily bars per year."""

    def approx_distinct_expr(key: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({key}), {REGISTER_BITS}))"

    return feed.groupBy(*columns(year="year(date(bar_ts))")).agg(
        *columns(
            feed_rows="count(*)",
            symbols=approx_distinct_expr("symbol"),
            daily_bars=approx_distinct_expr("symbol, date(bar_ts)"),
        )
    )
