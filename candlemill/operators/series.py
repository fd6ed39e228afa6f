"""Time series derived from daily bars: resampled bars, and adjusted prices with rolling metrics.

Both expect at most one bar per symbol and day, so rows per symbol are bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame

from candlemill.functions.prices import simple_return
from candlemill.functions.sql import columns, with_columns

PERIODS = ("week", "month", "year")
AVERAGE_ROWS = (50, 200)
VOLATILITY_ROWS = 20


def resample(bars: DataFrame) -> DataFrame:
    """Resample to weekly, monthly and yearly bars. Input partitioned by symbol (e.g. cleaned bars) needs no shuffle."""

    def boundary_price_expr(agg_func: str, price_col: str) -> str:
        return f"{agg_func}({price_col}, IF({price_col} IS NULL, NULL, date))"

    period_structs = ", ".join(
        f"struct('{period}' AS period, trunc(date, '{period}') AS period_start)"
        for period in PERIODS
    )
    return (
        bars.selectExpr("*", f"inline(array({period_structs}))")
        .groupBy("symbol", "period", "period_start")
        .agg(
            *columns(
                first_date="min(date)",
                last_date="max(date)",
                trading_days="count(*)",
                open=boundary_price_expr("min_by", "open"),
                high="max(high)",
                low="min(low)",
                close=boundary_price_expr("max_by", "close"),
                adj_close=boundary_price_expr("max_by", "adj_close"),
                volume="try_cast(sum(CAST(volume AS decimal(19, 0))) AS bigint)",
            )
        )
    )


def backtest_series(bars: DataFrame) -> DataFrame:
    """Compute split- and dividend-adjusted prices, returns, moving averages, volatility and drawdown.

    Only bars with a positive close and adjusted close are included. There is no look-ahead, and each rolling
    metric is null until its window is full.
    """
    window_spec = "PARTITION BY symbol ORDER BY date"

    def rolling_expr(agg_expr: str, window_size: int, min_periods: int) -> str:
        return f"IF(place >= {min_periods}, {agg_expr} OVER ({window_spec} ROWS {window_size - 1} PRECEDING), NULL)"

    valid_bars = with_columns(
        bars.filter("close > 0 AND adj_close > 0"),
        place=f"row_number() OVER ({window_spec})",
        total_return=simple_return("adj_close", f"lag(adj_close) OVER ({window_spec})"),
    )
    return valid_bars.select(
        "symbol",
        "date",
        *columns(
            **{
                f"adj_{price_col}": f"{price_col} * adj_close / close"
                for price_col in ("open", "high", "low")
            }
        ),
        "adj_close",
        "total_return",
        *columns(
            **{
                f"average_{size}": rolling_expr("avg(adj_close)", size, size)
                for size in AVERAGE_ROWS
            },
            volatility_20=rolling_expr(
                "stddev_samp(total_return)", VOLATILITY_ROWS, VOLATILITY_ROWS + 1
            ),
            drawdown=f"adj_close / max(adj_close) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - 1",
        ),
    )
