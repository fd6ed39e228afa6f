"""Outlier handling: detection of misplaced decimal points, and sigma-clipped return statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.functions.sql import columns, with_columns

CLIP_DEVIATIONS = 4.0

# Maximum log10 distance between a repaired close and its neighbours (about 25%).
SCALE_TOLERANCE = 0.1

_CLIP_RESULT_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "return_count": pa.int64(),
        "outliers": pa.int64(),
        "rounds": pa.int64(),
        "clipped_mean": pa.float64(),
        "clipped_std": pa.float64(),
    }
)


def find_scale_errors(bars: DataFrame) -> DataFrame:
    """Find daily bars whose close differs from both the previous and next close by the same power of ten.

    All prices in such a bar are scaled equally, so it passes the OHLC consistency checks. Stock splits are not
    reported because the new price level persists.
    """
    symbol_window = "OVER (PARTITION BY symbol ORDER BY date)"
    with_neighbours = bars.where("close > 0").selectExpr(
        "symbol",
        "date",
        "close",
        f"lag(close) {symbol_window} AS previous_close",
        f"lead(close) {symbol_window} AS next_close",
    )
    prev_log_ratio, next_log_ratio = (
        f"(log10(close) - log10({neighbour}))"
        for neighbour in ("previous_close", "next_close")
    )
    within_tolerance = " AND ".join(
        f"abs({log_ratio} - power_of_ten) < {SCALE_TOLERANCE}D"
        for log_ratio in (prev_log_ratio, next_log_ratio)
    )
    scale_errors = with_columns(
        with_neighbours, power_of_ten=f"int(rint({prev_log_ratio}))"
    ).where(f"power_of_ten != 0 AND {within_tolerance}")
    return with_columns(scale_errors, repaired_close="close / pow(10, power_of_ten)")


def clip_returns(returns: DataFrame, num_std: float = CLIP_DEVIATIONS) -> DataFrame:
    """Sigma-clip each symbol's returns until no outliers remain, then summarize the remaining values.

    A symbol has at most one return per calendar day, so its returns fit in a single array and iterating requires
    no extra passes over the data.
    """

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"symbol": symbol, **_sigma_clip(series.values.to_numpy(), num_std)}
                for symbol, series in zip(
                    batch["symbol"].to_pylist(), batch["series"], strict=True
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, _CLIP_RESULT_SCHEMA)

    non_null_returns = returns.where("daily_return IS NOT NULL")
    series = non_null_returns.groupBy("symbol").agg(
        *columns(series="collect_list(daily_return)")
    )
    return series.mapInArrow(clip_batches, from_arrow_schema(_CLIP_RESULT_SCHEMA))


def _sigma_clip(series: np.ndarray, num_std: float) -> dict:
    inliers, iterations = np.sort(series), 0
    while True:
        mean = inliers.mean()
        std = inliers.std(ddof=1) if len(inliers) > 1 else None
        is_outlier = np.abs(inliers - mean) > num_std * (std or np.inf)
        if not is_outlier.any():
            break
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return {
        "return_count": len(series),
        "outliers": len(series) - len(inliers),
        "rounds": iterations,
        "clipped_mean": mean,
        "clipped_std": std,
    }
