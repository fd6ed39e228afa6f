"""Imputation of missing volumes from neighbouring volumes and price movement.

A single linear regression is fitted across all symbols. It predicts ``ln(1 + volume)`` relative to the symbol's
mean level, so high- and low-volume symbols can share coefficients. One day per month is held out along with the
missing volumes to measure out-of-sample error.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from candlemill.functions.sql import columns, with_columns
from candlemill.operators.statistics import with_returns

HELD_OUT_DAY = 15

FEATURES = (
    "intercept",
    "before",
    "after",
    "nearby",
    "move",
    "swing",
    "moves_around",
    "swings_around",
)

# Price moves are normalized by the symbol's mean move; these caps limit the effect of bad ticks.
_MAX_MOVE = 0.25
_MAX_RELATIVE_MOVE = 6

_NEARBY_ROWS = 4
_RIDGE_PENALTY = 1.0

# Floating-point sums depend on row order; rounding the coefficients keeps the model reproducible.
_DECIMALS = 5


def volume_features(bars: DataFrame) -> DataFrame:
    """Build features for every daily bar of the symbols that have training data.

    Target volumes are masked before any window reads them, and neighbouring-volume windows exclude the current
    row, so training and target rows get equivalent features. Zero-volume days would dominate a log-scale
    regression, so they are excluded from the fit and detected from their neighbours instead (``idle``).
    """
    flagged = with_columns(
        with_returns(bars),
        is_target=f"volume IS NULL OR volume < 0 OR day(date) = {HELD_OUT_DAY}",
    )
    masked = with_columns(
        flagged,
        known="IF(is_target, NULL, log1p(volume))",
        traded="IF(is_target OR volume = 0, NULL, log1p(volume))",
        move=_cap_expr("abs(daily_return)", _MAX_MOVE),
        swing=_cap_expr("abs(try_divide(high, low) - 1)", _MAX_MOVE),
    )
    full_window = _window_clause("UNBOUNDED PRECEDING", "UNBOUNDED FOLLOWING")
    preceding_window = _window_clause(f"{_NEARBY_ROWS} PRECEDING", "1 PRECEDING")
    following_window = _window_clause("1 FOLLOWING", f"{_NEARBY_ROWS} FOLLOWING")
    centered_window = _window_clause("1 PRECEDING", "1 FOLLOWING")
    window_stats = with_columns(
        masked,
        plain_guess=f"avg(known) {full_window}",
        level=f"avg(traded) {full_window}",
        usual_move=f"avg(move) {full_window}",
        usual_swing=f"avg(swing) {full_window}",
        before=f"last(known, true) {preceding_window}",
        after=f"first(known, true) {following_window}",
        mean_before=f"avg(traded) {preceding_window}",
        mean_after=f"avg(traded) {following_window}",
        moves_around=f"avg(move) {centered_window}",
        swings_around=f"avg(swing) {centered_window}",
    )
    return window_stats.filter("plain_guess IS NOT NULL").select(
        "symbol",
        "date",
        "is_target",
        "plain_guess",
        "level",
        *columns(
            actual_volume="IF(volume >= 0, volume, NULL)",
            label="traded - level",
            idle="level IS NULL OR greatest(before, after) <=> 0",
            intercept="1D",
            before="coalesce(nullif(before, 0), nullif(after, 0), level) - level",
            after="coalesce(nullif(after, 0), nullif(before, 0), level) - level",
            nearby="coalesce((mean_before + mean_after) / 2, mean_before, mean_after, level) - level",
            move=_relative_deviation_expr("move", "usual_move"),
            swing=_relative_deviation_expr("swing", "usual_swing"),
            moves_around=_relative_deviation_expr("moves_around", "usual_move"),
            swings_around=_relative_deviation_expr("swings_around", "usual_swing"),
        ),
    )


def fit_volume_model(features: DataFrame) -> dict[str, float]:
    """Fit ridge regression coefficients on the training rows, building the normal equations in one aggregation."""
    terms = (*FEATURES, "label")
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sum_exprs = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in index_pairs
    )
    totals = (
        features.filter("label IS NOT NULL")
        .selectExpr(f"array({sum_exprs})")
        .first()[0]
    )
    gram = np.zeros((len(terms), len(terms)))
    for (row, column), total in zip(index_pairs, totals, strict=True):
        gram[row, column] = gram[column, row] = total or 0.0
    weights = np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)), gram[:-1, -1]
    )
    return dict(zip(FEATURES, weights.round(_DECIMALS).tolist(), strict=True))


def estimate_volumes(features: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Return the predicted volume, actual volume (if known) and baseline prediction for each target row."""
    deviation_expr = " + ".join(
        f"{weight!r}D * {name}" for name, weight in coefficients.items()
    )
    return features.filter("is_target").selectExpr(
        "symbol",
        "date",
        "actual_volume",
        f"IF(idle, 0D, greatest(0D, least(expm1(level + {deviation_expr}), {float(2**63)!r}D))) AS estimated_volume",
        "plain_guess",
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error in ``ln(1 + volume)`` for the model and the per-symbol mean baseline."""
    return estimates.agg(
        *columns(
            held_out="count(actual_volume)",
            model_error="avg(abs(log1p(actual_volume) - log1p(estimated_volume)))",
            plain_error="avg(abs(log1p(actual_volume) - plain_guess))",
        )
    )


def _window_clause(frame_start: str, frame_end: str) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {frame_start} AND {frame_end})"


def _cap_expr(value: str, limit: float) -> str:
    return f"IF({value} > {limit}D, {limit}D, {value})"


def _relative_deviation_expr(value: str, baseline: str) -> str:
    return f"{_cap_expr(f'coalesce(try_divide({value}, {baseline}), 1D)', _MAX_RELATIVE_MOVE)} - 1"
