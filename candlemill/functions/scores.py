"""Data quality metrics for a price history: coverage, completeness, review score and freshness."""

from datetime import date

from candlemill.functions.sql import sql_literal

DAYS_PER_YEAR = 365.25
RECENT_DAYS = 30

# Expected ratio of trading days to calendar days (0.7), in tenths so that coverage can be rounded exactly.
TRADING_DAYS_PER_TEN_DAYS = 7

# Minimum completeness percentage for each tier.
TIER_THRESHOLDS = {"high": 95, "medium": 80, "low": 0}

# Review score penalties: points deducted per percent of null cells, per OHLC violation type and per row short of a
# full history.
NULL_PENALTY = 2
OHLC_VIOLATION_PENALTY = 5
SHORT_HISTORY_PENALTY = 0.5
FULL_HISTORY_ROWS = 100


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return f"try_divide(100D * ({part}), {total})"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two counts and round half up, using integer arithmetic to avoid floating-point errors on ties."""
    scale = 10**decimals
    return f"((2L * {scale} * ({numerator}) + ({denominator})) div (2L * greatest({denominator}, 1)) / {scale}D)"


def coverage_ratio(
    row_count: str, first_date: str, last_date: str, decimals: int | None = None
) -> str:
    """Compute the fraction of expected trading days present in a history, from 0 to 1."""
    expected_tenths = f"greatest(10L, {TRADING_DAYS_PER_TEN_DAYS}L * (datediff({last_date}, {first_date}) + 1))"
    if decimals is None:
        return f"least(1D, 10D * {row_count} / {expected_tenths})"
    return f"least(1D, {rounded_ratio(f'10 * {row_count}', expected_tenths, decimals)})"


def completeness_tier(non_null_count: str, cell_count: str) -> str:
    """Assign a completeness tier based on the unrounded ratio."""
    cases = " ".join(
        f"WHEN 100 * ({non_null_count}) >= {min_pct} * ({cell_count}) THEN '{tier}'"
        for tier, min_pct in TIER_THRESHOLDS.items()
    )
    return f"CASE {cases} END"


def review_score(
    row_count: str, null_count: str, cell_count: str, violation_type_count: str
) -> str:
    """Compute a score from 0 to 100 that penalizes null cells, OHLC violations and short histories."""
    return (
        f"greatest(0D, 100D - {NULL_PENALTY} * {percent(null_count, cell_count)}"
        f" - {OHLC_VIOLATION_PENALTY} * {violation_type_count}"
        f" - {SHORT_HISTORY_PENALTY}D * greatest(0, {FULL_HISTORY_ROWS} - {row_count}))"
    )


def days_since(date_expr: str, as_of: date) -> str:
    """Count the days from ``date_expr`` to ``as_of``. The result is negative for dates after ``as_of``."""
    return f"bigint(datediff({sql_literal(as_of)}, {date_expr}))"


def is_recent(end_date: str, as_of: date) -> str:
    """Check whether a history's ``end_date`` is at most ``RECENT_DAYS`` days before ``as_of``."""
    return f"{days_since(end_date, as_of)} <= {RECENT_DAYS}"
