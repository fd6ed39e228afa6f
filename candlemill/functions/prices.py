"""SQL expressions for validating and comparing bar values."""

from collections.abc import Iterable

from candlemill.functions.sql import any_of, count_true
from candlemill.layout import OHLC, PRICE_COLUMNS

HAS_OHLC = "(" + " AND ".join(f"{price} IS NOT NULL" for price in OHLC) + ")"


def build_ohlc_violation_conditions(prefix: str = "") -> dict[str, str]:
    """Build a condition for each type of OHLC violation. Bars missing any of the four prices are not flagged.

    ``prefix`` is prepended to the column names, such as ``"row."`` inside a lambda.
    """
    has_ohlc = " AND ".join(f"{prefix}{price} IS NOT NULL" for price in OHLC)
    return {
        **{
            f"high_below_{price}": f"{prefix}high < {prefix}{price} AND {has_ohlc}"
            for price in ("low", "open", "close")
        },
        **{
            f"low_above_{price}": f"{prefix}low > {prefix}{price} AND {has_ohlc}"
            for price in ("open", "close")
        },
    }


OHLC_VIOLATION_CONDITIONS = build_ohlc_violation_conditions()

HAS_OHLC_VIOLATION = any_of(OHLC_VIOLATION_CONDITIONS.values())

# Aggregate expression that counts the distinct OHLC violation types in a group of bars.
OHLC_VIOLATION_TYPE_COUNT = count_true(
    f"bool_or({condition})" for condition in OHLC_VIOLATION_CONDITIONS.values()
)


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


FINITE_PRICES = {price: finite_or_null(price) for price in PRICE_COLUMNS}


def count_nulls(column_names: Iterable[str]) -> str:
    """Count how many of the given columns are null in a row."""
    return count_true(f"{name} IS NULL" for name in column_names)


def any_not_null(column_names: Iterable[str]) -> str:
    """Check whether any of the given columns is non-null in a row."""
    return any_of(f"{name} IS NOT NULL" for name in column_names)


def any_column_differs(left: str, right: str, column_names: Iterable[str]) -> str:
    """Check whether two bars differ in any of the given columns, using null-safe equality."""
    return any_of(f"NOT {left}.{name} <=> {right}.{name}" for name in column_names)


def simple_return(close: str, previous_close: str) -> str:
    """Compute the close-to-close simple return, or null if the previous close is zero."""
    return f"(try_divide({close}, {previous_close}) - 1)"
