"""SQL expressions for detecting ticker columns and for normalizing and validating tickers."""

from candlemill.functions.sql import sql_literal_list
from candlemill.functions.text import trim_whitespace, remove_whitespace

# Candidate names for the ticker column of a symbol list, in priority order.
TICKER_HEADERS = ("ticker", "symbol", "Ticker", "Symbol", "TICKER", "SYMBOL")

# Prefixes that some symbol lists add to their tickers.
TICKER_PREFIXES = ("TICKER:", "SYMBOL:")

# Valid ticker formats: plain, with a share class or market suffix, and the two notations for preferred shares.
TICKER_FORMATS = (
    r"[A-Z]{1,5}",
    r"[A-Z]{1,4}\.[A-Z]{1,2}",
    r"[A-Z]{1,5}-[A-Z]",
    r"[A-Z]{1,5}\^[A-Z]",
)


def detect_ticker_column(header: str) -> str:
    """Return the highest-priority ticker column name in the header, or null if there is none."""
    return (
        f"get(array_intersect(array({sql_literal_list(TICKER_HEADERS)}), {header}), 0)"
    )


def clean_ticker(cell: str) -> str:
    """Uppercase a ticker and remove one known prefix and all whitespace. Null becomes an empty string."""
    without_prefix = f"regexp_replace(upper({trim_whitespace(cell)}), '^(?:{'|'.join(TICKER_PREFIXES)})', '')"
    return f"coalesce({remove_whitespace(without_prefix)}, '')"


def is_valid_ticker(ticker: str) -> str:
    """Check whether a cleaned ticker matches one of the valid formats."""
    return rf"({ticker} RLIKE r'^(?:{'|'.join(TICKER_FORMATS)})\z')"
