"""Executor-side client for the remote price feed."""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import compute, csv

from candlemill.layout import PRICE_COLUMNS, VALUE_HEADERS

RESPONSE_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "bar_ts": pa.timestamp("us"),
        **dict.fromkeys(PRICE_COLUMNS, pa.float64()),
        "volume": pa.int64(),
    }
)

_CSV_TYPES = {
    "Date": pa.string(),
    **dict.fromkeys(VALUE_HEADERS.values(), pa.float64()),
}
_UTC_OFFSET_PATTERN = r"(:\d\d)(Z|[+-]\d\d:?\d\d)$"


class PriceFeed(Protocol):
    """Interface for fetching full price histories. Implementations are pickled and called on the executors."""

    def fetch(self, symbols: Sequence[str]) -> pa.Table:
        """Fetch bars as a table matching ``RESPONSE_SCHEMA``, skipping unknown symbols.

        Raises ``OSError`` if the feed is unreachable and ``ValueError`` if its response cannot be parsed.
        """


@dataclass(frozen=True)
class CsvFeed:
    """A feed that serves one CSV per symbol from an ``https`` or ``file`` URL template containing ``{symbol}``."""

    url_template: str
    timeout_seconds: float = 30.0

    def fetch(self, symbols: Sequence[str]) -> pa.Table:
        """Download and parse each symbol's CSV, skipping symbols that are not found."""
        responses = ((symbol, self._request(symbol)) for symbol in symbols)
        return pa.concat_tables(
            [
                RESPONSE_SCHEMA.empty_table(),
                *(_parse_csv(symbol, body) for symbol, body in responses if body),
            ]
        )

    def _request(self, symbol: str) -> bytes | None:
        url = self.url_template.replace("{symbol}", quote(symbol, safe=""))
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                return response.read()
        except HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
        except URLError as error:
            if not isinstance(error.reason, FileNotFoundError):
                raise
        except HTTPException as error:
            raise ConnectionError(f"broken answer for {symbol}: {error!r}") from error
        return None


def _parse_csv(symbol: str, body: bytes) -> pa.Table:
    """Parse a CSV response. UTC offsets are stripped without conversion to keep timestamps in exchange local time."""
    options = csv.ConvertOptions(
        column_types=_CSV_TYPES,
        include_columns=list(_CSV_TYPES),
        include_missing_columns=True,
    )
    table = csv.read_csv(
        io.BytesIO(body), csv.ReadOptions(use_threads=False), convert_options=options
    )
    timestamps = compute.replace_substring_regex(
        table["Date"], _UTC_OFFSET_PATTERN, r"\1"
    )
    values = [table[header] for header in VALUE_HEADERS.values()]
    return pa.table(
        [pa.repeat(symbol, len(table)), timestamps, *values], RESPONSE_SCHEMA.names
    ).cast(RESPONSE_SCHEMA)
