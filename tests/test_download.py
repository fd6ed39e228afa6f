"""Tests for feed downloads, using local folders of synthetic data and stub feeds."""

from datetime import datetime
from http.client import IncompleteRead
from unittest.mock import Mock
from urllib.error import HTTPError

import pyarrow as pa
import pytest

from candlemill.jobs.download import LandingZone, download_pending
from candlemill.operators import download
from candlemill.operators.download import RateLimitPolicy
from candlemill.sources.feed import RESPONSE_SCHEMA, CsvFeed
from tests.building import make_source, make_symbol_lists, table, write_text_files
from tests.comparing import collect_sorted_rows

NO_PAUSES = RateLimitPolicy(
    connections=2, chunk_size=2, chunk_pause_seconds=0, retry_pause_seconds=0
)
FEED_CSV = "Date,Close,Open,Volume,Dividends\n2025-01-01 23:00:00-05:00,2.5,null,7,0\n2025-01-02,3.5,3,8,0\n"


@pytest.fixture
def csv_feed(tmp_path):
    files = {
        "AA.csv": FEED_CSV,
        "BB.csv": FEED_CSV,
        "C^D.csv": FEED_CSV,
        "BAD.csv": "Date,Close\nsoon,1\n",
    }
    write_text_files(tmp_path / "feed", files)
    return CsvFeed((tmp_path / "feed").as_uri() + "/{symbol}.csv")


def test_csv_feed_maps_columns_by_header_and_keeps_exchange_local_time(csv_feed):
    first_row, _ = csv_feed.fetch(["C^D", "NOPE"]).to_pylist()
    expected_values = {
        "symbol": "C^D",
        "bar_ts": datetime(2025, 1, 1, 23),
        "close": 2.5,
        "volume": 7,
    }
    assert first_row == {**dict.fromkeys(RESPONSE_SCHEMA.names), **expected_values}


def test_only_not_found_error_is_treated_as_unknown_symbol(csv_feed, monkeypatch):
    errors = [
        HTTPError("", 404, "", {}, None),
        HTTPError("", 429, "", {}, None),
        IncompleteRead(b"Date,"),
    ]
    monkeypatch.setattr("candlemill.sources.feed.urlopen", Mock(side_effect=errors))
    assert len(csv_feed.fetch(["AA"])) == 0
    for expected_message in ("429", "broken answer"):
        with pytest.raises(OSError, match=expected_message):
            csv_feed.fetch(["AA"])


def test_pending_symbols_are_ingested_once_and_failures_are_isolated(
    spark, csv_feed, tmp_path
):
    symbol_lists = make_symbol_lists(
        spark, {"a.csv": ["Symbol", "AA", "aa", "BB", "C^D", "BAD", "NOPE", "1"]}
    )
    registry_df = table(
        spark,
        "source_registry",
        [make_source("one", "a.csv"), make_source("two", "a.csv")],
    )
    saved_df = spark.createDataFrame(
        [("one", "AA"), ("one", "BB"), ("two", "BB")],
        "source_name string, symbol string",
    )
    args = (
        registry_df,
        symbol_lists,
        saved_df,
        csv_feed,
        str(tmp_path / "landing"),
        NO_PAUSES,
    )

    assert collect_sorted_rows(download_pending(*args), "symbol", "bars") == [
        ("AA", 2),
        ("BAD", 0),
        ("C^D", 2),
        ("NOPE", 0),
    ]
    write_text_files(tmp_path / "feed", {"NOPE.csv": FEED_CSV})
    assert collect_sorted_rows(download_pending(*args), "symbol", "bars") == [
        ("BAD", 0),
        ("NOPE", 2),
    ]
    ingested_rows = collect_sorted_rows(
        LandingZone(spark, str(tmp_path / "landing")).bars(), "seq", "symbol"
    )
    assert len(dict(ingested_rows)) == 6
    assert [symbol for _, symbol in ingested_rows[-2:]] == ["NOPE", "NOPE"]


def test_failed_chunk_is_retried_per_symbol_with_exponential_backoff(monkeypatch):
    class FlakyFeed:
        failures = {"AA": 2, "BB": 99}

        def fetch(self, symbols):
            self.failures[symbols[0]] -= 1
            if self.failures[symbols[0]] >= 0:
                raise TimeoutError("no answer")
            return pa.Table.from_pylist(
                [{"symbol": symbols[0], "bar_ts": datetime(2025, 1, 1)}],
                RESPONSE_SCHEMA,
            )

    delays = []
    monkeypatch.setattr(download.time, "sleep", delays.append)
    rows = download.fetch_chunk(
        ["AA", "BB"], FlakyFeed(), RateLimitPolicy(retry_pause_seconds=1)
    ).to_pylist()
    assert [(row["symbol"], row["retries"], row["problem"]) for row in rows] == [
        ("AA", 2, None),
        ("BB", 3, "TimeoutError: no answer"),
    ]
    assert delays == [1, 2, 1, 2, 4]
