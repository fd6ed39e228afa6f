"""Tests for ingest job output and resume behavior."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from candlemill.jobs.configured import ingest_config, ingest_configs
from candlemill.plans import ingest as ingest_plans
from candlemill.plans.sources_sql import loaded_symbols_sql
from candlemill.sources.settings import Overrides, SettingsError
from tests import brute_force
from tests.building import (
    LINEAGE,
    day,
    feed,
    make_history,
    make_source,
    make_symbol_lists,
    table,
)
from tests.comparing import connect_duckdb, collect_sorted_rows

SYMBOLS = ["AA", "BB", "CC", "DD", "EE", "FF"]
EXPECTED_ROW_COUNTS = [*(("one", symbol, 12) for symbol in SYMBOLS), ("two", "AA", 12)]


@pytest.fixture(scope="module")
def inputs(spark):
    """Return the registry, symbol lists and feed for two readable sources sharing a symbol and three unusable ones."""
    symbol_lists = make_symbol_lists(
        spark,
        {
            "data/one.csv": ["Symbol", *SYMBOLS, "aa", "SHORT", "NOPE", "1"],
            "data/two.csv": ["Symbol", "AA"],
        },
    )
    sources = [
        make_source("one", "data/one.csv"),
        make_source("two", "data/two.csv"),
        make_source("off", "data/two.csv", enabled=False),
        make_source("lost", "data/three.csv"),
        make_source("blind", "data/two.csv", "Ticker"),
    ]
    rows = [row for symbol in SYMBOLS for row in make_history(symbol)] + make_history(
        "SHORT", 3
    )
    return table(spark, "source_registry", sources), symbol_lists, feed(spark, rows)


def test_ingest_config_applies_sources_date_range_and_min_rows(spark, inputs, tmp_path):
    _, symbol_lists, feed_df = inputs
    source_entries = {
        name: {
            "file": f"data/{name}.csv",
            "ticker_column": "Symbol",
            "description": name,
            "output_dir": name,
        }
        for name in ("one", "two")
    }
    config_json = json.dumps(
        {
            "start_date": str(day(2)),
            "min_data_points": 3,
            "data_sources": source_entries,
        }
    )
    with pytest.raises(SettingsError):
        ingest_config(config_json[:-1], symbol_lists, feed_df, str(tmp_path), LINEAGE)
    assert not list(tmp_path.iterdir())

    result = ingest_config(
        config_json,
        symbol_lists,
        feed_df,
        str(tmp_path),
        LINEAGE,
        Overrides(["two"], end_date=day(5)),
    )
    assert collect_sorted_rows(result.bars, "data_source", "date") == [
        ("two", day(2)),
        ("two", day(3)),
        ("two", day(4)),
    ]


def test_ingest_by_config_matches_brute_force(spark, awkward_folder):
    registry_sql = """(VALUES ('wide', 'data/wide, all [1].csv', 'Symbol', true, NULL, NULL),
                          ('north', 'data/Cap Bands.csv', 'Ticker', true, 'Exchange', ['North'])
                  ) AS r(source_name, file_path, ticker_column, enabled, filter_column, filter_values)"""
    source_symbols = (
        connect_duckdb(awkward_folder)
        .sql(f"SELECT source_name, symbol FROM ({loaded_symbols_sql(registry_sql)})")
        .fetchall()
    )
    histories = brute_force.read_feed_by_symbol(awkward_folder)
    configs = {
        "whole.json": (date.min, date.max, 10),
        "window.json": (date(2025, 4, 20), date(2025, 5, 28), 3),
    }
    expected = []
    for config_name, (start, end, min_rows) in configs.items():
        for source_name, symbol in source_symbols:
            rows = brute_force.cleaned(
                [row for row in histories[symbol] if start <= row["date"] < end],
                min_rows,
            )
            date_range = (rows[0]["date"], rows[-1]["date"]) if rows else (None, None)
            expected.append(
                (config_name, source_name, symbol, bool(rows), len(rows), *date_range)
            )
    assert collect_sorted_rows(
        ingest_plans.ingest_by_config(spark, awkward_folder)
    ) == sorted(expected)


def test_ingest_configs_writes_per_config_output_and_skips_stored_symbols_on_rerun(
    awkward, tmp_path
):
    args = (
        awkward.read("config_files"),
        awkward.lists(),
        awkward.read("feed_bars"),
        str(tmp_path),
        LINEAGE,
    )
    first_run = ingest_configs(*args)
    second_run = ingest_configs(*args)
    assert sorted(path.name for path in tmp_path.glob("*.json")) == [
        "whole.json",
        "window.json",
    ]
    assert second_run.bars.isEmpty()
    totals = collect_sorted_rows(
        first_run.summary.filter("is_total"), "config_name", "successful"
    )
    assert totals == collect_sorted_rows(
        second_run.summary.filter("is_total"), "config_name", "already_stored"
    )
    assert len(totals) == 2
