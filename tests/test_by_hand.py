"""Tests for reports on small inputs with hand-computed expected results."""

import statistics

from candlemill.operators import series, wide_frames
from candlemill.plans import files, lists, store
from candlemill.plans.snapshot import RAW_LIST_FOLDER
from candlemill.plans.statistics import return_outliers_clipped
from tests.building import (
    make_bar,
    day,
    make_history,
    make_list_rows,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_list_tables(lines_by_path):
    return dict(
        zip(("list_files", "list_lines"), make_list_rows(lines_by_path), strict=True)
    )


def make_stored_bar(data_source, symbol, day_offset, **overrides):
    metadata = {
        "data_source": data_source,
        "line_no": 100 - day_offset,
        "bar_date": day(day_offset),
        "download_date": day(50),
    }
    return {**make_bar(symbol, day_offset, **overrides), **metadata}


def test_reconciliation_assigns_each_day_to_one_category(spark, tmp_path):
    stored_rows = [make_stored_bar("s", "A", day_offset) for day_offset in (1, 2, 3, 4)]
    feed_rows = [
        make_bar("A", 0),
        make_bar("A", 1),
        make_bar("A", 2, close=1.0),
        make_bar("A", 3, adj_close=1.0),
        make_bar("A", 5),
        make_bar("A", 6),
    ]
    folder = write_tables(
        tmp_path,
        {
            "stored_bars": stored_rows,
            "feed_bars": [{**row, "seq": 1} for row in feed_rows],
        },
    )
    assert collect_sorted_rows(store.store_reconcile(spark, folder)) == [
        ("s", "A", 1, 1, 1, 1, 2, 1)
    ]


def test_list_overlap_uses_cleaned_symbols(spark, tmp_path):
    lines_by_path = {
        "data/a.csv": ["Symbol", "A", " b", "B", "1"],
        "data/b.csv": ["Ticker", "B", "C", "D", "1"],
    }
    folder = write_tables(
        tmp_path, make_list_tables({**lines_by_path, "data/c.csv": ["Symbol", "Z"]})
    )
    assert collect_sorted_rows(lists.list_overlap(spark, folder)) == [
        ("data/a.csv", "data/b.csv", 2, 3, 1, 0.25)
    ]


def test_universe_coverage_counts_symbols_at_each_funnel_stage(spark, tmp_path):
    rows = [
        *make_history("OLD"),
        *make_history("NEW"),
        make_bar("NEW", 140),
        *make_history("FEW", 3),
    ]
    list_lines = [
        "Symbol,Exchange",
        *(f"{symbol},North" for symbol in ("OLD", "NEW", "FEW", "NONE", "123")),
    ]
    tables = make_list_tables({f"{RAW_LIST_FOLDER}/all.csv": list_lines})
    folder = write_tables(
        tmp_path,
        {**tables, "feed_bars": [{**row, "seq": seq} for seq, row in enumerate(rows)]},
    )
    assert collect_sorted_rows(lists.universe_coverage(spark, folder)) == [
        ("North", 5, 4, 3, 2, 1, 25, day(0))
    ]


def test_exchanges_are_compared_on_overlapping_dates(spark, tmp_path):
    csv_by_exchange = {
        "a": "date,close\n2025-01-01,100\n2025-01-02,7\n",
        "b": "date,close\n2025-01-01,125\n",
    }
    exports = [
        {
            "file_name": f"historical_price_data_daily_{exchange}_BTCUSD.csv",
            "file_text": text,
        }
        for exchange, text in csv_by_exchange.items()
    ]
    agreement_df = files.crypto_exchange_agreement(
        spark, write_tables(tmp_path, {"crypto_files": exports})
    )
    assert collect_sorted_rows(agreement_df) == [
        ("BTCUSD", day(0), 2, 100.0, 125.0, 25.0, "A", "B")
    ]


def test_masked_outlier_is_clipped_in_second_iteration(spark, tmp_path):
    closes = [1.0] * 29 + [2.0, 2000.0]
    rows = [
        make_bar("A", day_offset, close=close, seq=day_offset)
        for day_offset, close in enumerate(closes)
    ]
    clipped_df = return_outliers_clipped(
        spark, write_tables(tmp_path, {"feed_bars": rows})
    )
    assert collect_sorted_rows(clipped_df) == [("A", 30, 2, 2, 0.0, 0.0)]


def test_weekly_resample_spans_year_boundary_and_skips_null_prices(spark):
    rows = [
        make_bar("A", -1, open=None, volume=2**62),
        make_bar("A", 0, high=20.0, volume=2**62),
        make_bar("A", 1, close=None),
    ]
    bars_df = table(spark, "feed_bars", rows).selectExpr("*", "date(bar_ts) AS date")
    weekly_df = series.resample(bars_df).filter("period = 'week'")
    assert collect_sorted_rows(weekly_df) == [
        ("A", "week", day(-2), day(-1), day(1), 3, 10.0, 20.0, 9.0, 11.0, 10.5, None)
    ]


def test_rolling_metrics_are_null_until_window_is_full(spark):
    rows = [
        make_bar("A", day_offset, close=8.0, adj_close=[2.0, 4.0][day_offset % 2])
        for day_offset in range(51)
    ]
    bars_df = table(
        spark, "feed_bars", [*rows, make_bar("A", 60, close=0.0)]
    ).selectExpr("*", "date(bar_ts) AS date")
    actual = collect_sorted_rows(series.backtest_series(bars_df))
    expected_last_row = (
        "A",
        day(50),
        2.5,
        3.0,
        2.25,
        2.0,
        -0.5,
        3.0,
        None,
        statistics.stdev([1, -0.5] * 10),
        -0.5,
    )
    assert_same_rows(actual[-1:], [expected_last_row])
    assert [sum(row[column] is None for row in actual) for column in (6, 7, 9)] == [
        1,
        49,
        20,
    ]


def test_wide_to_long_keeps_requested_tickers_and_uses_first_duplicate_column(spark):
    header = [
        ("B", "Close"),
        ("A", "Open"),
        ("C", "Close"),
        ("A", "Close"),
        ("A", "Open"),
    ]
    wide_frame = {
        "frame_id": 1,
        "requested": ["A", None, "B", "A", "D"],
        "frame_columns": [
            {"ticker": ticker, "field": field} for ticker, field in header
        ],
        "frame_rows": [
            {"bar_ts": make_bar("A", 0)["bar_ts"], "cells": [1.0, 2.0, 3.0, 4.0, 5.0]}
        ],
    }
    long_df = wide_frames.wide_to_long(table(spark, "bulk_frames", [wide_frame]))
    assert collect_sorted_rows(long_df, "symbol", "open", "close") == [
        ("A", 2.0, 4.0),
        ("B", None, 1.0),
    ]
