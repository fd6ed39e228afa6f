"""Tests for validation, deduplication and gap filling of raw bars."""

import math
from datetime import datetime

from candlemill.jobs.feed import clean_feed, merge_feed_responses
from candlemill.layout import OHLCV, VALUE_COLUMNS
from candlemill.operators import cleaning
from candlemill.operators.history import find_gaps, filter_date_range
from candlemill.operators.outliers import find_scale_errors
from candlemill.operators.statistics import daily_returns
from tests import brute_force
from tests.building import make_bar, day, feed, make_history
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_cleaning_matches_brute_force(awkward, awkward_folder):
    expected = [
        (symbol, row["date"], *(row[column] for column in VALUE_COLUMNS))
        for symbol, rows in brute_force.read_feed_by_symbol(awkward_folder).items()
        for row in brute_force.cleaned(rows)
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(
            cleaning.clean_bars(awkward.read("feed_bars")),
            "symbol",
            "date",
            *VALUE_COLUMNS
        ),
        expected,
    )


def test_rejected_symbols_report_first_failed_check(spark, tmp_path):
    rows = [
        *make_history("NINE", 9, close=None),
        *make_history("TEN", 10),
        *make_history("TWICE", 5) * 2,
        *make_history("NAN", close=math.nan),
        *make_history("NOADJ", adj_close=None),
        *[make_bar("THREE", n, volume=None if n < 3 else 1) for n in range(12)],
        *[make_bar("FOUR", n, volume=None if n < 4 else 1) for n in range(12)],
        make_bar("HOLLOW", 0, **dict.fromkeys(OHLCV)),
        *[make_bar("HOLLOW", 0)] * 10,
    ]
    bars_df, rejected_df = clean_feed(feed(spark, rows), str(tmp_path))
    assert collect_sorted_rows(rejected_df) == [
        ("FOUR", "volume_null", 12),
        ("HOLLOW", "no_rows_left", 11),
        ("NAN", "all_null_column", 12),
        ("NINE", "too_few_rows", 9),
    ]
    assert collect_sorted_rows(bars_df.groupBy("symbol").count()) == [
        ("NOADJ", 12),
        ("TEN", 10),
        ("THREE", 12),
        ("TWICE", 5),
    ]


def test_forward_and_backward_fill_are_limited_to_three_rows(spark):
    closes = [1.0, None, None, None, None, None, 7.0]
    daily_df = cleaning.daily_bars(
        feed(
            spark,
            [make_bar("A", 10 * n, close=close) for n, close in enumerate(closes)],
        )
    )

    def get_filled_closes(causal):
        return [
            close
            for _, close in collect_sorted_rows(
                cleaning.fill_gaps(daily_df, causal=causal), "date", "close"
            )
        ]

    assert get_filled_closes(causal=True) == [1.0, 1.0, 1.0, 1.0, None, None, 7.0]
    assert get_filled_closes(causal=False) == [1.0, None, None, 7.0, 7.0, 7.0, 7.0]


def test_deduplication_keeps_first_ingested_row_including_nulls(spark):
    rows = [
        make_bar("A", 0, close=None),
        make_bar("A", 0, bar_ts=datetime(2025, 1, 1, 23, 59)),
        make_bar("A", 1, open=math.inf),
        make_bar("A", 1, open=None),
    ]
    report_df = cleaning.dedupe_report(feed(spark, rows))
    assert collect_sorted_rows(
        report_df, "date", "seq", "close", "collapsed_rows", "conflicting"
    ) == [
        (day(0), 0, None, 1, True),
        (day(1), 2, 11.0, 1, False),
    ]


def test_merging_deduplicated_batches_matches_full_deduplication(awkward):
    feed_df = awkward.read("feed_bars")
    batches_df = cleaning.deduplicate_feed(feed_df.filter("seq % 2 = 0")).union(
        cleaning.deduplicate_feed(feed_df.filter("seq % 2 = 1"))
    )
    assert collect_sorted_rows(cleaning.merge_days(batches_df)) == collect_sorted_rows(
        cleaning.deduplicate_feed(feed_df)
    )


def test_adjacent_date_ranges_have_no_overlap_or_gap(spark):
    feed_df = feed(
        spark,
        [
            make_bar("A", 0),
            make_bar("A", 0, bar_ts=datetime(2025, 1, 1, 23, 59, 59)),
            make_bar("A", 1),
        ],
    )
    assert collect_sorted_rows(filter_date_range(feed_df, end=day(1)), "seq") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(filter_date_range(feed_df, start=day(1)), "seq") == [
        (2,)
    ]


def test_gaps_count_only_trading_days(spark):
    rows = [
        *(make_bar("A", n) for n in (0, 1, 5, 9)),
        make_bar("B", 0),
        make_bar("B", 9),
        make_bar("C", 7, **dict.fromkeys(OHLCV)),
    ]
    assert collect_sorted_rows(find_gaps(feed(spark, rows))) == [
        ("B", day(0), day(9), 2)
    ]


def test_fallback_is_used_only_when_primary_is_short_and_fallback_is_longer(
    spark, tmp_path
):
    primary_rows = [
        *make_history("TIE", 5),
        *make_history("SHORT", 99),
        *make_history("ENOUGH", 100),
    ]
    fallback_rows = [
        *make_history("TIE", 5),
        *make_history("SHORT", 100),
        *make_history("ENOUGH", 150),
        *make_history("NEW", 1),
    ]
    _, merged_df = merge_feed_responses(
        feed(spark, primary_rows),
        feed(spark, [{**row, "volume": 2} for row in fallback_rows]),
        str(tmp_path),
    )
    assert collect_sorted_rows(merged_df.groupBy("symbol", "volume").count()) == [
        ("ENOUGH", 100, 100),
        ("NEW", 2, 1),
        ("SHORT", 2, 100),
        ("TIE", 100, 5),
    ]


def test_scale_errors_include_decimal_shifts_but_not_splits_or_price_jumps(spark):
    closes = [50.0, 5100.0, None, 52.0, 5.2, 5.3, 21.0, 5.4, 0.055, 5.6]
    bars_df = cleaning.daily_bars(
        feed(spark, [make_bar("A", n, close=close) for n, close in enumerate(closes)])
    )
    actual = collect_sorted_rows(
        find_scale_errors(bars_df), "date", "power_of_ten", "repaired_close"
    )
    assert_same_rows(actual, [(day(1), 2, 51.0), (day(8), -2, 5.5)])


def test_returns_skip_null_closes_and_never_divide_by_zero(spark):
    bars_df = cleaning.daily_bars(
        feed(
            spark,
            [
                make_bar("A", n, close=close)
                for n, close in enumerate([0.0, 2.0, None, 4.0])
            ],
        )
    )
    assert [
        row[1]
        for row in collect_sorted_rows(daily_returns(bars_df), "date", "daily_return")
    ] == [None, None, 1.0]
    assert [
        row[1]
        for row in collect_sorted_rows(
            daily_returns(bars_df, True), "date", "daily_return"
        )
    ] == [-1.0, -0.5, None]
