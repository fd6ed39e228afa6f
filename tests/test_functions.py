"""Table-driven tests for the row-level SQL expressions. Malformed inputs are synthetic."""

import csv
import io
from datetime import date
from fractions import Fraction
from random import Random

import pytest

from candlemill.functions import cells, scores, text, tickers


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        ).coalesce(1)
        assert {
            value: result for value, result in df.selectExpr("x", expression).collect()
        } == cases

    return assert_expression


def test_tickers_are_normalized(check):
    cases = {
        " TICKER: msft ": "MSFT",
        "symbol:brk.a": "BRK.A",
        "TICKER:SYMBOL:X": "SYMBOL:X",
        "TICKER :X": "TICKER:X",
        "\u3000q z\t": "QZ",
        "ß": "SS",
        None: "",
    }
    check(tickers.clean_ticker("x"), cases)


def test_ticker_format_validation(check):
    valid = ["A", "ABCDE", "BRK.A", "ABCD.EF", "BRK-A", "ABCDE^F"]
    invalid = [
        "",
        "123",
        "A1",
        "TOOLONG",
        "@#$",
        "ABCDE.F",
        "BRK.ABC",
        "BRK-AB",
        "É",
        "AB\n",
        "ab",
    ]
    check(
        tickers.is_valid_ticker("x"),
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_ticker_column_is_detected_by_priority_not_header_order(check):
    cases = {
        "SYMBOL,Ticker,symbol": "symbol",
        "Name,TICKER": "TICKER",
        "Code,tIcker": None,
    }
    check(tickers.detect_ticker_column("split(x, ',')"), cases)


def test_split_lines_strips_line_endings_and_bom(check):
    check(
        cells.split_lines("x"),
        {"\ufeffa\r\n\r\nb\n \nc": ["a", "b", " ", "c"], "": [], "\n\r\n": []},
    )


def test_split_csv_line_preserves_commas_and_quotes_in_quoted_fields(check):
    long_field = "word, " * 20_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5" disk, x ': ['5" disk', " x "],
        f'"{long_field}",z': [long_field, "z"],
    }
    check(cells.split_csv_line("x"), cases)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_csv_line_round_trips_csv_writer_output(check, quoting):
    rng = Random(2)
    rows = [
        ["".join(rng.choices('a ,"\\é\t', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    check(
        cells.split_csv_line("x"),
        dict(zip(buffer.getvalue().splitlines(), rows, strict=True)),
    )


def test_number_parsing_accepts_only_finite_decimals(check):
    valid = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "3e-9": 3e-9,
    }
    invalid = [
        "",
        " ",
        "-",
        ".",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1,5",
        "1.2.3",
        "\t1",
        None,
    ]
    check(cells.as_number("x"), {**valid, **dict.fromkeys(invalid)})


def test_integer_parsing_preserves_64_bit_precision(check):
    cases = {
        "12": 12,
        " 12.0 ": 12,
        "-1e2": -100,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.5": None,
        "x": None,
    }
    check(cells.as_integer("x"), cases)


def test_date_parsing_ignores_time_and_timezone_suffix(check):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:00:00-05:00", "2024-02-29T00:00Z"],
        date(2024, 2, 29),
    )
    invalid = ["2023-02-29", "2024-2-9", "2024", " 2024-02-29", "0000-01-01"]
    check(cells.as_date("x"), {**valid, **dict.fromkeys(invalid)})


def test_title_case_capitalizes_after_any_non_letter(check):
    check(
        text.title_case("x"),
        {"gate.io": "Gate.Io", "x9trade": "X9Trade", "ALPHA": "Alpha", "9a-b": "9A-B"},
    )


def test_stem_drops_only_the_last_extension(check):
    check(
        text.file_stem("x"),
        {"a.b/BRK.A.csv": "BRK.A", "A B%20+.csv": "A B%20+", "a.b/plain": "plain"},
    )


def test_ratios_round_half_up(check):
    cases = {
        x: int(Fraction(x, 4000) * 100 + Fraction(1, 2)) / 100
        for x in range(0, 12000, 20)
    }
    check(scores.rounded_ratio("x", "4000", 2), cases, "bigint")


def test_tier_lower_bounds_are_inclusive(check):
    check(
        scores.completeness_tier("x", "1000"),
        {950: "high", 949: "medium", 800: "medium", 799: "low", 0: "low"},
        "bigint",
    )


def test_review_score_penalizes_short_histories_and_is_clamped_at_zero(check):
    check(
        scores.review_score("x", "0", "6 * x", "0"),
        {101: 100.0, 100: 100.0, 99: 99.5, 1: 50.5},
        "bigint",
    )
    check(scores.review_score("100", "x", "600", "2"), {60: 70.0, 500: 0.0}, "bigint")
