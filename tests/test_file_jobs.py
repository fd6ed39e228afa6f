"""Tests for the output of the price file jobs. Malformed files are synthetic."""

import csv
import statistics
from functools import partial

import pytest

from candlemill.jobs.files import (
    UnifiedStore,
    audit_folder,
    list_current_files,
    export_crypto_files,
    enrich_files,
    review_files,
    standardize_crypto,
    unify_files,
)
from candlemill.stamp import LineageMetadata
from tests.building import LINEAGE, day, read_folder_contents, make_text_files
from tests.comparing import assert_same_rows, collect_sorted_rows

STOCK_CSV = 'Note,Date,Open,High,Low,Close,Volume\r\n"a, b",2025-01-02,1,2,1,2,5\r\n,2025-01-01,1,2,1,NA,junk\r\n'
CRYPTO_CSV = "date,close,Volume BTC,Volume USD\n2025-01-01,1.5,2,3\n,9,9,9\n2025-01-02 00:00:00,2e-9,4,5\n"


def export_name(exchange, pair):
    return f"historical_price_data_daily_{exchange}_{pair}.csv"


@pytest.mark.parametrize("text", ["2025-6-1", "2025-02-30", "01/06/2025", ""])
def test_invalid_download_date_is_rejected(text):
    with pytest.raises(ValueError, match="is not a"):
        LineageMetadata.on("2025-06-01", text)


def test_enriched_files_keep_every_original_column(spark, tmp_path):
    files = {
        "etf_data/A+B %.csv": STOCK_CSV,
        "etf_data/thin.csv": "Date,Close\n2025-01-01,1\n",
        "x/y/deep.csv": STOCK_CSV,
    }
    result = enrich_files(
        make_text_files(spark, files),
        str(tmp_path),
        LineageMetadata.on("2025-06-01", "2025-05-30", "v1"),
    )
    metadata = "A+B %,etf_list,2025-05-30,2025-06-01,2025-01-01,2025-01-02,2,90.0,v1"
    assert read_folder_contents(result.run.path("files")) == {
        "etf_data/A+B %.csv": (
            "symbol,source,download_date,transform_date,data_start_date,data_end_date,record_count,"
            "data_quality_score,feed_version,Note,Date,Open,High,Low,Close,Volume\n"
            f'{metadata},"a, b",2025-01-02,1,2,1,2,5\n{metadata},,2025-01-01,1,2,1,NA,junk\n'
        )
    }
    assert collect_sorted_rows(result.report, "status", "tier") == [
        ("missing_columns", None),
        ("ok", "medium"),
    ]
    assert collect_sorted_rows(
        result.summary.filter("is_total"), "total_files", "successful", "rows_written"
    ) == [(2, 1, 2)]


def test_standardize_crypto_writes_one_file_per_pair_sorted_by_date_descending(
    spark, tmp_path
):
    files = {
        export_name("gate.io", "BTCUSD"): CRYPTO_CSV,
        export_name("gate.io", "BTCEUR"): CRYPTO_CSV,
        export_name("gate.io", "ETHUSD"): CRYPTO_CSV + "soon,1,1,1\n",
        export_name("gate.io", "XRPUSD"): "",
        "notes.csv": CRYPTO_CSV,
    }
    result = standardize_crypto(make_text_files(spark, files), str(tmp_path), LINEAGE)
    output_files = read_folder_contents(result.run.path("files"))
    assert sorted(output_files) == ["BTCEUR_gate.io.csv", "BTCUSD_gate.io.csv"]
    metadata = "BTC,Gate.Io,BTCUSD,Gate.Io Exchange,2025-06-01"
    assert output_files["BTCUSD_gate.io.csv"].splitlines() == [
        "Date,Close,Volume,Symbol,Exchange,Trading_Pair,Data_Source,Download_Date",
        f"2025-01-02,2.0E-9,5,{metadata}",
        f"2025-01-01,1.5,3,{metadata}",
        f",9,9,{metadata}",
    ]
    assert collect_sorted_rows(result.summary) == [(5, 2, 3, 1, 1, 1, 40.0, 6, 1, 1)]


def test_crypto_trial_run_processes_first_five_files(spark, tmp_path):
    files_df = make_text_files(
        spark,
        {export_name("alpha", f"{letter}USD"): CRYPTO_CSV for letter in "GFEDCBA"},
    )
    result = standardize_crypto(files_df, str(tmp_path), LINEAGE, trial=True)
    assert collect_sorted_rows(result.report, "symbol") == [
        (letter,) for letter in "ABCDE"
    ]


@pytest.mark.parametrize(
    ("table", "convert"),
    [
        ("stock_files", partial(enrich_files, stamp=LINEAGE, tree="output")),
        ("crypto_files", partial(standardize_crypto, stamp=LINEAGE)),
        ("staged_files", unify_files),
    ],
)
def test_conversion_reads_each_file_once(spark, awkward, tmp_path, table, convert):
    files_df = awkward.read(table)
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    result = convert(files_df.mapInArrow(count_reads, files_df.schema), str(tmp_path))
    assert (
        collect_sorted_rows(result.rows)
        and collect_sorted_rows(result.report)
        and collect_sorted_rows(result.summary)
    )
    assert read_count.value == files_df.count()


def test_unify_overwrites_previous_output_unless_appending(spark, tmp_path):
    def run_unify(*file_names, **options):
        return unify_files(
            make_text_files(spark, dict.fromkeys(file_names, STOCK_CSV)),
            str(tmp_path),
            **options,
        )

    run_unify("old.csv")
    overwrite_result = run_unify("a.csv", "b.csv")
    append_result = run_unify("b.csv", append=True, asset_type="crypto")
    assert collect_sorted_rows(list_current_files(spark, str(tmp_path))) == [
        ("unified_a.csv", overwrite_result.run.path("files")),
        ("unified_b.csv", append_result.run.path("files")),
    ]
    assert collect_sorted_rows(
        append_result.summary, "stock_files", "crypto_files"
    ) == [(0, 1)]
    with pytest.raises(ValueError, match="asset type"):
        run_unify("a.csv", asset_type="bond")


def test_appended_file_replaces_only_its_own_rows_in_store(spark, tmp_path):
    store = UnifiedStore(spark, str(tmp_path))
    crypto_file = export_name("alpha", "BTCUSD")
    store.load_stocks(make_text_files(spark, {"s/GONE.csv": STOCK_CSV}), LINEAGE)
    store.load_stocks(
        make_text_files(
            spark,
            {"s/A.csv": STOCK_CSV, "s/B.csv": STOCK_CSV + ",soon\n", "s/C.csv": ""},
        ),
        LINEAGE,
    )
    store.load_crypto(
        make_text_files(spark, {crypto_file: CRYPTO_CSV, "notes.csv": CRYPTO_CSV}),
        LINEAGE,
        append=True,
    )
    store.load_crypto(
        make_text_files(spark, {crypto_file: CRYPTO_CSV + "2025-01-03,1,1,1\n"}),
        LINEAGE,
        append=True,
    )
    assert collect_sorted_rows(store.read().groupBy("symbol").count()) == [
        ("A", 2),
        ("BTC", 4),
    ]
    assert collect_sorted_rows(store.failures.read()) == [
        ("notes.csv", "standardize", "bad_name"),
        ("s/B.csv", "unify", "bad_date"),
        ("s/C.csv", "enrich", "missing_columns"),
    ]


def test_review_exports_one_row_per_file(spark, tmp_path):
    legacy_csv = (
        "Price,a,b,c,d,e,f\nTicker,OLD,OLD,OLD,OLD,OLD,OLD\n2025-01-01,1,2,1,2,2,5\n"
    )
    files_df = make_text_files(
        spark, {"A.csv": STOCK_CSV, "OLD.csv": legacy_csv, "bad.csv": "\x00\x01"}
    )
    review_files(files_df, str(tmp_path), day(31))
    parts = [
        path.read_text().splitlines()
        for path in tmp_path.glob("run=*/reviews.csv/*.csv")
    ]
    rows_by_ticker = {
        row["ticker"]: row for lines in parts for row in csv.DictReader(lines)
    }
    columns = ("error", "quality_score", "has_recent_data")
    assert {
        ticker: tuple(row[column] for column in columns)
        for ticker, row in rows_by_ticker.items()
    } == {
        "A": ("", "11.0", "true"),
        "OLD": ("", "50.5", "false"),
        "bad": ("No valid data rows found", "0.0", ""),
    }


def test_reloading_repaired_file_clears_failure_without_duplicating_rows(
    spark, tmp_path
):
    store = UnifiedStore(spark, str(tmp_path))
    counts_per_load = []
    for text in (CRYPTO_CSV, "", "", CRYPTO_CSV):
        store.load_crypto(
            make_text_files(spark, {export_name("alpha", "BTCUSD"): text}),
            LINEAGE,
            append=True,
        )
        counts_per_load.append((store.read().count(), store.failures.read().count()))
    assert counts_per_load == [(3, 0), (0, 1), (0, 1), (3, 0)]


def test_exported_file_names_include_pair_only_on_collision(spark, tmp_path):
    files = {
        export_name("x", "BTCUSD"): CRYPTO_CSV,
        export_name("x", "BTCEUR"): "close\n2\n7\n",
        "notes.csv": CRYPTO_CSV,
    }
    files[export_name("a,b", "ETHUSD")] = "Date,Open\n2025-01-01,junk\n"
    lines_df = export_crypto_files(
        make_text_files(spark, files), str(tmp_path), LINEAGE
    )
    assert collect_sorted_rows(
        lines_df, "output_name", "line_no", "row_no", "date"
    ) == [
        ("BTC_x_BTCEUR.csv", 1, 1, None),
        ("BTC_x_BTCEUR.csv", 2, 2, None),
        ("BTC_x_BTCUSD.csv", 1, 3, day(1)),
        ("BTC_x_BTCUSD.csv", 2, 1, day(0)),
        ("BTC_x_BTCUSD.csv", 3, 2, None),
        ("ETH_a,b.csv", 1, 1, day(0)),
    ]
    assert collect_sorted_rows(
        lines_df.filter("output_name LIKE 'ETH%'"), "header_line", "csv_line"
    ) == [
        (
            "Date,Open,Symbol,Exchange,Trading_Pair,Data_Source,Download_Date",
            '2025-01-01,,ETH,"A,B",ETHUSD,"A,B Exchange",2025-06-01',
        )
    ]


def test_audit_matches_hand_computed_metrics_and_ranks(spark, tmp_path):
    lines = [
        "2025-01-04,1,9,1,6,0",
        "2025-01-01,5,4,3,2,10",
        "2025-01-02,1,9,1,,0",
        "2025-01-03,1,9,1,4,30",
        "?,1",
    ]
    files = {
        "A.csv": "\n".join(["Date,Open,High,Low,Close,Volume", *lines]),
        "B.csv": STOCK_CSV,
        "bad.csv": "",
    }
    profiles_df, summary_df = audit_folder(
        make_text_files(spark, files), str(tmp_path), day(31)
    )
    price_stats = (4.0, 2.0, 4.0)
    return_stats = (statistics.stdev([1, 0.5]), 0.5, 1.0)
    volume_stats = (0.0, 30.0, 10.0, 5.0, 2)
    ohlc_violations = (0, 1, 0, 0, 1)
    assert_same_rows(
        collect_sorted_rows(profiles_df.filter("ticker = 'A'")),
        [
            (
                "A.csv",
                "A",
                4,
                32.0,
                1,
                ["Adj Close"],
                [],
                *price_stats,
                *return_stats,
                *volume_stats,
                *ohlc_violations,
            )
        ],
    )
    assert collect_sorted_rows(
        profiles_df.filter("quality_rank = 2"), "extra_columns", "std_price"
    ) == [(["Note"], None)]
    assert collect_sorted_rows(summary_df, "total_files", "error_files") == [(3, 1)]
