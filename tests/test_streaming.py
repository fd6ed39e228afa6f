"""Tests for how streaming jobs handle late data, duplicates, restarts and crashes."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from candlemill.layout import VALUE_COLUMNS
from candlemill.plans import streams
from candlemill.sinks.runs import Run
from candlemill.streaming.bars import (
    BarAppender,
    HistoryCleaner,
    ProgressMonitor,
    StoreUpdater,
)
from candlemill.streaming.files import CryptoFolderStandardizer
from tests import brute_force
from tests.building import (
    LINEAGE,
    make_bar,
    day,
    feed,
    make_history,
    table,
    write_text_files,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows, numbered from ``seq``, to the landing folder and runs a job on pending input."""

    def write_and_process(job, rows, seq=0):
        if rows:
            batch_df = feed(
                spark, [{**row, "seq": seq + index} for index, row in enumerate(rows)]
            )
            batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        job.catch_up(str(tmp_path / "landing"))

    return write_and_process


def test_stream_ingest_writes_one_feed_row_per_symbol_and_date(spark, awkward_folder):
    candidates = {
        (
            symbol,
            row["date"],
            row["seq"],
            *(row[name] for name in VALUE_COLUMNS),
            "stock",
            LINEAGE.download_date,
        )
        for symbol, rows in brute_force.read_feed_by_symbol(awkward_folder).items()
        for row in rows
    }
    written_rows = collect_sorted_rows(streams.stream_ingest(spark, awkward_folder))
    assert set(written_rows) <= candidates
    assert [row[:2] for row in written_rows] == sorted({row[:2] for row in candidates})


def test_appender_drops_late_duplicates_and_writes_nothing_without_new_input(
    spark, root, deliver, tmp_path
):
    deliver(BarAppender(spark, root, LINEAGE), [make_bar("A", 0), make_bar("A", 9000)])
    deliver(
        BarAppender(spark, root, LINEAGE),
        [make_bar("A", 0, close=99.0), make_bar("A", -9000)],
        seq=10,
    )
    files_before = sorted(tmp_path.glob("job/**/*.parquet"))
    deliver(BarAppender(spark, root, LINEAGE), [])
    assert sorted(tmp_path.glob("job/**/*.parquet")) == files_before
    bars_df = BarAppender(spark, root, LINEAGE).read()
    assert collect_sorted_rows(bars_df, "date", "seq") == [
        (day(-9000), 11),
        (day(0), 0),
        (day(9000), 1),
    ]


def test_late_stale_record_does_not_overwrite_newer_revision(spark, root, deliver):
    stored_row = {
        "data_source": "s",
        "symbol": "A",
        "close": 1.0,
        "volume": 1,
        "download_date": day(0),
    }
    job = StoreUpdater(spark, root)
    job.set_up(
        table(
            spark,
            "stored_bars",
            [{**stored_row, "line_no": n, "bar_date": day(n)} for n in (0, 1)],
        )
    )
    deliver(
        job,
        [make_bar("A", 0, close=2.0), make_bar("A", 1, volume=None), make_bar("B", 0)],
    )
    deliver(
        job,
        [make_bar("A", n, close=3.0, fetched_at=datetime(2025, 1, 1)) for n in (0, 2)],
        seq=10,
    )
    assert collect_sorted_rows(job.read(), "date", "close", "seq") == [
        (day(0), 2.0, 0),
        (day(1), 1.0, None),
        (day(2), 3.0, 11),
    ]


def test_history_cleaner_revalidates_symbol_as_rows_arrive(spark, root, deliver):
    job = HistoryCleaner(spark, root)

    def collect_outputs():
        return collect_sorted_rows(
            job.read().select("close", "record_count").distinct()
        ), collect_sorted_rows(job.rejects.read(), "reason")

    deliver(job, make_history("A", 9), seq=100)
    assert collect_outputs() == ([], [("too_few_rows",)])
    deliver(job, [make_bar("A", 0, close=5.0)], seq=1)
    assert collect_outputs() == ([(5.0, 9), (11.0, 9)], [])
    deliver(job, [make_bar("A", 20, volume=None)], seq=200)
    assert collect_outputs() == ([], [("volume_null",)])


def test_crash_between_writes_does_not_double_count(spark, root, deliver, monkeypatch):
    original_commit = Run.commit

    def fail_on_metrics_commit(run):
        if run.root.endswith("figures"):
            raise ConnectionError("lost before the commit")
        original_commit(run)

    job = ProgressMonitor(spark, root)
    deliver(job, [make_bar("A", 0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "commit", fail_on_metrics_commit)
        deliver(
            job,
            [make_bar("A", 0), make_bar("A", 1, high=1.0), make_bar("B", 0, low=None)],
        )
    assert collect_sorted_rows(job.read()) == [(datetime(2025, 6, 1), 1, 1, 0, 0)]
    deliver(job, [make_bar("A", 0), make_bar("A", 1, high=1.0)])
    assert collect_sorted_rows(job.read()) == [(datetime(2025, 6, 1), 3, 2, 1, 1)]


def test_crypto_exports_are_read_once_using_per_file_headers(spark, root, tmp_path):
    job = CryptoFolderStandardizer(spark, root, LINEAGE)
    name_template = "historical_price_data_daily_{}_BTCUSD.csv"
    landing_dir = tmp_path / "landing"
    job.catch_up(
        write_text_files(
            landing_dir,
            {
                name_template.format("a+b c"): "date,open,close\n2025-01-01,1,2\n",
                "x.csv": "?",
            },
        )
    )
    job.catch_up(
        write_text_files(
            landing_dir, {name_template.format("empty"): "", "_hidden.csv": "?"}
        )
    )
    job.catch_up(
        write_text_files(
            landing_dir, {name_template.format("late"): "Close,Date\n3,2025-01-01\n"}
        )
    )
    assert collect_sorted_rows(job.read(), "exchange", "open", "close") == [
        ("A+B C", 1.0, 2.0),
        ("Late", None, 3.0),
    ]
    expected_failures = [
        ("_hidden.csv", "bad_name"),
        (name_template.format("empty"), "empty"),
        ("x.csv", "bad_name"),
    ]
    assert collect_sorted_rows(job.failures.read()) == expected_failures


def test_progress_monitor_recomputes_only_affected_hours_and_limits_live_runs(
    spark, root, deliver
):
    job = ProgressMonitor(spark, root)
    job.max_runs = 2
    hours = [datetime(2025, 5, 1 + offset) for offset in range(10)]
    deliver(job, [make_bar("A", 0, fetched_at=hour) for hour in hours])
    deliver(
        job,
        [make_bar("B", 0, fetched_at=hour) for hour in (hours[0], hours[-1])],
        seq=10,
    )
    assert spark.read.parquet(job.figures.runs.live()[-1].path("rows")).count() == 2
    for seq in (20, 21):
        deliver(job, [make_bar("C", 0, fetched_at=hours[0])], seq)
        assert max(len(table.runs.live()) for table in (job.received, job.figures)) <= 2
    assert [
        bar_count
        for _, bar_count in collect_sorted_rows(job.read(), "hour_start", "bars")
    ] == [4, *[1] * 8, 2]
