"""Tests that larger inputs increase the task count while task size stays bounded."""

import pyarrow.parquet as pq
import pytest

from candlemill import session
from candlemill.plans.bars import bars_dedupe
from tests import building

SYMBOLS = [first + second for first in "ABCDEFGHIJ" for second in "KLMNOPQRST"]
NUM_DAYS = 20
NUM_BARS = len(SYMBOLS) * NUM_DAYS


@pytest.fixture
def folder(spark, like_a_cluster, monkeypatch, tmp_path_factory):
    """Write input tables whose feed has 20 times the target rows per task, and return their folder."""
    monkeypatch.setattr(session, "TASK_ROWS", NUM_BARS // 20, raising=False)
    rows = [
        row for symbol in SYMBOLS for row in building.make_history(symbol, NUM_DAYS)
    ]
    feed_bars = [{"seq": seq, **row} for seq, row in enumerate(rows)]
    return building.write_tables(
        tmp_path_factory.mktemp("tables"), {"feed_bars": feed_bars}
    )


@pytest.fixture
def feed(spark, folder):
    return spark.read.parquet(f"{folder}/feed_bars.parquet")


@pytest.fixture
def lists(spark):
    return building.make_symbol_lists(spark, {"data/all.csv": ["Symbol", *SYMBOLS]})


def assert_written_by_small_tasks(bars_df):
    row_counts = [
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in bars_df.inputFiles()
    ]
    assert sum(row_counts) == NUM_BARS and max(row_counts) <= NUM_BARS // 6


def test_bounded_tasks_only_lowers_partition_sizes_and_restores_config(spark, feed):
    keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    with session.temporarily(spark, dict(zip(keys, ["1GB", "64k"], strict=True))):
        with session.bounded_tasks(feed):
            assert [spark.conf.get(key) for key in keys] == [
                str(session.TASK_BYTES),
                "64k",
            ]
        assert [
            spark.conf.get(key) for key in [*keys, "spark.sql.shuffle.partitions"]
        ] == ["1GB", "64k", "4"]


def test_bars_dedupe_limits_rows_per_task(spark, folder):
    assert_written_by_small_tasks(bars_dedupe(spark, folder))
