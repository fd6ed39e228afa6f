"""Tests for the streaming cleaner's shuffle count and state compaction."""

from candlemill.operators import cleaning
from candlemill.streaming.bars import HistoryCleaner
from tests.building import feed, make_history


def test_stored_days_are_merged_and_validated_in_one_shuffle(spark, tmp_path, capsys):
    job = HistoryCleaner(spark, str(tmp_path))
    job.days.append(cleaning.deduplicate_feed(feed(spark, make_history("A"))))
    cleaning.validate_days(cleaning.merge_days(job.days.read())).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_compaction_merges_duplicates_into_one_row_per_day(spark, tmp_path):
    job = HistoryCleaner(spark, str(tmp_path))
    for _ in range(3):
        job.days.append(cleaning.deduplicate_feed(feed(spark, make_history("A"))))
    job.days.compact()
    assert [row.raw_rows for row in job.days.read().collect()] == [3] * 12
