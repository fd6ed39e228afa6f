"""Tests for the jobs that merge and refresh stored price histories."""

from candlemill.jobs import maintenance
from candlemill.operators import stored
from candlemill.plans.snapshot import AS_OF
from tests.building import day
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_merge_feed_is_idempotent(spark, awkward, tmp_path):
    store = maintenance.get_daily_store(spark, str(tmp_path))
    store.replace(stored.stored_days(awkward.read("stored_bars")))
    changes_df = maintenance.merge_feed(store, awkward.read("feed_bars"), AS_OF)
    assert collect_sorted_rows(changes_df.select("action").distinct()) == [
        ("inserted",),
        ("updated",),
    ]
    merged_rows = collect_sorted_rows(store.read())
    assert maintenance.merge_feed(store, awkward.read("feed_bars"), day(200)).isEmpty()
    assert collect_sorted_rows(store.read()) == merged_rows


def test_refresh_stale_retains_replaced_data_as_previous_version(
    spark, awkward, tmp_path
):
    store = maintenance.get_history_store(spark, str(tmp_path))
    original_df = store.replace(awkward.read("stored_bars"))
    report_df = maintenance.refresh_stale(store, awkward.read("feed_bars"), AS_OF)
    assert collect_sorted_rows(report_df.select("action").distinct()) == [
        ("fresh",),
        ("replaced",),
        ("unavailable",),
    ]
    assert_same_rows(
        collect_sorted_rows(store.read(store.version() - 1)),
        collect_sorted_rows(original_df),
    )

    unchanged_df = report_df.filter("action != 'replaced'")
    before_df, after_df = (
        df.join(unchanged_df, stored.HISTORY_KEY, "left_semi")
        for df in (original_df, store.read())
    )
    assert_same_rows(collect_sorted_rows(after_df), collect_sorted_rows(before_df))
