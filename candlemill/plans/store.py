"""Queries that inspect and maintain the price histories stored by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.sql import columns
from candlemill.jobs import maintenance
from candlemill.jobs.symbols import EarliestDates
from candlemill.operators import review, stored
from candlemill.operators.history import earliest_dates
from candlemill.plans.snapshot import AS_OF
from candlemill.sinks.scratch import new_scratch_path
from candlemill.sources.tables import TableReader


def coverage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of expected trading days present in each stored history."""
    return stored.coverage_scores(TableReader(spark, data_dir).read("stored_bars"))


def store_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the staleness of each stored history and count the fresh histories per source."""
    return stored.measure_staleness(
        TableReader(spark, data_dir).read("stored_bars"), AS_OF
    )


def store_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file review metrics (dates, nulls, prices, consistency and score) for each stored history."""
    return review.review_histories(
        stored.stored_days(TableReader(spark, data_dir).read("stored_bars")), AS_OF
    )


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored history against the feed, counting revised, re-adjusted and missing days."""
    reader = TableReader(spark, data_dir)
    return stored.reconcile(reader.read("stored_bars"), reader.read("feed_bars"))


def store_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored bars by symbol and date, and write them to a single table ready for loading."""
    return maintenance.consolidate_sources(
        TableReader(spark, data_dir).read("stored_bars"),
        new_scratch_path(spark, "consolidated"),
    )


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed records into the store and return every row with its merge action."""
    reader = TableReader(spark, data_dir)
    store = maintenance.get_daily_store(spark, new_scratch_path(spark, "daily-store"))
    store.replace(stored.stored_days(reader.read("stored_bars")))
    changes_df = maintenance.merge_feed(store, reader.read("feed_bars"), AS_OF)
    return (
        store.read()
        .join(changes_df.select(*stored.DAY_KEY, "action"), stored.DAY_KEY, "left")
        .fillna({"action": "kept"})
    )


def store_refresh_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace histories more than 30 days out of date and return a before/after comparison of every history."""
    reader = TableReader(spark, data_dir)
    store = maintenance.get_history_store(
        spark, new_scratch_path(spark, "history-store")
    )
    store.replace(reader.read("stored_bars"))
    return maintenance.refresh_stale(store, reader.read("feed_bars"), AS_OF)


def earliest_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's earliest date after upserting from the stored, feed and fallback bars, in that order."""
    reader = TableReader(spark, data_dir)
    date_store = EarliestDates(spark, new_scratch_path(spark, "earliest-dates"))
    date_store.apply(
        "stored",
        reader.read("stored_bars")
        .groupBy("symbol")
        .agg(*columns(earliest_date="min(bar_date)")),
    )
    date_store.apply("feed", earliest_dates(reader.read("feed_bars")))
    date_store.apply("fallback", earliest_dates(reader.read("fallback_bars")))
    return date_store.read()
