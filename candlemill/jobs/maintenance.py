"""Maintenance jobs for saved histories. Each writes only the changes and leaves the previous version readable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.prices import any_column_differs
from candlemill.functions.scores import is_recent
from candlemill.functions.sql import with_columns, sql_literal
from candlemill.layout import VALUE_TYPES, VALUE_COLUMNS
from candlemill.operators import cleaning, stored
from candlemill.operators.stored import DAY_KEY, HISTORY_KEY
from candlemill.sinks.scratch import materialize
from candlemill.sinks.table import Table
from candlemill.sources.tables import STORED_TYPES

DAILY_TYPES = {
    "data_source": "string",
    "symbol": "string",
    "date": "date",
    **VALUE_TYPES,
}


def get_daily_store(spark: SparkSession, root: str) -> Table:
    """Return a table with one bar per source, symbol and date, as produced by ``stored.stored_days``."""
    return Table(spark, root, {**DAILY_TYPES, "download_date": "date"}, DAY_KEY)


def get_history_store(spark: SparkSession, root: str) -> Table:
    """Return a table with one row per line of each saved file, where an upsert replaces an entire history."""
    return Table(spark, root, STORED_TYPES, HISTORY_KEY)


def merge_feed(store: Table, feed: DataFrame, download_date: date) -> DataFrame:
    """Upsert new and revised feed bars into the existing histories of a table from ``get_daily_store``.

    Returns the changed rows with their ``action``. The merge is idempotent.
    """
    current = store.read()
    updates = stored.latest_feed_rows(
        feed, materialize(current.select(*HISTORY_KEY).distinct())
    )
    joined = updates.alias("new").join(current.alias("old"), DAY_KEY, "left")
    changes = joined.filter(
        f"old.download_date IS NULL OR {any_column_differs('new', 'old', VALUE_COLUMNS)}"
    ).selectExpr(
        *DAY_KEY,
        *[f"new.{name}" for name in VALUE_COLUMNS],
        f"{sql_literal(download_date)} AS download_date",
        "IF(old.download_date IS NULL, 'inserted', 'updated') AS action",
    )
    return store.upsert(changes)


def refresh_stale(store: Table, feed: DataFrame, as_of: date) -> DataFrame:
    """Replace stale histories in a table from ``get_history_store`` with cleaned feed data, where available.

    Replaced rows remain available in the store's previous version. Returns each history's statistics before and
    after the refresh, with the latter read back from the store.
    """
    stats_before = materialize(store.summarize(**stored.HISTORY_AGGREGATES))
    stale_keys = stats_before.filter(f"NOT {is_recent('data_end_date', as_of)}").select(
        *HISTORY_KEY
    )
    cleaned = cleaning.accepted_rows(
        cleaning.validate_days(
            cleaning.deduplicate_feed(feed).join(stale_keys, "symbol", "left_semi")
        )
    )
    replacement_rows = with_columns(
        cleaned,
        line_no="bigint(row_number() OVER (PARTITION BY symbol ORDER BY date DESC))",
        bar_date="date",
        download_date=sql_literal(as_of),
    )
    upserted = store.upsert(
        replacement_rows.join(stale_keys, "symbol").select(*STORED_TYPES)
    )

    replaced_keys = upserted.filter("line_no = 1").selectExpr(
        *HISTORY_KEY, "true AS is_replaced"
    )
    stats_after = store.summarize(**stored.HISTORY_AGGREGATES)
    return (
        stats_before.alias("old")
        .join(stats_after.alias("new"), HISTORY_KEY)
        .join(replaced_keys, HISTORY_KEY, "left")
        .selectExpr(
            *HISTORY_KEY,
            f"""CASE WHEN {is_recent("old.data_end_date", as_of)} THEN 'fresh'
                     WHEN is_replaced THEN 'replaced'
                     ELSE 'unavailable' END AS action""",
            "old.record_count AS rows_before",
            "old.data_end_date AS end_before",
            "new.record_count AS rows_after",
            "new.data_end_date AS end_after",
        )
    )


def consolidate_sources(stored_bars: DataFrame, output_root: str) -> DataFrame:
    """Merge all sources into a table with one bar per symbol and date, replacing the table's previous version."""
    bars = stored.consolidate(stored_bars)
    return Table(bars.sparkSession, output_root, dict(bars.dtypes)).replace(bars)
