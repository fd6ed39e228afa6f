"""Ingestion of wide multi-ticker responses, with a single-symbol retry for tickers that fail."""

from pyspark.sql import DataFrame

from candlemill.functions.sql import with_columns
from candlemill.jobs.ingest import save_histories
from candlemill.operators import cleaning
from candlemill.operators.wide_frames import requested_tickers, wide_to_long
from candlemill.session import bounded_tasks
from candlemill.sinks.bar_store import BarStore
from candlemill.sinks.runs import publish
from candlemill.stamp import LineageMetadata

_HISTORY_KEY_COLUMNS = ["source_name", "symbol"]


def ingest_frames(
    frames: DataFrame, feed: DataFrame, output_root: str, stamp: LineageMetadata
) -> DataFrame:
    """Ingest each requested ticker from its wide frame, falling back to its single-symbol history in ``feed``.

    Each frame is a separate source. A retried history is saved once even if several frames request it, and
    histories saved by earlier runs are skipped. Writes and returns the outcome per frame and ticker, with the reason
    for each failed attempt.
    """
    store = BarStore(feed.sparkSession, output_root)
    bulk_targets = with_columns(
        requested_tickers(frames),
        source_name="concat('frame_', frame_id)",
        file_path="'bulk answer'",
        output_dir="'output/bulk_data'",
    )
    frame_rows = wide_to_long(frames).withColumnRenamed("row_no", "seq")
    with bounded_tasks(frame_rows):
        bulk_outcomes = _run_ingest_attempt(
            store,
            cleaning.deduplicate_days(frame_rows, ("frame_id", "symbol")),
            bulk_targets,
            stamp,
            "frame_id",
        )

    retry_targets = with_columns(
        bulk_outcomes.filter("reason IS NOT NULL").select("symbol").distinct(),
        source_name="'retry'",
        file_path="'single-symbol answer'",
        output_dir="'output/retry_data'",
    )
    with bounded_tasks(feed):
        retry_outcomes = _run_ingest_attempt(
            store, cleaning.deduplicate_feed(feed), retry_targets, stamp
        )

    joined = bulk_outcomes.alias("bulk").join(
        retry_outcomes.alias("retry"), "symbol", "left"
    )
    outcomes = joined.selectExpr(
        "frame_id",
        "symbol",
        "CASE WHEN bulk.reason IS NULL THEN 'bulk' WHEN retry.reason IS NULL THEN 'retry' ELSE 'failed' END AS outcome",
        *[
            f"IF(bulk.reason IS NULL, bulk.{name}, retry.{name}) AS {name}"
            for name in cleaning.EXTENT_COLUMNS
        ],
        "bulk.reason AS bulk_reason",
        "IF(bulk.reason IS NULL, NULL, retry.reason) AS retry_reason",
    )
    return publish(store.reports("frames"), outcomes=outcomes)[0]


def _run_ingest_attempt(
    store: BarStore,
    bars: DataFrame,
    targets: DataFrame,
    stamp: LineageMetadata,
    *extra_keys: str,
) -> DataFrame:
    """Ingest pending targets and return an outcome for every target, including those saved by earlier runs."""
    saved = store.saved_histories().drop("file_path", "output_dir", "origin")
    load = save_histories(
        store,
        bars,
        targets.join(saved, _HISTORY_KEY_COLUMNS, "left_anti"),
        stamp,
        by=(*extra_keys, "symbol"),
    )
    return load.outcomes.unionByName(
        targets.join(saved, _HISTORY_KEY_COLUMNS), allowMissingColumns=True
    )
