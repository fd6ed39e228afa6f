"""Ingestion of the full symbol universe from all raw lists, with output grouped by batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.sql import columns, with_columns
from candlemill.jobs.ingest import IngestResult, save_histories
from candlemill.jobs.symbols import unify_lists
from candlemill.operators import cleaning, universe
from candlemill.operators.ingest import NO_DATA
from candlemill.session import bounded_tasks
from candlemill.sinks.bar_store import BATCHED, BarStore
from candlemill.sinks.runs import publish
from candlemill.sources.lists import SymbolLists
from candlemill.stamp import LineageMetadata

SOURCE_NAME = "unified_symbols"


def ingest_universe(
    symbol_lists: SymbolLists,
    raw_folder: str,
    feed: DataFrame,
    output_root: str,
    stamp: LineageMetadata,
    batch_size: int = universe.BATCH_SIZE,
) -> IngestResult:
    """Merge the raw lists and save each valid symbol once, in the directory of the first batch that lists it.

    Batches only determine the output directory; all histories are cleaned together. The summary covers every listed
    symbol in each batch, and its saved count includes symbols saved by earlier runs.
    """
    store = BarStore(feed.sparkSession, output_root)
    unified_symbols = unify_lists(symbol_lists, raw_folder, store.reports("universe"))
    (plan,) = publish(
        store.reports("batches"),
        plan=universe.with_ticker(universe.plan_batches(unified_symbols, batch_size)),
    )

    first_batch_aggs = {
        name: f"min_by({name}, symbol_index)" for name in ("batch_number", "output_dir")
    }
    targets = (
        plan.filter("ticker IS NOT NULL")
        .groupBy(*columns(symbol="ticker"))
        .agg(*columns(**first_batch_aggs))
        .withColumns(
            {
                "source_name": F.lit(SOURCE_NAME),
                "file_path": F.lit(universe.UNIFIED_LIST_NAME),
            }
        )
    )
    saved = (
        store.saved_histories()
        .filter(F.col("source_name") == SOURCE_NAME)
        .select("symbol", "record_count")
    )
    pending = targets.join(saved, "symbol", "left_anti")
    with bounded_tasks(feed):
        load = save_histories(
            store, cleaning.deduplicate_feed(feed), pending, stamp, origin=BATCHED
        )

    outcomes = load.outcomes.unionByName(
        targets.join(saved, "symbol"), allowMissingColumns=True
    )
    (summary,) = publish(
        store.reports("summary"), summary=_summarize_batches(plan, outcomes)
    )
    return IngestResult(store.read([load]), load.outcomes, summary)


def _summarize_batches(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    statuses = with_columns(
        outcomes,
        fate=f"CASE WHEN reason IS NULL THEN 'saved' WHEN reason = '{NO_DATA}' THEN 'not_found' ELSE 'rejected' END",
    )
    combined = plan.select("batch_number", "symbol", "ticker").unionByName(
        statuses.select("batch_number", "fate", "record_count"),
        allowMissingColumns=True,
    )
    return combined.groupBy("batch_number").agg(
        *columns(
            listed="count(symbol)",
            invalid_format="count(symbol) - count(ticker)",
            repeated="count(ticker) - count(fate)",
            **{
                status: f"count_if(fate = '{status}')"
                for status in ("not_found", "rejected", "saved")
            },
            saved_rows="coalesce(sum(record_count), 0)",
        )
    )
