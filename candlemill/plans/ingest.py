"""Queries that run ingestion jobs or preview their results."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.bulk import ingest_frames
from candlemill.jobs.configured import ingest_configs
from candlemill.jobs.export import export_for_database, read_export
from candlemill.jobs.ingest import (
    IngestOptions,
    import_histories,
    ingest_discovered,
    ingest_sources,
    ingest_symbols,
)
from candlemill.jobs.symbols import TARGET_COLUMNS, load_symbols
from candlemill.jobs.tree import import_tree
from candlemill.jobs.universe import ingest_universe
from candlemill.layout import VALUE_COLUMNS, create_empty_df
from candlemill.operators import cleaning, ingest, registry, stored, symbols
from candlemill.plans.snapshot import AS_OF, RAW_LIST_FOLDER, STAMP, STOCK_TREE
from candlemill.session import run_concurrently
from candlemill.sinks.bar_store import BarStore
from candlemill.sinks.runs import publish
from candlemill.sinks.scratch import checkpoint, materialize, new_scratch_path
from candlemill.sources.lists import SymbolLists
from candlemill.sources.tables import SCHEMAS, TableReader

TRIAL_SYMBOL_COUNT = 5

_SAVED_HISTORY_COLUMNS = ("record_count", "data_start_date", "data_end_date")


def _read_inputs(reader: TableReader) -> tuple[DataFrame, SymbolLists, DataFrame]:
    return reader.read("source_registry"), reader.lists(), reader.read("feed_bars")


def _read_saved_histories(reader: TableReader) -> DataFrame:
    return stored.saved_histories(reader.read("stored_bars"))


def _read_sources(reader: TableReader) -> DataFrame:
    return registry.resolve_sources(reader.read("source_registry"), reader.lists())


def _read_listed_symbols(reader: TableReader) -> DataFrame:
    """Return the well-formed symbols of each source. Join the result with feed data to check that they exist."""
    return symbols.well_formed_symbols(
        symbols.source_entries(_read_sources(reader), reader.lists(), TARGET_COLUMNS)
    )


def _validate_feed(reader: TableReader) -> DataFrame:
    return cleaning.validate_feed(reader.read("feed_bars")).select(
        "symbol", "reason", "feed_rows", "record_count"
    )


def bars_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: save the cleaned history of every listed symbol not yet stored and return the new bars."""
    reader = TableReader(spark, folder)
    options = IngestOptions(saved_elsewhere=_read_saved_histories(reader))
    return ingest_sources(
        *_read_inputs(reader), new_scratch_path(spark, "ingest"), STAMP, options
    ).bars


def ingest_auto_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each CSV list as a separate source and return metadata for the saved histories."""
    reader = TableReader(spark, folder)
    result = ingest_discovered(
        reader.lists(),
        reader.read("feed_bars"),
        new_scratch_path(spark, "discovered"),
        STAMP,
    )
    return result.outcomes.filter("reason IS NULL").select(
        "source_name", "symbol", "output_dir", *_SAVED_HISTORY_COLUMNS
    )


def ingest_by_config(spark: SparkSession, folder: str) -> DataFrame:
    """Run each valid JSON config with its own sources, dates and minimum row count, and return per-symbol outcomes."""
    reader = TableReader(spark, folder)
    result = ingest_configs(
        reader.read("config_files"),
        reader.lists(),
        reader.read("feed_bars"),
        new_scratch_path(spark, "configured"),
        STAMP,
    )
    return result.outcomes.selectExpr(
        "config_name",
        "source_name",
        "symbol",
        "reason IS NULL AS saved",
        *_SAVED_HISTORY_COLUMNS
    )


def ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: interrupt an ingestion run halfway, resume it, rerun it, and return all stored bars."""
    reader = TableReader(spark, folder)
    registry_df, lists, feed_df = _read_inputs(reader)
    store = BarStore(spark, new_scratch_path(spark, "restart"))
    _, loaded_symbols = run_concurrently(
        spark,
        lambda: import_histories(store, reader.read("stored_bars"), registry_df),
        lambda: load_symbols(
            registry_df, lists, feed_df, store.reports("validation"), AS_OF
        ),
    )
    for options in (
        IngestOptions(waves=2, should_stop=lambda: True),
        IngestOptions(),
        IngestOptions(),
    ):
        ingest_symbols(loaded_symbols, feed_df, store, STAMP, options)
    return store.read().select(
        "data_source", "symbol", "date", *VALUE_COLUMNS, "download_date"
    )


def ingest_bulk_with_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest wide bulk responses, retry failures from single-symbol histories, and report which attempt succeeded."""
    reader = TableReader(spark, folder)
    outcomes_df = ingest_frames(
        reader.read("bulk_frames"),
        reader.read("feed_bars"),
        new_scratch_path(spark, "bulk"),
        STAMP,
    )
    return outcomes_df.select("frame_id", "symbol", "outcome", *_SAVED_HISTORY_COLUMNS)


def ingest_unified_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the merged symbol universe in batches and return outcome counts per batch."""
    reader = TableReader(spark, folder)
    output_root = new_scratch_path(spark, "universe")
    return ingest_universe(
        reader.lists(), RAW_LIST_FOLDER, reader.read("feed_bars"), output_root, STAMP
    ).summary


def limit_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the first five valid symbols of each source into a separate folder as a trial run."""
    options = IngestOptions(trial_symbols=TRIAL_SYMBOL_COUNT)
    result = ingest_sources(
        *_read_inputs(TableReader(spark, folder)),
        new_scratch_path(spark, "trial"),
        STAMP,
        options
    )
    return result.outcomes.selectExpr(
        "source_name", "symbol", "position", "record_count AS saved_rows"
    )


def database_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bars that ingestion would add as bulk-load files and return the lines read back from them."""
    reader = TableReader(spark, folder)
    pending_df = materialize(
        symbols.pending_symbols(
            _read_listed_symbols(reader), _read_saved_histories(reader)
        )
    )
    daily_df = cleaning.deduplicate_feed(reader.read("feed_bars")).join(
        pending_df, "symbol", "left_semi"
    )
    bars_df = ingest.saved_layout(
        cleaning.accepted_rows(cleaning.validate_days(daily_df)).join(
            pending_df, "symbol"
        ),
        STAMP,
    )
    run, _ = export_for_database(bars_df, new_scratch_path(spark, "export"))
    return read_export(run)


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the pending symbols that fail validation, with their rejection reasons."""
    reader = TableReader(spark, folder)
    validation_df = symbols.pending_symbols(
        _read_listed_symbols(reader), _read_saved_histories(reader)
    ).join(_validate_feed(reader), "symbol")
    rejects_df = validation_df.filter("reason IS NOT NULL").select(
        "source_name", "symbol", "reason", "feed_rows"
    )
    return publish(new_scratch_path(spark, "ingest-rejects"), rejects=rejects_df)[0]


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ingestion summary, per source and in total, without writing any bars."""
    reader = TableReader(spark, folder)
    saved_df = _read_saved_histories(reader)
    listed_df = checkpoint(
        _read_listed_symbols(reader).join(_validate_feed(reader), "symbol")
    )
    return ingest.run_summary(
        _read_sources(reader),
        listed_df,
        saved_df,
        symbols.pending_symbols(listed_df, saved_df),
    )


def csv_tree_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the directory tree of stock files into a new store and return a reconciliation of all files and lines."""
    store = BarStore(spark, new_scratch_path(spark, "import"))
    empty_registry_df = create_empty_df(spark, SCHEMAS["source_registry"])
    return import_tree(
        TableReader(spark, folder).read("stock_files"),
        store,
        empty_registry_df,
        STOCK_TREE,
    )
