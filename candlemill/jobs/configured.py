"""Ingestion jobs driven by JSON configs.

A config without an ``end_date`` requests the full history, and its ``start_date`` is ignored.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from candlemill.functions.sql import with_columns
from candlemill.jobs.ingest import (
    DEFAULT_OPTIONS,
    IngestOptions,
    IngestResult,
    ingest_sources,
    save_histories,
)
from candlemill.jobs.symbols import TARGET_COLUMNS
from candlemill.operators import cleaning, ingest, registry, symbols
from candlemill.session import bounded_tasks
from candlemill.sinks.bar_store import BarStore
from candlemill.sinks.runs import publish
from candlemill.sinks.scratch import checkpoint
from candlemill.sources.lists import SymbolLists
from candlemill.sources.settings import NO_OVERRIDES, Overrides, parse_settings
from candlemill.stamp import LineageMetadata

_RUN_COLUMNS = ("config_name", "start_date", "end_date", "min_data_points")


def ingest_config(
    config_text: str,
    symbol_lists: SymbolLists,
    feed: DataFrame,
    output_root: str,
    stamp: LineageMetadata,
    overrides: Overrides = NO_OVERRIDES,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> IngestResult:
    """Run ingestion for one config. Its date range and minimum row count override those in ``options``.

    An invalid config raises ``SettingsError`` before anything is written.
    """
    settings = overrides.apply(parse_settings(config_text))
    start = settings.start_date if settings.end_date else None
    options = replace(
        options, start=start, end=settings.end_date, min_rows=settings.min_data_points
    )
    return ingest_sources(
        registry.from_settings(feed.sparkSession, settings),
        symbol_lists,
        feed,
        output_root,
        stamp,
        options,
    )


def ingest_configs(
    config_files: DataFrame,
    symbol_lists: SymbolLists,
    feed: DataFrame,
    output_root: str,
    stamp: LineageMetadata,
    overrides: Overrides = NO_OVERRIDES,
) -> IngestResult:
    """Run multiple configs in a single scan of the feed, each writing to its own directory under ``output_root``.

    Invalid configs are skipped and listed with their errors in the ``refused`` report.
    """
    store = BarStore(feed.sparkSession, output_root)
    configured = checkpoint(registry.configured_sources(config_files, overrides))
    selected = with_columns(
        registry.select_sources(configured, symbol_lists),
        output_dir="concat(config_name, '/', output_dir)",
    )
    sources = registry.resolve_sources(selected, symbol_lists)

    group_keys = (*_RUN_COLUMNS, *TARGET_COLUMNS)
    validation_results, _ = publish(
        store.reports("validation"),
        symbols=symbols.check_symbols(
            symbols.source_entries(sources, symbol_lists, group_keys), feed, group_keys
        ),
        refused=configured.filter("NOT valid").select("config_name", "problem"),
    )
    valid_symbols = symbols.valid_symbols(validation_results)
    source_keys = ["source_name", "output_dir"]
    saved = store.saved_histories().join(
        selected.select("config_name", *source_keys), source_keys
    )
    pending = valid_symbols.join(saved, [*source_keys, "symbol"], "left_anti")

    requests = pending.select(*_RUN_COLUMNS, "symbol").distinct()
    in_range = "end_date IS NULL OR date >= start_date AND date < end_date"
    bars = (
        cleaning.deduplicate_feed(feed)
        .join(pending, "symbol", "left_semi")
        .join(requests, "symbol")
        .filter(in_range)
    )
    with bounded_tasks(feed):
        load = save_histories(
            store, bars, pending, stamp, "min_data_points", ("config_name", "symbol")
        )

    summary = ingest.run_summary(
        sources, valid_symbols, saved, load.outcomes, ["config_name"]
    )
    return IngestResult(
        store.read([load]),
        load.outcomes,
        *publish(store.reports("summary"), summary=summary)
    )
