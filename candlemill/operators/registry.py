"""Source registry: load symbol sources from JSON settings or discover them from lists, then validate and select."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, astuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.functions.sql import with_columns
from candlemill.functions.text import file_name, file_stem
from candlemill.functions.tickers import TICKER_HEADERS, detect_ticker_column
from candlemill.layout import to_ddl
from candlemill.sources.lists import SymbolLists
from candlemill.sources.settings import (
    NO_OVERRIDES,
    Overrides,
    RunSettings,
    SettingsError,
    parse_settings,
)
from candlemill.sources.tables import REGISTRY_TYPES

_CONFIGURED_TYPES = {
    "config_name": "string",
    "valid": "boolean",
    "problem": "string",
    "processing_mode": "string",
    "start_date": "date",
    "end_date": "date",
    "min_data_points": "bigint",
    **REGISTRY_TYPES,
    "turn": "bigint",
}


def from_settings(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Build a source registry from the sources requested by a single config."""
    requested = set(settings.requested())
    rows = [
        astuple(source)
        for source in settings.sources
        if source.source_name in requested
    ]
    return spark.createDataFrame(rows, to_ddl(REGISTRY_TYPES))


def configured_sources(
    config_files: DataFrame, overrides: Overrides = NO_OVERRIDES
) -> DataFrame:
    """Parse configs into one row per source. An invalid config yields a single row with the error in ``problem``.

    ``turn`` is the source's position among those requested by the config's mode, or null if it is not requested.
    """
    schema = StructType.fromDDL(to_ddl(_CONFIGURED_TYPES))
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for file in batch.to_pylist()
                for row in _source_rows(overrides=overrides, **file)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return config_files.select("file_name", "file_text").mapInArrow(
        parse_batches, schema
    )


def _source_rows(file_name: str, file_text: str, overrides: Overrides) -> list[dict]:
    try:
        settings = overrides.apply(parse_settings(file_text))
    except SettingsError as error:
        return [
            {
                "config_name": file_name,
                "valid": False,
                "problem": str(error),
                "source_name": "",
            }
        ]
    source_order = {name: index for index, name in enumerate(settings.requested())}
    config_fields = {"config_name": file_name, "valid": True, **vars(settings)}
    return [
        {
            **config_fields,
            **asdict(source),
            "turn": source_order.get(source.source_name),
        }
        for source in settings.sources
    ]


def select_sources(configured: DataFrame, lists: SymbolLists) -> DataFrame:
    """Select the requested, enabled sources whose list file exists, and assign their ``run_order``.

    Each window partition holds only the sources of a single JSON config.
    """
    available = configured.where("enabled AND turn IS NOT NULL").join(
        lists.files, "file_path", "left_semi"
    )
    return with_columns(
        available,
        run_order="bigint(row_number() OVER (PARTITION BY config_name ORDER BY turn))",
    )


def discover_sources(lists: SymbolLists) -> DataFrame:
    """Return a candidate source and ``status`` per CSV list. For duplicate names, register the path that sorts last.

    Raises ``SettingsError`` if no list can be registered.
    """
    candidates = with_columns(
        lists.headers().where("endswith(file_path, '.csv')"),
        source_name=f"replace(lower({file_stem('file_path')}), ' ', '_')",
        ticker_column=detect_ticker_column("header"),
    )
    valid_candidates = candidates.where("ticker_column IS NOT NULL")
    if valid_candidates.isEmpty():
        raise SettingsError(
            f"no CSV list has a ticker column; expected one of {', '.join(TICKER_HEADERS)}"
        )
    selected_paths = (
        valid_candidates.groupBy("source_name")
        .agg({"file_path": "max"})
        .toDF("source_name", "winning_path")
    )
    return candidates.join(selected_paths, "source_name", "left").selectExpr(
        "file_path",
        "source_name",
        "ticker_column",
        f"concat('Auto-discovered: ', {file_name('file_path')}) AS description",
        "concat('output/', source_name, '_data') AS output_dir",
        """CASE WHEN ticker_column IS NULL THEN 'no_ticker_column'
                WHEN file_path < winning_path THEN 'replaced'
                ELSE 'registered' END AS status""",
    )


def discovered_registry(discovered: DataFrame) -> DataFrame:
    """Build a source registry from the registered rows of ``discover_sources``."""
    registered = discovered.where("status = 'registered'")
    with_defaults = with_columns(
        registered,
        enabled="true",
        filter_column="string(NULL)",
        filter_values="CAST(NULL AS array<string>)",
    )
    return with_defaults.select(*REGISTRY_TYPES)


def named_sources(registry: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Filter the registry by source name, or return all sources if ``names`` is None."""
    return (
        registry
        if names is None
        else registry.where(registry["source_name"].isin(*names))
    )


def resolve_sources(registry: DataFrame, lists: SymbolLists) -> DataFrame:
    """Join each source to its list's ``file_id`` and ``header``, and record in ``source_status`` if it is readable."""
    return with_columns(
        registry.join(lists.headers(), "file_path", "left"),
        source_status="""CASE WHEN NOT enabled THEN 'disabled'
                              WHEN file_id IS NULL THEN 'missing_file'
                              WHEN NOT array_contains(header, ticker_column) THEN 'missing_ticker_column'
                              ELSE 'active' END""",
    )
