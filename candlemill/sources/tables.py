"""Schemas and a reader for the raw input tables, stored as Parquet in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlemill.layout import VALUE_TYPES, to_ddl
from candlemill.sources.lists import SymbolLists

FEED_TYPES = {
    "seq": "bigint",
    "symbol": "string",
    "bar_ts": "timestamp_ntz",
    **VALUE_TYPES,
    "fetched_at": "timestamp_ntz",
}

STORED_TYPES = {
    "symbol": "string",
    "data_source": "string",
    "line_no": "bigint",
    "bar_date": "date",
    **VALUE_TYPES,
    "download_date": "date",
}

REGISTRY_TYPES = {
    "source_name": "string",
    "file_path": "string",
    "ticker_column": "string",
    "description": "string",
    "output_dir": "string",
    "enabled": "boolean",
    "filter_column": "string",
    "filter_values": "array<string>",
}

SCHEMAS = {
    "feed_bars": to_ddl(FEED_TYPES),
    "fallback_bars": to_ddl(FEED_TYPES),
    "stored_bars": to_ddl(STORED_TYPES),
    "bulk_frames": (
        "frame_id bigint, requested array<string>, frame_columns array<struct<ticker: string, field: string>>, "
        "frame_rows array<struct<bar_ts: timestamp_ntz, cells: array<double>>>"
    ),
    "source_registry": to_ddl(REGISTRY_TYPES),
    "config_files": "file_name string, file_text string",
    "list_files": "file_id bigint, file_path string, header_line string",
    "list_lines": "line_id bigint, file_id bigint, line_text string",
    "stock_files": "file_path string, file_text string",
    "crypto_files": "file_name string, file_text string",
    "staged_files": "file_name string, file_text string",
}


@dataclass(frozen=True)
class TableReader:
    """Reads ``<folder>/<name>.parquet`` (a file or a directory) with its declared schema."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def lists(self) -> SymbolLists:
        """Read the symbol lists."""
        return SymbolLists(self.read("list_files"), self.read("list_lines"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
