"""Helpers for building small test inputs."""

import os
import stat
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.sources.lists import SymbolLists
from candlemill.sources.tables import SCHEMAS
from candlemill.stamp import LineageMetadata

LINEAGE = LineageMetadata.on("2025-06-01")

# Disable automatic broadcast joins and partition coalescing so that small data is planned like large data.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2025-01-01."""
    return date(2025, 1, 1) + timedelta(days=offset)


def make_bar(symbol: str, day_offset: int, **overrides: object) -> dict:
    """Build a valid feed row for one day, then apply ``overrides``."""
    values = {
        "open": 10.0,
        "high": 12.0,
        "low": 9.0,
        "close": 11.0,
        "adj_close": 10.5,
        "volume": 100,
    }
    timestamps = {
        "bar_ts": datetime.combine(day(day_offset), time()),
        "fetched_at": datetime(2025, 6, 1),
    }
    return {"symbol": symbol, **timestamps, **values, **overrides}


def make_history(symbol: str, days: int = 12, **overrides: object) -> list[dict]:
    """Build valid feed rows for consecutive days, applying ``overrides`` to each."""
    return [make_bar(symbol, day_offset, **overrides) for day_offset in range(days)]


def make_source(
    name: str, file_path: str, ticker_column: str = "Symbol", **overrides: object
) -> dict:
    """Build a source registry row."""
    defaults = {
        "source_name": name,
        "description": name,
        "output_dir": f"output/{name}_data",
    }
    return {
        **defaults,
        "file_path": file_path,
        "ticker_column": ticker_column,
        "enabled": True,
        **overrides,
    }


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def feed(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a feed DataFrame, with ``seq`` defaulting to each row's position."""
    return table(
        spark, "feed_bars", [{"seq": seq, **row} for seq, row in enumerate(rows)]
    )


def make_symbol_lists(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> SymbolLists:
    """Build symbol lists from a mapping of file path to lines, header first."""
    headers, lines = make_list_rows(files)
    return SymbolLists(
        table(spark, "list_files", headers), table(spark, "list_lines", lines)
    )


def make_list_rows(files: Mapping[str, Sequence[str]]) -> tuple[list[dict], list[dict]]:
    """Build the rows of the ``list_files`` and ``list_lines`` tables."""
    headers, lines, line_ids = [], [], count(10, 10)
    for file_id, (path, (header, *data_lines)) in enumerate(files.items()):
        headers.append({"file_id": file_id, "file_path": path, "header_line": header})
        lines += [
            {"line_id": next(line_ids), "file_id": file_id, "line_text": text}
            for text in data_lines
        ]
    return headers, lines


def make_text_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with one row per file from a mapping of path to contents."""
    rows = [(path, path.rpartition("/")[2], text) for path, text in files.items()]
    return spark.createDataFrame(
        rows, "file_path string, file_name string, file_text string"
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_text_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files under a folder without newline translation."""
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def write_unreadable_file(path: Path) -> None:
    """Create a socket file, which appears in directory listings but cannot be opened by any user."""
    os.mknod(path, stat.S_IFSOCK)


def read_folder_contents(folder: str | Path) -> dict[str, str]:
    """Return the contents of all files under a folder, keyed by relative path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in files}


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )
