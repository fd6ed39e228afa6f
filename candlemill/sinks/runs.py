"""Numbered run directories with commit markers.

A job writes to ``<root>/run=<number>-<token>/`` and, once all writes finish, creates an empty marker file in
``<root>/_commits/``. Readers only see committed runs, so partial output is never visible and earlier runs are left
unchanged. Concurrent writers to the same root are not supported.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill import filesystem
from candlemill.layout import VALUE_COLUMNS, create_empty_df
from candlemill.session import run_concurrently

_log = logging.getLogger(__name__)

# Disabling dictionary encoding for these high-cardinality columns makes files smaller and faster to write.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in (*VALUE_COLUMNS, "seq")
}


class OutputMode(Enum):
    """How a run's output is combined with the output of earlier runs."""

    REPLACE = "replace"
    APPEND = "append"
    UPSERT = "upsert"


@dataclass(frozen=True)
class Run:
    """A run's output directory. The ``label`` lets a retry detect that its work is already committed."""

    spark: SparkSession = field(repr=False, compare=False)
    root: str
    name: str
    mode: OutputMode
    label: str = ""

    @property
    def number(self) -> int:
        """The run's 1-based sequence number within its root."""
        return int(self.name.partition("-")[0])

    def path(self, part: str) -> str:
        """Return the path of the output named ``part``."""
        return f"{self.root}/run={self.name}/{part}"

    def write(self, part: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.options(**PARQUET_OPTIONS).parquet(self.path(part))
        return self.spark.read.schema(df.schema).parquet(
            filesystem.escape_glob(self.path(part))
        )

    def write_all(self, **parts: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and return them in argument order."""
        return run_concurrently(
            self.spark, *[partial(self.write, part, df) for part, df in parts.items()]
        )

    def write_csv(self, part: str, df: DataFrame) -> None:
        """Write a table as CSV with a header, escaping quotes by doubling them and preserving whitespace."""
        df.write.csv(
            self.path(part),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def commit(self) -> None:
        """Create the commit marker that makes the run visible to readers."""
        filesystem.create_marker(
            self.spark,
            f"{self.root}/_commits/{self.name}.{self.label}.{self.mode.value}",
        )
        _log.info("committed %s", self.path(""))


class RunLog:
    """Commit log for the runs under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[Run]:
        """Return all committed runs, oldest first."""
        markers = (
            marker.split(".")
            for marker in filesystem.list_directory(self.spark, f"{self.root}/_commits")
        )
        return [
            Run(self.spark, self.root, name, OutputMode(mode), label)
            for name, label, mode in markers
        ]

    def live(self, until: int | None = None) -> list[Run]:
        """Return the active runs (the latest ``REPLACE`` run and all later ones), optionally as of run ``until``."""
        runs = [run for run in self.committed() if until is None or run.number <= until]
        start = max(
            (index for index, run in enumerate(runs) if run.mode is OutputMode.REPLACE),
            default=0,
        )
        return runs[start:]

    def begin(self, mode: OutputMode = OutputMode.REPLACE, label: str = "") -> Run:
        """Return a new run with the next sequence number. No files are created until it writes."""
        number = 1 + max((run.number for run in self.committed()), default=0)
        return Run(
            self.spark, self.root, f"{number:08d}-{uuid.uuid4().hex[:8]}", mode, label
        )

    def read(self, runs: Sequence[Run], part: str, schema: str) -> DataFrame:
        """Read output ``part`` from the given runs in one scan, adding a ``run`` column that sorts in write order."""
        schema = f"{schema}, run string"
        if not runs:
            return create_empty_df(self.spark, schema)
        paths = [filesystem.escape_glob(run.path(part)) for run in runs]
        return (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )


def publish(root: str, **parts: DataFrame) -> list[DataFrame]:
    """Write and commit tables as a new run under ``root``, and read them back in argument order."""
    run = RunLog(next(iter(parts.values())).sparkSession, root).begin()
    written_dfs = run.write_all(**parts)
    run.commit()
    return written_dfs
