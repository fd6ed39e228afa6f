"""Streaming jobs that process whole files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from candlemill.functions.text import uri_to_path, file_name
from candlemill.operators import crypto
from candlemill.session import run_concurrently
from candlemill.sinks.table import Table
from candlemill.sources.folders import list_files
from candlemill.sources.tables import SCHEMAS
from candlemill.stamp import LineageMetadata
from candlemill.streaming.job import StreamJob


class CryptoStandardizer(StreamJob):
    """Standardizes crypto exports that arrive as Parquet rows, and records each failed file with the reason."""

    def __init__(self, spark: SparkSession, root: str, stamp: LineageMetadata) -> None:
        super().__init__(spark, root)
        self.stamp = stamp
        self.bars = Table(
            spark, f"{self.root}/bars", {"file_name": "string", **crypto.STANDARD_TYPES}
        )
        self.failures = Table(
            spark, f"{self.root}/failures", {"file_name": "string", "reason": "string"}
        )

    def arrivals(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return reader.schema(SCHEMAS["crypto_files"]).parquet(landing_dir)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        inspected = crypto.inspect_files(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.bars.append(
                crypto.standardize_rows(inspected, self.stamp), label
            ),
            lambda: self.failures.append(self._failed(inspected), label),
        )

    def read(self) -> DataFrame:
        return self.bars.read()

    def _failed(self, inspected: DataFrame) -> DataFrame:
        return inspected.filter("status != 'ok'").selectExpr(
            "file_name", "status AS reason"
        )


class CryptoFolderStandardizer(CryptoStandardizer):
    """Standardizes crypto exports that arrive as raw CSV files.

    Spark's file source skips empty files and files whose names start with ``_`` or ``.``. Each micro-batch
    lists the folder for newly skipped files and records them as failures.
    """

    _landing = ""

    def arrivals(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        self._landing = landing_dir
        name_expr = file_name(uri_to_path("_metadata.file_path"))
        return reader.text(landing_dir, wholetext=True).selectExpr(
            f"{name_expr} AS file_name", "value AS file_text"
        )

    def _failed(self, inspected: DataFrame) -> DataFrame:
        listing = list_files(inspected.sparkSession, self._landing, recursive=True)
        files = listing.selectExpr(
            f"{file_name('file_path')} AS file_name", "'' AS file_text", "file_size"
        )
        skipped = files.filter("file_size = 0 OR left(file_name, 1) IN ('_', '.')")
        newly_skipped = skipped.join(self.failures.read(), "file_name", "left_anti")
        return (
            super()
            ._failed(inspected)
            .union(super()._failed(crypto.inspect_files(newly_skipped)))
        )
