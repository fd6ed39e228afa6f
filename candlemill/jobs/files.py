"""Jobs that enrich, standardize, unify and review price files.

Each job takes one row per file (see ``sources.folders.read_files``) and writes a new run under its output root.
Input files are never modified, so no backup is needed. A failed file is recorded in the run's ``report`` and does
not stop the others. Conversions read their input only once: the report also stores each file's typed rows in nested
columns, which are pruned when only the file statuses are read.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.sql import with_columns
from candlemill.layout import UNIFIED_TYPES, VALUE_COLUMNS
from candlemill.operators import crypto, enrichment, price_files, review, unification
from candlemill.session import run_concurrently
from candlemill.sinks.runs import OutputMode, Run, RunLog, publish
from candlemill.sinks.scratch import materialize
from candlemill.sinks.table import Table
from candlemill.sinks.text_files import write_text_files
from candlemill.sources.folders import read_files
from candlemill.stamp import LineageMetadata

_FAILURE_TYPES = dict.fromkeys(("origin", "stage", "reason"), "string")


@dataclass(frozen=True)
class ConversionResult:
    """A completed run with its typed rows, per-file status report and summary."""

    run: Run
    rows: DataFrame
    report: DataFrame
    summary: DataFrame

    @classmethod
    def of(
        cls,
        run: Run,
        report: DataFrame,
        summary: DataFrame,
        key: str,
        column_names: Iterable[str],
    ) -> Self:
        """Split a written report into per-file statuses and data rows with the given columns."""
        return cls(
            run,
            price_files.explode_content(report, key, column_names),
            report.drop(*price_files.CONTENT_COLUMNS),
            summary,
        )


def enrich_files(
    files: DataFrame, output_root: str, stamp: LineageMetadata, tree: str = ""
) -> ConversionResult:
    """Write a copy of each stock file at ``<tree>/<folder>/<symbol>.csv`` with metadata columns prepended."""
    inspected = enrichment.inspect_files(enrichment.source_files(files, tree))
    run = RunLog(files.sparkSession, output_root).begin()
    report = write_text_files(run, enrichment.enriched_files(inspected, stamp))
    summary, _ = run.write_all(
        summary=enrichment.source_summary(report), tiers=enrichment.tier_summary(report)
    )
    run.commit()
    return ConversionResult.of(
        run,
        report,
        summary,
        "file_path",
        ("row_no", *enrichment.METADATA, "date", *VALUE_COLUMNS),
    )


def standardize_crypto(
    files: DataFrame, output_root: str, stamp: LineageMetadata, trial: bool = False
) -> ConversionResult:
    """Write each crypto export as ``<PAIR>_<exchange>.csv`` in the standard schema. A trial run processes five files."""
    inspected = crypto.inspect_files(
        crypto.select_trial_files(files) if trial else files
    )
    run = RunLog(files.sparkSession, output_root).begin()
    report = write_text_files(run, crypto.standardize_files(inspected, stamp))
    summary = run.write("summary", crypto.summary(report))
    run.commit()
    return ConversionResult.of(run, report, summary, "file_name", crypto.STANDARD_TYPES)


def export_crypto_files(
    files: DataFrame, output_root: str, stamp: LineageMetadata
) -> DataFrame:
    """Write the standardized files under their short names, then read them back and return their lines."""
    run = RunLog(files.sparkSession, output_root).begin()
    report = write_text_files(
        run, crypto.build_delivery_files(crypto.inspect_files(files), stamp)
    )
    run.commit()
    return crypto.delivered_lines(
        report, read_files(run.spark, run.path("files"), "*", recursive=True)
    )


def unify_files(
    files: DataFrame,
    output_root: str,
    asset_type: str | None = None,
    append: bool = False,
) -> ConversionResult:
    """Write each file in the unified 20-column schema, replacing all earlier output unless ``append`` is set."""
    inspected = unification.inspect_files(files, asset_type)
    run = RunLog(files.sparkSession, output_root).begin(
        OutputMode.UPSERT if append else OutputMode.REPLACE
    )
    report = write_text_files(run, unification.unified_files(inspected))
    summary = run.write("summary", unification.summary(report))
    run.commit()
    return ConversionResult.of(run, report, summary, "file_name", UNIFIED_TYPES)


def list_current_files(spark: SparkSession, output_root: str) -> DataFrame:
    """List each current ``output_file`` under an output root, with the ``folder`` of the latest run that wrote it."""
    run_log = RunLog(spark, output_root)
    written_files = run_log.read(run_log.live(), "report", "output_file string").filter(
        "output_file IS NOT NULL"
    )
    folder = F.concat(F.lit(f"{run_log.root}/run="), F.max("run"), F.lit("/files"))
    return written_files.groupBy("output_file").agg(folder.alias("folder"))


class UnifiedStore:
    """A table of stock and crypto rows in the unified 20-column schema, loaded directly from raw files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.table = Table(
            spark, f"{root}/bars", unification.STORE_TYPES, unification.STORE_KEY
        )
        self.failures = Table(spark, f"{root}/failures", _FAILURE_TYPES, ["origin"])

    def load_stocks(
        self,
        files: DataFrame,
        stamp: LineageMetadata,
        tree: str = "",
        append: bool = False,
    ) -> None:
        """Enrich and load stock files. Files with unparseable dates pass enrichment but are rejected by the store."""
        inspected = with_columns(
            enrichment.inspect_files(enrichment.source_files(files, tree)),
            asset_type="'stock'",
            origin="file_path",
            stage="IF(status = 'ok', 'unify', 'enrich')",
            status="IF(status = 'ok' AND has_bad_date, 'bad_date', status)",
        )
        self._load(
            inspected,
            unification.from_enriched(enrichment.enriched_rows(inspected, stamp)),
            append,
        )

    def load_crypto(
        self, files: DataFrame, stamp: LineageMetadata, append: bool = False
    ) -> None:
        """Standardize and load crypto exports."""
        exports = crypto.inspect_files(files)
        inspected = with_columns(
            exports, asset_type="'crypto'", origin="file_name", stage="'standardize'"
        )
        self._load(
            inspected,
            unification.from_standard_crypto(crypto.standardize_rows(inspected, stamp)),
            append,
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read().select(*UNIFIED_TYPES)

    def _load(self, inspected: DataFrame, rows: DataFrame, append: bool) -> None:
        """Overwrite both tables or, with ``append``, upsert by file, replacing its earlier rows or failure record."""
        file_statuses = materialize(
            inspected.selectExpr("asset_type", "origin", "stage", "status AS reason")
        )
        failed_files = file_statuses.filter("reason != 'ok'").drop("asset_type")

        def write(table: Table, df: DataFrame) -> DataFrame:
            return (
                table.upsert(df, also_clear=file_statuses)
                if append
                else table.replace(df)
            )

        run_concurrently(
            self.spark,
            lambda: write(self.table, rows),
            lambda: write(self.failures, failed_files),
        )


def review_files(files: DataFrame, export_root: str, as_of: date) -> DataFrame:
    """Profile the files and export one row per file, both as CSV and as a table."""
    run = RunLog(files.sparkSession, export_root).begin()
    reviews = run.write("reviews", review.review_files(review.open_files(files), as_of))
    run.write_csv("reviews.csv", reviews)
    run.commit()
    return reviews


def write_review_report(reviews: DataFrame, output_root: str) -> DataFrame:
    """Write a summary report for all reviewed files, along with the list of unreadable files."""
    errors = reviews.filter("error IS NOT NULL").select("file_path", "ticker", "error")
    return publish(
        output_root, report=review.collection_report(reviews), errors=errors
    )[0]


def audit_folder(
    files: DataFrame, report_root: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Read each file once and write the full profiles, errors, summary, rankings and schema drift report.

    Returns the ranked profiles and the summary.
    """
    run = RunLog(files.sparkSession, report_root).begin()
    audits = run.write("reviews", review.audit_files(review.open_files(files), as_of))
    run.write_csv(
        "reviews.csv", audits.drop("column_names", "missing_columns", "extra_columns")
    )
    profiles, summary, *_ = run.write_all(
        profiles=review.ranked_audits(audits),
        report=review.collection_report(audits),
        errors=audits.filter("error IS NOT NULL").select(
            "file_path", "ticker", "error"
        ),
        ranking=review.quality_ranking(audits),
        columns=review.column_frequency(audits.filter("error IS NULL")),
    )
    run.commit()
    return profiles, summary
