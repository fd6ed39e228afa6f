"""Queries that enrich, standardize and unify price files."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.files import (
    UnifiedStore,
    export_crypto_files,
    enrich_files,
    standardize_crypto,
    unify_files,
)
from candlemill.operators import crypto, enrichment, unification
from candlemill.plans.snapshot import STAMP, STOCK_TREE
from candlemill.sinks.scratch import new_scratch_path
from candlemill.sources.tables import TableReader


def _read_stock_files(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.source_files(
        TableReader(spark, folder).read("stock_files"), STOCK_TREE
    )


def _read_crypto_exports(spark: SparkSession, folder: str) -> DataFrame:
    return crypto.inspect_files(TableReader(spark, folder).read("crypto_files"))


def _read_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    return TableReader(spark, folder).read("staged_files")


def stock_files_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stock files enriched with symbol, source, date range and completeness, and return their rows."""
    files = TableReader(spark, folder).read("stock_files")
    return enrich_files(
        files, new_scratch_path(spark, "enriched"), STAMP, STOCK_TREE
    ).rows.drop("row_no")


def file_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each stock file's status, missing columns and percentage of populated cells."""
    inspected = enrichment.inspect_files(_read_stock_files(spark, folder))
    return inspected.select(
        "file_path",
        "status",
        "missing_columns",
        "record_count",
        "completeness_pct",
        "tier",
    )


def enrich_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the discovered, transformed and failed files of an enrichment run, per source and in total."""
    return enrichment.source_summary(
        enrichment.inspect_files(_read_stock_files(spark, folder))
    )


def quality_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stock files by completeness tier: high, medium or low."""
    return enrichment.tier_summary(
        enrichment.inspect_files(_read_stock_files(spark, folder))
    )


def dry_run_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the files that an enrichment run would process, using only their paths."""
    return enrichment.preview(
        enrichment.source_files(
            TableReader(spark, folder).read("stock_files"), STOCK_TREE
        )
    )


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return three enriched rows from each of three files."""
    rows = enrichment.sample(_read_stock_files(spark, folder), STAMP)
    return rows.select(
        "file_path", "row_no", "symbol", "source", "record_count", "date", "close"
    )


def crypto_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Write the crypto exports in the standard schema and return their rows."""
    files = TableReader(spark, folder).read("crypto_files")
    return standardize_crypto(
        files, new_scratch_path(spark, "crypto"), STAMP
    ).rows.drop("file_name")


def crypto_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standardized exports under their short file names and return the lines read back from those files."""
    return export_crypto_files(
        TableReader(spark, folder).read("crypto_files"),
        new_scratch_path(spark, "crypto-delivery"),
        STAMP,
    )


def crypto_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each export's parsed file name, selected volume column and failure reason, if any."""
    return crypto.audit_exports(_read_crypto_exports(spark, folder))


def crypto_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals for a crypto standardization run."""
    return crypto.summary(_read_crypto_exports(spark, folder))


def crypto_exchange_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare closing prices across exchanges for the same trading pair and date."""
    return crypto.exchange_agreement(
        crypto.standardize_rows(_read_crypto_exports(spark, folder), STAMP)
    )


def detect_asset_type(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each staged file as stock or crypto and report the rule that matched."""
    return unification.detect_asset_types(_read_staged_files(spark, folder)).select(
        "file_name", "asset_type", "decided_by"
    )


def schema_unify(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged files in the unified 20-column schema and return their rows."""
    return unify_files(
        _read_staged_files(spark, folder), new_scratch_path(spark, "unified")
    ).rows


def unify_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals for a schema unification run, by asset type."""
    return unification.summary(
        unification.inspect_files(_read_staged_files(spark, folder))
    )


def staged_metadata_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each enriched file's metadata still matches its rows."""
    return unification.audit_metadata(_read_staged_files(spark, folder))


def unified_store_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stock files into a new unified store, append the crypto exports and return the store's rows."""
    reader = TableReader(spark, folder)
    store = UnifiedStore(spark, new_scratch_path(spark, "unified-store"))
    store.load_stocks(reader.read("stock_files"), STAMP, STOCK_TREE)
    store.load_crypto(reader.read("crypto_files"), STAMP, append=True)
    return store.read()
