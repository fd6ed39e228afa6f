"""Queries that replay a table through a streaming job, restarting the job after each batch."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans.snapshot import STAMP
from candlemill.sinks.scratch import new_scratch_path
from candlemill.sources.tables import TableReader
from candlemill.streaming.bars import (
    BarAppender,
    HistoryCleaner,
    ProgressMonitor,
    StoreUpdater,
)
from candlemill.streaming.files import CryptoStandardizer
from candlemill.streaming.replay import replay_in_batches


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each symbol's daily bars as they arrive and return the resulting table."""
    job = BarAppender(spark, new_scratch_path(spark, "stream-bars"), STAMP)
    return replay_in_batches(job, TableReader(spark, data_dir).read("feed_bars"))


def stream_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed records into the stored histories as they arrive and return the final table."""
    reader = TableReader(spark, data_dir)
    job = StoreUpdater(spark, new_scratch_path(spark, "stream-store"))
    job.set_up(reader.read("stored_bars"))
    return replay_in_batches(job, reader.read("feed_bars"))


def stream_clean_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned histories and return them with their date ranges and row counts."""
    job = HistoryCleaner(spark, new_scratch_path(spark, "stream-clean"))
    return replay_in_batches(job, TableReader(spark, data_dir).read("feed_bars"))


def stream_feed_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars, symbols, incomplete bars and inconsistent bars received per hour."""
    job = ProgressMonitor(spark, new_scratch_path(spark, "stream-progress"))
    return replay_in_batches(job, TableReader(spark, data_dir).read("feed_bars"))


def stream_crypto_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the crypto exports, processing each file once as it arrives."""
    job = CryptoStandardizer(spark, new_scratch_path(spark, "stream-crypto"), STAMP)
    return replay_in_batches(job, TableReader(spark, data_dir).read("crypto_files"))
