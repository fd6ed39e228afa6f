"""Queries on the symbol lists and the merged symbol universe."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.symbols import unify_lists
from candlemill.operators import cleaning, list_profiles, symbols, universe
from candlemill.plans.snapshot import AS_OF, RAW_LIST_FOLDER
from candlemill.sinks.scratch import new_scratch_path
from candlemill.sources.tables import TableReader


def _read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return universe.extract_listings(
        TableReader(spark, folder).lists(), RAW_LIST_FOLDER
    )


def tickers_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the ticker entries of every list and validate their format."""
    return list_profiles.ticker_entries(TableReader(spark, folder).lists())


def symbol_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the size, columns and composition of each list for review before a large run."""
    return list_profiles.profile_lists(TableReader(spark, folder).lists())


def list_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entries of each list by exchange and by source."""
    return list_profiles.value_counts(TableReader(spark, folder).lists())


def list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the symbol overlap between pairs of lists. Shared symbols would be stored twice."""
    return list_profiles.list_overlap(TableReader(spark, folder).lists())


def symbol_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start date for each listed symbol's history request."""
    reader = TableReader(spark, folder)
    return symbols.start_dates(
        list_profiles.listed_symbols(reader.lists()), reader.read("feed_bars")
    )


def symbols_recently_active(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the listed symbols that have recent trading activity."""
    reader = TableReader(spark, folder)
    return symbols.flag_recently_active(
        list_profiles.listed_symbols(reader.lists()), reader.read("feed_bars"), AS_OF
    )


def symbols_unify(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw lists, preferring metadata from the highest-priority list, and write the result."""
    return unify_lists(
        TableReader(spark, folder).lists(),
        RAW_LIST_FOLDER,
        new_scratch_path(spark, "universe"),
    )


def batch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a batch and output folder to every symbol in the universe."""
    return universe.plan_batches(
        _read_listings(spark, folder).select("symbol").distinct()
    )


def universe_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per exchange, how many symbols can be ingested and how many of those have recent data."""
    validation_df = cleaning.validate_feed(TableReader(spark, folder).read("feed_bars"))
    return universe.coverage_by_exchange(
        universe.merge_listings(_read_listings(spark, folder)), validation_df, AS_OF
    )


def issuer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols by issuer across share classes and renames."""
    return universe.issuer_groups(_read_listings(spark, folder))
