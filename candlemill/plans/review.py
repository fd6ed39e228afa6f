"""Data profiling and quality queries on the stock files."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.files import audit_folder, write_review_report, review_files
from candlemill.operators import review
from candlemill.plans.snapshot import AS_OF
from candlemill.sinks.scratch import checkpoint, new_scratch_path
from candlemill.sources.tables import TableReader

_IS_CSV = "endswith(file_path, '.csv')"


def _read_stock_files(spark: SparkSession, folder: str) -> DataFrame:
    return TableReader(spark, folder).read("stock_files").filter(_IS_CSV)


def _open_stock_files(spark: SparkSession, folder: str) -> DataFrame:
    return review.open_files(_read_stock_files(spark, folder))


def stock_files_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all files into one typed table, repairing legacy layouts and setting unparseable values to null."""
    return review.parsed_bars(_open_stock_files(spark, folder))


def files_review(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every file and export one flat row per file."""
    return review_files(
        _read_stock_files(spark, folder), new_scratch_path(spark, "review"), AS_OF
    )


def review_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row summary of all files and write a report of the files with errors alongside it."""
    reviews_df = checkpoint(
        review.review_files(_open_stock_files(spark, folder), AS_OF).drop(
            "mean_daily_return"
        )
    )
    return write_review_report(reviews_df, new_scratch_path(spark, "review-report"))


def quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five and bottom five files by quality score, plus those most in need of attention."""
    return review.quality_ranking(
        review.review_files(_open_stock_files(spark, folder), AS_OF)
    )


def profile_lookup(spark: SparkSession, folder: str, ticker: str = "Qz") -> DataFrame:
    """Return per-column statistics for the given ticker's files."""
    return review.column_details(
        TableReader(spark, folder).read("stock_files").filter(_IS_CSV), ticker
    )


def column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing and unexpected columns of each file."""
    return review.column_audit(_open_stock_files(spark, folder))


def column_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift by counting the files with and without each column."""
    return review.column_frequency(column_audit(spark, folder))


def folder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full, ranked profile of every file and write the error, summary, ranking and schema drift reports."""
    return audit_folder(
        _read_stock_files(spark, folder), new_scratch_path(spark, "audit"), AS_OF
    )[0]
