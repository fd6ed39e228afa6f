"""Queries for per-symbol statistics, approximate aggregates and ML models."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.models import impute_volumes, train_peer_model
from candlemill.operators import outliers, sketches, statistics
from candlemill.operators.cleaning import daily_bars
from candlemill.sinks.scratch import new_scratch_path
from candlemill.sources.tables import TableReader


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir).read("feed_bars")


def _read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_bars(_read_feed(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, exact median, standard deviation and range of each symbol's closing prices."""
    return statistics.price_stats(_read_daily_bars(spark, data_dir))


def volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume statistics and count zero-volume days per symbol."""
    return statistics.volume_stats(_read_daily_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple close-to-close returns per symbol."""
    return statistics.daily_returns(_read_daily_bars(spark, data_dir))


def return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, volatility, min and max of each symbol's daily returns."""
    return statistics.return_stats(_read_daily_bars(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each symbol's raw rows."""
    return statistics.null_counts(_read_feed(spark, data_dir))


def ohlc_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's days with inconsistent OHLC prices, by violation type."""
    return statistics.check_ohlc_consistency(_read_daily_bars(spark, data_dir))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage, completeness and review scores for each symbol."""
    return statistics.scorecard(_read_daily_bars(spark, data_dir))


def price_scale_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with a misplaced decimal point and compute their corrected close."""
    return outliers.find_scale_errors(_read_daily_bars(spark, data_dir))


def return_outliers_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean return and volatility after removing outliers by sigma clipping."""
    return outliers.clip_returns(daily_returns(spark, data_dir))


def approx_symbol_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's approximate median close and volume from the raw feed."""
    return sketches.symbol_medians(_read_feed(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of all daily returns per year, for setting validation thresholds."""
    return sketches.return_quantiles(daily_returns(spark, data_dir))


def approx_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate symbol and daily bar counts per year, for sizing a database load."""
    return sketches.yearly_coverage(_read_feed(spark, data_dir))


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four peer groups by volatility and liquidity, and save the model."""
    return train_peer_model(
        _read_feed(spark, data_dir), new_scratch_path(spark, "peer-groups")
    )


def volume_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a volume model, save its holdout error, and return predictions for missing and holdout days."""
    predictions_df, _ = impute_volumes(
        _read_feed(spark, data_dir), new_scratch_path(spark, "volume-model")
    )
    return predictions_df.drop("plain_guess")
