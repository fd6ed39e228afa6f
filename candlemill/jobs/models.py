"""Jobs that fit a model to the feed and save it."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.sql import columns
from candlemill.operators import clustering, imputation
from candlemill.operators.cleaning import daily_bars
from candlemill.sinks.runs import RunLog, publish
from candlemill.sinks.scratch import checkpoint, persisted


def train_peer_model(
    feed: DataFrame, output_root: str, num_clusters: int = clustering.NUM_CLUSTERS
) -> DataFrame:
    """Cluster symbols by volatility and liquidity. Save the ``model`` and the feature means of its ``clusters``."""
    profiles = checkpoint(clustering.symbol_profiles(daily_bars(feed)))
    model = clustering.fit_peer_groups(profiles, num_clusters)
    assignments = model.assign(profiles)
    feature_means = {f"mean_{name}": f"avg({name})" for name in clustering.FEATURES}
    publish(
        output_root,
        model=_parameters_to_df(feed.sparkSession, asdict(model)),
        clusters=assignments.groupBy("cluster_id").agg(
            *columns(symbols="count(*)", **feature_means)
        ),
    )
    return assignments


def load_peer_model(spark: SparkSession, output_root: str) -> clustering.PeerModel:
    """Load the latest saved peer model, which can assign new symbols to clusters."""
    run_log = RunLog(spark, output_root)
    model_row = run_log.read(run_log.live(), "model", "parameters string").first()
    if model_row is None:
        raise FileNotFoundError(f"no model has been saved below {output_root}")
    return clustering.PeerModel(**json.loads(model_row.parameters))


def impute_volumes(feed: DataFrame, output_root: str) -> tuple[DataFrame, DataFrame]:
    """Fit and save the volume model. Write and return its estimates and holdout errors."""
    run = RunLog(feed.sparkSession, output_root).begin()
    with persisted(imputation.volume_features(daily_bars(feed))) as features:
        coefficients = imputation.fit_volume_model(features)
        estimates = run.write(
            "estimates", imputation.estimate_volumes(features, coefficients)
        )
    errors, _ = run.write_all(
        errors=imputation.held_out_error(estimates),
        model=_parameters_to_df(feed.sparkSession, coefficients),
    )
    run.commit()
    return estimates, errors


def _parameters_to_df(spark: SparkSession, parameters: dict) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(parameters)).alias("parameters")
    )
