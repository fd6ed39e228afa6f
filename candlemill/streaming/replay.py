"""Replay an existing table through a streaming job, for backfills or testing."""

from pyspark.sql import DataFrame

from candlemill import filesystem
from candlemill.functions.sql import with_columns
from candlemill.sinks.runs import PARQUET_OPTIONS
from candlemill.streaming.job import StreamJob

NUM_BATCHES = 3


def replay_in_batches(
    job: StreamJob, df: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Replay ``df`` in unordered, hash-partitioned batches, restarting the job for each, and return its output."""
    staging_dir = f"{job.root}/replay/waiting"
    landing_dir = f"{job.root}/replay/landing"
    batched_df = with_columns(df, portion=f"pmod(xxhash64(*), {num_batches})")
    batched_df.write.options(**PARQUET_OPTIONS).partitionBy("portion").parquet(
        staging_dir
    )
    for name in filesystem.list_directory(job.spark, staging_dir):
        if name.startswith("portion="):
            filesystem.move_directory(
                job.spark,
                f"{staging_dir}/{name}",
                f"{landing_dir}/{name.replace('=', '-')}",
            )
            job.catch_up(landing_dir)
    return job.read()
