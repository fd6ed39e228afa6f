"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlemill.filesystem import qualified, escape_glob
from candlemill.session import temporarily

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CACHED_PLAN_AQE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, defaulting to one under the session's warehouse directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        scratch_dir = qualified(
            spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
        if scratch_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_folder(spark).rstrip('/')}/candlemill/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that executor loss cannot change its contents."""
    get_scratch_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back to give the optimizer accurate size statistics.

    Use this before joining an aggregate with skewed data. A small result is broadcast, and a semi join against it is
    pushed down to the other side's scan. A large result enters the join through its own shuffle, which AQE needs in
    order to split a hot key.
    """
    path = new_scratch_path(frame.sparkSession, "measured")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lineage is preserved, so lost partitions are recomputed.

    The cache is populated before yielding. If two actions raced to populate it, one could see cached blocks before
    their row counts were reported, and AQE would treat the DataFrame as empty.
    """
    with temporarily(frame.sparkSession, _CACHED_PLAN_AQE_SETTINGS):
        frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()
