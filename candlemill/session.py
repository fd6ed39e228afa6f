"""Spark session builders for the CLI and tests, with helpers for task sizing and concurrent actions."""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# A bar takes about 20 bytes on disk, but over ten times that in a hash table or sort buffer.
TASK_BYTES = 16 << 20
TASK_ROWS = 250_000

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TASK_SIZE_KEYS = ("spark.sql.files.maxPartitionBytes", _ADVISORY_PARTITION_SIZE_KEY)

# AQE coalesces shuffle partitions up to a minimum size regardless of the advisory size, so both must shrink together.
_MIN_PARTITION_FRACTION = 1 / 16
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# More partitions mean smaller shuffle blocks, so let a join grow partitions by this factor before adding more.
_PART_GROWTH = 4

# Smaller input splits must still pack many small files, to avoid creating too many tasks and output files.
_FILES_PER_TASK = 32
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# Results do not depend on these settings; they only save time and memory.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **dict.fromkeys(_TASK_SIZE_KEYS, str(TASK_BYTES)),
    _FILE_OPEN_COST_KEY: str(TASK_BYTES // _FILES_PER_TASK),
}

_LOCAL_JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master set by ``spark-submit`` or the Spark configuration."""
    return (
        SparkSession.builder.appName("candlemill")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, defaulting to one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.buffer.pageSize": "4m",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def cap_size_settings(spark: SparkSession, limit: int, *keys: str) -> dict[str, str]:
    """Return overrides that cap the given size settings at ``limit`` bytes, omitting any already set lower."""

    def get_size_bytes(key: str) -> int:
        number, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", (spark.conf.get(key, None) or str(limit)).lower()
        ).groups()
        return int(number) << 10 * ("", "k", "m", "g", "t", "p").index(unit)

    return {key: str(limit) for key in keys if get_size_bytes(key) >= limit}


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Limit task size within the context by scaling the partition count with the size of ``rows``.

    By default, Spark reads up to 128 MB per task and uses a fixed number of shuffle partitions, so grouping or
    sorting bars can take gigabytes per task. This calls ``rows.count()``, so pass a cheap input such as a table scan.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // TASK_ROWS
    )
    size_settings = cap_size_settings(
        spark, TASK_BYTES, *_TASK_SIZE_KEYS
    ) | cap_size_settings(spark, TASK_BYTES // _FILES_PER_TASK, _FILE_OPEN_COST_KEY)
    with temporarily(
        spark, {**size_settings, "spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        yield


@contextmanager
def room_for_copies(matches: DataFrame, keys: Sequence[str]) -> Iterator[None]:
    """Adjust the ``bounded_tasks`` settings for the fan-out of a join with ``matches`` on ``keys``.

    The target partition size is divided by the average fan-out. Rows with the same join key still go to one task.
    """
    spark = matches.sparkSession
    num_keys, avg_fanout = (
        matches.groupBy(*keys)
        .count()
        .selectExpr("count(*)", "coalesce(avg(count), 1)")
        .first()
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_bytes = TASK_BYTES / avg_fanout
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(
                num_partitions,
                min(num_keys, num_partitions * math.ceil(avg_fanout / _PART_GROWTH)),
            )
        ),
        **cap_size_settings(
            spark, math.ceil(target_bytes), _ADVISORY_PARTITION_SIZE_KEY
        ),
        **cap_size_settings(
            spark,
            math.ceil(target_bytes * _MIN_PARTITION_FRACTION),
            _MIN_PARTITION_SIZE_KEY,
        ),
    }
    with temporarily(spark, settings):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
