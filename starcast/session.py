"""Spark session defaults and helpers that depend on the session configuration."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Config key for file listing parallelism. By default Spark runs one task per path, however few files it has.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Maximum size of an ID table to broadcast when doing so avoids shuffling all ratings.
BROADCAST_IDS_BYTES = 64 << 20

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark records only average block sizes above 2,000 partitions, so AQE cannot detect skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A job can generate more classes than the default cache size of 100, forcing recompilation on every iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates planning time for wide queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("starcast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's largest input table from plan statistics, without running a job."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether every input table of a DataFrame is within the session's auto-broadcast threshold."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast(ids: DataFrame) -> bool:
    """Return whether the string columns, plus 16 bytes per row for two numbers, fit in ``BROADCAST_IDS_BYTES``.

    Always returns False if automatic broadcast joins are disabled.
    """
    if ids.sparkSession._jconf.autoBroadcastJoinThreshold() < 0:
        return False
    size_exprs = [
        f"coalesce(sum(octet_length({name})), 0)"
        for name, dtype in ids.dtypes
        if dtype == "string"
    ]
    return (
        sum(ids.selectExpr("16 * count(*)", *size_exprs).first()) <= BROADCAST_IDS_BYTES
    )


def default_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages AQE cannot tune, capped in local mode to avoid many small tasks."""
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    return min(num_partitions, 2 * num_cores) if is_local(spark) else num_partitions


def num_partitions_for(
    spark: SparkSession, amount: int, per_partition: int = 500_000
) -> int:
    """Return ``ceil(amount / per_partition)`` partitions, with a minimum of ``default_num_partitions``."""
    return max(default_num_partitions(spark), math.ceil(amount / per_partition))


def num_buckets_for(
    spark: SparkSession, amount: int, per_bucket: int = 1_000_000
) -> int:
    """Return ``ceil(amount / per_bucket)`` buckets, with a minimum of one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(amount / per_bucket))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], values: Iterable[T], at_once: int = 5
) -> list[R]:
    """Apply a Spark action to each value in a thread pool, overlapping independent jobs to use idle cores."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), value
            )
            for value in values
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the given actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
