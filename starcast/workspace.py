"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Everything that is used twice, or that must not change when a task is retried, is written there,
so a job survives the loss of any executor.
"""

import atexit
import shutil
import tempfile
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcast.files import TempDirectory, qualify_path
from starcast.session import is_local, is_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which is accessible to all executors.

    A checkpoint directory is required except in local mode, which falls back to a temporary folder removed on exit.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="starcast-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if context.getCheckpointDir() is None:
        # Spark ML needs a checkpoint directory to truncate lineage between iterations.
        context.setCheckpointDir(root)
    return f"{root}/starcast-{context.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_scope.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, invalidating any DataFrames that depend on them."""
    folder = TempDirectory(spark, get_shared_folder(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage, optionally reading it back in another session.

    Parquet is used instead of ``checkpoint()`` because it allows column pruning and lets Spark plan broadcast
    joins from the actual size rather than an estimate. ``options`` are passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_buckets(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize rows already in ``n_buckets`` partitions by ``key`` as a bucketed table.

    Grouping by ``key`` then needs no shuffle. Bucketing metadata requires the catalog, so the table is briefly registered.
    """
    spark = df.sparkSession
    table_name = f"starcast_{uuid.uuid4().hex}"
    path = qualify_path(spark, new_scratch_path(spark, "step"))
    df.write.bucketBy(n_buckets, key).sortBy(key).saveAsTable(
        table_name, format="parquet", path=path
    )
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


class RollingCheckpointer:
    """Materializes DataFrames in a loop, retaining only the latest ``keep`` checkpoints on disk."""

    def __init__(self, keep: int):
        self._keep = keep
        self._folders: deque[TempDirectory] = deque()

    def __call__(self, df: DataFrame) -> DataFrame:
        self._folders.append(
            TempDirectory(
                df.sparkSession, _scope.get() or get_shared_folder(df.sparkSession)
            )
        )
        table = write_table(df, f"{self._folders[-1].path}/step")
        if len(self._folders) > self._keep:
            self._folders.popleft().remove()
        return table


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate of large inputs so that Spark knows its actual size when planning a join.

    Spark would otherwise estimate it to be as large as its inputs and shuffle the other side unnecessarily.
    """
    return summary if is_small(summary) else materialize(summary)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and return it read back from that folder."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
