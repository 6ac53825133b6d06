"""Helpers for corpus tables and for intermediate tables in the shared workspace."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starcast.files import qualify_path
from starcast.llm.arrays import BLOCK_BYTES, iter_sorted_groups
from starcast.session import default_num_partitions, session_settings
from starcast.workspace import new_scratch_path, scratch_scope, write_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

Schema = StructType | str

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_STEP_SETTINGS = {
    # Each step ends by writing a table, after which its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Lets sort-merge joins reuse the sort order of a bucketed table.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which has at least the columns listed for it in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a small config table as a literal in the query plan, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about one block, unless the session already sets a limit.

    By default a batch holds up to 64 MB, and each task keeps several off-heap copies of it. The setting is not
    restored, because an operator's result is evaluated lazily, after the operator has returned.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BLOCK_BYTES * 7 // 8)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_key() -> Column:
    """Return a join key that distinguishes documents even if ``doc_id`` is null or duplicated. Equal rows share it."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def digest(value: Column) -> Column:
    """Return a 128-bit fingerprint as a struct of its ``high`` and ``low`` 64 bits."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    func: Callable[[pa.RecordBatch], dict],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each sorted group and output the columns it returns. Groups must be of bounded size.

    Unlike ``applyInArrow``, this has low per-group overhead, and Spark does not coalesce partitions that are small
    but expensive to process.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(
            len,
            (
                pa.record_batch(func(group))
                for group in iter_sorted_groups(batches, keys)
            ),
        )

    partitioned_df = df.repartition(default_num_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        map_partition, schema
    )


def run_steps(
    spark: SparkSession, steps: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Write the DataFrame returned by ``steps``, then clean up its intermediate tables and shuffle files."""
    limit_arrow_batch_size(spark)
    path = path or new_scratch_path(spark, "result")
    with scratch_scope(spark), session_settings(spark, _STEP_SETTINGS):
        return write_table(steps(), path)


def write_sorted_table(
    df: DataFrame, path: str, key: str, n_shards: int, is_sharded: bool = False
) -> DataFrame:
    """Write a table bucketed and sorted by ``key``, so joins on that key do not shuffle it.

    Set ``is_sharded`` to skip the repartition when the input is already partitioned this way.
    """
    spark = df.sparkSession
    name = f"starcast_{uuid.uuid4().hex}"
    writer = (
        (df if is_sharded else df.repartition(n_shards, key))
        .write.bucketBy(n_shards, key)
        .sortBy(key)
    )
    with session_settings(spark, _STEP_SETTINGS):
        # The catalog would resolve a relative path against the warehouse directory and find an empty table.
        writer.saveAsTable(name, format="parquet", path=qualify_path(spark, path))
    return _detach_from_catalog(spark, name)


def read_sorted_table(
    spark: SparkSession, path: str, schema: str, key: str, n_shards: int
) -> DataFrame:
    """Read a table written by ``write_sorted_table``, restoring its bucketing and sort order metadata."""
    name = f"starcast_{uuid.uuid4().hex}"
    layout = (
        f"USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_shards} BUCKETS"
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema}) {layout} LOCATION {{path}}",
        path=qualify_path(spark, path),
    )
    return _detach_from_catalog(spark, name)


def _detach_from_catalog(spark: SparkSession, name: str) -> DataFrame:
    table = spark.table(name)
    # Dropping an external table only removes the catalog entry. The files remain and the DataFrame keeps its bucketing.
    spark.sql(f"DROP TABLE {name}")
    return table
