"""Parquet tables updated incrementally, with each batch committed exactly once."""

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.files import get_directory_size, make_dirs
from starcast.operators.skew import get_hot_shares, lookup, with_hot_shares
from starcast.session import map_concurrently
from starcast.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema and the aggregation that merges rows with the same key.

    ``merge`` must give the same result whether or not earlier batches were already merged. A table
    without it is append-only. ``partition`` is an integer SQL expression used to partition the rows on
    disk, which enables partition pruning on read.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition: str | None = None


def make_sum_merge(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.expr(f"sum({column}) AS {column}")
            for column in df.columns
            if column not in keys
        ]
        return df.groupBy(*keys).agg(*sum_exprs)

    return sum_by_key


class BatchStore:
    """A set of merge-on-read tables in one directory that are updated atomically.

    Each batch writes only its own changes, so the write cost is independent of table size, and
    readers merge the changes in. Once the accumulated changes are larger than the latest snapshot, the
    tables are compacted into a new one. By convention, batch 0 is the initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        tables: Mapping[str, TableSpec],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self._tables = tables
        self._snapshot_every = snapshot_every
        self._batches = VersionedFolder(spark, f"{base_dir}/batches")
        self._snapshots = VersionedFolder(spark, f"{base_dir}/snapshots")

    def next_batch(self) -> int:
        """Return the next batch ID to commit."""
        return self._batches.next_number()

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id < self.next_batch()

    def commit(self, batch_id: int, **changes: DataFrame) -> None:
        """Atomically append rows to the named tables. Idempotent: repeating a batch ID is a no-op."""
        if self.has(batch_id):
            return
        with self._batches.publish(batch_id) as version:
            self._write(version, changes)
        if (
            batch_id
            and batch_id % self._snapshot_every == 0
            and self._changes_outweigh_snapshot()
        ):
            self.snapshot()

    def read(
        self,
        table_name: str,
        keys: DataFrame | None = None,
        as_of: float = math.inf,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table as of batch ``as_of`` (default: latest), optionally only the partitions in ``parts``.

        If ``keys`` is given, as a DataFrame with some of the table's key columns, only matching rows are merged.
        """
        merge = self._tables[table_name].merge
        snapshot, batches = self._sources(as_of)
        df = self._scan(table_name, snapshot + batches, parts)
        if keys is not None:
            for key in keys.columns:
                df = (
                    with_hot_shares(df, key, hot_shares)
                    if (hot_shares := get_hot_shares(keys, key))
                    else df
                )
            df = lookup(df, keys.distinct(), keys.columns, "left_semi").select(
                df.columns
            )
        return merge(df) if merge and batches else df

    def unmerged(self, table_name: str, as_of: float = math.inf) -> DataFrame:
        """Read a table's rows without merging them, for callers that do their own aggregation."""
        snapshot, batches = self._sources(as_of)
        return self._scan(table_name, snapshot + batches)

    def changes(self, table_name: str, batch_id: int) -> DataFrame:
        """Return the rows that one batch appended to a table."""
        latest = islice(self._batches.newest_first(batch_id), 1)
        return self._scan(
            table_name, [version for version in latest if version.number == batch_id]
        )

    def snapshot(self) -> None:
        """Compact the tables into a snapshot so that readers can skip all batches committed so far."""
        last_batch_id = self.next_batch() - 1
        if last_batch_id >= self._snapshots.next_number():
            merged_dfs = {
                table_name: self.read(table_name) for table_name in self._tables
            }
            with self._snapshots.publish(last_batch_id) as version:
                self._write(version, merged_dfs)

    def _sources(self, as_of: float = math.inf) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot, if any, and the batches after it, up to batch ``as_of``."""
        snapshot = list(islice(self._snapshots.newest_first(as_of), 1))
        snapshot_batch_id = snapshot[0].number if snapshot else -1
        return snapshot, list(
            takewhile(
                lambda version: version.number > snapshot_batch_id,
                self._batches.newest_first(as_of),
            )
        )

    def _changes_outweigh_snapshot(self) -> bool:
        def get_total_size(versions: list[Version]) -> int:
            return sum(
                get_directory_size(self.spark, version.path) for version in versions
            )

        snapshot, batches = self._sources()
        return get_total_size(batches) > get_total_size(snapshot)

    def _scan(
        self,
        table_name: str,
        versions: list[Version],
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        schema = self._tables[table_name].schema
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(f"{schema}, part bigint").option(
            "ignoreInvalidPartitionPaths", True
        )
        df = reader.parquet(*(f"{version.path}/{table_name}" for version in versions))
        return (
            df if parts is None else df.filter(F.col("part").isin(list(parts)))
        ).drop("part")

    def _write(self, version: Version, table_dfs: Mapping[str, DataFrame]) -> None:
        def write_table(table_name: str) -> None:
            spec = self._tables[table_name]
            df = table_dfs[table_name].to(StructType.fromDDL(spec.schema))
            if spec.partition:
                df = df.withColumn("part", F.expr(spec.partition)).hint(
                    "rebalance", "part"
                )
            df.write.parquet(
                f"{version.path}/{table_name}", partitionBy=spec.partition and "part"
            )

        map_concurrently(self.spark, write_table, table_dfs)
        for table_name in self._tables.keys() - table_dfs.keys():
            make_dirs(self.spark, f"{version.path}/{table_name}")
