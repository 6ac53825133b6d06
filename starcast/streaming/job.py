"""Building blocks for streaming queries that incrementally maintain a stored table."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.skew import mark_hot_keys
from starcast.session import (
    LISTING_TASKS,
    SHUFFLE_PARTITIONS,
    default_num_partitions,
    is_local,
    session_settings,
)
from starcast.sources.batch_store import BatchStore, TableSpec
from starcast.workspace import materialize, scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that passes each micro-batch of ``rows``, numbered from 1, to ``apply_batch``.

    The checkpoint is stored in ``folder``, so a job recreated on the same folder resumes where it
    stopped. Spark replays the last uncommitted batch on restart, so ``apply_batch`` must be idempotent
    and skip batches it has already stored.
    """

    rows: DataFrame
    folder: str
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        spark = self.rows.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark commits a batch's state only after the batch is fully consumed. The stream's session has
            # adaptive query execution disabled, so materialize the batch into a session that handles skew.
            with scratch_scope(spark):
                self.apply_batch(mark_hot_keys(materialize(batch, spark)), batch_id + 1)

        writer = self.rows.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        with session_settings(spark, _get_stream_settings(spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the current result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def _get_stream_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return the session settings for a streaming query to inherit at startup."""
    settings = dict.fromkeys(
        [SHUFFLE_PARTITIONS, LISTING_TASKS], default_num_partitions(spark)
    )
    if not is_local(spark) and spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        # Use RocksDB because the deduplication state would outgrow the default on-heap state store.
        return {**settings, _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER}
    return settings


def stream_into_table(
    rows: DataFrame,
    folder: str,
    table_spec: TableSpec,
    compute_changes: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    start: DataFrame | None = None,
) -> StreamJob:
    """Build a job that commits each micro-batch's changes to a single table, optionally seeded with ``start``."""
    store = BatchStore(rows.sparkSession, folder, {"rows": table_spec})
    if start is not None:
        store.commit(0, rows=start)

    def apply_batch(batch: DataFrame, batch_number: int) -> None:
        if not store.has(batch_number):
            store.commit(batch_number, rows=compute_changes(batch))

    return StreamJob(rows, folder, apply_batch, lambda: finalize(store.read("rows")))


def deduplicate_stream(
    rows: DataFrame, id_column: str, arrival_column: str, watermark_delay: str | None
) -> DataFrame:
    """Deduplicate a stream by ``id_column``. Rows with the same id are assumed to be exact duplicates.

    Only ids are kept in state. Without a ``watermark_delay`` they never expire, so no late rows are dropped. With
    one, such as '7 days', state is bounded, but rows whose ``arrival_column`` is behind the watermark are dropped.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[id_column].unique(), batch[id_column]))
            for batch in batches
        )

    # Deduplicate map-side first to avoid skew: Spark would shuffle every duplicate of an id to the same task.
    locally_deduplicated = rows.mapInArrow(deduplicate_batches, rows.schema)
    if watermark_delay is not None:
        return locally_deduplicated.withWatermark(
            arrival_column, watermark_delay
        ).dropDuplicatesWithinWatermark([id_column])
    return locally_deduplicated.dropDuplicates([id_column])
