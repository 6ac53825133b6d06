"""Cogroup wide rows as compressed Arrow batches.

Spark's shuffle format is row-based, with eight bytes per field and a header per array. A task's rows for one group
are a fraction of that size as compressed columns, and the cogroup function needs columnar input anyway.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

# Bytes of input that a task buffers before serializing and compressing them.
TARGET_BATCH_BYTES = 32 << 20

_CODEC = "zstd"


def cogroup_packed_batches(
    left: DataFrame,
    right: DataFrame,
    n_partitions: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``_block``, a non-null integer column, and apply ``func`` to each group."""
    arrow_schemas = [to_arrow_schema(df.schema.toNullable()) for df in (left, right)]

    def unpack_and_apply(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return func(*map(_unpack_batches, (left_table, right_table), arrow_schemas))

    packed = map(_pack_rows, (left, right), arrow_schemas)
    left_grouped, right_grouped = (
        df.repartition(n_partitions, "_block").groupBy("_block") for df in packed
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(unpack_and_apply, schema)


def _pack_rows(rows: DataFrame, layout: pa.Schema) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            batch = batch.cast(layout).sort_by("_block")
            block_ids, offsets, lengths = np.unique(
                batch["_block"].to_numpy(), return_index=True, return_counts=True
            )
            buffers = [
                batch.slice(offset, length).serialize()
                for offset, length in zip(offsets, lengths)
            ]
            compressed = [
                pa.compress(buffer, _CODEC, asbytes=True) for buffer in buffers
            ]
            yield pa.record_batch(
                {
                    "_block": block_ids.astype(np.int64),
                    "n_bytes": [*map(len, buffers)],
                    "parcel": compressed,
                }
            )

    return rows.mapInArrow(pack_batches, "_block bigint, n_bytes bigint, parcel binary")


def _unpack_batches(parcels: pa.Table, layout: pa.Schema) -> pa.Table:
    buffers = (
        pa.decompress(row["parcel"], row["n_bytes"], _CODEC)
        for row in parcels.to_pylist()
    )
    batches = [pa.ipc.read_record_batch(buffer, layout) for buffer in buffers]
    return (
        pa.Table.from_batches(batches).combine_chunks()
        if batches
        else layout.empty_table()
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
