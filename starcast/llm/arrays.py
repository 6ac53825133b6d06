"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of list offsets."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in blocks of about this size to bound memory usage per task.
BLOCK_BYTES = 4 << 20

# 2^64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list column from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric Arrow list column. Null lists are treated as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack the lists into a binary column, which Spark can transfer without per-element serialization."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, values))],
    )


def unpack_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a column created by ``pack_binary``."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        lengths_to_offsets(pc.binary_length(column).to_numpy() // values.itemsize),
        values,
    )


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that divide a column into blocks of about ``block_bytes``, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(end_offsets // block_bytes).tolist())
    )


def iter_text_blocks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split the batches of a text column into blocks."""
    return (texts[block] for texts in batches for block in iter_block_slices(texts))


def iter_row_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks, sized by their ``text`` column."""
    return (
        batch[block] for batch in batches for block in iter_block_slices(batch["text"])
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per group from a partition that is sorted by integer ``keys``."""

    def iter_keyed_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*key_columns).tolist()):
                yield [column[start] for column in key_columns], batch[start:end]

    return (
        pa.concat_batches([run for _, run in runs])
        for _, runs in groupby(iter_keyed_runs(), itemgetter(0))
    )
