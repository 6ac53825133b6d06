"""An incremental index of sparse suffix arrays for finding matching substrings.

Each batch of texts gets its own suffix array, which is merge-joined against the existing levels. Levels of similar
size are merged, so both the number of levels and the number of times a suffix is rewritten are logarithmic
(Bentley and Saxe, "Decomposable Searching Problems", 1980). Each level is a bucketed, sorted table, so Spark can
scan and merge levels using sort-merge joins without a shuffle.

For each window of ``min_length`` bytes, the arrays store only the suffix with the lowest content-based rank, called
the anchor (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows select the same anchor, so no long
match is missed, with only about one entry per ``min_length / 2`` bytes. Word windows use the same ranking, so most
of their anchors are already in the arrays.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import HASH_MULTIPLIER, iter_row_blocks, run_offsets
from starcast.llm.tables import write_sorted_table
from starcast.operators.skew import lookup, mark_hot_keys
from starcast.workspace import materialize, new_scratch_path

LOCATION_FIELDS = ("doc", "anchor", "first", "n")
LOCATION_SCHEMA = "doc bigint, anchor int, first int, n int"
LEVEL_SCHEMA = f"prefix binary, place struct<{LOCATION_SCHEMA}>"
WORD_LOCATION_FIELDS = ("word_anchor", "word_first", "word_n")

# Suffixes are sorted by at most this many leading bytes, and ranked within a window by the first eight.
_SORT_DEPTH = 32
_RANK_BYTES = 8

# Long texts are sampled in chunks of 2^18 windows. The low bits of a rank store the position within the chunk.
_CHUNK_SIZE = 1 << 18
_POSITION_MASK = np.uint64((1 << 28) - 1)


def sample_anchored_suffixes(
    texts: DataFrame, min_length: int, min_words: int | None = None
) -> DataFrame:
    """Sample suffixes of the binary ``text`` column, returning each one's leading bytes (``prefix``) and location.

    A location consists of the text ID ``doc``, the suffix's start offset ``anchor``, and the ``n`` consecutive
    windows, starting at byte ``first``, that selected it. If ``min_words`` is set, windows of that many words also
    select anchors, and the ``WORD_LOCATION_FIELDS`` columns hold the same information in word indices. In that case
    either ``n`` or ``word_n`` may be 0.
    """
    if min_length < _RANK_BYTES:
        raise ValueError(f"a match must be at least {_RANK_BYTES} bytes long")
    depth = max(_RANK_BYTES, min(_SORT_DEPTH, min_length // 2))
    if min_words is not None:
        depth = min(depth, 2 * min_words - 1)
        if depth < _RANK_BYTES:
            raise ValueError(
                f"a match must be at least {_RANK_BYTES // 2 + 1} words long"
            )
    n_candidates = min_length - depth + 1
    word_fields = WORD_LOCATION_FIELDS if min_words else ()

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches):
            values = block["text"].to_pylist()
            locations = _stack_with_row_index(
                (_select_anchors(text, min_length, n_candidates) for text in values), 3
            )
            if min_words:
                word_locations = _stack_with_row_index(
                    (
                        _select_word_anchors(text, min_words, depth, n_candidates)
                        for text in values
                    ),
                    4,
                )
                locations = _merge_on_anchor(locations, word_locations)
            prefixes = [
                values[row][anchor : anchor + depth]
                for row, anchor in zip(*locations[:2].tolist())
            ]
            columns = [
                pa.array(prefixes, pa.binary()),
                block["doc"].take(locations[0]),
                *locations[1:],
            ]
            yield pa.record_batch(columns, ["prefix", *LOCATION_FIELDS, *word_fields])

    schema = ", ".join(
        ["prefix binary", LOCATION_SCHEMA, *(f"{name} int" for name in word_fields)]
    )
    return texts.select("doc", "text").mapInArrow(sample_partition, schema)


def word_bounds(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of each word, one row per word. Words are delimited by ASCII whitespace."""
    codes = np.frombuffer(b" %b " % text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)


def _stack_with_row_index(
    chunks_per_text: Iterable[Iterable[tuple[np.ndarray, ...]]], n_fields: int
) -> np.ndarray:
    """Concatenate the fields of every chunk of every text, prepending the text's row index as the first field."""
    parts = [np.empty((1 + n_fields, 0), np.int32)]
    for row, chunks in enumerate(chunks_per_text):
        parts += [
            np.array([np.full(len(fields[0]), row), *fields], np.int32)
            for fields in chunks
        ]
    return np.concatenate(parts, axis=1)


def _merge_on_anchor(
    byte_locations: np.ndarray, word_locations: np.ndarray
) -> np.ndarray:
    """Full outer join byte and word locations on row and anchor, so an anchor found in both does not match itself."""
    keys = (
        locations[0].astype(np.int64) << 32 | locations[1]
        for locations in (byte_locations, word_locations)
    )
    _, byte_indices, word_indices = np.intersect1d(*keys, return_indices=True)
    joined = np.pad(byte_locations, [(0, len(WORD_LOCATION_FIELDS)), (0, 0)])
    joined[len(LOCATION_FIELDS) :, byte_indices] = word_locations[2:, word_indices]
    word_only = np.insert(
        np.delete(word_locations, word_indices, axis=1), [2, 2], 0, axis=0
    )
    return np.concatenate([joined, word_only], axis=1)


def _rank_positions(text: bytes, base: int, n_positions: int) -> np.ndarray:
    leading_bytes = np.ndarray(n_positions, "<u8", text, base, strides=1)
    return leading_bytes * HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
        n_positions, dtype=np.uint64
    )


def _select_anchors(
    text: bytes, min_length: int, n_candidates: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the lowest-ranked of each window's first ``n_candidates`` positions, with the window runs that share it."""
    n_windows = len(text) - min_length + 1
    for base in range(0, n_windows, _CHUNK_SIZE):
        min_ranks = _rank_positions(
            text, base, min(_CHUNK_SIZE, n_windows - base) + n_candidates - 1
        )
        width = 1
        while step := min(width, n_candidates - width):
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            width = width + step
        runs = run_offsets(min_ranks)
        yield base + (min_ranks[runs[:-1]] & _POSITION_MASK), base + runs[:-1], np.diff(
            runs
        )


def _select_word_anchors(
    text: bytes, min_words: int, depth: int, max_candidates: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``_select_anchors`` for variable-length word windows. Yields anchors as byte offsets and word indices."""
    starts, ends = word_bounds(text).T
    if (n_windows := len(starts) - min_words + 1) < 1:
        return
    candidate_counts = np.minimum(
        ends[min_words - 1 :] - starts[:n_windows] - depth + 1, max_candidates
    )
    for start, end in pairwise(run_offsets(starts[:n_windows] // _CHUNK_SIZE).tolist()):
        base = int(starts[start])
        n_candidates = candidate_counts[start:end]
        range_starts = starts[start:end] - base
        anchor_ranks = np.empty(end - start, np.uint64)
        range_ends = range_starts + n_candidates
        min_count = int(n_candidates.min())
        max_count = int(n_candidates.max())
        min_ranks = _rank_positions(text, base, int(range_ends[-1]))
        width = 1
        while True:
            if 2 * width >= min_count:
                mask = (width <= n_candidates) & (n_candidates <= 2 * width)
                anchor_ranks[mask] = np.minimum(
                    min_ranks[range_starts[mask]], min_ranks[range_ends[mask] - width]
                )
            if 2 * width >= max_count:
                break
            min_ranks = np.minimum(min_ranks[:-width], min_ranks[width:])
            width = 2 * width
        runs = run_offsets(anchor_ranks)
        anchors = base + (anchor_ranks[runs[:-1]] & _POSITION_MASK).astype(np.int64)
        yield anchors, starts.searchsorted(anchors, "right") - 1, start + runs[
            :-1
        ], np.diff(runs)


@dataclass(frozen=True)
class Level:
    """A suffix array with one row per ``prefix``. ``place`` is null once multiple suffixes are known to share it."""

    table: DataFrame
    n_rows: int
    path: str


@dataclass
class SuffixIndex:
    """A multi-level suffix index, with the oldest and largest level first.

    Equal suffixes are aggregated before any shuffle to avoid skew. New levels are written under ``folder`` if it is
    set, and to the workspace otherwise.
    """

    n_shards: int
    levels: list[Level] = field(default_factory=list)
    folder: str | None = None

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch from ``sample_anchored_suffixes`` and return its locations that have a match.

        The result also includes earlier locations matched for the first time, and may repeat some matched before.
        """
        self._merge_equal_levels()
        location_cols = [
            name
            for name in (*LOCATION_FIELDS, *WORD_LOCATION_FIELDS)
            if name in suffixes.columns
        ]
        unique_location = F.when(
            F.count("*") == 1,
            F.struct(*(F.any_value(name).alias(name) for name in location_cols)),
        )
        new_level = self._level(
            suffixes.groupBy("prefix").agg(unique_location.alias("place"))
        )
        level_matches = [
            level.table.join(new_level.table.hint("merge"), "prefix", "left_semi")
            for level in self.levels
        ]
        shared_prefixes = materialize(
            reduce(
                DataFrame.union, level_matches, new_level.table.filter("place IS NULL")
            )
        )
        self.levels.append(new_level)
        hashed = mark_hot_keys(
            suffixes.selectExpr("xxhash64(prefix) AS key", *location_cols), ["key"]
        )
        matched = lookup(
            hashed,
            shared_prefixes.selectExpr("xxhash64(prefix) AS key"),
            "key",
            "left_semi",
        )
        return matched.select(*location_cols).union(
            shared_prefixes.filter("place IS NOT NULL").select("place.*")
        )

    def _merge_equal_levels(self) -> None:
        while (
            len(self.levels) > 1
            and self.levels[-2].n_rows <= 1.5 * self.levels[-1].n_rows
        ):
            older = self.levels[-2].table
            newer = self.levels[-1].table.toDF("new_prefix", "new_place")
            merged = older.join(
                newer.hint("merge"), F.expr("prefix = new_prefix"), "full"
            ).selectExpr(
                "coalesce(prefix, new_prefix)",
                "if(prefix = new_prefix, NULL, coalesce(place, new_place))",
            )
            self.levels[-2:] = [
                self._level(merged.toDF("prefix", "place"), is_sharded=True)
            ]

    def _level(self, df: DataFrame, is_sharded: bool = False) -> Level:
        path = (
            f"{self.folder}/level-{uuid.uuid4().hex}"
            if self.folder
            else new_scratch_path(df.sparkSession, "level")
        )
        table = write_sorted_table(df, path, "prefix", self.n_shards, is_sharded)
        return Level(table, table.count(), path)
