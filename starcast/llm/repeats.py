"""Exact substring deduplication (based on Lee et al., "Deduplicating Training Data", 2022).

The suffix index returns the anchors that have a match. An exact verification pass then determines which of their
windows are duplicates, using progressively smaller bundles of adjacent windows. If a bundle's whole span occurs
twice, all its windows are duplicates. If its core (the substring common to all its windows) is unique, none are.
Only the remaining bundles, at match boundaries, are split further, along with one representative of each bundle
they might match. Verification only counts 128-bit fingerprints, so even a passage shared by a third of the corpus
is never collected into a single partition.

Passage length can also be measured in words. Word windows use the same index and the same verification pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starcast.files import read_json, write_json
from starcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_blocks,
)
from starcast.llm.suffix_index import (
    LEVEL_SCHEMA,
    LOCATION_FIELDS,
    LOCATION_SCHEMA,
    WORD_LOCATION_FIELDS,
    Level,
    SuffixIndex,
    sample_anchored_suffixes,
    word_bounds,
)
from starcast.llm.tables import (
    DOC_KEY_TYPE,
    doc_key,
    read_sorted_table,
    run_steps,
    write_sorted_table,
    text_or_empty,
)
from starcast.operators.skew import lookup, mark_hot_keys
from starcast.session import default_num_partitions
from starcast.sources.versions import VersionedFolder
from starcast.workspace import RollingCheckpointer, materialize, new_scratch_path

_TEXT_SCHEMA = f"key {DOC_KEY_TYPE}, text binary, doc bigint"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_BUNDLE_WIDTHS = (64, 8, 1)
_WORD_BUNDLE_WIDTHS = (25, 5, 1)
_BUNDLE_SCHEMA = f"{LOCATION_SCHEMA}, core bigint, whole bigint"
_BUNDLES_AT_ONCE = 1 << 14


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    n_batches: int = 4,
    min_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it falls within a ``min_length``-byte substring that also occurs at
    another position, in the same or any other document. All occurrences are removed, so ``kept`` may not be valid
    UTF-8. Null text is treated as empty. Rows with a null or duplicate ``doc_id`` are processed like any other, so
    a duplicate row counts as duplicate text. Other columns are ignored. Texts are indexed in ``n_batches`` batches,
    which does not affect the result.

    If ``min_words`` is set, an extra ``word_spans`` column reports passages of that many whole words that also
    occur elsewhere byte for byte, regardless of byte length. It contains maximal ranges of zero-based word indices,
    with words delimited by ASCII whitespace. These passages do not affect what is removed.
    """
    spark = docs.sparkSession
    n_shards = default_num_partitions(docs.sparkSession)
    texts = _write_sharded_texts(docs, new_scratch_path(spark, "texts"), n_shards)

    def find_matches() -> DataFrame:
        suffixes = sample_anchored_suffixes(texts, min_length, min_words)
        suffixes = suffixes.withColumn("batch", F.pmod(F.xxhash64("doc"), n_batches))
        path = new_scratch_path(spark, "suffixes")
        suffixes.write.partitionBy("batch").parquet(path)
        batches = spark.read.schema(suffixes.schema).parquet(path)
        index = SuffixIndex(n_shards)
        return reduce(
            DataFrame.union,
            (
                index.add(batches.filter(f"batch = {batch}"))
                for batch in range(n_batches)
            ),
        )

    return _strip_repeated_spans(texts, find_matches, min_length, min_words)


@dataclass(frozen=True)
class IncrementalCorpus:
    """A corpus ingested in batches and stored under ``path`` with its suffix index, so each text is indexed once.

    Later sessions can resume from the same directory, with one writer at a time. A batch is committed only after
    it is fully written, so a failed batch can be retried. Levels superseded by a merge remain on disk.
    """

    spark: SparkSession
    path: str
    min_length: int = 400

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its matches, both internal and against stored levels, without reading earlier texts.

        Rows are handled as in ``remove_repeats``, so adding a batch twice makes all of its texts duplicates.
        """
        index = self._index()
        with VersionedFolder(self.spark, self.path).publish() as batch:
            index.folder = batch.path
            texts = _write_sharded_texts(
                docs, f"{batch.path}/texts", index.n_shards, batch.number
            )
            suffixes = sample_anchored_suffixes(texts, self.min_length)
            run_steps(
                self.spark,
                lambda: index.add(materialize(suffixes)),
                f"{batch.path}/matches",
            )
            levels = {
                level.path.removeprefix(f"{self.path}/"): level.n_rows
                for level in index.levels
            }
            metadata = {
                "min_length": self.min_length,
                "n_shards": index.n_shards,
                "levels": levels,
            }
            write_json(self.spark, f"{batch.path}/index.json", metadata)

    def without_repeats(self) -> DataFrame:
        """Return the equivalent of ``remove_repeats`` over all batches added so far."""
        if not (
            batch_paths := [
                batch.path
                for batch in VersionedFolder(self.spark, self.path).versions()
            ]
        ):
            raise FileNotFoundError(f"no batch has been added to {self.path}")
        self._described(batch_paths[-1])
        stored_texts = self.spark.read.schema(_TEXT_SCHEMA).parquet(
            *(f"{batch}/texts" for batch in batch_paths)
        )
        matches = self.spark.read.parquet(
            *(f"{batch}/matches" for batch in batch_paths)
        )
        texts = write_sorted_table(
            stored_texts,
            new_scratch_path(self.spark, "texts"),
            "key",
            default_num_partitions(self.spark),
        )
        return _strip_repeated_spans(texts, matches.distinct, self.min_length)

    def _described(self, batch_path: str) -> dict:
        """Read a batch's index metadata. Raises ``ValueError`` if the index was built with another ``min_length``."""
        metadata = read_json(self.spark, f"{batch_path}/index.json")
        if metadata["min_length"] != self.min_length:
            raise ValueError(
                f"{self.path} is indexed for passages of {metadata['min_length']} bytes"
            )
        return metadata

    def _index(self) -> SuffixIndex:
        latest_batch = next(VersionedFolder(self.spark, self.path).newest_first(), None)
        if latest_batch is None:
            return SuffixIndex(default_num_partitions(self.spark))
        metadata = self._described(latest_batch.path)
        index = SuffixIndex(metadata["n_shards"])
        for name, n_rows in metadata["levels"].items():
            path = f"{self.path}/{name}"
            table = read_sorted_table(
                self.spark, path, LEVEL_SCHEMA, "prefix", index.n_shards
            )
            index.levels.append(Level(table, n_rows, path))
        return index


def _write_sharded_texts(
    docs: DataFrame, path: str, n_shards: int, batch_number: int = 0
) -> DataFrame:
    """Write texts as binary, bucketed by ``key``, with a surrogate ID ``doc`` that is unique across batches."""
    keyed_docs = docs.select(
        doc_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    # Assign IDs after the shuffle, so a retried task cannot move a row to another partition.
    # The low 33 bits hold the row number within a shard.
    row_id = F.monotonically_increasing_id() + (batch_number * n_shards << 33)
    docs_with_ids = keyed_docs.repartition(n_shards, "key").withColumn("doc", row_id)
    return write_sorted_table(docs_with_ids, path, "key", n_shards, is_sharded=True)


def _strip_repeated_spans(
    texts: DataFrame,
    find_matches: Callable[[], DataFrame],
    min_length: int,
    min_words: int | None = None,
) -> DataFrame:
    spark = texts.sparkSession

    def collect_spans(
        locations: DataFrame, length: int, name: str, in_words: bool = False
    ) -> DataFrame:
        repeated = _find_repeated_windows(
            texts, locations.toDF(*LOCATION_FIELDS).filter("n > 0"), length, in_words
        )
        return _collect_per_text(
            texts,
            repeated,
            f"struct(first AS start, first + n - 1 + {length} AS end)",
            name,
        )

    def find_repeated_spans() -> DataFrame:
        locations = run_steps(spark, find_matches)
        spans = collect_spans(locations.select(*LOCATION_FIELDS), min_length, "spans")
        if not min_words:
            return spans
        word_spans = collect_spans(
            locations.select("doc", *WORD_LOCATION_FIELDS),
            min_words,
            "word_spans",
            in_words=True,
        )
        return spans.join(word_spans, "key", "full")

    schema = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"
    if min_words:
        schema += f", word_spans {_SPANS_TYPE}"
    return texts.join(run_steps(spark, find_repeated_spans), "key", "left").mapInArrow(
        _remove_spans, schema
    )


def _collect_per_text(
    texts: DataFrame, rows: DataFrame, entry_expr: str, name: str
) -> DataFrame:
    """Collect each text's entries into a sorted array per ``key``, so joining them back does not shuffle the texts."""
    doc_entries = (
        rows.groupBy("doc")
        .agg(F.expr(f"collect_set({entry_expr}) AS entries"))
        .join(texts.drop("text"), "doc")
    )
    return doc_entries.groupBy("key").agg(
        F.expr(f"sort_array(flatten(collect_set(sort_array(entries)))) AS {name}")
    )


def _find_repeated_windows(
    texts: DataFrame, locations: DataFrame, length: int, in_words: bool
) -> DataFrame:
    """Return the duplicate windows in ``locations``, as runs of ``n`` starting at byte or word ``first`` of ``doc``."""
    hash_cols = ["core", "whole"]
    checkpoint = RollingCheckpointer(keep=2)
    repeated_dfs = []
    widths, max_width = (
        (_WORD_BUNDLE_WIDTHS, length // 2)
        if in_words
        else (_BUNDLE_WIDTHS, length // 4)
    )
    for width in (width for width in widths if width <= max_width):
        candidates = texts.join(
            _collect_per_text(texts, locations, "struct(anchor, first, n)", "bundles"),
            "key",
        ).drop("key")
        split_bundles = candidates.mapInArrow(
            partial(_split_bundles, length, width, in_words), _BUNDLE_SCHEMA
        )
        bundles = mark_hot_keys(checkpoint(split_bundles), hash_cols)
        location_aggs = [F.any_value(name).alias(name) for name in LOCATION_FIELDS]
        variants = checkpoint(
            bundles.groupBy(hash_cols).agg(F.count("*").alias("copies"), *location_aggs)
        )
        duplicates = lookup(
            bundles,
            variants.filter("copies > 1").select(hash_cols),
            hash_cols,
            "left_semi",
        )
        repeated_dfs.append(materialize(duplicates.select("doc", "first", "n")))
        cores = variants.groupBy("core").agg(
            F.expr("count(*) > 1 AND min(copies) = 1 AS is_open")
        )
        locations = lookup(variants, cores.filter("is_open"), "core", "left_semi")
    return reduce(DataFrame.union, repeated_dfs)


def _split_bundles(
    length: int, width: int, in_words: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split bundles where the window-to-anchor offset is a multiple of ``width``, so identical windows stay aligned."""
    for block in iter_row_blocks(batches):
        texts = block["text"].to_pylist()
        bundles = block["bundles"]
        hash_spans = (
            _make_word_hasher(texts) if in_words else partial(_hash_byte_spans, texts)
        )
        bundle_fields = np.array(
            [bundles.value_parent_indices(), *bundles.flatten().flatten()]
        )
        for rows, anchors, starts, n in np.array_split(
            bundle_fields, bundle_fields.shape[1] // _BUNDLES_AT_ONCE + 1, axis=1
        ):
            min_offsets = anchors - starts - n + 1
            max_offsets = anchors - starts
            n_parts = max_offsets // width - min_offsets // width + 1
            bases = concat_ranges(min_offsets // width, n_parts) * width
            rows, anchors, min_offsets, max_offsets = np.repeat(
                [rows, anchors, min_offsets, max_offsets], n_parts, axis=1
            )
            min_offsets = np.maximum(min_offsets, bases)
            max_offsets = np.minimum(max_offsets, bases + width - 1)
            yield pa.record_batch(
                {
                    "doc": block["doc"].take(rows),
                    "anchor": anchors.astype(np.int32),
                    "first": (anchors - max_offsets).astype(np.int32),
                    "n": (max_offsets - min_offsets + 1).astype(np.int32),
                    "core": hash_spans(
                        rows,
                        anchors - bases,
                        anchors - bases - width + 1 + length,
                        bases,
                    ),
                    "whole": hash_spans(
                        rows,
                        anchors - max_offsets,
                        anchors - min_offsets + length,
                        max_offsets + length,
                    ),
                }
            )


def _hash_byte_spans(
    texts: list[bytes], *rows_starts_ends_seeds: np.ndarray
) -> np.ndarray:
    spans = zip(*(column.tolist() for column in rows_starts_ends_seeds))
    hashes = [
        xxh3_64_intdigest(texts[row][start:end], seed)
        for row, start, end, seed in spans
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _make_word_hasher(texts: list[bytes]) -> Callable[..., np.ndarray]:
    """Return a variant of ``_hash_byte_spans`` for these texts that takes start and end positions as word indices."""
    bounds_per_text = [word_bounds(text).astype(np.int32) for text in texts]
    offsets = lengths_to_offsets([len(words) for words in bounds_per_text])
    bounds = np.concatenate(bounds_per_text)

    def hash_word_spans(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        return _hash_byte_spans(
            texts,
            rows,
            bounds[offsets[rows] + starts, 0],
            bounds[offsets[rows] + ends - 1, 1],
            seeds,
        )

    return hash_word_spans


def _merge_spans(spans: pa.ListArray) -> list[list[np.ndarray]]:
    """Merge each text's sorted spans where they overlap or touch, and return the merged starts and ends."""
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    all_starts, all_ends = np.array(spans.flatten().flatten(), np.int64)
    runs = []
    for start, end in zip(offsets, offsets[1:]):
        starts = all_starts[start:end]
        max_ends = np.maximum.accumulate(all_ends[start:end])
        gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
        runs.append(
            [
                np.append(starts[:1], starts[gaps + 1]),
                np.append(max_ends[gaps], max_ends[-1:]),
            ]
        )
    return runs


def _to_span_lists(runs: list[list[np.ndarray]]) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        list(np.concatenate(runs, axis=1)), ["start", "end"]
    )
    return to_list_array(lengths_to_offsets([len(starts) for starts, _ in runs]), spans)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans into maximal runs and remove them from the text."""
    for block in iter_row_blocks(batches):
        runs = _merge_spans(block["spans"])
        stripped_texts = []
        for text, (starts, ends) in zip(block["text"].to_pylist(), runs):
            stripped_texts.append(
                b"".join(
                    text[gap_start:gap_end]
                    for gap_start, gap_end in zip([0, *ends], [*starts, len(text)])
                )
            )
        columns = {
            "doc_id": pc.struct_field(block["key"], "doc_id"),
            "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
            "spans": _to_span_lists(runs),
            "kept": pa.array(stripped_texts, pa.binary()),
        }
        if "word_spans" in block.column_names:
            columns["word_spans"] = _to_span_lists(_merge_spans(block["word_spans"]))
        yield pa.record_batch(columns)
