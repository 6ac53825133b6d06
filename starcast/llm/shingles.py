"""Shingling and initial candidate regions for a Jaccard similarity join.

Unrelated texts share no shingles, so they are all at distance 1 from any sampled pivot and Voronoi partitioning
cannot separate them. The initial pivots come from prefix filtering instead: each shingle uses one of the texts
containing it as its pivot. With shingles ordered from rare to common, two similar texts must share a shingle in
their prefixes (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007), so both are assigned to
the region of that shingle's pivot. A text whose prefix shingles are all unique gets no region, and its shingle set
is never shuffled.

Shingle frequencies are counted across all texts, in packed buckets of about five bytes per shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    concat_ranges,
    iter_row_blocks,
    run_offsets,
    unpack_binary,
)
from starcast.llm.tables import map_groups
from starcast.llm.words import EncodedWords
from starcast.operators.skew import lookup, mark_hot_keys
from starcast.session import default_num_partitions
from starcast.workspace import materialize

_BUCKET_SHINGLES = 2_000_000

# Hot shingles would skew their bucket, so they are detected by sampling and bucketed by a per-document salt instead.
# Every shingle ordering yields the same similar pairs, so sampling never affects the result.
_SAMPLE_SHARE = 1 / 128
_HOT_IN_SAMPLE = 8
_MAX_HOT_SHINGLES = 1 << 17
_FIRST_HOT_TIER = 64


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted 64-bit hashes of each text's distinct ``size``-word shingles.

    Text is split on ASCII whitespace after lowercasing A-Z. A text with fewer than ``size`` words yields one
    shingle, and a text with no words yields none.
    """
    words = EncodedWords.split(pc.ascii_lower(texts))
    hashes, starts = words.padded_hashes(size)
    ngram_hashes = np.zeros(len(hashes) - size, np.uint64)
    for i in range(size):
        ngram_hashes = (
            ngram_hashes ^ ngram_hashes >> np.uint64(32)
        ) * HASH_MULTIPLIER + hashes[i : i + len(ngram_hashes)]
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    offsets = lengths_to_offsets(counts)
    shingles = ngram_hashes[concat_ranges(starts, counts)].view(np.int64)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, offsets_to_parent_indices(offsets))[:-1]
    return np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]


@dataclass(frozen=True)
class _HotShingles:
    """Lookup table of hot shingles: sorted ``marks`` (low 32 hash bits), each with a frequency tier and pivot."""

    marks: np.ndarray
    tiers: np.ndarray
    pivots: np.ndarray

    def find(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot entries in ``marks`` and their positions in this table."""
        positions = np.searchsorted(self.marks, marks)
        hot_indices = np.flatnonzero(np.append(self.marks, 1 << 32)[positions] == marks)
        return hot_indices, positions[hot_indices]


def assign_regions(
    texts: DataFrame, nodes: DataFrame, size: int, similarity: Fraction
) -> DataFrame:
    """Return the nodes that may have a near-duplicate, with their ``doc``, ``regions`` and ``centrality``.

    Any two similar nodes share a region. Centrality is high for texts whose shingles occur in many other texts.
    """
    n_shingles = nodes.agg(F.expr("sum(n_shingles * copies)")).first()[0] or 0
    n_buckets = max(
        default_num_partitions(texts.sparkSession), n_shingles // _BUCKET_SHINGLES
    )
    keyed_texts = texts.selectExpr(
        "doc.text_hash AS owner", "hash(doc) AS salt", "text"
    )
    hot = _find_hot_shingles(keyed_texts, size)
    schema = "bucket bigint, owners binary, runs binary, marks binary"
    buckets = keyed_texts.mapInArrow(
        partial(_bucket_shingles, size, n_buckets, hot), schema
    )
    schema = "owner bigint, tier int, pivot bigint, n bigint"
    partial_counts = map_groups(
        buckets, ["bucket"], [], partial(_count_shared_shingles, hot), schema
    )
    shingle_counts = (
        partial_counts.repartition("owner")
        .groupBy("owner", "tier", "pivot")
        .agg(F.sum("n").alias("n"))
    )

    # Accumulate from most to least frequent, so shingles unique to one text do not need to be listed.
    frequency_window = Window.partitionBy("owner").orderBy(
        F.desc("tier"), F.desc("pivot")
    )
    cumulative_counts = shingle_counts.withColumn(
        "n_left", F.sum("n").over(frequency_window)
    )
    node_sizes = nodes.selectExpr(
        "digest.high AS owner", "node", "first_id", "n_shingles * copies AS n_all"
    )
    prefix_filter = (
        f"n_left * {similarity.denominator} >= n_all * {similarity.numerator}"
    )
    node_regions = (
        cumulative_counts.join(node_sizes, "owner")
        .groupBy("owner", "node", "first_id")
        .agg(
            F.expr(f"collect_set(pivot) FILTER (WHERE {prefix_filter}) AS regions"),
            F.expr("sum(n * tier) / max(n_all) AS centrality"),
        )
    )
    doc_expr = "struct(first_id AS doc_id, owner AS text_hash) AS doc"
    members = materialize(
        node_regions.selectExpr(
            doc_expr, "node", "centrality", "explode(regions) AS region"
        )
    )
    shared_regions = members.groupBy("region").count().filter("count > 1")
    candidates = lookup(
        mark_hot_keys(members, ["region"]), shared_regions, "region", "left_semi"
    )
    return candidates.groupBy("doc", "node", "centrality").agg(
        F.collect_list("region").alias("regions")
    )


def _find_hot_shingles(keyed_texts: DataFrame, size: int) -> _HotShingles:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches):
            offsets, shingles = shingle_sets(block["text"], size)
            yield pa.record_batch(
                {
                    "owner": block["owner"].take(offsets_to_parent_indices(offsets)),
                    "mark": shingles.astype(np.int32),
                }
            )

    sample = keyed_texts.sample(_SAMPLE_SHARE, seed=0).mapInArrow(
        explode_shingles, "owner bigint, mark int"
    )
    counts = sample.groupBy("mark").agg(
        F.count("*").alias("n"), F.min("owner").alias("pivot")
    )
    top_shingles = (
        counts.filter(F.col("n") >= _HOT_IN_SAMPLE)
        .orderBy(F.desc("n"), "mark")
        .limit(_MAX_HOT_SHINGLES)
    )
    marks, frequencies, pivots = (
        column.to_numpy() for column in top_shingles.toArrow().sort_by("mark").columns
    )
    return _HotShingles(marks, _FIRST_HOT_TIER + np.frexp(frequencies)[1], pivots)


def _bucket_shingles(
    size: int, n_buckets: int, hot: _HotShingles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and bucket: packed shingle ``marks``, with ``owners`` run-length encoded by ``runs``."""
    for block in iter_row_blocks(batches):
        offsets, shingles = shingle_sets(block["text"], size)
        rows = offsets_to_parent_indices(offsets)
        marks = shingles.astype(np.int32)
        buckets = shingles >> 32
        hot_indices, _ = hot.find(marks)
        buckets[hot_indices] = block["salt"].to_numpy()[rows[hot_indices]]
        buckets = (buckets % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        buckets, rows = buckets[order], rows[order]
        runs = run_offsets(buckets, rows)
        bucket_offsets = run_offsets(buckets[runs[:-1]])
        yield pa.record_batch(
            {
                "bucket": buckets[runs[bucket_offsets[:-1]]].astype(np.int64),
                "owners": pack_binary(
                    bucket_offsets, block["owner"].to_numpy()[rows[runs[:-1]]]
                ),
                "runs": pack_binary(bucket_offsets, np.diff(runs).astype(np.int32)),
                "marks": pack_binary(runs[bucket_offsets], marks[order]),
            }
        )


def _count_shared_shingles(hot: _HotShingles, bucket: pa.RecordBatch) -> dict:
    """Count each owner's shared shingles by frequency tier and pivot. Hash collisions only add extra candidates."""
    run_owners = unpack_binary(bucket["owners"], np.int64)[1]
    run_lengths = unpack_binary(bucket["runs"], np.int32)[1]
    entries = unpack_binary(bucket["marks"], np.int32)[1].astype(
        np.int64
    ) << 32 | offsets_to_parent_indices(lengths_to_offsets(run_lengths))
    entries.sort()
    owners = run_owners[entries & 0xFFFFFFFF]
    group_offsets = run_offsets(entries >> 32)
    starts = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    tiers = np.frexp(sizes)[1]
    pivots = np.minimum.reduceat(owners, starts)
    is_shared = pivots != np.maximum.reduceat(owners, starts)
    hot_indices, positions = hot.find(entries[starts] >> 32)
    tiers[hot_indices], pivots[hot_indices], is_shared[hot_indices] = (
        hot.tiers[positions],
        hot.pivots[positions],
        True,
    )
    sizes = sizes[is_shared]
    shared = pa.table(
        {
            "owner": owners[concat_ranges(starts[is_shared], sizes)],
            "tier": np.repeat(tiers[is_shared], sizes),
            "pivot": np.repeat(pivots[is_shared], sizes),
        }
    )
    counts = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return {
        name: column.combine_chunks()
        for name, column in zip([*shared.column_names, "n"], counts.columns)
    }
