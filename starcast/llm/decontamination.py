"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes only the words at the 1 positions of a mask (Ma, Tromp and Li, "PatternHunter", 2002). The
masks are chosen so that at least one avoids the substitutions, wherever they fall in a window. Documents and
benchmark items are joined on their seeds, and the window around each hit is then verified word by word.

Almost all corpus seeds have no match. A Bloom filter bitmap of the benchmark seeds drops them during the scan, so
the join sees few false positives and no text is shuffled. The bitmap grows with the benchmark up to a size limit.
Beyond that, the seeds are hash-partitioned across several bitmaps, and the corpus is scanned once per bitmap.

A phrase shared by many items is a hot key: it would pair each of them with every document that contains it. For
hot seeds, windows are instead joined on masks that cover as many words as an overlap requires, so that only true
overlaps match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_blocks,
)
from starcast.llm.tables import DOC_KEY_TYPE, doc_key, run_steps, text_or_empty
from starcast.llm.words import EncodedWords
from starcast.operators.skew import lookup, mark_hot_keys, tiled_join
from starcast.workspace import materialize

# A bitmap uses 8 to 64 MB of 64-bit slots, and each seed sets six bits in one slot.
# At two seeds per slot, the false positive rate is about 1 in 2,000.
_MIN_SLOTS, _MAX_SLOTS = 1 << 20, 1 << 23
_SEEDS_PER_SLOT = 2
_BIT_SHIFTS = (28, 34, 40, 46, 52, 58)

_HITS_AT_ONCE = 1 << 16

# A seed that occurs in more windows than this is treated as hot. This affects only the plan, never the result.
_CROWDED_WINDOWS = 256


@dataclass(frozen=True)
class SeedSettings:
    """Matching settings: an overlap is ``window`` consecutive item words with at most ``substitutions`` replaced.

    An item shorter than the window is compared in full and needs ``n_equal`` matching words, or all its words if
    it has fewer. An item shorter than every mask provides too little evidence and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        if self.window > 63:
            raise ValueError("a window has at most 63 words")
        if not all(
            mask.startswith("1") and mask.endswith("1") and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask starts and ends with 1, and is no longer than the window"
            )
        placements = [
            {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(f"the masks would miss substitutions at {replaced}")

    @property
    def n_equal(self) -> int:
        """The minimum number of matching words in a full window."""
        return self.window - self.substitutions

    @property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of its window."""
        return self.window - min(map(len, self.masks))


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return verified overlaps: ``doc`` (see ``doc_key``), ``item_id``, ``first_word``, ``n_words``, ``n_replaced``.

    Words are lowercased runs of letters and digits, indexed from 0. A window shared by several items is
    attributed to the smallest ``item_id``. Null and empty texts on either side never match.
    """
    return run_steps(
        docs.sparkSession,
        lambda: _find_overlaps(docs, benchmark, settings, every_item=True).distinct(),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and ``n_overlap_words`` for each input row.

    Rows with a null or duplicate ``doc_id`` are each evaluated on their own text. Other columns are ignored.
    An item with a null id counts as contamination but is not listed. With an empty benchmark, every document
    is clean.
    """
    overlaps = benchmark_overlaps(docs, benchmark, settings)
    covered = overlaps.selectExpr(
        "doc",
        "item_id",
        "explode(sequence(first_word, first_word + n_words - 1)) AS word",
    )
    doc_stats = covered.groupBy("doc").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        F.expr("size(collect_set(word)) AS n_words"),
    )
    return (
        docs.select(doc_key().alias("doc"))
        .join(doc_stats, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "n_words IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "bigint(coalesce(n_words, 0)) AS n_overlap_words",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return the rows whose text does not overlap the benchmark, with all columns unchanged."""
    contaminated = run_steps(
        docs.sparkSession,
        lambda: _find_overlaps(docs, benchmark, settings, every_item=False)
        .select("doc")
        .distinct(),
    )
    return docs.join(contaminated, doc_key() == contaminated["doc"], "left_anti")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings, every_item: bool
) -> DataFrame:
    """Return all verified windows, with duplicates. Without ``every_item``, some matching items may be omitted."""
    seeds = materialize(
        _item_seeds(benchmark, settings).withColumn("n_words", F.size("words"))
    )
    scans = (
        materialize(_document_seeds(docs, bitmap, settings))
        for bitmap in _iter_bitmaps(seeds)
    )
    hits = mark_hot_keys(reduce(DataFrame.union, scans), ["seed"])
    stats = seeds.groupBy("seed").agg(
        F.expr("count(*) AS n"), F.expr("collect_set(struct(shift, n_words)) AS shapes")
    )
    hot_seeds = materialize(stats.filter(f"n > {_CROWDED_WINDOWS}"))
    doc_words_expr = f"slice(context, {settings.lead} - shift + 1, n_words) AS found"
    window_cols = ["doc", "position - shift AS first_word", "n_words", doc_words_expr]
    pairs = lookup(hits, lookup(seeds, hot_seeds, "seed", "left_anti"), "seed", "inner")
    pairs = pairs.selectExpr(*window_cols, "item_id", "words")
    if not hot_seeds.isEmpty():
        hot_windows = (
            lookup(hits, hot_seeds, "seed", "inner")
            .select("*", F.inline("shapes"))
            .selectExpr(*window_cols)
            .distinct()
        )
        item_windows = (
            lookup(seeds, hot_seeds, "seed", "left_semi")
            .select("item_id", "words")
            .distinct()
        )
        item_windows = _with_full_seeds(item_windows, "words", settings)
        if not every_item:
            item_windows = (
                item_windows.groupBy("seed")
                .agg(F.expr("min(struct(item_id, words)) one"))
                .select("seed", "one.*")
            )
        doc_windows = _with_full_seeds(hot_windows, "found", settings)
        pairs = pairs.unionByName(
            tiled_join(doc_windows, item_windows, "seed").drop("seed")
        )
    n_replaced_expr = "size(array_remove(zip_with(found, words, (a, b) -> a = b), true)) AS n_replaced"
    in_bounds = pairs.filter("NOT array_contains(found, 0L)")
    compared = in_bounds.selectExpr(
        "doc", "item_id", "first_word", "n_words", n_replaced_expr
    )
    return compared.filter(
        f"n_words - n_replaced >= least(n_words, {settings.n_equal})"
    )


def _with_full_seeds(
    windows: DataFrame, words: str, settings: SeedSettings
) -> DataFrame:
    """Explode windows into one row per combination of substituted positions, hashing the other words as ``seed``."""
    masks_by_length = [
        [
            sum(1 << pos for pos in positions)
            for positions in combinations(range(n), max(n - settings.n_equal, 0))
        ]
        for n in range(settings.window + 1)
    ]
    masked = windows.withColumn(
        "ignored", F.explode(F.lit(masks_by_length)[F.size(words)])
    )
    seed_expr = f"xxhash64(ignored, filter({words}, (word, place) -> getbit(bigint(ignored), place) = 0)) AS seed"
    return masked.selectExpr(*windows.columns, seed_expr)


def _compute_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the spaced seed at every position where the mask fits."""
    n_seeds = len(hashes) - len(mask) + 1
    seeds = np.full(n_seeds, int(mask, 2), np.uint64)
    for pos, bit in enumerate(mask):
        if bit == "1":
            seeds *= HASH_MULTIPLIER
            seeds += hashes[pos : pos + n_seeds]
    return seeds.view(np.int64)


def _slice_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_list_array(
        lengths_to_offsets(lengths),
        hashes[concat_ranges(starts, lengths)].view(np.int64),
    )


def _item_seeds(benchmark: DataFrame, settings: SeedSettings) -> DataFrame:
    """Return one row per distinct window of ``words`` and ``seed`` in it, with the seed's word offset as ``shift``."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches):
            words = EncodedWords.normalized(block["text"])
            hashes, text_starts = words.padded_hashes(settings.window)
            n_windows = np.maximum(words.lengths - settings.window + 1, 1)
            starts = concat_ranges(text_starts, n_windows)
            item_indices = np.repeat(np.arange(len(block)), n_windows)
            lengths = np.minimum(words.lengths, settings.window)[item_indices]
            for mask in settings.masks:
                seeds = _compute_seeds(hashes, mask)
                for shift in range(settings.window - len(mask) + 1):
                    fits = lengths >= shift + len(mask)
                    yield pa.record_batch(
                        {
                            "item_id": block["item_id"].take(item_indices[fits]),
                            "seed": seeds[starts[fits] + shift],
                            "shift": np.full(fits.sum(), shift, np.int32),
                            "words": _slice_hashes(hashes, starts[fits], lengths[fits]),
                        }
                    )

    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    windows = items.mapInArrow(
        extract_seeds, "item_id bigint, seed bigint, shift int, words array<bigint>"
    )
    return windows.groupBy("seed", "shift", "words").agg(
        F.min("item_id").alias("item_id")
    )


@dataclass(frozen=True)
class _Bitmap:
    """A sparse Bloom filter of ``n_slots`` slots (a power of two); the slots indexed by ``used`` hold ``bits``."""

    n_slots: int
    used: np.ndarray
    bits: np.ndarray


def _iter_bitmaps(seeds: DataFrame) -> Iterator[_Bitmap]:
    """Yield one bitmap per hash partition of the seeds. Their number and size never affect the result."""
    required_slots = max(
        seeds.agg(F.approx_count_distinct("seed")).first()[0] // _SEEDS_PER_SLOT,
        _MIN_SLOTS,
    )
    n_slots = min(1 << (required_slots - 1).bit_length(), _MAX_SLOTS)
    n_bitmaps = math.ceil(required_slots / n_slots)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    for index in range(n_bitmaps):
        partition = seeds.filter(f"pmod(xxhash64(seed), {n_bitmaps}) = {index}")
        slots = (
            partition.groupBy(F.expr(f"seed & {n_slots - 1}"))
            .agg(F.expr(f"bit_or({bits_expr})"))
            .toArrow()
        )
        yield _Bitmap(n_slots, slots[0].to_numpy(), slots[1].to_numpy())


def _document_seeds(
    docs: DataFrame, bitmap: _Bitmap, settings: SeedSettings
) -> DataFrame:
    """Return the seeds that pass the bitmap, with surrounding word hashes as ``context`` (0 outside the text)."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(bitmap.n_slots, np.int64)
        slot_mask = bitmap.n_slots - 1
        slots[bitmap.used] = bitmap.bits
        for block in iter_row_blocks(batches):
            hashes, text_starts = EncodedWords.normalized(block["text"]).padded_hashes(
                settings.window
            )
            for mask in settings.masks:
                seeds = _compute_seeds(hashes, mask)
                hits = np.flatnonzero(slots[seeds & slot_mask])
                hits = hits[hashes[hits] != 0]
                for shift in _BIT_SHIFTS:
                    hits = hits[
                        slots[seeds[hits] & slot_mask] >> (seeds[hits] >> shift & 63)
                        & 1
                        == 1
                    ]
                for hit_batch in np.array_split(hits, len(hits) // _HITS_AT_ONCE + 1):
                    rows = np.searchsorted(text_starts, hit_batch, "right") - 1
                    lengths = np.full(len(hit_batch), settings.lead + settings.window)
                    yield pa.record_batch(
                        {
                            "doc": block["doc"].take(rows),
                            "position": hit_batch - text_starts[rows],
                            "seed": seeds[hit_batch],
                            "context": _slice_hashes(
                                hashes, hit_batch - settings.lead, lengths
                            ),
                        }
                    )

    schema = f"doc {DOC_KEY_TYPE}, position bigint, seed bigint, context array<bigint>"
    return docs.select(
        doc_key().alias("doc"), text_or_empty().alias("text")
    ).mapInArrow(extract_seeds, schema)
