"""Exact near-duplicate detection by cosine similarity, using tiled products of int8-quantized vectors.

A unit vector ``u`` is stored as int8 codes, a scale, and the norm ``e(u)`` of its quantization error. By the
Cauchy-Schwarz inequality, the cosine similarity of ``u`` and ``v`` exceeds the dot product of their quantized forms
by at most ``e(u) + e(v) + e(u) e(v)``. Only the quantized vectors are shuffled to the tiles. A second pass fetches
the full vectors of the few candidates in each tile, and recomputes only the pairs that the bound cannot rule out.

Identical vectors are deduplicated first, and each tile emits link counts and a spanning forest instead of pairs, so
a large group of duplicates needs no more memory than other rows. The number of tiles grows quadratically with the
number of distinct vectors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import flatten_list_array, pack_binary, unpack_binary
from starcast.llm.components import (
    distinct_nodes,
    join_by_digest,
    merge_labels,
    with_components,
)
from starcast.llm.tables import digest, map_groups, run_steps
from starcast.operators.skew import lookup
from starcast.workspace import materialize

_TILE_KEYS = ["dimension", "left", "right"]

# Batch sizes: tile rows per matrix multiplication, and vector elements per exact recomputation.
_STRIP_ROWS = 128
_EXACT_BATCH_ELEMENTS = 1 << 21

# Much larger than the floating-point error from evaluating the bound itself.
_SIMILARITY_TOLERANCE = 1e-5


def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.9, block_rows: int = 4096
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``threshold``.
    ``component_id`` is the smallest ``vec_id`` in the connected component, and ``kept`` is true for rows with that
    id. A vector that is null, empty or zero, or has a null or non-finite element, is never linked, nor are vectors
    of different dimensions. Duplicate rows are linked to each other. A row with a null id is linked like any other
    but is never kept. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    fingerprint = F.when(F.expr(is_valid), digest(F.col("embedding")))
    rows = embeddings.select(
        F.col("vec_id").alias("id"), fingerprint.alias("digest"), "embedding"
    )

    def compute_components() -> DataFrame:
        nodes = distinct_nodes(rows.filter("digest IS NOT NULL"))
        candidates = _find_candidate_nodes(
            _quantized_blocks(nodes, block_rows), threshold
        )
        vectors = lookup(
            candidates, nodes.select("node", "copies", "embedding"), "node", "inner"
        )
        schema = "node bigint, other bigint, n_links bigint"
        links = materialize(
            map_groups(
                vectors,
                _TILE_KEYS,
                ["block"],
                partial(_compute_exact_links, threshold),
                schema,
            )
        )
        counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked = with_components(nodes.drop("embedding"), links).join(
            counts, "node", "left"
        )
        return linked.selectExpr(
            "digest", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
        )

    grouped = join_by_digest(
        rows.drop("embedding"), run_steps(embeddings.sparkSession, compute_components)
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    return grouped.withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize and quantize vectors, returning their int8 codes, scales and quantization error norms."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(normalized).max(axis=1) / 127
    codes = np.rint(normalized / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(normalized - codes * scales[:, None], axis=1)


def find_candidate_pairs(
    codes: np.ndarray,
    scales: np.ndarray,
    errors: np.ndarray,
    n_left: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs whose similarity may reach the threshold.

    The first ``n_left`` rows are compared with the remaining rows, or with each other if there are none.
    """
    # Sums of int8 products are exact in float32 below 2^24, and float matrix multiplication is much faster.
    float_codes = codes.astype(
        np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
    )
    for start in range(0, n_left, _STRIP_ROWS):
        strip = slice(start, min(start + _STRIP_ROWS, n_left))
        right_start = n_left if n_left < len(codes) else start
        products = float_codes[strip] @ float_codes[right_start:].T
        products *= scales[right_start:].astype(products.dtype)
        cutoffs = (
            threshold
            - _SIMILARITY_TOLERANCE
            - _error_bound(errors[strip], errors.max())
        ) / scales[strip]
        candidates = np.flatnonzero(products.max(axis=1) >= cutoffs)
        rows, columns = np.nonzero(products[candidates] >= cutoffs[candidates, None])
        left = candidates[rows] + start
        right = columns + right_start
        upper_bounds = products[candidates[rows], columns] * scales[
            left
        ] + _error_bound(errors[left], errors[right])
        is_candidate = (upper_bounds >= threshold - _SIMILARITY_TOLERANCE) & (
            left < right
        )
        yield left[is_candidate], right[is_candidate]


def _error_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left + right + left * right


def _to_scaled_vectors(rows: pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as doubles, each scaled by a power of two to avoid overflow or underflow when squared."""
    vectors = (
        flatten_list_array(rows["embedding"])[1]
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _quantized_blocks(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Quantize the vectors of each dimension and pack them into ``n_blocks`` rows of about ``block_rows`` vectors."""

    def pack_block(rows: pa.RecordBatch) -> dict:
        codes, scales, errors = quantize(_to_scaled_vectors(rows))
        arrays = {
            "nodes": rows["node"].to_numpy(),
            "codes": codes.ravel(),
            "scales": scales,
            "errors": errors,
        }
        block = {
            name: pack_binary([0, len(values)], values)
            for name, values in arrays.items()
        }
        return {key: rows[key][:1] for key in keys} | block

    keys = ["dimension", "n_blocks", "block"]
    vectors = nodes.selectExpr("size(embedding) AS dimension", "node", "embedding")
    counts = materialize(
        vectors.groupBy("dimension").agg(
            F.expr(f"ceil(count(*) / {block_rows}) AS n_blocks")
        )
    )
    bucketed = lookup(vectors, counts, "dimension").withColumn(
        "block", F.expr("pmod(xxhash64(node), n_blocks)")
    )
    schema = "dimension int, n_blocks bigint, block bigint, nodes binary, codes binary, scales binary, errors binary"
    return map_groups(bucketed, keys, [], pack_block, schema)


def _find_candidate_nodes(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return, for each tile (pair of blocks), the nodes that may have a match in it."""

    def filter_tile(tile: pa.RecordBatch) -> dict:
        offsets, nodes = unpack_binary(tile["nodes"], np.int64)
        codes = unpack_binary(tile["codes"], np.int8)[1].reshape(len(nodes), -1)
        scales, errors = (
            unpack_binary(tile[name], np.float64)[1] for name in ("scales", "errors")
        )
        is_candidate = np.zeros(len(nodes), bool)
        for left, right in find_candidate_pairs(
            codes, scales, errors, offsets[1], threshold
        ):
            is_candidate[left] = is_candidate[right] = True
        sides = (np.flatnonzero(is_candidate) >= offsets[1]).astype(np.int64)
        return {key: tile[key].take(sides) for key in [*_TILE_KEYS, "block"]} | {
            "node": nodes[is_candidate]
        }

    replicated = blocks.withColumn(
        "partner", F.explode(F.expr("sequence(0L, n_blocks - 1)"))
    )
    tiles = replicated.selectExpr(
        "*", "least(block, partner) AS left", "greatest(block, partner) AS right"
    )
    schema = "dimension int, left bigint, right bigint, block bigint, node bigint"
    return map_groups(tiles, _TILE_KEYS, ["block"], filter_tile, schema)


def _compute_exact_links(threshold: float, tile: pa.RecordBatch) -> dict:
    """Return each linked node's count of linked rows and its component representative (``other``) within a tile."""
    vectors = _to_scaled_vectors(tile)
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    labels = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for pairs in map(
        np.array,
        find_candidate_pairs(
            *quantize(vectors), np.count_nonzero(blocks == blocks[0]), threshold
        ),
    ):
        for left, right in np.array_split(
            pairs,
            pairs.shape[1] * vectors.shape[1] // _EXACT_BATCH_ELEMENTS + 1,
            axis=1,
        ):
            is_match = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                / (norms[left] * norms[right])
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            merge_labels(labels, left, right)
    linked = np.flatnonzero(n_links)
    return {
        "node": tile["node"].take(linked),
        "other": tile["node"].take(labels[linked]),
        "n_links": n_links[linked],
    }
