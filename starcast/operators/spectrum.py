"""Compute the largest singular values of the mean-centred rating matrix A using block Lanczos on A'A.

Each iteration adds a table of Lanczos vectors with one row per item. The tables are bucketed so that earlier ones
are neither rewritten nor shuffled. Small matrices are multiplied using joins, and large ones using packed rating
blocks. Only square matrices with the same dimension as the vectors are collected to the driver.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.matrices import multiply_by_matrix
from starcast.functions.vectors import random_vector, build_vector
from starcast.operators.alternating import PartitionedRatings, sided
from starcast.operators.blocked_ratings import blocked
from starcast.operators.least_squares import gram_matrix
from starcast.operators.placement import find_collision_free_seed
from starcast.operators.ratings import PAIR
from starcast.session import num_buckets_for, is_small
from starcast.workspace import RollingCheckpointer, materialize, materialize_buckets

# Takes a DataFrame of ``item_id`` and ``vector`` plus the vector width, and returns A'A times those vectors.
_MatrixProduct = Callable[[DataFrame, int], DataFrame]

_ITEMS_PER_BUCKET = 50_000

# Extra vectors beyond the requested number, which speed up convergence of the smallest requested values.
_OVERSAMPLING_VECTORS = 14


def compute_singular_values(
    latest_ratings: DataFrame,
    k: int = 10,
    tolerance: float = 0.01,
    max_steps: int = 60,
    seed: int = 42,
) -> DataFrame:
    """Return the top ``k`` singular values of the mean-centred ratings, ranked by ``place``, with ``matrix_norm``.

    ``latest_ratings`` must have one rating per user-item pair. Iteration stops when the residuals guarantee
    that each value is within a relative ``tolerance`` of a true singular value.
    """
    ratings = materialize(latest_ratings.select(*PAIR, "rating"))
    mean, norm = ratings.selectExpr(
        "coalesce(avg(rating), 0)", "coalesce(sqrt(count(*) * var_pop(rating)), 0)"
    ).first()
    ids_by_key = {
        key: materialize(ratings.select(key).dropna().distinct()) for key in PAIR
    }
    n_users, n_items = (ids.count() for ids in ids_by_key.values())
    values = np.zeros(min(k, n_users, n_items))
    if norm > 0:
        cells = ratings.selectExpr(*PAIR, f"rating - ({mean!r}D) AS value")
        if not is_small(cells):
            hashes = {
                key: F.xxhash64(F.lit(find_collision_free_seed(ids)), key)
                for key, ids in ids_by_key.items()
            }
            cells = cells.dropna().withColumns(hashes)
        n_buckets = num_buckets_for(
            latest_ratings.sparkSession, n_items, _ITEMS_PER_BUCKET
        )
        initial = _init_vectors(cells, len(values) + _OVERSAMPLING_VECTORS, seed)
        with (_product_via_joins if is_small(cells) else _product_via_blocks)(
            cells
        ) as matmul:
            estimates = np.sqrt(
                _largest_eigenvalues(
                    matmul, initial, n_buckets, len(values), tolerance, max_steps
                )
            )
        values[: len(estimates)] = estimates
    exploded_values = F.posexplode(F.lit(values.tolist()).cast("array<double>"))
    return (
        latest_ratings.sparkSession.range(0, 1, 1, 1)
        .select(exploded_values)
        .selectExpr(
            "pos + 1 AS place", "col AS singular_value", f"{norm!r}D AS matrix_norm"
        )
    )


def _init_vectors(cells: DataFrame, width: int, seed: int) -> DataFrame:
    # Leading singular vectors concentrate on high-norm columns, so scale the initial vectors by the column norm.
    column_norms = cells.groupBy("item_id").agg(
        F.expr("sqrt(sum(value * value)) AS length")
    )
    with_noise = column_norms.withColumn("noise", random_vector("item_id", width, seed))
    return with_noise.select(
        "item_id", build_vector("length * noise[{i}]", width).alias("vector")
    )


@contextmanager
def _product_via_joins(cells: DataFrame) -> Iterator[_MatrixProduct]:
    checkpoint = RollingCheckpointer(keep=1)

    def matmul(vectors: DataFrame, width: int) -> DataFrame:
        return _multiply(
            partitioned,
            checkpoint(_multiply(partitioned, vectors, "user_id", width)),
            "item_id",
            width,
        )

    with sided(cells) as partitioned:
        yield matmul


@contextmanager
def _product_via_blocks(cells: DataFrame) -> Iterator[_MatrixProduct]:
    def matmul(vectors: DataFrame, width: int) -> DataFrame:
        packed = blocks.start(
            "item_id",
            width,
            lambda ids: ids.join(vectors.toDF("item_id", "features"), "item_id"),
        )
        return blocks.times_gram(packed, width).toDF("item_id", "vector")

    with blocked(cells.withColumnRenamed("value", "rating")) as blocks:
        yield matmul


def _largest_eigenvalues(
    matmul: _MatrixProduct,
    initial_vectors: DataFrame,
    n_buckets: int,
    k: int,
    tolerance: float,
    max_steps: int,
) -> np.ndarray:
    """Return the top ``k`` eigenvalues of A'A in descending order, or fewer if the rest are 0."""
    basis: list[DataFrame] = []

    def orthonormalize(
        vectors: DataFrame, n_basis: int, n_new: int
    ) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        bucketed = materialize_buckets(
            vectors.repartition(n_buckets, "item_id"), "item_id", n_buckets
        )
        return _orthonormalize_tail(_concat_vectors([*basis, bucketed]), n_basis, n_new)

    extended_basis, _, r_factor = orthonormalize(
        initial_vectors, 0, k + _OVERSAMPLING_VECTORS
    )
    projected = np.zeros((0, 0))
    for _ in range(max_steps):
        offset, width = len(projected), len(r_factor)
        new_block = extended_basis.selectExpr(
            "item_id", f"slice(vector, {offset + 1}, {width}) AS vector"
        )
        basis.append(materialize_buckets(new_block, "item_id", n_buckets))
        extended_basis, h_factor, r_factor = orthonormalize(
            matmul(basis[-1], width), offset + width, width
        )

        projected = np.pad(projected, (0, width))
        projected[:, offset:] = h_factor
        eigvals, eigvecs = np.linalg.eigh(projected, UPLO="U")
        eigvals = np.maximum(eigvals[::-1][:k], 0)
        eigvecs = eigvecs[:, ::-1][:, :k]
        residuals = np.linalg.norm(r_factor @ eigvecs[offset:], axis=0)
        if np.all(
            residuals <= (1 - (1 + tolerance) ** -2) * eigvals + 1e-12 * eigvals[0]
        ):
            return eigvals
    raise RuntimeError(f"singular values did not converge in {max_steps} steps")


def _concat_vectors(dfs: list[DataFrame]) -> DataFrame:
    """Join the DataFrames on ``item_id`` and concatenate each item's vectors."""
    vector_cols = [f"vector_{i}" for i in range(len(dfs))]
    renamed_dfs = (df.toDF("item_id", name) for df, name in zip(dfs, vector_cols))
    joined = reduce(
        lambda left, right: left.join(right.hint("merge"), "item_id"), renamed_dfs
    )
    return joined.select("item_id", F.concat(*vector_cols).alias("vector"))


def _multiply(
    cells: PartitionedRatings, vectors: DataFrame, key: str, width: int
) -> DataFrame:
    """Multiply the matrix, or its transpose, by a block of vectors. The result has one row per ``key``."""
    products = build_vector("sum(value * vector[{i}])", width).alias("vector")
    return cells.with_other_side(key, vectors).groupBy(key).agg(products)


def _orthonormalize_tail(
    df: DataFrame, n_basis: int, n_new: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Transform columns ``[Q W]``, with Q orthonormal, into orthonormal ``[Q P]`` such that ``W = Q H + P R``.

    Returns the transformed DataFrame, H and R. The Gram matrix retains only half the significant digits of W.
    If W is nearly rank-deficient, such as when one item dominates, the first pass scales up its near-zero
    directions and a second pass drops those that turn out to be rounding error.
    """
    h_factor = np.zeros((n_basis, n_new))
    r_factor = np.eye(n_new)
    for is_second_pass in (False, True):
        gram = gram_matrix(df, "vector", n_basis + n_new)
        coeffs = np.linalg.solve(gram[:n_basis, :n_basis], gram[:n_basis, n_basis:])
        eigvals, eigvecs = np.linalg.eigh(
            gram[n_basis:, n_basis:] - gram[n_basis:, :n_basis] @ coeffs
        )
        scale = np.trace(gram[n_basis:, n_basis:])
        is_well_conditioned = eigvals[0] > 1e-8 * scale
        if is_second_pass:
            eigvals, eigvecs = eigvals[eigvals > 1e-10], eigvecs[:, eigvals > 1e-10]
        norms = np.sqrt(np.maximum(eigvals, 1e-13 * scale + np.finfo(float).tiny))
        xform = np.block(
            [
                [np.eye(n_basis), -coeffs @ eigvecs / norms],
                [np.zeros((n_new, n_basis)), eigvecs / norms],
            ]
        )
        df = df.withColumn("vector", multiply_by_matrix("vector", xform))
        h_factor = h_factor + coeffs @ r_factor
        r_factor = (eigvecs * norms).T @ r_factor
        if is_well_conditioned:
            break
    return df, h_factor, r_factor
