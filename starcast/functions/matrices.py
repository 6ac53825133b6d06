"""Dense linear algebra on Arrow batches of low-dimensional vectors."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), dim)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def multiply_by_matrix(column: str, matrix: np.ndarray) -> Column:
    """Right-multiply each row's vector by a small constant matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors, len(matrix)) @ matrix)

    return multiply(column)


def solve_symmetric(upper_col: str, rhs_col: str, shared: np.ndarray) -> Column:
    """Solve ``(A + shared) x = rhs`` for each row, given A's upper triangle in row-major order."""
    dim = len(shared)
    rows, columns = np.triu_indices(dim)
    if dim == 2:
        # Use Cramer's rule in SQL to avoid a Python UDF for the common rank-2 model.
        a, b, d = (
            f"({upper_col}[{i}] + {value!r}D)"
            for i, value in enumerate(shared[rows, columns].tolist())
        )
        x = f"{rhs_col}[0]"
        y = f"{rhs_col}[1]"
        determinant = f"({a} * {d} - {b} * {b})"
        return F.expr(
            f"array(({d} * {x} - {b} * {y}) / {determinant}, ({a} * {y} - {b} * {x}) / {determinant})"
        )

    @F.arrow_udf("array<double>")
    def solve(upper_triangles: pa.Array, rhs: pa.Array) -> pa.Array:
        return to_vectors(
            solve_symmetric_batch(
                to_matrix(upper_triangles, len(rows)), to_matrix(rhs, dim), shared
            )
        )

    return solve(upper_col, rhs_col)


def solve_symmetric_batch(
    upper_triangles: np.ndarray, rhs: np.ndarray, addend: np.ndarray
) -> np.ndarray:
    """Solve ``(A + addend) x = rhs`` for each row in NumPy. ``addend`` is one shared matrix or one per row."""
    dim = rhs.shape[1]
    rows, columns = np.triu_indices(dim)
    matrices = np.empty((len(upper_triangles), dim, dim))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
    return np.linalg.solve(matrices + addend, rhs[..., None])[..., 0]


def normal_equations(
    keys: np.ndarray, vectors: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return one row per zero-based key, holding its count, the upper triangle of ``X'X``, and ``X'y``."""
    return np.column_stack(
        [
            np.bincount(keys),
            *(np.bincount(keys, term) for term in equation_terms(vectors, targets)),
        ]
    )


def equation_terms(vectors: np.ndarray, targets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the per-row contributions to each element of the upper triangle of ``X'X``, then of ``X'y``."""
    features = np.ascontiguousarray(vectors.T)
    operands = [
        *combinations_with_replacement(features, 2),
        *((targets, feature) for feature in features),
    ]
    return (left * right for left, right in operands)


def n_equation_terms(dim: int) -> int:
    """Return the length of a row of ``normal_equations``."""
    return (dim + 1) * (dim + 2) // 2
