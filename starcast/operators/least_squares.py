"""Distributed least squares: the normal equations are aggregated in Spark, leaving only small systems to solve."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.matrices import solve_symmetric, to_matrix
from starcast.operators.skew import get_hot_shares, salt

# Up to this vector width, a single row's partial aggregates are barely larger than the row itself.
_MAX_NARROW_WIDTH = 3


def solve_ridge_by_key(
    df: DataFrame,
    key: str,
    width: int,
    reg_param: float,
    penalty: np.ndarray | None = None,
    scattered: bool = False,
) -> DataFrame:
    """Fit one ridge regression per key on the ``vector`` and ``target`` columns, returning ``n`` and ``features``.

    The solution x minimizes the sum of ``(target - x . vector)^2`` over the key's n rows, plus
    ``reg_param * n * |x|^2``, plus ``x' penalty x``. A hot key's normal equations are always partially
    aggregated across many tasks. Set ``scattered`` if a key's rows rarely share a partition.
    """
    upper_indices = [(i, j) for i in range(width) for j in range(i, width)]
    terms = {
        "n": "1",
        **{f"a{i}_{j}": f"v{i} * v{j}" for i, j in upper_indices},
        **{f"b{i}": f"target * v{i}" for i in range(width)},
    }
    input_exprs = [
        key,
        "target",
        *(f"double(vector[{i}]) AS v{i}" for i in range(width)),
    ]
    if scattered and width > _MAX_NARROW_WIDTH and get_hot_shares(df, key) is not None:
        # Partial aggregates of single rows would be far wider than the rows, so repartition by salted key first.
        salted = (
            df.withColumn("part", salt(df, [key]))
            .selectExpr("part", *input_exprs)
            .repartition(key, "part")
        )
        partial_sums = F.expr(
            f"struct({', '.join(f'sum({term}) AS {name}' for name, term in terms.items())}) AS totals"
        )
        df = salted.groupBy(key, "part").agg(partial_sums).select(key, "totals.*")
        terms = {name: name for name in terms}
    else:
        df = df.selectExpr(*input_exprs)

    sums = {name: f"sum({term})" for name, term in terms.items()}
    upper_triangle = [
        sums[f"a{i}_{j}"] + (f" + {reg_param}D * {sums['n']}" if i == j else "")
        for i, j in upper_indices
    ]
    normal_equations = df.groupBy(key).agg(
        F.expr(f"{sums['n']} AS n"),
        F.expr(f"array({', '.join(upper_triangle)}) AS upper"),
        F.expr(
            f"array({', '.join(sums[f'b{i}'] for i in range(width))}) AS right_side"
        ),
    )
    penalty_matrix = np.zeros((width, width)) if penalty is None else penalty
    return normal_equations.select(
        key,
        "n",
        solve_symmetric("upper", "right_side", penalty_matrix).alias("features"),
    )


def gram_matrix(df: DataFrame, column: str, width: int) -> np.ndarray:
    """Compute the ``width`` x ``width`` Gram matrix ``X'X``, where the rows of X are the vectors in ``column``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            block = to_matrix(batch.column(0), width)
            total += block.T @ block
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_grams = df.select(column).mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    gram = np.zeros(width * width)
    for flat_index, value in partial_grams.groupBy("cell").sum("value").collect():
        gram[flat_index] = value
    return gram.reshape(width, width)
