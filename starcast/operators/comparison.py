"""Pairwise comparison and linear blending of models evaluated on the same test rows."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.matrices import multiply_by_matrix
from starcast.operators.evaluation import align_predictions
from starcast.operators.least_squares import gram_matrix
from starcast.operators.ratings import PAIR
from starcast.workspace import materialize

# Absolute errors that differ by no more than this count as a tie.
TIE_TOLERANCE = 1e-9


def _collect_model_predictions(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the predicted test rows with an ``entries`` array of one prediction per model, sorted by model name."""
    entries = F.expr(
        "sort_array(collect_list(struct(model_name, prediction))) AS entries"
    )
    return align_predictions(test, predictions.groupBy(*PAIR).agg(entries))


def compare_models_pairwise(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute RMSE, wins and ties for each pair of models, over the test rows that both predict."""
    paired_errors = (
        _collect_model_predictions(test, predictions)
        .selectExpr("rating", "entries", "posexplode(entries) AS (position, a)")
        .selectExpr(
            "rating", "a", "explode(slice(entries, position + 2, size(entries))) AS b"
        )
        .selectExpr(
            "a.model_name AS model_a",
            "b.model_name AS model_b",
            "abs(rating - a.prediction) AS error_a",
            "abs(rating - b.prediction) AS error_b",
        )
    )
    return (
        paired_errors.groupBy("model_a", "model_b")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sqrt(avg(error_a * error_a)) AS rmse_a"),
            F.expr("sqrt(avg(error_b * error_b)) AS rmse_b"),
            F.expr(f"count_if(error_b - error_a > {TIE_TOLERANCE}) AS wins_a"),
            F.expr(f"count_if(error_a - error_b > {TIE_TOLERANCE}) AS wins_b"),
        )
        .withColumn("n_ties", F.expr("n - wins_a - wins_b"))
    )


def blend(
    test: DataFrame, predictions: DataFrame, models: DataFrame, reg_param: float = 1.0
) -> DataFrame:
    """Fit an intercept and a ``weight`` per model by ridge regression, and compare blend and model RMSEs.

    Rows with an even ``line_no`` are used for fitting and the odd ones for validation. Only test rows
    predicted by all ``models`` are included. The result has one row per model.
    """
    model_names = sorted(row.model_name for row in models.collect())
    width = len(model_names) + 1
    samples = materialize(
        _collect_model_predictions(
            test.withColumn("is_fit", F.expr("line_no % 2 = 0")), predictions
        )
        .filter(f"size(entries) = {len(model_names)}")
        .selectExpr(
            "is_fit", "rating", "array_append(entries.prediction, 1D) AS inputs"
        )
    )
    fit_samples = samples.filter("is_fit").selectExpr(
        "array_append(inputs, double(rating)) AS inputs_and_rating"
    )
    gram = gram_matrix(fit_samples, "inputs_and_rating", width + 1)
    coefficients = np.linalg.solve(
        gram[:width, :width] + reg_param * np.eye(width), gram[:width, width]
    )

    # The error array holds each model's error, the blend's error, and a constant 1 that sums to the row count.
    blended = samples.filter("NOT is_fit").withColumn(
        "blend", multiply_by_matrix("inputs", coefficients[:, None])
    )
    errors = f"array_append(transform(concat(slice(inputs, 1, {len(model_names)}), blend), value -> rating - value), 1D)"
    sum_squares = (
        blended.selectExpr(f"posexplode({errors})")
        .groupBy("pos")
        .agg(F.expr("sum(col * col) AS total"))
    )
    *totals, n_validation = [row.total for row in sorted(sum_squares.collect())] or [0]
    *model_rmse, blend_rmse = [math.sqrt(total / n_validation) for total in totals] or [
        None
    ] * width
    model_columns = {
        "model_name": pa.array(model_names, pa.string()),
        "weight": coefficients[:-1],
        "model_rmse": pa.array(model_rmse, pa.float64()),
    }
    return test.sparkSession.createDataFrame(pa.table(model_columns)).select(
        "model_name",
        "weight",
        F.lit(coefficients[-1]).alias("intercept"),
        # The intercept feature is always 1, so its sum of squares equals the row count.
        F.lit(int(gram[width - 1, width - 1])).cast("bigint").alias("n_fit"),
        F.lit(int(n_validation)).cast("bigint").alias("n_check"),
        "model_rmse",
        F.lit(blend_rmse).cast("double").alias("blend_rmse"),
    )
