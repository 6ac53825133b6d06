"""Prediction error metrics: one-star-wide error bands and the aggregates used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for error bands 1 to 5. An error of exactly 4 falls into none of them.
BAND_LABELS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">4")
CLOSED_TOP_LABEL = ">=4"

BAND_COLUMNS = tuple(f"band_{band}" for band in range(1, len(BAND_LABELS) + 1))
COUNT_COLUMNS = ("n", *BAND_COLUMNS, "n_unbanded")


def absolute_error(prediction_col: str = "prediction") -> Column:
    """Return the absolute difference between the prediction and ``rating``."""
    return F.expr(f"abs(rating - {prediction_col})")


def squared_error(prediction_col: str = "prediction") -> Column:
    """Return the squared difference between the prediction and ``rating``."""
    return F.expr(f"pow(rating - {prediction_col}, 2)")


def root_mean_squared_error(prediction_col: str = "prediction") -> Column:
    """Return the RMSE aggregate over rows with a prediction, or null if there are none."""
    return F.sqrt(F.avg(squared_error(prediction_col)))


def error_band(error_col: str, close_gap: bool = False) -> Column:
    """Bucket an absolute error into a band. Returns null for NaN, and for exactly 4 unless ``close_gap`` is set."""
    top_band_op = ">=" if close_gap else ">"
    return F.expr(f"""
        CASE WHEN {error_col} < 4 THEN int({error_col}) + 1
             WHEN {error_col} {top_band_op} 4 AND NOT isnan({error_col}) THEN 5
        END""")


def band_counts() -> list[Column]:
    """Return the aggregate expressions for ``COUNT_COLUMNS``. Requires ``abs_error`` and ``band`` columns."""
    return [
        F.expr("count(abs_error) AS n"),
        *(
            F.expr(f"count_if(band = {band}) AS {name}")
            for band, name in enumerate(BAND_COLUMNS, start=1)
        ),
        F.expr("count(abs_error) - count(band) AS n_unbanded"),
    ]
