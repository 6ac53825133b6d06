"""Item-item similarity computed from running sums over the co-raters' ratings ``x`` and ``y``.

The sums are additive across tasks and batches, so they can be pre-aggregated before a shuffle and updated
incrementally when a rating changes. They are stored as doubles, which are exact for whole- and half-star
ratings and do not overflow for an item with billions of raters.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A single co-rater's contribution to each sum.
SUM_TERMS = {
    "n": "1",
    "sum_x": "double(x)",
    "sum_y": "double(y)",
    "sum_xy": "double(x) * y",
    "sum_xx": "double(x) * x",
    "sum_yy": "double(y) * y",
}
SUM_COLUMNS = tuple(SUM_TERMS)
SUM_FIELDS = ", ".join(
    f"{name} {'bigint' if name == 'n' else 'double'}" for name in SUM_COLUMNS
)

# Covariance and variances, scaled by n squared to keep them integer-valued.
_COVARIANCE = "(n * sum_xy - sum_x * sum_y)"
_VARIANCE_X = "(n * sum_xx - sum_x * sum_x)"
_VARIANCE_Y = "(n * sum_yy - sum_y * sum_y)"

# Approximate relative floating-point error in the variance of a constant rating such as 3.3, which should be 0.
_VARIANCE_TOLERANCE = 1e-13


def co_rating_sums(sign: str = "1") -> list[Column]:
    """Return the aggregate expressions for ``SUM_COLUMNS``. Rows whose ``sign`` is -1 are subtracted."""
    return [
        F.expr(f"sum({sign} * {term}) AS {name}") for name, term in SUM_TERMS.items()
    ]


def merge_partial_sums() -> list[Column]:
    """Return aggregate expressions that merge rows of partial sums."""
    return [F.expr(f"sum({name}) AS {name}") for name in SUM_COLUMNS]


def pearson() -> Column:
    """Return the Pearson correlation, or null when either item's ratings are constant.

    It is computed as the square root of a single ratio of integers. Equal correlations therefore produce
    identical doubles, and -1, -0.5, 0, 0.5 and 1 are exact, which rounding and tie-breaking rely on.
    """
    return F.expr(f"""
        CASE WHEN {_VARIANCE_X} > {_VARIANCE_TOLERANCE} * n * sum_xx AND {_VARIANCE_Y} > {_VARIANCE_TOLERANCE} * n * sum_yy
             THEN sign({_COVARIANCE})
                  * sqrt(least({_COVARIANCE} * {_COVARIANCE} / ({_VARIANCE_X} * {_VARIANCE_Y}), 1))
        END""")


def sums_by_index(
    indices: np.ndarray, n_groups: int, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Aggregate co-ratings by group index, returning one row for each of ``SUM_COLUMNS``."""
    return np.array(
        [
            np.bincount(indices, term, n_groups)
            for term in (None, x, y, x * y, x * x, y * y)
        ],
        float,
    )


def positive_pearson(sums: np.ndarray) -> np.ndarray:
    """Compute Pearson correlations from ``sums_by_index`` output, returning 0 where undefined or negative."""
    n, sum_x, sum_y, sum_xy, sum_xx, sum_yy = sums
    covariance = n * sum_xy - sum_x * sum_y
    variance_x = n * sum_xx - sum_x**2
    variance_y = n * sum_yy - sum_y**2
    positive = (
        (variance_x > _VARIANCE_TOLERANCE * n * sum_xx)
        & (variance_y > _VARIANCE_TOLERANCE * n * sum_yy)
        & (covariance > 0)
    )
    return np.sqrt(
        np.minimum(
            np.divide(
                covariance**2, variance_x * variance_y, np.zeros(len(n)), where=positive
            ),
            1,
        )
    )


def centred_sums() -> dict[str, Column]:
    """Return the means of ``x`` and ``y`` and their centred sums of squares and cross-products."""
    return {
        "mean_x": F.expr("sum_x / n"),
        "mean_y": F.expr("sum_y / n"),
        "sxy": F.expr(f"{_COVARIANCE} / n"),
        "sxx": F.expr(f"greatest({_VARIANCE_X} / n, 0)"),
        "syy": F.expr(f"greatest({_VARIANCE_Y} / n, 0)"),
    }
