"""Matrix factorization with a global mean and user and item biases.

See Koren et al., "Matrix Factorization Techniques for Recommender Systems", IEEE Computer 2009.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.matrices import equation_terms, solve_symmetric_batch
from starcast.functions.vectors import dot, random_vector
from starcast.operators.blocked_ratings import Refit, fit_both_sides
from starcast.operators.factors import FactorModel


@dataclass(frozen=True)
class BiasedModel:
    """A global mean and a factor model whose ``features`` hold ``rank`` latent factors followed by the bias."""

    global_mean: float
    factors: FactorModel

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` and its four additive terms. Terms that depend on an unknown id are 0."""
        rank = self.factors.rank
        terms = {
            "global_mean": F.lit(self.global_mean),
            "user_bias": F.expr(f"coalesce(user_vector[{rank}], 0)"),
            "item_bias": F.expr(f"coalesce(item_vector[{rank}], 0)"),
            "interaction": F.coalesce(
                dot("user_vector", "item_vector", rank), F.lit(0.0)
            ),
        }
        with_terms = self.factors.with_vectors(pairs).withColumns(terms)
        return with_terms.select(
            *pairs.columns, *terms, F.expr(" + ".join(terms)).alias("prediction")
        )


def fit_biased_als(
    train: DataFrame,
    rank: int = 2,
    iterations: int = 5,
    bias_penalty: float = 3.0,
    factor_penalty: float = 10.0,
    seed: int = 42,
) -> BiasedModel:
    """Fit the model by alternating least squares, with L2 regularization on the biases and factors.

    Each id's factors and bias are solved jointly by treating the bias as an intercept term.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    global_mean = train.selectExpr("coalesce(avg(rating), 0)").first()[0]
    penalty = np.diag([factor_penalty] * rank + [bias_penalty])
    width = rank + 1

    def compute_terms(
        fixed_features: np.ndarray, ratings: np.ndarray
    ) -> Iterator[np.ndarray]:
        design_matrix = np.column_stack(
            [fixed_features[:, :rank], np.ones(len(fixed_features))]
        )
        return equation_terms(
            design_matrix, ratings - global_mean - fixed_features[:, rank]
        )

    def solve(sums: np.ndarray, _: np.ndarray) -> np.ndarray:
        return solve_symmetric_batch(sums[:, 1:-width], sums[:, -width:], penalty)

    init = F.array_append(random_vector("user_id", rank, seed), 0.0)
    users, items = (
        df.drop("n")
        for df in fit_both_sides(
            train, init, Refit(width, compute_terms, solve), iterations
        )
    )
    return BiasedModel(global_mean, FactorModel(users, items, rank))
