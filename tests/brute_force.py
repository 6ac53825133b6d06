"""Plain Python reference implementations for validating the distributed algorithms on small inputs."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from tests.helpers import run_sql


def read_complete_rows(data_dir: str, table: str) -> list[tuple]:
    """Return the (user, item, rating) rows of a ratings table that contain no nulls, ordered by line number."""
    _, rows = run_sql(
        f"SELECT user_id, item_id, rating FROM {table} ORDER BY line_no", data_dir
    )
    return [row for row in rows if None not in row]


def read_valid_vectors(data_dir: str, table: str) -> dict[str, np.ndarray]:
    """Return the vectors of a factor table that have exactly ten elements, all finite, keyed by ID."""
    _, rows = run_sql(f"SELECT * FROM {table} WHERE len(features) = 10", data_dir)
    vectors = {
        entity_id: np.array(features, dtype=float) for entity_id, features in rows
    }
    return {
        entity_id: vector
        for entity_id, vector in vectors.items()
        if np.isfinite(vector).all()
    }


def to_dense_matrix(rows: Iterable[tuple]) -> tuple[np.ndarray, list[str]]:
    """Return a user-item matrix of each pair's last rating (NaN if missing) and the item IDs of its columns."""
    ratings = {(user, item): rating for user, item, rating in rows}
    user_index, item_index = (
        {entity_id: index for index, entity_id in enumerate(sorted(set(ids)))}
        for ids in zip(*ratings)
    )
    matrix = np.full((len(user_index), len(item_index)), np.nan)
    for (user, item), rating in ratings.items():
        matrix[user_index[user], item_index[item]] = rating
    return matrix, list(item_index)


def swap_user_and_item(rows: Iterable[tuple]) -> list[tuple]:
    """Convert (user, item, rating) rows to (item, user, rating) rows."""
    return [(item, user, rating) for user, item, rating in rows]


def solve_ridge_vectors(
    rows: Iterable[tuple], fixed_factors: dict, reg_param: float = 0.0, penalty=0.0
) -> dict[str, np.ndarray]:
    """Solve a ridge regression per key from (key, other_id, target) rows, using ``fixed_factors[other_id]`` as features."""
    samples_by_key = defaultdict(list)
    for key, other_id, target in rows:
        samples_by_key[key].append([*fixed_factors[other_id], target])
    solutions = {}
    for key, samples in samples_by_key.items():
        features = np.array(samples)[:, :-1]
        targets = np.array(samples)[:, -1]
        regularization = (reg_param * len(samples) + penalty) * np.eye(
            features.shape[1]
        )
        solutions[key] = np.linalg.solve(
            features.T @ features + regularization, features.T @ targets
        )
    return solutions


def fallback_predictions(train: list[tuple], pairs: Iterable[tuple]) -> list[float]:
    """Predict the user's mean rating for each pair, falling back to the item's mean and then to 2.5."""
    ratings_by_user = defaultdict(list)
    ratings_by_item = defaultdict(list)
    for user, item, rating in train:
        ratings_by_user[user].append(rating)
        ratings_by_item[item].append(rating)
    return [
        float(np.mean(ratings_by_user.get(user) or ratings_by_item.get(item) or 2.5))
        for user, item, *_ in pairs
    ]


def rmse(ratings: Iterable[float], predictions: Iterable[float]) -> float:
    """Return the root mean squared error."""
    return float(
        np.sqrt(np.mean((np.array(list(ratings)) - np.array(list(predictions))) ** 2))
    )


def brute_force_top_matches(
    queries: dict, catalog: dict, excluded_pairs: set, k: int
) -> list[tuple]:
    """Return (query, rank, item, score) for each query's top ``k`` items by dot product, skipping ``excluded_pairs``."""
    matches = []
    for query, vector in queries.items():
        scores = [
            (-sum(float(a) * float(b) for a, b in zip(vector, features)), item)
            for item, features in catalog.items()
            if (query, item) not in excluded_pairs
        ]
        matches += [
            (query, rank, item, -score)
            for rank, (score, item) in enumerate(sorted(scores)[:k], start=1)
        ]
    return matches
