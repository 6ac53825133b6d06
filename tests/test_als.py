from collections import defaultdict

import numpy as np
import pytest
from starcast.operators.biased_als import fit_biased_als
from starcast.plans.inputs import load_train_ratings
from starcast.plans.item_cf import ITEM_BASED_CF_AS_WRITTEN_SQL
from tests.brute_force import (
    solve_ridge_vectors,
    read_complete_rows,
    fallback_predictions,
    rmse,
)
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def train(sample):
    return read_complete_rows(sample, "train_ratings")


@pytest.fixture(scope="module")
def held_out(sample):
    return read_complete_rows(sample, "test_ratings")


@pytest.fixture(scope="module")
def baseline_rmse(train, held_out):
    return rmse([row[2] for row in held_out], fallback_predictions(train, held_out))


def vectors(factors_df):
    return {row[0]: np.array(row.features) for row in factors_df.collect()}


def side(rows, side_name):
    return {row.id: np.array(row.features) for row in rows if row.side == side_name}


def column_rmse(rows, column="prediction"):
    return rmse([row.rating for row in rows], [row[column] for row in rows])


def assert_vectors_close(actual, expected, tolerance):
    assert actual.keys() == expected.keys()
    assert (
        max(np.abs(actual[key] - expected[key]).max() for key in expected) < tolerance
    )


def test_biases_and_factors_are_solved_jointly(spark, awkward_dir):
    rows = read_complete_rows(awkward_dir, "train_ratings")
    model = fit_biased_als(
        load_train_ratings(spark, awkward_dir),
        iterations=1,
        bias_penalty=2,
        factor_penalty=1,
    )
    item_factors = vectors(model.factors.items)
    residuals = [
        (user, item, rating - model.global_mean - item_factors[item][2])
        for user, item, rating in rows
    ]
    item_features = {item: [*vector[:2], 1] for item, vector in item_factors.items()}
    assert model.global_mean == pytest.approx(np.mean([row[2] for row in rows]))
    assert_vectors_close(
        vectors(model.factors.users),
        solve_ridge_vectors(residuals, item_features, penalty=np.array([1, 1, 2])),
        1e-9,
    )


def assert_ranked_unrated_lists(rows, train):
    rated_pairs = {row[:2] for row in train}
    recommendations_by_user = defaultdict(list)
    for row in sorted(rows):
        assert (row.user_id, row.item_id) not in rated_pairs and row.place == len(
            recommendations_by_user[row.user_id]
        ) + 1
        recommendations_by_user[row.user_id].append((-row.score, row.item_id))
    assert recommendations_by_user.keys() == {user for user, _ in rated_pairs}
    assert all(
        len(entries) == 10 and entries == sorted(set(entries))
        for entries in recommendations_by_user.values()
    )
