from collections import defaultdict

import numpy as np
import pytest

from starcast.operators import evaluation
from starcast.operators.comparison import blend
from starcast.operators.predictions import replicate_per_model, sort_predictions
from starcast.plans import evaluation as queries
from tests.brute_force import rmse
from tests.helpers import assert_rows, data_dir, make_df, make_ratings_df, run_sql

PREDICTIONS_SCHEMA = "user_id string, item_id string, prediction double"


@pytest.fixture(scope="module")
def scored_by_model():
    """Return (line_no, user_id, rating, prediction) rows for the sample tables, grouped by model."""
    by_model = defaultdict(list)
    for model, line_no, user, _, rating, prediction in run_sql(
        queries.ALIGN_PREDICTIONS_SQL, data_dir("sf0.01")
    )[1]:
        by_model[model].append((line_no, user, rating, prediction))
    return by_model


def test_duplicate_test_pairs_are_counted_per_row(spark):
    test = make_ratings_df(spark, [("u", "i", 5), ("u", "i", 1), ("v", "i", 3)])
    scored = evaluation.align_predictions(
        test, make_df(spark, [("u", "i", 5.0)], PREDICTIONS_SCHEMA)
    )
    assert_rows(evaluation.evaluation_report(scored), [(2, 1, 0, 0, 0, 0, 1, 8**0.5)])
    histogram = evaluation.error_histogram(
        evaluation.evaluation_report(scored, close_gap=True), close_gap=True
    )
    assert histogram.collect()[-1] == (5, ">=4", 1)


def test_empty_input_gives_five_empty_bands_and_null_rmse(spark):
    report = evaluation.evaluation_report(
        make_df(spark, [], "rating int, prediction double")
    )
    assert report.first().rmse is None
    assert [row.n for row in evaluation.error_histogram(report).collect()] == [0] * 5


def test_ids_sort_lexicographically(spark):
    predictions = make_df(
        spark, [(user, "i", 1.0) for user in ("2", "10", "a", "B")], PREDICTIONS_SCHEMA
    )
    assert [row.user_id for row in sort_predictions(predictions).collect()] == [
        "10",
        "2",
        "B",
        "a",
    ]


@pytest.mark.parametrize("max_listed", [2, 1000])
def test_rows_are_replicated_for_any_number_of_models(spark, max_listed):
    replicated = replicate_per_model(
        spark.range(4), make_df(spark, zip("abc"), "model_name string"), max_listed
    )
    assert_rows(replicated, [(model, row_id) for model in "abc" for row_id in range(4)])


def test_approx_quantiles_are_within_rank_error_tolerance(spark, scored_by_model):
    rows = queries.approx_error_quantiles(spark, data_dir("sf0.01")).collect()
    assert {row[:2] for row in rows} == {
        (model, pct) for model in scored_by_model for pct in (50, 90, 95, 99)
    }
    for row in rows:
        errors = np.array(
            [
                abs(rating - prediction)
                for *_, rating, prediction in scored_by_model[row.model_name]
            ]
        )
        assert row.n == len(errors)
        assert (
            np.mean(errors < row.abs_error) - 0.001
            <= row.pct / 100
            <= np.mean(errors <= row.abs_error) + 0.001
        )


def test_rmse_confidence_interval_matches_user_level_bootstrap(spark, scored_by_model):
    rng = np.random.default_rng(0)
    for row in queries.rmse_confidence_interval(spark, data_dir("sf0.01")).collect():
        user_totals = defaultdict(lambda: np.zeros(2))
        for _, user, rating, prediction in scored_by_model[row.model_name]:
            user_totals[user] += ((rating - prediction) ** 2, 1)
        squared_error_sums, counts = (
            rng.choice(list(user_totals.values()), (2000, len(user_totals)))
            .sum(axis=1)
            .T
        )
        low, high = np.percentile(np.sqrt(squared_error_sums / counts), [2.5, 97.5])
        assert (row.rmse_low, row.rmse_high) == pytest.approx(
            (low, high), abs=(high - low) / 10
        )


def test_blend_matches_ridge_regression_on_even_lines(spark, scored_by_model):
    models = sorted(scored_by_model)
    predictions_by_line = defaultdict(list)
    for model in models:
        for line_no, _, rating, prediction in scored_by_model[model]:
            predictions_by_line[line_no, rating].append(prediction)
    matrix = np.array(
        [
            [*key, *values, 1]
            for key, values in predictions_by_line.items()
            if len(values) == len(models)
        ]
    )
    train = matrix[matrix[:, 0] % 2 == 0]
    validation = matrix[matrix[:, 0] % 2 == 1]
    coefficients = np.linalg.solve(
        train[:, 2:].T @ train[:, 2:] + np.eye(4), train[:, 2:].T @ train[:, 1]
    )
    *weights, intercept = coefficients.tolist()
    blend_rmse = rmse(validation[:, 1], validation[:, 2:] @ coefficients)
    expected = [
        (
            model,
            weight,
            intercept,
            len(train),
            len(validation),
            rmse(validation[:, 1], predictions),
            blend_rmse,
        )
        for model, weight, predictions in zip(models, weights, validation[:, 2:].T)
    ]
    assert_rows(queries.blend_models(spark, data_dir("sf0.01")), expected)


def test_blend_has_zero_weights_when_a_model_has_no_predictions(spark, awkward_dir):
    rows = queries.blend_models(spark, awkward_dir).collect()
    assert len(rows) == 4 and {row[1:] for row in rows} == {
        (0.0, 0.0, 0, 0, None, None)
    }


def test_blend_supports_hundreds_of_models(spark):
    rng = np.random.default_rng(0)
    ratings = rng.integers(1, 6, 60)
    scores = ratings[:, None] + rng.normal(size=(60, 250))
    test = make_ratings_df(
        spark, [(str(row), "i", int(rating)) for row, rating in enumerate(ratings)]
    )
    prediction_rows = [
        (f"m{model:03}", str(row), "i", score)
        for (row, model), score in np.ndenumerate(scores)
    ]
    predictions = make_df(
        spark,
        prediction_rows,
        "model_name string, user_id string, item_id string, prediction double",
    )
    rows = sorted(
        blend(test, predictions, predictions.select("model_name").distinct()).collect()
    )
    features = np.column_stack([scores, np.ones(60)])
    coefficients = np.linalg.solve(
        features[1::2].T @ features[1::2] + np.eye(251),
        features[1::2].T @ ratings[1::2],
    )
    assert [row.weight for row in rows] == pytest.approx(coefficients[:-1])
    assert rows[0].blend_rmse == pytest.approx(
        rmse(ratings[::2], features[::2] @ coefficients)
    )
