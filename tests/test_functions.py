import math

import pytest
from pyspark.sql import functions as F

from starcast.functions.correlation import co_rating_sums, pearson
from starcast.functions.errors import error_band
from starcast.functions.scalars import id_hash, power_of_ten_tier, power_of_two_tier
from starcast.functions.vectors import dot, random_vector, vector_error_reason
from starcast.operators.predictions import bound_score
from tests.helpers import make_df


def evaluate_expression(spark, values, data_type, expression):
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in values], f"v {data_type}")
        .select(expression)
        .collect()
    ]


def compute_pearson(spark, xs, ys):
    return (
        make_df(spark, zip(xs, ys), "x double, y double")
        .agg(*co_rating_sums())
        .select(pearson())
        .first()[0]
    )


def test_id_hash_uses_utf16_code_units_and_wraps_on_overflow(spark):
    expected_hashes = {
        "": 7,
        "a": 314,
        "Aa": 8839,
        "BB": 8839,
        "Customer#000000001": -1137407437,
        "é": 450,
        "\U0001f600": 1779626,
        None: None,
    }
    assert evaluate_expression(spark, expected_hashes, "string", id_hash("v")) == list(
        expected_hashes.values()
    )


def test_error_of_exactly_four_has_no_band_unless_close_gap_is_set(spark):
    errors = [0.0, 1.0, 3.999, 4.0, 4.001, math.inf, math.nan, None]
    assert evaluate_expression(spark, errors, "double", error_band("v")) == [
        1,
        2,
        4,
        None,
        5,
        5,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, errors, "double", error_band("v", close_gap=True)
    ) == [1, 2, 4, 5, 5, 5, None, None]


def test_bound_score_caps_absolute_value_without_lower_bound(spark):
    *scores, nan_score = evaluate_expression(
        spark, [-7, -4, 0.3, 6, None, -math.inf, math.nan], "double", bound_score("v")
    )
    assert scores == [5, 4, 0.3, 5, None, 5]
    assert math.isnan(nan_score)


def test_tiers_are_exact_at_boundaries(spark):
    counts = [None, 1, 9, 10, 999, 1000, 10**15 - 1]
    assert evaluate_expression(spark, counts, "bigint", power_of_ten_tier("v")) == [
        0,
        1,
        1,
        10,
        100,
        1000,
        10**14,
    ]
    assert evaluate_expression(
        spark, [1, 3, 4, 2**53 - 1], "bigint", power_of_two_tier("v")
    ) == [1, 2, 4, 2**52]


def test_vector_error_reason_classifies_invalid_vectors(spark):
    vectors = [[1, 2], None, [], [1, 2, 3], [1, None], [1, math.nan], [-math.inf, 1]]
    expected_reasons = [
        None,
        "missing",
        "wrong_length",
        "wrong_length",
        "not_finite",
        "not_finite",
        "not_finite",
    ]
    assert (
        evaluate_expression(spark, vectors, "array<float>", vector_error_reason("v", 2))
        == expected_reasons
    )


def test_dot_multiplies_floats_in_double_precision(spark):
    assert evaluate_expression(
        spark, [[16777215, 1], [1]], "array<float>", dot("v", "v", 2)
    ) == [16777215**2 + 1, None]


def test_random_vectors_depend_only_on_key_and_seed(spark):
    first_a, first_b, second_a = evaluate_expression(
        spark, ["a", "b", "a"], "string", random_vector("v", 4, seed=1)
    )
    assert first_a == second_a != first_b
    assert len(set(first_a)) == 4 and all(-1 <= element < 1 for element in first_a)


@pytest.mark.parametrize(
    ("ys", "expected"),
    [
        ([4, 3, 2], 1.0),
        ([1, 3, 5], -1.0),
        ([3, 1, 3], 0.0),
        ([2, 1, 3], -0.5),
        ([4, 4, 4], None),
    ],
)
def test_pearson_is_exact_for_rounding_sensitive_values(spark, ys, expected):
    assert compute_pearson(spark, [5, 3, 1], ys) == expected


def test_equal_correlations_are_identical_doubles(spark):
    assert compute_pearson(spark, [1, 2, 4], [1, 3, 2]) == compute_pearson(
        spark, [3, 6, 12] * 7, [5, 15, 10] * 7
    )


def test_pearson_is_null_for_constant_fractional_ratings(spark):
    assert compute_pearson(spark, [3.3] * 7, range(7)) is None


def test_pearson_does_not_overflow_with_billions_of_raters(spark):
    sums = make_df(
        spark, [(5.0, 2.0), (3.0, 1.0), (1.0, 3.0)], "x double, y double"
    ).agg(*co_rating_sums())
    scaled = sums.select(
        [(F.col(column) * 10**11).alias(column) for column in sums.columns]
    )
    assert scaled.select(pearson()).first()[0] == pytest.approx(-0.5, abs=1e-12)
