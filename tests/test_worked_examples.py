"""Test queries against hand-computed results on small tables."""

import math
from datetime import UTC, datetime

import pytest

from starcast.plans.catalog import QUERIES
from starcast.sources.tables import SCHEMAS
from tests.helpers import assert_rows, make_df


def make_timestamp(day):
    return datetime(2024, 1, day, tzinfo=UTC)


TRAIN = [
    (1, "ann", "x", 5, make_timestamp(1)),
    (2, "ann", "y", 3, make_timestamp(3)),
    (3, "bob", "x", 3, make_timestamp(2)),
    (4, "bob", "y", 1, make_timestamp(5)),
    (5, "cy", "z", None, make_timestamp(1)),
]
TEST = [
    (1, "ann", "x", 4, make_timestamp(3)),
    (2, "ann", "z", 2, make_timestamp(1)),
    (3, "cy", "y", 5, make_timestamp(4)),
    (4, "cy", "x", 1, None),
    (5, None, "x", 3, make_timestamp(9)),
]
PREDICTION_LOG = [
    (1, "m", "ann", "x", 1.0),
    (2, "m", "ann", "x", 3.0),
    (3, "m", "ann", "z", 3.2),
    (4, "m", "cy", "y", 7.0),
    (5, "m", "cy", "x", 0.0),
    (6, "n", "ann", "x", 5.0),
    (7, "n", "ann", "z", 2.0),
    (8, "n", "cy", "y", math.nan),
]
REQUESTS = [
    (1, "ann", "x"),
    (1, "ann", "x"),
    (2, "ann", "z"),
    (3, None, "y"),
    (4, "cy", "z"),
]

# Item x and user ann average 1 above the global mean of 3; y and bob average 1 below. Each has 2 ratings; damping is 5.
BIAS = 2 / 7
RANK_2_DISCOUNT = 1 / math.log2(3)

EXPECTED = {
    "classify_pairs": [
        (1, "ann", "x", True, True, "warm"),
        (2, "ann", "z", True, False, "new_item"),
        (3, None, "y", False, True, "new_user"),
        (4, "cy", "z", False, False, "both_new"),
    ],
    "unscored_pairs": [
        ("n", 3, "cy", "y", "not_finite"),
        ("n", 4, "cy", "x", "absent"),
    ],
    "point_in_time_backtest": [
        (1, "ann", "x", 4, 1, 2, 5.0, "user_mean"),
        (2, "ann", "z", 2, 0, 0, 2.5, "default"),
        (3, "cy", "y", 5, 0, 1, 3.0, "item_mean"),
    ],
    "bias_baseline": [
        ("user", "ann", 2, BIAS, 3.0),
        ("user", "bob", 2, -BIAS, 3.0),
        ("item", "x", 2, BIAS, 3.0),
        ("item", "y", 2, -BIAS, 3.0),
    ],
    "top_items_for_new_users": [
        (1, "x", 2, 4.0, (8 + 25) / 12),
        (2, "y", 2, 2.0, (4 + 25) / 12),
    ],
    "ranking_quality": [
        ("m", 2, (RANK_2_DISCOUNT + 1) / 2, (1 / 2 + 1) / 2),
        ("n", 1, 1.0, 1.0),
    ],
    "prediction_calibration": [
        ("m", 2, 1, 0.0, 1.0, 0.0),
        ("m", 6, 2, 3.1, 3.0, 0.5),
        ("m", 10, 1, 7.0, 5.0, 1.0),
        ("n", 4, 1, 2.0, 2.0, 0.0),
        ("n", 10, 1, 5.0, 4.0, 1.0),
    ],
    "model_head_to_head": [
        ("m", "n", 2, math.sqrt((1 + 1.2**2) / 2), math.sqrt(1 / 2), 0, 1, 1)
    ],
    # The only neighbor of ann is bob, whose rating of x is 1 above their own mean.
    "user_based_cf": [
        (1, "ann", "x", 4, 1, 4.0 + 1, "neighbors"),
        (2, "ann", "z", 2, 0, 4.0, "user_mean"),
        (3, "cy", "y", 5, 0, 2.0, "item_mean"),
        (4, "cy", "x", 1, 0, 4.0, "item_mean"),
    ],
    # The only target pair is (cy, y). Only item x has a factor vector, and no item pair has five co-raters.
    "recommendation_report": [
        ("popular", 1, 2, 2, 1, 0.1, 1.0),
        ("factors", 1, 1, 1, 0, 0.0, 0.0),
        ("neighbors", 1, 0, 0, 0, 0.0, 0.0),
    ],
}


def write_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("worked"),
        train_ratings=TRAIN,
        test_ratings=TEST,
        prediction_log=PREDICTION_LOG,
        score_requests=[(*request, make_timestamp(1)) for request in REQUESTS],
        user_factors=[("cy", [1.0] * 10)],
        item_factors=[("x", [1.0] * 10)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, tables, name):
    assert_rows(QUERIES[name].run(spark, tables), EXPECTED[name])


def test_worst_items_require_ten_rows_but_error_share_includes_all_items(
    spark, tmp_path
):
    items = ["off by 1"] * 10 + ["off by 2"] * 10 + ["off by 3"] * 9
    input_dir = write_tables(
        spark,
        tmp_path,
        test_ratings=[
            (row_id, "ann", item, 5, None) for row_id, item in enumerate(items)
        ],
        prediction_log=[
            (error, "m", "ann", f"off by {error}", 5.0 - error) for error in (1, 2, 3)
        ],
    )
    expected = [
        ("m", 1, "off by 2", 10, 2.0, 40 / 131),
        ("m", 2, "off by 1", 10, 1.0, 10 / 131),
    ]
    assert_rows(QUERIES["worst_predicted_items"].run(spark, input_dir), expected)
