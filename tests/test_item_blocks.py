"""Block-wise item pair generation for large matrices must match the join-based results used for small ones."""

import random
import re

import pytest

from starcast.operators import neighborhoods, similarity
from starcast.operators.ids import CompactIds
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.user_cf import user_based_cf
from starcast.session import session_settings
from starcast.workspace import materialize
from tests.helpers import assert_rows, physical_plan, make_ratings_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_random_ratings(spark, seed, rating_counts):
    rng = random.Random(seed)
    rows = [
        (user, f"i{rng.randrange(20 + n)}", rng.randint(1, 5))
        for user, n in rating_counts.items()
        for _ in range(n)
    ]
    return materialize(make_ratings_df(spark, rows))


@pytest.fixture(scope="module")
def ordinary(spark):
    train, test = (
        generate_random_ratings(
            spark, max_ratings, {f"u{n}": 1 + n % max_ratings for n in range(40)}
        )
        for max_ratings in (12, 3)
    )
    return train, test, RatingMatrix.of(train)


def assert_same_without_shuffling_item_pairs(spark, build_df):
    expected = build_df().collect()
    with session_settings(spark, NO_BROADCAST_CONF):
        actual_df = build_df()
        shuffles = re.findall(
            r"Exchange hashpartitioning\(.*", physical_plan(actual_df)
        )
        assert not [
            keys
            for keys in shuffles
            if "_high#" in keys or "item_id#" in keys and "neighbor_id#" in keys
        ]
        assert expected
        assert_rows(actual_df, expected)


def test_co_ratings_does_not_shuffle_item_pairs(spark, ordinary):
    assert_same_without_shuffling_item_pairs(
        spark, lambda: neighborhoods.co_ratings(*ordinary[1:])
    )


def test_item_pearson_does_not_shuffle_item_pairs(spark, ordinary):
    assert_same_without_shuffling_item_pairs(
        spark, lambda: similarity.item_pearson(ordinary[2])
    )


def test_user_based_cf_does_not_shuffle_user_pairs(spark, ordinary):
    assert_same_without_shuffling_item_pairs(
        spark, lambda: user_based_cf(*ordinary[:2])
    )


def test_co_rating_stats_does_not_shuffle_item_pairs(spark, ordinary):
    assert_same_without_shuffling_item_pairs(
        spark, lambda: neighborhoods.co_rating_stats(*ordinary[1:])
    )
