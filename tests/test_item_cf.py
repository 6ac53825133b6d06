import pytest

from starcast.operators.evaluation import evaluation_report
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.similarity import item_pearson
from tests.helpers import assert_rows, make_ratings_df

# Each user's ratings of items A to G; "." marks an unrated item.
RATING_MATRIX = {
    "u1": "54132.4",
    "u2": "33311.4",
    "u3": "12533..",
    "u4": ".52....",
    "u5": "..4....",
    "u6": "...25..",
    "u7": ".2...5.",
    "u8": ".1....4",
    "u9": ".....5.",
}
TRAIN = [
    (user, item, int(rating))
    for user, row in RATING_MATRIX.items()
    for item, rating in zip("ABCDEFG", row)
    if rating != "."
]
TEST = [
    ("u0", "A", 4),
    ("u0", "Z", 5),
    ("u1", "A", 5),
    ("u4", "A", 4),
    ("u5", "A", 1),
    ("u6", "A", 2),
    ("u7", "A", 4),
    ("u8", "A", 3),
    ("u9", "Z", 1),
]

# Computed by hand: the predictions for TEST, then the five error bucket counts, the unbucketed count and the RMSE.
EXPECTED = {
    "as_written": (
        [3, 2.5, 19 / 6, 3.5, 4, 3.5, 4.4, 2.5, 5],
        (3, 3, 1, 1, 0, 1, 2.068846),
    ),
    "pearson_rounded": (
        [3, 2.5, 10 / 3, 1.5, 4, 2, 3.5, 3.25, 5],
        (3, 2, 2, 1, 0, 1, 2.149684),
    ),
    "pearson": ([3, 2.5, 2, 1.5, 4, 5, 25 / 11, 1, 5], (0, 2, 3, 3, 0, 1, 2.655884)),
}


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.of(make_ratings_df(spark, TRAIN))


def test_item_pearson_uses_only_co_raters(matrix):
    expected = [
        ("B", 3, 1.0),
        ("C", 3, -1.0),
        ("D", 3, 0.0),
        ("E", 3, -0.5),
        ("G", 2, None),
    ]
    assert_rows(item_pearson(matrix).filter("item_id = 'A'").drop("item_id"), expected)
