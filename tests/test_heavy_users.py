"""Heavy users go through different code paths than users with few ratings, and must produce the same results."""

import random

import pytest

from starcast.operators import neighborhoods, similarity
from starcast.operators.rating_matrix import RatingMatrix
from starcast.workspace import materialize
from tests.helpers import make_ratings_df


def generate_user_ratings(rng, rating_counts):
    """Generate the given number of ratings per user, sampling items from a range that grows with that number."""
    return [
        (user, f"i{item}", rng.randint(1, 5))
        for user, n_ratings in rating_counts.items()
        for item in rng.choices(range(20 + n_ratings), k=n_ratings)
    ]


@pytest.fixture(scope="module")
def inputs(spark):
    rng = random.Random(5)
    light_users = {f"u{i}": rng.randint(1, 14) for i in range(30)}
    heavy_users = {"bot": 300, "critic": 80, "collector": 70}
    train = generate_user_ratings(rng, light_users | heavy_users) + [
        ("u0", "i300", 2),
        ("u0", "lonely", 4),
        ("hermit", "cave", 1),
    ]
    test = generate_user_ratings(
        rng, dict.fromkeys(light_users, 2) | {"bot": 200, "critic": 150}
    )
    test += [("bot", "lonely", 3), ("bot", "cave", 3), ("u1", "i250", 3)]
    train, test = (materialize(make_ratings_df(spark, rows)) for rows in (train, test))
    return test, RatingMatrix.of(train), RatingMatrix.of(train, tile_rows=8)


def test_only_tiled_matrix_splits_out_heavy_users(inputs):
    _, default_matrix, tiled_matrix = inputs
    assert default_matrix.light_and_heavy[1] is None
    assert {row.user_id for row in tiled_matrix.light_and_heavy[1].collect()} == {
        "bot",
        "critic",
        "collector",
    }


def test_neighbor_row_count_stays_linear_for_heavy_user(spark):
    light_user_rows = [
        (f"u{n}", f"i{n + offset}", 1 + n % 5) for n in range(100) for offset in (0, 1)
    ]
    train = make_ratings_df(
        spark, [("bot", f"i{n}", 1 + n % 5) for n in range(20_000)] + light_user_rows
    )
    test = make_ratings_df(spark, [("bot", f"i{n}", 3) for n in range(5000)])
    neighbors_df = neighborhoods.compute_neighbor_correlations(
        materialize(test), RatingMatrix.of(materialize(train))
    )
    n_rows, n_neighbors = neighbors_df.selectExpr(
        "count(*)", "sum(n_neighbors)"
    ).first()
    assert n_neighbors == 5000 * 20_000
    assert n_rows < 6 * 5000
