import random

import numpy as np
import pytest

from starcast.operators.pairing import Histories
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.sampled_similarity import overlapping_items, strong_cosines
from starcast.plans.similarity import approx_item_cosine, approx_rater_overlap
from starcast.session import session_settings
from tests.brute_force import read_complete_rows, to_dense_matrix
from tests.helpers import assert_rows, data_dir, make_ratings_df


def get_pairs_meeting_threshold(similarities, items, is_eligible, threshold):
    row_indices, col_indices = np.nonzero(
        np.triu(similarities >= threshold, 1) & np.outer(is_eligible, is_eligible)
    )
    return {
        (items[a], items[b]): similarities[a, b]
        for a, b in zip(row_indices, col_indices)
    }


def true_cosines(rows):
    matrix, items = to_dense_matrix(rows)
    dot_products = np.nan_to_num(matrix).T @ np.nan_to_num(matrix)
    squared_norms = np.maximum(np.diag(dot_products), 1e-9)
    cosines = dot_products / np.sqrt(np.outer(squared_norms, squared_norms))
    return get_pairs_meeting_threshold(
        cosines, items, np.isfinite(matrix).sum(axis=0) >= 5, 0.3
    )


def true_overlaps(rows):
    matrix, items = to_dense_matrix(rows)
    is_rated = np.isfinite(matrix).astype(float)
    n_co_raters = is_rated.T @ is_rated
    n_raters = is_rated.sum(axis=0)
    return get_pairs_meeting_threshold(
        n_co_raters / (n_raters[:, None] + n_raters - n_co_raters),
        items,
        n_raters >= 5,
        0.25,
    )


def assert_high_recall(result_df, expected):
    actual = {(row.item_id, row.neighbor_id): row[-1] for row in result_df.collect()}
    assert len(expected) > 10 and len(actual) >= 0.95 * len(expected)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


@pytest.mark.parametrize(
    ("query", "truth"),
    [(approx_item_cosine, true_cosines), (approx_rater_overlap, true_overlaps)],
)
def test_approximate_similarity_has_high_recall_and_exact_values(
    spark, awkward_dir, query, truth
):
    for input_dir in (data_dir("sf0.01"), awkward_dir):
        assert_high_recall(
            query(spark, input_dir),
            truth(read_complete_rows(input_dir, "train_ratings")),
        )


@pytest.mark.parametrize(
    ("search", "truth"),
    [(strong_cosines, true_cosines), (overlapping_items, true_overlaps)],
)
def test_finds_pairs_that_depend_on_heavy_users(spark, search, truth):
    rng = random.Random(2)
    rows = [
        (bot, f"i{item}", rng.randint(1, 5))
        for bot in ("bot1", "bot2")
        for item in range(150)
    ]
    for item in range(150):
        raters = rng.sample(range(item * 3, item * 3 + 30), rng.randint(3, 20))
        rows += [(f"u{user}", f"i{item}", rng.randint(1, 5)) for user in raters]
    matrix = RatingMatrix.of(make_ratings_df(spark, rows), tile_rows=16)
    assert matrix.light_and_heavy[1] is not None
    assert_high_recall(search(matrix), truth(rows))


def test_high_recall_when_rater_count_far_exceeds_sketch_size(spark):
    rng = random.Random(4)
    rows = [
        (f"u{user}", f"i{item}", rng.randint(1, 5))
        for item in range(24)
        for user in rng.sample(range(item // 4 * 3000, item // 4 * 3000 + 3000), 1200)
    ]
    matrix = RatingMatrix.of(make_ratings_df(spark, rows))
    assert_high_recall(strong_cosines(matrix), true_cosines(rows))


def test_large_matrix_finds_same_pairs_with_compact_ids(spark, monkeypatch):
    rng = random.Random(6)
    captured_dfs = []
    original_co_ratings = Histories.co_ratings
    rows = [
        (f"u{rng.randrange(40)}", f"i{rng.randrange(25)}", rng.randint(1, 5))
        for _ in range(350)
    ]
    matrix = RatingMatrix.of(make_ratings_df(spark, rows))
    expected = strong_cosines(matrix, sketch_size=4).collect()
    monkeypatch.setattr(
        Histories,
        "co_ratings",
        lambda self: captured_dfs.append(self.cells) or original_co_ratings(self),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(strong_cosines(matrix, sketch_size=4), expected)
    assert (
        expected
        and captured_dfs
        and not [
            name
            for df in captured_dfs
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
    )
