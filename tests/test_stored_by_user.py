"""A large matrix without hot users is partitioned by user, and individual ratings are not reshuffled."""

import random

import pytest

from starcast import session
from starcast.operators import ids, item_blocks, neighborhoods, similarity
from starcast.operators.item_knn import recommend_from_neighbors
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.user_cf import user_based_cf
from starcast.session import session_settings
from starcast.workspace import materialize
from tests.helpers import assert_rows, make_ratings_df, shuffled_columns

# Small ID tables are still broadcast at this threshold, but the ratings are not.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "12k"}


@pytest.fixture(scope="module")
def towns(spark):
    """Return train and test ratings clustered into five towns, with some repeat ratings and one hot item."""
    rng = random.Random(5)

    def generate_ratings(history_lengths, hot_item_probability):
        rows = []
        for user, length in enumerate(history_lengths):
            town_ids = [
                user % 5 if rng.random() < 0.9 else rng.randrange(5)
                for _ in range(length)
            ]
            items = [f"{town}-{rng.randrange(40)}" for town in town_ids] + [
                "2-chain"
            ] * (rng.random() < hot_item_probability)
            rows += [(f"u{user}", item, rng.randint(1, 5)) for item in items]
        return materialize(make_ratings_df(spark, rows).coalesce(1))

    return generate_ratings(
        [30, 25, *(n % 10 for n in range(500))], 0.8
    ), generate_ratings([n % 2 for n in range(520)], 0.1)


@pytest.fixture(autouse=True)
def crowded_chain(monkeypatch):
    monkeypatch.setattr(item_blocks, "BLOCK_PAIRS", 1500)


@pytest.fixture(scope="module")
def matrices(spark, towns):
    small_matrix = RatingMatrix.of(towns[0])
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        return small_matrix, RatingMatrix.of(towns[0])


def assert_same_without_shuffling(spark, matrices, operation, *columns):
    expected = operation(matrices[0]).collect()
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        actual_df = operation(matrices[1])
        assert not [
            cols
            for cols in shuffled_columns(actual_df)
            if cols & set(columns) and "_block" not in cols
        ]
        assert expected
        assert_rows(actual_df, expected)


def test_similar_users_are_aggregated_before_shuffle(spark, towns, matrices):
    assert_same_without_shuffling(
        spark, matrices, lambda _: user_based_cf(*towns), "pearson"
    )


def test_users_sharing_only_hot_items_are_still_neighbors(spark, towns):
    second_hot_item_rows = [
        (f"u{user}", "1-chain", 1 + user % 5) for user in range(500) if user % 4
    ]
    train_df = materialize(towns[0].union(make_ratings_df(spark, second_hot_item_rows)))
    expected = user_based_cf(train_df, towns[1]).collect()
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_rows(user_based_cf(train_df, towns[1]), expected)


def test_neighbor_list_is_not_replicated_per_rating(spark, matrices):
    neighbors_df = materialize(
        similarity.top_neighbors(similarity.item_pearson(matrices[0]), min_co_raters=3)
    )
    expected = recommend_from_neighbors(matrices[0], neighbors_df).collect()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = recommend_from_neighbors(matrices[1], neighbors_df)
        assert not [
            cols
            for cols in shuffled_columns(actual_df)
            if "user_id" in cols and cols & {"listed", "pearson"}
        ]
        assert expected
        assert_rows(actual_df, expected)


def test_co_rating_stats_shuffles_ratings_only_as_whole_histories(
    spark, towns, matrices
):
    def compute_stats(matrix):
        return neighborhoods.co_rating_stats(towns[1], matrix)

    assert_same_without_shuffling(spark, matrices, compute_stats, "rating", "buf")


def test_block_receives_only_the_history_slice_needed_for_its_pairs(
    spark, matrices, monkeypatch
):
    sent_dfs = []
    original_sent = item_blocks.ItemBlocks._sent
    monkeypatch.setattr(
        item_blocks.ItemBlocks,
        "_sent",
        lambda *args: sent_dfs.append(original_sent(*args)) or sent_dfs[-1],
    )
    assert_same_without_shuffling(
        spark, matrices, similarity.item_pearson, "rating", "buf"
    )
    slice_starts = sent_dfs[0].selectExpr("user_id", "array_min(item_id)").collect()
    assert (
        len(slice_starts)
        == len(set(slice_starts))
        > len({user for user, _ in slice_starts})
    )


def test_histories_are_assigned_to_blocks_map_side_and_shuffled_packed(
    spark, towns, matrices, monkeypatch
):
    expected = neighborhoods.co_rating_stats(towns[1], matrices[0]).collect()
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffles = shuffled_columns(
            neighborhoods.co_rating_stats(towns[1], matrices[1])
        )
        assert not [cols for cols in shuffles if cols & {"rating", "cells", "_user"}]
        monkeypatch.setattr(session, "BROADCAST_IDS_BYTES", 0)
        assert_rows(neighborhoods.co_rating_stats(towns[1], matrices[1]), expected)


def test_compact_ids_for_recommendations_are_assigned_without_shuffling_ratings(
    spark, towns, monkeypatch
):
    def build_recommendations():
        compact_ids = ids.CompactIds.of(towns[0])
        assert not shuffled_columns(compact_ids.train)
        matrix = RatingMatrix.of(compact_ids.train)
        neighbors_df = similarity.top_neighbors(
            similarity.item_pearson(matrix, 3), min_co_raters=3
        )
        return compact_ids.restore(recommend_from_neighbors(matrix, neighbors_df))

    expected = build_recommendations().collect()
    shuffles = []
    monkeypatch.setattr(
        ids,
        "materialize",
        lambda df: shuffles.extend(shuffled_columns(df)) or materialize(df),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_rows(build_recommendations(), expected)
    assert expected and shuffles and not [cols for cols in shuffles if "rating" in cols]
