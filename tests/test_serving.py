from collections import Counter

import numpy as np
import pytest

from starcast.plans import serving
from starcast.sources.versions import read_published_table
from tests.brute_force import (
    solve_ridge_vectors,
    read_complete_rows,
    read_valid_vectors,
)
from tests.helpers import assert_rows, data_dir, run_sql


def test_approximate_recommendations_have_high_recall(spark, awkward_dir):
    for input_dir in (data_dir("sf0.01"), awkward_dir):
        users, items = read_valid_vectors(
            input_dir, "user_factors"
        ), read_valid_vectors(input_dir, "item_factors")
        rated_pairs = {
            row[:2] for row in read_complete_rows(input_dir, "train_ratings")
        }
        _, exact_rows = run_sql(serving.FACTOR_RECOMMENDATIONS_SQL, input_dir)
        cutoff_scores = {user: score for user, _, _, score in sorted(exact_rows)}
        rows = serving.approx_factor_recommendations(spark, input_dir).collect()
        assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in exact_rows)
        assert not rated_pairs & {(row.user_id, row.item_id) for row in rows}
        assert [row.score for row in rows] == pytest.approx(
            [users[row.user_id] @ items[row.item_id] for row in rows]
        )
        assert np.mean([row.score >= cutoff_scores[row.user_id] for row in rows]) > 0.97


def test_fold_in_upserts_users_and_preserves_valid_vectors(
    spark, awkward_dir, tmp_path
):
    users = read_valid_vectors(awkward_dir, "user_factors")
    items = read_valid_vectors(awkward_dir, "item_factors")
    rows = [
        row
        for row in read_complete_rows(awkward_dir, "train_ratings")
        if row[0] not in users and row[1] in items
    ]
    expected = solve_ridge_vectors(rows, items, 0.3)
    rating_counts = Counter(row[0] for row in rows)
    folded_in_df = serving.fold_in_users(spark, awkward_dir, output=str(tmp_path))
    assert_rows(
        folded_in_df,
        [
            (user, rating_counts[user], vector.tolist())
            for user, vector in expected.items()
        ],
    )

    published_rows = read_published_table(spark, str(tmp_path)).collect()
    published_vectors = dict(published_rows)
    assert len(published_vectors) == len(published_rows)
    assert all(
        published_vectors[user] == vector.tolist() for user, vector in users.items()
    )
    assert all(
        published_vectors[user] == pytest.approx(vector, abs=1e-5)
        for user, vector in expected.items()
    )


@pytest.mark.parametrize("on_sample", [True, False])
def test_user_clusters_are_compact_and_report_centroid_distances(
    spark, awkward_dir, on_sample
):
    input_dir = data_dir("sf0.01") if on_sample else awkward_dir
    users = read_valid_vectors(input_dir, "user_factors")
    rows = serving.taste_clusters(spark, input_dir).collect()
    points = np.array([users[row.user_id] for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]

    assert len(rows) == len(users)
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert [row.cluster_size for row in rows] == np.bincount(labels)[labels].tolist()
    assert np.mean(distances.argmin(axis=1) == labels) > 0.98
    if on_sample:
        assert (assigned_distances**2).sum() < 0.6 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()
