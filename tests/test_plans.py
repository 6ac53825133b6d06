"""Check that query plans push down filters and avoid unnecessary computation."""

import pytest

from starcast.jobs import registry
from starcast.operators import neighborhoods
from starcast.operators.pairing import canonicalize_pairs
from starcast.operators.ratings import get_latest_ratings
from starcast.plans.ids import encode_ids
from starcast.plans.inputs import load_test_ratings, load_train_matrix
from tests.helpers import data_dir


def test_filter_on_hashed_ratings_is_pushed_down_to_scan(spark, capsys):
    encode_ids(spark, data_dir("sf0.001")).filter("line_no < 10").explain("formatted")
    assert "LessThan(line_no,10)" in capsys.readouterr().out


def test_scoring_prunes_unneeded_item_pairs_before_aggregation(spark, monkeypatch):
    pairs_df = load_test_ratings(spark, data_dir("sf0.01"))
    matrix = load_train_matrix(spark, data_dir("sf0.01"))
    captured_dfs = []
    original_sum_co_ratings = neighborhoods.sum_co_ratings
    monkeypatch.setattr(
        neighborhoods,
        "sum_co_ratings",
        lambda df: captured_dfs.append(df) or original_sum_co_ratings(df),
    )
    n_required_pairs = canonicalize_pairs(
        neighborhoods.compute_neighbor_correlations(pairs_df, matrix)
    ).count()
    assert canonicalize_pairs(*captured_dfs).count() < min(
        1.01 * n_required_pairs, canonicalize_pairs(matrix.co_ratings()).count() / 2
    )
