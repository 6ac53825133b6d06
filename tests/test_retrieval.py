import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.functions.ball_search import (
    search_top_k,
    build_ball_index,
    score_upper_bounds,
)
from starcast.operators import retrieval
from starcast.operators.factors import APPROXIMATE_PROBES
from starcast.operators.retrieval import SearchConfig, find_top_matches
from tests.brute_force import brute_force_top_matches
from tests.helpers import assert_rows, make_df


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6), st.integers(1, 300), st.integers(1, 6), st.integers(1, 12)
)
def test_ball_search_matches_brute_force_with_many_ties(seed, n_items, rank, k):
    rng = np.random.default_rng(seed)
    items, queries = (
        rng.integers(-3, 4, (count, rank)).astype(float) for count in (n_items, 15)
    )
    excluded = np.nonzero(rng.random((len(queries), n_items)) < 0.3)
    item_indices, scores = search_top_k(
        queries,
        items,
        build_ball_index(items),
        k,
        excluded,
        np.full(len(queries), -np.inf),
    )
    filled_slots = np.argwhere(scores > -np.inf)
    actual = [
        (query, slot + 1, item_indices[query, slot], scores[query, slot])
        for query, slot in filled_slots
    ]
    assert actual == brute_force_top_matches(
        dict(enumerate(queries)), dict(enumerate(items)), set(zip(*excluded)), k
    )


@pytest.fixture(scope="module")
def problem():
    """Return queries, a catalog and excluded pairs. A third of the items share one high-norm vector; some queries are zero."""
    rng = np.random.default_rng(7)
    catalog = {
        f"i{n}": (rng.integers(-40, 40, 3) / 8 if n % 3 else np.full(3, 4.0)).tolist()
        for n in range(600)
    }
    queries = {
        f"q{n}": (rng.integers(-40, 40, 3) / 8 * (n % 10 > 0)).tolist()
        for n in range(200)
    }
    excluded = {(f"q{rng.integers(220)}", f"i{rng.integers(650)}") for _ in range(3000)}
    return queries, catalog, excluded


def run_top_matches(spark, queries, catalog, excluded, config):
    return find_top_matches(
        make_df(spark, queries.items(), "query_id string, vector array<float>"),
        make_df(spark, catalog.items(), "item_id string, vector array<float>"),
        make_df(spark, [*excluded, *excluded], "query_id string, item_id string"),
        config,
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
@pytest.mark.parametrize("with_completists", [False, True])
def test_broadcast_and_partitioned_search_are_exact(
    spark, problem, broadcast_bytes, with_completists
):
    queries, catalog, excluded = problem
    if with_completists:
        unseen_counts = {"q1": 0, "q2": 3, "q10": 4}
        excluded = excluded | {
            (query, f"i{n}")
            for query, n_unseen in unseen_counts.items()
            for n in range(n_unseen, 600)
        }
    config = SearchConfig(rank=3, broadcast_bytes=broadcast_bytes, block_rows=40)
    assert_rows(
        run_top_matches(spark, queries, catalog, excluded, config),
        brute_force_top_matches(queries, catalog, excluded, 10),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_scores_equal_after_rounding_are_tied(spark, broadcast_bytes):
    catalog = {f"i{n:03}": [1 + n * 1e-4, n % 7] for n in range(200)}
    config = SearchConfig(
        rank=2, k=3, decimals=2, broadcast_bytes=broadcast_bytes, block_rows=20
    )
    matches_df = run_top_matches(spark, {"q": [1.0, 0.0]}, catalog, [], config)
    assert [row.item_id for row in sorted(matches_df.collect())] == [
        "i151",
        "i152",
        "i153",
    ]


def test_empty_catalog_returns_no_matches(spark):
    assert (
        run_top_matches(spark, {"q": [1.0]}, {}, [], SearchConfig(rank=1)).count() == 0
    )


def generate_embeddings(count, seed):
    """Generate vectors resembling a fitted model's: a shared mean plus latent factors of decreasing variance."""
    return 0.5 + np.random.default_rng(seed).normal(size=(count, 10)) * np.geomspace(
        0.5, 0.1, 10
    )


def test_approximate_search_scales_sublinearly_with_catalog_size():
    queries = generate_embeddings(100, 0)
    empty_indices = np.empty(0, int)
    max_scored_counts = []
    for n_items in (4000, 256_000):
        items = generate_embeddings(n_items, 1)
        groups, balls = build_ball_index(items)
        is_probed = np.isfinite(score_upper_bounds(queries, balls, APPROXIMATE_PROBES))
        max_scored_counts.append(
            (is_probed @ [len(members) for members in groups]).max()
        )
        excluded = (empty_indices, empty_indices)
        min_scores = np.full(len(queries), -np.inf)
        _, scores = search_top_k(
            queries,
            items,
            (groups, balls),
            10,
            excluded,
            min_scores,
            probes=APPROXIMATE_PROBES,
        )
        assert (
            np.mean(scores >= np.partition(queries @ items.T, -10)[:, [-10]] - 1e-9)
            >= 0.9
        )
    assert max_scored_counts[1] <= 8 * max_scored_counts[0]


def test_approximate_search_has_high_recall_on_partitioned_catalog(spark):
    users = generate_embeddings(200, 0)
    items = generate_embeddings(64_000, 1)
    queries, catalog = (
        {str(n): vector for n, vector in enumerate(embeddings.tolist())}
        for embeddings in (users, items)
    )
    config = SearchConfig(
        rank=10, probes=APPROXIMATE_PROBES, broadcast_bytes=0, block_rows=1000
    )
    matches = run_top_matches(spark, queries, catalog, [], config).collect()
    tenth_best_scores = np.partition(users @ items.T, -10)[:, -10]
    assert len(matches) == 2000
    assert (
        np.mean(
            [
                row.score >= tenth_best_scores[int(row.query_id)] - 1e-5
                for row in matches
            ]
        )
        >= 0.9
    )


@pytest.fixture
def routed(monkeypatch):
    """Record the number of queries passed to each partitioned search call."""
    query_counts = []
    original_search_regions = retrieval._search_regions

    def search_regions_spy(queries, *args):
        query_counts.append(queries.count())
        return original_search_regions(queries, *args)

    monkeypatch.setattr(retrieval, "_search_regions", search_regions_spy)
    return query_counts


def quantize_and_assign_ids(vectors):
    return {
        f"{n:05}": vector
        for n, vector in enumerate((np.round(vectors * 1024) / 1024).tolist())
    }


def test_heavy_tailed_catalog_skips_partitioned_search(spark, routed):
    rng = np.random.default_rng(3)
    queries = quantize_and_assign_ids(rng.normal(size=(20, 8)))
    catalog = quantize_and_assign_ids(rng.standard_t(3, size=(12_000, 8)))
    excluded = {
        (query, item)
        for query, position, item, _ in brute_force_top_matches(
            queries, catalog, set(), 6
        )
        if position % 2
    }
    excluded |= {
        (query, f"{item:05}")
        for query in queries
        for item in rng.integers(12_000, size=30)
    }
    matches_df = run_top_matches(
        spark, queries, catalog, excluded, SearchConfig(rank=8, broadcast_bytes=500_000)
    )
    assert_rows(matches_df, brute_force_top_matches(queries, catalog, excluded, 10))
    assert sum(routed) == 0


def test_only_unresolved_queries_fall_back_to_partitioned_search(
    spark, problem, routed
):
    queries, catalog, excluded = problem
    excluded = excluded | {("q1", f"i{n}") for n in range(3, 600)}
    matches_df = run_top_matches(
        spark,
        queries,
        catalog,
        excluded,
        SearchConfig(rank=3, broadcast_bytes=16_000, block_rows=40),
    )
    assert_rows(matches_df, brute_force_top_matches(queries, catalog, excluded, 10))
    assert 0 < sum(routed) < len(queries) / 2


def test_approximate_search_has_high_recall_on_broadcast_subset(spark, routed):
    queries = quantize_and_assign_ids(generate_embeddings(200, 0))
    catalog = quantize_and_assign_ids(generate_embeddings(64_000, 1))
    config = SearchConfig(rank=10, probes=APPROXIMATE_PROBES, broadcast_bytes=3 << 20)
    matches = run_top_matches(spark, queries, catalog, [], config).collect()
    tenth_best_scores = np.partition(
        np.array([*queries.values()]) @ np.array([*catalog.values()]).T, -10
    )[:, -10]
    assert len(matches) == 2000 and sum(routed) <= 10
    assert (
        np.mean(
            [
                row.score >= tenth_best_scores[int(row.query_id)] - 1e-9
                for row in matches
            ]
        )
        >= 0.9
    )
