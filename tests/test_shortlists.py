"""Per-direction candidate shortlists resolve most queries against a large catalog without changing the results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.functions.cones import Cones
from starcast.operators import retrieval
from starcast.operators.factors import APPROXIMATE_PROBES
from starcast.operators.retrieval import SearchConfig
from tests.helpers import assert_rows, shuffled_columns
from tests.test_retrieval import quantize_and_assign_ids, run_top_matches


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 300), st.integers(1, 6))
def test_items_outside_shortlist_score_below_upper_bound(seed, n_sampled, rank):
    rng = np.random.default_rng(seed)
    items = rng.integers(-3, 4, (400, rank)).astype(float)
    queries = rng.integers(-3, 4, (400, rank)) + 0.5
    cones = Cones.fit(queries[:n_sampled], items[:100], n_items=10_000)
    for tier, is_shortlisted in enumerate(cones.listed(items)):
        cone_indices, upper_bounds = cones.ceilings(queries, tier)
        assert (
            is_shortlisted[:, cone_indices] | (items @ queries.T < upper_bounds)
        ).all()


def generate_clustered_vectors(count, seed):
    """Generate four well-separated clusters, so that many top matches are not among the catalog's outermost items."""
    rng = np.random.default_rng(seed)
    return quantize_and_assign_ids(
        3 * np.eye(10)[rng.integers(4, size=count)]
        + 0.25 * rng.normal(size=(count, 10))
    )


def brute_force_top_k(queries, catalog, excluded=frozenset(), k=10):
    item_ids = sorted(catalog)
    vectors = np.array([catalog[item] for item in sorted(catalog)])
    rows = []
    for query, vector in queries.items():
        scores = vectors @ vector
        allowed_indices = (
            idx
            for idx in np.argsort(-scores, kind="stable")
            if (query, item_ids[idx]) not in excluded
        )
        rows += [
            (query, position, item_ids[idx], float(scores[idx]))
            for position, idx in zip(range(1, k + 1), allowed_indices)
        ]
    return rows


@pytest.fixture
def n_routed(monkeypatch):
    """Return a function that counts the queries passed to the partitioned search so far."""
    captured_dfs = []
    original_search_regions = retrieval._search_regions
    monkeypatch.setattr(
        retrieval,
        "_search_regions",
        lambda *args: captured_dfs.append(args[0]) or original_search_regions(*args),
    )
    return lambda: sum(queries_df.count() for queries_df in captured_dfs)


def test_most_queries_skip_partitioned_search_on_large_clustered_catalog(
    spark, n_routed
):
    queries = generate_clustered_vectors(400, 0) | {"zero": [0.0] * 10}
    catalog = generate_clustered_vectors(80_000, 1)
    excluded = {
        (query, item)
        for query, position, item, _ in brute_force_top_k(queries, catalog, k=6)
        if position % 2
    }
    matches_df = run_top_matches(
        spark,
        queries,
        catalog,
        excluded,
        SearchConfig(rank=10, broadcast_bytes=1_200_000),
    )
    assert_rows(matches_df, brute_force_top_k(queries, catalog, excluded))
    assert n_routed() <= len(queries) / 10


def test_approximate_search_shuffles_queries_once_and_never_shuffles_catalog(
    spark, spread_out, monkeypatch
):
    shuffles = []
    original_materialize = retrieval.materialize
    monkeypatch.setattr(
        retrieval,
        "materialize",
        lambda df: shuffles.append(shuffled_columns(df)) or original_materialize(df),
    )
    queries = generate_clustered_vectors(200, 0)
    catalog = generate_clustered_vectors(40_000, 1)
    config = SearchConfig(rank=10, probes=APPROXIMATE_PROBES, broadcast_bytes=3 << 20)
    monkeypatch.setattr(retrieval, "_search_regions", retrieval._search_broadcast)
    matches = run_top_matches(
        spark, queries, catalog, [("00000", "00000")], config
    ).collect()
    tenth_best_scores = {
        query: score
        for query, position, _, score in brute_force_top_k(queries, catalog)
        if position == 10
    }
    assert (
        len(matches) == 2000
        and np.mean([row.score >= tenth_best_scores[row.query_id] for row in matches])
        >= 0.9
    )
    assert (
        max(
            sum({"query_id", "vector"} <= columns for columns in step)
            for step in shuffles
        )
        == 1
    )
    assert not [
        columns
        for step in shuffles
        for columns in step
        if {"item_id", "vector"} <= columns
    ]


def test_large_low_dimensional_catalog_is_not_fully_collected_to_driver(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    queries, catalog = (
        quantize_and_assign_ids(1.3 + 0.3 * rng.normal(size=(count, 2)))
        for count in (60, 200_000)
    )
    dataframe_cls = type(spark.range(0))
    collected_tables = []
    original_to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls,
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    assert_rows(
        run_top_matches(spark, queries, catalog, [], SearchConfig(rank=2)),
        brute_force_top_k(queries, catalog),
    )
    assert sum(map(len, collected_tables)) < len(catalog) / 4
