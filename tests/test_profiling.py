import random

import numpy as np
import pytest

from starcast.operators.components import rating_components
from starcast.operators.spectrum import compute_singular_values
from starcast.plans import profiling
from tests.brute_force import read_complete_rows, to_dense_matrix
from tests.helpers import assert_rows, data_dir, make_ratings_df, run_sql


def compute_expected_components(rows):
    components = []
    for user, item, _ in rows:
        edge = {("user", user), ("item", item)}
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    expected = []
    for component in components:
        items = [node_id for node_type, node_id in component if node_type == "item"]
        expected += [
            (*node, min(items), len(component) - len(items), len(items))
            for node in component
        ]
    return expected


def assert_spectrum(result_df, rows):
    matrix, _ = to_dense_matrix(rows)
    centered = np.nan_to_num(matrix - np.nanmean(matrix))
    expected = np.linalg.svd(centered, compute_uv=False)[:10]
    actual = sorted(result_df.collect())
    assert [row.place for row in actual] == list(range(1, len(expected) + 1))
    assert [row.singular_value for row in actual] == pytest.approx(
        expected, rel=0.01, abs=0.001
    )
    assert all(
        row.matrix_norm == pytest.approx(np.linalg.norm(centered)) for row in actual
    )


def test_connected_components_with_edge_case_ids(spark, awkward_dir):
    expected = compute_expected_components(
        read_complete_rows(awkward_dir, "train_ratings")
    )
    assert len({row[2] for row in expected}) > 1
    assert_rows(profiling.rating_graph_components(spark, awkward_dir), expected)


def test_connected_components_converge_on_long_chains(spark):
    chain_rows = [
        (f"{n:04}", f"{n + offset:04}", 3)
        for n in range(1500)
        if n != 900
        for offset in (0, 1)
    ]
    assert_rows(
        rating_components(make_ratings_df(spark, chain_rows)),
        compute_expected_components(chain_rows),
    )


def test_singular_values_on_sample_data(spark):
    input_dir = data_dir("sf0.01")
    assert_spectrum(
        profiling.rating_singular_values(spark, input_dir),
        read_complete_rows(input_dir, "train_ratings"),
    )


def test_singular_values_on_edge_case_data(spark, awkward_dir):
    assert_spectrum(
        profiling.rating_singular_values(spark, awkward_dir),
        read_complete_rows(awkward_dir, "train_ratings"),
    )


def make_ratings_with_dominant_item():
    rng = random.Random(1)
    noise_rows = [
        (f"u{user}", f"i{item}", rng.randint(-2, 2))
        for user in range(90)
        for item in rng.sample(range(50), 6)
    ]
    return noise_rows + [
        (f"u{user}", "giant", 10_000 * (-1) ** user) for user in range(90)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([("u", "a", 4), ("v", "b", 4)], id="all ratings equal"),
        pytest.param(
            [(f"u{n % 3}", f"i{n}", n % 5) for n in range(40)], id="three users"
        ),
        pytest.param(
            [(f"u{n}", f"i{n}", 1 + n % 2 * 4) for n in range(30)],
            id="one value repeated",
        ),
        pytest.param(
            [(f"u{u}", f"i{i}", 1 + u % 2) for u in range(12) for i in range(12)],
            id="rank one",
        ),
        pytest.param(make_ratings_with_dominant_item(), id="one dominant item"),
    ],
)
def test_singular_values_of_degenerate_matrices(spark, rows):
    assert_spectrum(compute_singular_values(make_ratings_df(spark, rows)), rows)


def test_approx_distinct_raters_is_within_tolerance(spark, awkward_dir):
    exact_sql = """
        SELECT item_id, span, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([year(make_timestamp(epoch_us(rated_at)))::VARCHAR, 'all']) AS span FROM train_ratings)
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND span IS NOT NULL GROUP BY ALL"""
    for input_dir in (data_dir("sf0.1"), awkward_dir):
        expected = sorted(run_sql(exact_sql, input_dir)[1])
        actual = sorted(profiling.approx_distinct_raters(spark, input_dir).collect())
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        assert [row[3] for row in actual] == pytest.approx(
            [row[3] for row in expected], rel=0.04
        )
