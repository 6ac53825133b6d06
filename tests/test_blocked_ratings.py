"""Tests that alternating fits over blocked ratings stay exact with hot keys and many blocks, and minimize shuffles."""

import random
import re

import numpy as np
import pytest

from starcast.jobs.warm_start import continue_training
from starcast.operators.baselines import fit_biases
from starcast.operators.biased_als import fit_biased_als
from starcast.operators.factors import FactorModel
from starcast.operators.skew import lookup
from starcast.workspace import materialize
from tests.helpers import assert_rows, make_df, physical_plan, make_ratings_df


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    pairs = [(f"u{rng.randrange(60)}", f"i{rng.randrange(30)}") for _ in range(200)]
    pairs += [("bot", f"i{n}") for n in range(70)] + [
        (f"u{n}", "chain") for n in range(70)
    ]
    return [(*pair, rng.randint(1, 5)) for pair in pairs]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or original_write(df)),
    )
    return plans


def count_plans_shuffling_by_id(plans):
    return sum(
        bool(re.search(r"Exchange hashpartitioning\([^)]*(user|item)_idx?#", plan))
        for plan in plans
    )


def test_warm_start_shuffles_by_id_only_for_initialization(
    spark, spread_out, rows, written_plans, tmp_path
):
    item_factors = make_df(
        spark, [("chain", [1.0, 2.0])], "item_id string, features array<float>"
    )
    model = continue_training(
        make_ratings_df(spark, rows),
        FactorModel(item_factors, item_factors, 2),
        str(tmp_path),
        iterations=2,
    )
    assert model.items.count() == 71
    assert count_plans_shuffling_by_id(written_plans) == 1


def test_biased_als_does_not_shuffle_by_id(spark, spread_out, rows, written_plans):
    assert (
        fit_biased_als(make_ratings_df(spark, rows), iterations=2).factors.items.count()
        == 71
    )
    assert count_plans_shuffling_by_id(written_plans) == 0


def test_fit_biases_on_large_input_gives_same_result_without_shuffling_by_id(
    spark, request, rows
):
    train = materialize(make_ratings_df(spark, rows))
    expected = fit_biases(train, iterations=3).collect()
    _, plans = map(request.getfixturevalue, ("spread_out", "written_plans"))
    assert_rows(fit_biases(train, iterations=3), expected)
    assert count_plans_shuffling_by_id(plans) == 0
