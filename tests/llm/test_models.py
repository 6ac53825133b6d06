"""Tests for saving and loading classifiers. All text, including the insult and phone number, is synthetic."""

import numpy as np
import pytest

from starcast.files import write_json
from starcast.llm.boosting import fit_trees
from starcast.llm.language import LanguageModel
from starcast.llm.lattice import PieceTrie
from starcast.llm.models import load_classifier, save_classifier
from starcast.llm.pii import PiiModel
from starcast.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity_model
from tests.helpers import make_df
from tests.llm.helpers import make_documents_df, random_text


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model):
        save_classifier(spark, model, f"{tmp_path}/model.json")
        return load_classifier(spark, f"{tmp_path}/model.json")

    return save_and_load


def test_toxicity_model_round_trip_preserves_scores(spark, reloaded):
    docs_df = make_documents_df(
        spark, [(i, random_text(10, i) + " grobnuckle" * (i % 2)) for i in range(20)]
    )
    labels_df = make_df(
        spark, [(i, i % 2) for i in range(20)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(docs_df, labels_df, ToxicitySettings(steps=20))
    assert reloaded(model).score(docs_df).collect() == model.score(docs_df).collect()


def test_language_model_round_trip_preserves_predictions(spark, reloaded):
    probabilities = np.random.default_rng(0).dirichlet(np.ones(5), 2).T
    model = LanguageModel(
        ("x", "ý"), PieceTrie.of([" ", "a", "é", "aé"]), probabilities
    )
    docs_df = make_documents_df(spark, enumerate(["aéaéa", "É, aa!", None]))
    assert (
        reloaded(model).predict(docs_df).collect() == model.predict(docs_df).collect()
    )


def test_pii_model_round_trip_preserves_trees_and_thresholds(spark, reloaded):
    features = np.random.default_rng(0).integers(4, size=(200, 3))
    trees = fit_trees(
        features, (features[:, 1] > 1).astype(int), np.ones(200), 3, 2, 0.4
    )
    model = PiiModel(trees, 1 / 3, -0.1, {"phone": 0.0})
    loaded_model = reloaded(model)
    assert loaded_model == model and trees[0].low is not None
    assert (
        loaded_model.redact(make_documents_df(spark, [(1, "call 555-010-0199")]))
        .first()
        .text
        == "call [PHONE]"
    )


def test_empty_model_round_trip_preserves_dtype_and_shape(reloaded):
    loaded_model = reloaded(
        ToxicityModel(
            np.empty(0, np.int64), np.empty((0, 8)), np.ones((8, 2)), np.zeros(2)
        )
    )
    assert (loaded_model.buckets.dtype, loaded_model.vectors.shape) == (
        np.int64,
        (0, 8),
    )


def test_rejects_unsupported_format_version(spark, tmp_path):
    write_json(spark, f"{tmp_path}/model.json", {"format": 0})
    with pytest.raises(ValueError, match="fit the model again"):
        load_classifier(spark, f"{tmp_path}/model.json")
