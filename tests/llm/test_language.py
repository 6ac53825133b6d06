import math
import zlib

import numpy as np
import pytest

from starcast.llm.language import LanguageModel, fit_language_model
from starcast.llm.lattice import PieceTrie
from starcast.llm.pieces import PieceVocabulary
from starcast.llm.queries import document_languages
from starcast.llm.tables import read_table
from tests.helpers import data_dir, make_df
from tests.llm.helpers import make_documents_df, with_conflicting_columns
from tests.llm.test_tokenizer import enumerate_segmentations

PIECES = [" ", "a", "é", "aé", " a", "éa", "aéa"]


def test_predicts_language_of_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    rows = (
        document_languages(spark, input_dir)
        .join(read_table(spark, input_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_score_marginalizes_over_all_segmentations(spark):
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES) + 1), 2).T
    model = LanguageModel(("x", "y"), PieceTrie.of(PIECES), probabilities)
    pieces = [*PIECES, "z"]
    for row in model.predict(
        make_documents_df(spark, enumerate(["aéaéa", "É, aa!", "aza éé"]))
    ).collect():
        likelihood = np.ones(2)
        for word in row.text.lower().replace(",", "").replace("!", "").split():
            segmentations = enumerate_segmentations(" " + word, pieces)
            likelihood *= sum(
                math.prod(probabilities[pieces.index(piece)] for piece in segmentation)
                for segmentation in segmentations
            )
        assert row.lang_pred == "xy"[likelihood.argmax()]
        assert row.score == pytest.approx(likelihood.max() / likelihood.sum())


def test_single_em_iteration_matches_expected_piece_counts(spark, vocabulary):
    small_vocabulary = PieceVocabulary(
        vocabulary.processor,
        {piece: i for i, piece in enumerate(PIECES)},
        [],
        [],
        False,
    )
    model = fit_language_model(
        make_df(spark, [("x", "aéa aéa éa")], "lang string, text string"),
        small_vocabulary,
        iterations=1,
    )
    expected_counts = np.zeros(len(PIECES) + 1)
    for word in (" aéa", " aéa", " éa"):
        segmentations = enumerate_segmentations(word, PIECES)
        weights = np.array(
            [
                len(expected_counts) ** -len(segmentation)
                for segmentation in segmentations
            ]
        )
        for segmentation, posterior in zip(segmentations, weights / weights.sum()):
            np.add.at(
                expected_counts,
                [PIECES.index(piece) for piece in segmentation],
                posterior,
            )
    assert model.probabilities[:, 0] == pytest.approx(
        expected_counts / expected_counts.sum(), abs=1e-3
    )


def test_handles_edge_case_rows(spark, vocabulary):
    train_rows = [
        ("en", "the cat is on the mat"),
        ("de", "die Katze ist schön"),
        ("twin", "the cat is on the mat"),
    ]
    invalid_rows = [(None, "das ist the"), ("xx", None), ("yy", "123")]
    model = fit_language_model(
        with_conflicting_columns(
            make_df(spark, train_rows * 2 + invalid_rows, "lang string, text string")
        ),
        vocabulary,
    )
    assert model.languages == ("de", "en", "twin")
    german_with_english_prefix = "the mat " * 1000 + "die Katze " * 100_000
    texts = [
        None,
        "",
        "12 + 3!",
        "\u0301",
        "the cat",
        "the cat",
        german_with_english_prefix,
        "schön" * 20_000,
    ]
    rows = model.predict(
        make_documents_df(spark, [(None, text) for text in texts])
    ).collect()
    expected = ["und"] * 4 + ["en", "en", "de", "de"]
    assert sorted((row.text or "", row.lang_pred) for row in rows) == sorted(
        zip([t or "" for t in texts], expected)
    )
    assert all(row.score == 0 for row in rows if row.lang_pred == "und")
    assert model.predict(make_documents_df(spark, [])).collect() == []


def test_predicts_undetermined_language_without_training_data(spark, vocabulary):
    model = fit_language_model(
        make_df(spark, [], "lang string, text string"), vocabulary
    )
    assert model.predict(make_documents_df(spark, [(1, "hello")])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
