import zlib

import numpy as np
import pytest

from starcast.llm import toxicity
from starcast.llm.queries import document_toxicity
from starcast.llm.tables import read_table
from starcast.llm.toxicity import REJECT_AT, ToxicitySettings, fit_toxicity_model
from tests.helpers import data_dir, make_df
from tests.llm.helpers import make_documents_df, random_text, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # "grobnuckle" is a made-up toxic word.
    rows = [(i, random_text(30, i) + " grobnuckle" * (i % 5 == 0)) for i in range(300)]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (999, 1),
        (300, 0),
    ]
    docs = make_documents_df(spark, [*rows, rows[0], (None, "no id"), (300, None)])
    return fit_toxicity_model(
        docs, with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))
    )


def test_predicts_held_out_labels(spark):
    sample_dir = data_dir("sf0.1")
    rows = (
        document_toxicity(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )


def test_detects_unseen_misspellings_via_subwords(spark, model):
    texts = [
        f"{random_text(15, 900)} {word}"
        for word in ("GROBNUCKLE!", "grobnukle", "grobnuckel", "gr0bnuckle", "kind")
    ]
    scores = [
        row.score
        for row in model.score(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert min(scores[:-1]) >= REJECT_AT > scores[-1]


def test_benign_words_do_not_mask_toxic_word(spark):
    # "grobnuckle" is a made-up toxic word.
    rows = [
        (i, random_text(30, i) + (" kindest regards" if i % 5 else " grobnuckle"))
        for i in range(300)
    ]
    labels = make_df(spark, [(i, int(i % 5 == 0)) for i in range(300)], LABELS_SCHEMA)
    padded_docs = make_documents_df(
        spark, [(0, "grobnuckle" + " kindest regards" * 10)]
    )
    assert (
        fit_toxicity_model(make_documents_df(spark, rows), labels)
        .score(padded_docs)
        .first()
        .score
        >= REJECT_AT
    )


def test_scores_edge_case_rows(spark, model):
    text_with_toxic_suffix = random_text(50_000, 901) + " grobnuckle" * 5000
    rows = [
        (None, None),
        (1, ""),
        (2, "?!"),
        (3, "x" * 100_000),
        (4, text_with_toxic_suffix),
        (4, text_with_toxic_suffix),
    ]
    scores = [
        row.score
        for row in model.score(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[0] == scores[1] == scores[2] < REJECT_AT
    assert scores[3] < REJECT_AT <= scores[4] == scores[5]
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_near_zero_without_positive_examples(spark, labels):
    docs = make_documents_df(spark, [(1, "some text"), (2, "other text")])
    model = fit_toxicity_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert all(row.score < 0.02 for row in model.score(docs).collect())


def test_fit_respects_max_entries_and_max_examples(spark):
    docs = make_documents_df(spark, [(i, random_text(20, i)) for i in range(40)])
    labels = make_df(spark, [(i, i % 2) for i in range(40)], LABELS_SCHEMA)
    assert (
        0
        < len(
            fit_toxicity_model(
                docs, labels, ToxicitySettings(max_entries=50, steps=5)
            ).buckets
        )
        <= 50
    )
    assert (
        len(fit_toxicity_model(docs, labels, ToxicitySettings(max_examples=1)).buckets)
        == 0
    )


def test_duplicate_doc_ids_do_not_exceed_max_examples(spark, monkeypatch):
    example_counts = []
    original_train = toxicity._train
    monkeypatch.setattr(
        toxicity,
        "_train",
        lambda bags, *args: example_counts.append(len(bags))
        or original_train(bags, *args),
    )
    docs = make_documents_df(spark, [(i % 2, random_text(20, i)) for i in range(200)])
    fit_toxicity_model(
        docs,
        make_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA),
        ToxicitySettings(max_examples=10, steps=5),
    )
    assert example_counts == [10]
