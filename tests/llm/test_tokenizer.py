import random
from dataclasses import replace

import pytest

from starcast.llm.queries import tokenized_documents
from starcast.llm.tables import read_table
from starcast.llm.tokenizer import decode_pieces, encode_pieces
from tests.helpers import data_dir, make_df, physical_plan
from tests.llm.helpers import make_documents_df, random_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces   and more" + " " * 70,
    "tabs\tand\nlines\r\n",
    "\x00\x7f\ufeff\ufffd",
    "<s></s><unk><0x41>",
    "naïve façade, Straße, русский язык, 日本語のテキスト, 🙂🧪𐍈",
    "=" * 301 + "a" * 1000 + "ab" * 500,
    random_text(50_000, 0),
]


def enumerate_segmentations(text: str, pieces) -> list[list[str]]:
    prefixes = [piece for piece in pieces if text.startswith(piece)]
    return (
        [
            [piece, *rest]
            for piece in prefixes
            for rest in enumerate_segmentations(text[len(piece) :], pieces)
        ]
        if text
        else [[]]
    )


def test_sample_document_token_ids_match_sentencepiece(spark, vocabulary):
    result = tokenized_documents(spark, data_dir("sf0.001"))
    texts = dict(
        read_table(spark, data_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = result.collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        i: vocabulary.processor.encode(t) for i, t in texts.items()
    }
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    assert "Exchange" not in physical_plan(result)


def test_edge_case_and_random_texts_match_sentencepiece_and_round_trip(
    spark, vocabulary
):
    rng = random.Random(1)
    alphabets = ["ab ", " -=*", "etaoin shr\n", "aé日 🙂.", " "]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 150)))
        for alphabet in alphabets * 100
    ]
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS + random_texts))
    for row in decode_pieces(encode_pieces(docs, vocabulary), vocabulary).collect():
        assert row.token_ids == vocabulary.processor.encode(row.text)
        assert row.decoded == row.text


def test_unigram_model_selects_highest_scoring_segmentation(spark, vocabulary):
    rng = random.Random(2)
    pieces = [" ", "a", "b", "ab", "ba", " a", "aba", "bb", "abab", "b a"]
    scores = [0.0] * 3 + [-rng.uniform(1, 9) for _ in pieces]
    ids = {piece: token_id for token_id, piece in enumerate(pieces, start=3)}
    unigram = replace(vocabulary, ids=ids, scores=scores, byte_ids=[], by_merges=False)
    texts = ["".join(rng.choices("aabb ", k=12)) for _ in range(60)]
    *rows, oov_row = (
        encode_pieces(make_documents_df(spark, enumerate([*texts, "xyb"])), unigram)
        .orderBy("doc_id")
        .collect()
    )
    for row in rows:
        best_score = max(
            sum(scores[ids[piece]] for piece in segmentation)
            for segmentation in enumerate_segmentations(" " + row.text, pieces)
        )
        assert sum(scores[i] for i in row.token_ids) == pytest.approx(best_score)
        assert "".join(pieces[i - 3] for i in row.token_ids) == " " + row.text
    assert oov_row.token_ids == [ids[" "], vocabulary.processor.unk_id(), ids["b"]]


def test_handles_nulls_duplicates_and_empty_input(spark, vocabulary):
    docs = make_documents_df(spark, [(None, None), (1, "hello"), (1, "hello")])
    rows = (
        decode_pieces(encode_pieces(docs, vocabulary), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    hello_ids = vocabulary.processor.encode("hello")
    expected = [(None, 0, None), *[(hello_ids, len(hello_ids), "hello")] * 2]
    assert [(row.token_ids, row.n_tokens, row.decoded) for row in rows] == expected
    assert {row.words for row in rows} == {"clash"}
    assert encode_pieces(make_documents_df(spark, []), vocabulary).collect() == []


def test_special_and_invalid_ids_decode_to_empty_string_or_replacement_character(
    spark, vocabulary
):
    token_id_lists = [[1, 2], [0], [-1, 10**6, None], [vocabulary.byte_ids[0xFF]]]
    decoded_df = decode_pieces(
        make_df(spark, enumerate(token_id_lists), "n int, token_ids array<int>"),
        vocabulary,
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "\ufffd",
        "\ufffd" * 3,
        "\ufffd",
    ]
