import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcast.llm import repeats
from starcast.llm.queries import repeated_passages
from starcast.llm.repeats import IncrementalCorpus, remove_repeats
from starcast.llm.suffix_index import SuffixIndex, sample_anchored_suffixes
from starcast.llm.tables import read_table
from starcast.session import session_settings
from starcast.workspace import scratch_scope
from tests.helpers import assert_rows, data_dir, physical_plan
from tests.llm.helpers import make_documents_df, replace_words, random_text


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                deduplicated,
            )
        )
    return results


def brute_force_word_spans(rows: list[tuple], length: int) -> list[list[tuple]]:
    windows = []
    for text in ((text or "").encode() for _, text in rows):
        word_matches = list(re.finditer(rb"\S+", text))
        windows.append(
            [
                text[first.start() : last.end()]
                for first, last in zip(word_matches, word_matches[length - 1 :])
            ]
        )
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for doc_windows in windows:
        repeat_mask = bytearray(len(doc_windows) + length)
        for i, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                repeat_mask[i : i + length] = b"x" * length
        results.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return results


def brute_force_repeats_with_word_spans(
    rows: list[tuple], length: int, n_words: int
) -> list[tuple]:
    return [
        (*row, spans)
        for row, spans in zip(
            brute_force_repeats(rows, length), brute_force_word_spans(rows, n_words)
        )
    ]


def test_sample_documents_match_brute_force(spark):
    rows = (
        read_table(spark, data_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        + (sum(end - start for start, end in word_spans), bool(spans or word_spans))
        for doc_id, n_bytes, spans, deduplicated, word_spans in brute_force_repeats_with_word_spans(
            rows, 400, 50
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_rows(repeated_passages(spark, data_dir("sf0.001")), expected)


def test_edge_case_rows_and_threshold_length_passages_match_brute_force(
    spark, spread_out
):
    base = random_text(400, 1)
    long_text = random_text(45_000, 2)
    passages = [
        f"{i}{random_text(100, 3 + length)[:length]}{i}"
        for length in (399, 400, 401)
        for i in range(2)
    ]
    shared_passage_texts = [
        f"{random_text(30, 100 + i)} {base[: 380 + i]} {random_text(30, 200 + i)}"
        for i in range(60)
    ]
    near_duplicates = [replace_words(base, [i * 7, 399 - i * 3], i) for i in range(20)]
    periodic = ["a" * 400, "b" * 401, "é" * 3000, "xyz" * 134, "uvw" * 135]
    chunk_boundary_texts = [long_text, long_text[261_900:262_500], long_text[-400:]]
    texts = [
        None,
        "",
        "short",
        "short",
        *passages,
        *shared_passage_texts,
        *near_duplicates,
        *periodic,
        *chunk_boundary_texts,
    ]
    edge_case_id_rows = [
        (None, random_text(90, 4)),
        (None, random_text(90, 5)),
        (0, random_text(90, 6)),
        (7, random_text(90, 7)),
        (7, random_text(90, 7)),
    ]
    rows = [*enumerate(texts), *edge_case_id_rows]
    assert_rows(
        remove_repeats(make_documents_df(spark, rows)), brute_force_repeats(rows, 400)
    )


@pytest.mark.parametrize(("length", "n_batches"), [(12, 1), (40, 3)])
def test_overlapping_repeats_match_brute_force(spark, length, n_batches):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=length // 4)) for _ in range(6)]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for i in range(60)
    ]
    assert_rows(
        remove_repeats(make_documents_df(spark, rows), length, n_batches),
        brute_force_repeats(rows, length),
    )


def test_fifty_word_repeats_are_reported_below_byte_threshold(spark, tmp_path):
    lengths = [49, 49, 50, 50, 53, 53]
    rows = [
        (
            i,
            f"{random_text(20 + i, 100 + i)} {random_text(n, n)}\n{random_text(30, 200 + i)}",
        )
        for i, n in enumerate(lengths)
    ]
    make_documents_df(
        spark, [*rows, (6, random_text(500, 1)), (7, None)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    result = repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated_words", "has_repeats"
    )
    assert_rows(
        result, [(i, 0, n, n > 0) for i, n in enumerate([0, 0, 50, 50, 53, 53, 0, 0])]
    )


@pytest.mark.parametrize(("length", "n_words", "n_batches"), [(400, 50, 2), (24, 5, 1)])
def test_word_spans_of_edge_case_texts_match_brute_force(
    spark, spread_out, length, n_words, n_batches
):
    rng = random.Random(length)
    base = random_text(300, 1)
    long_text = random_text(45_000, 2)
    tokens = ["a ", "b ", "c\n", "é\u00a0d\t", "e \r\n", "longer" * 4 + " "]
    fragments = [
        "".join(rng.choices(tokens[: 3 + i], k=n_words // 4)) for i in range(4)
    ]
    overlapping = [
        "".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(40)
    ]
    near_duplicates = [replace_words(base, range(i, 300, 48 + i), i) for i in range(12)]
    shortest = " ".join(rng.choices("uvwxyz", k=n_words))
    word_boundary_texts = [
        shortest,
        f" {shortest} ",
        f"x{shortest}",
        *(f"{'w' * 900} {random_text(49, 3)} {i}" for i in range(2)),
    ]
    chunk_boundary_texts = [long_text, long_text[261_950:262_340], long_text[-390:]]
    texts = [
        None,
        "",
        " " * 500,
        "o " * n_words,
        "p " * (n_words + 1),
        *word_boundary_texts,
        *chunk_boundary_texts,
    ]
    edge_case_id_rows = [
        (None, random_text(52, 4)),
        (None, random_text(51, 4)),
        (7, random_text(50, 7)),
        (7, random_text(50, 7)),
    ]
    rows = [
        *enumerate([*texts, *overlapping, base, *near_duplicates]),
        *edge_case_id_rows,
    ]
    result = remove_repeats(make_documents_df(spark, rows), length, n_batches, n_words)
    assert_rows(result, brute_force_repeats_with_word_spans(rows, length, n_words))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, []), n_batches=3).collect() == []


def test_incremental_batches_match_single_run(spark, request, tmp_path, monkeypatch):
    corpus_dir = os.path.relpath(tmp_path / "the team's corpus")
    first_text = random_text(60, 1)
    second_text = random_text(60, 2)
    batches = [
        [(1, first_text), (2, None), (3, "ab" * 30)],
        [(4, second_text), (None, first_text[100:130])],
        [
            (4, second_text),
            (5, f"{random_text(9, 3)} {first_text[110:150]}"),
            (6, first_text[300:315]),
        ],
    ]
    with pytest.raises(FileNotFoundError):
        IncrementalCorpus(spark, corpus_dir, 16).without_repeats()
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(repeats, "write_json", None)
        IncrementalCorpus(spark, corpus_dir, 16).add(
            make_documents_df(spark, batches[0])
        )
    for batch_index, rows in enumerate([*batches, []]):
        with scratch_scope(spark), session_settings(
            spark, {"spark.sql.shuffle.partitions": 8 + batch_index}
        ):
            IncrementalCorpus(spark, corpus_dir, 16).add(make_documents_df(spark, rows))
    request.getfixturevalue("spread_out")
    assert_rows(
        IncrementalCorpus(spark, corpus_dir, 16).without_repeats(),
        brute_force_repeats(sum(batches, []), 16),
    )
    with pytest.raises(ValueError, match="16 bytes"):
        IncrementalCorpus(spark, corpus_dir).add(make_documents_df(spark, []))


def test_index_levels_merge_geometrically_and_join_without_shuffle(spark):
    index, level_counts = SuffixIndex(n_shards=4), []
    for batch in range(7):
        rows = [(batch, random_text(3000, batch))] + [
            (99, random_text(3000, 0)[5000:5400])
        ] * (batch == 6)
        texts = make_documents_df(spark, rows).select(
            F.col("doc_id").alias("doc"), F.col("text").cast("binary")
        )
        matched = index.add(sample_anchored_suffixes(texts, 400))
        level_counts.append(len(index.levels))
    assert level_counts == [1, 2, 2, 3, 2, 3, 3]
    assert {row.doc for row in matched.collect()} == {0, 99}
    plan = physical_plan(
        index.levels[0].table.join(
            index.levels[-1].table.hint("merge"), "prefix", "left_semi"
        )
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
