import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm import decontamination
from starcast.llm.decontamination import (
    SeedSettings,
    benchmark_overlaps,
    contamination_report,
    decontaminate,
)
from starcast.llm.queries import benchmark_contamination
from starcast.llm.tables import read_table
from tests.helpers import assert_rows, data_dir, make_df
from tests.llm.helpers import (
    make_documents_df,
    replace_words,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(params=[256, 0], ids=["rare seeds", "crowded seeds"])
def either_plan(request, monkeypatch):
    monkeypatch.setattr(decontamination, "_CROWDED_WINDOWS", request.param)


def items(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id bigint, text string"))


def hash_words(text: str) -> np.ndarray:
    return np.array([hash(word) for word in re.findall(r"[^\W_]+", text.lower())])


def test_sample_documents_match_brute_force(spark):
    input_dir = data_dir("sf0.001")
    benchmark_hashes = {
        row.item_id: hash_words(row.text)
        for row in read_table(spark, input_dir, "benchmark").collect()
    }
    expected = []
    for row in read_table(spark, input_dir, "documents").collect():
        doc_hashes = hash_words(row.text)
        matched_ids = []
        covered_positions = set()
        for item_id, item_hashes in (
            benchmark_hashes.items() if len(doc_hashes) >= 13 else ()
        ):
            match_mask = sliding_window_view(doc_hashes, 13)[
                :, None
            ] == sliding_window_view(item_hashes, 13)
            starts = np.flatnonzero((match_mask.sum(axis=2) >= 11).any(axis=1))
            matched_ids += [item_id] * bool(len(starts))
            covered_positions.update(start + i for start in starts for i in range(13))
        expected.append(
            (row.doc_id, bool(matched_ids), sorted(matched_ids), len(covered_positions))
        )
    assert any(row[1] for row in expected)
    assert_rows(benchmark_contamination(spark, input_dir), expected)


def test_detects_overlaps_with_at_most_two_substitutions(
    spark, spread_out, either_plan
):
    item_text = random_text(13, 0)
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    rows = [
        (
            i,
            f"{random_text(i % 9, i + 1)} {replace_words(item_text, positions, i)} tail",
        )
        for i, positions in enumerate(substitutions)
    ]
    overlaps_df = benchmark_overlaps(
        make_documents_df(spark, rows), items(spark, [(5, item_text)])
    )
    expected = [
        (i, 5, i % 9, 13, len(positions))
        for i, positions in enumerate(substitutions)
        if len(positions) <= 2
    ]
    assert_rows(
        overlaps_df.select(
            "doc.doc_id", "item_id", "first_word", "n_words", "n_replaced"
        ),
        expected,
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = random_text(9, 0)
    questions = [(i, f"{phrase} {random_text(4, i + 1)}") for i in range(300)]
    rows = [
        (i, f"{random_text(5, 1000 + i)} {phrase} {random_text(5, 2000 + i)}")
        for i in range(300)
    ]
    docs_df = make_documents_df(
        spark, [*rows, (300, replace_words(questions[7][1], [8, 12], 0))]
    )
    benchmark_df = items(spark, questions)
    pair_counts = []
    original_tiled_join = decontamination.tiled_join

    def spy_tiled_join(*args):
        pair_counts.append((pairs_df := original_tiled_join(*args)).count())
        return pairs_df

    monkeypatch.setattr(decontamination, "tiled_join", spy_tiled_join)
    assert_rows(
        contamination_report(docs_df, benchmark_df).filter("contaminated"),
        [(300, True, [7], 13)],
    )
    assert pair_counts == [1]


def test_benchmark_exceeding_bitmap_capacity_keeps_all_overlaps_with_few_false_positives(
    spark, monkeypatch
):
    questions = [(i, random_text(40, i)) for i in range(60)]
    rows = [
        (i, replace_words(" ".join(text.split()[:13]), [3, 9], i))
        for i, text in questions
    ] + [(60, random_text(20_000, 60))]
    false_positive_counts = []
    original_document_seeds = decontamination._document_seeds

    def spy_document_seeds(*args):
        false_positive_counts.append(
            (seeds_df := original_document_seeds(*args))
            .filter("doc.doc_id = 60")
            .count()
        )
        return seeds_df

    monkeypatch.setattr(decontamination, "_MIN_SLOTS", 16)
    monkeypatch.setattr(decontamination, "_MAX_SLOTS", 2048)
    monkeypatch.setattr(decontamination, "_document_seeds", spy_document_seeds)
    report_df = contamination_report(
        make_documents_df(spark, rows), items(spark, questions)
    )
    assert_rows(
        report_df, [(i, True, [i], 13) for i in range(60)] + [(60, False, [], 0)]
    )
    assert len(false_positive_counts) == 2 and sum(false_positive_counts) < 100


def test_handles_edge_case_rows(spark, either_plan):
    item_text = random_text(20, 0)
    short_text = random_text(8, 1)
    too_short_text = random_text(6, 2)
    null_id_text = random_text(15, 3)
    benchmark_df = items(
        spark,
        [
            (2, item_text),
            (1, item_text),
            (3, short_text),
            (4, too_short_text),
            (None, null_id_text),
            (5, None),
            (6, ""),
        ],
    )
    unnormalized_text = item_text.upper().replace(" ", "!!\n")
    cases = [
        ((1, None), (False, [], 0)),
        ((2, ""), (False, [], 0)),
        ((3, f"{random_text(60_000, 9)} {item_text}"), (True, [1], 20)),
        ((None, unnormalized_text), (True, [1], 20)),
        ((None, unnormalized_text), (True, [1], 20)),
        ((4, short_text), (True, [3], 8)),
        ((4, replace_words(short_text, [7], 0)), (False, [], 0)),
        ((5, too_short_text), (False, [], 0)),
        ((6, null_id_text), (True, [], 15)),
        ((7, " ".join(item_text.split()[:12])), (False, [], 0)),
        ((8, " ".join(item_text.split()[12:])), (False, [], 0)),
    ]
    docs_df = make_documents_df(spark, [row for row, _ in cases]).coalesce(1)
    assert_rows(
        contamination_report(docs_df, benchmark_df),
        [(row[0], *expected) for row, expected in cases],
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row, expected in cases if not expected[0]],
    )


def test_handles_empty_tables(spark):
    assert_rows(
        contamination_report(
            make_documents_df(spark, [(1, random_text(20, 0))]), items(spark, [])
        ),
        [(1, False, [], 0)],
    )
    assert (
        contamination_report(
            make_documents_df(spark, []), items(spark, [(1, random_text(20, 0))])
        ).collect()
        == []
    )


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        SeedSettings(masks=("1111111",))
