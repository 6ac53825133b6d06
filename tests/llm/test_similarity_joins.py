import random
from itertools import combinations

import numpy as np
import pytest

from starcast.llm import queries, shingles, statements, voronoi
from starcast.llm.components import with_components
from starcast.llm.embeddings import embedding_groups, find_candidate_pairs, quantize
from starcast.llm.jaccard import JaccardSettings, drop_near_duplicates, jaccard_groups
from tests.helpers import assert_rows, data_dir, make_df
from tests.llm.helpers import (
    assert_matches_corpus_sql,
    make_documents_df,
    replace_words,
    random_text,
    with_conflicting_columns,
    words,
)


def connected_component_labels(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def brute_force_jaccard_clusters(
    texts: list[str], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for tokens in tokenized
    ]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (i, len(shingle_sets[i]), root, root == i)
        for i, root in enumerate(connected_component_labels(len(shingle_sets), edges))
    ]


def vectors(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def test_sample_documents_match_reference_sql(spark):
    result = queries.near_duplicate_documents(spark, data_dir("sf0.01"))
    assert_matches_corpus_sql(
        result, statements.NEAR_DUPLICATE_DOCUMENTS_SQL, data_dir("sf0.01")
    )


def test_sample_embeddings_match_reference_sql(spark):
    result = queries.near_duplicate_embeddings(spark, data_dir("sf0.01"))
    assert_matches_corpus_sql(
        result, statements.NEAR_DUPLICATE_EMBEDDINGS_SQL, data_dir("sf0.01")
    )


def test_oversized_regions_are_split_and_tiled_without_losing_edges(
    spark, spread_out, monkeypatch
):
    rng = random.Random(0)
    base = random_text(120, 0)
    template = random_text(100, 1)
    long_text = words(400, 2)
    near_duplicates = [
        replace_words(base, rng.sample(range(120), rng.randint(0, 4)), i)
        for i in range(150)
    ]
    templated_texts = [
        f"{template} {random_text(30, 10 + i % 6)} {random_text(i % 4, 500 + i)}"
        for i in range(90)
    ]
    sliding_windows = [
        " ".join(long_text[start : start + 104]) for start in range(0, 290, 10)
    ]
    texts = (
        near_duplicates
        + templated_texts
        + sliding_windows
        + [random_text(50, 1000 + i) for i in range(30)]
    )
    rng.shuffle(texts)
    calls = []
    for name in ("_split", "_tiles"):
        original = getattr(voronoi, name)
        monkeypatch.setattr(
            voronoi,
            name,
            lambda *args, name=name, original=original: calls.append(name)
            or original(*args),
        )
    monkeypatch.setattr(shingles, "_SAMPLE_SHARE", 0.3)
    result = jaccard_groups(
        make_documents_df(spark, enumerate(texts)), JaccardSettings(task_shingles=3000)
    )
    assert_rows(result, brute_force_jaccard_clusters(texts))
    assert {"_split", "_tiles"} == set(calls)


@pytest.mark.parametrize(
    ("percent", "task_shingles"), [(80, 1 << 19), (85, 4000), (60, 1 << 19)]
)
def test_dense_clusters_match_brute_force(spark, percent, task_shingles):
    rng = random.Random(percent)
    word_pool = words(40, 3)
    centers = [rng.sample(word_pool, 16) for _ in range(12)]
    texts = [
        " ".join(rng.sample(center, 14) + rng.sample(word_pool, 2))
        for center in centers * 30
    ]
    result = jaccard_groups(
        make_documents_df(spark, enumerate(texts)),
        JaccardSettings(1, percent / 100, task_shingles),
    )
    assert_rows(result, brute_force_jaccard_clusters(texts, 1, percent))


def test_groups_and_deduplicates_edge_case_documents(spark):
    nine_words = words(9, 0)
    long_text = random_text(100_000, 1)
    cases = [
        ((1, None), (0, 1, True)),
        ((2, " \n"), (0, 2, True)),
        ((3, " \n"), (0, 3, True)),
        ((4, "Two  WORDS"), (1, 4, True)),
        ((5, "two\x0bwords\r\n"), (1, 4, False)),
        ((None, "two words"), (1, 4, False)),
        ((6, "two\u00a0words"), (1, 6, True)),
        ((7, "É"), (1, 7, True)),
        ((8, "é"), (1, 8, True)),
        ((8, "é"), (1, 8, True)),
        ((10, " ".join(nine_words)), (5, 9, False)),
        ((9, " ".join(nine_words[:8])), (4, 9, True)),
        ((11, " ".join(nine_words[:7])), (3, 11, True)),
        ((10, "unrelated text under a used id"), (2, 10, True)),
        ((None, "nameless and alone"), (1, None, True)),
        ((12, long_text), (99_996, 12, True)),
        ((13, replace_words(long_text, range(0, 5000, 5), 0)), (99_996, 12, False)),
    ]
    docs = make_documents_df(spark, [row for row, _ in cases])
    assert_rows(jaccard_groups(docs), [(row[0], *expected) for row, expected in cases])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        {row for row, expected in cases if expected[2]},
    )


def test_quantization_error_bound_gives_full_recall_with_few_false_positives():
    rng = np.random.default_rng(0)
    points = rng.normal(size=16) * 3 + rng.standard_t(3, size=(400, 16)) * 0.6
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    candidates = {
        pair
        for left, right in find_candidate_pairs(*quantize(points), 400, 0.9)
        for pair in zip(left, right)
    }
    assert (
        set(zip(*np.nonzero(cosines >= 0.9)))
        < candidates
        < set(zip(*np.nonzero(cosines >= 0.87)))
    )


def test_vectors_in_many_tiles_match_brute_force(spark, spread_out):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(30, 24))
    points = (
        centers[np.minimum(rng.integers(45, size=400), 29)]
        + rng.normal(size=(400, 24)) * 0.35
    )
    points[300:] = points[0]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = connected_component_labels(400, zip(*np.nonzero(np.triu(adjacency, 1))))
    expected = [
        (i, int(adjacency[i].sum()) - 1, root, root == i)
        for i, root in enumerate(roots)
    ]
    assert_rows(
        embedding_groups(vectors(spark, enumerate(points.tolist())), block_rows=50),
        expected,
    )


def test_groups_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    cases = [
        ((i, vector), (0, i, True)) for i, vector in enumerate(invalid_vectors)
    ] + [
        ((11, [1.0, 0.0]), (4, 10, False)),
        ((11, [1.0, 0.0]), (4, 10, False)),
        ((10, [1e300, 1e299]), (4, 10, True)),
        ((12, [1e-300, 0.0]), (4, 10, False)),
        ((None, [2.0, 0.0]), (4, 10, False)),
        ((13, [-1.0, 0.0]), (0, 13, True)),
        ((14, [1.0, 0.0, 0.0, 0.0]), (1, 14, True)),
        ((15, [9.0, 3.0, 3.0, 1.0]), (1, 14, False)),
        ((16, [9.0, -3.0, -3.0, -1.000001]), (0, 16, True)),
    ]
    assert_rows(
        embedding_groups(vectors(spark, [row for row, _ in cases])),
        [(row[0], *expected) for row, expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(make_documents_df(spark, [])).collect() == []
    assert embedding_groups(vectors(spark, [])).collect() == []


def test_long_shuffled_chain_forms_one_connected_component(spark):
    order = random.Random(0).sample(range(200), 200)
    nodes = make_df(
        spark, [(i, i + 1000) for i in range(201)], "node bigint, first_id bigint"
    )
    edges = make_df(spark, zip(order, order[1:]), "node bigint, other bigint")
    expected = [(i, i + 1000, 1000, i == 0) for i in range(200)] + [
        (200, 1200, 1200, True)
    ]
    assert_rows(with_components(nodes, edges), expected)
