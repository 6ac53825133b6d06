"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm.boosting import fit_trees, platt_scaling, sigmoid
from starcast.llm.pii import fit_pii_model
from starcast.llm.pii_examples import generate_synthetic_examples
from starcast.llm.queries import personal_data
from starcast.llm.tables import read_table
from tests.helpers import assert_rows, data_dir, make_df, physical_plan
from tests.llm.helpers import make_documents_df, random_text


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_pii_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), type_index, f"{pii_type}:{match.start()}:{match.end()}")
        for type_index, (pii_type, (pattern, is_valid)) in enumerate(FORMATS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_sample_and_edge_case_rows_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        "_",
        "+",
        " ",
        "1",
        "00",
        "255",
        "256",
        "(",
        "é",
        "🙂",
        "\n",
        "4111",
        "x@y.z",
        "1.2.",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    numeric_texts = [
        "".join(rng.choices("0123456789" * 2 + "+. -x", k=80)) for _ in range(300)
    ]
    edge_cases = [None, "", "a@b.c_d@e.f", "🙂 000001.2.3.4.5.6.7.8", "+4111 1111 1117"]
    edge_cases += ["1 " * 20_000, "a@" + "b." * 20_000 + "c"]
    sample_texts = [
        row.text
        for row in read_table(spark, data_dir("sf0.001"), "documents").collect()
    ]
    rows = [
        *enumerate(edge_cases + fuzzed_texts + numeric_texts + sample_texts),
        (None, "x@y.z"),
        (None, "x@y.z"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = personal_data(spark, str(tmp_path))
    actual, expected = result_df.collect(), []
    for doc_id, text in rows:
        spans = find_validated_pii_spans(text)
        counts = [
            sum(span.startswith(pii_type) for span in spans) for pii_type in FORMATS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_rows([row[:6] for row in actual], expected)
    assert all(
        set(find_validated_pii_spans(dict(rows)[row.doc_id]))
        <= set(row.spans.split(","))
        for row in actual
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))


def test_redacts_based_on_format_and_context(spark, model):
    hex_token = "3f9a0c47d1e86b25a7c4f0e913b8d6527ac1e04f"
    non_pii_texts = [
        None,
        "",
        random_text(50, 0),
        "Your order 4000123412341235 has shipped.",
        f"Fixed in commit {hex_token}.",
        "On 2024-03-15 at 12:30:45, 1 250 000 people ran version 10.0.19041.264; pi is 3.1415926535897932.",
    ]
    expected_redactions = {
        "🙂 Write to jo@example.com or jo [at] example [dot] com.": "🙂 Write to [EMAIL] or [EMAIL].",
        "My card is 4000123412341235, thanks": "My card is [CARD], thanks",
        "Call (415) 555-0199 or +1 (415) 555-0123!": "Call [PHONE] or [PHONE]!",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "host 192.0.2.7 and 2001:db8::8a2e:7334": "host [IP] and [IP]",
        "IBAN: DE00 1234 5678 9012 3456 78": "IBAN: [IBAN]",
        f'token = "{hex_token}"': 'token = "[SECRET]"',
        # The phone span extends over the IP address, and overlapping spans are merged into one placeholder.
        "use +1 (415) 555-0123 192.0.2.7 now": "use [PHONE] now",
    }
    docs_df = make_documents_df(
        spark, enumerate([*non_pii_texts, *expected_redactions])
    )
    redacted_df = model.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        *non_pii_texts,
        *expected_redactions.values(),
    ]


def test_redacts_long_texts_without_truncation(spark, model):
    texts = [
        "é jo@example.com " * 10_000,
        "a" * 500_000 + " jo@example.com",
        "7" * 200_000,
    ]
    expected = ["é [EMAIL] " * 10_000, "a" * 500_000 + " [EMAIL]", "7" * 200_000]
    assert_rows(
        model.redact(make_documents_df(spark, enumerate(texts))).select(
            "doc_id", "text"
        ),
        enumerate(expected),
    )


def test_generalizes_to_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 33).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    rows = model.find(held_out_df).collect()
    assert np.mean([bool(row.pii) for row in rows if row.spans]) > 0.97
    assert (
        np.mean(
            [not all(span.certain for span in row.pii) for row in rows if not row.spans]
        )
        < 0.03
    )


def test_handles_empty_tables(spark, model):
    assert model.find(make_documents_df(spark, [])).collect() == []
    untrained_model = fit_pii_model(generate_synthetic_examples(spark).limit(0))
    assert (
        untrained_model.redact(make_documents_df(spark, [(1, "jo@example.com 12345")]))
        .first()
        .text
        == "[EMAIL] 12345"
    )


def test_trees_learn_feature_interaction_and_sql_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(10, size=(500, 3))
    labels = ((features[:, 0] > 2) ^ (features[:, 2] > 5)).astype(int)
    trees = fit_trees(
        features, labels, np.ones(500), n_trees=10, depth=2, learning_rate=0.5
    )
    margins = sum(tree.predict(features) for tree in trees)
    assert ((margins > 0) == labels).all()
    features_df = make_df(spark, enumerate(features.tolist()), "n int, f array<int>")
    assert_rows(
        features_df.select("n", F.expr(" + ".join(tree.sql("f") for tree in trees))),
        enumerate(margins.tolist()),
    )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = (rng.random(20_000) < sigmoid(0.5 * margins - 1)).astype(int)
    assert platt_scaling(margins, labels, np.ones(20_000)) == pytest.approx(
        (0.5, -1), abs=0.06
    )
