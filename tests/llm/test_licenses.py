import re

import pytest

from starcast.llm.license_templates import NOTICES, LicenseTemplate
from starcast.llm.licenses import WORD_PATTERN, scan_licenses
from starcast.llm.queries import document_licenses
from starcast.llm.tables import read_table
from tests.helpers import assert_rows, data_dir, physical_plan
from tests.llm.helpers import make_documents_df, random_text

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def expected_base_columns(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def assert_base_columns(spark, input_dir: str) -> None:
    result_df = document_licenses(spark, input_dir)
    rows = result_df.collect()
    documents = (
        read_table(spark, input_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        [row[:6] for row in rows], [expected_base_columns(*row) for row in documents]
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", physical_plan(result_df))


def test_sample_documents_match_brute_force(spark):
    assert_base_columns(spark, data_dir("sf0.01"))


def test_edge_case_rows_match_brute_force(spark, spread_out, tmp_path):
    texts = [
        None,
        "",
        "...",
        "cc",
        "CC-BY",
        "cc by cc by cc cc by",
        "MIT\n\tLicense; mit licenses; émit license; mit_license; MİT license; mit\u00a0license",
        "gnu general public gnu general public license general public license",
        "GNU General Public x License, GNU Lesser General Public License",
        f"apache license {random_text(100_000, 0)} Apache License",
        "mit license " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (None, "cc by"),
        (None, "mit license"),
        (4, "CC-BY"),
        (4, "apache license"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_base_columns(spark, str(tmp_path))


def test_detects_reworded_notices_across_adjacent_alignment_diagonals(spark):
    notices_by_label = {template.label: template.text for template in NOTICES}
    reworded_notice = (
        notices_by_label["mit"]
        .replace("hereby ", "")
        .replace("any person", "any natural or legal person")
    )
    repeated_notice = notices_by_label["isc"] + ". " + notices_by_label["isc"]
    texts = [
        f"{random_text(10, 1)} {reworded_notice} {random_text(10, 2)}",
        notices_by_label["bsd"][:60],
        notices_by_label["lgpl"],
        repeated_notice,
    ]
    rows = (
        scan_licenses(make_documents_df(spark, enumerate(texts)), NOTICES)
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.label for span in row.spans] for row in rows] == [
        ["mit"],
        [],
        ["lgpl"],
        ["isc", "isc"],
    ]
    assert 0.75 < rows[0].spans[0].similarity < 1 and rows[0].spans[0].first_word >= 10


def test_handles_empty_table_and_rejects_single_word_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("gpl", "GPL")])
