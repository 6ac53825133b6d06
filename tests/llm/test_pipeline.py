import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from starcast.llm.__main__ import main
from starcast.llm.stages import DOCUMENT_COLUMNS, run_stages
from starcast.llm.tables import SCHEMAS
from starcast.sources.outputs import InputChangedError
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import replace_words, random_text, with_conflicting_columns


def write_corpus(
    spark, corpus_dir, texts: list[tuple], labels: list[tuple], benchmark: list[tuple]
) -> None:
    docs = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    for table_name, rows in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        with_conflicting_columns(
            make_df(spark, rows, SCHEMAS[table_name])
        ).write.parquet(f"{corpus_dir}/{table_name}.parquet")


def test_applies_all_stages_and_preserves_clean_documents(spark, vocabulary, tmp_path):
    # The insult and the email address are synthetic.
    train_docs = [
        (i, random_text(40, i) + " grobnuckle" * (i % 4 == 0)) for i in range(200)
    ]
    benchmark_text = random_text(25, 300)
    original_text = random_text(200, 301)
    clean_docs = [
        (201, original_text),
        (202, None),
        (203, ""),
        (204, ""),
        (None, random_text(40, 302)),
        (205, random_text(50_000, 303)),
    ]
    toxic_docs = [(210, f"{random_text(30, 304)} grobnuckle")]
    duplicate_docs = [
        (201, original_text),
        (211, original_text),
        (212, replace_words(original_text, [100], 0)),
    ]
    contaminated_docs = [
        (213, f"{random_text(40, 305)} {replace_words(benchmark_text, [5, 14], 0)}")
    ]
    texts = (
        train_docs
        + clean_docs
        + toxic_docs
        + duplicate_docs
        + contaminated_docs
        + [(214, "write to jo@example.com today")]
    )
    write_corpus(
        spark,
        tmp_path,
        texts,
        [(i, None, int(i % 4 == 0)) for i in range(200)],
        [(0, benchmark_text)],
    )

    rows = corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/out").collect()
    expected = (
        [row for row in train_docs if row[0] % 4]
        + clean_docs
        + [(214, "write to [EMAIL] today")]
    )
    assert_rows(
        [row[:5] for row in rows],
        [(i, text, None, "web", text and len(text) or None) for i, text in expected],
    )
    assert all(
        row.token_ids == vocabulary.processor.encode(row.text)
        for row in rows
        if row.text is not None
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        for stage_name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == DOCUMENT_COLUMNS for df in stage_dfs)
    assert [df.count() - len(expected) for df in stage_dfs] == [4, 1, 0, 0]


@pytest.mark.parametrize("texts", [[], [(None, None)]])
def test_handles_empty_or_null_corpus(spark, tmp_path, texts):
    write_corpus(spark, tmp_path, texts, [], [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text").collect()
        == texts
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    write_corpus(
        spark, tmp_path / "first", [(1, "one"), (2, "two"), (3, "three")], [], []
    )
    write_corpus(spark, tmp_path / "second", [(1, "one")], [], [])
    started_stages = []

    def run_pipeline(corpus_name: str, *conditions: str):
        def make_filter_stage(condition: str):
            return lambda spark, docs, data_dir: started_stages.append(
                condition
            ) or docs.filter(condition)

        stages = [
            (f"stage_{index}", make_filter_stage(condition))
            for index, condition in enumerate(conditions)
        ]
        return (
            run_stages(spark, stages, f"{tmp_path}/{corpus_name}", f"{tmp_path}/out")
            .select("doc_id")
            .collect()
        )

    failing_condition = "boolean(raise_error(concat('disk full at ', text)))"
    with pytest.raises(PySparkException, match="disk full"):
        run_pipeline("first", "doc_id > 1", failing_condition)
    assert (
        run_pipeline("first", "doc_id > 1", "doc_id < 3")
        == run_pipeline("first", "doc_id > 1", "doc_id < 3")
        == [(2,)]
    )
    assert started_stages == ["doc_id > 1", failing_condition, "doc_id < 3"]
    with pytest.raises(InputChangedError):
        run_pipeline("second", "doc_id > 1", "doc_id < 3")


def test_cli_runs_query_and_writes_output(spark, tmp_path, capsys):
    write_corpus(spark, tmp_path, [(1, "Released under the MIT License.")], [], [])
    main(["document_licenses", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert "base_labels" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out").select(
        "doc_id", "labels"
    ).collect() == [(1, "mit")]
