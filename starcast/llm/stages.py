"""Corpus pipeline stages. Each takes ``(spark, docs, data_dir)`` and returns the input for the next stage."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.files import list_names, rename
from starcast.llm.decontamination import decontaminate
from starcast.llm.jaccard import drop_near_duplicates
from starcast.llm.pieces import PieceVocabulary
from starcast.llm.pii import fit_pii_model
from starcast.llm.pii_examples import generate_synthetic_examples
from starcast.llm.tables import read_table
from starcast.llm.tokenizer import encode_pieces
from starcast.llm.toxicity import REJECT_AT, fit_toxicity_model
from starcast.sources.outputs import require_same_input
from starcast.workspace import new_scratch_path, scratch_scope, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Every stage reads these columns and ignores any others. Empty input produces empty output.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``data_dir``.

    Each row is scored only on its full text, so duplicate rows get the same outcome. Null and empty texts are kept.
    """
    model = fit_toxicity_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    scored = model.score(docs.select(DOCUMENT_COLUMNS))
    return scored.filter(f"score < {REJECT_AT}D OR coalesce(text, '') = ''").select(
        DOCUMENT_COLUMNS
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the single row with the smallest ID in each group of exact and near-duplicates.

    Null IDs sort last. Texts with no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose full text contains passages from the benchmark in ``data_dir``. Null texts are kept."""
    return decontaminate(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, data_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for changed texts. Keeps all rows, even null texts."""
    docs_with_original = docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original"))
    redacted = fit_pii_model(generate_synthetic_examples(spark)).redact(
        docs_with_original
    )
    return redacted.withColumn(
        "n_chars", F.expr("if(text <=> original, n_chars, length(text))")
    ).drop("original")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row. Empty text yields no tokens, and null text yields null."""
    return encode_pieces(docs.select(DOCUMENT_COLUMNS), PieceVocabulary.load())


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output: str | None = None,
) -> DataFrame:
    """Run stages on the documents in ``data_dir``, checkpointing each result under ``output`` by stage name.

    Rerunning with the same ``output`` resumes after the last completed stage. Raises ``InputChangedError`` if the
    input tables or stage names differ from those of the original run.
    """
    if output:
        tables = [
            read_table(spark, data_dir, name)
            for name in ("documents", "labels", "benchmark")
        ]
        require_same_input(spark, output, *tables, *(name for name, _ in stages))
    output = output or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    is_finished = True
    for name, stage in stages:
        path = f"{output}/{name}"
        is_finished = is_finished and "_SUCCESS" in list_names(spark, path)
        if is_finished:
            docs = spark.read.parquet(path)
            continue
        if name in list_names(spark, output):
            rename(spark, path, f"{output}/_unfinished/{name}-{uuid.uuid4().hex[:8]}")
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, data_dir), path)
    return docs
