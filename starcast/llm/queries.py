"""Predefined queries. Each takes ``(spark, data_dir)`` and applies one operator to a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.decontamination import contamination_report
from starcast.llm.embeddings import embedding_groups
from starcast.llm.jaccard import jaccard_groups
from starcast.llm.language import fit_language_model
from starcast.llm.license_templates import FAMILY_NAMES
from starcast.llm.licenses import scan_licenses
from starcast.llm.pieces import PieceVocabulary
from starcast.llm.pii import fit_pii_model
from starcast.llm.pii_candidates import KINDS
from starcast.llm.pii_examples import generate_synthetic_examples
from starcast.llm.repeats import remove_repeats
from starcast.llm.tables import read_table
from starcast.llm.tokenizer import decode_pieces, encode_pieces
from starcast.llm.toxicity import REJECT_AT, fit_toxicity_model


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    vocabulary = PieceVocabulary.load(model_path)
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    decoded = decode_pieces(encoded, vocabulary)
    return decoded.selectExpr(
        "doc_id", "token_ids", "n_tokens", "decoded <=> text AS round_trips"
    )


def document_languages(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(1, 3).alias("held_out")
    )
    model = fit_language_model(
        docs.filter("NOT held_out"), PieceVocabulary.load(model_path)
    )
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in duplicate passages of at least 400 bytes, and a hash of the remaining text.

    A 50-word passage is often shorter than 400 bytes, in which case it is not removed. ``n_repeated_words`` counts the
    words in all duplicate passages of at least 50 words, and ``has_repeats`` flags documents with either kind.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(word_spans, 0L, (n, span) -> n + span.end - span.start) AS n_repeated_words",
        "size(spans) + size(word_spans) > 0 AS has_repeats",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(2, 4).alias("held_out")
    )
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    )
    return model.score(docs).selectExpr(
        "doc_id", "held_out", "score", f"int(score >= {REJECT_AT}D) AS predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the number of document words they cover."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions one of the four base license families, plus all detected license labels."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    labels_sql = "array_join(array_sort(array_distinct({}.label)), ',')"
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(FAMILY_NAMES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        f"{labels_sql.format('base')} AS base_labels",
        f"{labels_sql.format('spans')} AS labels",
        "coalesce(array_max(spans.similarity), 0D) AS score",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate group at a cosine similarity threshold of 0.9."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's format-validated PII spans, plus all detected spans."""

    def format_spans_sql(spans: str) -> str:
        entry = f"struct(s.start, array_position(array{KINDS}, s.kind), s.kind, s.end)"
        sorted_spans = f"sort_array(transform({spans}, s -> {entry}))"
        return f"array_join(transform({sorted_spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs_with_pii = fit_pii_model(generate_synthetic_examples(spark)).find(
        read_table(spark, data_dir, "documents")
    )
    validated_kinds = ("email", "ip", "card", "phone")
    return docs_with_pii.withColumn(
        "base", F.filter("pii", lambda span: span["certain"])
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in validated_kinds
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('pii')} AS spans",
    )
