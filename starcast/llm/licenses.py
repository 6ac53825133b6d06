"""License name and notice detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined by hash to its positions in the templates. A match votes for the diagonal
"text position minus template position", the offset at which the template would start. An inserted or deleted word
shifts later votes to a neighbouring diagonal, so neighbouring diagonals are merged and the span they cover is
then compared with the template (Pearson and Lipman, "Improved Tools for Biological Sequence Comparison", 1988).

The templates are broadcast, so n-grams are joined in the scan stage and only matches are shuffled.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.license_templates import TEMPLATES, LicenseTemplate
from starcast.llm.tables import doc_key, literal_table, text_or_empty

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Words per template n-gram. A two-word template yields a single bigram.
_NGRAM_SIZE = 3

# Skip the broadcast hint when the templates have more n-grams than this (about 20 MB).
_MAX_BROADCAST_NGRAMS = 200_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each full text for licenses, returning ``doc_id``, ``n_words`` and the matching ``spans`` per input row.

    Each span has ``first_word`` (0-based, after lowercasing A-Z), ``end_word``, the ``template`` index, ``label``
    and ``similarity``. Every occurrence of an exact template is reported, even if occurrences overlap. When several
    fuzzy templates match the same passage, only the most similar is kept, with ties broken by template order.

    A null or empty text has no words and no spans. Rows with a null or duplicate ``doc_id`` are each matched on
    their own text. Other columns are ignored.
    """
    ngrams, template_texts = _build_template_tables(docs.sparkSession, templates)
    spans = _verify_spans(
        _merge_diagonals(_score_diagonals(docs, ngrams)).join(
            template_texts, "template"
        )
    )
    span = F.struct("first_word", "end_word", "template", "label", "similarity")
    doc_spans = (
        _resolve_overlapping_spans(spans)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    n_words = F.regexp_count(
        text_or_empty(), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    )
    word_counts = docs.select(
        doc_key().alias("doc"), n_words.cast("bigint").alias("n_words")
    )
    return word_counts.join(doc_spans, "doc", "left").selectExpr(
        "doc.doc_id", "n_words", "coalesce(spans, array()) AS spans"
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[DataFrame]:
    """Build the n-gram and template text lookup tables. ``drift`` is the maximum gap between diagonals of a match."""
    ngrams, template_texts = [], []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if len(words) < 2:
            raise ValueError(f"a template needs two words or more: {template.text!r}")
        k, drift = min(_NGRAM_SIZE, len(words)), int(
            len(words) * (1 - template.min_similarity)
        )
        ngrams += [
            (template_id, len(words), drift, pos, words[pos : pos + k])
            for pos in range(len(words) - k + 1)
        ]
        template_texts.append(
            (template_id, template.label, " ".join(words), template.min_similarity)
        )
    tables = [
        literal_table(
            spark,
            ngrams,
            "template int, length int, drift int, place int, gram array<string>",
        ),
        literal_table(
            spark,
            template_texts,
            "template int, label string, wording string, min_similarity double",
        ),
    ]
    return (
        [*map(F.broadcast, tables)] if len(ngrams) <= _MAX_BROADCAST_NGRAMS else tables
    )


def _ngram_hash(words: str, start: str, k: str) -> Column:
    """Hash ``k`` words from ``start``. Shorter n-grams are padded with nulls, which ``xxhash64`` ignores."""
    return F.xxhash64(
        *(
            F.expr(f"if({i} < {k}, get({words}, {start} + {i}), NULL)")
            for i in range(_NGRAM_SIZE)
        )
    )


def _score_diagonals(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return each diagonal's ``votes``, the word range they cover, and the ``passage`` aligned with the template."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        doc_key().alias("doc"),
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    # Use a generator so the key is evaluated once per text. A plain column would be re-evaluated for each match.
    tokenized = tokenized.select(F.inline(F.array(F.struct("doc", "words"))))
    doc_ngrams = tokenized.selectExpr(
        "*", "explode(sequence(0, size(words))) AS position"
    )
    doc_ngrams = doc_ngrams.selectExpr("*", f"explode(sequence(2, {_NGRAM_SIZE})) AS k")
    matches = doc_ngrams.join(
        ngrams,
        _ngram_hash("words", "position", "k") == _ngram_hash("gram", "0", "size(gram)"),
    )
    votes = matches.selectExpr(
        "*",
        "position - place AS diagonal",
        "greatest(diagonal - drift, 0) AS passage_start",
        "slice(words, passage_start + 1, length + 2 * drift) AS passage",
    )
    # Count distinct template positions so that duplicate rows do not inflate the votes.
    return votes.groupBy(
        "doc", "template", "drift", "diagonal", "passage_start", "passage"
    ).agg(
        F.expr("size(collect_set(place)) AS votes"),
        F.expr("min(position) AS first_word"),
        F.expr("max(position + size(gram)) AS end_word"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals into bands, keeping the passage of the diagonal with the most votes."""
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "drift"
    )
    flagged = diagonals.repartition("doc").withColumn("is_apart", starts_new_band)
    return (
        flagged.withColumn("band", F.count_if("is_apart").over(window))
        .groupBy("doc", "template", "band")
        .agg(
            F.expr("min(first_word) AS first_word"),
            F.expr("max(end_word) AS end_word"),
            F.expr(
                "max_by(struct(passage_start, passage), struct(votes, -diagonal)) AS best"
            ),
        )
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Keep spans whose Levenshtein similarity to the template text is at least ``min_similarity``."""
    spans = bands.withColumns(
        {
            "first_word": F.expr("greatest(first_word, best.passage_start)"),
            "end_word": F.expr(
                "least(end_word, best.passage_start + size(best.passage))"
            ),
        }
    )
    span_text = F.expr(
        "array_join(slice(best.passage, first_word - best.passage_start + 1, end_word - first_word), ' ')"
    )
    similarity = 1 - F.levenshtein(span_text, "wording") / F.greatest(
        F.length(span_text), F.length("wording")
    )
    candidates = spans.filter(
        F.length(span_text) >= F.col("min_similarity") * F.length("wording")
    )
    return candidates.withColumn("similarity", similarity).filter(
        "similarity >= min_similarity"
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all exact matches and the most similar span in each group of overlapping fuzzy matches."""
    spans = spans.withColumn("is_exact", F.expr("min_similarity >= 1"))
    window = Window.partitionBy("doc", "is_exact").orderBy(
        "first_word", "template", "end_word"
    )
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("is_apart", F.col("first_word") >= prev_max_end)
    overlap_groups = flagged.withColumn("run", F.count_if("is_apart").over(window))
    rank = F.row_number().over(
        Window.partitionBy("doc", "is_exact", "run").orderBy(
            F.desc("similarity"), "template"
        )
    )
    return overlap_groups.withColumn("place", rank).filter("is_exact OR place = 1")
