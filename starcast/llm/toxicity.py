"""Bag-of-subwords toxicity classifier (based on Joulin et al., "Bag of Tricks for Efficient Text Classification").

Each text is represented by the mean embedding of its words' character n-grams and classified by a linear softmax
layer. The embeddings and classifier are trained jointly. A misspelling not seen in training still shares most of
its n-grams, and therefore their embeddings, with the original word.

Only n-grams that are much more frequent in toxic texts get an embedding; all others are treated as zero. Otherwise
their noise would mask a single insult in a long text, and the model could learn to let benign words offset it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    iter_row_blocks,
    run_offsets,
    iter_text_blocks,
)
from starcast.llm.tables import limit_arrow_batch_size, text_or_empty
from starcast.llm.words import EncodedWords
from starcast.session import default_num_partitions
from starcast.workspace import materialize, scratch_scope

# False negatives cost more than false positives, so the rejection threshold is below 0.5.
REJECT_AT = 0.3

_SHORTEST, _LONGEST = 3, 8
_BUCKET_BITS = 22
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the classifier.

    ``max_examples`` caps the number of labelled texts, which are sampled by id hash, and then by text hash if
    many share an id. ``max_entries`` caps the (example, n-gram) pairs held in memory during training. Subject to
    that cap, up to ``n_subwords`` of the most discriminative n-grams get an embedding. To qualify, an n-gram
    must be more than ``min_lift`` times as frequent in toxic texts as in clean ones.
    """

    max_examples: int = 40_000
    max_entries: int = 4_000_000
    n_subwords: int = 2048
    min_lift: float = 3.0
    dimensions: int = 8
    steps: int = 2000
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``vectors[i]`` embeds the n-grams that hash to ``buckets[i]``. Class 1 is toxic."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``score``, the probability that the full ``text`` is toxic.

        Each row is scored independently, using only its text. A text that is null or has no words maps to the
        zero vector, so its score depends only on the biases.
        """

        @F.arrow_udf("double")
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # The logits are linear in the embeddings, so each embedding can be projected before averaging.
            bucket_margins = np.zeros(1 << _BUCKET_BITS, np.float32)
            bucket_margins[self.buckets] = self.vectors @ (
                self.weights[:, 1] - self.weights[:, 0]
            )
            for texts in iter_text_blocks(batches):
                words = EncodedWords.normalized(texts)
                word_margins = np.zeros(len(words.vocabulary))
                for word_indices, buckets in _hash_subwords(words.vocabulary):
                    word_margins += np.bincount(
                        word_indices, bucket_margins[buckets], len(word_margins)
                    )
                margin = (
                    words.totals(word_margins) / _count_ngrams(words)
                    + self.biases[1]
                    - self.biases[0]
                )
                yield pa.array(np.exp(-np.logaddexp(0, -margin)))

        limit_arrow_batch_size(docs.sparkSession)
        return docs.withColumn("score", score_udf(text_or_empty()))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Label rows containing nulls are ignored. Texts are deduplicated and treated as toxic if any duplicate is.
    Unless both classes are present, the model predicts a constant score: near 0 unless all examples are toxic.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "toxic")
        .limit(settings.max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope(spark):
        deduplicated = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
        examples = materialize(
            deduplicated.repartition(default_num_partitions(spark), "text")
        )
        examples = _sample_by_hash(examples, settings.max_examples)
        buckets, evidence = _select_discriminative_subwords(examples, settings)
        bags = _build_subword_features(examples, buckets).toArrow().sort_by("text_hash")
    return ToxicityModel(buckets, *_train(bags, evidence, settings))


def _sample_by_hash(examples: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` distinct texts with the lowest hashes. Sorts only the hashes to avoid shuffling text."""
    if examples.count() <= limit:
        return examples
    lowest_hashes = (
        examples.select(F.xxhash64("text").alias("hash")).orderBy("hash").limit(limit)
    )
    return examples.filter(
        F.xxhash64("text") <= lowest_hashes.agg(F.max("hash")).first()[0]
    )


def _hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hash buckets) for each character n-gram length, with words delimited as ``<word>``."""
    delimited_words = "".join(f"<{word}>" for word in vocabulary.to_pylist())
    code_points = np.frombuffer(delimited_words.encode("utf-32-le"), np.uint32)
    word_indices = offsets_to_parent_indices(
        lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 2)
    )
    hashes = code_points * HASH_MULTIPLIER
    for length in range(2, _LONGEST + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * HASH_MULTIPLIER
        if length >= _SHORTEST:
            valid_starts = np.flatnonzero(
                word_indices[: len(hashes)] == word_indices[length - 1 :]
            )
            yield word_indices[valid_starts], (
                hashes[valid_starts] >> np.uint64(64 - _BUCKET_BITS)
            ).view(np.int64)


def _count_ngrams(words: EncodedWords) -> np.ndarray:
    """Return the number of n-grams in each text, clamped to a minimum of 1."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy() + 2
    return np.maximum(
        words.totals(
            sum(np.maximum(lengths - n + 1, 0) for n in range(_SHORTEST, _LONGEST + 1))
        ),
        1,
    )


def _select_discriminative_subwords(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets most indicative of toxicity and their log-likelihood ratios."""
    partial_counts = examples.mapInArrow(
        _count_buckets_by_class, "bucket bigint, clean double, toxic double"
    )
    counts = materialize(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    n_clean, n_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not n_clean or not n_toxic:
        return np.empty(0, np.int64), np.empty(0)

    def llr_term(count_col: str, class_total: float) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * (
            class_total / (n_clean + n_toxic)
        )
        return F.coalesce(
            F.col(count_col) * F.log(F.col(count_col) / expected), F.lit(0.0)
        )

    candidates = counts.filter(
        F.col("toxic") / n_toxic > settings.min_lift * F.col("clean") / n_clean
    )
    scored = candidates.withColumn(
        "evidence", llr_term("clean", n_clean) + llr_term("toxic", n_toxic)
    ).filter("evidence > 0")
    top_rows = (
        scored.orderBy(F.desc("evidence"), "bucket")
        .limit(settings.n_subwords)
        .collect()
    )
    top_rows = top_rows[
        : np.searchsorted(
            np.cumsum([row.clean + row.toxic for row in top_rows]),
            settings.max_entries,
            "right",
        )
    ]
    return np.array([row.bucket for row in top_rows], np.int64), np.array(
        [row.evidence for row in top_rows]
    )


def _count_buckets_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count bucket occurrences by class. Words are deduplicated per text to limit the effect of repetitive texts."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for block in iter_row_blocks(batches):
        for label in (0, 1):
            words = EncodedWords.normalized(
                block["text"].filter(pc.equal(block["toxic"], label))
            )
            text_word_pairs = np.sort(
                offsets_to_parent_indices(words.offsets) << 32 | words.codes
            )
            doc_freqs = np.bincount(
                text_word_pairs[run_offsets(text_word_pairs)[:-1]] & 0xFFFFFFFF
            ).astype(np.float32)
            for word_indices, buckets in _hash_subwords(words.vocabulary):
                np.add.at(counts[label], buckets, doc_freqs[word_indices])
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    clean, toxic = counts[:, nonempty_buckets].astype(np.float64)
    yield pa.record_batch({"bucket": nonempty_buckets, "clean": clean, "toxic": toxic})


def _build_subword_features(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Compute each example's ``subwords`` (indices into ``buckets``) and ``shares`` (fractions of all its n-grams)."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_by_bucket = np.full(1 << _BUCKET_BITS, -1, np.int32)
        index_by_bucket[buckets] = np.arange(len(buckets))
        for block in iter_row_blocks(batches):
            words = EncodedWords.normalized(block["text"])
            pairs_by_length = (
                word_indices << 32 | index_by_bucket[ngram_buckets]
                for word_indices, ngram_buckets in _hash_subwords(words.vocabulary)
            )
            word_subword_pairs = np.sort(
                np.concatenate([pairs[pairs >= 0] for pairs in pairs_by_length])
            )
            starts = np.searchsorted(
                word_subword_pairs >> 32, np.arange(len(words.vocabulary) + 1)
            )
            n_matches = np.diff(starts)[words.codes]
            subwords = (
                word_subword_pairs[concat_ranges(starts[words.codes], n_matches)]
                & 0xFFFFFFFF
            )
            entries, counts = np.unique(
                np.repeat(offsets_to_parent_indices(words.offsets), n_matches) << 32
                | subwords,
                return_counts=True,
            )
            offsets = np.searchsorted(entries >> 32, np.arange(len(block) + 1))
            yield pa.record_batch(
                {
                    "text_hash": block["text_hash"],
                    "toxic": block["toxic"],
                    "subwords": to_list_array(
                        offsets, (entries & 0xFFFFFFFF).astype(np.int32)
                    ),
                    "shares": to_list_array(
                        offsets,
                        (counts / _count_ngrams(words)[entries >> 32]).astype(
                            np.float32
                        ),
                    ),
                }
            )

    schema = "text_hash bigint, toxic int, subwords array<int>, shares array<float>"
    return examples.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        featurize, schema
    )


def _train(
    bags: pa.Table, evidence: np.ndarray, settings: ToxicitySettings
) -> list[np.ndarray]:
    """Minimize cross-entropy with mini-batch Adam and return the embedding vectors, weights and biases.

    A single n-gram is a tiny fraction of a text, so embeddings need large norms. Each embedding's learning rate
    is proportional to its ``evidence`` (log-likelihood ratio).
    """
    (offsets, subwords), (_, shares) = flatten_list_array(
        bags["subwords"]
    ), flatten_list_array(bags["shares"])
    labels = bags["toxic"].to_numpy()
    sizes = np.diff(offsets)
    rng = np.random.default_rng(settings.seed)
    vectors = np.zeros((len(evidence), settings.dimensions))
    weights = rng.normal(0, 1, (settings.dimensions, 2))
    biases = np.log([len(labels) - labels.sum() + 1, labels.sum() + 0.01])
    parameters = [vectors, weights, biases]
    if not len(evidence):
        return parameters
    learning_rates = [
        settings.learning_rate * scale
        for scale in (20 * evidence[:, None] / evidence.max(), 0.1, 0.1)
    ]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, settings.steps + 1):
        batch = rng.integers(len(labels), size=min(_BATCH_ROWS, len(labels)))
        entries = concat_ranges(offsets[batch], sizes[batch])
        inputs = np.zeros((len(batch), len(vectors)), np.float32)
        inputs[
            offsets_to_parent_indices(lengths_to_offsets(sizes[batch])),
            subwords[entries],
        ] = shares[entries]
        mean_vectors = inputs @ vectors.astype(np.float32)
        logits = mean_vectors @ weights + biases
        errors = (
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - np.eye(2)[labels[batch]]
        )
        gradients = [
            inputs.T @ (errors @ weights.T).astype(np.float32),
            mean_vectors.T @ errors,
            errors.sum(axis=0),
        ]
        for parameter, gradient, lr, (first_moment, second_moment) in zip(
            parameters, gradients, learning_rates, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
            )
    return parameters
