"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language has its own probability for every piece. A word's likelihood is the sum over all its segmentations,
computed with the forward algorithm, and a text's likelihood is the product over its words. Spark counts the words
in the training texts, and expectation maximization (EM) fits the probabilities to those counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import iter_row_blocks, iter_text_blocks
from starcast.llm.lattice import Lattice, PieceAutomaton, PieceTrie
from starcast.llm.pieces import PieceVocabulary
from starcast.llm.tables import limit_arrow_batch_size, text_or_empty
from starcast.llm.words import EncodedWords
from starcast.session import default_num_partitions
from starcast.workspace import materialize, scratch_scope

UNDETERMINED = "und"

# Longer runs of letters, as in scripts without spaces, are split into words of this length.
# This also keeps word probabilities from underflowing a double.
_MAX_WORD_LENGTH = 32

# Fraction of each language's probability mass that is spread uniformly, so that no piece has zero probability.
_SMOOTHING = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for a set of languages.

    ``probabilities`` has a column per language, a row per piece, and a final row for out-of-vocabulary characters.
    """

    languages: tuple[str, ...]
    pieces: PieceTrie
    probabilities: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior probability ``score``.

        Only the text is read. The prior is uniform, and ties go to the language whose name sorts first. A text
        that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
        Rows are classified independently, and existing ``lang_pred`` and ``score`` columns are overwritten.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = PieceAutomaton(self.pieces)
            for texts in iter_text_blocks(batches):
                yield pa.StructArray.from_arrays(
                    self._judge(texts, automaton), ["lang_pred", "score"]
                )

        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        limit_arrow_batch_size(docs.sparkSession)
        prediction = predict_language(text_or_empty())
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def _judge(self, texts: pa.Array, automaton: PieceAutomaton) -> list[pa.Array]:
        words = _split_words(texts)
        word_log_probs = np.empty((len(words.vocabulary), len(self.languages)))
        for word_slice, lattice in automaton.lattices(words.vocabulary):
            word_log_probs[word_slice] = np.log(
                _forward_likelihoods(lattice, self.probabilities)
            )
        text_log_probs = np.column_stack(
            [words.totals(column) for column in word_log_probs.T]
        )
        posterior = 1 / np.exp(
            text_log_probs - text_log_probs.max(axis=1, keepdims=True)
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predicted = pa.array(self.languages).take(text_log_probs.argmax(axis=1))
        return [
            pc.if_else(has_letter, predicted, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0.0),
        ]


def fit_language_model(
    docs: DataFrame, vocabulary: PieceVocabulary, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``. Duplicate rows count each time.

    Words are lowercased runs of letters, and languages with no words are omitted. Only the model, a matrix of
    pieces by languages, is collected to the driver.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    pieces = [piece for piece in vocabulary.ids if piece == piece.lower()]
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    with scratch_scope(spark):
        partial_counts = labelled.mapInArrow(
            _count_words, "lang string, word string, n bigint"
        )
        totals = partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        counts = materialize(totals.repartition(default_num_partitions(spark), "word"))
        languages = tuple(
            sorted(row.lang for row in counts.select("lang").distinct().collect())
        )
        uniform = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
        model = LanguageModel(languages, PieceTrie.of(pieces), uniform)
        for _ in range(iterations if languages else 0):
            model = _run_em_step(model, counts)
    return model


def _split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercased runs of letters, each prefixed with a space to mark the start of a word."""

    def normalize_tokens(tokens: pa.Array) -> pa.Array:
        runs = pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\p{L}\p{M}]+", " ")
        is_long = pc.greater(pc.binary_length(runs), _MAX_WORD_LENGTH)
        parts = pc.replace_substring_regex(
            runs.filter(is_long), f"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 "
        )
        return pc.replace_with_mask(runs, is_long, parts)

    words = EncodedWords.split(texts).rewritten(normalize_tokens)
    return replace(words, vocabulary=pc.utf8_replace_slice(words.vocabulary, 0, 0, " "))


def _forward_likelihoods(lattice: Lattice, probabilities: np.ndarray) -> np.ndarray:
    """Sum the probabilities of all segmentations with the forward algorithm, returning a word-by-language matrix."""
    forward = np.zeros((len(lattice.longest), probabilities.shape[1]))
    forward[lattice.origins] = 1.0
    for starts, ends, pieces in lattice.edges():
        forward[ends] = forward.take(ends, 0) + forward.take(
            starts, 0
        ) * probabilities.take(pieces, 0)
    return forward[lattice.finals]


def _expected_piece_counts(
    lattice: Lattice, probabilities: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute one language's expected piece counts with forward-backward, weighting words by ``word_counts``."""
    forward, backward = np.zeros((2, len(lattice.longest)))
    forward[lattice.origins] = 1.0
    edges = list(lattice.edges())
    piece_counts = np.zeros(len(probabilities))
    for starts, ends, pieces in edges:
        forward[ends] += forward[starts] * probabilities[pieces]
    backward[lattice.finals] = word_counts / forward[lattice.finals]
    for starts, ends, pieces in reversed(edges):
        edge_backward = probabilities[pieces] * backward[ends]
        backward[starts] += edge_backward
        np.add.at(piece_counts, pieces, forward[starts] * edge_backward)
    return piece_counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_row_blocks(batches):
        for language in block["lang"].unique():
            words = _split_words(
                block["text"].filter(pc.equal(block["lang"], language))
            )
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "word": words.vocabulary,
                    "n": counts,
                }
            )


def _run_em_step(model: LanguageModel, counts: DataFrame) -> LanguageModel:
    """Run one iteration of expectation maximization and return the updated model."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PieceAutomaton(model.pieces)
        expected = np.zeros_like(model.probabilities)
        for batch in batches:
            for column, language in enumerate(model.languages):
                lang_rows = batch.filter(pc.equal(batch["lang"], language))
                probabilities = model.probabilities[:, column]
                word_counts = lang_rows["n"].to_numpy()
                for word_slice, lattice in automaton.lattices(lang_rows["word"]):
                    expected[:, column] += _expected_piece_counts(
                        lattice, probabilities, word_counts[word_slice]
                    )
        cells = np.flatnonzero(expected)
        yield pa.record_batch({"cell": cells, "uses": expected.ravel()[cells]})

    totals = (
        counts.mapInArrow(run_e_step, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    piece_counts = np.zeros_like(model.probabilities)
    piece_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return replace(
        model,
        probabilities=(1 - _SMOOTHING) * piece_counts / piece_counts.sum(axis=0)
        + _SMOOTHING / len(piece_counts),
    )
