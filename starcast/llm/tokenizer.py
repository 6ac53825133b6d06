"""SentencePiece encoding and decoding using Viterbi search over Aho-Corasick matches.

The automaton finds the pieces that end at each position, and each match relaxes that position's best score.
For a unigram model this yields the model's own segmentation. BPE scores only define merge priority, so for
a BPE model a piece may follow another only if merging would leave the two adjacent. Exactly one path satisfies
this constraint: the BPE segmentation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

Neither encoding nor decoding shuffles: each task holds the vocabulary and one block of texts.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    iter_text_blocks,
)
from starcast.llm.lattice import NO_PIECE, Lattice, PieceAutomaton, PieceTrie
from starcast.llm.pieces import PieceVocabulary
from starcast.llm.tables import limit_arrow_batch_size

# Longer words are rare, so they use a scalar loop instead of the vectorized search.
_MAX_VECTORIZED_LENGTH = 64

# Size (a prime) of the hash table that caches whether two pieces may be adjacent.
_PAIR_SLOTS = 2_097_143

_DECODE_BATCH_SIZE = 512


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Tokenize the full ``text`` column, adding ``token_ids`` and the token count ``n_tokens``.

    Out-of-vocabulary characters are encoded as UTF-8 bytes, or as the unknown piece if the model has no byte
    fallback. Empty text yields no ids; null text yields null ids and 0 tokens. Each row is encoded independently,
    regardless of its other columns. Existing ``token_ids`` and ``n_tokens`` columns are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    trie = PieceTrie.of(list(vocabulary.ids))

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Encoder(vocabulary, trie).encode, iter_text_blocks(batches))

    text = F.col("text").cast("string")
    with_ids = docs.withColumn("token_ids", F.when(text.isNotNull(), encode_udf(text)))
    return with_ids.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("bigint")
    )


def decode_pieces(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, overwriting any existing column of that name.

    A null array decodes to null, and control pieces are dropped. Null, unknown or out-of-range ids and invalid
    UTF-8 decode to U+FFFD. As in every SentencePiece model, U+2581 represents a space and is decoded as one.
    """
    limit_arrow_batch_size(df.sparkSession)
    decode_table = _build_decode_table(vocabulary)
    unk_id = vocabulary.processor.unk_id()
    added_prefix = vocabulary.normalize("a")[:-1]

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                id_lists = batch.slice(start, _DECODE_BATCH_SIZE)
                ids = id_lists.flatten().fill_null(unk_id).to_numpy()
                pieces = decode_table.take(
                    np.where((ids >= 0) & (ids < len(decode_table)), ids, unk_id)
                )
                offsets = lengths_to_offsets(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                )
                texts = pc.binary_join(to_list_array(offsets, pieces), b"").to_pylist()
                yield pa.array(
                    [
                        text.decode(errors="replace").removeprefix(added_prefix)
                        for text in texts
                    ]
                )

    return df.withColumn(
        "decoded", F.when(F.col("token_ids").isNotNull(), decode_udf("token_ids"))
    )


def _build_decode_table(vocabulary: PieceVocabulary) -> pa.Array:
    """Build a lookup table from token id to decoded bytes."""
    decode_table = [b""] * len(vocabulary.scores)
    decode_table[vocabulary.processor.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
    for piece, piece_id in vocabulary.ids.items():
        decode_table[piece_id] = piece.encode()
    for byte, piece_id in enumerate(vocabulary.byte_ids):
        decode_table[piece_id] = bytes([byte])
    return pa.array(decode_table)


class _Encoder:
    """Encodes blocks of texts within one task. Pieces are indexed by their position in ``vocabulary.ids``."""

    def __init__(self, vocabulary: PieceVocabulary, trie: PieceTrie):
        scores = {
            piece: vocabulary.scores[piece_id]
            for piece, piece_id in vocabulary.ids.items()
        }
        self._vocabulary = vocabulary
        self._automaton = PieceAutomaton(trie)
        self._rule = _MergeRule(scores) if vocabulary.by_merges else None
        # SentencePiece scores an unknown character 10 below the lowest-scoring piece.
        self._scores = np.array([*scores.values(), min(scores.values()) - 10])
        self._ids = np.array(
            [*vocabulary.ids.values(), vocabulary.processor.unk_id()], np.int32
        )
        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._adhere = np.zeros((256, 256), bool)
        has_prefix = trie.depths > 1
        self._adhere[
            trie.last_bytes[trie.parents[has_prefix]], trie.last_bytes[has_prefix]
        ] = self._adhere[:, 0x80:0xC0] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split texts into words at boundaries that no piece can span, and encode each distinct word once."""
        normalized = [
            self._vocabulary.normalize(text).encode()
            for text in texts.fill_null("").to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = lengths_to_offsets([*map(len, normalized)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adhere.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        lattices = self._automaton.lattices(words.dictionary)
        id_chunks = [
            self._word_ids(words.dictionary[group], lattice)
            for group, lattice in lattices
        ]
        ids = (
            pa.chunked_array(id_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        ids = ids.values.to_numpy()
        if self._vocabulary.byte_ids:
            return to_list_array(offsets, ids)
        # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
        keep_mask = ids != self._ids[self._automaton.other]
        keep_mask[run_offsets(ids, offsets_to_parent_indices(offsets))[:-1]] = True
        return to_list_array(lengths_to_offsets(keep_mask)[offsets], ids[keep_mask])

    def _word_ids(self, words: pa.Array, lattice: Lattice) -> pa.Array:
        """Backtrack the best paths to get each word's token ids, applying byte fallback if the model supports it."""
        last_pieces = self._best_last_pieces(lattice)
        on_path = np.zeros(len(last_pieces), bool)
        nodes = lattice.finals
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._automaton.lengths[last_pieces[nodes]]
            nodes = nodes[last_pieces[nodes] != NO_PIECE]
        is_unknown = on_path & (last_pieces == self._automaton.other)
        n_ids = on_path.astype(np.int64)
        if self._vocabulary.byte_ids and is_unknown.any():
            characters = " " + " ".join(words.to_pylist())
            fallback_bytes = [
                characters[node].encode() for node in np.flatnonzero(is_unknown)
            ]
            n_ids[is_unknown] = [*map(len, fallback_bytes)]
            ids = np.repeat(self._ids[last_pieces], n_ids)
            ids[np.repeat(is_unknown, n_ids)] = [
                self._vocabulary.byte_ids[byte] for byte in b"".join(fallback_bytes)
            ]
        else:
            ids = np.repeat(self._ids[last_pieces], n_ids)
        return to_list_array(lengths_to_offsets(n_ids)[lattice.offsets], ids)

    def _best_last_pieces(self, lattice: Lattice) -> np.ndarray:
        """Return the last piece on the best path to each node, breaking ties in favor of the longer piece."""
        best_scores = np.full(len(lattice.longest), -np.inf)
        last_pieces = np.full(len(lattice.longest), NO_PIECE)
        best_scores[lattice.origins] = 0.0
        is_long = lattice.finals - lattice.origins > _MAX_VECTORIZED_LENGTH
        for starts, ends, pieces in lattice.edges(~is_long):
            scores = best_scores[starts] + self._scores[pieces]
            improved = np.flatnonzero(scores > best_scores[ends])
            if self._rule:
                improved = improved[
                    self._rule.allows_each(
                        last_pieces[starts[improved]], pieces[improved]
                    )
                ]
            best_scores[ends[improved]], last_pieces[ends[improved]] = (
                scores[improved],
                pieces[improved],
            )
        for end in concat_ranges(
            lattice.origins[is_long] + 1, (lattice.finals - lattice.origins)[is_long]
        ):
            piece = lattice.longest[end]
            while piece != NO_PIECE:
                start = end - self._automaton.lengths[piece]
                score = best_scores[start] + self._scores[piece]
                if score > best_scores[end] and (
                    not self._rule or self._rule.allows(last_pieces[start], piece)
                ):
                    best_scores[end], last_pieces[end] = score, piece
                piece = self._automaton.output_links[piece]
        return last_pieces


class _MergeRule:
    """Checks whether two pieces stay adjacent under BPE merging. The last index represents an unknown character."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        # A lone surrogate never merges, so it is the sentinel for an unknown character or the start of a word.
        self._pieces = [*scores, "\ud800"]
        self._steps: dict[int, list[tuple[float, str, str]]] = {}
        self._known_pairs = np.zeros(_PAIR_SLOTS, np.int64)
        self._verdicts = np.zeros(_PAIR_SLOTS, bool)

    def allows_each(
        self, left_pieces: np.ndarray, right_pieces: np.ndarray
    ) -> np.ndarray:
        """Apply ``allows`` to arrays of pairs, caching the results because most pairs repeat."""
        pair_keys = (left_pieces + 2) * len(self._pieces) + right_pieces
        slots = pair_keys % _PAIR_SLOTS
        is_allowed = self._verdicts[slots]
        if len(cache_misses := np.flatnonzero(self._known_pairs[slots] != pair_keys)):
            _, first_indices, inverse = np.unique(
                pair_keys[cache_misses], return_index=True, return_inverse=True
            )
            unique_misses = cache_misses[first_indices]
            is_allowed[cache_misses] = np.array(
                [
                    *map(
                        self.allows,
                        left_pieces[unique_misses].tolist(),
                        right_pieces[unique_misses].tolist(),
                    )
                ]
            )[inverse]
            (
                self._known_pairs[slots[unique_misses]],
                self._verdicts[slots[unique_misses]],
            ) = (pair_keys[unique_misses], is_allowed[unique_misses])
        return is_allowed

    def allows(self, left: int, right: int) -> bool:
        """Return whether both pieces are fully merged without a merge across their boundary taking priority."""
        if not self._merges(right):
            return False
        left_steps = iter(self._merges(left))
        right_steps = iter(self._merges(right))
        (left_score, _, tail), (right_score, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_steps)
            else:
                right_score, head, _ = next(right_steps)

    def _merges(self, piece: int) -> list[tuple[float, str, str]]:
        """Return a piece's merge steps as (next merge score, first symbol, last symbol), or [] if it is unreachable."""
        if piece not in self._steps:
            symbols, steps = list(self._pieces[piece]), []
            while True:
                merge_scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                score = max(merge_scores, default=-math.inf)
                steps.append((score, symbols[0], symbols[-1]))
                if score == -math.inf:
                    break
                index = merge_scores.index(score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._steps[piece] = steps if len(symbols) == 1 else []
        return self._steps[piece]
