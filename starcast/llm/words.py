"""Dictionary-encoded words for a block of texts, so each distinct word is processed once per block."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class EncodedWords:
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. Null texts yield no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        words = parts.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> Self:
        """Split texts into lowercase alphanumeric words."""
        separator_pattern = r"[^\p{L}\p{M}\p{N}]+"
        return cls.split(texts).rewritten(
            lambda words: pc.replace_substring_regex(
                pc.utf8_lower(words), separator_pattern, " "
            )
        )

    def rewritten(self, transform: Callable[[pa.Array], pa.Array]) -> Self:
        """Apply ``transform`` to each word and split the result into zero or more replacement words."""
        parts = self.split(transform(self.vocabulary))
        n_parts = parts.lengths[self.codes]
        codes = parts.codes[concat_ranges(parts.offsets[self.codes], n_parts)]
        return replace(
            parts, codes=codes, offsets=lengths_to_offsets(n_parts)[self.offsets]
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return np.bincount(
            offsets_to_parent_indices(self.offsets),
            values[self.codes],
            len(self.lengths),
        ).astype(np.float64)

    def padded_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit word hashes with ``padding`` zeros around each text, and each text's start offset."""
        vocabulary_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.cast(pa.binary()).to_pylist()
            ),
            np.uint64,
        )
        starts = self.offsets + padding * np.arange(1, len(self.offsets) + 1)
        hashes = np.zeros(starts[-1], np.uint64)
        hashes[concat_ranges(starts[:-1], self.lengths)] = vocabulary_hashes[self.codes]
        return hashes, starts[:-1]
