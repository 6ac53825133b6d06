"""The vocabulary of a SentencePiece model."""

import os
from dataclasses import dataclass
from typing import Self

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceVocabulary:
    """A model's text pieces. The ``sentencepiece`` package is only used to load the model and normalize text.

    ``ids`` maps pieces to ids, excluding control and byte pieces and using literal spaces. ``byte_ids`` is empty if
    the model has no byte fallback. ``scores`` is indexed by id and holds merge priorities (BPE) if ``by_merges`` is
    true, or log probabilities (unigram) otherwise.
    """

    processor: SentencePieceProcessor
    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    by_merges: bool

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        processor = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        all_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        text_ids = [i for i in all_ids if not any(check(i) for check in special_checks)]
        ids = {processor.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in text_ids}
        scores = [processor.get_score(i) for i in all_ids]
        return cls(
            processor,
            ids,
            scores,
            [i for i in all_ids if processor.is_byte(i)],
            _is_bpe(processor),
        )

    def normalize(self, text: str) -> str:
        """Apply the model's pre-segmentation normalization, which usually adds a leading space."""
        return self.processor.normalize(text).replace(_SPACE_MARK, " ")


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model. The package does not expose the model type, but only unigram supports n-best encoding."""
    try:
        return not processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
