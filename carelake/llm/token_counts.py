"""Per-text token counts for a unigram tokenizer, computed without materializing the tokens."""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from heapq import merge
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from carelake.llm.frames import map_text_blocks
from carelake.llm.words import BoundedCache, split_before_spaces, sum_segments

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores, and the normalization applied to a text before segmentation.

    With `byte_fallback`, an out-of-vocabulary character counts as one token per UTF-8 byte. Without it, consecutive
    out-of-vocabulary characters count as a single unknown token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = str

    @classmethod
    def load(cls, path: str | Path) -> "UnigramVocabulary":
        """Load the pieces, scores and normalizer from a SentencePiece model file.

        A model trained with another algorithm is still loaded as a unigram vocabulary. Counts then reflect the
        highest-scoring segmentation rather than that algorithm's output.
        """
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(
            scores, any(map(model.is_byte, ids)), lambda text: model.normalize(text)
        )


class UnigramCounter:
    """Counts tokens in blocks of texts. Pieces never cross word boundaries, so each distinct word is segmented once."""

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = {
            piece.replace(_SPACE_MARKER, " "): score
            for piece, score in vocabulary.scores.items()
        }
        if not scores or any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError(
                "A vocabulary needs pieces, and none of them may reach from one word into the next"
            )
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score, 1))
        self._matcher.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._normalize = vocabulary.normalize
        self._counts = BoundedCache(self._count)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        normalized = [
            self._normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        # If the space itself is out of vocabulary, a run of unknown characters may span words, so don't split texts.
        no_split_before = b"" if " " in self._characters else bytes(range(256))
        words = split_before_spaces(
            pa.array(normalized, pa.large_string()), no_split_before
        )
        counts = np.array(self._counts.of_each(words.distinct), np.int64)
        return [sum_segments(counts[words.codes], words.offsets)]

    def _count(self, word: str) -> int:
        """Run Viterbi over matches ordered by end position, tracking each prefix's best score and token count.

        Matches with the same end come longest first, and only a strictly better score replaces an earlier one. Ties
        therefore go to the longest final piece, as in SentencePiece and the `tokenizers` library.
        """
        matches = self._matcher.iter(word)
        if not self._characters.issuperset(word):
            matches = merge(matches, self._unknown_characters(word), key=itemgetter(0))
        # Both lists are indexed by the position of a prefix's last character; the empty prefix is at -1.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown_end = None
        for end, (length, score, num_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if num_tokens is None:
                    num_tokens = int(last_unknown_end != end - 1)
                    last_unknown_end = end
                best_scores[end], counts[end] = score, counts[end - length] + num_tokens
        return counts[len(word) - 1]

    def _unknown_characters(
        self, word: str
    ) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        """Yield a match per out-of-vocabulary character. Its token count is None if consecutive unknowns are fused."""
        for index, character in enumerate(word):
            if character not in self._characters:
                yield index, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else None,
                )


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text's best segmentation, or 0 for a null or empty text.

    BOS and EOS tokens are not counted. Scores are summed per word in double precision.
    """
    return map_text_blocks(
        docs, text_column, UnigramCounter(vocabulary), "n_tokens long"
    )
