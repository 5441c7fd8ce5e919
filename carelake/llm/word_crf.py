"""A linear-chain conditional random field (CRF) for word-level language identification."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.chains import Lattice
from carelake.llm.words import (
    Words,
    extend_hashes,
    lengths_to_offsets,
    positions_in_segments,
    split_words,
    hash_bucket_ids,
)

_FEATURE_BITS = 17
_GRAM_SIZES, _AFFIX_SIZES = (1, 2, 3), (2, 3, 4)
_MAX_AFFIX_SIZE = max(_AFFIX_SIZES)
# Synthetic training texts are spliced from runs of words: approximate run length, runs per text, and batch size.
_RUN_WORDS = 20
_RUNS_PER_TEXT = 3
_TEXTS_PER_STEP = 128
_LEARNING_RATE, _L2_PENALTY = 0.3, 0.01


def extract_letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words and strip non-letter characters. Words with no letters become empty."""
    words = split_words(texts)
    normalized = pc.utf8_lower(words.distinct)
    non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    normalized = pc.replace_with_mask(
        normalized,
        non_alpha,
        pc.replace_substring_regex(normalized.filter(non_alpha), r"\PL+", ""),
    )
    encoded = normalized.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )


def has_letters(words: Words) -> np.ndarray:
    """Return a mask of the non-empty word occurrences in the output of `extract_letter_words`."""
    return (pc.binary_length(words.distinct).to_numpy() > 0)[words.codes]


def _features(
    words: pa.Array, lexicons: Sequence[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of word indices and feature indices for each feature type.

    Character n-grams, prefixes and suffixes use feature hashing. Membership in each lexicon has a dedicated index.
    """
    lengths = pc.utf8_length(words).to_numpy()
    padded_text = "".join(words.to_numpy(zero_copy_only=False)) + " " * _MAX_AFFIX_SIZE
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    offsets = lengths_to_offsets(lengths)
    word_indices = np.repeat(np.arange(len(words)), lengths)
    remaining_chars = lengths[word_indices] - positions_in_segments(lengths)
    hashes = np.zeros(len(word_indices), np.uint64)
    for size in range(1, _MAX_AFFIX_SIZE + 1):
        hashes = extend_hashes(
            hashes, code_points[size - 1 : size - 1 + len(word_indices)]
        )
        if size in _GRAM_SIZES:
            within_word = remaining_chars >= size
            yield word_indices[within_word], hash_bucket_ids(
                hashes[within_word], _FEATURE_BITS
            )
        if size in _AFFIX_SIZES:
            long_enough = np.flatnonzero(lengths >= size)
            for affix_type, starts in enumerate(
                [offsets[long_enough], offsets[long_enough + 1] - size]
            ):
                yield long_enough, hash_bucket_ids(
                    extend_hashes(hashes[starts], affix_type), _FEATURE_BITS
                )
    for lexicon_index, lexicon in enumerate(lexicons):
        matched_indices = np.flatnonzero(pc.is_in(words, lexicon.cast(words.type)))
        yield matched_indices, np.full(
            len(matched_indices), 2**_FEATURE_BITS + lexicon_index
        )


def _generate_code_switched_batches(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield batches of code-switched texts with per-word labels, built by shuffling word runs from labeled texts."""
    if not len(words.codes):
        return
    boundaries = np.union1d(
        words.offsets, np.flatnonzero(rng.random(len(words.codes)) < 1 / _RUN_WORDS)
    )
    word_labels = np.repeat(labels, words.lengths)
    shuffled_runs = rng.permutation(len(boundaries) - 1)
    for runs in np.array_split(
        shuffled_runs, -(-len(shuffled_runs) // (_RUNS_PER_TEXT * _TEXTS_PER_STEP))
    ):
        lengths = boundaries[runs + 1] - boundaries[runs]
        indices = np.repeat(boundaries[runs], lengths) + positions_in_segments(lengths)
        unique_codes, codes = np.unique(words.codes[indices], return_inverse=True)
        offsets = np.append(
            lengths_to_offsets(lengths)[:-1:_RUNS_PER_TEXT], len(indices)
        )
        yield Words(words.distinct.take(unique_codes), codes, offsets), word_labels[
            indices
        ]


@dataclass(frozen=True)
class WordCrf:
    """CRF with log-space feature weights (languages x features) and language-to-language transition weights."""

    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, lexicons: Sequence[pa.Array]) -> "WordCrf":
        """Create a zero-initialized model with one language per lexicon, all equally likely."""
        weights = np.zeros(
            (len(lexicons), 2**_FEATURE_BITS + len(lexicons)), np.float32
        )
        return cls(lexicons, weights, np.zeros((len(lexicons), len(lexicons))))

    def parameters(self) -> np.ndarray:
        """Stack the transitions above the feature weights in a single matrix with one column per language."""
        return np.vstack([self.transitions, self.weights.T])

    def with_parameters(self, parameters: np.ndarray) -> "WordCrf":
        """Return a new model from a matrix in the layout returned by `parameters`."""
        transitions, weights = np.split(parameters, [len(self.lexicons)])
        return WordCrf(
            self.lexicons, weights.T.astype(np.float32, order="C"), transitions.copy()
        )

    def trained_on(
        self, words: Words, labels: np.ndarray, min_steps: int, rng: np.random.Generator
    ) -> "WordCrf":
        """Return a copy trained with AdaGrad for one epoch, plus as many more as needed to reach `min_steps`.

        `labels` has one label per text. Training maximizes the L2-regularized conditional log-likelihood.
        """
        model = self.with_parameters(self.parameters())
        steps = 0
        accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
        while len(words.codes) and steps < max(min_steps, 1):
            for batch in _generate_code_switched_batches(words, labels, rng):
                gradients = model.gradients(*batch)
                steps = steps + 1
                for params, gradient, accumulator in zip(
                    (model.weights, model.transitions), gradients, accumulators
                ):
                    gradient -= _L2_PENALTY * params
                    accumulator += gradient**2
                    params += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return emission scores (summed feature weights), with one row per word and one column per language."""
        scores = np.zeros((len(self.weights), len(words)))
        for word_indices, feature_indices in _features(words, self.lexicons):
            for language_scores, weights in zip(scores, self.weights):
                language_scores += np.bincount(
                    word_indices, weights.take(feature_indices), len(words)
                )
        return scores.T

    def marginals(
        self, words: Words, start_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word occurrence's language posteriors given its full text, and the expected transition counts."""
        scores = self.word_scores(words.distinct)
        lattice = Lattice(words.lengths)
        # Clip to avoid float32 underflow in products. The floor is far too low to affect any prediction.
        potentials = np.exp((scores - scores.max(1, keepdims=True)).clip(-30)).astype(
            np.float32, order="C"
        )
        potentials = potentials.take(lattice.arrange(words.codes), 0)
        posteriors, expected_transitions = lattice.forward_backward(
            start_weights, np.exp(self.transitions), potentials
        )
        return posteriors.take(lattice.cells, 0), expected_transitions

    def gradients(
        self, words: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions: observed minus expected counts."""
        num_languages, num_features = self.weights.shape
        posteriors, expected = self.marginals(words, np.ones(num_languages))
        word_indices, feature_indices = map(
            np.concatenate, zip(*_features(words.distinct, self.lexicons))
        )
        errors = (np.eye(num_languages)[labels] - posteriors).T
        weight_gradients = [
            np.bincount(
                feature_indices,
                np.bincount(words.codes, error)[word_indices],
                num_features,
            )
            for error in errors
        ]
        non_initial = np.flatnonzero(positions_in_segments(words.lengths))
        observed = np.bincount(
            labels[non_initial - 1] * num_languages + labels[non_initial],
            minlength=num_languages**2,
        )
        return (
            np.array(weight_gradients, np.float32),
            observed.reshape(expected.shape) - expected,
        )
