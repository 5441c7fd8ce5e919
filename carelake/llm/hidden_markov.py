"""A word-level hidden Markov language model, trained with Baum-Welch on the full corpus.

A text is tokenized into its ASCII-lowercased words followed by an end token. Each hidden state emits a *symbol*: either
one of the most common tokens or, for any other token, a class determined by its suffix. A class then emits a token with
probability proportional to the token's count plus 0.5, and reserves a single 0.5 for all unseen tokens. This second
step is independent of the state, so it factors out of the forward recursion. The state parameters therefore have a
fixed size, while the vocabulary, which grows with the corpus, stays in a DataFrame.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.chains import Lattice
from carelake.llm.frames import (
    top_k_by_count,
    stored,
    sum_over_partitions,
    sanitize_text,
    map_text_blocks,
)
from carelake.llm.words import (
    BLOCK_BYTES,
    COUNTING_BLOCK_BYTES,
    Words,
    iter_bounded_slices,
    strings_to_buffers,
    hash_strings,
    split_words,
    strings_from_buffers,
    sum_segments,
    iter_text_blocks,
    hash_bucket_ids,
)
from carelake.operators.joins import lookup_join
from carelake.runtime import working_folder

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""
_PSEUDO_COUNT = 0.5
_ENDING_CHARACTERS, _CLASS_BITS = 3, 12
_NUM_CLASSES = 2**_CLASS_BITS
# Longer tokens are replaced by their digest and suffix, which bounds the memory used per token in a task.
_MAX_TOKEN_BYTES = 80
_MAX_LATTICE_VALUES = 2**23


def _symbol_dtype(num_symbols: int) -> np.dtype:
    return np.dtype("<u2" if num_symbols <= 2**16 else "<u4")


@dataclass(frozen=True)
class CommonTokens:
    """The most frequent tokens and their counts, in descending order. The first `own_symbols` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int

    def find(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up each token's symbol and count. The count is 0 if the token is not a common token."""
        ranks = (
            pc.index_in(tokens, self.tokens.cast(tokens.type))
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(
            tokens, -_ENDING_CHARACTERS
        ).dictionary_encode()
        classes = hash_bucket_ids(hash_strings(suffixes.dictionary), _CLASS_BITS)[
            suffixes.indices.to_numpy()
        ]
        return (
            np.where(ranks < self.own_symbols, _NUM_CLASSES + ranks, classes),
            np.append(self.counts, 0)[ranks],
        )

    def symbols_only(self) -> "CommonTokens":
        """Return a copy limited to the tokens with dedicated symbols. The token-to-symbol mapping is unchanged."""
        indices = np.arange(self.own_symbols)
        return CommonTokens(
            self.tokens.take(indices), self.counts[indices], self.own_symbols
        )


@dataclass(frozen=True)
class HiddenChain:
    """HMM parameters: start, transition (one row per state) and emission (one column per state) probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, symbol_weights: np.ndarray, states: int, seed: int
    ) -> "HiddenChain":
        """Initialize each state as a randomly perturbed unigram model.

        Self-transition probabilities start high because such states learn to separate topics and languages fastest.
        """
        noise = np.random.default_rng(seed).exponential(
            size=(len(symbol_weights), states)
        )
        emissions = symbol_weights[:, None] * noise
        return cls(
            np.full(states, 1 / states),
            0.98 * np.eye(states) + 0.02 / states,
            emissions / emissions.sum(0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenChain":
        """Run the M-step: estimate parameters from `counts`, in the layout produced by `expected_counts`."""
        start, transitions, emissions = np.split(
            counts + _PSEUDO_COUNT / counts.shape[1], [1, 1 + counts.shape[1]]
        )
        return cls(
            start[0] / start.sum(),
            transitions / transitions.sum(1)[:, None],
            emissions / emissions.sum(0),
        )

    def _lattices(
        self, sequences: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (indices, symbols, offsets) for size-bounded batches of sequences of similar length."""
        dtype = _symbol_dtype(len(self.emissions))
        lengths = pc.binary_length(sequences).to_numpy() // dtype.itemsize
        order = np.argsort(-lengths, kind="stable")
        for chunk in iter_bounded_slices(
            lengths[order], _MAX_LATTICE_VALUES // len(self.start)
        ):
            data, offsets = strings_to_buffers(sequences.take(order[chunk]))
            yield order[chunk], data.view(dtype), offsets // dtype.itemsize

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        """Run the E-step: yield expected start, transition and emission counts, stacked in that order."""
        emissions = self.emissions.astype(np.float32)
        for batch in batches:
            for indices, symbols, offsets in self._lattices(batch["symbols"]):
                lattice = Lattice(np.diff(offsets))
                symbols = lattice.arrange(symbols).astype(np.intp)
                posteriors, transition_counts = lattice.forward_backward(
                    self.start, self.transitions, emissions.take(symbols, 0)
                )
                emission_counts = [
                    np.bincount(symbols, posterior, len(emissions))
                    for posterior in posteriors.T
                ]
                yield np.vstack(
                    [
                        posteriors[: len(indices)].sum(0),
                        transition_counts,
                        np.column_stack(emission_counts),
                    ]
                )

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return each sequence's log10 likelihood over all state paths, using the scaled forward algorithm."""
        result = np.empty(len(sequences))
        for indices, symbols, offsets in self._lattices(sequences):
            lattice = Lattice(np.diff(offsets))
            _, scales = lattice.forward(
                self.start,
                self.transitions,
                self.emissions.take(lattice.arrange(symbols), 0),
            )
            result[indices] = sum_segments(np.log10(scales)[lattice.cells], offsets)
        return result


def _shorten_token(token: str) -> str:
    """Return the token's digest and suffix. The space between them prevents collisions with regular tokens."""
    return f"{sha256(token.encode()).hexdigest()} {token[-_ENDING_CHARACTERS:]}"


def _tokens(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words.distinct), _MAX_TOKEN_BYTES)
    arrow_type = words.distinct.type
    digests = pa.array(
        map(_shorten_token, words.distinct.filter(is_long).to_pylist()), arrow_type
    )
    distinct = pa.concat_arrays(
        [
            pc.replace_with_mask(words.distinct, is_long, digests),
            pa.array([END], arrow_type),
        ]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Words(distinct, codes, words.offsets + np.arange(len(words.offsets)))


def _pack_symbols(common: CommonTokens, tokens: Words, symbols: np.ndarray) -> pa.Array:
    """Pack each text's symbols into a single binary value."""
    dtype = _symbol_dtype(_NUM_CLASSES + common.own_symbols)
    return strings_from_buffers(
        symbols.astype(dtype)[tokens.codes],
        dtype.itemsize * tokens.offsets,
        pa.large_binary(),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_blocks(batch["text"], COUNTING_BLOCK_BYTES):
            yield _tokens(texts).counted()


def _compute_symbol_totals(
    common: CommonTokens, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield each symbol's occurrence count and the number of distinct vocabulary tokens that map to it."""
    num_symbols = _NUM_CLASSES + common.own_symbols
    for batch in batches:
        symbols, _ = common.find(batch["token"])
        yield np.column_stack(
            [
                np.bincount(symbols, batch["count"], num_symbols),
                np.bincount(symbols, minlength=num_symbols),
            ]
        )


def _encode(common: CommonTokens, texts: pa.Array) -> list[pa.Array]:
    tokens = _tokens(texts)
    return [_pack_symbols(common, tokens, common.find(tokens.distinct)[0])]


_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_rare long, class_score double, log_counts double, rare array<string>"


def _compute_partial_scores(
    common: CommonTokens,
    chain: HiddenChain,
    symbol_weights: np.ndarray,
    texts: pa.Array,
) -> list:
    """Compute all score terms except the rare token counts, and list the rare tokens for a later vocabulary lookup."""
    tokens = _tokens(texts)
    symbols, counts = common.find(tokens.distinct)
    rare_tokens = tokens.where((counts == 0)[tokens.codes])
    log_weights = sum_segments(
        np.log10(symbol_weights)[symbols][tokens.codes], tokens.offsets
    )
    return [
        tokens.lengths,
        rare_tokens.lengths,
        chain.log10_likelihoods(_pack_symbols(common, tokens, symbols)) - log_weights,
        sum_segments(
            np.where(counts > 0, np.log10(counts + _PSEUDO_COUNT), 0)[tokens.codes],
            tokens.offsets,
        ),
        pa.ListArray.from_arrays(
            rare_tokens.offsets, rare_tokens.distinct.take(rare_tokens.codes)
        ),
    ]


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A trained model. `vocabulary` holds every training `token` with its `count`."""

    chain: HiddenChain
    common: CommonTokens
    symbol_weights: np.ndarray
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self,
        docs: DataFrame,
        keep: tuple[str, ...] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Return one row per document with the `keep` columns, `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the exact log10 probability of the full text. `base_score` is its log10 probability under a unigram
        model with the same counts and add-0.5 smoothing. A null or empty text consists of just the end token.
        """
        texts = docs.select(
            F.struct(*keep).alias("kept"), F.col(text_column).alias("text")
        )
        score_block = partial(
            _compute_partial_scores, self.common, self.chain, self.symbol_weights
        )
        scored = map_text_blocks(
            texts, "text", score_block, _PARTIAL_SCORES_SCHEMA, 2 * BLOCK_BYTES
        ).drop("text")
        scored = stored(
            scored.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
        )

        rare_counts = lookup_join(
            scored.select("row", F.explode("rare").alias("token")),
            self.vocabulary,
            ["token"],
            "inner",
        )
        rare_totals = rare_counts.groupBy("row").agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") + _PSEUDO_COUNT)).alias("log_found"),
        )
        num_unknown = F.col("n_rare") - F.zeroifnull("n_found")
        log_counts = (
            F.col("log_counts")
            + F.zeroifnull("log_found")
            + num_unknown * math.log10(_PSEUDO_COUNT)
        )
        log_total = math.log10(
            self.train_tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)
        )
        return scored.join(rare_totals, "row", "left").select(
            "kept.*",
            "n_tokens",
            (F.col("n_tokens") - num_unknown).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("class_score")).alias("score"),
        )


def fit_hidden_markov(
    docs: DataFrame,
    text_column: str = "text",
    states: int = 12,
    iterations: int = 6,
    own_symbols: int | None = 2**13,
    shipped_tokens: int = 2**18,
    min_symbol_count: int = 20,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Train an HMM on `docs`, using every token in every Baum-Welch iteration. An empty corpus gives a uniform model.

    The `own_symbols` most frequent tokens get dedicated symbols if they occur at least `min_symbol_count` times. With
    None, all tokens that reach that count do, and every task must hold an emission probability per token and state.

    The counts of the `shipped_tokens` most frequent tokens are also sent to every task. This does not affect scores. It
    only lets those tokens skip the vocabulary join, which supplies exact counts for all other tokens.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text(text_column).alias("text"))
    grouped_counts = texts.mapInArrow(_count_tokens, "word string, count long").groupBy(
        F.col("word").alias("token")
    )
    vocabulary = stored(grouped_counts.agg(F.sum("count").alias("count")), "vocabulary")

    num_frequent = vocabulary.where(F.col("count") >= min_symbol_count).count()
    num_token_symbols = (
        num_frequent if own_symbols is None else min(own_symbols, num_frequent)
    )
    top_tokens = top_k_by_count(
        vocabulary, "token", max(num_token_symbols, shipped_tokens)
    )
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    common = CommonTokens(
        top_tokens["token"].combine_chunks(),
        top_tokens["count"].to_numpy(),
        num_token_symbols,
    )
    alphabet = common.symbols_only()
    num_symbols = _NUM_CLASSES + common.own_symbols

    occurrences, distinct_counts = sum_over_partitions(
        vocabulary, partial(_compute_symbol_totals, alphabet), (num_symbols, 2)
    ).T
    symbol_weights = occurrences + _PSEUDO_COUNT * (
        distinct_counts + (np.arange(num_symbols) < _NUM_CLASSES)
    )

    chain = HiddenChain.initial(symbol_weights, states, seed)
    with working_folder(spark, "baum-welch") as folder:
        encoded = map_text_blocks(
            texts, "text", partial(_encode, alphabet), "symbols binary"
        )
        sequences = stored(encoded.select("symbols"), "symbols", folder)
        for _ in range(iterations):
            expected_counts = sum_over_partitions(
                sequences, chain.expected_counts, (1 + states + num_symbols, states)
            )
            chain = HiddenChain.from_counts(expected_counts)
    return HiddenMarkovModel(
        chain,
        common,
        symbol_weights,
        vocabulary,
        int(occurrences.sum()),
        int(distinct_counts.sum()),
    )
