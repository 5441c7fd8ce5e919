"""Byte-level BPE tokenization from a token rank file, matching the output of the `tiktoken` library."""

import base64
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import map_text_blocks
from carelake.llm.merge_trees import MAX_RANK, MergeTrees
from carelake.llm.words import (
    BLOCK_BYTES,
    Words,
    iter_bounded_slices,
    strings_to_buffers,
    split_before_spaces,
    lengths_to_offsets,
    strings_from_buffers,
    sum_segments,
)

# Pre-tokenization pattern for the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Fast path: most words are clearly a single piece and can skip the full split pattern.
_SINGLE_PIECE_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TOKEN_ID_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class RankedVocabulary:
    """Maps each token to its rank, which is both its token ID and its merge priority."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token")
        unique_ranks = set(self.ranks.values())
        if (
            len(unique_ranks) < len(self.ranks)
            or min(unique_ranks) < 0
            or max(unique_ranks) > MAX_RANK
        ):
            raise ValueError(f"Ranks must differ, and lie between 0 and {MAX_RANK}")

    @classmethod
    def load(cls, path: str | Path) -> "RankedVocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def _build_unicode_substitutions() -> dict[int, str]:
    """Map letters and digits newer than `tiktoken`'s Unicode tables to a placeholder that splits as they do there."""
    alnum_pattern = r"[\p{L}\p{N}]+"
    regex_chars = "".join(
        regex.findall(alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe_encoding = tiktoken.Encoding(
        "sieve", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    tiktoken_chars = bytes(
        probe_encoding.encode_ordinary(" ".join(regex_chars))
    ).decode()
    return dict.fromkeys(map(ord, set(regex_chars) - set(tiktoken_chars)), "#")


def _words(texts: pa.Array) -> Words:
    """Split texts at the most common positions that are guaranteed to be `SPLIT_PATTERN` match boundaries."""
    return split_before_spaces(texts, _UNICODE_SPACE_LEAD_BYTES, marks=b".,")


def _concat_segments(
    values: pa.Array, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Take the binary `values` at `indices` and concatenate them within each segment defined by `offsets`."""
    data, value_offsets = strings_to_buffers(values.take(indices))
    return strings_from_buffers(data, value_offsets[offsets], pa.large_binary())


class RankedEncoder:
    """Encodes blocks of texts. Within a block, each distinct word is split once and each distinct piece merged once."""

    def __init__(self, vocabulary: RankedVocabulary):
        self._trees = MergeTrees(vocabulary.ranks)
        self._tokens = pa.array(list(vocabulary.ranks), pa.large_binary())
        self._ids = pa.array(
            [rank.to_bytes(4, "little") for rank in vocabulary.ranks.values()],
            pa.large_binary(),
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._recent = _build_unicode_substitutions()

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        data, offsets = strings_to_buffers(self.packed(texts))
        return [
            pa.ListArray.from_arrays(
                offsets // _TOKEN_ID_DTYPE.itemsize, data.view(_TOKEN_ID_DTYPE)
            )
        ]

    def packed(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs packed as little-endian 32-bit integers."""
        words = _words(texts)
        return _concat_segments(
            self._encode_words(words.distinct), words.codes, words.offsets
        )

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words = _words(texts)
        token_counts = (
            pc.binary_length(self._encode_words(words.distinct)).to_numpy()
            // _TOKEN_ID_DTYPE.itemsize
        )
        return sum_segments(token_counts[words.codes], words.offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_single_piece = pc.match_substring_regex(
            words, _SINGLE_PIECE_PATTERN
        ).to_numpy(zero_copy_only=False)
        splits = list(
            map(
                self._split,
                words.filter(~is_single_piece).to_numpy(zero_copy_only=False),
            )
        )
        piece_counts = np.ones(len(words), np.int64)
        piece_counts[~is_single_piece] = list(map(len, splits))
        word_indices = np.repeat(np.arange(len(words)), piece_counts)
        split_pieces = pa.array(chain.from_iterable(splits), words.type)
        pieces = pc.replace_with_mask(
            words.take(word_indices), ~is_single_piece[word_indices], split_pieces
        ).dictionary_encode()
        return _concat_segments(
            self._encode(pieces.dictionary),
            pieces.indices,
            lengths_to_offsets(piece_counts),
        )

    def _split(self, word: str) -> list[str]:
        if word.isascii() or (masked := word.translate(self._recent)) == word:
            return self._pattern.findall(word)
        return [
            word[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed token IDs. An exact vocabulary match takes precedence over the merge result."""
        ids, offsets = self._trees.merge(pieces)
        exact_match_ids = self._ids.take(
            pc.index_in(pieces.cast(pa.large_binary()), self._tokens)
        )
        return pc.coalesce(
            exact_match_ids,
            strings_from_buffers(
                ids.astype(_TOKEN_ID_DTYPE),
                _TOKEN_ID_DTYPE.itemsize * offsets,
                pa.large_binary(),
            ),
        )


class RankedDecoder:
    """Decodes each offset-delimited segment of token IDs to bytes. Unknown IDs are skipped."""

    def __init__(self, vocabulary: RankedVocabulary):
        id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
        self._unknown = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return _concat_segments(
            self._tokens,
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown),
            offsets,
        )


def encode_by_ranks(
    docs: DataFrame, vocabulary: RankedVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a `token_ids` column with the BPE encoding of each full text. Requires no shuffle.

    Rank ties merge the leftmost pair first, and there are no special tokens. A null or empty text yields no IDs, and
    a word of n bytes takes O(n log n) time. Duplicate rows are encoded independently, empty input gives empty output,
    and an existing `token_ids` column is replaced.
    """
    return map_text_blocks(
        docs, text_column, RankedEncoder(vocabulary), "token_ids array<int>"
    )


def decode_to_bytes(
    df: DataFrame, vocabulary: RankedVocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column of concatenated tokens. It is binary because a slice of IDs may end mid-character.

    A null list decodes to empty bytes, and null or unknown IDs are skipped.
    """
    decoder = RankedDecoder(vocabulary)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        slices = iter_bounded_slices(lengths, BLOCK_BYTES // _TOKEN_ID_DTYPE.itemsize)
        blocks = [
            decoder(
                id_lists[rows].flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(lengths[rows]),
            )
            for rows in slices
        ]
        return pa.concat_arrays(blocks).cast(pa.binary())

    return df.withColumn("decoded", decode(ids_column))


def round_trip_by_ranks(
    docs: DataFrame, vocabulary: RankedVocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode like `encode_by_ranks` and decode like `decode_to_bytes`, in a single pass with one worker per task.

    Adds `packed_ids`, the token IDs as little-endian 32-bit integers (the layout that training data loaders
    memory-map), and `decoded`, the bytes they decode to.
    """
    encoder = RankedEncoder(vocabulary)
    decoder = RankedDecoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        packed = encoder.packed(texts)
        data, offsets = strings_to_buffers(packed)
        return [
            packed,
            decoder(data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize),
        ]

    return map_text_blocks(
        docs, text_column, encode_and_decode, "packed_ids binary, decoded binary"
    )
