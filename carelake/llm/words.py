"""Dictionary-encoded word arrays for text blocks, so tasks process each distinct word once, not every occurrence."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# A task's working memory is about 20x the block size, or about 5x if it only counts.
BLOCK_BYTES = 4 * 2**20
COUNTING_BLOCK_BYTES = 16 * 2**20

_SPACE_BYTE = ord(" ")
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` is `distinct[code]` for each code in `codes[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Words":
        """Filter word occurrences by a boolean mask."""
        return Words(
            self.distinct,
            self.codes[mask],
            lengths_to_offsets(sum_segments(mask, self.offsets)),
        )

    def counted(self) -> pa.RecordBatch:
        """Return a record batch of `word` and `count` for the words that occur at least once."""
        counts = np.bincount(self.codes, minlength=len(self.distinct))
        return pa.record_batch(
            [self.distinct.cast(pa.string()), counts], ["word", "count"]
        ).filter(counts > 0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment of `values` defined by `offsets`. Empty segments sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield blocks of about `block_bytes` without splitting any text. Texts must not be null."""
    return (
        texts[rows]
        for rows in iter_bounded_slices(
            pc.binary_length(texts).to_numpy() + 1, block_bytes
        )
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer of a string or binary array, and the zero-based offsets of its entries."""
    binary = strings.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a string or binary array from data and offset buffers. The inverse of `strings_to_buffers`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _dictionary_encode_words(strings: pa.Array, offsets: np.ndarray) -> Words:
    encoded = strings.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = _dictionary_encode_words(
        word_lists.flatten(), lengths_to_offsets(word_lists.value_lengths().to_numpy())
    )
    empty_code = words.distinct.index("").as_py()
    return words if empty_code < 0 else words.where(words.codes != empty_code)


def split_before_spaces(
    texts: pa.Array, excluded_next_bytes: bytes = b"", marks: bytes = b""
) -> Words:
    """Split texts losslessly before each single space: "a b  c" gives "a" and " b  c".

    A space followed by one of `excluded_next_bytes` is not a split point. Texts are also split between an
    ASCII letter and any of the punctuation bytes in `marks`.
    """
    data, offsets = strings_to_buffers(texts)
    spaces = (
        np.flatnonzero(
            (data[1:-1] == _SPACE_BYTE)
            & (data[:-2] > _SPACE_BYTE)
            & (data[2:] > _SPACE_BYTE)
        )
        + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~np.isin(np.arange(256), list(excluded_next_bytes))[
        data[spaces + 1]
    ]
    for mark in marks:
        before_mark = np.flatnonzero(data[1:] == mark)
        is_boundary[before_mark[_IS_ASCII_LETTER[data[before_mark]]] + 1] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode_words(
        strings_from_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each entry."""
    entries = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))


def extend_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix one more value into each sequence hash. The result is order-sensitive."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += values
    mixed *= _HASH_MULTIPLIER
    return mixed


def hash_bucket_ids(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of `2 ** bits` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


class BoundedCache(dict):
    """Memoizes a function of strings, evicting all entries once their estimated size exceeds `budget_bytes`."""

    def __init__(self, function: Callable[[str], Any], budget_bytes: int = 96 * 2**20):
        super().__init__()
        self._function = function
        self._budget = budget_bytes
        self._used = 0

    def __missing__(self, key: str) -> Any:
        if self._used > self._budget:
            self.clear()
            self._used = 0
        self._used += 150 + 4 * len(key)
        value = self[key] = self._function(key)
        return value

    def of_each(self, strings: pa.Array) -> list:
        return list(map(self.__getitem__, strings.to_numpy(zero_copy_only=False)))
