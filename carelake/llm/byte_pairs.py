"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library."""

import json
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from carelake.llm.frames import map_text_blocks
from carelake.llm.words import (
    BLOCK_BYTES,
    BoundedCache,
    iter_bounded_slices,
    strings_to_buffers,
    split_before_spaces,
    lengths_to_offsets,
)

# The pre-tokenization pattern of byte-level tokenizers. Merges never cross match boundaries.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_NO_SYMBOL = -1


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable non-space bytes represent themselves; the rest start at U+0100."""
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = sorted(set(range(256)) - set(printable_bytes))
    return {chr(byte): byte for byte in printable_bytes} | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


@dataclass(frozen=True)
class BytePairVocabulary:
    """A BPE vocabulary: token bytes by id, merges by rank as (left, right, merged) ids, and special token ids."""

    tokens: Sequence[bytes]
    merges: Sequence[tuple[int, int, int]]
    specials: Mapping[str, int]

    @classmethod
    def load(cls, path: str | Path) -> "BytePairVocabulary":
        """Load a `tokenizers` JSON file. Raise `ValueError` if it needs features beyond plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token["single_word"]
                or token["lstrip"]
                or token["rstrip"]
                or " " in token["content"]
                for token in added_tokens
            ),
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        token_to_id = model["vocab"]
        alphabet = _build_byte_alphabet()
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        id_to_bytes = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in token_to_id.items()
            if token not in special_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges,
            special_tokens,
        )


class BytePairEncoder:
    """Encodes blocks of texts. Each task encodes a distinct word only once, as long as it stays in the cache."""

    def __init__(self, vocabulary: BytePairVocabulary):
        byte_ids = {
            token[0]: token_id
            for token_id, token in enumerate(vocabulary.tokens)
            if len(token) == 1
        }
        specials_longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._byte_ids = [byte_ids[byte] for byte in range(256)]
        self._merges = vocabulary.merges
        self._specials = vocabulary.specials
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, specials_longest_first)) or '(?!)'})"
        )
        self._piece = regex.compile(_PRETOKENIZE_PATTERN)
        self._no_cut_before = _UNICODE_SPACE_LEAD_BYTES + bytes(
            special.encode()[0] for special in specials_longest_first
        )
        self._packed_ids = BoundedCache(self._encode)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        words = split_before_spaces(texts, self._no_cut_before)
        packed_ids = pa.array(
            self._packed_ids.of_each(words.distinct), pa.large_binary()
        )
        data, offsets = strings_to_buffers(packed_ids.take(words.codes))
        return [
            pa.ListArray.from_arrays(offsets[words.offsets] // 4, data.view(np.int32))
        ]

    def _encode(self, text: str) -> bytes:
        if text in self._specials:
            return array("i", [self._specials[text]]).tobytes()
        parts = self._split(text)
        if len(parts) == 1:
            return array("i", self._merge(text.encode())).tobytes()
        return b"".join([self._packed_ids[part] for part in parts])

    def _split(self, text: str) -> list[str]:
        """Split the text on special tokens, or pre-tokenize it if it contains none."""
        if any(map(text.__contains__, self._specials)):
            return self._special.split(text)
        if text.isascii() or "".join(text.split()).isprintable():
            return self._piece.findall(text)
        # Whether a recently assigned character is a letter depends on the Unicode version, so defer to `tokenizers`.
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]

    def _merge(self, piece: bytes) -> list[int]:
        """Apply merges by rank, leftmost first, to a doubly linked list of the piece's bytes."""
        get_rank, merges = self._ranks.get, self._merges
        symbols = [self._byte_ids[byte] for byte in piece]
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        # One sentinel node terminates both ends: it follows the last symbol and, as index -1, precedes the first.
        symbols.append(_NO_SYMBOL)
        next_links = list(range(1, len(symbols) + 1))
        prev_links = list(range(-1, len(symbols)))
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue  # Stale heap entry: an earlier merge consumed one of the two symbols.
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def encode_texts(
    docs: DataFrame, vocabulary: BytePairVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a `token_ids` column with the full encoding of each text. Null or empty text yields an empty array.

    Special tokens in the text are mapped to their ids, and none are inserted. A word of n bytes takes O(n log n) time.
    """
    return map_text_blocks(
        docs, text_column, BytePairEncoder(vocabulary), "token_ids array<int>"
    )


def decode_tokens(
    df: DataFrame, vocabulary: BytePairVocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the text decoded from the token ids, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    unknown_id = len(vocabulary.tokens)
    tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        blocks = []
        for block_slice in iter_bounded_slices(lengths, BLOCK_BYTES // 4):
            ids = id_lists[block_slice].flatten().fill_null(unknown_id).to_numpy()
            data, offsets = strings_to_buffers(
                tokens.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
            )
            bounds = pairwise(offsets[lengths_to_offsets(lengths[block_slice])])
            blocks.append(
                pa.array(
                    [str(data[start:end], "utf-8", "replace") for start, end in bounds],
                    pa.string(),
                )
            )
        return pa.concat_arrays(blocks)

    return df.withColumn("decoded", decode(ids_column))
