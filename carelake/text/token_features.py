"""Token features for the entity tagger: spelling, local context, and the context of other occurrences in the text.

No word lists are hard-coded. The model learns which words and shapes indicate a named entity.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.runtime import register_pickle_by_value

FEATURE_BITS = 18

_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
_POSSESSIVE = f"['’][sS](?!{_ALPHANUMERIC})"
_JOINER = rf"(?!{_POSSESSIVE})[-'’]|(?<=\p{{N}})[/.,:](?=\p{{N}})"
_SPACE = r"\s\p{Z}"
_SPACE_CHARACTERS = " \t\n\v\f\r\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

# A feature template is a list of (attribute, relative offset) pairs. Each combination of their values is a feature.
_CONTEXT_TEMPLATES = [
    [("word", -2)],
    [("word", -1)],
    [("word", 1)],
    [("word", 2)],
    [("word", -2), ("word", -1)],
    [("word", 1), ("word", 2)],
    [("word", -1), ("kind", 0), ("kind", 1)],
    [("kind", -1), ("kind", 0), ("word", 1)],
    [("kind", -1), ("kind", 0), ("kind", 1)],
]
_LOCAL_TEMPLATES = [
    *([(attribute, 0)] for attribute in ("word", "kind", "prefix", "suffix")),
    *([("kind", offset)] for offset in (-2, -1, 1, 2)),
    [("word", -3)],
    [("word", 3)],
    [("word", 0), ("kind", 0)],
    [("word", -1), ("word", 0)],
    [("word", 0), ("word", 1)],
    [("word", -2), ("kind", -1), ("kind", 0)],
    [("kind", 0), ("kind", 1), ("word", 2)],
    [("gap", 0), ("kind", 0), ("gap", 1)],
]
# Regex replacements that produce a word shape: "McLean-2" becomes "XxXx-0". Rare symbols all map to the same shape.
_WORD_SHAPE_RULES = {
    r"\p{Lu}+": "X",
    r"[\p{Ll}\p{Lo}\p{M}]+": "x",
    r"\p{N}": "0",
    "0{6,}": "00000",
    "^[^Xx0.,]$": "#",
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ATTRIBUTES = ("word", "kind", "prefix", "suffix", "gap")
_KIND_INDEX = _ATTRIBUTES.index("kind")
# The largest absolute offset in any template.
_WINDOW_RADIUS = 3
# Each token has one local feature per template, followed by non-local features from three other occurrences of its word.
_LOCAL = len(_CONTEXT_TEMPLATES + _LOCAL_TEMPLATES)
_BORROWED = 3 * len(_CONTEXT_TEMPLATES)


def pieces(text: Column) -> Column:
    """Split a text into tokens that keep their leading whitespace. Possessive suffixes and punctuation are tokens too."""
    token_pattern = f"{_ALPHANUMERIC}++(?:(?:{_JOINER}){_ALPHANUMERIC}++)*+|{_POSSESSIVE}|[^{_SPACE}]"
    valid_text = F.coalesce(F.make_valid_utf8(text), F.lit(""))
    # The first alternative is a fast path: it matches a subset of the second, but covers most words and is much faster.
    return F.regexp_extract_all(
        valid_text,
        F.lit(rf"\G(?: [a-zA-Z]+(?=[ ,.])|[{_SPACE}]*+(?:{token_pattern}))"),
        0,
    )


def _drop_trailing_bytes(strings: pa.Array, num_bytes: np.ndarray) -> pa.Array:
    """Remove the last `num_bytes[i]` bytes from each `strings[i]`."""
    sizes = pc.binary_length(strings).to_numpy()
    offsets = np.append(0, np.cumsum(sizes - num_bytes))
    indices = np.arange(offsets[-1]) + np.repeat(
        np.cumsum(num_bytes) - num_bytes, sizes - num_bytes
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings),
        pa.scalar("", strings.type),
    )
    return _matrix_to_binary(
        np.frombuffer(joined[0].as_buffer(), np.uint8)[indices, None], offsets
    ).cast(strings.type)


def _compute_word_shapes(spellings: pa.Array) -> pa.Array:
    """Apply `_WORD_SHAPE_RULES`. Lowercase and title-case ASCII words are mapped directly first to reduce regex work."""
    has_fast_path = pc.and_not(
        pc.ascii_is_alpha(spellings), pc.ascii_is_upper(spellings)
    )
    shapes = pc.if_else(
        pc.and_(has_fast_path, pc.ascii_is_lower(spellings)), "x", spellings
    )
    shapes = pc.if_else(
        pc.and_(has_fast_path, pc.ascii_is_title(spellings)), "Xx", shapes
    )
    for pattern, replacement in _WORD_SHAPE_RULES.items():
        encoded = shapes.dictionary_encode()
        shapes = pc.replace_substring_regex(
            encoded.dictionary, pattern, replacement
        ).take(encoded.indices)
    return shapes


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct))[
            encoded.indices.to_numpy()
        ]
        + 1
    )


def _combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    return (hashes ^ hashes >> 29 ^ values) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class Tokens:
    """The concatenated, dictionary-encoded tokens of a batch of texts.

    Token `i` is `spellings[codes[i]]`, and its leading whitespace is `gaps[codes[i]]`.
    """

    spellings: pa.Array
    gaps: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    """The number of tokens in each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Build a batch from the output of `pieces` for each text."""
        encoded = texts.flatten().dictionary_encode()
        spellings = pc.utf8_ltrim(encoded.dictionary, _SPACE_CHARACTERS)
        gaps = _drop_trailing_bytes(
            encoded.dictionary, pc.binary_length(spellings).to_numpy()
        )
        return cls(
            spellings,
            gaps,
            encoded.indices.to_numpy(),
            texts.value_lengths().to_numpy(),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first token, followed by the total token count."""
        return np.append(0, np.cumsum(self.lengths))

    def bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts, token ends and text starts, as code-point offsets into the concatenated texts."""
        sizes, gap_sizes = (
            pc.utf8_length(strings).to_numpy()[self.codes]
            for strings in (self.spellings, self.gaps)
        )
        ends = np.cumsum(sizes + gap_sizes)
        return ends - sizes, ends, np.append(0, ends)[self.offsets]

    def spelled(self, in_span: np.ndarray, is_span_start: np.ndarray) -> pa.Array:
        """Return the original text of each span. `in_span` selects the tokens and `is_span_start` begins a new span."""
        codes = self.codes[in_span]
        is_first = is_span_start[in_span]
        gaps = pc.if_else(is_first, "", self.gaps.take(codes))
        parts = pc.binary_join_element_wise(gaps, self.spellings.take(codes), "")
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.append(np.flatnonzero(is_first), len(codes)), parts
            ),
            "",
        )

    def may_be_named(self) -> np.ndarray:
        """Return a mask of candidate entity tokens.

        A candidate contains an uppercase letter or a digit, or is one of up to two tokens between such tokens, like
        "of the" in a long name.
        """
        mask = pc.match_substring_regex(self.spellings, r"[\p{Lu}\p{N}]").to_numpy(
            zero_copy_only=False
        )[self.codes]
        positions = np.flatnonzero(mask)
        text_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        is_short_gap = (np.diff(positions) <= 3) & (np.diff(text_ids[positions]) == 0)
        mask[positions[:-1][is_short_gap] + 1] = mask[
            positions[1:][is_short_gap] - 1
        ] = True
        return mask

    def features(self, common_words: pa.Array) -> np.ndarray:
        """Return one row of hashed feature ids per token, with 0 for missing features.

        A word that is not lowercase also gets the context features of its first, previous and next occurrence in the
        same text, so a bare surname can use evidence from the full name (context aggregation, Ratinov and Roth, 2009).
        """
        return self._features(*self._attributes(common_words))

    def excerpts(
        self, common_words: pa.Array, boundaries: np.ndarray
    ) -> dict[str, pa.Array]:
        """Split the tokens at `boundaries` and return each excerpt's `features` and the inputs for `excerpt_features`.

        Those inputs are `attributes`, which covers the excerpt's tokens and their neighbours and compresses well
        because words repeat, and `borrowed`, the sparse non-local features from elsewhere in the text. `boundaries`
        must include every boundary between texts.
        """
        attributes, positions = self._attributes(common_words)
        features = self._features(attributes, positions)
        sizes = np.diff(boundaries) + 2 * _WINDOW_RADIUS
        offsets = np.append(0, np.cumsum(sizes))
        window_idx = np.arange(offsets[-1]) + np.repeat(
            positions[boundaries[:-1]] - _WINDOW_RADIUS - offsets[:-1], sizes
        )
        nonlocal_idx = np.flatnonzero(features[:, _LOCAL:].any(axis=1))
        relative_idx = (
            nonlocal_idx
            - boundaries[np.searchsorted(boundaries, nonlocal_idx, "right") - 1]
        )
        nonlocal_features = np.column_stack(
            [relative_idx.astype(np.int32), features[nonlocal_idx, _LOCAL:]]
        )
        return {
            "features": pa.ListArray.from_arrays(
                boundaries * features.shape[1], features.ravel()
            ),
            "attributes": _matrix_to_binary(
                _pack_attributes(attributes).take(window_idx, axis=0), offsets
            ),
            "borrowed": _matrix_to_binary(
                nonlocal_features, np.searchsorted(nonlocal_idx, boundaries)
            ),
        }

    def _attributes(self, common_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded row of hashes for each of `_ATTRIBUTES`, and each token's position in those rows."""
        words = pc.utf8_lower(self.spellings)
        # Build the hash table from the batch's words, which are the smaller side.
        is_common = pc.is_in(
            words, common_words.filter(pc.is_in(common_words, words))
        ).to_numpy(zero_copy_only=False)
        attributes = {
            "word": _hash_strings(words),
            "kind": _combine_hashes(
                _hash_strings(_compute_word_shapes(self.spellings)), is_common
            ),
            "prefix": _hash_strings(pc.utf8_slice_codeunits(words, 0, 2)),
            "suffix": _hash_strings(pc.utf8_slice_codeunits(words, -3)),
            "gap": _hash_strings(pc.utf8_slice_codeunits(self.gaps, -1)),
        }
        # Pad between texts so that no template window crosses a text boundary.
        text_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        positions = np.arange(len(text_ids)) + _WINDOW_RADIUS * (text_ids + 1)
        padded_codes = np.full(
            len(text_ids) + _WINDOW_RADIUS * (len(self.lengths) + 1), -1
        )
        padded_codes[positions] = self.codes
        return (
            np.stack(
                [
                    np.append(attributes[name], np.uint64(0))[padded_codes]
                    for name in _ATTRIBUTES
                ]
            ),
            positions,
        )

    def _features(self, attributes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        features = _extract_local_features(attributes, positions)
        text_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        has_upper = pc.not_equal(
            pc.utf8_lower(self.spellings), self.spellings
        ).to_numpy(zero_copy_only=False)
        word_hashes = attributes[_ATTRIBUTES.index("word")][positions]
        matches = _find_other_occurrences(
            _combine_hashes(word_hashes << 31, text_ids.astype(np.uint64)),
            has_upper[self.codes],
        )
        for match_type, (match_idx, nonlocal_rows) in enumerate(
            zip(matches, np.split(features[_LOCAL:], len(matches))), 1
        ):
            targets = np.flatnonzero(match_idx >= 0)
            sources = positions[match_idx[targets]]
            window = {
                offset: attributes.take(sources + offset, axis=1)
                for offset in range(-_WINDOW_RADIUS, _WINDOW_RADIUS + 1)
            }
            for template_id, row in enumerate(nonlocal_rows, 1):
                row[targets] = (
                    _combine_hashes(_hash_template(template_id, window), match_type)
                    >> 64 - FEATURE_BITS
                )
        return features.T


def excerpt_features(excerpts: pa.RecordBatch, lengths: np.ndarray) -> np.ndarray:
    """Rebuild the features of `Tokens.excerpts` from `attributes` and `borrowed`, given each excerpt's token count."""
    attributes = _unpack_attributes(
        _binary_to_matrix(excerpts["attributes"], np.uint32, len(_ATTRIBUTES) + 1)
    )
    positions = np.arange(lengths.sum()) + _WINDOW_RADIUS * np.repeat(
        2 * np.arange(len(lengths)) + 1, lengths
    )
    features = _extract_local_features(attributes, positions)
    nonlocal_features = _binary_to_matrix(excerpts["borrowed"], np.int32, 1 + _BORROWED)
    counts = pc.binary_length(excerpts["borrowed"]).to_numpy() // (
        nonlocal_features.itemsize * (1 + _BORROWED)
    )
    features[
        _LOCAL:,
        np.repeat(np.cumsum(lengths) - lengths, counts) + nonlocal_features[:, 0],
    ] = nonlocal_features[:, 1:].T
    return features.T


def _pack_attributes(attributes: np.ndarray) -> np.ndarray:
    """Pack the attributes into one row of uint32 values per position.

    `kind` needs two values. Every other attribute fits in one, since it is either a CRC32 plus one or padding.
    """
    packed = np.empty((attributes.shape[1], len(_ATTRIBUTES) + 1), np.uint32)
    packed[:, :-1], packed[:, -1] = (attributes - 1).T, attributes[
        _KIND_INDEX
    ] - 1 >> 32
    return packed


def _unpack_attributes(packed: np.ndarray) -> np.ndarray:
    attributes = packed[:, :-1].T.astype(np.uint64, order="C")
    attributes[_KIND_INDEX] |= packed[:, -1].astype(np.uint64) << 32
    attributes += 1
    attributes *= attributes[_KIND_INDEX] != 0
    return attributes


def _matrix_to_binary(matrix: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise the matrix rows between each pair of consecutive offsets as one binary value."""
    byte_offsets = offsets.astype(np.int64) * matrix.shape[1] * matrix.itemsize
    data = matrix.tobytes()
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _binary_to_matrix(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(-1, width)


def _hash_template(template_id: int, window: dict[int, np.ndarray]) -> np.ndarray:
    """Hash a template for each token. `template_id` is 1-based, and `window` maps relative offsets to attributes."""
    hashes = _combine_hashes(np.zeros(1, np.uint64), template_id)
    for attribute, offset in (_CONTEXT_TEMPLATES + _LOCAL_TEMPLATES)[template_id - 1]:
        hashes = _combine_hashes(hashes, window[offset][_ATTRIBUTES.index(attribute)])
    return hashes


def _extract_local_features(
    attributes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return one column of features per token position, with the non-local features left at 0."""
    features = np.zeros((_LOCAL + _BORROWED, len(positions)), np.int32)
    indices = positions - _WINDOW_RADIUS
    stop = attributes.shape[1] - _WINDOW_RADIUS
    window = {
        offset: attributes[:, _WINDOW_RADIUS + offset : stop + offset]
        for offset in range(-_WINDOW_RADIUS, _WINDOW_RADIUS + 1)
    }
    for template_id, row in enumerate(features[:_LOCAL], 1):
        row[:] = _hash_template(template_id, window).take(indices) >> 64 - FEATURE_BITS
    return features


def _find_other_occurrences(keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return three rows of indices: the first, previous and next other token with the same key, or -1 if none.

    Only tokens selected by `mask` are considered.
    """
    order = np.flatnonzero(mask)
    order = order[np.argsort(keys[order], kind="stable")]
    duplicates = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    earlier = order[duplicates]
    later = order[duplicates + 1]
    matches = np.full((3, len(keys)), -1)
    matches[0, later] = order[np.searchsorted(keys[order], keys[later])]
    matches[1, later], matches[2, earlier] = earlier, later
    return matches


register_pickle_by_value(__name__)
