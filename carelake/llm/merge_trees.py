"""Byte-pair encoding (BPE) merges using segment trees.

Each piece of text has a tree with one leaf per byte position. A leaf stores the rank of the symbol pair starting at that
position, with the position packed into its low bits. Each internal node stores the minimum of its children, so the root
identifies the leftmost pair with the lowest rank. Merging that pair updates three leaves: those of its left symbol, its
right symbol, and the preceding active symbol.

Short pieces are numerous, so they are merged in vectorized batches, with one tree per array row. Long pieces have too
few others of similar length to batch, so they are merged individually.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from carelake.llm.words import strings_to_buffers, lengths_to_offsets, sum_segments

MAX_RANK = 2**24 - 2
_NO_RANK = _NO_SYMBOL = MAX_RANK + 1
_LEAVES_AT_ONCE = 2**16
_FEWEST_IN_STEP = 24


class MergeTrees:
    """Applies BPE merges to pieces of text using token `ranks`, which are also the token ids. Every byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 24 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_RANK])

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece until no ranked pair remains. Return the concatenated token ids and each piece's offset."""
        data, offsets = strings_to_buffers(pieces)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        depths = np.frexp(np.maximum(lengths - 1, 0))[1]
        for depth in np.unique(depths[depths > 0]).tolist():
            piece_indices = np.flatnonzero(depths == depth)
            width = 1 << depth
            for batch in np.array_split(
                piece_indices,
                -(-len(piece_indices) // max(1, _LEAVES_AT_ONCE // width)),
            ):
                if len(batch) < _FEWEST_IN_STEP:
                    for start, end in zip(offsets[batch], offsets[batch + 1]):
                        symbols[start:end] = self._merge_alone(
                            data[start:end].tobytes(), width
                        )
                else:
                    valid_mask = np.arange(width) < lengths[batch, None]
                    positions = np.add.outer(offsets[batch], np.arange(width))[
                        valid_mask
                    ]
                    rows = np.full(valid_mask.shape, _NO_SYMBOL)
                    rows[valid_mask] = symbols[positions]
                    symbols[positions] = self._merge_in_step(rows)[valid_mask]
        is_active = symbols != _NO_SYMBOL
        return symbols[is_active], lengths_to_offsets(sum_segments(is_active, offsets))

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer((left_ids << 24 | right_ids).ravel())
        ].reshape(left_ids.shape)

    def _merge_in_step(self, rows: np.ndarray) -> np.ndarray:
        """Merge a batch of byte id rows. Each token ends up at its first byte's position, with `_NO_SYMBOL` at the rest."""
        num_rows, width = rows.shape
        # The children of node n are 2n and 2n + 1. Symbols and linked-list pointers use the same index as their leaf,
        # which leaves padding before and after each row.
        trees = np.full((num_rows, 2 * width), _NO_RANK * width)
        trees[:, width:-1] = self._ranks_of(
            rows[:, :-1], rows[:, 1:]
        ) * width + np.arange(width - 1)
        for level_start in (width >> level for level in range(1, width.bit_length())):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        padded = np.pad(rows, [(0, 1), (width, 0)], constant_values=_NO_SYMBOL)
        trees, symbols = trees.ravel(), padded.ravel()
        next_idx = np.arange(len(symbols)) + 1
        prev_idx = np.arange(len(symbols)) - 1

        tree_offsets = np.arange(num_rows) * 2 * width
        while len(
            tree_offsets := tree_offsets[trees[tree_offsets + 1] < _NO_RANK * width]
        ):
            ranks, positions = np.divmod(trees[tree_offsets + 1], width)
            left = tree_offsets + width + positions
            before = np.where(positions > 0, prev_idx[left], left)
            right = next_idx[left]
            after = next_idx[right]
            symbols[left], symbols[right] = ranks, _NO_SYMBOL
            next_idx[left], prev_idx[after] = after, left

            changed = np.stack([before, left])
            trees[changed] = (
                self._ranks_of(symbols[changed], symbols[next_idx[changed]]) * width
                + changed % width
            )
            trees[right] = _NO_RANK * width
            nodes = np.stack([before, left, right]) - tree_offsets
            for _ in range(1, width.bit_length()):
                nodes >>= 1
                parents = tree_offsets + nodes
                left_children = parents + nodes
                trees[parents] = np.minimum(
                    trees[left_children], trees[left_children + 1]
                )
        return padded[:-1, width:]

    def _merge_alone(self, piece: bytes, width: int) -> list[int]:
        """Merge a single piece of n bytes in O(n log n) time. This is the scalar equivalent of `_merge_in_step`."""
        size = len(piece)
        get_rank = self._ranks.get
        sentinel = _NO_RANK * width
        symbols = self._byte_ids[list(piece)].tolist()
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))
        tree = [sentinel] * (2 * width)

        def update_leaf(pos: int) -> None:
            has_pair = symbols[pos] != _NO_SYMBOL and next_idx[pos] < size
            value = (
                get_rank(piece[pos : next_idx[next_idx[pos]]], _NO_RANK) * width + pos
                if has_pair
                else sentinel
            )
            node = width + pos
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node >> 1

        for pos in range(size):
            update_leaf(pos)
        while tree[1] < sentinel:
            rank, pos = divmod(tree[1], width)
            right = next_idx[pos]
            symbols[pos], symbols[right] = rank, _NO_SYMBOL
            next_idx[pos], prev_idx[next_idx[right]] = next_idx[right], pos
            for changed in (right, max(prev_idx[pos], 0), pos):
                update_leaf(changed)
        return symbols
