"""Count pairs of frequency-ranked ids.

The pair matrix is partitioned into square tiles. Frequent items have small ids, so a few tiles near the origin hold a
large share of the pairs. These are counted in dense arrays by direct addressing. Pairs in the many sparse tiles are
counted by sorting their coordinates instead.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

TILE_BITS = 7
_SIDE_MASK = 2**TILE_BITS - 1
_CELL_BITS = 2 * TILE_BITS
# A tile is dense if it has at least one pair per four cells, which caps the dense arrays at 32 bytes per pair.
DENSE_PAIR_THRESHOLD = 2**_CELL_BITS // 4


@dataclass(frozen=True)
class PairCounts:
    """Distinct pairs and their counts. `codes` maps each input pair to the index of its distinct pair."""

    lefts: np.ndarray
    rights: np.ndarray
    counts: np.ndarray
    codes: np.ndarray


def _count_dense(
    addresses: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cell_counts = np.bincount(addresses, weights)
    nonzero_cells = np.flatnonzero(cell_counts)
    cell_codes = np.empty(len(cell_counts), np.int64)
    cell_codes[nonzero_cells] = np.arange(len(nonzero_cells))
    return nonzero_cells, cell_counts[nonzero_cells], cell_codes[addresses]


def _count_sorted(
    addresses: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, codes = np.unique(addresses, return_inverse=True)
    return distinct, np.bincount(codes, weights), codes


def count_pairs(
    lefts: np.ndarray, rights: np.ndarray, weights: np.ndarray
) -> PairCounts:
    """Sum the positive `weights` for each distinct pair. Ids must be below 2 ** 38, and sums are exact up to 2 ** 53."""
    lefts = lefts.astype(np.int64, copy=False)
    rights = rights.astype(np.int64, copy=False)
    encoded_tiles = pa.array(
        lefts >> TILE_BITS << 32 | rights >> TILE_BITS
    ).dictionary_encode()
    tile_codes = encoded_tiles.indices.to_numpy()
    tile_counts = np.bincount(tile_codes)
    # Lay out the non-empty tiles contiguously, dense tiles first.
    tile_order = np.argsort(tile_counts < DENSE_PAIR_THRESHOLD, kind="stable")
    tile_positions = np.empty_like(tile_order)
    tile_positions[tile_order] = np.arange(len(tile_order))
    addresses = (
        tile_positions[tile_codes] << _CELL_BITS
        | (lefts & _SIDE_MASK) << TILE_BITS
        | rights & _SIDE_MASK
    )

    is_dense = addresses >> _CELL_BITS < np.count_nonzero(
        tile_counts >= DENSE_PAIR_THRESHOLD
    )
    codes = np.empty(len(lefts), np.int64)
    dense_cells, dense_counts, codes[is_dense] = _count_dense(
        addresses[is_dense], weights[is_dense]
    )
    sparse_cells, sparse_counts, sparse_codes = _count_sorted(
        addresses[~is_dense], weights[~is_dense]
    )
    codes[~is_dense] = len(dense_cells) + sparse_codes

    cells = np.concatenate([dense_cells, sparse_cells])
    tiles = encoded_tiles.dictionary.to_numpy()[tile_order][cells >> _CELL_BITS]
    return PairCounts(
        tiles >> 32 << TILE_BITS | cells >> TILE_BITS & _SIDE_MASK,
        (tiles & 2**32 - 1) << TILE_BITS | cells & _SIDE_MASK,
        np.concatenate([dense_counts, sparse_counts]).astype(np.int64),
        codes,
    )
