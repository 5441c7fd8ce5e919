"""Longest common extension (LCE) queries backed by a sparse index over one eighth of a sequence's suffixes.

Suffixes are sampled at positions whose remainder lies in a difference cover. Any two positions can be advanced by the
same small offset so that both are sampled, so a query compares that many symbols and then looks up the rest in the
index (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking", 2003).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every remainder modulo MODULUS is the difference of two of its members.
MODULUS = 73
COVER = (0, 1, 3, 7, 15, 31, 36, 54, 63)


def _build_cover_offsets() -> np.ndarray:
    """Return, for each pair of remainders, the smallest offset that moves both into the cover."""
    in_cover = np.isin(
        np.add.outer(np.arange(MODULUS), np.arange(MODULUS)) % MODULUS, COVER
    )
    return (in_cover[:, None] & in_cover[None]).argmax(axis=2)


_COVER_OFFSETS = _build_cover_offsets()
_COVER_INDEX = np.searchsorted(COVER, np.arange(MODULUS))


def _prefix_doubling_ranks(windows: np.ndarray) -> list[np.ndarray]:
    """Rank the sampled suffixes by their first 1, 2, 4, 8, ... windows until all ranks are unique.

    The position one window after a sample is also sampled, so a prefix can be ranked from the ranks of its two halves.
    """
    levels = [
        np.unique(windows.view(f"V{windows[0].nbytes}").ravel(), return_inverse=True)[1]
    ]
    while (ranks := levels[-1]).max() < len(ranks) - 1:
        second_half_ranks = np.roll(ranks, -len(COVER) << len(levels) - 1)
        levels.append(
            np.unique(ranks * len(ranks) + second_half_ranks, return_inverse=True)[1]
        )
    return levels


class RangeMinimumTable:
    """Sparse table for range minimum queries. Row k holds the minimum of the `2 ** k` values starting at each index."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            prev_row = self._table[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of `values[start:stop]` for each range. Ranges must be non-empty."""
        levels = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, stops - (1 << levels)]
        )


class LongestCommonExtension:
    """Index for the longest common prefix (LCP) length of two suffixes of a sequence. Symbols must be non-negative."""

    def __init__(self, symbols: np.ndarray):
        num_periods = len(symbols) // MODULUS + 2
        # Pad with unique negative sentinels so that every comparison stops at the end of the sequence at the latest.
        padding = -1 - np.arange((num_periods + 1) * MODULUS - len(symbols))
        self._symbols = np.concatenate([symbols, padding], dtype=np.int32)
        samples = np.add.outer(np.arange(num_periods) * MODULUS, COVER).ravel()
        *levels, self._ranks = _prefix_doubling_ranks(
            sliding_window_view(self._symbols, MODULUS)[samples]
        )

        order = np.argsort(self._ranks)
        lower, upper = order[:-1], order[1:]
        for level, ranks in reversed(list(enumerate(levels))):
            advance = (ranks[lower] == ranks[upper]) * (len(COVER) << level)
            lower, upper = lower + advance, upper + advance
        tail_lcp = self._compare(
            samples[lower], samples[upper], np.full(len(lower), MODULUS)
        )
        self._neighbour_lengths = RangeMinimumTable(
            (samples[lower] - samples[order[:-1]] + tail_lcp).astype(np.int32)
        )

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions. The end of the sequence is a valid position."""
        offsets = _COVER_OFFSETS[first % MODULUS, second % MODULUS]
        lengths = self._compare(first, second, offsets)
        matched = np.flatnonzero(lengths == offsets)
        rank_a, rank_b = (
            self._rank_at(positions[matched] + offsets[matched])
            for positions in (first, second)
        )
        lengths[matched] += self._neighbour_lengths.between(
            np.minimum(rank_a, rank_b), np.maximum(rank_a, rank_b)
        )
        return lengths

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(positions, MODULUS)
        return self._ranks[periods * len(COVER) + _COVER_INDEX[remainders]]

    def _compare(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compare each pair of suffixes symbol by symbol and return its match length, capped at its limit."""
        lengths = np.zeros(len(first), np.int64)
        active = np.flatnonzero(limits)
        step = 0
        while len(active):
            active = active[
                self._symbols[first[active] + step]
                == self._symbols[second[active] + step]
            ]
            step += 1
            lengths[active] = step
            active = active[limits[active] > step]
        return lengths
