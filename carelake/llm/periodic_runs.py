"""Detect and collapse consecutively repeated word sequences, as found in spam and looping generator output.

In a run of period q, each word equals the word q positions later, over a span whose minimum length grows with q. A grid
of probes spaced by that length is guaranteed to hit the run, and the grids for all periods total about n log n probes.
Forward and backward longest common extension (LCE) queries from a probe give the run's boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.extensions import LongestCommonExtension
from carelake.llm.frames import map_text_blocks
from carelake.llm.words import (
    Words,
    iter_bounded_slices,
    positions_in_segments,
    split_words,
)

_RUN_FIELDS = ["start", "length", "period"]
_RESULTS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_PROBES_AT_ONCE = 2**18


@dataclass(frozen=True)
class RunFinder:
    """Find and collapse periodic runs in a block of texts."""

    min_length: int
    min_repeats: int

    def __call__(self, texts: pa.Array) -> list:
        words = split_words(texts)
        starts, lengths, periods = self._runs(words)
        run_offsets = np.searchsorted(starts, words.offsets)
        text_starts = np.repeat(words.offsets[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [starts - text_starts, lengths, periods], _RUN_FIELDS
        )

        size = len(words.codes) + 1
        coverage_deltas = np.bincount(starts + periods, minlength=size) - np.bincount(
            starts + lengths, minlength=size
        )
        retained = words.where(np.cumsum(coverage_deltas)[:-1] == 0)
        word_lists = pa.ListArray.from_arrays(
            retained.offsets, retained.distinct.cast(pa.string()).take(retained.codes)
        )
        return [
            words.lengths,
            pa.ListArray.from_arrays(run_offsets, runs),
            pc.binary_join(word_lists, " "),
        ]

    def _spacing(self, periods: np.ndarray) -> np.ndarray:
        """Return the probe spacing: the number of consecutive words that must match the word one period later."""
        return np.maximum(self.min_length, self.min_repeats * periods) - periods

    def _probes(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe positions and periods for all texts in batches of bounded size."""
        max_periods = lengths // self.min_repeats
        periods = positions_in_segments(max_periods) + 1
        spacings, starts = self._spacing(periods), np.repeat(starts, max_periods)
        counts = (np.repeat(lengths, max_periods) - periods) // spacings
        for batch in iter_bounded_slices(counts, _PROBES_AT_ONCE):
            start, spacing, period = (
                np.repeat(values[batch], counts[batch])
                for values in (starts, spacings, periods)
            )
            yield start + (
                positions_in_segments(counts[batch]) + 1
            ) * spacing - 1, period

    def _runs(self, words: Words) -> np.ndarray:
        """Return a 3 x n array of run starts (word offsets in the block), lengths and periods, in text order."""
        text_indices = np.arange(len(words.lengths))
        # Terminate each text with a unique sentinel so that all texts can share one index.
        symbols = np.insert(
            words.codes, words.offsets[1:], len(words.distinct) + text_indices
        )
        text_starts = words.offsets[:-1] + text_indices
        forward_lce = LongestCommonExtension(symbols)
        backward_lce = LongestCommonExtension(symbols[::-1])

        run_batches = [np.empty((3, 0), np.int64)]
        for probes, periods in self._probes(text_starts, words.lengths):
            hits = np.flatnonzero(symbols[probes] == symbols[probes + periods])
            probes, periods = probes[hits], periods[hits]
            forward_lens = forward_lce.lengths(probes, probes + periods)
            backward_lens = backward_lce.lengths(
                len(symbols) - probes, len(symbols) - probes - periods
            )
            # Emit each run only from the first probe inside it.
            spacings = self._spacing(periods)
            should_emit = (backward_lens + forward_lens >= spacings) & (
                backward_lens < spacings
            )
            run_batches.append(
                np.stack(
                    [
                        probes - backward_lens,
                        backward_lens + forward_lens + periods,
                        periods,
                    ]
                )[:, should_emit]
            )

        # Deduplicate runs found again at multiples of their period. The smallest period was probed first, so it is kept.
        runs = np.concatenate(run_batches, axis=1)
        runs = runs[
            :, np.unique(runs[0] * len(symbols) + runs[1], return_index=True)[1]
        ]
        runs[0] -= np.searchsorted(text_starts, runs[0], "right") - 1
        return np.ascontiguousarray(runs[:, np.lexsort([runs[2], runs[0]])])


def find_periodic_runs(
    docs: DataFrame,
    text_column: str = "text",
    min_length: int = 6,
    min_repeats: int = 4,
) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` columns computed over each full text, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of at least `min_length` words
    in which its smallest period repeats at least `min_repeats` times. Runs may overlap or nest. Each has a `start`
    (0-based word index), `length` and `period`; they are sorted by start, then period. `collapsed` drops every word
    that falls after the first period of any run and joins the remaining words with single spaces.

    A null, empty or blank text has no words, no runs and an empty `collapsed`. Duplicate rows are processed
    independently, empty input gives empty output, and existing columns with the output names are replaced. Takes
    O(n log n) time for n words.
    """
    if min_repeats < 2:
        raise ValueError("A run must hold its period at least twice")
    return map_text_blocks(
        docs, text_column, RunFinder(min_length, min_repeats), _RESULTS
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)
