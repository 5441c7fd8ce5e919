"""Scaled forward-backward algorithm for first-order Markov chains, vectorized over a batch of sequences."""

from itertools import pairwise

import numpy as np

from carelake.llm.words import lengths_to_offsets, positions_in_segments


class Lattice:
    """Sequences packed in time-major order, longest first, so each time step of the batch is one matrix product.

    `cells[i]` is the packed row index of item `i` of the concatenated sequences. Potentials and results have one
    packed row per item and one column per state.
    """

    def __init__(self, lengths: np.ndarray):
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        self.cells = step_offsets[positions_in_segments(lengths)] + np.repeat(
            ranks, lengths
        )
        self._steps = list(pairwise(step_offsets.tolist()))

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder values from concatenated sequence order into the packed time-major order."""
        packed = np.empty_like(values)
        packed[self.cells] = values
        return packed

    def forward(
        self, initial_probs: np.ndarray, transitions: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state probabilities and the scaling factor that normalizes each row to sum to 1.

        The product of a sequence's scaling factors is its total weight over all state paths.
        """
        filtered = np.empty_like(potentials)
        scales = np.empty((len(potentials), 1), potentials.dtype)
        transitions = transitions.astype(potentials.dtype)
        ones = np.ones((len(initial_probs), 1), potentials.dtype)
        prev_alpha = None
        for start, end in self._steps:
            alpha = filtered[start:end]
            if prev_alpha is None:
                alpha[:] = initial_probs
            else:
                np.dot(prev_alpha[: end - start], transitions, out=alpha)
            alpha *= potentials[start:end]
            alpha /= np.dot(alpha, ones, out=scales[start:end])
            prev_alpha = alpha
        return filtered, scales[:, 0]

    def forward_backward(
        self, initial_probs: np.ndarray, transitions: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior state probabilities and the expected transition counts.

        `potentials` is used as a scratch buffer and overwritten in place.
        """
        posteriors, scales = self.forward(initial_probs, transitions, potentials)
        potentials /= scales[:, None]
        transitions_t = np.ascontiguousarray(transitions.T, potentials.dtype)
        transition_sums = np.zeros(transitions.shape)
        for (start, end), (prev_start, _) in pairwise(reversed(self._steps)):
            next_weights = potentials[start:end]
            prev_rows = slice(prev_start, prev_start + end - start)
            alpha = posteriors[prev_rows]
            weights = potentials[prev_rows]
            transition_sums += np.dot(alpha.T, next_weights)
            beta = np.dot(next_weights, transitions_t)
            alpha *= beta
            weights *= beta
        return posteriors, transition_sums * transitions
