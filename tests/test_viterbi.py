"""Verify that decoding only the ambiguous spans gives the same paths as full Viterbi decoding."""

import numpy as np
import pytest

from carelake.text import viterbi
from carelake.text.entities import build_transition_mask
from carelake.text.viterbi import best_paths


def _reference_viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    best_scores = np.where(np.arange(len(transitions)) == 0, 0, -np.inf)
    backpointers = []
    for emission_scores in scores:
        candidate_scores = best_scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        best_scores = candidate_scores.max(axis=0) + emission_scores
    path = [best_scores.argmax()]
    for prev_tags in reversed(backpointers):
        path.append(prev_tags[path[-1]])
    return path[::-1][1:]


@pytest.fixture
def stretches(monkeypatch) -> list[int]:
    """Record the length of every span passed to the Viterbi recursion."""
    original_decode = viterbi._decoded
    span_lengths = []
    monkeypatch.setattr(
        viterbi,
        "_decoded",
        lambda *args: span_lengths.extend(args[1]) or original_decode(*args),
    )
    return span_lengths


@pytest.mark.parametrize("lead", [0, 3, 6, 9, 50])
@pytest.mark.parametrize(
    "allowed",
    [build_transition_mask(0), build_transition_mask(2), np.tri(3, dtype=bool).T],
)
def test_paths_and_tie_breaking_match_full_viterbi(lead, allowed):
    rng = np.random.default_rng(lead)
    lengths = rng.integers(0, 40, 200)
    scores = rng.integers(-4, 5, (lengths.sum(), len(allowed))).astype(np.float32)
    scores[:, 0] += lead
    scores[:, -1] += 30 * (rng.random(len(scores)) < 0.1)
    transition_matrices = np.where(
        allowed, rng.integers(-2, 3, (len(lengths), *allowed.shape)), -np.inf
    )
    sequences = np.split(scores, np.cumsum(lengths)[:-1])
    for transitions in (transition_matrices, transition_matrices[0]):
        expected_paths = map(
            _reference_viterbi_decode,
            sequences,
            np.broadcast_to(transitions, transition_matrices.shape),
        )
        assert best_paths(scores, lengths, transitions).tolist() == [
            tag for path in expected_paths for tag in path
        ]
    assert (
        best_paths(scores[:0], np.array([0, 0]), transition_matrices[0]).tolist() == []
    )


def test_decoding_steps_depend_on_longest_entity_not_text_length(stretches):
    tags = np.tile([0] * 98 + [1, 2], 1000)
    transitions = np.where(build_transition_mask(1), 0, -np.inf)
    assert np.array_equal(
        best_paths(np.eye(3)[tags], np.array([len(tags)]), transitions), tags
    )
    assert stretches == [3] * 1000


def test_partially_annotated_text_skips_tokens_with_known_outside_tag(stretches):
    scores = np.tile([0, -np.inf, -np.inf], (500, 1))
    scores[100:102], scores[300] = [[0, 2, 0], [0, 0, 2]], [-np.inf, 0, -np.inf]
    predicted_tags = best_paths(
        scores, np.array([500]), np.where(build_transition_mask(1), 0, -np.inf)
    )
    assert {
        position: predicted_tags[position]
        for position in np.flatnonzero(predicted_tags)
    } == {100: 1, 101: 2, 300: 1}
    assert stretches == [3, 2]
