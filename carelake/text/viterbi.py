"""Batched Viterbi decoding of tag sequences."""

import numpy as np

from carelake.runtime import register_pickle_by_value


def best_paths(
    scores: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    owners: np.ndarray | None = None,
) -> np.ndarray:
    """Return each token's tag on the Viterbi path of its sequence. Ties are broken in favour of the lower tag.

    `scores` has one row per token of the concatenated sequences and one column per tag. `transitions[a, b]` is the
    score of tag b following tag a, and every sequence starts as if preceded by tag 0. `transitions` may also be a stack
    of transition matrices: one per sequence by default, or selected by the per-sequence indices in `owners`.

    Most tokens are *anchors*: when followed by tag 0 or the end of the sequence, their best tag is 0 regardless of the
    previous tag. Only the segments between anchors are decoded. Each includes the preceding anchor, whose other tags
    are scored with an upper bound over all predecessors. If tag 0 still wins there, the best path passes through it;
    otherwise the segment is extended and decoded again. The result is therefore exact, and the number of steps is the
    length of the longest segment rather than the longest text.
    """
    tables = transitions.reshape(-1, *transitions.shape[-2:]).astype(
        np.float64, copy=False
    )
    owners = np.repeat(
        np.arange(len(lengths)) * (transitions.ndim > 2) if owners is None else owners,
        lengths,
    )
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[0] = is_boundary[np.cumsum(lengths)] = True
    tags, pending = np.zeros(len(scores), np.int64), np.ones(len(scores), bool)
    if not np.isfinite(tables[:, :, 0]).all():
        is_anchor, max_gains = ~pending, tables[:, 0]
    else:
        max_gains = (tables - tables[:, :, :1]).max(axis=1)
        is_anchor = _is_outside_tag_dominant(
            scores,
            (max_gains + np.maximum(tables[:, :, 0] - tables[:, :1, 0], 0)).take(
                owners, axis=0
            ),
        )
    while True:
        is_left_anchor = is_anchor & np.append(~is_anchor[1:], False) & ~is_boundary[1:]
        token_idx = np.flatnonzero(~is_anchor | is_left_anchor)
        starts = np.flatnonzero(is_left_anchor[token_idx] | is_boundary[token_idx])
        sizes = np.diff(starts, append=len(token_idx))
        needs_decoding = np.logical_or.reduceat(pending[token_idx], starts)
        token_idx, sizes = (
            token_idx[np.repeat(needs_decoding, sizes)],
            sizes[needs_decoding],
        )
        starts, ends = np.cumsum(sizes) - sizes, np.cumsum(sizes) - 1
        emissions = scores.take(token_idx, axis=0).astype(np.float64, copy=False)
        table_idx = owners[token_idx[starts]]
        emissions[starts] += np.where(
            is_left_anchor[token_idx[starts], None],
            max_gains[table_idx],
            tables[table_idx, 0],
        )
        emissions[ends] += np.where(
            is_boundary[token_idx[ends] + 1, None], 0, tables[table_idx, :, 0]
        )
        tags[token_idx] = _decoded(emissions, sizes, tables, table_idx)
        pending = is_anchor & (tags != 0)
        if not pending.any():
            return tags
        for start, size in zip(
            *(
                values[pending[token_idx[starts]]].tolist()
                for values in (token_idx[starts], sizes)
            )
        ):
            is_anchor[max(0, start - size) : start + 1] = False


def _is_outside_tag_dominant(scores: np.ndarray, max_gains: np.ndarray) -> np.ndarray:
    """Return whether tag 0 is allowed and scores at least as high as every other tag plus its `max_gains`."""
    best_other = np.full(len(scores), np.finfo(np.float64).min)
    for tag_scores in (scores + max_gains).T[1:]:
        np.maximum(best_other, tag_scores, out=best_other)
    return scores[:, 0] >= best_other


def _decoded(
    scores: np.ndarray, lengths: np.ndarray, tables: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """Decode all segments in one batch. Segment `i` uses transitions `tables[owners[i]]` and may start with any tag."""
    order = np.argsort(-lengths, kind="stable")
    tag_count = tables.shape[-1]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts = np.cumsum(batch_sizes) - batch_sizes
    steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    # Use one row per tag with the tokens in time-major order, so each step operates on contiguous memory.
    token_idx = (np.cumsum(lengths) - lengths)[order][
        np.arange(len(steps)) - starts[steps]
    ] + steps
    trellis = scores.take(token_idx, axis=0).T.copy()
    transitions = tables.transpose(1, 2, 0)
    transitions = (
        transitions if len(tables) == 1 else transitions.take(owners[order], axis=2)
    )
    step_spans = list(zip(starts.tolist(), batch_sizes.tolist()))
    best = trellis
    for start, count in step_spans[1:]:
        candidates = best[:, None, :count] + transitions[:, :, :count]
        best = trellis[:, start : start + count]
        best += np.maximum.reduce(candidates)

    # Backpointers are only needed along the best path, so compute them while backtracking instead of storing them.
    trellis = trellis.T.copy()
    incoming = tables.swapaxes(1, 2).reshape(-1, tag_count)
    table_offsets = owners[order] * tag_count
    packed_tags = np.empty(len(scores), np.int64)
    tags = np.empty(len(scores), np.int64)
    next_scores = incoming[:0]
    for start, count in reversed(step_spans):
        rows = trellis[start : start + count]
        continuing_rows = trellis[start : start + len(next_scores)]
        continuing_rows += next_scores
        next_scores = incoming.take(
            rows.argmax(1, packed_tags[start : start + count]) + table_offsets[:count],
            axis=0,
        )
    tags[token_idx] = packed_tags
    return tags


register_pickle_by_value(__name__)
