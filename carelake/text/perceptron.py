"""An averaged structured perceptron for sequence tagging, with training distributed across partitions.

In each epoch, every shard starts from the same weights and makes one pass over its examples, updating on errors.
An aggregation then averages the shards' weight deltas (iterative parameter mixing; McDonald, Hall and Mann, 2010).
The final model averages the weights over all steps, which makes it robust to label noise.

A tag may be `UNKNOWN`. The best path consistent with the known tags is then used as the gold path (Fernandes and
Brefeld, 2011), so the unlabelled tokens of a partially annotated text provide no supervision.

Examples are shuffled once, and each shard is stored as one compressed row. A task processes many shards, trains
several of them in lockstep, and pre-aggregates their deltas before emitting them.

After that, only fixed-size weight arrays are transferred. Deltas are integers, so their sums don't depend on the
order of addition, and training is deterministic regardless of the file layout and the number of executors.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.batches import serialize_batch, deserialize_batch
from carelake.runtime import materialize, register_pickle_by_value, short_lived_shuffles
from carelake.text.viterbi import best_paths

log = logging.getLogger(__name__)

UNKNOWN = -1

# Fixed-point scale: mean deltas are rounded to multiples of 1 / _RESOLUTION.
_RESOLUTION = 1024
_SHARDS_PER_TASK = 256
# Shards trained in lockstep each need a copy of the weights. These limits cap the memory for copies and features.
_WEIGHT_BYTES_AT_ONCE = 2**27
_TOKENS_AT_ONCE = 300_000
# Deltas are aggregated across tasks in ranges of this many weights.
_CELLS_PER_RANGE = 2**18
# NumPy gathers 32-byte rows much faster than longer ones.
_TAGS_PER_BLOCK = 8

# Maps a batch of stored examples and their token counts to a feature matrix with one row per token.
FeatureReader = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def _sum_feature_weights(
    weights: np.ndarray, features: np.ndarray, row_offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows of `weights` indexed by each token's features, offset by the token's entry in `row_offsets`."""
    # The trailing feature columns are sparse, so skip tokens that have none. The split point only affects performance.
    num_dense = len(
        np.trim_zeros(
            4 * np.count_nonzero(features[::37], axis=0) > len(features[::37]), "b"
        )
    )
    scores = np.zeros((len(features), weights.shape[1]), weights.dtype)
    for column in features.T[:num_dense]:
        scores += weights.take(column + row_offsets, axis=0)
    token_indices = np.flatnonzero(np.bitwise_or.reduce(features.T[num_dense:]))
    subset_scores = scores.take(token_indices, axis=0)
    for column in (
        features.T[num_dense:].take(token_indices, axis=1) + row_offsets[token_indices]
    ):
        subset_scores += weights.take(column, axis=0)
    scores[token_indices] = subset_scores
    return scores


@dataclass(frozen=True)
class SequenceModel:
    """A linear-chain model. `weights` has one column per tag, and one row per feature, then one per previous tag."""

    weights: np.ndarray
    allowed: np.ndarray
    """Mask of the allowed transitions from one tag (row) to the next (column)."""

    def token_scores(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for each tag. `features` has one row of feature indices per token."""
        blocks = np.hsplit(
            self.weights, range(_TAGS_PER_BLOCK, len(self.allowed), _TAGS_PER_BLOCK)
        )
        row_offsets = np.zeros(len(features), np.int64)
        return np.hstack(
            [
                _sum_feature_weights(np.ascontiguousarray(block), features, row_offsets)
                for block in blocks
            ]
        )

    def transitions(self) -> np.ndarray:
        """Return the transition scores from one tag (row) to the next (column)."""
        return np.where(self.allowed, self.weights[-len(self.allowed) :], -np.inf)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the highest-scoring valid tags for sequences of the given lengths, using Viterbi decoding."""
        return best_paths(self.token_scores(features), lengths, self.transitions())


class _EpochRandomStream:
    """The random stream for one epoch. Every shard reads it from the start, so each task generates it only once."""

    def __init__(self, seed: Sequence[int], dropout: float):
        self._seed = seed
        self._dropout = dropout
        self._kept = np.zeros((0, 0), bool)

    def order(self, examples: int) -> tuple[np.ndarray, int]:
        """Return a random permutation of `examples` indices and the number of stream values it consumes."""
        rng = np.random.default_rng(self._seed)
        replay_rng = np.random.default_rng(self._seed)
        permutation = rng.permutation(examples)
        next_value = rng.random()
        offset = 0
        while not len(
            matches := np.flatnonzero(replay_rng.random(examples) == next_value)
        ):
            offset += examples
        return permutation, offset + matches[0]

    def kept(self, offset: int, num_tokens: int, width: int) -> np.ndarray:
        """Return the dropout keep mask, with one column per token, reading the stream from `offset`."""
        start, shift = divmod(offset, width)
        if self._kept.shape[1] < start + num_tokens:
            stream = np.random.default_rng(self._seed).random(
                ((start + num_tokens) * 5 // 4 + 1) * width
            )
            mask = (stream >= self._dropout).reshape(-1, width).T
            self._kept = np.ascontiguousarray(np.vstack([mask[:, :-1], mask[:, 1:]]))
        return self._kept[shift : shift + width, start : start + num_tokens]


@dataclass(frozen=True)
class Perceptron:
    """Perceptron trainer. Weights are updated unless the gold path wins by `margin` per mistagged token.

    Every step masks a fraction of the features (`dropout`), so that the model cannot rely on memorised words.
    Feature 0 is the padding index that replaces masked features, and has no weight.
    """

    epochs: int = 10
    shard_tokens: int = 25_000
    sequences_per_step: int = 16
    margin: float = 20.0
    dropout: float = 0.25
    seed: int = 0

    def one_pass(
        self,
        shared: Broadcast,
        epoch: int,
        feature_reader: FeatureReader,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Train a task's shards for one epoch. Yield their summed `final` and step-averaged `mean` deltas per range.

        `shared` broadcasts the fields of the `SequenceModel` that every shard starts from.
        """
        start = SequenceModel(*shared.value)
        group_size = max(
            1,
            min(
                _WEIGHT_BYTES_AT_ONCE // start.weights.nbytes,
                _TOKENS_AT_ONCE // self.shard_tokens,
            ),
        )
        delta_sums = np.zeros((2, start.weights.size), np.int64)
        copies = None
        random_stream = _EpochRandomStream([self.seed, epoch], self.dropout)
        for group in batched(
            (shard for batch in batches for shard in batch["examples"]), group_size
        ):
            # An unpickled dtype equals NumPy's own but is a different object, which makes `np.add.at` take a slow path.
            copies = (
                np.tile(start.weights, (len(group), 1, 1)).view(np.float32)
                if copies is None
                else copies
            )
            shard_steps = (
                self._steps(deserialize_batch(shard), random_stream, feature_reader)
                for shard in group
            )
            indices, *deltas = self._changes(start, copies, list(shard_steps))
            for total, delta in zip(delta_sums, deltas):
                np.add.at(total, indices, delta)
        for range_start in range(0, start.weights.size, _CELLS_PER_RANGE):
            yield _encode_weight_deltas(
                range_start,
                *delta_sums[:, range_start : range_start + _CELLS_PER_RANGE],
            )

    def _steps(
        self,
        shard: pa.RecordBatch,
        stream: _EpochRandomStream,
        feature_reader: FeatureReader,
    ) -> list[tuple]:
        """Shuffle a shard and split it into mini-batches of (features with one column per token, tags, lengths)."""
        permutation, stream_offset = stream.order(len(shard))
        shuffled = shard.take(permutation)
        tags = shuffled["tags"].flatten().to_numpy()
        lengths = shuffled["tags"].value_lengths().to_numpy()
        features = feature_reader(shuffled, lengths)
        masked = features.T * stream.kept(stream_offset, *features.shape)
        splits = np.arange(
            self.sequences_per_step, len(lengths), self.sequences_per_step
        )
        token_splits = np.cumsum(lengths)[splits - 1]
        return list(
            zip(
                np.split(masked, token_splits, axis=1),
                np.split(tags, token_splits),
                np.split(lengths, splits),
            )
        )

    def _changes(
        self, start: SequenceModel, weights: np.ndarray, shards: Sequence[list]
    ) -> tuple[np.ndarray, ...]:
        """Train the shards in lockstep. Return the index, final delta and mean delta of each weight a shard updates.

        `weights` holds one copy of the initial weights per shard, and is restored before returning.
        """
        step_counts = np.array([len(steps) for steps in shards])
        updates = []
        for step in range(step_counts.max()):
            active = np.flatnonzero(step_counts > step)
            features, tags, lengths = zip(*(shards[shard][step] for shard in active))
            shard_ids = np.repeat(active, [len(part) for part in lengths])
            examples = (
                np.hstack(features).T,
                np.concatenate(tags),
                np.concatenate(lengths),
            )
            updates += [
                (*update, step)
                for update in self._correct(
                    weights, start.allowed, shard_ids, *examples
                )
            ]
        updated, deltas, steps = zip(*updates)
        deltas, steps = (
            np.repeat(values, [len(indices) for indices in updated])
            for values in (deltas, steps)
        )
        indices, inverse = np.unique(np.concatenate(updated), return_inverse=True)
        final = np.bincount(inverse, deltas)
        step_weighted = np.bincount(inverse, deltas * steps)
        mean = np.rint(
            _RESOLUTION
            * (final - step_weighted / step_counts[indices // start.weights.size])
        )
        weights.ravel()[indices] = start.weights.take(indices % start.weights.size)
        weights[:, -len(start.allowed) :] = start.weights[-len(start.allowed) :]
        return (
            indices % start.weights.size,
            final.astype(np.int64),
            mean.astype(np.int64),
        )

    def _correct(
        self,
        weights: np.ndarray,
        allowed: np.ndarray,
        shard_ids: np.ndarray,
        features: np.ndarray,
        right: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Update each shard's `weights` in place: +1 for the gold tags (`right`) and -1 for the predicted tags.

        Yield the updated flat indices with their delta, excluding transitions on which both paths agree.
        """
        _, num_rows, tag_count = weights.shape
        row_offsets = np.repeat(shard_ids * num_rows, lengths)
        transitions = np.where(allowed, weights[:, -tag_count:], -np.inf)
        scores = _sum_feature_weights(
            weights.reshape(-1, tag_count), features, row_offsets
        )
        # One row per gold tag. The last row is for `UNKNOWN`, which is compatible with every tag.
        mismatch = np.vstack(
            [~np.eye(tag_count, dtype=bool), np.zeros(tag_count, bool)]
        )
        predicted = best_paths(
            scores + (self.margin * mismatch).take(right, axis=0),
            lengths,
            transitions,
            shard_ids,
        )
        if len(unknown := np.flatnonzero(right == UNKNOWN)):
            is_partial = (
                np.bincount(
                    np.searchsorted(np.cumsum(lengths), unknown, "right"),
                    minlength=len(lengths),
                )
                > 0
            )
            token_indices = np.flatnonzero(np.repeat(is_partial, lengths))
            right = right.copy()
            constrained = scores[token_indices] + np.where(mismatch, -np.inf, 0).take(
                right[token_indices], axis=0
            )
            right[token_indices] = best_paths(
                constrained, lengths[is_partial], transitions, shard_ids[is_partial]
            )

        errors = np.flatnonzero(predicted != right)
        paths = np.stack([right, predicted])
        previous_tags = np.roll(paths, 1, axis=1)
        error_features = features[errors]
        previous_tags[:, np.cumsum(lengths) - lengths] = 0
        transition_indices = (
            row_offsets + num_rows - tag_count + previous_tags
        ) * tag_count + paths
        for tags, path_transitions, delta in zip(paths, transition_indices, (1, -1)):
            indices = (
                (error_features + row_offsets[errors, None]) * tag_count
                + tags[errors, None]
            )[error_features > 0]
            np.add.at(
                weights.ravel(), np.append(indices, path_transitions), np.float32(delta)
            )
            yield np.append(
                indices,
                path_transitions[transition_indices[0] != transition_indices[1]],
            ), delta


def _encode_weight_deltas(
    first: int, final: np.ndarray, mean: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "first": [first],
            "changes": [
                serialize_batch(pa.record_batch({"final": final, "mean": mean}))
            ],
        }
    )


def _decode_weight_deltas(value: pa.BinaryScalar) -> np.ndarray:
    return np.stack([column.to_numpy() for column in deserialize_batch(value).columns])


def _sum_weight_deltas(rows: pa.Table) -> pa.Table:
    return pa.table(
        _encode_weight_deltas(
            rows["first"][0].as_py(), *sum(map(_decode_weight_deltas, rows["changes"]))
        )
    )


def _deduplicate_examples(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Drop consecutive examples with the same `draw` and `check` hashes, keeping the first."""
    draws = examples["draw"].to_numpy()
    checks = examples["check"].to_numpy()
    return examples.filter(
        np.append(True, (draws[1:] != draws[:-1]) | (checks[1:] != checks[:-1]))
    )


def _build_shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard with its deduplicated, serialised `examples`. The input must be sorted."""
    chunks = (
        _deduplicate_examples(batch.slice(offset, count))
        for batch in batches
        for offset, count in zip(
            *np.unique(
                batch["shard"].to_numpy(), return_index=True, return_counts=True
            )[1:]
        )
    )
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        examples = _deduplicate_examples(
            pa.concat_batches(list(shard_chunks))
        ).drop_columns(["shard", "draw", "check"])
        yield pa.record_batch({"examples": [serialize_batch(examples)]})


def _shard_examples(
    sequences: DataFrame, stored_columns: Sequence[str], num_shards: int
) -> DataFrame:
    """Shard and checkpoint the examples' `tags` and `stored_columns`, ordered deterministically by content hash."""
    # Deduplicate examples so that a frequently repeated text neither skews a shard nor dominates training.
    # Duplicates are identified by two hashes, 128 bits in total.
    hashes = F.xxhash64("features", "tags").alias("draw"), F.xxhash64(
        "tags", "features"
    ).alias("check")
    hashed_df = sequences.select(*hashes, "tags", *stored_columns).withColumn(
        "shard", F.pmod(F.hash("draw"), F.lit(num_shards))
    )
    parallelism = sequences.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_shards, parallelism * -(-num_shards // (parallelism * _SHARDS_PER_TASK))
    )
    sorted_df = hashed_df.repartitionById(
        num_tasks, F.col("shard") % num_tasks
    ).sortWithinPartitions("shard", "draw", "check")
    with short_lived_shuffles(sequences.sparkSession):
        return materialize(sorted_df.mapInArrow(_build_shard_rows, "examples binary"))


def _read_feature_matrix(examples: pa.RecordBatch, lengths: np.ndarray) -> np.ndarray:
    return examples["features"].flatten().to_numpy().reshape(lengths.sum(), -1)


def fit_sequence_model(
    sequences: DataFrame,
    feature_count: int,
    allowed: np.ndarray,
    learner: Perceptron,
    num_tokens: int | None = None,
    stored_columns: Sequence[str] = ("features",),
    feature_reader: FeatureReader = _read_feature_matrix,
) -> SequenceModel:
    """Fit a model on the integer array columns `features` (flattened, a fixed number per token) and `tags`.

    Passing the total `num_tokens` saves a pass over the data. If `feature_reader` can rebuild the features from
    smaller columns, list those in `stored_columns`; the features themselves are then never written to disk.
    """
    if num_tokens is None:
        num_tokens = sequences.select(F.sum(F.size("tags"))).first()[0] or 0
    num_shards = max(1, -(-num_tokens // learner.shard_tokens))
    shards_df = _shard_examples(sequences, stored_columns, num_shards)
    delta_schema = "first long, changes binary"

    model = SequenceModel(
        np.zeros((feature_count + len(allowed), len(allowed)), np.float32), allowed
    )
    weights = model.weights.ravel()
    weight_sums = np.zeros(model.weights.size)
    for epoch in range(learner.epochs):
        model_broadcast = sequences.sparkSession.sparkContext.broadcast(
            (model.weights, allowed)
        )
        deltas_df = shards_df.mapInArrow(
            partial(learner.one_pass, model_broadcast, epoch, feature_reader),
            delta_schema,
        )
        with short_lived_shuffles(sequences.sparkSession):
            aggregated = (
                deltas_df.groupBy("first")
                .applyInArrow(_sum_weight_deltas, delta_schema)
                .toArrow()
            )
        model_broadcast.destroy()
        final, mean = delta_sums = np.zeros((2, weights.size), np.int64)
        for range_start, payload in zip(
            aggregated["first"].to_pylist(), aggregated["changes"]
        ):
            delta_sums[:, range_start : range_start + _CELLS_PER_RANGE] = (
                _decode_weight_deltas(payload)
            )
        weight_sums += weights
        weight_sums += mean / (_RESOLUTION * num_shards)
        weights += final / num_shards
        log.info(
            "Epoch %d changed %d weights in %d shards",
            epoch + 1,
            np.count_nonzero(final | mean),
            num_shards,
        )
    return SequenceModel(
        (weight_sums / learner.epochs).astype(np.float32).reshape(model.weights.shape),
        allowed,
    )


register_pickle_by_value(__name__)
