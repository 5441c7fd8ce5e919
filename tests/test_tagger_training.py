"""Tests for checkpoint and shuffle usage in tagger training. All sentences and names are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.sources.tables import create_small_dataframe
from carelake.text import perceptron
from carelake.text.entities import EntityTagger, build_transition_mask
from carelake.text.perceptron import (
    UNKNOWN,
    Perceptron,
    SequenceModel,
    fit_sequence_model,
)
from carelake.text.token_features import Tokens, excerpt_features
from carelake.text.viterbi import best_paths

ANNOTATED_TEXT_SCHEMA = (
    "text string, marks array<struct<start: int, length: int, label: string>>"
)
TOKENS_PER_TEXT = 40


def _make_annotated_texts(spark, num_texts: int, seed: int):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioklmnrst", k=6)) for _ in range(50)]
    texts = [
        " ".join(rng.choices(words, k=TOKENS_PER_TEXT)).capitalize()
        for _ in range(num_texts)
    ]
    return create_small_dataframe(
        spark, [(text, [(1, 6, "PERSON")]) for text in texts], ANNOTATED_TEXT_SCHEMA
    )


def _measure_training_storage_bytes(spark, texts_df, hints=None) -> int:
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))

    dataframe_cls, file_sizes = type(texts_df), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        files_before = list_checkpoint_files()
        checkpointed_df = original_checkpoint(df)
        file_sizes.extend(
            path.stat().st_size for path in list_checkpoint_files() - files_before
        )
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
        EntityTagger.train(texts_df, learner=Perceptron(epochs=1), hints=hints)
    return sum(file_sizes)


def test_training_checkpoints_under_30_bytes_per_token(spark):
    assert (
        0
        < _measure_training_storage_bytes(spark, _make_annotated_texts(spark, 1000, 1))
        < 30 * 1000 * TOKENS_PER_TEXT
    )


def test_excerpt_features_match_full_text_features():
    long_text = [
        f" {word}"
        for word in "Dr Halvo met us , and Halvo left Quelt ; so HALVO is not in Quelt".split()
    ]
    tokens = Tokens.of(pa.array([long_text, [], ["Halvo"], ["in", "\nQuelt"]]))
    common_words = pa.array(["in", "so"])
    boundaries = np.union1d(tokens.offsets, [1, 6, 12])
    excerpts = pa.record_batch(tokens.excerpts(common_words, boundaries))
    features = tokens.features(common_words)
    assert (
        np.array_equal(excerpt_features(excerpts, np.diff(boundaries)), features)
        and features[:, -1].any()
    )
    for i, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
        single_excerpt_features = excerpt_features(
            excerpts.slice(i, 1), np.array([stop - start])
        )
        assert np.array_equal(single_excerpt_features, features[start:stop])


def test_partially_annotated_texts_checkpoint_under_30_bytes_per_token(spark):
    checkpoint_bytes = _measure_training_storage_bytes(
        spark,
        _make_annotated_texts(spark, 10, 1),
        hints=_make_annotated_texts(spark, 990, 2),
    )
    assert 0 < checkpoint_bytes < 30 * 1000 * TOKENS_PER_TEXT


def test_training_cleans_up_text_checkpoints_and_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_scratch_files() -> set[Path]:
        shuffle_files = {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }
        return shuffle_files | set(
            Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*")
        )

    texts_df = _make_annotated_texts(spark, 2000, 3)
    files_before = list_scratch_files()
    EntityTagger.train(texts_df, learner=Perceptron(epochs=2))
    assert (
        sum(
            path.stat().st_size
            for path in list_scratch_files() - files_before
            if path.exists()
        )
        < 8 * 2000 * TOKENS_PER_TEXT
    )


def test_excerpt_uses_24_bytes_per_token_including_context():
    tokens = Tokens.of(pa.array([["Halvo", " left", "."]]))
    (attributes,) = tokens.excerpts(pa.array(["left"]), tokens.offsets)[
        "attributes"
    ].to_pylist()
    assert len(attributes) == 24 * (3 + 6)


def _compute_reference_step_weights(
    initial_model: SequenceModel, shard: list, learner: Perceptron, epoch: int
) -> np.ndarray:
    """Train on one shard for one epoch, one sequence per step, and return the weights after each step."""
    model = SequenceModel(initial_model.weights.copy(), initial_model.allowed)
    rng = np.random.default_rng([learner.seed, epoch])
    weight_history = []
    tag_ids = np.arange(len(initial_model.allowed))
    for row in (shard[i] for i in rng.permutation(len(shard))):
        gold_tags = np.array(row.tags)[:, None]
        lengths = np.array([len(row.tags)])
        features = np.reshape(row.features, (len(gold_tags), -1))
        features *= rng.random(features.shape) >= learner.dropout
        scores = model.weights[features].sum(axis=1)
        is_wrong_tag = (tag_ids != gold_tags) & (gold_tags != UNKNOWN)
        gold_path = best_paths(
            np.where(is_wrong_tag, -np.inf, scores), lengths, model.transitions()
        )
        predicted_path = best_paths(
            scores + learner.margin * is_wrong_tag, lengths, model.transitions()
        )
        for path, delta in ((gold_path, 1), (predicted_path, -1)):
            for feature_ids, prev_tag, tag in zip(features, [0, *path], path):
                np.add.at(
                    model.weights[:, tag],
                    [*feature_ids[feature_ids > 0], prev_tag - len(tag_ids)],
                    delta,
                )
        weight_history.append(model.weights.astype(float))
    return np.array(weight_history)


def test_dropout_mask_is_sampled_once_per_task_and_matches_per_shard_rng():
    shared_stream = perceptron._EpochRandomStream([3, 1], 0.25)
    masks = []
    for num_examples, num_tokens in [
        (1, 1),
        (200, 1000),
        (1, 5),
        (2, 9),
        (57, 700),
        (199, 1000),
    ]:
        shard_rng, (permutation, stream_offset) = np.random.default_rng(
            [3, 1]
        ), shared_stream.order(num_examples)
        masks.append(shared_stream.kept(stream_offset, num_tokens, 7))
        assert np.array_equal(permutation, shard_rng.permutation(num_examples))
        assert np.array_equal(masks[-1].T, shard_rng.random((num_tokens, 7)) >= 0.25)
    assert all(mask.base is masks[1].base for mask in masks[1:])


def test_shards_batched_in_one_task_match_independent_training(spark, monkeypatch):
    rng = np.random.default_rng(0)
    transition_mask = build_transition_mask(2)
    num_shards = 32
    lengths = [1, 2, 4, 9] * 40
    rows = [
        (
            rng.integers(0, 40, 3 * n).tolist(),
            rng.choice([UNKNOWN, 0, 1, 3], n).tolist(),
        )
        for n in lengths
    ]
    sequences_df = create_small_dataframe(
        spark, rows * 2, "features array<int>, tags array<int>"
    )
    learner = Perceptron(
        epochs=2,
        shard_tokens=2 * sum(lengths) // num_shards,
        sequences_per_step=1,
        margin=3,
    )
    hashed_df = sequences_df.distinct().withColumn(
        "draw", F.xxhash64("features", "tags")
    )
    sharded_rows = (
        hashed_df.withColumn("shard", F.pmod(F.hash("draw"), F.lit(num_shards)))
        .orderBy("draw")
        .collect()
    )
    shards = [
        [row for row in sharded_rows if row.shard == shard_id]
        for shard_id in {row.shard for row in sharded_rows}
    ]
    reference_model = SequenceModel(np.zeros((45, 5), np.float32), transition_mask)
    epoch_mean_weights = []
    for epoch in range(learner.epochs):
        deltas = [
            _compute_reference_step_weights(reference_model, shard, learner, epoch)
            - reference_model.weights
            for shard in shards
        ]
        epoch_mean_weights.append(
            reference_model.weights
            + sum(delta.mean(axis=0) for delta in deltas) / num_shards
        )
        reference_model.weights[:] += sum(delta[-1] for delta in deltas) / num_shards

    dataframe_cls = type(sequences_df)
    partition_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(
        perceptron, "_TOKENS_AT_ONCE", 3 * learner.shard_tokens, raising=False
    )
    fitted_model = fit_sequence_model(sequences_df, 40, transition_mask, learner)
    np.testing.assert_allclose(
        fitted_model.weights, np.mean(epoch_mean_weights, axis=0), atol=1 / 2048
    )
    assert partition_counts[-1] == spark.sparkContext.defaultParallelism


def test_only_partially_annotated_sequences_are_decoded_twice(monkeypatch):
    rng = np.random.default_rng(0)
    transition_mask = build_transition_mask(2)
    decoded_token_counts = []
    initial_weights = rng.integers(-5, 5, (3, 45, 5)).astype(np.float32)
    features = rng.integers(1, 40, (9, 3))
    tags = np.array([0, 1, 2, UNKNOWN, 3, 0, 0, 3, 4])
    lengths = np.array([3, 2, 4])
    sequential_weights = initial_weights.copy()
    batched_weights = initial_weights.copy()
    for shard_id, token_indices in enumerate(np.split(np.arange(9), [3, 5])):
        list(
            Perceptron()._correct(
                sequential_weights,
                transition_mask,
                np.array([shard_id]),
                features[token_indices],
                tags[token_indices],
                lengths[[shard_id]],
            )
        )

    def best_paths_spy(scores, *args, **kwargs):
        decoded_token_counts.append(len(scores))
        return best_paths(scores, *args, **kwargs)

    monkeypatch.setattr(perceptron, "best_paths", best_paths_spy)
    list(
        Perceptron()._correct(
            batched_weights, transition_mask, np.arange(3), features, tags, lengths
        )
    )
    assert decoded_token_counts == [9, 2] and tags[3] == UNKNOWN
    assert np.array_equal(batched_weights, sequential_weights) and not np.array_equal(
        batched_weights, initial_weights
    )
