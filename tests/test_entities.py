"""Tests for named entity recognition. All inline sentences and names are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.sources.tables import read_table, create_small_dataframe, write_table
from carelake.text import queries
from carelake.text.entities import (
    EntityTagger,
    build_transition_mask,
    find_common_words,
    apply_gazetteer_labels,
)
from carelake.text.entity_accuracy import score_mentions
from carelake.text.perceptron import Perceptron, fit_sequence_model
from carelake.text.token_features import pieces
from carelake.text.viterbi import best_paths
from tests.support import assert_rows, data_folder, get_final_plan, rows_of

MARKS_TYPE = "array<struct<start: int, length: int, label: string>>"
FAST_LEARNER = Perceptron(epochs=3, shard_tokens=1500, sequences_per_step=4, margin=5)


def _generate_notes(count: int, seed: int) -> list[tuple]:
    """Generate annotated notes in which only context distinguishes a drug name from a ward name."""
    rng, rows = random.Random(seed), []
    for note_id in range(count):
        name = " ".join(
            "".join(rng.choices("aeioklmnrst", k=6)).title()
            for _ in range(rng.randint(1, 2))
        )
        prefix, label = rng.choice(
            [
                ("🙂 We gave ", "DRUG"),
                ("Then  she lay in ", "WARD"),
                ("It is called ", None),
            ]
        )
        rows.append(
            (
                note_id,
                f"{prefix}{name}'s way.",
                [(len(prefix) + 1, len(name), label)] if label else [],
            )
        )
    return rows


@pytest.fixture(scope="module")
def notes(spark):
    invalid_annotations = [
        None,
        (None, 2, "X"),
        (1, 0, "X"),
        (3, 2**31 - 1, "X"),
        (1, 2, None),
    ]
    edge_cases = [
        (-1, None, [(1, 1, "X")]),
        (-2, "", []),
        (-3, "so it is", invalid_annotations),
        (-4, "Not marked", None),
    ]
    return create_small_dataframe(
        spark,
        _generate_notes(500, 1) + edge_cases,
        f"id bigint, text string, marks {MARKS_TYPE}",
    )


@pytest.fixture(scope="module")
def tagger(notes):
    return EntityTagger.train(notes, learner=FAST_LEARNER)


def test_viterbi_decoding_matches_brute_force():
    rng = np.random.default_rng(0)
    transition_mask = build_transition_mask(2)
    lengths = np.array([3, 0, 5, 1, 4, 5, 2])
    scores = rng.normal(size=(lengths.sum(), 5))
    transitions = np.where(
        transition_mask, rng.normal(size=transition_mask.shape), -np.inf
    )

    def decode_brute_force(emissions: np.ndarray) -> tuple:
        def score_path(tags: tuple) -> float:
            return sum(
                transitions[prev_tag, tag] + row[tag]
                for prev_tag, tag, row in zip((0, *tags), tags, emissions)
            )

        return max(product(range(5), repeat=len(emissions)), key=score_path)

    expected = [
        tag
        for emissions in np.split(scores, np.cumsum(lengths)[:-1])
        for tag in decode_brute_force(emissions)
    ]
    assert best_paths(scores, lengths, transitions).tolist() == expected
    assert [
        np.flatnonzero(transition_mask[:, inside_tag]).tolist() for inside_tag in (2, 4)
    ] == [[1, 2], [3, 4]]


def test_perceptron_averages_weights_over_all_steps(spark):
    sequences_df = create_small_dataframe(
        spark, [([1], [1])], "features array<int>, tags array<int>"
    )
    model = fit_sequence_model(
        sequences_df,
        2,
        np.ones((2, 2), bool),
        Perceptron(epochs=4, margin=5, dropout=0),
    )
    # Each update widens the score gap by 4 and the margin is 5, so the weights after the four steps are 1, 2, 2 and 2.
    assert model.weights.tolist() == [[0, 0], [-1.75, 1.75], [-1.75, 1.75], [0, 0]]


def test_tokenizer_keeps_names_and_numbers_intact_and_preserves_leading_whitespace(
    spark,
):
    text = " Sk'iq-Nulg’s 4/11/2015,\xa0e\u0301 🎉\n"
    tokens = spark.range(1).select(pieces(F.lit(text))).first()[0]
    assert tokens == [" Sk'iq-Nulg", "’s", " 4/11/2015", ",", "\xa0e\u0301", " 🎉"]


def test_common_words_are_frequently_lowercase_words(spark):
    texts_df = create_small_dataframe(
        spark,
        [["The cat saw the cat and the dog. " + "Quelt " * 10 + "quelt"], [None]],
        "text string",
    )
    assert sorted(find_common_words(texts_df).to_pylist()) == [
        "and",
        "cat",
        "dog",
        "saw",
        "the",
    ]
    assert sorted(find_common_words(texts_df, size=3).to_pylist()) == [
        "and",
        "cat",
        "the",
    ]


def test_tagger_learns_custom_labels_from_context_and_survives_save_and_load(
    spark, tagger, tmp_path
):
    unseen_notes = _generate_notes(60, 2)
    long_note = (
        99,
        "It is called so. " * 50_000 + "🙂 We gave Tolima's way.",
        [(850_011, 6, "DRUG")],
    )
    rows = [
        *unseen_notes,
        unseen_notes[0],
        long_note,
        (None, None, []),
        (100, " \n", []),
    ]
    tagger.save(spark, str(tmp_path))
    texts_df = create_small_dataframe(
        spark, [row[:2] for row in rows], "pos bigint, label string"
    )
    tagged_df = EntityTagger.load(spark, str(tmp_path)).tag(texts_df, "pos", "label")
    expected = [
        (note_id, 1, text[start - 1 : start - 1 + length], label, start, length)
        for note_id, text, annotations in rows
        for start, length, label in annotations
    ]
    assert tagger.labels == ["DRUG", "WARD"] and "Exchange" not in get_final_plan(
        tagged_df
    )
    assert_rows(tagged_df, "*", *expected)


def test_training_is_independent_of_partitioning(notes, tagger, many_partitions):
    retrained_tagger = EntityTagger.train(notes.repartition(5), learner=FAST_LEARNER)
    assert np.array_equal(retrained_tagger.model.weights, tagger.model.weights)


def test_tagger_trained_without_valid_annotations_finds_no_entities(notes):
    empty_tagger = EntityTagger.train(
        notes.where("id < 0"), learner=Perceptron(epochs=1)
    )
    assert empty_tagger.tag(notes, "id").count() == 0


def test_gazetteer_overrides_labels_of_matching_names(spark):
    mentions_df = create_small_dataframe(
        spark, [("Halvo", "GPE"), ("Quelt", "GPE")], "entity string, label string"
    )
    gazetteer_df = create_small_dataframe(
        spark,
        [("HALVO", "PERSON"), ("halvo", "ORG"), (None, "X")],
        "name string, label string",
    )
    assert_rows(
        apply_gazetteer_labels(mentions_df, gazetteer_df),
        "*",
        ("Halvo", "ORG"),
        ("Quelt", "GPE"),
    )


def test_scoring_requires_exact_span_and_label_match(spark):
    annotations = [(1, 3, "A"), (5, 3, "A"), (9, 3, "A")]
    predictions = [(1, 3, "A"), (5, 3, "B"), (9, 3, "A"), (13, 3, "A")]
    comparison_df = create_small_dataframe(
        spark,
        [("Ann Bob Cyd Dee", annotations, predictions)],
        f"text string, marks {MARKS_TYPE}, found {MARKS_TYPE}",
    )
    train_df = create_small_dataframe(
        spark, [("ANN", [(1, 3, "B")])], f"text string, marks {MARKS_TYPE}"
    )
    expected = [("A", "all", 3, 3, 2, 2 / 3), ("A", "unseen", 2, 2, 1, 0.5)]
    expected += [("B", subset, 0, 1, 0, None) for subset in ("all", "unseen")]
    assert_rows(
        score_mentions(comparison_df, train_df),
        "label names marked found correct recall",
        *expected,
    )


def test_unseen_names_reach_90_percent_precision_and_recall(spark):
    report = (
        queries.entity_tagger_accuracy(spark, data_folder("sf0.1"))
        .where("names = 'unseen'")
        .collect()
    )
    assert sorted(row.label for row in report) == ["DATE", "GPE", "ORG", "PERSON"]
    for row in report:
        assert row.marked >= 200 and row.precision >= 0.9 and row.recall >= 0.9, row


def test_entity_queries_agree_and_reach_90_percent_precision_and_recall(
    spark, tmp_path
):
    articles_df = write_table(
        read_table(spark, data_folder("sf0.01"), "articles"), tmp_path, "articles"
    )
    write_table(
        articles_df.select(F.col("article_id").alias("doc_id"), "text"),
        tmp_path,
        "documents",
    )
    annotated_articles = {row.article_id: row for row in articles_df.dropna().collect()}
    ground_truth = Counter(
        (article_id, row.text[start - 1 : start - 1 + length], label)
        for article_id, row in annotated_articles.items()
        for start, length, label in set(filter(None, row.marks))
        if start and length
    )
    predictions = rows_of(
        queries.named_entities(spark, str(tmp_path)), "doc_id entity label"
    )
    assert predictions == rows_of(
        queries.article_entities(spark, data_folder("sf0.01")),
        "article_id entity label",
    )
    for label in ("PERSON", "ORG", "GPE", "DATE"):
        num_predicted, num_expected, num_correct = (
            sum(
                count
                for (article_id, _, mention_label), count in mentions.items()
                if mention_label == label and article_id in annotated_articles
            )
            for mentions in (predictions, ground_truth, predictions & ground_truth)
        )
        assert (
            num_expected >= 50
            and num_correct >= 0.9 * num_predicted
            and num_correct >= 0.9 * num_expected
        ), (label, num_predicted, num_expected, num_correct)
