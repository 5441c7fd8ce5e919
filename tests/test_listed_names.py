"""Tests for gazetteer annotation and weak supervision. All inline sentences and names are synthetic."""

import random

import numpy as np
import pytest

from carelake.sources.tables import read_table, create_small_dataframe
from carelake.text import queries
from carelake.text.entities import NO_MENTION, EntityTagger
from carelake.text.listed_names import annotate_with_gazetteer
from carelake.text.perceptron import UNKNOWN, Perceptron, fit_sequence_model
from tests.support import data_folder

GAZETTEER_SCHEMA = "name string, label string"
FAST_LEARNER = Perceptron(epochs=4, shard_tokens=4000, sequences_per_step=4, margin=5)
SENTENCE_PREFIXES = {
    "PERSON": "We spoke to ",
    "ORG": "Shares fell at ",
    "GPE": "They flew over ",
    None: "She is ill with ",
}


def _generate_sentences(count: int, seed: int, labels: list) -> list[tuple]:
    """Generate (id, text, name, label) rows in which only the sentence prefix indicates the two-word name's label."""
    rng, rows = random.Random(seed), []
    for sentence_id in range(count):
        name = " ".join(
            "".join(rng.choices("aeioklmnrst", k=6)).title() for _ in range(2)
        )
        label = labels[sentence_id % len(labels)]
        rows.append(
            (sentence_id, f"{SENTENCE_PREFIXES[label]}{name} today.", name, label)
        )
    return rows


@pytest.mark.parametrize("limit_bytes", [2**20, 40])
def test_annotates_only_full_name_matches_regardless_of_gazetteer_size(
    spark, limit_bytes
):
    entries = [
        ("halvo", "GPE"),
        ("Quelt-Or Clinic", "ORG"),
        ("Grey Fever", None),
        ("Tam", "GPE"),
        ("TAM", "ORG"),
    ]
    gazetteer_df = create_small_dataframe(
        spark, [*entries, entries[0], (None, "ORG"), ("", "ORG")], GAZETTEER_SCHEMA
    )
    expected = {
        "Halvo": [(1, 5, "GPE")],
        "🙂 in HALVO's Quelt-Or Clinic, for Grey Fever": [
            (6, 5, "GPE"),
            (14, 15, "ORG"),
            (35, 10, NO_MENTION),
        ],
        "at Halvo Hospital, near halvo, ex-Halvo or Tam": [],
        "": [],
        "so Said it. " * 30_000 + "to Halvo": [(360_004, 5, "GPE")],
    }
    texts_df = create_small_dataframe(
        spark,
        [(text, "extra") for text in [*expected, "Halvo", None]],
        "runs string, text string",
    )
    annotated_rows = annotate_with_gazetteer(
        texts_df, gazetteer_df, "runs", limit_bytes
    ).collect()
    assert (
        len(annotated_rows) == 6
        and {row.text: list(map(tuple, row.marks)) for row in annotated_rows}
        == expected
    )


def test_unknown_tags_do_not_update_weights(spark):
    sequences_df = create_small_dataframe(
        spark, [([1], [UNKNOWN]), ([2], [1])], "features array<int>, tags array<int>"
    )
    weights = fit_sequence_model(
        sequences_df,
        3,
        np.ones((2, 2), bool),
        Perceptron(epochs=2, margin=5, dropout=0),
    ).weights
    assert not weights[1].any() and weights[2, 1] > 0


def test_tagger_learns_unannotated_labels_from_gazetteer(spark):
    person_rows = [
        (text, [(13, len(name), label)])
        for _, text, name, label in _generate_sentences(150, 1, ["PERSON"])
    ]
    annotated_df = create_small_dataframe(
        spark,
        person_rows,
        "text string, marks array<struct<start: int, length: int, label: string>>",
    )
    rows = _generate_sentences(900, 2, list(SENTENCE_PREFIXES))
    texts_df = create_small_dataframe(
        spark, [row[:2] for row in rows], "id bigint, text string"
    )
    gazetteer_df = create_small_dataframe(
        spark, [row[2:] for row in rows[:600] if row[3] != "PERSON"], GAZETTEER_SCHEMA
    )

    def compute_accuracy_by_label(tagger: EntityTagger) -> dict:
        predictions = {
            row.id: (row.entity, row.label)
            for row in tagger.tag(texts_df, "id").collect()
        }
        results = [
            (label, predictions.get(sentence_id, (name, None)) == (name, label))
            for sentence_id, _, name, label in rows[600:]
        ]
        return {
            label: np.mean(
                [
                    is_correct
                    for true_label, is_correct in results
                    if true_label == label
                ]
            )
            for label in SENTENCE_PREFIXES
        }

    baseline_accuracy = compute_accuracy_by_label(
        EntityTagger.train(annotated_df, learner=FAST_LEARNER)
    )
    gazetteer_accuracy = compute_accuracy_by_label(
        EntityTagger.train(
            annotated_df,
            learner=FAST_LEARNER,
            hints=annotate_with_gazetteer(texts_df, gazetteer_df),
        )
    )
    assert (
        max(baseline_accuracy["ORG"], baseline_accuracy["GPE"], baseline_accuracy[None])
        <= 0.1
        and min(gazetteer_accuracy.values()) >= 0.95
    ), (baseline_accuracy, gazetteer_accuracy)


def test_registry_gazetteer_matches_or_improves_recall_on_unlisted_names_in_order_notes(
    spark,
):
    report = queries.note_tagger_recall(spark, data_folder("sf0.01")).collect()
    recall = {(row.label, row.taught): row.recall for row in report}
    for label in ("ORG", "GPE"):
        assert recall[label, True] >= max(0.9, recall[label, False]), report


def test_note_mentions_match_source_text_at_their_offsets(spark, rough_dir):
    notes_df = read_table(spark, rough_dir, "lab_orders").select("row_id", "note")
    mentions = (
        queries.note_entities(spark, rough_dir).join(notes_df, "row_id").collect()
    )
    assert {"ORG", "GPE"} <= {row.label for row in mentions}
    assert all(
        row.entity == row.note[row.start - 1 :][: row.length] for row in mentions
    )
