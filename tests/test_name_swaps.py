"""Tests for name-swap data augmentation. All sentences and names in this module are fictional."""

import re

from pyspark.sql import functions as F

from carelake.sources.tables import read_table, create_small_dataframe
from carelake.text.entities import EntityTagger, clean_annotations
from carelake.text.name_swaps import NAME_TEMPLATES, swapped_copies
from tests.ordinary_prose import SENTENCES, text_and_marks
from tests.support import assert_loads_without_library, data_folder

SCHEMA = "text string, marks array<struct<start: int, length: int, label: string>>"


def _collect_swapped_copies(
    spark, rows: list, templates: dict = NAME_TEMPLATES
) -> list:
    return swapped_copies(
        clean_annotations(create_small_dataframe(spark, rows, SCHEMA)), templates
    ).collect()


def _extract_labeled_spans(row) -> list[tuple]:
    return [
        (row.text[start - 1 : start - 1 + length], label)
        for start, length, label in row.marks
    ]


def test_swap_replaces_only_names_and_updates_span_offsets(spark):
    row = text_and_marks(
        "🙂 [Quelt Bank|ORG] paid [Ana Vo|PERSON] in [Halvo|GPE]; [Quelt Bank|ORG] did."
    )
    swapped, duplicate = _collect_swapped_copies(
        spark, [row, row], {"ORG": ["acronym"], "GPE": ["word name"]}
    )
    org, place = re.fullmatch(
        r"🙂 ([A-Z]{3,6}) paid Ana Vo in (Paid [A-Z][a-z]+); \1 did\.", swapped.text
    ).groups()
    assert _extract_labeled_spans(swapped) == [
        (org, "ORG"),
        ("Ana Vo", "PERSON"),
        (place, "GPE"),
        (org, "ORG"),
    ]
    assert duplicate == swapped


def test_swap_skips_texts_without_swappable_names_and_drops_nested_spans(spark):
    unswappable_rows = [
        (None, [(1, 1, "ORG")]),
        ("", []),
        ("Quelt", None),
        ("Ana", [(1, 3, "PERSON"), None, (2, 9, "ORG")]),
    ]
    (swapped,) = _collect_swapped_copies(
        spark,
        [
            *unswappable_rows,
            ("Halvo Bank", [(1, 5, "GPE"), (1, 10, "ORG"), (7, 4, "ORG")]),
        ],
    )
    assert _extract_labeled_spans(swapped) == [(swapped.text, "ORG")]
    assert (
        _collect_swapped_copies(spark, [])
        == _collect_swapped_copies(spark, [("Halvo", [(1, 5, "GPE")])], {})
        == []
    )
    assert_loads_without_library(swapped_copies)


def test_name_swaps_improve_tagging_of_unseen_non_person_names(spark):
    articles_df = read_table(spark, data_folder("sf0.1"), "articles")
    sentences_df = create_small_dataframe(spark, map(text_and_marks, SENTENCES), SCHEMA)

    def compute_precision_recall(templates: dict) -> tuple[float, float]:
        mentions_col = EntityTagger.train(articles_df, name_shapes=templates).mentions(
            F.col("text")
        )
        rows = sentences_df.withColumn("found", mentions_col).collect()
        true_positives = sum(
            (mention.start, mention.length, mention.label) in row.marks
            for row in rows
            for mention in row.found
        )
        return true_positives / sum(
            len(row.found) for row in rows
        ), true_positives / sum(len(row.marks) for row in rows)

    assert (
        max(compute_precision_recall({})) < 0.7
        and min(compute_precision_recall(NAME_TEMPLATES)) >= 0.8
    )
