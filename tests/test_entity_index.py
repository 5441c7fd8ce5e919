"""Tests for the entity index and annotation audit. All inline sentences and names are synthetic."""

import random
from collections import defaultdict

from carelake.sources.tables import create_small_dataframe, write_table
from carelake.text import queries
from carelake.text.entity_accuracy import find_disagreements
from carelake.text.entity_index import build_entity_index, resolve_full_names
from tests.ordinary_prose import text_and_marks
from tests.support import assert_rows, data_folder, get_final_plan

MENTION_SCHEMA = "`text.id` bigint, mention_no int, entity string, label string"
MARKS_TYPE = "array<struct<start: int, length: int, label: string>>"


def _reference_resolve_mention(mention, previous_mentions: list) -> tuple:
    """Return (name, label, is_short) for a mention by scanning the preceding mentions in its document in reverse."""
    words = mention.entity.split()
    is_acronym = len(words[0]) > 1 and words[0].isalpha() and words[0].isupper()
    for candidate in reversed(previous_mentions if len(words) == 1 else []):
        capitalised_words = [
            word for word in candidate.entity.split() if word[0].isupper()
        ]
        matches_word = words[0] in capitalised_words and candidate.label in (
            "PERSON",
            "ORG",
        )
        matches_initials = is_acronym and words[0] == "".join(
            word[0] for word in capitalised_words
        )
        if len(candidate.entity.split()) > 1 and (
            matches_initials
            or matches_word
            and (is_acronym or candidate.label == mention.label)
        ):
            return " ".join(candidate.entity.split()), candidate.label, True
    return " ".join(words), mention.label, False


def test_short_mention_resolves_to_latest_full_name_in_same_document(spark):
    cases = [
        (1, "Vo", "PERSON", "Vo", "PERSON"),
        (1, "Ana \n Vo", "PERSON", "Ana Vo", "PERSON"),
        (1, "Vo", "PERSON", "Ana Vo", "PERSON"),
        (1, "Bo Vo", "PERSON", "Bo Vo", "PERSON"),
        (1, "Vo", "PERSON", "Bo Vo", "PERSON"),
        (1, "Ana", "PERSON", "Ana Vo", "PERSON"),
        (2, "Vo", "PERSON", "Vo", "PERSON"),
        (2, "Bank of Halvo", "ORG", "Bank of Halvo", "ORG"),
        (2, "Halvo", "GPE", "Halvo", "GPE"),
        (2, "BH", "GPE", "Bank of Halvo", "ORG"),
        (2, "May 2020", "DATE", "May 2020", "DATE"),
        (2, "May", "DATE", "May", "DATE"),
        (3, None, None, None, None),
        (3, "", "ORG", "", "ORG"),
        (None, "Cy Quelt", "PERSON", "Cy Quelt", "PERSON"),
        (None, "Quelt", "PERSON", "Quelt", "PERSON"),
    ]
    mentions_df = create_small_dataframe(
        spark,
        [(case[0], mention_no, *case[1:3]) for mention_no, case in enumerate(cases)],
        MENTION_SCHEMA,
    )
    resolved_df = resolve_full_names(mentions_df, "text.id")
    expected = [
        (mention_no, *case[3:], mention_no in (2, 4, 5, 9))
        for mention_no, case in enumerate(cases)
    ]
    assert_rows(resolved_df, "mention_no name label is_short", *expected)
    assert (
        resolved_df.columns == [*mentions_df.columns, "name", "is_short"]
        and get_final_plan(resolved_df).count("Exchange") == 1
    )

    index_subset_df = (
        build_entity_index(resolved_df, "text.id")
        .where("name IN ('Vo', 'Ana Vo', 'Quelt')")
        .drop("label")
    )
    assert_rows(
        index_subset_df,
        "*",
        ("Vo", 2, 0, 2, 1),
        ("Ana Vo", 3, 2, 1, 1),
        ("Quelt", 1, 0, 0, None),
    )
    assert (
        build_entity_index(
            resolve_full_names(mentions_df.limit(0), "text.id"), "text.id"
        ).collect()
        == []
    )


def test_short_forms_are_exploded_after_the_shuffle(spark):
    mentions_df = create_small_dataframe(
        spark,
        [(1, 1, "Halvo Quelt Savings Bank", "ORG"), (1, 2, "HQSB", "ORG")],
        MENTION_SCHEMA,
    )
    post_shuffle_plan, pre_shuffle_plan = get_final_plan(
        resolve_full_names(mentions_df, "text.id")
    ).split("Exchange")
    assert (
        "Generate" in post_shuffle_plan
        and "Generate" not in pre_shuffle_plan
        and "_words" not in pre_shuffle_plan
    )


def test_article_entity_index_matches_reference_implementation(spark):
    previous_mentions = defaultdict(list)
    occurrences = defaultdict(list)
    for mention in sorted(
        queries.article_entities(spark, data_folder("sf0.01")).collect()
    ):
        name, label, is_short = _reference_resolve_mention(
            mention, previous_mentions[mention.article_id]
        )
        occurrences[name, label].append((mention.article_id, is_short))
        previous_mentions[mention.article_id].append(mention)
    expected = []
    for entity, rows in occurrences.items():
        article_ids, is_short_flags = zip(*rows)
        expected.append(
            (
                *entity,
                len(rows),
                sum(is_short_flags),
                len(set(article_ids)),
                min(article_ids),
            )
        )
    assert sum(row[3] for row in expected) > 100
    assert_rows(
        queries.article_entity_index(spark, data_folder("sf0.01")), "*", *expected
    )


def test_disagreements_are_classified_by_type(spark):
    annotations = [(1, 3, "A"), (5, 3, "A"), (9, 3, "A")]
    predictions = [(1, 3, "A"), (5, 3, "B"), (13, 3, "A")]
    rows = [(None, "Ann Bob Cyd Dee", annotations, predictions)] * 2 + [
        (2, "Ann", annotations[:1], predictions[:1]),
        (3, "", [], []),
    ]
    comparison_df = create_small_dataframe(
        spark, rows, f"key bigint, text string, marks {MARKS_TYPE}, found {MARKS_TYPE}"
    )
    assert_rows(
        find_disagreements(comparison_df),
        "*",
        (None, 5, 3, "Bob", "A", "B", "other label"),
        (None, 9, 3, "Cyd", "A", None, "not found"),
        (None, 13, 3, "Dee", None, "A", "not marked"),
    )


def test_audit_flags_only_annotation_errors(spark, tmp_path):
    rng = random.Random(0)
    names = ["".join(rng.choices("aeioklmnrst", k=6)).title() for _ in range(600)]
    correct_sentences = [
        f"We met Dr [{person}|PERSON] in [{town}|GPE] today."
        for person, town in zip(names[::2], names[1::2])
    ]
    mislabelled_sentences = [
        "We met Dr [Anavo|GPE] in [Halvo|GPE] today.",
        "We met Dr [Bovos|PERSON] in Quelt today.",
    ]
    rows = [
        (article_id, *text_and_marks(sentence))
        for article_id, sentence in enumerate(mislabelled_sentences + correct_sentences)
    ]
    rows += [(-1, "We met Dr Unread in Halvo today.", None), (-2, None, [])]
    write_table(
        create_small_dataframe(
            spark, rows, f"article_id bigint, text string, marks {MARKS_TYPE}"
        ),
        tmp_path,
        "articles",
    )
    assert_rows(
        queries.article_mark_audit(spark, str(tmp_path)),
        "article_id entity marked_label found_label",
        (0, "Anavo", "GPE", "PERSON"),
        (1, "Quelt", None, "GPE"),
    )
