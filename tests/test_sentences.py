"""Tests for sentence splitting. The example sentences in this module are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelake.sources.tables import create_small_dataframe
from carelake.text import queries
from carelake.text.sentences import SentenceSplitter
from tests.support import assert_rows, data_folder

ORIGINAL_ABBREVIATIONS = {word: word for word in ("Dr", "Mrs", "Prof", "a.m")}
SUBSTITUTE_ABBREVIATIONS = {"Dr": "Qx", "Mrs": "Vob", "Prof": "Zunkelat", "a.m": "j.w"}


def _make_texts_df(spark, *texts: str | None):
    return create_small_dataframe(spark, enumerate(texts), "id bigint, text string")


@pytest.mark.parametrize(
    "spellings",
    [ORIGINAL_ABBREVIATIONS, SUBSTITUTE_ABBREVIATIONS],
    ids=["as written", "respelled"],
)
def test_articles_are_split_at_sentence_boundaries_and_not_after_abbreviations(
    spark, tmp_path, spellings
):
    articles = pq.read_table(f"{data_folder('sf0.01')}/articles.parquet").to_pylist()
    abbreviation_pattern = re.compile(r"\b(?:Dr|Mrs|Prof|a\.m)\b")
    texts = [
        abbreviation_pattern.sub(
            lambda match: spellings[match[0]], article["text"] or ""
        )
        for article in articles
    ]
    texts += [texts[1]] * 200
    pq.write_table(
        pa.table({"article_id": range(len(texts)), "text": texts}),
        tmp_path / "articles.parquet",
    )
    sentences_by_article = defaultdict(list)
    for article_id, position, start, sentence in sorted(
        queries.article_sentences(spark, str(tmp_path)).collect()
    ):
        assert (
            texts[article_id].startswith(sentence, start - 1)
            and position == len(sentences_by_article[article_id]) + 1
        )
        sentences_by_article[article_id].append((start - 1, sentence))
    assert sentences_by_article[1] == sentences_by_article[len(texts) - 1]

    candidate_counts = Counter()
    split_counts = Counter()
    for article_id, text in enumerate(texts):
        assert (
            " ".join(
                sentence for _, sentence in sentences_by_article[article_id]
            ).split()
            == text.split()
        )
        for candidate in re.finditer(r"(\S*)[.!?][\"”’')]*\s+(?=(\S))", text):
            is_ambiguous = (
                len(candidate[1]) == 1
                or candidate[1].endswith("..")
                or candidate[2].islower()
            )
            initial_match = re.search(
                r"[A-Z]\S+ [A-Z]\.\s+$",
                text[max(0, candidate.start() - 30) : candidate.end()],
            )
            kind = (
                "short"
                if candidate[1] in spellings.values()
                else "initial" if initial_match else "open" if is_ambiguous else "end"
            )
            candidate_counts[kind] += 1
            split_counts[kind] += candidate.end() in dict(
                sentences_by_article[article_id]
            )
    assert (
        min(
            candidate_counts["short"],
            candidate_counts["initial"],
            candidate_counts["end"],
        )
        > 100
    )
    assert (
        split_counts["short"] <= 0.02 * candidate_counts["short"]
        and split_counts["initial"] <= 0.1 * candidate_counts["initial"]
    )
    assert split_counts["end"] >= 0.98 * candidate_counts["end"]


def test_abbreviation_statistics_match_manual_counts(spark):
    texts = [
        f"The ward {n} shut at noon. The bell rang for Cllr. Name{n} and the rest. The end"
        for n in range(30)
    ]
    (stats,) = SentenceSplitter.learn(
        _make_texts_df(spark, *texts, None)
    ).abbreviations.collect()
    word_count, period_count = (
        sum(len(re.findall(pattern, text)) for text in texts)
        for pattern in (r"\w+", r"\. ")
    )
    assert tuple(stats)[:6] == ("Cllr.", 30, 30, 0, 0, 30)
    assert stats.point_ratio == pytest.approx(
        2 * 30 * math.log(word_count / period_count)
    )
    assert stats.follower_ratio == pytest.approx(2 * 30 * math.log(3))


def test_saved_splitter_splits_new_texts_without_retraining(spark, tmp_path):
    abbreviations_df = create_small_dataframe(
        spark, [["Cllr."], ["etc."]], "abbreviation string"
    )
    SentenceSplitter(
        abbreviations_df, create_small_dataframe(spark, [["The"], ["A"]], "word string")
    ).save(str(tmp_path))
    sentences = [
        "Cllr. K. A. Orlen 🙂 has pens, etc.",
        "The “Why?” she asked.",
        "(It is hepatitis B.)",
        "Orlen took vitamin D.",
        "A 3.5 mg.dose\nhelped!",
        "12 more",
    ]
    text = "\v " + " \t\n".join(sentences) + " "
    texts_df = _make_texts_df(
        spark, text, "all small. still cut. ", " \n", "", None, "Go on. " * 100_000
    )
    result_df = SentenceSplitter.load(spark, str(tmp_path)).split(texts_df, "id")
    expected = [
        (0, position, text.index(sentence) + 1, sentence)
        for position, sentence in enumerate(sentences, 1)
    ]
    expected += [(1, 1, 1, "all small."), (1, 2, 12, "still cut.")]
    assert_rows(
        result_df,
        "*",
        *expected,
        *((5, i + 1, 7 * i + 1, "Go on.") for i in range(100_000)),
    )


def test_splitter_learns_no_abbreviations_from_empty_corpus(spark):
    splitter = SentenceSplitter.learn(_make_texts_df(spark))
    assert_rows(
        splitter.split(_make_texts_df(spark, "Dr. Orlen"), "id"),
        "sentence",
        ("Dr.",),
        ("Orlen",),
    )
