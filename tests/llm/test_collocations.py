import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import collocations, queries, sql
from carelake.llm.collocations import (
    select_top_collocations,
    cohesion_score,
    mine_collocations,
)
from carelake.llm.pair_tiles import DENSE_PAIR_THRESHOLD, count_pairs
from carelake.llm.phrase_counts import count_frequent_phrases
from carelake.runtime import get_shared_folder
from carelake.sources.filesystem import Folder
from carelake.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, assert_same_table, data_folder, run_sql

SCHEMA = "doc_id long, text string, lang string"
COLUMNS = "lang phrase count score cut left_count right_count n_words"


def reference_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts, words_per_lang = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            words_per_lang[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 2 * count >= counts[lang, words[start:stop]]
    }

    def find_min_score_split(lang: str, words: tuple) -> tuple:
        splits = [
            (cut, counts[lang, words[:cut]], counts[lang, words[cut:]])
            for cut in range(1, len(words))
        ]
        return min(
            (10**6 * counts[lang, words] ** 2 // (left * right), cut, left, right)
            for cut, left, right in splits
        )

    return [
        (
            lang,
            " ".join(words),
            count,
            *find_min_score_split(lang, words),
            words_per_lang[lang],
        )
        for (lang, words), count in candidates.items()
        if (lang, words) not in subsumed
    ]


@pytest.mark.parametrize("pairs", [0, 50, 20 * DENSE_PAIR_THRESHOLD])
def test_count_pairs_matches_counter_for_dense_and_sparse_tiles(pairs):
    rng = np.random.default_rng(pairs)
    (lefts, rights), weights = rng.zipf(1.2, (2, pairs)) % 2**38, rng.integers(
        1, 5, pairs
    )
    expected = Counter()
    for pair, weight in zip(zip(lefts, rights), weights):
        expected[pair] += weight
    result = count_pairs(lefts, rights, weights)
    assert sorted(zip(zip(result.lefts, result.rights), result.counts)) == sorted(
        expected.items()
    )
    assert (result.lefts[result.codes] == lefts).all() and (
        result.rights[result.codes] == rights
    ).all()


@pytest.mark.parametrize(("max_words", "min_count"), [(3, 10), (4, 3)])
def test_collocations_match_reference_across_blocks_and_shards(
    spark, many_partitions, monkeypatch, max_words, min_count
):
    count_in_small_blocks = partial(
        count_frequent_phrases, block_bytes=2000, shard_words=3000
    )
    monkeypatch.setattr(collocations, "count_frequent_phrases", count_in_small_blocks)
    rng = random.Random(max_words)
    fragments = [
        *"a A b c É é x\xa0y , . ? rare".split(" "),
        "\n",
        "\t",
        "new york city",
        "new york",
        "ha ha ha ha",
    ]
    texts = [" ".join(rng.choices([*fragments, f"once{i}"], k=40)) for i in range(150)]
    rows = [
        (doc_id, text, rng.choice(["en", "en", "", None, "und"]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        *((*row, "en") for row in EDGE_CASE_ROWS),
        (1, "...", "wordless"),
        (2, None, "textless"),
    ]
    result_df = mine_collocations(
        documents(spark, rows, SCHEMA), max_words=max_words, min_count=min_count
    )
    assert_rows(result_df, COLUMNS, *reference_collocations(rows, max_words, min_count))


def test_empty_input_returns_no_phrases_and_leaves_no_intermediate_files(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = set(shared_folder.names())
    assert (
        select_top_collocations(
            mine_collocations(documents(spark, [], SCHEMA)), 5
        ).collect()
        == []
    )
    assert [
        name.split("-")[0] for name in set(shared_folder.names()) - names_before
    ] == ["collocations"]
    with pytest.raises(ValueError, match="at least 2"):
        mine_collocations(documents(spark, [], SCHEMA), max_words=1)


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = [
        (10**15 - 1, 10**15 - 1, 10**15),
        (3 * 10**15, 9 * 10**15, 4 * 10**15),
        (10, 10**15, 10**15),
        (1, 1, 3),
    ]
    scores_df = create_small_dataframe(spark, counts, "a long, l long, r long").select(
        cohesion_score(*map(F.col, "alr"))
    )
    assert_rows(
        scores_df,
        "*",
        *((10**6 * joint * joint // (left * right),) for joint, left, right in counts),
    )


def test_ties_are_broken_by_count_then_byte_order(spark, many_partitions):
    rows = [("en", phrase, 10, 5) for phrase in ("😀 a", "￮ a", "z a")] + [
        ("en", "é", 11, 5),
        ("fr", "x", 1, 1),
    ]
    top_df = select_top_collocations(
        create_small_dataframe(
            spark, rows, "lang string, phrase string, count long, score long"
        ),
        3,
    )
    assert_rows(
        top_df,
        "lang rank phrase",
        ("en", 1, "é"),
        ("en", 2, "z a"),
        ("en", 3, "￮ a"),
        ("fr", 1, "x"),
    )


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    expected = run_sql(folder, sql.TOP_COLLOCATIONS)
    assert len(expected) > 100
    assert_same_table(queries.top_collocations(spark, folder).toArrow(), expected)
