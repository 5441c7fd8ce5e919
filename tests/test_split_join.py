import random
import re

import pytest

from carelake.operators.split_join import lookup_array_keys
from carelake.sources.tables import read_table, create_small_dataframe
from carelake.text import sql
from carelake.text.lemmas import build_corpus_lexicon, lemmatize
from carelake.text.term_weights import compute_tf_idf_weights
from tests.support import (
    assert_same_table,
    data_folder,
    get_initial_plan,
    run_sql,
    get_shuffle_row_counts,
)

LOOKUP_TABLE = {f"k{i}": None if i == 3 else i for i in range(1, 300, 2)}


def _generate_key_lists(count: int) -> list:
    rng = random.Random(1)
    return [
        [f"k{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(40))]
        for _ in range(count)
    ]


def _run_lookup(spark, key_lists: list, limit_bytes: int):
    lookup_df = create_small_dataframe(
        spark, [*LOOKUP_TABLE.items(), (None, 0)], "key string, value int"
    )
    df = create_small_dataframe(
        spark,
        ((keys, "kept") for keys in key_lists),
        "keys array<string>, value string",
    )
    return lookup_array_keys(df, "keys", lookup_df, "values", limit_bytes)


@pytest.mark.parametrize(
    "limit_bytes", [0, 400, 2**20], ids=["all tail", "split", "all head"]
)
def test_lookup_result_is_independent_of_broadcast_limit(spark, limit_bytes):
    key_lists = [
        *_generate_key_lists(200),
        None,
        [],
        [None, "k1", ""],
        ["k299"],
        ["k299"],
    ]
    expected = [
        (keys, "kept", keys and list(map(LOOKUP_TABLE.get, keys))) for keys in key_lists
    ]
    assert sorted(
        map(repr, map(tuple, _run_lookup(spark, key_lists, limit_bytes).collect()))
    ) == sorted(map(repr, expected))
    assert _run_lookup(spark, [], limit_bytes).collect() == []


def test_only_rare_keys_are_shuffled_even_if_frequent_keys_are_unmatched(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_lists = [["k1", "k2", "k1"]] * 5000 + [["k7", "k1", "k8"]]
    result_df = _run_lookup(spark, key_lists, 40)
    assert len(result_df.collect()) == len(key_lists)
    matched_count, probe_count, lookup_row_count = sorted(
        get_shuffle_row_counts(result_df)
    )
    assert (probe_count, matched_count) == (2, 1) and lookup_row_count <= len(
        LOOKUP_TABLE
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (lambda documents_df: compute_tf_idf_weights(documents_df, 2000), sql.TF_IDF),
        (
            lambda documents_df: lemmatize(
                documents_df, build_corpus_lexicon(documents_df), 2000
            ),
            sql.LEMMATIZE_DOCUMENTS,
        ),
    ],
    ids=["term weights", "lemmas"],
)
def test_vocabulary_over_broadcast_limit_is_joined_once_without_shuffling_documents(
    spark, configure, job, statement
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = job(read_table(spark, data_folder("sf0.001"), "documents"))
    plan = get_initial_plan(result_df)
    shuffle_keys = sorted(
        key
        for key in re.findall(r"Exchange hashpartitioning\((\w+)", plan)
        if key != "slot"
    )
    assert shuffle_keys == ["_home", "_key_hash", "_key_hash"] and not re.search(
        "Eval|Arrow", plan
    )
    assert_same_table(result_df.toArrow(), run_sql(data_folder("sf0.001"), statement))
