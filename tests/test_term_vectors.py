import math
import re

import pytest
from pyspark.sql import functions as F

from carelake.sources.tables import read_table, create_small_dataframe
from carelake.text import queries, sql
from carelake.text.term_vectors import TermModel
from tests.support import (
    assert_rows,
    assert_same_table,
    data_folder,
    get_initial_plan,
    run_sql,
)

SCHEMA = "terms bigint, `the.text` string"


def _collect_sparse_entries(vectors_df):
    entries_df = vectors_df.select(
        "doc_id", F.inline(F.arrays_zip("term_indexes", "weights"))
    )
    return entries_df.toDF("doc_id", "term_index", "weight").toArrow()


def test_tf_idf_query_returns_sorted_vector_for_every_document(spark, rough_dir):
    vectors_df = queries.tf_idf_vectors(spark, rough_dir)
    assert_same_table(
        _collect_sparse_entries(vectors_df), run_sql(rough_dir, sql.TERM_VECTOR_CELLS)
    )
    sorted_vectors_df = vectors_df.where(
        F.col("term_indexes") == F.sort_array("term_indexes")
    )
    assert (
        sorted_vectors_df.count() == read_table(spark, rough_dir, "documents").count()
    )


def test_vocabulary_over_size_limit_is_joined_once_without_shuffling_text(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents_df = read_table(spark, data_folder("sf0.001"), "documents")
    vectors_df = TermModel.fit(documents_df).vectors(
        documents_df, "doc_id", limit_bytes=2000
    )
    plan = get_initial_plan(vectors_df)
    shuffle_keys = sorted(
        key
        for key in re.findall(r"Exchange hashpartitioning\((\w+)", plan)
        if key != "slot"
    )
    assert shuffle_keys == ["_home", "_key_hash", "_key_hash"] and not re.search(
        "Eval|Arrow", plan
    )
    assert_same_table(
        _collect_sparse_entries(vectors_df),
        run_sql(data_folder("sf0.001"), sql.TERM_VECTOR_CELLS),
    )


def test_new_texts_use_fitted_idf_and_drop_out_of_vocabulary_terms(spark):
    corpus_df = create_small_dataframe(
        spark, enumerate(["the aa bb", "the bb rare", "The AA bb", "the", None]), SCHEMA
    )
    model = TermModel.fit(corpus_df, "the.text", min_documents=2, max_share=0.7)
    assert_rows(model.vocabulary, "term df term_index", ("aa", 2, 0), ("bb", 3, 1))

    rows = [
        (1, "bb new aa aa"),
        (2, "bb " * 200_000),
        (2, "bb " * 200_000),
        (3, "the rare"),
        (4, ""),
        (None, None),
    ]
    actual = (
        model.vectors(create_small_dataframe(spark, rows, SCHEMA), "terms", "the.text")
        .orderBy("terms")
        .collect()
    )
    scores = [2 * (math.log(6 / 3) + 1), math.log(6 / 4) + 1]
    two_term_row = (
        1,
        [0, 1],
        pytest.approx([score / math.hypot(*scores) for score in scores]),
    )
    assert list(map(tuple, actual)) == [
        (None, [], []),
        two_term_row,
        *[(2, [1], [1.0])] * 2,
        (3, [], []),
        (4, [], []),
    ]


def test_empty_corpus_produces_empty_vocabulary(spark, tmp_path):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    TermModel.fit(empty_df, "the.text").save(str(tmp_path))
    model = TermModel.load(spark, str(tmp_path))
    assert model.vectors(empty_df, "terms", "the.text").collect() == []
    assert tuple(
        model.vectors(
            create_small_dataframe(spark, [(1, "aa")], SCHEMA), "terms", "the.text"
        ).first()
    ) == (1, [], [])
