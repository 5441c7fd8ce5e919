import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from carelake.llm import queries
from carelake.llm.importance import (
    Resampling,
    count_ngrams,
    gumbel_top_k,
    find_ratio_threshold,
)
from carelake.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, data_folder, rows_of

LABEL_SCHEMA = "doc_id long, quality int"


def test_counts_four_ngrams_per_word_regardless_of_partitioning(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    counts = count_ngrams(docs_df, "text", bits=10)
    assert counts.sum() == 4 * sum(
        len((text or "").encode().split()) for _, text in EDGE_CASE_ROWS
    )
    np.testing.assert_array_equal(
        counts, count_ngrams(docs_df.repartition(4), "text", bits=10)
    )


def _hash_buckets(text: str) -> list[int]:
    def hash_bigram(first: int, second: int) -> int:
        mixed = first * 0x9E3779B97F4A7C15 % 2**64
        return ((mixed ^ mixed >> 32) + second) * 0x9E3779B97F4A7C15 % 2**64

    hashes, prev_word_hash, prev_shape_hash = [], 0, 0
    for word in text.split():
        shape = re.sub(
            r"(.)\1+",
            r"\1",
            re.sub("[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", word))),
        )
        word_hash = xxh3_64_intdigest(word.lower().encode())
        shape_hash = (
            1
            if word_hash == prev_word_hash
            else ~xxh3_64_intdigest(shape.encode()) % 2**64
        )
        hashes += [
            word_hash,
            hash_bigram(prev_word_hash, word_hash),
            shape_hash,
            hash_bigram(prev_shape_hash, shape_hash),
        ]
        prev_word_hash = word_hash
        prev_shape_hash = shape_hash
    return [value >> 48 for value in hashes]


@pytest.mark.parametrize("passage_words", [None, 128])
def test_weights_are_full_text_log_ratios_and_top_keys_are_sampled(
    spark, passage_words
):
    rng = random.Random(2)
    texts = [
        generate_text(rng, size, "ka Lo mi 7 ne!")
        for size in [1000, 3000, *range(5, 200, 10)]
    ]
    target, raw = (
        Counter(bucket for text in corpus for bucket in _hash_buckets(text))
        for corpus in (texts[::2], texts)
    )
    scale = target.total() / raw.total()
    weights = [
        sum(
            math.log((target[bucket] + 10) / (raw[bucket] * scale + 10))
            for bucket in _hash_buckets(text)
        )
        for text in texts
    ]
    labels_df = documents(
        spark, [(doc_id, 1) for doc_id in range(0, len(texts), 2)], LABEL_SCHEMA
    )
    resampling = Resampling(sample_size=5, passage_words=passage_words)
    result = (
        resampling.decide(documents(spark, list(enumerate(texts))), labels_df)
        .toPandas()
        .sort_values("doc_id")
    )
    np.testing.assert_allclose(result["log_weight"], weights, rtol=1e-9)
    noise = result["sample_key"] - (
        result["log_weight"] * passage_words / result["n_words"]
        if passage_words
        else weights
    )
    assert noise.between(-3, 12).all() and set(result[result["kept"]].index) == set(
        result["sample_key"].nlargest(5).index
    )


def test_gumbel_top_k_includes_ties_at_cutoff(spark):
    df = documents(
        spark,
        [(1, 900.0), (2, 500.0), (2, 500.0), (3, 0.0), (4, None)],
        "doc_id long, weight double",
    )
    assert_rows(
        gumbel_top_k(df, F.col("weight"), F.col("doc_id"), 2).where("selected"),
        "doc_id",
        (1,),
        (2,),
        (2,),
    )
    assert_rows(
        gumbel_top_k(df, F.col("weight"), F.col("doc_id"), 9).where("NOT selected"),
        "doc_id",
        (4,),
    )


def test_drops_low_quality_documents_and_keeps_clean_ones_unchanged(spark):
    rng = random.Random(0)
    clean_rows = [(doc_id, generate_text(rng, 150)) for doc_id in range(60)] + [
        (None, generate_text(rng, 150))
    ]
    # Deliberately corrupted texts: all caps with exclamation marks, or a single repeated word.
    junk_rows = [
        (100 + i, generate_text(rng, 150).upper().replace(" ", "!! "))
        for i in range(10)
    ]
    junk_rows += [
        (doc_id, f"{generate_text(rng, 1)} " * 150)
        for doc_id in (110, 111, 112, None, 59)
    ]
    junk_rows += [(61, None), (62, ""), (63, "!!! $$$ ###")]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id in (*range(30), 0, 100, 101, 110)
    ] + [(None, 0), (40, None)]
    docs_df = documents(spark, clean_rows + clean_rows[:2] + junk_rows + junk_rows[:2])
    filtered_df = Resampling().keep(docs_df, documents(spark, labels, LABEL_SCHEMA))
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df, "doc_id text", *clean_rows, *clean_rows[:2])


def test_empty_labels_keep_non_blank_rows_and_empty_input_returns_no_rows(spark):
    empty_labels_df = documents(spark, [], LABEL_SCHEMA)
    decisions_df = Resampling().decide(
        documents(spark, EDGE_CASE_ROWS), empty_labels_df
    )
    expected = [
        (doc_id, 0, bool(text and text.strip())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(decisions_df, "doc_id log_weight kept", *expected)
    assert (
        Resampling(sample_size=3)
        .decide(documents(spark, []), empty_labels_df)
        .collect()
        == []
    )


def test_gumbel_top_k_samples_k_rows_proportionally_to_weight_regardless_of_partitioning(
    spark,
):
    def sample_ids(num_partitions: int) -> list[int]:
        sample_df = gumbel_top_k(
            spark.range(0, 100_000, 1, num_partitions),
            F.col("id") % 2 * math.log(3),
            F.col("id"),
            2000,
        )
        return sorted(
            row_id for (row_id,) in rows_of(sample_df.where("selected"), "id")
        )

    sample = sample_ids(2)
    assert len(sample) == 2000 and sample == sample_ids(5)
    assert np.mean(np.array(sample) % 2) == pytest.approx(0.75, abs=0.03)


def test_threshold_is_midpoint_between_positive_and_negative_examples():
    ratios = np.array([-5.0, -3.0, 1.0, 2.0])
    assert find_ratio_threshold(ratios, np.array([False, False, True, True])) == -1
    assert (
        find_ratio_threshold(ratios, np.array([True, True, False, True])) == -math.inf
    )
    assert find_ratio_threshold(ratios, np.full(4, False)) == -math.inf


def test_decisions_agree_with_held_out_labels(spark):
    docs_df, labels_df = (
        read_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    decisions_df = Resampling().decide(docs_df, labels_df.where("doc_id % 2 = 0"))
    confusion = rows_of(
        decisions_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), "quality kept"
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_query_returns_decision_for_every_document(spark):
    decision_counts = rows_of(
        queries.quality_sample(spark, data_folder("sf0.001")), "kept"
    )
    assert (
        decision_counts.total()
        == read_table(spark, data_folder("sf0.001"), "documents").count()
        and len(decision_counts) == 2
    )
