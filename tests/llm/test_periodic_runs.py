import random
import re
from fractions import Fraction
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.llm import periodic_runs
from carelake.llm.extensions import (
    COVER,
    MODULUS,
    LongestCommonExtension,
    RangeMinimumTable,
)
from carelake.llm.periodic_runs import RunFinder, find_periodic_runs, most_repeated_run
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, get_final_plan

REPEATS = st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 30)).map(
    lambda pair: pair[0] * pair[1]
)
TEXTS = st.lists(
    st.lists(REPEATS, max_size=5).map("".join).map(" ".join), min_size=1, max_size=4
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, found by comparing the words with shifted copies of themselves."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(codes[:-period] == codes[period:], prepend=False, append=False)
        )
        for start, stop in edges.reshape(-1, 2)[
            edges[1::2] - edges[::2] >= (min_repeats - 1) * period
        ].tolist():
            run = words[start : stop + period]
            if len(run) >= min_length and all(
                run[shift:] != run[:-shift] for shift in range(1, period)
            ):
                runs.append((start, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapsed_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_most_repeated_run(runs: list[tuple[int, int, int]]) -> tuple | None:
    return max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)


def assert_runs_match_reference(
    texts: list[str], min_length: int = 6, min_repeats: int = 4
) -> None:
    _, runs, collapsed = RunFinder(min_length, min_repeats)(pa.array(texts))
    for text, actual_runs, collapsed_text in zip(
        texts, runs.to_pylist(), collapsed.to_pylist(), strict=True
    ):
        expected_runs = reference_runs(split_words(text), min_length, min_repeats)
        assert [tuple(run.values()) for run in actual_runs] == expected_runs
        assert collapsed_text == reference_collapsed_text(
            split_words(text), expected_runs
        )


def test_difference_cover_generates_every_residue():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def test_range_minimum_queries_match_slice_minimums():
    values = np.random.default_rng(1).integers(0, 1000, 64)
    starts, stops = np.triu_indices(len(values) + 1, 1)
    assert RangeMinimumTable(values).between(starts, stops).tolist() == [
        values[a:b].min() for a, b in zip(starts, stops)
    ]


@pytest.mark.parametrize("size", [1, 72, 73, 146, 1500])
def test_longest_common_extension_matches_brute_force(size):
    rng = np.random.default_rng(size)
    symbols = np.resize([0, 1, 0, 0, 300], size)
    symbols[rng.integers(0, size, 3)] = 70_000
    first, second = rng.integers(0, size + 1, (2, 4000))
    first, second, symbol_list = (
        first[first != second],
        second[first != second],
        symbols.tolist(),
    )
    expected = [
        len(commonprefix([symbol_list[i:], symbol_list[j:]]))
        for i, j in zip(first, second)
    ]
    assert LongestCommonExtension(symbols).lengths(first, second).tolist() == expected


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.sampled_from([(6, 4), (2, 2), (11, 3)]))
def test_runs_match_reference(texts, thresholds):
    assert_runs_match_reference(texts, *thresholds)


def test_finds_nested_runs_and_long_periods_across_probe_batches(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PROBES_AT_ONCE", 50)
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    passage = "".join(random.Random(2).choices("abcd", k=200))
    texts = [
        " ".join(text)
        for text in (
            fibonacci,
            ("a" * 7 + "b") * 9,
            "x" + passage * 5 + passage[:31] + "y",
        )
    ]
    assert_runs_match_reference(texts + texts)
    assert_runs_match_reference(texts, 2, 2)


def test_finds_runs_in_edge_case_rows_without_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a\ta\na\va\fa\ra A"), (2, "a\xa0a a a a a")]
    result_df = find_periodic_runs(
        documents(spark, rows).withColumn("runs", F.lit("replaced"))
    )
    for (_, text), row in zip(rows, result_df.collect(), strict=True):
        runs = reference_runs(split_words(text))
        assert (row.n_words, list(map(tuple, row.runs)), row.key) == (
            len(split_words(text)),
            runs,
            "extra",
        )
        assert row.collapsed == reference_collapsed_text(split_words(text), runs)
    assert "Exchange" not in get_final_plan(result_df)
    assert find_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        find_periodic_runs(result_df, min_repeats=1)


def test_most_repeated_run_breaks_ties_by_first_occurrence(spark):
    rows = [
        (1, "a b " * 6 + "c " * 6),
        (2, "a b " * 6 + "c " * 7),
        (3, "no run"),
        (4, "la " * 200_000),
    ]
    result_df = find_periodic_runs(documents(spark, rows)).withColumn(
        "top", most_repeated_run(F.col("runs"))
    )
    expected = [
        ((0, 12, 2), "a b c"),
        ((12, 7, 1), "a b c"),
        (None, "no run"),
        ((0, 200_000, 1), "la"),
    ]
    assert_rows(result_df, "top collapsed", *expected)
