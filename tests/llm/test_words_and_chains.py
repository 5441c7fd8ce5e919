import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm.chains import Lattice
from carelake.llm.frames import top_k_by_count
from carelake.llm.words import (
    BoundedCache,
    Words,
    split_before_spaces,
    lengths_to_offsets,
    split_words,
    iter_text_blocks,
)

TEXTS = st.lists(st.text("ab é\t\n\x0b\x1c\xa0", max_size=12), min_size=2, max_size=6)


def listed(words: Words) -> list[list[str]]:
    return [
        words.distinct.take(words.codes[start:stop]).to_pylist()
        for start, stop in pairwise(words.offsets)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    assert listed(split_words(pa.array(texts)[1:])) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[1:]
    ]


@settings(deadline=None)
@given(TEXTS)
def test_batching_and_splitting_are_lossless(texts):
    blocks = iter_text_blocks(pa.array(texts), block_bytes=10)
    assert [
        "".join(parts)
        for block in blocks
        for parts in listed(split_before_spaces(block))
    ] == texts


def test_bounded_cache_stays_within_memory_budget():
    cache = BoundedCache(len, budget_bytes=2000)
    assert [cache[str(i)] for i in range(1000, 2000)] == [4] * 1000 and len(cache) < 20


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    initial = rng.random(3)
    transitions = rng.random((3, 3))
    potentials = rng.random((lengths.sum(), 3))
    lattice = Lattice(lengths)
    scales = lattice.forward(initial, transitions, lattice.arrange(potentials))[1][
        lattice.cells
    ]
    posteriors, transition_counts = lattice.forward_backward(
        initial, transitions, lattice.arrange(potentials)
    )

    expected_posteriors = np.zeros_like(potentials)
    expected_transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(np.unique(lengths_to_offsets(lengths))):
        positions = np.arange(start, stop)
        paths = np.array(list(product(range(3), repeat=stop - start)))
        weights = initial[paths[:, 0]] * transitions[paths[:, :-1], paths[:, 1:]].prod(
            1
        )
        weights *= potentials[positions, paths].prod(1)
        np.testing.assert_allclose(scales[start:stop].prod(), weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            expected_posteriors[positions, path] += probability
            np.add.at(expected_transition_counts, (path[:-1], path[1:]), probability)
    np.testing.assert_allclose(posteriors[lattice.cells], expected_posteriors)
    np.testing.assert_allclose(transition_counts, expected_transition_counts)


def test_top_k_by_count_breaks_ties_by_word(spark, many_partitions):
    columns = [
        "format_string('w%04d', id) AS word",
        "if(id = 1000, 9, 7) AS count",
        "int(id < 3) AS part",
    ]
    counts_df = spark.range(1001).selectExpr(*columns)
    assert sorted(top_k_by_count(counts_df, "word", 1000)["word"].to_pylist())[-2:] == [
        "w0998",
        "w1000",
    ]
    top_per_group = sorted(
        top_k_by_count(counts_df, "word", 4, "part")["word"].to_pylist()
    )
    assert top_per_group == [*(f"w000{i}" for i in range(6)), "w1000"]
