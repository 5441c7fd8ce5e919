import math
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import queries
from carelake.llm.embeddings import (
    CrossPolytopeHash,
    multiprobe_buckets,
    hadamard_transform,
    link_similar_vectors,
)
from carelake.llm.words import extend_hashes
from tests.llm.corpus import brute_force_components, documents
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def close(one: list | None, other: list | None) -> bool:
    if (
        not one
        or not other
        or len(one) != len(other)
        or None in one + other
        or not np.isfinite(one + other).all()
    ):
        return False
    return (
        any(one)
        and any(other)
        and np.dot(one, other) / (math.hypot(*one) * math.hypot(*other)) >= 0.95
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize(
    ("axes", "probes"), [((64,), 4), ((64, 5), 1), ((7, 6, 1), 4), ((3, 2), 9)]
)
def test_multiprobe_selects_lowest_cost_vertex_combinations(axes, probes):
    rng = np.random.default_rng(0)
    rotations = [rng.standard_normal((size, 40), np.float32) for size in axes]

    def score_vertices(values: np.ndarray) -> list[tuple]:
        return [
            ((max(abs(values)) - abs(value)) ** 2, 2 * axis + int(value < 0))
            for axis, value in enumerate(values)
        ]

    def hash_to_bucket(combination: tuple) -> int:
        return reduce(
            extend_hashes,
            (vertex for _, vertex in combination),
            np.array([7], np.uint64),
        ).item()

    for column, buckets in enumerate(multiprobe_buckets(rotations, probes, 7)):
        combinations = product(
            *(score_vertices(rotated[:, column]) for rotated in rotations)
        )
        cheapest = sorted(
            combinations, key=lambda combination: sum(cost for cost, _ in combination)
        )[:probes]
        assert buckets.tolist() == list(map(hash_to_bucket, cheapest))


def test_tied_coordinates_produce_distinct_probes():
    ties = [np.array([[0, 1]] * 64, np.float32)] * 2
    assert [
        len(set(buckets)) for buckets in multiprobe_buckets(ties, 4, 0).tolist()
    ] == [4, 4]


@pytest.mark.parametrize(
    ("length", "table_size"), [(3, 10**3), (64, 10**5), (200, 10**8)]
)
def test_pairs_at_threshold_collide_at_target_recall(length, table_size):
    base, noise = np.random.default_rng(1).standard_normal((2, 1000, length))
    base /= np.linalg.norm(base, axis=1)[:, None]
    noise -= np.vecdot(noise, base)[:, None] * base
    neighbours = (
        0.95 * base
        + math.sqrt(1 - 0.95**2) * noise / np.linalg.norm(noise, axis=1)[:, None]
    )
    hasher = CrossPolytopeHash.sized_for(
        table_size, threshold=0.95, recall=0.99, probes=4, seed=0
    )
    base_buckets, near_buckets, far_buckets = (
        hasher.buckets(pa.array(side.tolist())).to_pylist()
        for side in (base, neighbours, noise)
    )
    assert (
        np.mean([not set(a).isdisjoint(b) for a, b in zip(base_buckets, near_buckets)])
        >= 0.975
    )
    assert (
        np.mean([not set(a).isdisjoint(b) for a, b in zip(base_buckets, far_buckets)])
        <= 0.005
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(48)
    vectors = [
        *(centre + 0.2 * rng.standard_normal((120, 48))),
        *rng.standard_normal((100, 48)),
        *[centre] * 30,
    ]
    vectors = [vector.tolist() for vector in vectors] + [
        [math.cos(i / 4), math.sin(i / 4)] for i in range(12)
    ]
    # The first two have a cosine similarity of exactly 19/20; the third differs from the first only by a signed zero.
    vectors += [
        [1.0, 0, 0, 0, 0],
        [19.0, 6, 1, 1, 1],
        [1.0, -0.0, 0, 0, 0],
        [1.0] * 3000,
        [2.0] * 3000,
    ]
    vectors += 2 * [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (None, vectors[0]),
        (None, None),
    ]
    rows += rows[:3]
    components_df = link_similar_vectors(
        documents(spark, rows, SCHEMA), block_vectors=20
    )
    assert_rows(
        components_df,
        "*",
        *((*row, row[0] == row[2]) for row in brute_force_components(rows, close)),
    )


def test_query_links_vectors_regardless_of_magnitude_and_label(spark, tmp_path):
    rows = [(5, [1e300, 2e300], 0), (2, [1e-300, 2e-300], 1), (9, [2.0, -1.0], None)]
    documents(spark, rows, f"{SCHEMA}, label int").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_rows(
        queries.embedding_duplicates(spark, tmp_path),
        "*",
        (5, 1, 2, False),
        (2, 1, 2, True),
        (9, 0, 9, True),
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # Cosine similarity to the first is exactly 19/20 for the second; the third is lower by less than float32 precision.
    vectors = [
        [1.0, 0, 0, 0, 0],
        [19.0, 6, 1, 1, 1],
        [19.0, -6, -1, -1, -1 - 2**-23],
        [1.0, None],
        None,
        [0.0],
    ]
    components_df = link_similar_vectors(
        documents(
            spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
        )
    )
    assert_rows(
        components_df,
        "vec_id n_links component_id",
        (0, 1, 0),
        (1, 1, 0),
        *((i, 0, i) for i in range(2, 6)),
    )


def test_empty_input_returns_no_rows(spark):
    assert link_similar_vectors(documents(spark, [], SCHEMA)).collect() == []
