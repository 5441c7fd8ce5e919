import math

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm.crowds import (
    DenseCluster,
    find_crowds,
    cosine_to_distance,
    assign_to_clusters,
)
from carelake.llm.embeddings import CrossPolytopeHash, link_similar_vectors
from tests.llm.corpus import brute_force_components, documents
from tests.support import assert_rows

MAX_DISTANCE = cosine_to_distance(0.95)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(
    rng: np.random.Generator, count: int, num_clusters: int
) -> np.ndarray:
    """Generate unit vectors with a cosine similarity of about 0.75 within each cluster."""
    directions = unit(rng.standard_normal((num_clusters, 64)))[
        np.arange(count) % num_clusters
    ]
    return unit(math.sqrt(0.75) * directions + rng.standard_normal((count, 64)) / 16)


def partners(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * unit(
        noise - np.vecdot(noise, vectors)[:, None] * vectors
    )


def test_finds_dense_clusters_and_ignores_scattered_vectors_and_near_duplicates():
    rng = np.random.default_rng(0)
    clustered = generate_clustered_vectors(rng, 600, 3)
    scattered = unit(rng.standard_normal((600, 64)))
    near_duplicates = partners(rng, np.repeat(scattered[:1], 300, 0), 0.99)
    clusters = find_crowds(
        np.vstack([clustered, scattered, near_duplicates]),
        10,
        MAX_DISTANCE,
        least_size=1000,
    )
    assert [cluster.size for cluster in clusters] == pytest.approx([2000] * 3, abs=30)
    assert [cluster.distance for cluster in clusters] == pytest.approx(
        [0.5] * 3, abs=0.02
    )
    assert find_crowds(clustered, 1, MAX_DISTANCE, least_size=1000) == []


@pytest.mark.parametrize("seed", range(5))
def test_assignment_covers_every_similar_pair_within_cosine_bound_for_any_centres(seed):
    rng = np.random.default_rng(seed)
    vectors = unit(rng.standard_normal((500, 3)))
    centres = unit(rng.standard_normal((6, 3)))
    clusters = [
        DenseCluster(centre * rng.uniform(0.5, 1), rng.uniform(0.1, 1), 0, 0, None)
        for centre in centres
    ]
    covered = np.zeros((len(vectors), len(vectors)), bool)
    for cluster_id, rows, cosines in assign_to_clusters(
        vectors, clusters, MAX_DISTANCE, 0.6
    ):
        if cluster_id is None:
            covered[np.ix_(rows, rows)] = True
        else:
            residuals = unit(vectors[rows] - clusters[cluster_id].centre)
            bound = np.maximum.outer(cosines, cosines)
            covered[np.ix_(rows, rows)] |= (bound >= 0.6) & (
                residuals @ residuals.T >= bound - 1e-9
            )
    assert covered[vectors @ vectors.T >= 0.95].all()


def test_centred_hashing_meets_target_recall_with_few_false_positives():
    rng = np.random.default_rng(1)
    members = generate_clustered_vectors(rng, 1000, 2)
    clusters = find_crowds(members, 40, MAX_DISTANCE, least_size=1000)
    # Besides typical members, include vectors at the cluster centre, on its boundary and just outside it.
    axis = unit(np.repeat(clusters[0].centre[None], 100, 0))
    vectors = np.vstack(
        [
            members,
            *(partners(rng, axis, cosine) for cosine in (0.999, 0.95, 0.92, 0.75, 0.6)),
        ]
    )

    def shares_bucket(
        hasher: CrossPolytopeHash, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        buckets = (
            hasher.buckets(pa.array(side.tolist())).to_pylist()
            for side in (left, right)
        )
        return np.array([not set(a).isdisjoint(b) for a, b in zip(*buckets)])

    plain, centred = (
        CrossPolytopeHash.sized_for(40_000, 0.95, 0.99, 4, 0, known)
        for known in ([], clusters)
    )
    collisions = shares_bucket(centred, vectors, partners(rng, vectors, 0.95))
    assert (
        collisions.mean() >= 0.985 and collisions.reshape(-1, 100).mean(1).min() >= 0.95
    )
    assert shares_bucket(centred, members[2:], members[:-2]).mean() <= 0.003
    assert shares_bucket(plain, members[2:], members[:-2]).mean() >= 0.1


def test_links_match_brute_force_with_dense_clusters(spark, monkeypatch):
    rng = np.random.default_rng(2)
    detected_clusters = []
    vectors = np.vstack(
        [generate_clustered_vectors(rng, 500, 2), unit(rng.standard_normal((50, 64)))]
    )
    vectors = np.vstack(
        [
            vectors,
            partners(rng, vectors[::5], 0.951),
            partners(rng, vectors[::7], 0.949),
            vectors[:5],
        ]
    )
    edge_cases = [
        (-1, None),
        (-2, [0.0] * 64),
        (-3, [1.0, 2.0]),
        (None, [math.nan] * 64),
    ]

    def spy_find_crowds(*args):
        detected_clusters.extend(clusters := find_crowds(*args))
        return clusters

    monkeypatch.setattr("carelake.llm.embeddings.find_crowds", spy_find_crowds)
    embeddings_df = documents(
        spark,
        [*enumerate(vectors.tolist()), *edge_cases],
        "vec_id long, embedding array<double>",
    )
    components_df = link_similar_vectors(
        embeddings_df, block_vectors=40, sample_vectors=200
    )
    is_similar = (vectors @ vectors.T >= 0.95).tolist()
    expected = brute_force_components(
        [(i, i) for i in range(len(vectors))], lambda i, j: is_similar[i][j]
    )
    assert len(detected_clusters) == 2
    assert_rows(
        components_df,
        "vec_id n_links component_id",
        *expected,
        *((vec_id, 0, vec_id) for vec_id, _ in edge_cases),
    )
