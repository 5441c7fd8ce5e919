"""Detection of dense clusters: large groups of vectors that share a direction but are not near duplicates.

Hashed relative to the origin, a dense cluster falls into a few hot buckets and all its members become candidate pairs.
Recentred on its centroid, it is spread evenly. Translation preserves distances, so the angle between two linked vectors
still has a bound, which depends on their distance from the centroid (after Andoni and Razenshteyn, "Optimal
Data-Dependent Hashing for Approximate Near Neighbors", 2015).

Clusters are detected on a sample and affect only the cost of a search: for any centres and radii, `assign_to_clusters`
ensures that both vectors of a linked pair are hashed relative to a common centre.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Below this cosine similarity, LSH needs too many tables to make linked vectors collide.
MIN_COSINE = 0.55
COSINE_GRID = np.linspace(-1, 1, 101)

_NEIGHBOUR_COSINE = 0.45
_MIN_CLUSTER_SAMPLES = 12
_MEAN_SHIFT_ITERATIONS = 4
_RADIUS_SLACK = 1.1


@dataclass(frozen=True)
class DenseCluster:
    """A cluster of about `size` unit vectors within `radius` of `centre`, at a median `distance` from it."""

    centre: np.ndarray
    radius: float
    distance: float
    size: int
    spread: np.ndarray
    """Normalized histogram, over `COSINE_GRID`, of the members' pairwise cosines after recentring."""


def cosine_to_distance(threshold: float) -> float:
    """Return the Euclidean distance between two unit vectors whose cosine similarity is `threshold`."""
    return math.sqrt(2 - 2 * threshold)


def min_neighbour_cosines(
    distances: np.ndarray | float, link_distance: float
) -> np.ndarray:
    """Return a lower bound on the recentred cosine between a point and any neighbour within `link_distance`.

    `distances` are the points' distances from the centre. The result is 0 where no positive bound exists.
    """
    return np.sqrt(1 - np.minimum(link_distance / np.maximum(distances, 1e-6), 1) ** 2)


def _cosine_histogram(points: np.ndarray) -> np.ndarray:
    unit_vectors = points / np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), 1e-6
    )
    bins = np.rint(
        ((unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)] + 1)
        / 2
        * (len(COSINE_GRID) - 1)
    )
    return np.bincount(bins.astype(int), minlength=len(COSINE_GRID)) / len(bins)


def find_crowds(
    sample: np.ndarray, sample_weight: float, link_distance: float, least_size: int
) -> list[DenseCluster]:
    """Find dense clusters with an estimated size of at least `least_size`, densest first.

    Each sampled unit vector represents `sample_weight` vectors. The vector with the most neighbours seeds a cluster,
    whose centre is then refined by mean shift. Groups of near duplicates are skipped: recentring cannot separate their
    members, and they are already cheap to link.
    """
    adjacency = sample @ sample.T >= _NEIGHBOUR_COSINE
    unassigned = np.ones(len(sample), bool)
    neighbour_counts = adjacency.sum(1)
    clusters = []
    while (
        unassigned.any() and neighbour_counts[unassigned].max() >= _MIN_CLUSTER_SAMPLES
    ):
        seed_index = np.argmax(neighbour_counts * unassigned)
        members = adjacency[seed_index] & unassigned
        for _ in range(_MEAN_SHIFT_ITERATIONS):
            centre = sample[members].mean(0)
            members = unassigned & (
                sample @ centre >= _NEIGHBOUR_COSINE * np.linalg.norm(centre)
            )
            members[seed_index] = True
        centre = sample[members].mean(0)
        distances = np.linalg.norm(sample[members] - centre, axis=1)
        median_distance = float(np.median(distances))
        size = round(sample_weight * len(distances))
        if (
            size >= least_size
            and min_neighbour_cosines(median_distance, link_distance) > MIN_COSINE
        ):
            radius = _RADIUS_SLACK * float(distances.max())
            clusters.append(
                DenseCluster(
                    centre,
                    radius,
                    median_distance,
                    size,
                    _cosine_histogram(sample[members] - centre),
                )
            )
        unassigned &= ~members
        neighbour_counts -= adjacency[members].sum(0)
    return clusters


def assign_to_clusters(
    unit_vectors: np.ndarray,
    clusters: Sequence[DenseCluster],
    link_distance: float,
    min_cosine: float,
) -> Iterator[tuple[int | None, np.ndarray, np.ndarray | None]]:
    """Yield each cluster's index, the rows to hash relative to its centre, and their `min_neighbour_cosines`.

    A vector's primary cluster is the first one that contains it. It is also assigned to any earlier cluster whose
    boundary is within `link_distance`, so two linked vectors always share the earlier of their primary clusters.

    The last item has index None and lists the rows to hash relative to the origin: vectors with no primary cluster,
    and vectors so close to a centre that the recentred cosine of a link could fall below `min_cosine`.
    """
    unassigned = np.ones(len(unit_vectors), bool)
    near_centre = np.zeros(len(unit_vectors), bool)
    for cluster_index, cluster in enumerate(clusters):
        if len(cluster.centre) == unit_vectors.shape[1]:
            distances = np.linalg.norm(unit_vectors - cluster.centre, axis=1)
            rows = np.flatnonzero(
                unassigned & (distances <= cluster.radius + link_distance)
            )
            cosines = min_neighbour_cosines(distances[rows], link_distance)
            near_centre[rows[cosines < min_cosine]] = True
            unassigned &= distances > cluster.radius
            yield cluster_index, rows, cosines
    yield None, np.flatnonzero(unassigned | near_centre), None
