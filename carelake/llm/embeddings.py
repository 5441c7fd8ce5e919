"""Near-duplicate vector detection using multiprobe cross-polytope locality-sensitive hashing (LSH).

Each vector is pseudo-randomly rotated, using three rounds of sign flips and fast Hadamard transforms, then mapped to
the nearest vertex of a cross-polytope: its largest coordinate by magnitude, with that coordinate's sign. A bucket
combines one vertex from each of several polytopes, and a vector probes its few closest buckets in each table (Andoni et
al., "Practical and Optimal LSH for Angular Distance", 2015). Candidate pairs that collide in a bucket are verified by
their exact cosine similarity.

Embeddings often share a direction, either globally or per topic. These dense clusters (see `crowds`) are recentred
before hashing.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.buckets import shared_buckets
from carelake.llm.crowds import (
    MIN_COSINE,
    COSINE_GRID,
    DenseCluster,
    find_crowds,
    min_neighbour_cosines,
    cosine_to_distance,
    assign_to_clusters,
)
from carelake.llm.frames import apply_per_group_batch, stored, deterministic_uniform
from carelake.llm.linking import (
    LINK_SCHEMA,
    TILE_KEY_COLUMNS,
    get_candidate_pairs,
    assign_components,
    deduplicate_items,
    find_links,
    filter_pairs,
    summarize_links,
)
from carelake.llm.words import extend_hashes, lengths_to_offsets, sum_segments
from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.runtime import get_target_parallelism

# A polytope spans this many rotated coordinates, so collision probability does not depend on the vector dimension.
_POLYTOPE_DIM = 64
_ROTATION_ROUNDS = 3
_HASH_BLOCK_VALUES = 2**16
_CALIBRATION_PAIRS = 4000
# Pairs in a recentred cluster collide less often, so calibration needs more samples. It runs at the cosines below.
_CLUSTER_CALIBRATION_PAIRS = 32_000
_CALIBRATED_COSINES = np.linspace(MIN_COSINE, 0.99, 12)
# Lower collision probabilities cannot be estimated accurately enough to guarantee recall.
_MIN_COLLISION_PROBABILITY = 0.002
# A false-positive collision shuffles a whole vector, which costs about as much as `_MEETING_COST` tables.
# Up to `_FEW_MEETINGS` such collisions per vector are not worth avoiding.
_MEETING_COST, _FEW_MEETINGS = 16, 8
_MAX_SAMPLE_VALUES = 2**23
_ENTRIES_PER_TASK = 2**24
_EMPTY_VECTORS = pa.array([], pa.list_(pa.float64()))
# Up to this many blocks, comparing all pairs in a cluster is cheaper than recentring and hashing it.
_OVERSIZED_GROUP_BLOCKS = 4
# Tolerance well above the floating-point rounding error of a cosine.
_MARGIN = 1e-9


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). n must be a power of two."""
    size, result, scratch = (
        len(columns),
        columns / columns.dtype.type(math.sqrt(len(columns))),
        np.empty_like(columns),
    )
    for level in range(size.bit_length() - 1):
        halves, butterflies = (
            values.reshape(2**level, 2, -1) for values in (result, scratch)
        )
        np.add(halves[:, 0], halves[:, 1], out=butterflies[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=butterflies[:, 1])
        result, scratch = scratch, result
    return result


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Stack equal-dimension vectors as rows, each scaled losslessly by a power of two so squaring cannot overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    rows = _rescale_vectors(vectors)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hash_vectors(vectors: pa.Array) -> pa.Array:
    """Return the SHA-256 of each vector's components, or null if the vector is null, empty, zero or non-finite."""
    # Null components become NaN, and adding zero normalizes -0.0 to 0.0.
    values = vectors.flatten().to_numpy(zero_copy_only=False) + 0
    offsets = lengths_to_offsets(vectors.value_lengths().fill_null(0).to_numpy())
    valid_mask = (sum_segments(~np.isfinite(values), offsets) == 0) & (
        sum_segments(values != 0, offsets) > 0
    )
    spans = zip(offsets.tolist(), offsets[1:].tolist(), valid_mask.tolist())
    return pa.array(
        [
            sha256(values[start:end]).digest() if is_valid else None
            for start, end, is_valid in spans
        ],
        pa.binary(),
    )


def _top_k_indices(keys: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the `k` largest uint32 keys in each column, largest first, without sorting.

    The low bits of each key are replaced by its row index. Subtracting the maximum then zeroes that key, while unsigned
    wraparound moves the others above it and preserves their order.
    """
    index_mask = np.uint32((1 << (len(keys) - 1).bit_length()) - 1)
    keys, deltas = keys & ~index_mask, np.empty(
        (min(k, len(keys)), keys.shape[1]), np.uint32
    )
    keys |= np.arange(len(keys), dtype=np.uint32)[:, None]
    for delta in deltas:
        keys -= keys.max(0, out=delta)
    return np.array(list(accumulate(deltas)), np.intp) & index_mask


def multiprobe_buckets(
    rotations: Sequence[np.ndarray], probes: int, salt: int | np.ndarray
) -> np.ndarray:
    """Return one row per vector with the hashes of its `probes` closest buckets.

    Each rotation holds one float32 column per vector. The cost of a vertex is the squared gap between the magnitude of
    its coordinate and the largest magnitude. The lowest-cost combinations are built up one polytope at a time. Floats
    are ranked by bit pattern, which orders them by magnitude once the sign bit is dropped.
    """
    columns = np.arange(rotations[0].shape[1])

    def gather(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return matrix.take(rows * len(columns) + columns)

    buckets = np.full((1, len(columns)), salt, np.uint64)
    costs = np.zeros((1, len(columns)), np.float32)
    for rotated in rotations:
        top_axes = _top_k_indices(rotated.view(np.uint32) << 1, probes)
        values = gather(rotated, top_axes)
        vertices = 2 * top_axes + (values < 0)
        vertex_costs = (np.abs(values[0]) - np.abs(values)) ** 2
        combined_costs = (costs[:, None] + vertex_costs).reshape(-1, len(columns))
        best_indices = _top_k_indices(~combined_costs.view(np.uint32), probes)
        prefix_indices = best_indices // len(top_axes)
        next_vertices = gather(
            vertices, best_indices - prefix_indices * len(top_axes)
        ).astype(np.uint64)
        buckets = extend_hashes(gather(buckets, prefix_indices), next_vertices)
        costs = gather(combined_costs, best_indices)
    return buckets.T


def _estimate_collision_probabilities(
    polytope_dims: Sequence[int],
    cosines: Sequence[float],
    probes: int,
    seed: int,
    num_pairs: int = _CALIBRATION_PAIRS,
) -> np.ndarray:
    """Estimate, for each cosine, the probability that a pair collides in one table with the given `polytope_dims`.

    The probability depends only on the angle between the vectors, so it is measured on random pairs.
    """
    rng = np.random.default_rng(seed)
    collisions = np.zeros(len(cosines), np.int64)

    def probe_buckets(rotations: np.ndarray) -> np.ndarray:
        columns = [
            np.ascontiguousarray(rotated.T[:dim], np.float32)
            for rotated, dim in zip(rotations, polytope_dims)
        ]
        return multiprobe_buckets(columns, probes, 0)

    for _ in range(num_pairs // _CALIBRATION_PAIRS):
        base, noise = rng.standard_normal(
            (2, len(polytope_dims), _CALIBRATION_PAIRS, _POLYTOPE_DIM)
        )
        base_buckets = probe_buckets(base)
        for i, cosine in enumerate(cosines):
            perturbed_buckets = probe_buckets(
                cosine * base + math.sqrt(1 - cosine**2) * noise
            )
            collisions[i] += np.count_nonzero(
                (base_buckets[:, :, None] == perturbed_buckets[:, None, :]).any((1, 2))
            )
    return np.maximum(collisions, 1) / (num_pairs + 1)


def _num_tables_for_recall(collision_prob: float, recall: float) -> int:
    return math.ceil(math.log(1 - recall, 1 - collision_prob))


def _choose_polytope_dims(min_buckets: int) -> tuple[int, ...]:
    """Return polytope dimensions that give at least `min_buckets` buckets. All but the last are full size."""
    num_full = math.ceil(math.log(min_buckets, 2 * _POLYTOPE_DIM)) - 1
    return (_POLYTOPE_DIM,) * num_full + (
        min(
            math.ceil(min_buckets / (2 * _POLYTOPE_DIM) ** num_full / 2), _POLYTOPE_DIM
        ),
    )


def _choose_cluster_polytope_dims(
    cluster: DenseCluster, link_distance: float, recall: float, probes: int, seed: int
) -> tuple[int, ...]:
    """Choose the coarsest buckets that give a cluster few false positives, falling back to the lowest total cost.

    Finer buckets need more tables. The collision probability of unlinked pairs is interpolated between that of linked
    pairs and that of random pairs.
    """
    link_cosine = float(min_neighbour_cosines(cluster.distance, link_distance))
    costs = {}
    for doublings in range(16):
        dims = _choose_polytope_dims(cluster.size * probes**2 << doublings)
        (collision_prob,) = _estimate_collision_probabilities(
            dims, [link_cosine], probes, seed
        )
        num_tables = _num_tables_for_recall(collision_prob, recall)
        random_prob = probes**2 / math.prod(2 * dim for dim in dims)
        prob_by_cosine = np.exp(
            np.interp(
                COSINE_GRID,
                [0, link_cosine],
                np.log([random_prob, collision_prob]),
                right=-np.inf,
            )
        )
        false_positives = (
            cluster.size * cluster.spread @ np.minimum(num_tables * prob_by_cosine, 1)
        )
        if costs and collision_prob < 2 * _MIN_COLLISION_PROBABILITY:
            break
        if false_positives <= _FEW_MEETINGS:
            return dims
        costs[dims] = num_tables + _MEETING_COST * false_positives
    return min(costs, key=costs.get)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH with `tables` hash tables, `polytopes` vertices per bucket and `probes` probes per table.

    The dense clusters in `crowds` use separate tables, with polytope dimensions `crowd_axes`. `crowd_tables` gives the
    number of tables a link needs at each recentred cosine in `crowd_cosines`. Each vector is hashed into enough tables
    for its lowest possible link cosine.
    """

    tables: int
    polytopes: int
    probes: int
    seed: int = 0
    reach: float = 0.0
    crowds: Sequence[DenseCluster] = ()
    crowd_axes: Sequence[int] = ()
    crowd_cosines: Sequence[float] = ()
    crowd_tables: Sequence[int] = ()

    @classmethod
    def sized_for(
        cls,
        vectors: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
        clusters: Sequence[DenseCluster] = (),
    ) -> "CrossPolytopeHash":
        """Build a hasher with enough polytopes to keep false positives rare and tables for `recall` at `threshold`."""
        polytopes = math.ceil(
            math.log(max(vectors, 2) * probes**2 * 16, 2 * _POLYTOPE_DIM)
        )
        (collision_prob,) = _estimate_collision_probabilities(
            (_POLYTOPE_DIM,) * polytopes, [threshold], probes, seed
        )
        base_hasher = cls(
            _num_tables_for_recall(collision_prob, recall),
            polytopes,
            probes,
            seed,
            cosine_to_distance(threshold),
        )
        if not clusters:
            return base_hasher
        dims = _choose_cluster_polytope_dims(
            max(clusters, key=lambda cluster: cluster.size),
            base_hasher.reach,
            recall,
            probes,
            seed,
        )
        probs = _estimate_collision_probabilities(
            dims, _CALIBRATED_COSINES, probes, seed, _CLUSTER_CALIBRATION_PAIRS
        )
        # Enforce monotonicity despite sampling noise: recall relies on lower cosines never getting fewer tables.
        probs = np.minimum.accumulate(probs[::-1])[::-1]
        cosines = _CALIBRATED_COSINES[probs >= _MIN_COLLISION_PROBABILITY].tolist()
        table_counts = [
            _num_tables_for_recall(prob, recall)
            for prob in probs[probs >= _MIN_COLLISION_PROBABILITY]
        ]
        clusters = [
            cluster
            for cluster in clusters
            if min_neighbour_cosines(cluster.distance, base_hasher.reach) > cosines[0]
        ]
        return replace(
            base_hasher,
            crowds=clusters,
            crowd_axes=dims,
            crowd_cosines=cosines,
            crowd_tables=table_counts,
        )

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's buckets across all its tables. Vectors of different dimensions never share a bucket."""
        chunks = [(np.empty(0, np.int64), np.empty((0, self.probes), np.uint64))]
        for centre_id, rows, points, table_counts in self._views(vectors):
            chunks += [
                (rows[indices], hashes)
                for indices, hashes in self._hash(centre_id, points, table_counts)
            ]
        row_indices, hashes = map(np.concatenate, zip(*chunks))
        offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(vectors)) * self.probes
        )
        return pa.ListArray.from_arrays(
            offsets,
            hashes[np.argsort(row_indices, kind="stable")].view(np.int64).ravel(),
        )

    def mean_buckets(self, sample: pa.Array) -> float:
        """Estimate the mean number of buckets per vector from a sample."""
        total_tables = sum(
            int(table_counts.sum()) for *_, table_counts in self._views(sample)
        )
        return self.probes * max(total_tables / max(len(sample), 1), self.tables)

    def _views(
        self, vectors: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (centre id, row indices, recentred vectors, table counts) in bounded blocks. Id 0 is the origin."""
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            indices = np.flatnonzero(dims == dim)
            block_size = _HASH_BLOCK_VALUES // max(dim, _POLYTOPE_DIM) + 1
            for block in np.split(indices, range(block_size, len(indices), block_size)):
                unit_vectors = _normalize_vectors(vectors.take(block))
                for cluster_index, rows, cosines in assign_to_clusters(
                    unit_vectors,
                    self.crowds,
                    self.reach,
                    min(self.crowd_cosines, default=1),
                ):
                    if cluster_index is None:
                        yield 0, block[rows], unit_vectors[rows], np.full(
                            len(rows), self.tables
                        )
                    else:
                        table_counts = np.ceil(
                            np.exp(
                                np.interp(
                                    cosines,
                                    self.crowd_cosines,
                                    np.log(self.crowd_tables),
                                )
                            )
                        )
                        yield cluster_index + 1, block[rows], unit_vectors[
                            rows
                        ] - self.crowds[cluster_index].centre, table_counts.astype(int)

    def _hash(
        self, centre_id: int, points: np.ndarray, table_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and probed buckets, with one entry per row for each of its tables.

        Row `i` is hashed into the first `table_counts[i]` tables.
        """
        dim = points.shape[1]
        rng = np.random.default_rng(self.seed)
        polytope_dims = (
            self.crowd_axes if centre_id else (_POLYTOPE_DIM,) * self.polytopes
        )
        padded = np.zeros(
            (max(_POLYTOPE_DIM, 1 << (dim - 1).bit_length()), len(points)), np.float32
        )
        padded[:dim], next_table = points.T, 0
        while len(rows := np.flatnonzero(table_counts > next_table)):
            # As fewer rows remain for the later tables, process more tables per batch.
            batch_tables = np.arange(
                next_table,
                min(
                    next_table
                    + max(_HASH_BLOCK_VALUES // (len(padded) * len(rows)), 1),
                    table_counts.max(),
                ),
            )
            draws = rng.random(
                (
                    len(batch_tables),
                    len(polytope_dims),
                    _ROTATION_ROUNDS,
                    len(padded),
                    1,
                )
            )
            rotations = []
            unrotated = padded.take(rows, 1)[:, None]
            for polytope_dim, round_signs in zip(
                polytope_dims,
                np.moveaxis(np.where(draws < 0.5, np.float32(-1), np.float32(1)), 0, 3),
            ):
                columns = unrotated
                for signs in round_signs:
                    columns = hadamard_transform(np.multiply(columns, signs, order="C"))
                rotations.append(columns[:polytope_dim].reshape(polytope_dim, -1))
            row_indices = np.tile(rows, len(batch_tables))
            table_ids = np.repeat(batch_tables, len(rows))
            salts = extend_hashes(
                np.full(len(table_ids), dim << 32 | centre_id, np.uint64),
                table_ids.astype(np.uint64),
            )
            is_needed = table_ids < table_counts[row_indices]
            next_table = batch_tables[-1] + 1
            yield row_indices[is_needed], multiprobe_buckets(
                rotations, self.probes, salts
            )[is_needed]


def _sample_vectors(
    items: DataFrame, num_items: int, sample_size: int, seed: int
) -> pa.Array:
    """Sample up to `sample_size` vectors deterministically by content, taking fewer if they are high-dimensional."""
    max_dim = items.select(F.max(F.size("vector"))).first()[0] or 1
    sample_size = min(sample_size, _MAX_SAMPLE_VALUES // max_dim)
    draw = deterministic_uniform(F.col("key"), seed=seed)
    sampled = (
        items.where(draw < 2 * sample_size / num_items)
        .orderBy(draw)
        .limit(sample_size)
        .select("vector", draw.alias("draw"))
    )
    return (
        stored(sampled, "sampled-vectors")
        .toArrow()
        .sort_by("draw")["vector"]
        .combine_chunks()
    )


def _find_clusters_by_dimension(
    sample: pa.Array, num_items: int, threshold: float, min_size: int
) -> Iterator[DenseCluster]:
    dims = sample.value_lengths().to_numpy()
    for dim in np.unique(dims):
        unit_vectors = _normalize_vectors(sample.filter(dims == dim))
        yield from find_crowds(
            unit_vectors,
            num_items / len(sample),
            cosine_to_distance(threshold),
            min_size,
        )


def _repartition_for_hashing(items: DataFrame, num_entries: int) -> DataFrame:
    """Size partitions by hashing work rather than bytes, keeping consecutive nodes together for packing."""
    num_partitions = max(
        get_target_parallelism(items.sparkSession), num_entries // _ENTRIES_PER_TASK
    )
    return items.repartitionByRange(num_partitions, "node").sortWithinPartitions("node")


def _verify_candidate_pairs(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the links among the candidate pairs of one or more tiles. All vectors must have the same dimension."""
    vectors = _rescale_vectors(tile["vector"].combine_chunks())
    squared_norms = np.vecdot(vectors, vectors)

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.vecdot(vectors[left], vectors[right])
            / np.sqrt(squared_norms[left] * squared_norms[right])
            >= threshold
        )

    # A matrix product is fast, but its rounding varies with the tile, so borderline pairs are rechecked individually.
    left, right = get_candidate_pairs(tile)
    unit_vectors = vectors / np.sqrt(squared_norms)[:, None]
    margins = (unit_vectors @ unit_vectors.T)[left, right] - threshold
    is_match = margins > _MARGIN
    is_borderline = np.abs(margins) <= _MARGIN
    verified_left, verified_right = filter_pairs(
        (left[is_borderline], right[is_borderline]), meets_threshold, vectors[0].nbytes
    )
    return summarize_links(
        tile,
        (
            np.append(left[is_match], verified_left),
            np.append(right[is_match], verified_right),
        ),
    )


def _link(threshold: float, tiles: DataFrame) -> DataFrame:
    def verify_by_dimension(batch: pa.Table) -> pa.Table:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        return pa.concat_tables(
            _verify_candidate_pairs(threshold, batch.filter(dims == dim))
            for dim in np.unique(dims)
        )

    return apply_per_group_batch(
        tiles, TILE_KEY_COLUMNS, verify_by_dimension, LINK_SCHEMA
    )


def link_similar_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    probes: int = 4,
    block_vectors: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_vectors: int = 2048,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per vector with its id, `n_links`, `component_id` (the smallest id in its component) and `kept`.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`. At any table size, a
    pair exactly at the threshold is found with probability `recall`, closer pairs with higher probability, and
    identical vectors always. Vectors that are null, empty or zero, or contain a null or non-finite component, are never
    linked, and neither are vectors of different dimensions. Each task compares at most two blocks of about
    `block_vectors` vectors; this blocking does not drop any pairs.

    Up to `sample_vectors` vectors are collected to the driver to detect dense clusters. Sampling affects cost but not
    recall, since every row is still hashed.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    vectors = df.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    # Mark the UDF nondeterministic, or Spark would inline it into the filter below and evaluate it twice.
    keyed = vectors.withColumn(
        "key", F.arrow_udf(_hash_vectors, "binary").asNondeterministic()("vector")
    )
    items = deduplicate_items(keyed.where(F.col("key").isNotNull()), ["vector"])

    num_items = items.count()
    min_cluster_size = _OVERSIZED_GROUP_BLOCKS * block_vectors
    sample = (
        _sample_vectors(items, num_items, sample_vectors, seed)
        if num_items >= min_cluster_size
        else _EMPTY_VECTORS
    )
    clusters = list(
        _find_clusters_by_dimension(sample, num_items, threshold, min_cluster_size)
    )
    hasher = CrossPolytopeHash.sized_for(
        num_items, threshold, recall, probes, seed, clusters
    )
    buckets_per_vector = math.ceil(hasher.mean_buckets(sample))
    items_to_hash = (
        _repartition_for_hashing(items, num_items * buckets_per_vector)
        if hasher.crowds
        else items
    )
    buckets = shared_buckets(
        items_to_hash,
        "vector",
        hasher.buckets,
        num_items * buckets_per_vector,
        item_entries=buckets_per_vector,
    )
    candidates = lookup_join(
        items,
        broadcast_if_small(buckets.select("node").distinct()),
        ["node"],
        "left_semi",
    )

    # By the triangle inequality, vectors within half the threshold angle of a common vector are linked to each other.
    # The margin keeps rounding error from admitting a vector beyond half the angle.
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN
    link_fn = partial(_link, threshold)
    strict_link_fn = partial(_link, half_angle_cosine)
    links = find_links(
        buckets,
        candidates.drop("first_id", "key"),
        F.lit(1 / block_vectors),
        link_fn,
        strict_link_fn,
    )
    return (
        assign_components(keyed, items, links)
        .drop("key")
        .withColumnRenamed("id", id_column)
    )
