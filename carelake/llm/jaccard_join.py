"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning of candidate pairs.

MinHash LSH banding generates the candidates. Each pair's MinHash values are then compared in rounds, and the pair is
pruned as soon as it is too unlikely to reach the threshold (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search", 2012). Only the texts of the remaining pairs are shuffled, and those pairs are
verified on the actual shingles rather than on hashes. Oversized buckets, such as those caused by a common passage, are
first split by their rarest shingles, which does not lose any links.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import apply_per_group, stored, sanitize_text, map_text_blocks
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
from carelake.llm.shingles import group_by_rare_shingles, shingle_hashes, shingle_words
from carelake.llm.words import (
    iter_bounded_slices,
    strings_to_buffers,
    lengths_to_offsets,
    split_words,
    strings_from_buffers,
)
from carelake.operators.dedupe import keep_first
from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.runtime import get_target_parallelism

# Signatures store only the low bits of each minimum. A collision (1 in 65,536) can only make a pair harder to prune.
_MINHASH_DTYPE = np.dtype("<u2")
_SURVIVOR_SCHEMA = f"{' long, '.join(TILE_KEY_COLUMNS)} long, node long, key binary, copies long, place long, partners binary"


def posterior_above_threshold(threshold: float, matches: int, compared: int) -> float:
    """Return the posterior probability that a pair's similarity is at least `threshold`, given a uniform prior.

    The posterior is Beta(matches + 1, compared - matches + 1), whose upper tail is a binomial sum.
    """
    trials, miss_prob = compared + 1, 1 - threshold
    return sum(
        math.comb(trials, hits) * threshold**hits * miss_prob ** (trials - hits)
        for hits in range(matches + 1)
    )


def build_pruning_schedule(
    threshold: float, tolerance: float, values: int, step: int
) -> list[tuple[slice, int]]:
    """Return each round's slice of the signature and the minimum cumulative matches a pair needs to pass that round."""

    def get_min_matches(compared: int) -> int:
        return bisect_left(
            range(compared),
            tolerance,
            key=lambda hits: posterior_above_threshold(threshold, hits, compared),
        )

    return [
        (slice(start, start + step), get_min_matches(min(start + step, values)))
        for start in range(0, values, step)
    ]


def _binary_to_matrix(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return (
        strings_to_buffers(column.combine_chunks())[0]
        .view(dtype)
        .reshape(len(column), -1)
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return strings_from_buffers(
        np.ascontiguousarray(matrix).ravel(), offsets, pa.large_binary()
    ).cast(pa.binary())


def _compute_minhash_signatures(
    size: int, values: int, seed: int, texts: pa.Array
) -> list:
    """Return each text's shingle count, including duplicates, and its MinHash signature."""
    hashes, counts = shingle_hashes(texts, size)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    # Multiplying by an odd number permutes the odd 32-bit integers. Chunks are small enough to fit in the CPU cache.
    multipliers = np.random.default_rng(seed).integers(
        2**32, size=values, dtype=np.uint32
    ) | np.uint32(1)
    non_empty = np.flatnonzero(counts)
    min_hashes = np.zeros((values, len(texts)), np.uint32)
    offsets = lengths_to_offsets(counts[non_empty])
    for chunk in iter_bounded_slices(counts[non_empty], 2**16):
        shingles, starts = (
            hashes[offsets[chunk.start] : offsets[chunk.stop]],
            offsets[chunk] - offsets[chunk.start],
        )
        min_hashes[:, non_empty[chunk]] = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    return [counts, _matrix_to_binary((min_hashes.T >> 1).astype(_MINHASH_DTYPE))]


def _prune_candidate_pairs(
    schedule: list[tuple[slice, int]], tile: pa.Table
) -> pa.Table:
    """Return the tile's items that are still in a pair after pruning, each with an adjacency bitmap indexed by `place`."""
    signatures = _binary_to_matrix(tile["signature"], _MINHASH_DTYPE)

    def filter_by_signature(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for round_slice, min_matches in schedule:
            matches += (
                signatures[left[active], round_slice]
                == signatures[right[active], round_slice]
            ).sum(1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active

    left, right = filter_pairs(
        get_candidate_pairs(tile), filter_by_signature, signatures[0].nbytes
    )
    is_paired = np.zeros(len(tile), bool)
    is_paired[left] = is_paired[right] = True
    positions = np.cumsum(is_paired) - 1
    num_paired = np.count_nonzero(is_paired)
    adjacency = np.zeros((num_paired, num_paired), bool)
    adjacency[positions[left], positions[right]] = True
    paired_items = (
        tile.select([*TILE_KEY_COLUMNS, "node", "key", "copies"])
        .filter(is_paired)
        .append_column("place", [np.arange(num_paired)])
    )
    return paired_items.append_column(
        "partners", _matrix_to_binary(np.packbits(adjacency, axis=1))
    )


def _build_shingle_bitsets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and its bitset over the shingles that occur in more than one text."""
    columns, counts = shingle_words(split_words(pc.utf8_lower(texts)), size)
    shingle_codes = (
        _matrix_to_binary(np.column_stack(columns))
        .dictionary_encode()
        .indices.to_numpy()
    )
    postings = np.sort(
        shingle_codes * np.int64(len(texts)) + np.repeat(np.arange(len(texts)), counts)
    )
    shingle_ids, text_ids = np.divmod(
        postings[np.diff(postings, prepend=-1) > 0], len(texts)
    )

    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    bitsets = np.zeros((len(texts), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    flat_indices = text_ids[shared_mask] * bitsets.shape[1] + (bit_indices >> 6)
    np.add.at(
        bitsets.ravel(),
        flat_indices,
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return np.bincount(text_ids, minlength=len(texts)), bitsets


def _verify_candidate_pairs(size: int, threshold: float, tile: pa.Table) -> pa.Table:
    """Return links for the tile's remaining candidate pairs whose exact Jaccard similarity reaches `threshold`."""
    set_sizes, bitsets = _build_shingle_bitsets(tile["text"].combine_chunks(), size)
    left_rows, right_positions = np.nonzero(
        np.unpackbits(_binary_to_matrix(tile["partners"], np.uint8), axis=1)
    )

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            1, dtype=np.int64
        )
        return (
            intersection / (set_sizes[left] + set_sizes[right] - intersection)
            >= threshold
        )

    pairs = left_rows, np.argsort(tile["place"].to_numpy())[right_positions]
    return summarize_links(tile, filter_pairs(pairs, is_similar, bitsets[0].nbytes))


def _hash_text(text_column: str) -> Column:
    return F.unhex(
        F.sha2(F.coalesce(F.col(text_column).cast("string"), F.lit("")), 256)
    )


def _join_texts(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each item to its `text` on `key`. If the keys are few enough to broadcast, only matching texts are shuffled."""
    matched_texts = lookup_join(
        texts, broadcast_if_small(items.select("key").distinct()), ["key"], "left_semi"
    )
    return lookup_join(
        items,
        matched_texts.groupBy("key").agg(F.first(sanitize_text("text")).alias("text")),
        ["key"],
        "inner",
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive lowercased words, split on ASCII whitespace. A text shorter than that forms
    a single shingle, and a text with no words is never linked.

    Every link is verified exactly. With the defaults, a pair right at the threshold is missed by banding about 3 times
    in a million and pruned about 4 times in 100,000. Both false negative rates drop quickly above the threshold.

    A block holds about `block_texts` texts or `block_shingles` shingles, which bounds task memory without losing pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-5
    values_per_round: int = 32
    block_texts: int = 1024
    block_shingles: int = 2**19
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its id, `n_links`, `component_id` and `kept`.

        `n_links` counts the other rows directly linked to it, including identical texts and duplicate rows.
        `component_id` is the smallest id in its connected component, and `kept` flags the document with that id.
        """
        # Jaccard distance is a metric, so texts within half the maximum distance of one leader are linked to each other.
        # The epsilon prevents rounding errors from admitting a text beyond that radius.
        core_threshold = min((1 + self.threshold) / 2 + 1e-9, 1.0)
        return (
            self._classify(docs, core_threshold)
            .drop("key")
            .withColumnRenamed("id", self.id_column)
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping unlinked documents and one row with the smallest id per connected component.

        Retained rows are returned unchanged.
        """
        # All texts linked to one leader are in the same component. Exact link counts are not needed here, so the join
        # threshold can also serve as the core threshold.
        linked = self._classify(docs, self.threshold).where(F.col("n_links") > 0)
        keep_flags = linked.select(
            F.struct("id", "key").alias("identity"), "kept"
        ).distinct()
        join_key = F.struct(
            F.col(self.id_column).alias("id"), _hash_text(self.text_column).alias("key")
        )
        keyed = docs.select(F.struct("*").alias("row"), join_key.alias("identity"))
        flagged = lookup_join(keyed, broadcast_if_small(keep_flags), ["identity"])
        representatives = keep_first(
            flagged.where("kept"), ["identity"], [F.xxhash64(F.to_json("row"))]
        )
        return (
            flagged.where(F.isnull("kept"))
            .select("row.*")
            .union(representatives.select("row.*"))
        )

    def _classify(self, docs: DataFrame, core_threshold: float) -> DataFrame:
        """Find links and return the output of `assign_components`.

        Texts whose similarity to the same leader reaches `core_threshold` are treated as linked to each other.
        """
        num_hashes = self.bands * self.band_values
        band_bytes = self.band_values * _MINHASH_DTYPE.itemsize
        texts = docs.select(
            F.col(self.id_column).alias("id"),
            _hash_text(self.text_column).alias("key"),
            F.col(self.text_column).alias("text"),
        )
        compute_signatures = partial(
            _compute_minhash_signatures, self.shingle_words, num_hashes, self.seed
        )
        sketches = stored(
            map_text_blocks(
                texts, "text", compute_signatures, "size long, signature binary"
            ).drop("text"),
            "sketches",
        )
        items = deduplicate_items(
            sketches.where(F.col("size") > 0), ["size", "signature"]
        )

        bands = items.select(
            "node",
            "signature",
            F.explode(F.sequence(F.lit(0), F.lit(self.bands - 1))).alias("band"),
        )
        bucket = F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        )
        block_fraction = F.greatest(
            F.lit(1 / self.block_texts), F.col("size") / self.block_shingles
        )
        link_fn, core_link_fn = (
            partial(self._link, texts, threshold)
            for threshold in (self.threshold, core_threshold)
        )
        buckets = bands.select("node", bucket.alias("bucket"))
        links = find_links(
            buckets,
            items.drop("first_id"),
            block_fraction,
            link_fn,
            core_link_fn,
            partial(self._families, texts),
        )
        return assign_components(sketches, items, links)

    def _families(self, texts: DataFrame, skewed_items: DataFrame) -> DataFrame:
        with_texts = _join_texts(skewed_items.select("node", "key"), texts).repartition(
            get_target_parallelism(texts.sparkSession)
        )
        return group_by_rare_shingles(with_texts, self.shingle_words, self.threshold)

    def _link(self, texts: DataFrame, threshold: float, tiles: DataFrame) -> DataFrame:
        """Prune each tile's candidate pairs by signature, then join in the texts and verify the remaining pairs."""
        schedule = build_pruning_schedule(
            threshold,
            self.tolerance,
            self.bands * self.band_values,
            self.values_per_round,
        )
        candidates = stored(
            apply_per_group(
                tiles,
                TILE_KEY_COLUMNS,
                partial(_prune_candidate_pairs, schedule),
                _SURVIVOR_SCHEMA,
            ),
            "survivors",
        )
        with_texts = _join_texts(candidates, texts)
        return apply_per_group(
            with_texts,
            TILE_KEY_COLUMNS,
            partial(_verify_candidate_pairs, self.shingle_words, threshold),
            LINK_SCHEMA,
        )
