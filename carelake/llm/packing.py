"""Best-fit packing of documents into training sequences, keeping same-source and duplicate documents apart."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.frames import apply_per_group, stored, map_text_blocks
from carelake.llm.ranked_bytes import RankedEncoder, RankedVocabulary
from carelake.llm.shingles import shingle_hashes
from carelake.llm.words import (
    COUNTING_BLOCK_BYTES,
    lengths_to_offsets,
    iter_text_blocks,
)
from carelake.operators.ordering import add_global_row_number


def pack_best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Pack (size, source mask, cluster mask) items in input order, yielding each item's bin index and offset.

    Open bins are sorted by remaining capacity and track their sources and clusters as bitmasks. The search starts at
    the fullest bin that fits the item and stops at the first bin where neither mask overlaps the item's. Ties on
    remaining capacity go to the oldest bin.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for size, source_mask, cluster_mask in items:
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_index, bin_sources, bin_clusters = open_bins[i]
            if not (bin_sources & source_mask or bin_clusters & cluster_mask):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_index = num_bins
            bin_sources = 0
            bin_clusters = 0
            num_bins += 1
        yield bin_index, capacity - remaining
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_index,
                    bin_sources | source_mask,
                    bin_clusters | cluster_mask,
                ),
            )


def _build_conflict_masks(values: pa.ChunkedArray) -> tuple[list[int], np.ndarray]:
    """Return each item's conflict bitmask and the size of the largest group it shares a value with.

    An item has a single value or a list of values. Each non-null value that repeats within the shard gets one bit.
    """
    values, row_indices = values.combine_chunks(), np.arange(len(values))
    masks = [0] * len(values)
    max_group_sizes = np.ones(len(values), np.int64)
    if pa.types.is_list(values.type):
        values, row_indices = (
            values.flatten(),
            pc.list_parent_indices(values).to_numpy(),
        )
    codes = values.dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    counts = np.where(codes > 0, np.bincount(codes)[codes], 1)
    np.maximum.at(max_group_sizes, row_indices, counts)
    for row, bit in zip(
        row_indices[counts > 1].tolist(),
        np.unique(codes[counts > 1], return_inverse=True)[1].tolist(),
    ):
        masks[row] |= 1 << bit
    return masks, max_group_sizes


def _pack_shard(capacity: int, shard: pa.Table) -> pa.Table:
    """Pack a shard's pieces longest first, prioritising hot sources and clusters that need at least a third of the bins.

    If packed last, their short pieces would each open a new bin. A bin's id is the position of its first piece.
    """
    sizes = shard["n_tokens"].to_numpy()
    positions = shard["position"].to_numpy()
    (source_masks, source_sizes), (cluster_masks, cluster_sizes) = (
        _build_conflict_masks(shard["source"]),
        _build_conflict_masks(shard["cluster"]),
    )
    is_hot = 3 * np.maximum(source_sizes, cluster_sizes) >= sizes.sum() / capacity
    order = np.lexsort([positions, -sizes, ~is_hot])
    bins, offsets = np.array(
        list(
            pack_best_fit(
                ((int(sizes[i]), source_masks[i], cluster_masks[i]) for i in order),
                capacity,
            )
        )
    ).T
    bin_ids = positions[order][np.unique(bins, return_index=True)[1]]
    return (
        shard.take(order)
        .append_column("bin_id", [bin_ids[bins]])
        .append_column("bin_offset", [offsets])
    )


def pack_documents(
    docs: DataFrame,
    capacity: int,
    id_column: str = "doc_id",
    size_column: str = "n_tokens",
    source_column: str = "source",
    cluster_column: str = "cluster",
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack documents into bins of `capacity` tokens, with at most one piece per source or duplicate cluster in a bin.

    Only documents longer than `capacity` are split, into full-size pieces and a remainder. The result has one row per
    piece: the id, `source`, `cluster`, `piece_no` (0-based), `piece_start` and `n_tokens` within the document, `bin_id`
    and `bin_offset`. Bin ids are unique but not consecutive. A null source or cluster never conflicts. A document with
    a null or non-positive size gets one row with 0 tokens and a null bin. The cluster column may be an array, for
    documents that belong to several clusters.

    Pieces are sorted by length and assigned round-robin to shards of at most `shard_pieces`, which are packed
    independently. This gives every shard the same length distribution, spreads hot sources and clusters across all
    shards, and makes the result independent of the input file layout.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    doc_sizes = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.col(cluster_column).alias("cluster"),
        F.greatest(F.col(size_column).cast("long"), F.lit(0)).alias("size"),
    )
    piece_starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity)
    )
    pieces = doc_sizes.select(
        "*", F.posexplode(piece_starts).alias("piece_no", "piece_start")
    )
    pieces = pieces.withColumn(
        "n_tokens", F.least(F.col("size") - F.col("piece_start"), F.lit(capacity))
    ).drop("size")
    columns = pieces.columns
    # `row` only breaks ties between identical pieces, so the sort can spread any number of them across partitions.
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")

    non_empty = pieces.where(F.col("n_tokens") > 0)
    num_shards = max(1, -(-non_empty.count() // shard_pieces))
    numbered = add_global_row_number(
        non_empty, [F.desc("n_tokens"), F.xxhash64(*columns), "row"], "position"
    )
    sharded = numbered.select(
        *columns, "position", (F.col("position") % num_shards).alias("shard")
    )
    schema = StructType(
        [*sharded.schema, *StructType.fromDDL("bin_id long, bin_offset long")]
    )
    packed = apply_per_group(
        sharded, ["shard"], partial(_pack_shard, capacity), schema
    ).drop("position", "shard")
    empty = pieces.where(F.col("n_tokens") == 0).select(*columns)
    return packed.unionByName(empty, allowMissingColumns=True).withColumnRenamed(
        "id", id_column
    )


def _compute_cluster_keys(texts: pa.Array, num_keys: int) -> pa.Array:
    """Return `num_keys` MinHash values over each text's five-word shingles, or an empty list if it has no words."""
    hashes, shingle_counts = shingle_hashes(texts, 5)
    starts = lengths_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
    multipliers = np.random.default_rng(0).integers(
        2**64, size=num_keys, dtype=np.uint64
    ) | np.uint64(1)
    minhashes = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(num_keys * (shingle_counts > 0)),
        minhashes.view(np.int64).ravel(),
    )


def pack_by_tokens(
    docs: DataFrame,
    vocabulary: RankedVocabulary,
    capacity: int = 2048,
    cluster_keys: int = 6,
) -> DataFrame:
    """Run `pack_documents` on `doc_id`, `source` and `text`, sizing each text by its full token count in `vocabulary`.

    Each of a text's `cluster_keys` MinHash values is treated as a duplicate cluster, and the result reports the first.
    Texts with the same words share all keys. With the defaults, two texts with a five-word Jaccard similarity of 0.8
    share no key about 6 times in 100,000, and even then are only packed together by chance. Texts that share a long
    passage also tend to be kept apart.
    """
    encoder = RankedEncoder(vocabulary)

    def compute_counts_and_keys(texts: pa.Array) -> list:
        keys = [
            _compute_cluster_keys(block, cluster_keys)
            for block in iter_text_blocks(texts)
        ]
        return [encoder.counts(texts), pa.concat_arrays(keys)]

    texts = docs.select("doc_id", "source", "text")
    schema = "n_tokens long, cluster array<long>"
    packed = pack_documents(
        map_text_blocks(
            texts, "text", compute_counts_and_keys, schema, COUNTING_BLOCK_BYTES
        ),
        capacity,
    )
    return packed.withColumn("cluster", F.get("cluster", 0))
