"""Find hash buckets that contain multiple items, without shuffling one row per item and bucket.

With a well-sized hash, nearly all buckets contain a single item and produce no candidate pairs. Tasks therefore pack
their entries, six bytes each, into one binary row (a *parcel*) per shard of the hash range. A shard's packed rows are
shuffled to one group, which emits rows only for entries whose bucket occurs more than once.

Each block of items sends a bucket to its shard only once. Entries that share a bucket within a block go to a separate
group for that block, which limits skew by spreading a hot bucket over as many groups as there are blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.frames import apply_per_group, stored
from carelake.llm.words import (
    strings_to_buffers,
    lengths_to_offsets,
    strings_from_buffers,
)
from carelake.runtime import get_target_parallelism

# An entry holds the bucket's id within its shard (`_MARK`) and the node's offset from the row's `base` (`_PLACE`).
_MARK, _PLACE = np.dtype("<u4"), np.dtype("<u2")
_MARK_BITS = 8 * _MARK.itemsize
_PLACE_BITS = 8 * _PLACE.itemsize
_PACKED_BUCKETS_SCHEMA = (
    "group long, shard long, base long, marks binary, places binary"
)
_BLOCK_ENTRIES = 2**21

BucketFunction = Callable[[pa.Array], pa.ListArray]


def _pack_block_by_shard(
    buckets: np.ndarray, nodes: np.ndarray, group: int | None = None
) -> pa.RecordBatch:
    """Pack a block's entries into one row per shard. If `group` is None, each row's group key is its shard id."""
    order = np.argsort(buckets >> _MARK_BITS, kind="stable")
    shards, entry_counts = np.unique(buckets >> _MARK_BITS, return_counts=True)

    def pack_values(values: np.ndarray, dtype: np.dtype) -> pa.Array:
        offsets = lengths_to_offsets(entry_counts) * dtype.itemsize
        return strings_from_buffers(
            values[order].astype(dtype), offsets, pa.large_binary()
        ).cast(pa.binary())

    return pa.record_batch(
        {
            "group": shards if group is None else np.full_like(shards, group),
            "shard": shards,
            "base": np.full_like(shards, nodes[0] >> _PLACE_BITS << _PLACE_BITS),
            "marks": pack_values(buckets, _MARK),
            "places": pack_values(nodes, _PLACE),
        }
    )


def _pack_bucket_entries(
    buckets_of: BucketFunction,
    shards: int,
    batches: Iterator[pa.RecordBatch],
    block_items: int = 2**_PLACE_BITS,
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch.slice(start, block_items)
        for input_batch in batches
        for start in range(0, len(input_batch), block_items)
    ):
        bases = batch["node"].to_numpy() >> _PLACE_BITS
        for block in (batch.filter(bases == base) for base in np.unique(bases)):
            hashes = buckets_of(block["value"])
            nodes = np.repeat(
                block["node"].to_numpy(), hashes.value_lengths().to_numpy()
            )
            buckets = hashes.flatten().to_numpy() % (shards << _MARK_BITS)
            is_duplicate, is_shared = _get_duplicate_masks(buckets)
            if len(buckets):
                yield _pack_block_by_shard(buckets[~is_duplicate], nodes[~is_duplicate])
            if is_shared.any():
                yield _pack_block_by_shard(
                    buckets[is_shared], nodes[is_shared], group=-1 - nodes[0]
                )


def _get_duplicate_masks(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: all but one entry of each bucket, and all entries of buckets with multiple entries."""
    order = np.argsort(buckets)
    equal_pair_indices = np.flatnonzero(np.diff(buckets[order]) == 0)
    equals_previous, equals_next = np.zeros((2, len(buckets)), bool)
    equals_previous[order[equal_pair_indices + 1]] = equals_next[
        order[equal_pair_indices]
    ] = True
    return equals_previous, equals_previous | equals_next


def _unpack_shared_buckets(parcels: pa.Table) -> pa.Table:
    (local_bucket_ids, offsets), (node_offsets, _) = (
        strings_to_buffers(parcels[name].combine_chunks())
        for name in ("marks", "places")
    )
    entry_counts = np.diff(offsets) // _MARK.itemsize
    buckets = np.repeat(
        parcels["shard"].to_numpy() << _MARK_BITS, entry_counts
    ) + local_bucket_ids.view(_MARK)
    nodes = np.repeat(parcels["base"].to_numpy(), entry_counts) + node_offsets.view(
        _PLACE
    )
    _, is_shared = _get_duplicate_masks(buckets)
    return pa.table({"node": nodes[is_shared], "bucket": buckets[is_shared]})


def shared_buckets(
    items: DataFrame,
    column: str,
    buckets_of: BucketFunction,
    estimated_entries: int,
    entries_per_shard: int = 2**20,
    item_entries: int = 1,
) -> DataFrame:
    """Return a (`node`, `bucket`) row for each bucket that an item shares with another. A row may appear twice.

    `buckets_of` maps each value of `column` to a list of uniformly distributed 64-bit hashes, about `estimated_entries`
    in total. Items with a common hash always share a bucket. By default, at most one entry in 4,096 also collides with
    an unrelated one. `item_entries` is the average number of hashes per item; the higher it is, the fewer items a task
    hashes at once.
    """
    num_shards = max(
        -(-estimated_entries // entries_per_shard),
        4 * get_target_parallelism(items.sparkSession),
    )
    values = items.select("node", items[column].alias("value"))
    pack_entries = partial(
        _pack_bucket_entries,
        buckets_of,
        num_shards,
        block_items=-(-_BLOCK_ENTRIES // item_entries),
    )
    packed_entries = values.mapInArrow(pack_entries, _PACKED_BUCKETS_SCHEMA)
    return stored(
        apply_per_group(
            packed_entries, ["group"], _unpack_shared_buckets, "node long, bucket long"
        ),
        "shared-buckets",
    )
