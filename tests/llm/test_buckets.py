from collections import defaultdict

import numpy as np
import pyarrow as pa

from carelake.llm import buckets
from tests.llm.corpus import documents

SCHEMA = "node long, hashes array<long>"


def find_bucket_collisions(entries) -> set[frozenset]:
    """Return the node set of each bucket that contains more than one node."""
    nodes_by_bucket = defaultdict(set)
    for node, bucket in entries:
        nodes_by_bucket[bucket].add(node)
    return {frozenset(nodes) for nodes in nodes_by_bucket.values() if len(nodes) > 1}


def test_shared_buckets_returns_only_nodes_with_hash_collisions(spark):
    rng = np.random.default_rng(0)
    hot_hash, *other_hashes = rng.integers(-(2**63), 2**63, 20_000).tolist()
    nodes = [
        base + offset for base in (0, 2**16 - 150, 5 << 33) for offset in range(300)
    ]
    rows = [
        (
            node,
            [
                *rng.choice(other_hashes, 4, replace=False).tolist(),
                *[hot_hash] * (node % 3 == 0),
            ],
        )
        for node in nodes
    ]
    rows.append((9 << 33, []))
    actual = buckets.shared_buckets(
        documents(spark, rows, SCHEMA), "hashes", lambda hashes: hashes, 4000, 50
    ).collect()
    expected = find_bucket_collisions(
        (node, value) for node, values in rows for value in values
    )
    assert find_bucket_collisions(actual) == expected
    assert {node for node, _ in actual} == set().union(*expected)


def test_hot_bucket_is_sent_to_its_shard_once_per_batch():
    batches = [
        pa.record_batch({"node": range(start, start + 100), "value": [[7]] * 100})
        for start in range(0, 2000, 100)
    ]
    entry_counts = defaultdict(int)
    for row in pa.Table.from_batches(
        buckets._pack_bucket_entries(lambda hashes: hashes, 8, iter(batches))
    ).to_pylist():
        entry_counts[row["group"]] += len(row["marks"]) // 4
    assert sorted(entry_counts.values()) == [20] + [100] * 20


def test_shared_buckets_handles_empty_input(spark):
    assert (
        buckets.shared_buckets(
            documents(spark, [], SCHEMA), "hashes", lambda hashes: hashes, 0
        ).collect()
        == []
    )
