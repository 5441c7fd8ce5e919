"""Cluster rows into connected components from their hash buckets, without materializing a row per pair.

1. Rows with identical content are deduplicated into one *item*, so exact duplicates add no comparison cost.
2. The smallest item in a bucket is its *leader*. The items of all buckets with the same leader form a *candidate
   group*. Similar items share many buckets but few leaders, so each item is shuffled to a few groups instead of to all
   of its buckets.
3. Any two items in a group are a candidate pair. The pair is assigned to the group of their smallest common leader, so
   it is compared exactly once. Oversized groups are first split into subgroups by `family`, if the caller provides it.
4. Each item in a large group is first compared with a single leader. Items within half the distance threshold of that
   leader form its *core*. By the triangle inequality a core is a clique, so its links are counted without comparison.
5. Large groups are then hash-partitioned into blocks. A *tile* is a pair of blocks, or one block paired with itself,
   and has bounded size. Blocks of the group's largest core are not paired with each other.
6. For each item, a tile outputs the link count and the smallest item reachable through the tile's links.

The cost of a tight cluster of near-duplicates is therefore linear in its size. Each item outside the core is still
compared with its entire group, and that work is distributed across all tiles.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.frames import group_start_mask, stored
from carelake.llm.words import lengths_to_offsets
from carelake.operators.joins import broadcast_if_small, lookup_join

TILE_KEY_COLUMNS = ("leader", "low_block", "high_block")
LINK_SCHEMA = "node long, n_links long, root long"
Pairs = tuple[np.ndarray, np.ndarray]
Linker = Callable[[DataFrame], DataFrame]

_PAIR_SLICE_BYTES = 2**22
# Up to this many blocks, comparing all pairs in a group is cheaper than splitting it.
_OVERSIZED_GROUP_BLOCKS = 4


def deduplicate_items(df: DataFrame, payload_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per `key`, with a unique `node`, the smallest `id`, the number of `copies` and the payload columns."""
    payload_aggs = [F.first(name).alias(name) for name in payload_columns]
    items_df = df.groupBy("key").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), *payload_aggs
    )
    return stored(items_df.withColumn("node", F.monotonically_increasing_id()), "items")


def find_links(
    buckets_df: DataFrame,
    items_df: DataFrame,
    item_load: Column,
    linker: Linker,
    core_linker: Linker,
    assign_subgroups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the links between items as `LINK_SCHEMA` rows. `buckets_df` has one row per `node` and `bucket`.

    `item_load` is the fraction of a block that an item occupies. `linker` takes a DataFrame of tiles and verifies the
    pairs from `get_candidate_pairs`. `core_linker` does the same with the tighter threshold for joining a leader's
    core. `assign_subgroups` takes a subset of the items and assigns a `family` to each `node` that could link to
    another one in the subset. Nodes that could link must get the same `family`.
    """
    members_df, large_groups_df = _build_candidate_groups(
        buckets_df, items_df, item_load
    )
    oversized_groups_df = large_groups_df.where(
        F.col("total") > _OVERSIZED_GROUP_BLOCKS
    )
    if assign_subgroups and not oversized_groups_df.isEmpty():
        memberships_df = lookup_join(
            members_df.select("node", F.explode("leaders").alias("leader")),
            oversized_groups_df,
            ["leader"],
        )
        is_oversized = F.col("total").isNotNull()
        subgroups_df = memberships_df.join(
            assign_subgroups(
                members_df.join(memberships_df.where(is_oversized), "node", "left_semi")
            ),
            "node",
            "left",
        )
        bucket_key = F.struct(
            "leader",
            F.when(is_oversized, F.col("family")).otherwise(-1).alias("family"),
        ).alias("bucket")
        members_df, large_groups_df = _build_candidate_groups(
            subgroups_df.where(bucket_key["family"].isNotNull()).select(
                "node", bucket_key
            ),
            items_df,
            item_load,
        )
    leader_links_df = core_linker(_build_leader_tiles(members_df, large_groups_df))
    cores_df = stored(
        leader_links_df.groupBy("node").agg(F.min("root").alias("core")), "cores"
    )

    core_members_df = cores_df.join(members_df.select("node", "copies"), "node")
    core_members_df = lookup_join(
        core_members_df,
        core_members_df.groupBy("core").agg(F.sum("copies").alias("rows")),
        ["core"],
        "inner",
    )
    core_links_df = core_members_df.select(
        "node",
        (F.col("rows") - F.col("copies")).alias("n_links"),
        F.col("core").alias("root"),
    )
    return linker(_build_pair_tiles(members_df, large_groups_df, cores_df)).union(
        core_links_df
    )


def _build_candidate_groups(
    buckets_df: DataFrame, items_df: DataFrame, item_load: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the items that share a bucket, with their `leaders`, and the groups whose `total` load exceeds one block."""
    members_df = stored(
        items_df.join(_get_node_leaders(buckets_df), "node").withColumn(
            "load", F.least(item_load, F.lit(1.0))
        ),
        "members",
    )
    group_loads_df = (
        _explode_memberships(members_df)
        .groupBy("leader")
        .agg(F.sum("load").alias("total"))
    )
    return members_df, stored(group_loads_df.where(F.col("total") > 1), "large-circles")


def _get_node_leaders(buckets_df: DataFrame) -> DataFrame:
    """Return the sorted `leaders` of each `node` that shares a bucket with another node."""
    leaders_df = buckets_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_buckets_df = leaders_df.where(F.col("leader") < F.col("last")).drop("last")
    node_leaders_df = lookup_join(buckets_df, shared_buckets_df, ["bucket"], "inner")
    return node_leaders_df.groupBy("node").agg(
        F.sort_array(F.collect_set("leader")).alias("leaders")
    )


def _explode_memberships(members_df: DataFrame) -> DataFrame:
    """Explode to one row per item and `leader`, with the item's smaller leaders listed in `earlier`."""
    memberships_df = members_df.select(
        "*", F.posexplode("leaders").alias("place", "leader")
    )
    return memberships_df.withColumn(
        "earlier", F.slice("leaders", 1, F.col("place"))
    ).drop("leaders", "place")


def _build_leader_tiles(members_df: DataFrame, large_groups_df: DataFrame) -> DataFrame:
    """Build tiles that pair each item with the leader of its first large group. The leader is alone in block -1."""
    is_leader = F.col("node") == F.col("leader")
    memberships_df = lookup_join(
        _explode_memberships(members_df), large_groups_df, ["leader"], "inner"
    )
    first_groups_df = memberships_df.groupBy("node").agg(
        F.min("leader").alias("leader"), F.min_by("total", "leader").alias("total")
    )
    block = F.pmod(F.xxhash64("node"), F.ceil("total"))
    non_leaders_df = first_groups_df.where(~is_leader).select(
        "node", "leader", block.alias("high_block")
    )
    tiles_df = non_leaders_df.union(
        non_leaders_df.withColumn("node", F.col("leader")).distinct()
    )
    tile_columns = {
        "low_block": F.lit(-1).cast("long"),
        "block": F.when(is_leader, -1).otherwise(F.col("high_block")),
        "earlier": F.array().cast("array<long>"),
        "core": F.col("node"),
    }
    return lookup_join(
        tiles_df, members_df.drop("leaders", "load"), ["node"], "inner"
    ).withColumns(tile_columns)


def _build_pair_tiles(
    members_df: DataFrame, large_groups_df: DataFrame, cores_df: DataFrame
) -> DataFrame:
    """Replicate each item to every tile it belongs to. An item without a core is treated as a singleton core."""
    core_loads_df = (
        _explode_memberships(members_df.join(cores_df, "node"))
        .groupBy("leader", "core")
        .agg(F.sum("load").alias("load"))
    )
    main_cores_df = (
        core_loads_df.where(F.col("load") > 1)
        .groupBy("leader")
        .agg(F.max(F.struct("load", "core")).alias("main"))
    )
    memberships_df = _explode_memberships(
        members_df.join(cores_df, "node", "left").withColumn(
            "core", F.coalesce("core", "node")
        )
    )
    memberships_df = lookup_join(
        memberships_df,
        broadcast_if_small(large_groups_df.join(main_cores_df, "leader", "left")),
        ["leader"],
    )

    # Outer blocks (outside the main core) are numbered first and pair with all blocks. Core blocks pair only with them.
    in_main_core = F.col("core").eqNullSafe(F.col("main.core"))
    node_hash = F.xxhash64("node")
    num_core_blocks = F.ceil(F.zeroifnull("main.load"))
    num_outer_blocks = F.ceil(
        F.coalesce("total", F.lit(1.0)) - F.zeroifnull("main.load")
    )
    block = F.when(
        in_main_core, num_outer_blocks + F.pmod(node_hash, num_core_blocks)
    ).otherwise(F.pmod(node_hash, num_outer_blocks))
    paired_blocks = F.when(
        num_outer_blocks > 0,
        F.sequence(
            F.lit(0),
            F.when(in_main_core, num_outer_blocks).otherwise(
                num_outer_blocks + num_core_blocks
            )
            - 1,
        ),
    )
    tiles_df = memberships_df.withColumn("block", block).withColumn(
        "other", F.explode(paired_blocks)
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return tiles_df.withColumns(tile_columns).drop("other", "load", "total", "main")


def get_candidate_pairs(tile: pa.Table) -> Pairs:
    """Return the row indices of the candidate pairs assigned to this tile, excluding pairs within the same core.

    The table may also contain several tiles, as long as each tile's rows are contiguous.
    """
    blocks = tile["block"].to_numpy()
    cores = tile["core"].to_numpy()
    earlier_leaders = tile["earlier"].combine_chunks()
    order = np.where(
        tile["low_block"].to_numpy() == tile["high_block"].to_numpy(),
        np.arange(len(tile)),
        blocks,
    )
    tile_ids = np.cumsum(group_start_mask(tile, TILE_KEY_COLUMNS))
    pair_mask = (
        (tile_ids[:, None] == tile_ids)
        & (order[:, None] < order)
        & (cores[:, None] != cores)
    )
    leaders = earlier_leaders.flatten().to_numpy()
    if len(leaders) > 1:
        rows_by_leader = pc.list_parent_indices(earlier_leaders).to_numpy()[
            np.argsort(leaders)
        ]
        for start, end in pairwise(
            lengths_to_offsets(np.unique(leaders, return_counts=True)[1]).tolist()
        ):
            if end - start > 1:
                pair_mask[rows_by_leader[start:end]] &= (
                    np.bincount(rows_by_leader[start:end], minlength=len(tile)) == 0
                )
    return np.nonzero(pair_mask)


def filter_pairs(
    pairs: Pairs,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    item_bytes: int,
) -> Pairs:
    """Return the pairs that `predicate` selects, by boolean mask or by index. Runs in batches to bound memory usage."""
    left, right = pairs
    keep_mask = np.zeros(len(left), bool)
    batch_size = _PAIR_SLICE_BYTES // (item_bytes + 8) + 1
    for start in range(0, len(left), batch_size):
        keep_mask[start : start + batch_size][
            predicate(
                left[start : start + batch_size], right[start : start + batch_size]
            )
        ] = True
    return left[keep_mask], right[keep_mask]


def summarize_links(tile: pa.Table, links: Pairs) -> pa.Table:
    """Aggregate the tile's verified links into `LINK_SCHEMA`, with one row per linked item rather than per link."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate(links)
    dst = np.concatenate(links[::-1])
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])
    roots = nodes.copy()
    while (roots[links[0]] != roots[links[1]]).any():
        np.minimum.at(roots, src, roots[dst])
    is_linked = link_counts > 0
    return pa.table(
        [nodes[is_linked], link_counts[is_linked], roots[is_linked]],
        ["node", "n_links", "root"],
    )


def assign_components(
    df: DataFrame, items_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return `id`, `key`, `n_links`, `component_id` and `kept` for each row of `df`.

    Rows of the same item are linked to each other. A row whose key matches no item has no links. `component_id` is the
    smallest id in the component, and is null only if all of its ids are null. The row with that id is kept. If several
    rows share the id, only those belonging to a single item are kept.
    """
    links_df = stored(links_df, "links")
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    sort_key = F.struct(
        F.isnull("first_id").alias("unnamed"),
        "first_id",
        F.xxhash64("key").alias("tie"),
        "node",
    )
    linked_df = items_df.join(
        degrees_df.join(connected_components(links_df, "node", "root"), "node"),
        "node",
        "left",
    ).select(
        "key",
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
        sort_key.alias("rank"),
    )
    linked_df = stored(linked_df.where(F.col("n_links") > 0), "linked-items")
    with_representative_df = lookup_join(
        linked_df,
        linked_df.groupBy("component").agg(F.min("rank").alias("head")),
        ["component"],
        "inner",
    )

    is_singleton = F.col("head").isNull()
    is_representative = (F.col("rank.node") == F.col("head.node")) & F.col(
        "id"
    ).eqNullSafe(F.col("head.first_id"))
    return lookup_join(df.select("id", "key"), with_representative_df, ["key"]).select(
        "id",
        "key",
        F.zeroifnull("n_links").alias("n_links"),
        F.when(is_singleton, F.col("id"))
        .otherwise(F.col("head.first_id"))
        .alias("component_id"),
        (is_singleton | is_representative).alias("kept"),
    )
