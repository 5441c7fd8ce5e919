"""Tests for linking on 1-D points, where two points are linked if they are at most `MAX_DISTANCE` apart."""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import linking
from carelake.llm.frames import iter_group_batches, apply_per_group
from tests.llm.corpus import brute_force_components, documents
from tests.support import assert_rows

MAX_DISTANCE = 1000


def link_points(spark, points: list[int]) -> tuple[DataFrame, int]:
    """Bucket points on two overlapping grids and return their connected components and the total tile row count."""
    tile_row_counts = []

    def link_tiles(max_distance: int, tiles_df: DataFrame) -> DataFrame:
        def verify_candidates(tile):
            positions, (left, right) = tile[
                "key"
            ].to_numpy(), linking.get_candidate_pairs(tile)
            is_near = abs(positions[left] - positions[right]) <= max_distance
            return linking.summarize_links(tile, (left[is_near], right[is_near]))

        tile_row_counts.append(tiles_df.count())
        return apply_per_group(
            tiles_df, linking.TILE_KEY_COLUMNS, verify_candidates, linking.LINK_SCHEMA
        )

    points_df = documents(spark, list(enumerate(points)), "id long, key long")
    items_df = linking.deduplicate_items(points_df)
    cells = [
        2 * F.floor((F.col("key") + 2 * MAX_DISTANCE * grid) / (4 * MAX_DISTANCE))
        + grid
        for grid in (0, 1)
    ]
    buckets_df = items_df.select("node", F.explode(F.array(*cells)).alias("bucket"))
    links = linking.find_links(
        buckets_df,
        items_df,
        F.lit(1 / 8),
        partial(link_tiles, MAX_DISTANCE),
        partial(link_tiles, MAX_DISTANCE // 2),
    )
    return linking.assign_components(points_df, items_df, links), sum(tile_row_counts)


def test_dense_cluster_produces_about_one_tile_row_per_point(spark):
    components_df, tile_row_count = link_points(spark, [*range(500), 7, 7])
    assert_rows(components_df, "n_links component_id", *[(501, 0)] * 502)
    assert tile_row_count < 600


@pytest.mark.parametrize("seed", [0, 1])
def test_links_match_brute_force_for_dense_cores_and_surrounding_points(spark, seed):
    rng = np.random.default_rng(seed)
    clusters = [
        rng.integers(centre - 300, centre + 300, 70) for centre in (0, 1100, 2000, 9000)
    ]
    points = np.concatenate([*clusters, rng.integers(-20_000, 20_000, 40)]).tolist()
    expected = brute_force_components(
        list(enumerate(points)), lambda a, b: abs(a - b) <= MAX_DISTANCE
    )
    assert_rows(link_points(spark, points)[0], "id n_links component_id", *expected)


@pytest.mark.parametrize(("batch_rows", "bundle_rows"), [(1, 1), (7, 40), (1000, 1000)])
def test_batched_tiles_yield_candidate_pairs_only_within_each_tile(
    batch_rows, bundle_rows
):
    rng, rows = np.random.default_rng(0), []
    for node in range(300):
        leader, core, block, other_block = rng.integers([8, 20, 2, 2]).tolist()
        tile_key = dict(
            zip(linking.TILE_KEY_COLUMNS, [leader, *sorted([block, other_block])])
        )
        earlier = np.flatnonzero(rng.random(6) < 0.2).tolist()
        rows.append(
            tile_key | {"node": node, "core": core, "block": block, "earlier": earlier}
        )
    expected = [
        (left["node"], right["node"])
        for left, right in combinations(rows, 2)
        if all(left[key] == right[key] for key in linking.TILE_KEY_COLUMNS)
        and left["core"] != right["core"]
        if left["block"] != right["block"] or left["low_block"] == left["high_block"]
        if set(left["earlier"]).isdisjoint(right["earlier"])
    ]
    tiles = pa.Table.from_pylist(rows).sort_by(
        [(key, "ascending") for key in linking.TILE_KEY_COLUMNS]
    )
    actual = []
    for batch in iter_group_batches(
        tiles.to_batches(batch_rows), linking.TILE_KEY_COLUMNS, bundle_rows
    ):
        pairs = batch["node"].to_numpy()[
            np.column_stack(linking.get_candidate_pairs(batch))
        ]
        actual += map(tuple, np.sort(pairs).tolist())
    assert sorted(actual) == expected
