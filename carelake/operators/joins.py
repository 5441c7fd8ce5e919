"""Skew-tolerant equi-joins. Null keys never match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.runtime import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
_KEY_HASH_COLUMN = "_key_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on any key (including null), to a `lookup_df` with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only if both join inputs come directly from shuffles and nothing downstream relies on the output
    partitioning. An aggregation on the same keys, before or after the join, prevents this. Adding the key hash to the
    join keys gives the join its own partitioning, and lets its sort compare integers instead of strings.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(
            f"Join keys differ in type between the two sides: {', '.join(mismatched_keys)}"
        )
    key_hash = F.xxhash64(*keys)
    joined_df = df.withColumn(_KEY_HASH_COLUMN, key_hash).join(
        lookup_df.withColumn(_KEY_HASH_COLUMN, key_hash), [_KEY_HASH_COLUMN, *keys], how
    )
    return joined_df.drop(_KEY_HASH_COLUMN)


def left_join_children(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `parents` to possibly skewed `children`. A parent without children yields one row with nulls.

    Spark cannot split skewed partitions on the right side of a left join, so matches come from an inner join, which
    it can split on either side. The parents are materialized once, and only the children's key columns are scanned
    a second time.
    """
    parents = materialize(parents)
    matched_df = lookup_join(parents, children, keys, "inner")
    unmatched_df = lookup_join(
        parents, children.select(*keys).distinct(), keys, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size from its rows serialized as JSON, which slightly overstates the raw data size."""
    return df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint only if its measured size is within `limit_bytes`.

    Spark overestimates the size of an aggregate of a large table, and starts shuffling the other side of the join
    before runtime statistics are available. Measuring first avoids that shuffle. A DataFrame over the limit falls
    back to a shuffle join.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if estimate_size_bytes(materialized_df) <= limit_bytes
        else materialized_df
    )
