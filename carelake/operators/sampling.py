"""Seeded splits and samples that depend only on row ids, not on row order, file layout or task retries."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.hashing import deterministic_uniform
from carelake.functions.numbers import row_sum
from carelake.operators.joins import broadcast_if_small

_NUM_BUCKETS = 2**16


def assign_stratified_splits(
    df: DataFrame,
    fractions: Sequence[float],
    id_column: str,
    seed: int,
    output_column: str,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column`, a random zero-based split index that divides every stratum according to `fractions`.

    Rows are hashed into 65,536 buckets, and split boundaries come from the cumulative bucket counts, so a stratum's rows
    are never sorted. Each boundary is accurate to half a bucket: half a row for small strata, 0.001% for large ones.
    """
    bucket = F.floor(
        deterministic_uniform(seed, output_column, id_column) * _NUM_BUCKETS
    )
    stratum = (
        F.struct(*strata).alias("_stratum") if strata else F.lit(0).alias("_stratum")
    )
    bucket_counts_df = df.groupBy(stratum, bucket.alias("bucket")).count()
    stratum_window = Window.partitionBy("_stratum")
    midpoint = (
        F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count") / 2
    ) / F.sum("count").over(stratum_window)
    boundaries = [
        F.coalesce(
            F.min(F.when(F.col("middle") > cumulative_fraction, F.col("bucket"))),
            F.lit(_NUM_BUCKETS),
        )
        for cumulative_fraction in accumulate(fractions[:-1])
    ]
    boundaries_df = (
        bucket_counts_df.withColumn("middle", midpoint)
        .groupBy("_stratum")
        .agg(F.array(*boundaries).alias("_starts"))
    )
    if strata:
        with_boundaries_df = df.select("*", stratum).join(
            broadcast_if_small(boundaries_df), "_stratum"
        )
    else:
        with_boundaries_df = df.withColumn(
            "_starts", boundaries_df.select("_starts").scalar()
        )
    split_index = row_sum(
        (bucket >= F.col("_starts")[i]).cast("int") for i in range(len(boundaries))
    )
    return with_boundaries_df.select(*df.columns, split_index.alias(output_column))


def add_train_test_split(
    df: DataFrame,
    test_fraction: float,
    id_column: str,
    seed: int,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a `split` column that is 'test' for `test_fraction` of each stratum and 'train' for the rest."""
    split_df = assign_stratified_splits(
        df, [test_fraction, 1 - test_fraction], id_column, seed, "split", strata
    )
    return split_df.withColumn(
        "split", F.when(F.col("split") == 0, "test").otherwise("train")
    )


def add_folds(
    df: DataFrame, num_folds: int, id_column: str, seed: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based `fold` column that divides each stratum evenly across the folds."""
    folds_df = assign_stratified_splits(
        df, [1 / num_folds] * num_folds, id_column, seed, "fold", strata
    )
    return folds_df.withColumn("fold", F.col("fold") + 1)


def sample_rows(df: DataFrame, size: int, id_column: str, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly (or all, if fewer). Each task keeps only its local top `size` rows."""
    return df.orderBy(
        deterministic_uniform(seed, "sample", id_column), id_column
    ).limit(size)
