"""Skew-aware lookup of every element of an array column, such as a document's words, in a table of any size.

Exploding the arrays, joining and regrouping would shuffle every element twice, on heavily skewed keys. Instead, the
lookup table is split. The hot keys (the *head*: the most frequent keys, up to a size limit) are sent to every task as a
hash table that is probed within each row. Only the remaining cold keys are joined, so the join is not skewed. The
matches are then repartitioned to align with the input rows, which are never shuffled. Everything runs in the JVM.
"""

from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.joins import lookup_join
from carelake.operators.reshape import union_by_name
from carelake.runtime import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    session_settings,
    get_target_parallelism,
)
from carelake.sources.buckets import MAX_BUCKETS, BucketSpec

# Every running task holds a copy of the hot-key hash table, which takes about twice this size.
HOT_KEYS_LIMIT_BYTES = 16 * 2**20

_KEYS_PER_SLOT = 4
# Spark rejects subqueries in lambdas because they might reference the lambda's argument. The hot-key one is uncorrelated.
_SUBQUERIES_IN_LAMBDAS = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}


def _hash_slot(key: Column, num_slots: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_slots))


def _entry_bytes() -> Column:
    return (
        F.octet_length(
            F.concat_ws("", F.col("key").cast("string"), F.col("value").cast("string"))
        )
        + 16
    )


@dataclass(frozen=True)
class _Head:
    """Hash table of hot keys, stored as an array of small maps because Spark's map lookup is a linear scan."""

    maps: Column
    slots: int

    @classmethod
    def of(cls, lookup_df: DataFrame, num_keys: int) -> "_Head":
        num_slots = num_keys // _KEYS_PER_SLOT + 1
        entries_df = lookup_df.select(
            _hash_slot(F.col("key"), num_slots).alias("slot"),
            F.struct("key", "value").alias("entry"),
        )
        all_slots_df = lookup_df.sparkSession.range(num_slots).select(
            F.col("id").cast("int").alias("slot")
        )
        slots_df = (
            union_by_name([entries_df, all_slots_df])
            .groupBy("slot")
            .agg(F.collect_list("entry").alias("entries"))
        )
        entries_by_slot = F.sort_array(F.collect_list(F.struct("slot", "entries")))[
            "entries"
        ]
        maps = F.transform(
            entries_by_slot, lambda entries: F.map_from_entries(entries)
        ).alias("maps")
        return cls(materialize(slots_df.select(maps)).scalar(), num_slots)

    def get(self, key: Column) -> Column:
        return F.try_element_at(self.maps[_hash_slot(key, self.slots)], key)

    def lacks(self, key: Column) -> Column:
        return key.isNotNull() & ~F.map_contains_key(
            self.maps[_hash_slot(key, self.slots)], key
        )


def count_key_frequencies(df: DataFrame, keys_column: str) -> DataFrame:
    """Return each non-null `key` in the array column `keys_column` with its `count`."""
    return (
        df.select(F.explode_outer(keys_column).alias("key"))
        .groupBy("key")
        .count()
        .dropna()
    )


def _select_hot_keys(
    lookup_df: DataFrame, demand: DataFrame, limit_bytes: int
) -> _Head:
    """Select the most frequent keys within `limit_bytes`, including unmatched ones, which would otherwise skew the join."""
    frequency_bin = F.floor(8 * F.log2("count")).alias("step")
    candidates_df = materialize(
        lookup_join(demand, lookup_df, ["key"]).select("key", "value", frequency_bin)
    )
    bin_stats = sorted(
        candidates_df.groupBy("step")
        .agg(F.count("*"), F.sum(_entry_bytes()))
        .collect(),
        reverse=True,
    )
    hot_bins = [
        row
        for row, total_bytes in zip(bin_stats, accumulate(row[2] for row in bin_stats))
        if total_bytes <= limit_bytes
    ]
    return _Head.of(
        candidates_df.where(F.col("step").isin([row[0] for row in hot_bins])),
        sum(row[1] for row in hot_bins),
    )


def _materialize_by_partition(df: DataFrame) -> tuple[DataFrame, int]:
    """Write each partition to one bucket. Return the rows with bucket key `_home` and id `_row`, and the bucket count."""
    spark = df.sparkSession
    bucket_spec = BucketSpec(["id"], min(get_target_parallelism(spark), MAX_BUCKETS))
    path = new_scratch_path(spark, "asking-rows")
    # Buckets are assigned by hash, so distributing partitions evenly requires a label known to hash to each bucket.
    labels = (
        spark.range(32 * bucket_spec.count)
        .groupBy(bucket_spec.number())
        .agg(F.min("id").alias("label"))
    )
    labels = labels.select(F.sort_array(F.collect_list("label"))).scalar()
    partition_label = labels[F.spark_partition_id() % F.size(labels)]
    label_spec = replace(bucket_spec, keys=["_label"])
    labeled_df = df.withColumns(
        {"_label": partition_label, "_row": F.monotonically_increasing_id()}
    )
    label_spec.write(labeled_df, path)
    # A union preserves bucketing only if the bucket column has no table qualifier, which the rename removes.
    return (
        label_spec.read(spark, path, labeled_df.schema).withColumnRenamed(
            "_label", "_home"
        ),
        bucket_spec.count,
    )


def _join_cold_keys(
    df: DataFrame,
    keys_column: str,
    lookup_df: DataFrame,
    output_column: str,
    hot_keys: _Head,
) -> DataFrame:
    """Fill in the values of cold keys by a join, co-partitioning the matches with the bucketed input rows."""

    def cold_key_entry(value: Column, position: Column) -> Column:
        key = F.col(keys_column)[position]
        return F.when(
            value.isNull() & hot_keys.lacks(key),
            F.struct(position.alias("place"), key.alias("key")),
        )

    bucketed_df, num_buckets = _materialize_by_partition(
        _add_probe_column(
            df, "_missed", F.array_compact(F.transform(output_column, cold_key_entry))
        )
    )
    row_key = ["_home", "_row"]
    matches_df = lookup_join(
        bucketed_df.select(*row_key, F.inline("_missed")), lookup_df, ["key"], "inner"
    ).repartition(num_buckets, "_home")
    matches_df = matches_df.groupBy(*row_key).agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("_sent")
    )
    combined_df = union_by_name([bucketed_df.drop("_missed"), matches_df])
    combined_df = combined_df.withColumn(
        "_answers", F.first("_sent", True).over(Window.partitionBy(*row_key))
    )

    def slice_through_match(entry: Column, index: Column) -> Column:
        start = F.coalesce(F.get("_answers", index - 1)["place"] + 1, F.lit(0))
        return F.concat(
            F.slice(output_column, start + 1, entry["place"] - start),
            F.array(entry["value"]),
        )

    trailing_values = F.slice(
        output_column, F.element_at("_answers", -1)["place"] + 2, F.size(output_column)
    )
    merged_values = F.coalesce(
        F.concat(
            F.flatten(F.transform("_answers", slice_through_match)), trailing_values
        ),
        output_column,
    )
    return (
        combined_df.where(F.col("_sent").isNull())
        .withColumn(output_column, merged_values)
        .select(*df.columns)
    )


def _add_probe_column(df: DataFrame, name: str, probe_expr: Column) -> DataFrame:
    with session_settings(df.sparkSession, _SUBQUERIES_IN_LAMBDAS):
        return df.withColumn(name, probe_expr)


def lookup_array_keys(
    df: DataFrame,
    keys_column: str,
    lookup_df: DataFrame,
    output_column: str,
    limit_bytes: int = HOT_KEYS_LIMIT_BYTES,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Add the array `output_column` with the `value` of each key in `keys_column`. `lookup_df` must be unique on `key`.

    Null and unmatched keys map to null. If `lookup_df` fits in `limit_bytes`, every key is treated as hot. Otherwise hot
    keys are chosen by frequency; pass the result of `count_key_frequencies` as `demand` if it is already computed.
    """
    lookup_df = lookup_df.where(F.col("key").isNotNull())
    lookup_df, metrics = materialize_with_metrics(
        lookup_df, keys=F.count("*"), bytes=F.zeroifnull(F.sum(_entry_bytes()))
    )
    if metrics["bytes"] <= limit_bytes:
        return _add_probe_column(
            df,
            output_column,
            F.transform(keys_column, _Head.of(lookup_df, metrics["keys"]).get),
        )
    hot_keys = _select_hot_keys(
        lookup_df,
        count_key_frequencies(df, keys_column) if demand is None else demand,
        limit_bytes,
    )
    return _join_cold_keys(
        _add_probe_column(df, output_column, F.transform(keys_column, hot_keys.get)),
        keys_column,
        lookup_df,
        output_column,
        hot_keys,
    )
