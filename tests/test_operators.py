from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.functions.lists import nulls_last
from carelake.operators.dedupe import (
    keep_first,
    keep_first_n,
    keep_last,
    keep_unambiguous_keys,
)
from carelake.operators.joins import broadcast_if_small, left_join_children, lookup_join
from carelake.operators.ordering import add_global_row_number, add_running_totals
from carelake.operators.quantiles import (
    cumulative_counts,
    exact_quantiles,
    value_counts,
)
from carelake.operators.sampling import sample_rows, add_folds, add_train_test_split
from carelake.operators.validation import collect_at_most
from carelake.sources.tables import create_small_dataframe
from tests.support import assert_rows, get_final_plan, rows_of


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and some keys are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 997)
    return spark.range(0, 30_000, 1, 6).select(
        "id", key.alias("key"), F.pmod(F.xxhash64("id"), F.lit(500)).alias("x")
    )


@pytest.fixture
def shuffle_joins(configure):
    """Disable automatic broadcast joins and scale the AQE skew thresholds down to the test data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


def test_deduplication_keeps_whole_rows_and_groups_null_keys(spark):
    data = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "x"),
        (None, 2, "y"),
    ]
    df = create_small_dataframe(spark, data, "key string, version int, value string")
    assert_rows(
        keep_last(df, ["key"], ["version"], n=F.count("*")),
        "*",
        ("a", 2, None, 3),
        (None, 2, "y", 2),
    )
    assert_rows(keep_first(df, ["key"], ["version"]), "value", ("undated",), ("x",))
    assert_rows(
        keep_first(df, ["key"], nulls_last("version")), "value", ("old",), ("x",)
    )


def test_keep_last_partially_aggregates_before_shuffle(hot_rows):
    plan = get_final_plan(keep_last(hot_rows, ["key"], ["id"]))
    assert (
        plan.index("Exchange") < plan.index("partial_max_by") and "Window" not in plan
    )


def test_keep_first_n_applies_partial_limit_before_shuffle(hot_rows):
    top_n_df = keep_first_n(
        hot_rows.withColumn("key", F.array(F.col("key") / 2)), ["key"], ["id"], 2
    )
    assert "Partial" in get_final_plan(top_n_df).split("Exchange")[1]
    assert_rows(top_n_df.where("key[0] = 0"), "id", (0,), (3,))


def test_keep_unambiguous_keys_drops_keys_with_conflicting_values(spark):
    data = [
        ("twice", "p"),
        ("twice", "p"),
        ("twice", None),
        ("shared", "p"),
        ("shared", "q"),
        ("nobody", None),
    ]
    assert_rows(
        keep_unambiguous_keys(
            create_small_dataframe(spark, data, "key string, who string"),
            ["key"],
            "who",
        ),
        "*",
        ("twice", "p"),
    )


def test_lookup_join_handles_skew_between_aggregations_on_join_key(
    hot_rows, shuffle_joins
):
    counts_df = hot_rows.groupBy("key").count()
    totals_df = (
        lookup_join(hot_rows, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("count") + F.col("id") + F.col("x")))
    )
    baseline_df = (
        hot_rows.join(counts_df, "key", "left")
        .groupBy("key")
        .agg(F.sum(F.col("count") + F.col("id") + F.col("x")))
    )
    assert "skew=true" in get_final_plan(
        totals_df
    ) and "skew=true" not in get_final_plan(baseline_df)
    assert rows_of(totals_df) == rows_of(baseline_df)


def test_left_join_children_matches_left_join_and_handles_right_side_skew(
    spark, hot_rows, shuffle_joins
):
    parents_df = create_small_dataframe(
        spark, [(0,), (1,), (1,), (-5,), (None,)], "key bigint"
    )
    joined_df = left_join_children(parents_df, hot_rows, ["key"])
    assert "skew=true" in get_final_plan(joined_df)
    assert rows_of(joined_df) == rows_of(parents_df.join(hot_rows, "key", "left"))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_broadcast_if_small_respects_size_limit(hot_rows, shuffle_joins):
    counts_df = hot_rows.groupBy("key").count()
    assert "BroadcastHashJoin" in get_final_plan(
        hot_rows.join(broadcast_if_small(counts_df), "key")
    )
    assert "Broadcast" not in get_final_plan(
        hot_rows.join(broadcast_if_small(counts_df, limit_bytes=1000), "key")
    )


def test_global_row_numbers_are_consecutive_across_partitions(
    hot_rows, many_partitions
):
    numbered_rows = sorted(
        add_global_row_number(hot_rows, ["x", "id"], "number")
        .select("x", "id", "number")
        .collect()
    )
    assert [row["number"] for row in numbered_rows] == list(range(30_000))
    assert (
        add_global_row_number(hot_rows.where("id < 0"), ["id"], "number").count() == 0
    )


def test_running_totals_match_window_sums(hot_rows, many_partitions):
    window = Window.partitionBy("key")
    expected_df = hot_rows.select(
        "*", F.sum("x").over(window.orderBy(F.desc("id"))), F.sum("x").over(window)
    )
    assert rows_of(
        add_running_totals(hot_rows, ["key"], [F.desc("id")], ["x"])
    ) == rows_of(expected_df)


def test_exact_quantiles_match_numpy(hot_rows, many_partitions):
    df = hot_rows.select(
        (F.col("id") % 3).alias("group"), (F.sqrt("x") * F.col("key")).alias("v")
    )
    probabilities = {"least": 0.0, "low": 0.37, "median": 0.5, "greatest": 1.0}
    cumulative_df = cumulative_counts(value_counts(df, ["group"], "v"), ["group"])
    pdf = df.dropna().toPandas()
    for group, n, *quantiles in exact_quantiles(
        cumulative_df, ["group"], probabilities
    ).collect():
        values = pdf[pdf["group"] == group]["v"]
        assert n == len(values) and quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_train_test_split_is_stratified_and_independent_of_partitioning(spark):
    df = spark.range(5003).selectExpr(
        "id", "CASE WHEN id < 3 THEN 2 WHEN id % 9 = 0 THEN 1 ELSE 0 END AS c"
    )
    split_rows = rows_of(add_train_test_split(df, 0.2, "id", 42, ["c"]))
    stratum_sizes = Counter(c for _, c, _ in split_rows)
    test_counts = Counter(c for _, c, split in split_rows if split == "test")
    assert all(
        abs(test_counts[c] - 0.2 * size) <= 1 for c, size in stratum_sizes.items()
    )
    assert split_rows == rows_of(
        add_train_test_split(df.repartition(5), 0.2, "id", 42, ["c"])
    )
    assert split_rows != rows_of(add_train_test_split(df, 0.2, "id", 43, ["c"]))


def test_unstratified_folds_are_evenly_sized(spark):
    fold_sizes = rows_of(add_folds(spark.range(1001), 5, "id", 1), "fold")
    assert sorted(fold_sizes) == [(1,), (2,), (3,), (4,), (5,)] and set(
        fold_sizes.values()
    ) <= {200, 201}


def test_sample_depends_on_seed_and_not_on_partitioning(spark):
    df = spark.range(1000)
    sample = rows_of(sample_rows(df, 10, "id", 42))
    assert len(sample) == 10 and max(sample) > (100,)
    assert (
        sample
        == rows_of(sample_rows(df.repartition(3), 10, "id", 42))
        != rows_of(sample_rows(df, 10, "id", 1))
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rules")) == 3
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_at_most(spark.range(4), 3, "rules")
