"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each step is an aggregate and a join, so no
task ever holds all neighbours of a node, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import stored
from carelake.operators.joins import lookup_join


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """For each node, return the minimum of itself and its neighbours, and count its smaller and larger neighbours."""
    endpoints = F.array(
        F.struct(F.col("high").alias("node"), "low", F.lit(True).alias("is_high")),
        F.struct(F.col("low").alias("node"), "low", F.lit(False).alias("is_high")),
    )
    counts = [
        F.count_if("is_high").alias("smaller"),
        F.count_if(~F.col("is_high")).alias("larger"),
    ]
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.min("low").alias("least"), *counts)
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, node_stats.select(F.col("node").alias("low"), "least"), ["low"], "inner"
    )
    return joined.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"], "inner"
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each `node` that is linked to another node, with the smallest reachable node as its `component`."""
    edges = links.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    edges = edges.where(F.col("high") > F.col("low")).distinct()
    while True:
        edges = stored(edges, "edges")
        node_stats = stored(_summarize_neighbours(edges), "edge-ends")
        is_unconverged = (F.col("smaller") > 0) & (
            F.col("smaller") + F.col("larger") > 1
        )
        if node_stats.where(is_unconverged).count() == 0:
            return node_stats.select("node", F.col("least").alias("component"))
        edges = _small_star(stored(_large_star(edges, node_stats), "edges"))
