"""Connected components of a large graph with Spark joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge, as (node, root).

    ``edges`` holds two columns of one orderable type. Direction, repeats, loops and edges with
    a null end don't matter; nodes whose only edges are loops are left out.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    neighbour, until only stars are left. The number of rounds grows with the logarithm of the
    graph. Each round is stored in the shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    work = run_dir(spark, "components")
    # greatest and least pass over a null, so an edge with a null end becomes a loop.
    edges = edges.select(F.greatest(*edges.columns).alias("u"), F.least(*edges.columns).alias("v")).filter("u != v")
    before = None
    step = 0
    while True:
        path = f"{work}/{step}"
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = now
        step += 1
        edges = _hang_smaller(_hang_larger(edges))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours with the smallest of the node and its neighbours.

    Every edge (u, v) has u > v, so v's smallest candidate is v itself or a smaller neighbour.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return (edges.join(lowest.withColumnRenamed("u", "v"), "v", "left")
            .select("u", F.coalesce("low", "v").alias("v")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours with the smallest of these neighbours."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return lowest.select("u", F.col("low").alias("v")).union(moved)
