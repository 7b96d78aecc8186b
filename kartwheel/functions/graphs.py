"""Intermediate tables in shared storage, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwheel.session import fresh_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the same rows however often they run, and a lost
    executor costs a re-read instead of a recomputation.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for the long nodes of ``links`` (columns ``a``, ``b``).

    Each pass points every node at the smallest node next to it and contracts
    the graph to those targets. Nodes are scrambled first, so the graph shrinks
    by a constant share a pass whatever its shape: long chains take
    logarithmically many passes. ``component`` is an arbitrary member, equal
    for all nodes of a component.
    """
    def scrambled(name: str) -> F.Column:
        return F.xxhash64(F.lit(17), F.col(name))

    links = links.where(F.col("a") != F.col("b"))
    nodes = (links.select("a").union(links.select("b")).distinct()
             .select(F.col("a").alias("node"), scrambled("a").alias("top")))
    nodes = saved(nodes, "nodes")
    edges = saved(links.select(scrambled("a").alias("a"), scrambled("b").alias("b")).distinct(),
                  "links")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = saved(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "step")
        nodes = saved(nodes.join(step.withColumnRenamed("a", "top"), "top", "left")
                      .select("node", F.coalesce("to", "top").alias("top")), "nodes")
        at_b = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = saved(edges.join(step, "a").join(at_b, "b")
                      .select(F.col("to").alias("a"), F.col("to_b").alias("b"))
                      .where(F.col("a") != F.col("b")).distinct(), "links")
    return nodes.withColumnRenamed("top", "component")
