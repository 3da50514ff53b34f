"""Connected components of links between rows, for graphs that fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.staging import stage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (or to the node itself)."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a")
    moved = (moved.where("b > a") if larger else
             moved.unionByName(least.select("a", F.col("a").alias("b"), "least")))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")


def components(links: DataFrame) -> DataFrame:
    """Smallest node connected to each node, as ``node`` and ``component``.

    ``links`` has pairs of nodes in columns ``a`` and ``b``.  Large and small stars alternate
    until nothing moves, which takes a number of rounds that grows with the logarithm of the
    longest chain.  Links of a node to itself and repeated links change nothing.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    state = None
    while True:
        mark = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == state:
            break
        state = mark
        links = stage(_star(_star(links, larger=True), larger=False).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
