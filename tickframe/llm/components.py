"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import staged


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an undirected edge table.

    ``component`` is the smallest node reachable.  Each round hooks the larger
    neighbours of every node to its smallest one, then the smaller ones; the
    edge table never grows, and it ends as stars after a number of rounds that
    is logarithmic in practice.  A hub's edges are summed before the shuffle,
    and adaptive execution can split the joins back to them.
    """
    edges = staged(
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct(), "edges")
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        large = (both.where("other > node").join(_smallest_neighbour(both), "node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = _smallest_neighbour(large)
        hooked = (large.join(low, "node")
                  .select(F.explode(F.array(F.struct(F.col("node").alias("hi"), F.col("low").alias("lo")),
                                            F.struct(F.col("other").alias("hi"), F.col("low").alias("lo")))).alias("e"))
                  .select("e.*").where("hi <> lo").distinct())
        nxt = staged(hooked, "edges")
        # Stars whose centre is their smallest node: every edge repeats.
        moved = nxt.join(edges, ["hi", "lo"], "left_anti").limit(1).count()
        if not moved and nxt.count() == edges.count():
            break
        edges = nxt
    return nxt.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        nxt.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
