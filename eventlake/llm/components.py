"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.plans.workspace import checkpointed


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest ``parent`` of each ``child``.

    The rebalance lets the join that follows shuffle both of its sides, so
    adaptive execution can split the rows of a node with very many links.
    """
    return edges.groupBy("child").agg(F.min("parent").alias("low")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    near = both.join(_lowest(both), "child").where(F.col("parent") > F.col("child"))
    return near.select(F.col("parent").alias("child"), F.least("child", "low").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_lowest(edges), "child")
    ends = F.explode(F.array("child", "parent"))
    return joined.select(ends.alias("child"), F.col("low").alias("parent")).where("child <> parent").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for the nodes of ``links`` that reach a smaller node.

    ``component`` is the smallest node reachable over the links. A node
    that is missing from the result is the smallest of its own component (or
    has no link). Links with a null end, to the node itself or repeated change
    nothing; an empty input gives an empty result.

    Nodes are any orderable type. Each pass replaces the edges by stars around
    smaller nodes (large-star, then small-star) and writes them to the
    checkpoint folder; it ends when a pass changes nothing. No neighbour list
    is ever gathered: a pass uses minimums, which combine before the shuffle,
    and joins.
    """
    edges = links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"), F.col(a).isNull().alias("x"), F.col(b).isNull().alias("y"))
    edges = checkpointed(edges.where("not x and not y and child <> parent").select("child", "parent").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("component"))
        before = state
        edges = checkpointed(_small_star(_large_star(edges)))
