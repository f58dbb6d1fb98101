"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that are worth a task of their own. Every task leaves files for each
#: shuffle, which outweigh the edges if there are few.
EDGES_IN_TASK = 1 << 14


def _star(edges: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest one, in no more than ``tasks`` tasks a shuffle."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    near = both.join(least, F.col("a") == F.col("node"))
    if larger:
        hung = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        lower = near.where("b < a")
        hung = lower.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lower.select("a", F.col("m").alias("b")))
    return hung.where("a <> b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``): the smallest node reachable.

    Alternates large-star and small-star steps, which keep the graph's
    connections while its depth falls, until every node hangs directly on the
    smallest of its component. Each round is written to the checkpoint folder.
    """
    edges = edges.where("a <> b").distinct().checkpoint()
    before = (edges.count(), None)
    while True:
        tasks = before[0] // EDGES_IN_TASK + 1
        edges = _star(_star(edges.coalesce(tasks), larger=True, tasks=tasks), larger=False, tasks=tasks).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
