"""Connected components of a graph held as rows, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.storage import stored

# Small leftovers are worked on by one task for each so many edges.
ROWS_PER_TASK = 250_000


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of the edges (a, b).

    Each round merges every node into the first of its neighbours and itself,
    in an order drawn by hashing, and carries the edges over; edges inside one
    node vanish.  That leaves about half of a chain, whatever its ids, so the
    rounds grow with the logarithm of the longest chain.  An order serves two
    rounds, as that folds up a hub with all its neighbours.  A hub costs no
    more than its edges, as minima are combined before the shuffle.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct())
    n, moves = edges.count(), []
    while n:
        tasks = 1 + n // ROWS_PER_TASK  # what is left soon fits few tasks
        placed = lambda node: F.struct(F.xxhash64(node, F.lit(len(moves) // 2)).alias("order"), F.col(node).alias("node"))
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = stored(both_ways.coalesce(tasks).groupBy(F.col("a").alias("node")).agg(F.min(placed("b")).alias("first"))
                       .select("node", F.least("first", placed("node"))["node"].alias("to")))
        moves.append(moved)
        ends = (edges.join(moved.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
                .join(moved.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b"))
        edges = stored(ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .filter("a <> b").distinct().coalesce(tasks))
        n = edges.count()
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("further"))
        found = moves.pop().join(later, "to", "left").select("node", F.coalesce("further", "to").alias("to"))
    found = stored(found)
    least = found.groupBy("to").agg(F.min("node").alias("root"))
    return found.join(least, "to").select("node", "root")
