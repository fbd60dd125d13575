"""Connected components, by contracting a graph until no link is left.

In every round each node joins the neighbour, or itself, that comes first in an order drawn anew for
the round. Links are then rewritten to the nodes that were joined. On average that removes a fixed
share of the linked nodes whatever the graph looks like, a long chain as well as a star, so the
number of rounds grows with the logarithm of the number of nodes. A round stores whom each node joined
and the links that are left. At the end these steps are followed from the last, smallest round back to the
first, so that all rounds together handle about as much as the first one alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import stored

STEPS_PER_PLAN = 6  # joins planned together before their result is stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node in reach.

    Links with a NULL end or of a node to itself link nothing; such nodes appear only if other links
    hold them.
    """
    graph = stored(links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct(), "links")
    steps = []
    while not graph.isEmpty():
        def place(node: str):
            return F.struct(F.xxhash64(node, F.lit(len(steps))).alias("order"), F.col(node).alias("node"))
        ends = graph.union(graph.select("b", "a"))
        joined = stored(ends.groupBy("a").agg(F.min(place("b")).alias("first"))
                        .select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("to")), "joined")
        steps.append(joined)
        a, b = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        graph = stored(graph.join(a, "a").join(b, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not steps:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends_at = steps.pop()
    while steps:
        later = ends_at.toDF("to", "end")
        ends_at = steps.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
        if len(steps) % STEPS_PER_PLAN == 0:
            ends_at = stored(ends_at, "followed")
    smallest = ends_at.groupBy("to").agg(F.min("node").alias("component"))
    return ends_at.join(smallest, "to").select("node", "component")


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label of each left node: the smallest left id in its component. Columns ``left``, ``label``.

    Every right node links its left neighbours to the smallest of them, so one that is shared by very
    many is a star and not all pairs.
    """
    e = stored(edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct(), "shared")
    centre = e.groupBy(right).agg(F.min(left).alias("_centre"))
    found = connected_components(e.join(centre, right), left, "_centre")
    return e.select(left).distinct().join(found.withColumnRenamed("node", left), left, "left").select(
        left, F.coalesce("component", left).alias("label"))
