"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallet_flows.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); a component is named by its smallest node.

    Each round points every node at its smallest neighbour, follows the pointers to
    their roots by doubling, and contracts the edges to the roots. A round at least
    halves the nodes left. Every step is written to the checkpoint folder, so a lost
    executor repeats one step at most. Loops and repeated edges do no harm.
    """
    edges = materialize(edges.filter("a <> b").select("a", "b").union(edges.filter("a <> b").select("b", "a")).distinct())
    found = None
    while not edges.isEmpty():
        roots = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("to"))
        while True:
            ahead = roots.select(F.col("node").alias("to"), F.col("to").alias("_next"))
            roots = materialize(
                roots.join(ahead, "to").select("node", F.col("_next").alias("to"), (F.col("to") != F.col("_next")).alias("moved"))
            )
            if roots.filter("moved").isEmpty():
                break
            roots = roots.drop("moved")
        roots = roots.select("node", "to")
        if found is None:
            found = roots
        else:
            later = roots.select(F.col("node").alias("to"), F.col("to").alias("_next"))
            found = materialize(
                found.join(later, "to", "left").select("node", F.coalesce("_next", "to").alias("to"))
            )
        to = lambda side: roots.select(F.col("node").alias(side), F.col("to").alias(f"_{side}"))
        edges = materialize(
            edges.join(to("a"), "a").join(to("b"), "b").filter("_a <> _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct()
        )
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.select("node", F.col("to").alias("component"))
