"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, as ``node, component``.

    ``links`` has the columns ``a`` and ``b``, not null; repeated links, both
    directions and links of a node to itself are fine.  Nodes without links
    are not in the result.

    Links are rewired until every node points at the smallest member: each
    node's larger neighbours are linked to its smallest one, then its smaller
    neighbours are.  The longest way shrinks by a constant factor each round,
    and the number of links never grows.  A round's links are checkpointed, so
    lost executors don't restart the search.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = links.select("a").union(links.select("b")).distinct()
    current = links.where("a > b")
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a")
        rewired = (
            small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smallest.select("a", F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
        if rewired.exceptAll(current).isEmpty() and current.exceptAll(rewired).isEmpty():
            break
        current = rewired
    return nodes.withColumnRenamed("a", "node").join(
        current.select(F.col("a").alias("node"), F.col("b").alias("least")), "node", "left"
    ).select("node", F.coalesce("least", "node").alias("component"))
