"""Connected components of a graph too large for one machine.

Every round contracts the graph: each node joins the neighbour (or itself) that comes first in a
hashed order, and the edges between the joined nodes remain.  The order changes every second
round, so long chains shrink by a constant factor, and stars collapse at once.  Nodes and edges
stay in Spark; only whether edges remain is asked by the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); ``component`` is the smallest node.

    Edges with a null and loops are ignored, repeated edges count once.  Without edges the result
    is empty.
    """
    own = edges.toDF("a", "b").where(F.col("a") != F.col("b"))
    left = staged(own.union(own.select("b", "a")).distinct(), "edges")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        seed = F.lit(len(steps) // 2)

        def rank(name: str, seed: Column = seed) -> Column:
            return F.struct(F.xxhash64(F.col(name), seed).alias("at"), F.col(name).alias("node"))

        first = F.least(F.min(rank("b")), F.first(rank("a")))
        step = staged(left.groupBy("a").agg(first.alias("_first")).select("a", F.col("_first.node").alias("to")), "joined")
        steps.append(step)
        left = staged(
            left.join(step, "a")
            .select(F.col("to").alias("from"), F.col("b").alias("a"))
            .join(step, "a")
            .select(F.col("from").alias("a"), F.col("to").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct(),
            "edges",
        )
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("a").alias("to"), F.col("to").alias("root"))
        found = steps.pop().join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    found = staged(found, "roots")
    smallest = staged(found.groupBy("to").agg(F.min("a").alias("component")), "components")
    return found.join(smallest, "to").select(F.col("a").alias("node"), "component")
