"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; nodes of one component share a root.

    Every pass joins each node to the neighbour that comes first in an order drawn anew for the
    pass, and to the node which that neighbour joins, then keeps the links between the joined nodes,
    so that the graph shrinks by a constant factor whatever its shape.  No pass holds a component in
    one task.
    """
    links = links.where("a <> b").select("a", "b").distinct()
    roots = None
    step = 0
    while True:
        links = saved(links, "links")
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        order = F.struct(F.xxhash64("b", F.lit(step)), F.col("b"))
        own = F.struct(F.xxhash64("a", F.lit(step)), F.col("a"))
        first = both.groupBy("a").agg(F.min(order).alias("m"))
        near = first.select(
            F.col("a").alias("node"),
            F.when(F.col("m") < own, F.col("m")["b"]).otherwise(F.col("a")).alias("next"),
        )
        beyond = near.select(F.col("node").alias("next"), F.col("next").alias("root"))
        joined = saved(near.join(beyond, "next").select("node", "root"), "joined")
        roots = (
            joined
            if roots is None
            else roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
            .select("node", F.coalesce("next", "root").alias("root"))
        )
        at_a = joined.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        at_b = joined.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = (
            links.join(at_a, "a").join(at_b, "b").where("ra <> rb").select(
                F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")
            ).distinct()
        )
        step += 1
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else saved(roots, "roots")
