"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowgraph.llm.common import save


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (u, v); the root is the least node reached.

    Each round ties the larger neighbours of a node to its least neighbour, and then does
    the same for the smaller ones.  The number of links never grows, and the rounds, each
    written to the shared folder, rise with the logarithm of the longest path.
    """
    edges = save(links.where("u <> v").select("u", "v"), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = edges.union(edges.select("v", "u")).distinct()
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("least"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        # Here u > v on every link.
        larger = save(larger, "components")
        root = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = (larger.join(root, "u").where("v <> least").select(F.col("v").alias("u"), "least")
                   .union(root).distinct())
        edges = save(smaller.toDF("u", "v"), "components")
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root")).union(
        edges.select("v", "v").distinct())
