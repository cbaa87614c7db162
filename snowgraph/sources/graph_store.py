"""A campus graph kept in a folder: nodes by label, edges by type, node properties.

Every write adds only what is missing, so a job can run again on the same folder.  One
job at a time may write to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.sources.tables import SCHEMAS

NODES = SCHEMAS["graph_nodes"]
# Parallel edges are told apart by their number ``copy``.
EDGES = "src long, dst long, copy long, rel string"


class GraphStore:
    """The stored graph under ``folder``, which is created by the first write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, name: str, schema) -> DataFrame:
        """The table ``name``, made empty if it does not exist yet."""
        path = f"{self.folder}/{name}"
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def nodes(self) -> DataFrame:
        return self._read("nodes", NODES)

    def edges(self, rel: str | None = None) -> DataFrame:
        edges = self._read("edges", EDGES)
        return edges if rel is None else edges.where(F.col("rel") == rel)

    def add_nodes(self, nodes: DataFrame) -> None:
        """Append the nodes whose id is not stored yet."""
        known = self.nodes().select("node_id")
        (nodes.join(known, "node_id", "left_anti").select(*NODES.names)
         .write.mode("append").parquet(f"{self.folder}/nodes"))

    def add_edges(self, edges: DataFrame) -> None:
        """Append the edges (rel, src, dst) not stored yet, each as often as it is given."""
        numbered = (edges.groupBy("rel", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
                    .select("rel", "src", "dst", F.explode(F.sequence(F.lit(1), "n")).alias("copy")))
        (numbered.join(self.edges(), ["rel", "src", "dst", "copy"], "left_anti")
         .select("src", "dst", F.col("copy").cast("long").alias("copy"), "rel")
         .write.mode("append").parquet(f"{self.folder}/edges"))

    def merge_edges(self, rel: str, pairs: DataFrame) -> DataFrame:
        """Store one edge of type ``rel`` per pair (src, dst); returns all of that type."""
        self.add_edges(pairs.select(F.lit(rel).alias("rel"), "src", "dst").distinct())
        return self.edges(rel).select("src", "dst")

    def set_property(self, name: str, values: DataFrame) -> None:
        """Give each node in ``values`` (node_id, ``name``) that double property.

        A new version replaces the values of the last one as a whole.
        """
        last = self._versions(name).agg(F.max("version")).first()[0] or 0
        (values.select("node_id", F.col(name).cast("double").alias(name),
                       F.lit(last + 1).cast("int").alias("version"))
         .write.mode("append").parquet(f"{self.folder}/{name}"))

    def property(self, name: str) -> DataFrame:
        """(node_id, ``name``) as last set."""
        versions = self._versions(name)
        last = versions.agg(F.max("version")).first()[0] or 0
        return versions.where(F.col("version") == last).drop("version")

    def _versions(self, name: str) -> DataFrame:
        return self._read(name, f"node_id long, {name} double, version int")
