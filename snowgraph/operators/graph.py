"""Property-graph operators over vertex and edge tables.

A graph is one vertex table (``node_id``, ``label``, properties) and one edge table
(``src``, ``rel``, ``dst``).  Every pattern has a fixed length, so a match is a chain
of equi-joins on node ids; aggregates are taken per node id before names are joined,
which keeps popular nodes from multiplying rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Edge types of the campus and library graph: type -> (source label, target label).
EDGE_TYPES = {
    "belongs_to": ("Programme", "Faculty"),
    "studies": ("Student", "Programme"),
    "teaches": ("Lecturer", "Subject"),
    "group_of": ("Group", "Subject"),
    "attends": ("Student", "Group"),
    "exam_in": ("Exam", "Subject"),
    "for_exam": ("Grade", "Exam"),
    "earned": ("Student", "Grade"),
    "wrote": ("Author", "Book"),
    "published": ("Publisher", "Book"),
    "held_in": ("Book", "Library"),
    "borrowed": ("Student", "Book"),
    "recommended_for": ("Book", "Subject"),
}

# Edge types derived by jobs from the loaded graph.
DERIVED_EDGE_TYPES = {
    "is_author": ("Lecturer", "Author"),
    "classmate": ("Student", "Student"),
}


class PropertyGraph:
    """Vertices by label and validated edges by type, all lazy DataFrames."""

    def __init__(self, nodes: DataFrame, edges: DataFrame,
                 edge_types: dict[str, tuple[str, str]] | None = None):
        self.nodes = nodes
        self.raw_edges = edges
        self.edge_types = edge_types or EDGE_TYPES

    def vertices(self, label: str) -> DataFrame:
        return self.nodes.where(F.col("label") == label)

    def edges(self, rel: str) -> DataFrame:
        """Edges of type ``rel`` whose ends exist with the type's labels.

        Parallel copies are kept.  The type filter reaches the edge scan and the label
        filters the vertex scans; the two semi-joins drop dangling and mislabelled
        edges.
        """
        src_label, dst_label = self.edge_types[rel]
        src_ids = self.vertices(src_label).select(F.col("node_id").alias("src"))
        dst_ids = self.vertices(dst_label).select(F.col("node_id").alias("dst"))
        return (self.raw_edges.where(F.col("rel") == rel).select("src", "dst")
                .join(src_ids, "src", "left_semi")
                .join(dst_ids, "dst", "left_semi")
                .select("src", "dst"))


def classify_edges(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                   edge_types: dict[str, tuple[str, str]]) -> DataFrame:
    """Every edge row with the labels of its ends and whether it fits its type."""
    types = spark.createDataFrame(
        [(rel, s, d) for rel, (s, d) in edge_types.items()],
        "rel string, want_src string, want_dst string")
    labels = nodes.select("node_id", "label")
    src_labels = labels.select(F.col("node_id").alias("src"), F.col("label").alias("src_label"))
    dst_labels = labels.select(F.col("node_id").alias("dst"), F.col("label").alias("dst_label"))
    valid = F.coalesce((F.col("src_label") == F.col("want_src"))
                       & (F.col("dst_label") == F.col("want_dst")), F.lit(False))
    return (edges.join(F.broadcast(types), "rel", "left")
                 .join(src_labels, "src", "left")
                 .join(dst_labels, "dst", "left")
                 .select("rel", "src", "dst", "src_label", "dst_label", valid.alias("valid")))


def match_path(graph: PropertyGraph, hops: Sequence[tuple[str, str]]) -> DataFrame:
    """(start, end, paths): which nodes a chain of edges connects, and by how many paths.

    Each hop is an edge type and ``"along"`` or ``"against"`` its direction.  Parallel edges give
    different paths, and no path uses an edge twice; nodes may recur.

    Paths are counted, not listed: after each hop, those that agree in their ends are one row.  The
    nodes around a hop are kept only while a later hop of its type could take the same edge again.
    """
    if not hops or any(way not in ("along", "against") for _, way in hops):
        raise ValueError('hops are pairs of an edge type and "along" or "against"')
    ends = lambda i, way: (f"n{i}", f"n{i + 1}") if way == "along" else (f"n{i + 1}", f"n{i}")
    state = None
    for i, (rel, way) in enumerate(hops):
        src, dst = ends(i, way)
        edges = (graph.edges(rel).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edges"))
                 .select(F.col("src").alias(src), F.col("dst").alias(dst), "edges"))
        if state is None:
            state = edges.withColumn("paths", F.col("edges"))
        else:
            taken = F.lit(0)
            for j, (earlier, its_way) in enumerate(hops[:i]):
                if earlier == rel:
                    a, b = ends(j, its_way)
                    taken += ((F.col(a) == F.col(src)) & (F.col(b) == F.col(dst))).cast("int")
            state = (state.join(edges, f"n{i}")
                     .withColumn("paths", F.col("paths") * (F.col("edges") - taken)).where("paths > 0"))
        later = {rel for rel, _ in hops[i + 1:]}
        kept = {0, i + 1, *(n for j in range(i + 1) if hops[j][0] in later for n in (j, j + 1))}
        state = state.groupBy(*(f"n{n}" for n in sorted(kept))).agg(F.sum("paths").alias("paths"))
    return state.select(F.col("n0").alias("start"), F.col(f"n{len(hops)}").alias("end"), "paths")


def merge_edges(existing: DataFrame, new: DataFrame) -> DataFrame:
    """MERGE: add each new (src, dst) edge only if absent; idempotent."""
    return existing.select("src", "dst").unionByName(new.select("src", "dst")).distinct()


def set_property(vertices: DataFrame, values: DataFrame, prop: str) -> DataFrame:
    """SET: matched vertices take ``values[prop]``; the others keep their own (or null)."""
    new = values.select("node_id", F.col(prop).alias("_new"), F.lit(True).alias("_hit"))
    base = vertices if prop in vertices.columns else vertices.withColumn(prop, F.lit(None))
    return (base.join(new, "node_id", "left")
                .withColumn(prop, F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(prop)))
                .drop("_new", "_hit"))


def detach_delete(nodes: DataFrame, edges: DataFrame,
                  condition: Column) -> tuple[DataFrame, DataFrame]:
    """Remove the nodes meeting ``condition`` and every edge touching them.

    Edges to nodes that do not exist at all are not touched.
    """
    doomed = nodes.where(F.coalesce(condition, F.lit(False))).select("node_id")
    kept_nodes = nodes.join(doomed, "node_id", "left_anti")
    kept_edges = (edges.join(doomed.withColumnRenamed("node_id", "src"), "src", "left_anti")
                       .join(doomed.withColumnRenamed("node_id", "dst"), "dst", "left_anti"))
    return kept_nodes, kept_edges


def pairs_within_groups(members: DataFrame, group: str, member: str,
                        block_size: int = 1024) -> DataFrame:
    """Distinct unordered pairs (a < b) of members sharing at least one group.

    A group is split into blocks of about ``block_size`` members and each pair of
    blocks is joined by its own task, so one huge group is spread over many tasks
    instead of producing all its pairs in one.  Pairs found through several groups
    are kept once.
    """
    m = members.select(F.col(group).alias("_g"), F.col(member).alias("_m")).distinct()
    sizes = m.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    m = (m.join(sizes, "_g")
          .withColumn("_nb", blocks)
          .withColumn("_blk", F.pmod(F.xxhash64("_m"), F.col("_nb")).cast("int")))
    left = (m.withColumn("_hi", F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)))
             .select("_g", F.col("_blk").alias("_lo"), "_hi", F.col("_m").alias("a")))
    right = (m.withColumn("_lo", F.explode(F.sequence(F.lit(0), F.col("_blk"))))
              .select("_g", "_lo", F.col("_blk").alias("_hi"), F.col("_m").alias("b")))
    joined = left.join(right, ["_g", "_lo", "_hi"])
    keep = F.when(F.col("_lo") == F.col("_hi"), F.col("a") < F.col("b")) \
            .otherwise(F.col("a") != F.col("b"))
    return (joined.where(keep)
                  .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
                  .distinct())


def dense_index(spark: SparkSession, ids: DataFrame, column: str, path: str) -> DataFrame:
    """Number the distinct values of ``column`` 0..N-1 in sorted order.

    The values are range-partitioned and sorted; each partition's row count (one small
    number per partition) gives its offset.  The numbered table is written to ``path``
    so that a retried task sees the same numbers.
    """
    ranged = (ids.select(column).distinct()
              .repartitionByRange(column).sortWithinPartitions(column)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    ranged.write.parquet(f"{path}/ranged")
    ranged = spark.read.parquet(f"{path}/ranged")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_pid", (F.sum("_c").over(Window.orderBy("_pid")) - F.col("_c")).alias("_off"))
    # Low 33 bits of monotonically_increasing_id are the row's place in its partition.
    local = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .select(column, (F.col("_off") + local).alias("idx")))


# Rows that a sampling task holds at a time, and about how many it makes in all.
SAMPLE_CHUNK, SAMPLE_TASK = 1 << 18, 5_000_000


def _kept_positions(seed: int, src: int, p: float, n: int) -> Iterator[np.ndarray]:
    """Positions of 0..n-1 kept for one left node, in chunks.

    Gaps between kept positions are geometric: the same law as keeping each of the n
    positions independently with chance p.
    """
    rng = np.random.default_rng([seed & 0xFFFFFFFF, src & 0xFFFFFFFFFFFFFFFF])
    last = -1
    while last < n - 1:
        steps = last + np.cumsum(rng.geometric(p, size=min(SAMPLE_CHUNK, int(n * p * 1.1) + 16)))
        yield steps[steps < n]
        last = int(steps[-1])


def _sample_positions(seed: int, p: float, n: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            for src in batch["src"].tolist():
                for kept in _kept_positions(seed, src, p, n):
                    held.append(pd.DataFrame({"src": np.full(len(kept), src), "idx": kept}))
                    rows += len(kept)
                    if rows >= SAMPLE_CHUNK:
                        yield pd.concat(held)
                        held, rows = [], 0
        if held:
            yield pd.concat(held)
    return run


def sample_edges(spark: SparkSession, left_ids: DataFrame, right_ids: DataFrame, p: float,
                 seed: int, work_path: str) -> DataFrame:
    """Each (left, right) pair kept independently with chance ``p``; no pair enumerated.

    The right side is numbered 0..N-1; every left node draws its kept positions by
    geometric skips from a generator seeded by (seed, node id), so work is proportional
    to the output, and the rows depend only on the seed and the input, not on how the
    nodes are partitioned.
    """
    if p <= 0:
        return spark.createDataFrame([], "src bigint, dst bigint")
    indexed = dense_index(spark, right_ids.select(F.col(right_ids.columns[0]).alias("dst")),
                          "dst", f"{work_path}/right_index")
    n = indexed.count()
    if n == 0:
        return spark.createDataFrame([], "src bigint, dst bigint")
    lefts = left_ids.select(F.col(left_ids.columns[0]).alias("src")).distinct()
    # A short list of left nodes may still make many edges, so it is dealt by their number.
    lefts = lefts.repartition(max(1, math.ceil(lefts.count() * n * p / SAMPLE_TASK)), "src")
    picks = lefts.mapInPandas(_sample_positions(seed, min(p, 1.0), n), "src bigint, idx bigint")
    return picks.join(indexed, "idx").select("src", "dst")
