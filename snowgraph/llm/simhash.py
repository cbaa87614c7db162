"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snowgraph.llm.common import read_table, save
from snowgraph.llm.components import connected_components

SHINGLE = 3
MAX_BITS = 2
SEED = 42
# Distances of every fingerprint to this many reference fingerprints are kept.
PIVOTS = 8


def fingerprint(text: str | None, words: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space.  Each shingle, repeats
    included, votes with its XXH64 hash; a bit is set if more than half the votes have it.
    A text of fewer words is one shingle; without any word the fingerprint is 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), int, len(found)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[words - 1:] or [len(joined)]
    votes, total = np.zeros(64, int), len(ends)
    for at in range(0, total, 1 << 16):
        slices = [joined[s:e] for s, e in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])]
        hashes = np.fromiter(map(xxh64_intdigest, slices, repeat(SEED)), "<u8", len(slices))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=int)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = SHINGLE,
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` without ``text`` and with its SimHash as the long column ``name``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, words)).astype("int64")

    return docs.withColumn(name, simhash(text)).drop(*{text} - {name})


def _candidates(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint ``f`` once per pair of equal-width blocks, keyed by their bits.

    Of ``max_bits + 2`` blocks at least two are equal in fingerprints that differ in
    ``max_bits`` bits, so every such pair meets under some key.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = lambda i: F.shiftrightunsigned("f", edges[i]).bitwiseAND(
        F.lit((1 << edges[i + 1] - edges[i]) - 1))
    keys = F.array(*(F.struct(F.lit(no).alias("no"), part(i).alias("a"), part(j).alias("b"))
                     for no, (i, j) in enumerate(combinations(range(blocks), 2))))
    return prints.select("*", F.inline(keys))


def links(prints: DataFrame, max_bits: int = MAX_BITS, pivots: int = PIVOTS) -> DataFrame:
    """Pairs (u, v) of the distinct values ``f`` that differ in at most ``max_bits`` bits.

    The distance of two fingerprints is at least the difference of their distances to any
    pivot.  The table of these distances therefore discards most candidate pairs, and the
    survivors are compared bit by bit.
    """
    distance = lambda i: F.bit_count(F.col("f").bitwiseXOR(F.xxhash64(F.lit(i)))).cast("byte")
    table = _candidates(prints.select("f", *(distance(i).alias(f"p{i}") for i in range(pivots))),
                        max_bits)
    a, b = table.alias("a"), table.alias("b")
    on: list[Column] = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ("no", "a", "b")]
    on += [F.col("a.f") < F.col("b.f")]
    on += [F.abs(F.col(f"a.p{i}") - F.col(f"b.p{i}")) <= max_bits for i in range(pivots)]
    on += [F.bit_count(F.col("a.f").bitwiseXOR(F.col("b.f"))) <= max_bits]
    return a.join(b, reduce(Column.__and__, on)).select(
        F.col("a.f").alias("u"), F.col("b.f").alias("v")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and the
    component is the smallest key reachable over links, the document itself included.
    Equal fingerprints count as one, so copies form no pairs.  Null and empty texts have
    fingerprint 0 and are linked like others.  Rows with a null key are linked too, but
    name a component only as null, where all its keys are null.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = save(with_fingerprint(named, words=words), "fingerprints")
    prints = save(marked.groupBy(F.col("fingerprint").alias("f")).agg(F.min("key").alias("least")),
                  "distinct_fingerprints")
    roots = connected_components(links(prints, max_bits))
    rooted = prints.join(roots, prints.f == roots.node, "left").select(
        "f", "least", F.coalesce("root", "f").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return marked.join(rooted.join(names, "root").select("f", "component"),
                       marked.fingerprint == F.col("f")).select("key", "fingerprint", "component")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate class: that with the least key.

    Rows with a null key stay, as nothing tells them apart.  Rows that repeat the least key
    all stay.
    """
    found = near_duplicates(docs, key, text)
    gone = found.where("key <> component").select(F.col("key").alias("gone_")).distinct()
    # The copies to drop grow with the corpus, so they are never broadcast.
    return docs.join(gone.hint("merge"), F.col(key) == F.col("gone_"), "left_anti")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
