"""Secrets in a corpus, judged by how many owners and repositories hold each value.

A credential copied by many owners is an example out of documentation; one that a single
owner holds is likely live.  Values are compared by SHA-256 hash only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from snowgraph.llm.common import read_table, save

# kind: (pattern, group holding the secret value, least length of that value)
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    # A value that stands alone.  It counts only where the same value is a live-looking
    # credential elsewhere in the corpus.
    "bare": (r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])"
             r"[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=-]", 0, 12),
}
BASE_KINDS = ("assign", "access", "hex")
# A value that this many owners hold is a widely copied example.
EXAMPLE_OWNERS = 3


def _hits(text: Column, kind: str) -> Column:
    """The matches of one kind, each with the length of the text since the last match."""
    pattern, group, _ = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    hits = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("found"),
                                    values.alias("value")),
                       lambda h, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"),
                                             h["gap"].alias("gap"),
                                             F.length(h["found"]).alias("size"),
                                             h["value"].alias("value")))
    return F.when(text.rlike(pattern), hits).otherwise(F.slice(hits, 1, 0))


def scan_secrets(docs: DataFrame, text: str = "text", owner: str = "owner",
                 repository: str = "repository",
                 example_owners: int = EXAMPLE_OWNERS) -> tuple[DataFrame, DataFrame]:
    """Every document with a row number, and every secret span found in them.

    The first table holds each document as ``row`` and ``doc``, a struct of its columns
    without the text.  The second has one row per
    span: row, kind, start, end (code points, end exclusive), value_hash, owners and
    repositories holding the value, and verdict ('example' from ``example_owners`` owners
    on, else 'live').  A null text is empty; a null owner or repository is not counted.
    Repeated rows are separate documents.  A bare value is reported only if it is live,
    is assigned to a credential name somewhere, and overlaps no other span.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = save(docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("doc"),
                               F.monotonically_increasing_id().alias("row"),
                               F.concat(*(_hits(body, k) for k in PATTERNS)).alias("hits")),
                   "secret_candidates")

    candidates = scanned.select("row", F.col("doc")[owner].alias("owner"),
                                F.col("doc")[repository].alias("repository"), F.inline("hits"))
    upto = W.partitionBy("row", "kind").orderBy("i")
    least = F.coalesce(*(F.when(F.col("kind") == k, least)
                         for k, (_, _, least) in PATTERNS.items()))
    spans = save(candidates.where("size is not null")
                 .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto))
                 .where(F.length("value") >= least)
                 .select("row", "owner", "repository", "kind",
                         (F.col("end") - F.col("size")).alias("start"), "end",
                         F.sha2(F.col("value").cast("binary"), 256).alias("value_hash")),
                 "secret_spans")

    # Written first, so that the join below can split a value that most documents hold.
    spread = save(spans.groupBy("value_hash").agg(
        F.count_distinct("owner").alias("owners"),
        F.count_distinct("repository").alias("repositories"),
        F.max(F.col("kind") == "assign").alias("assigned")), "secret_spread")
    verdict = F.when(F.col("owners") >= example_owners, "example").otherwise("live")
    judged = spans.join(spread, "value_hash").withColumn("verdict", verdict)

    base = F.col("kind") != "bare"
    order = W.partitionBy("row").orderBy("start", "end")
    before = F.max(F.when(base, F.col("end"))).over(
        order.rowsBetween(W.unboundedPreceding, W.currentRow))
    after = F.min(F.when(base, F.col("start"))).over(
        order.rowsBetween(W.currentRow, W.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (
        F.coalesce(after, F.col("end")) >= F.col("end"))
    found = (judged.where(base | (F.col("assigned") & (F.col("verdict") == "live")))
             .withColumn("free", free).where(base | F.col("free"))
             .select("row", "kind", "start", "end", "value_hash", "owners", "repositories",
                     "verdict"))
    return scanned.drop("hits"), found


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secret counts and spans of every document; a source is an owner and each of its
    documents one repository."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.col("source").alias("owner"), F.col("doc_id").alias("repository"))
    scanned, spans = scan_secrets(docs)
    kinds = F.array(*(F.lit(k) for k in PATTERNS))
    span = F.struct("start", F.array_position(kinds, F.col("kind")).alias("no"),
                    F.concat_ws(":", "kind", "start", "end").alias("span"))
    per_doc = spans.groupBy("row").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in PATTERNS),
        F.count_if(F.col("verdict") == "live").alias("n_live"),
        F.count_if(F.col("verdict") == "example").alias("n_example"),
        F.sort_array(F.collect_list(span)).alias("spans"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["span"]), ",")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,no:bigint,span:string>>"))
    base = F.filter(spans, lambda s: s["no"] <= len(BASE_KINDS))
    counts = [F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}")
              for k in (*PATTERNS, "live", "example")]
    return scanned.join(per_doc, "row", "left").select(
        "doc.doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(spans).alias("spans"))
