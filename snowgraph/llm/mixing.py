"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.llm.common import read_table, save
from snowgraph.operators.running import running_totals

WEIGHTS = (1, 2, 3)
ADDED = ("source_size", "target", "finish_times")


def count_words(text: str) -> Column:
    """Number of words between blanks and line breaks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _with_targets(sources: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """Shares of ``budget`` by weight, none above ``repeats`` times its source's size.

    What a full source cannot take goes to the others by weight, until no further source
    is full.  Each step needs two sums over the sources only.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("no") % len(weights) + 1).cast("int"))
    full = F.col("source_size") * repeats
    sources, level, seen = sources.withColumn("weight", weight.cast("double")), 0.0, None
    while True:
        is_full = full <= F.lit(level) * F.col("weight")
        now = sources.agg(F.coalesce(F.sum(F.when(is_full, full)), F.lit(0)).alias("taken"),
                          F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if now == seen or not now.open:
            break
        seen, level = now, (budget - now.taken) / now.open
    share = F.when(is_full, full).otherwise(F.lit(level) * F.col("weight"))
    return sources.withColumn("target", share.cast("double"))


def mix(docs: DataFrame, size: str = "size", key: str = "doc_id", source: str = "source",
        weights: Sequence[float] = WEIGHTS, share: float = 1.0, repeats: int = 3,
        seed: int = 0) -> DataFrame:
    """Choose how often each document enters a mix in which the sources have set weights.

    The mix holds ``share`` times the total of the column ``size`` (words, tokens or
    bytes).  Sources in ascending order, null last, take the ``weights`` in turn; a source
    gives each document at most ``repeats`` times.  Every source is shuffled, and a copy of
    a document gets as its finish time the size its source has given by then, divided by the
    source's target.  The copies with the earliest finish times fill the mix.

    Returns ``docs`` with ``source_size``, ``target`` (of the source) and ``finish_times``,
    an array with one time for each copy in the mix; they replace columns of these names.
    The order depends on ``seed``, the key and the size only.  Documents equal in these are
    treated alike.  A null or zero size takes no room, and such documents are left out.
    """
    rows = save(docs.select(F.struct(*(c for c in docs.columns if c not in ADDED)).alias("doc"),
                            F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                            F.xxhash64(F.lit(seed), F.col(key), F.col(size)).alias("shuffled")), "mix")
    sources = running_totals(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             [F.col("source").asc_nulls_last()],
                             {"no": F.lit(1), "source_start": F.col("source_size")})
    budget = share * (rows.agg(F.sum("size")).first()[0] or 0)
    sources = save(_with_targets(save(sources, "mix"), weights, budget, repeats), "mix")

    queued = running_totals(
        rows.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("doc", "size", "shuffled", "no", "source_size", "source_start", "target"),
        [F.col("no"), F.col("shuffled")], {"given": F.col("size")})
    given = F.col("given") - F.col("source_start") + F.col("size")
    times = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)),
                        lambda turn: (turn * F.col("source_size") + given) / F.col("target"))
    queued = save(queued.select("doc", "size", "source_size", "target",
                                F.when(F.col("size") > 0, times).alias("times")), "mix")

    timeline = running_totals(queued.select("size", F.explode("times").alias("time")),
                              [F.col("time")], {"before": F.col("size")})
    end = timeline.where(F.col("before") + F.col("size") > budget).agg(F.min("time")).first()[0]
    in_mix = F.coalesce(F.filter("times", lambda t: t < F.lit(float("inf") if end is None else end)),
                        F.array().cast("array<double>"))
    return queued.select("doc.*", "source_size", "target", in_mix.alias("finish_times"))


def write_mix(mixed: DataFrame, path: str) -> None:
    """Write the copies that :func:`mix` chose, in the order of their finish times.

    The files, read by name, hold the mix in order, with the column ``finish_time``.
    """
    (mixed.select(*(c for c in mixed.columns if c not in (*ADDED, "finish_time")),
                  F.explode("finish_times").alias("finish_time"))
     .repartitionByRange("finish_time").sortWithinPartitions("finish_time").write.parquet(path))


def document_shares(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, repeats counted."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("size") * F.size("finish_times")).alias("taken"))
