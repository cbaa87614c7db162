"""Removal of repeated passages by overlapping three-line windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.llm.common import read_table, save

WINDOW = 3
REMOVED = "lines_removed"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without lines covered by a window of three lines that occurred earlier.

    Windows are compared over the whole table.  The occurrence with the smallest
    (key, line) stays and every later one goes; overlapping windows are merged.  Returns
    all rows and columns of ``docs`` with the shortened text, and ``lines_removed`` (which
    replaces a column of that name).

    Texts of fewer than three lines have no window and stay as they are, as does a null
    text.  Windows of three blank lines are ignored.  A document whose lines are all
    repeats keeps its row with an empty text.  Rows equal in key and text are one
    document and are treated alike; a null key comes last.
    """
    id_ = F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1))
    text_hash = F.xxhash64(F.col(text))
    line_hashes = F.transform(_lines(F.col(text)), lambda line: F.when(F.trim(line) == "", F.lit(0))
                              .otherwise(F.xxhash64(line)))
    # Binding the hashes as a lambda variable computes them once per document.
    windows = F.transform(F.array(line_hashes), lambda h: F.transform(
        F.when(F.size(h) >= WINDOW, F.sequence(F.lit(0), F.size(h) - WINDOW))
        .otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(i.alias("line"),
                           (F.get(h, i) == 0).__and__(F.get(h, i + 1) == 0)
                           .__and__(F.get(h, i + 2) == 0).alias("blank"),
                           F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)).alias("a"),
                           F.xxhash64(F.get(h, i + 2), F.get(h, i), F.get(h, i + 1), F.lit(1))
                           .alias("b"))))[0]
    found = (docs.where(F.col(text).contains("\n"))
             .select(id_.alias("id_"), text_hash.alias("text_"), F.inline(windows))
             .where(~F.col("blank"))
             .select("id_", "text_", "line", "a", "b",
                     (F.col("id_").cast("decimal(19,0)") * F.lit(2**31).cast("decimal(11,0)")
                      + F.col("line")).alias("at")))
    # Written first, so that the join below can split a window that most documents hold.
    repeated = save(found.groupBy("a", "b").agg(F.min("at").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "repeated_windows")
    later = save(found.join(repeated, ["a", "b"]).where("at > first")
                 .groupBy("id_", "text_").agg(F.sort_array(F.collect_set("line")).alias("at_")),
                 "repeated_lines")

    # The lines between one covered window and the next stay.
    starts = lambda at, i: F.when(i == 0, 0).otherwise(F.get(at, i - 1) + WINDOW)
    keep = lambda lines, at: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(at)),
        lambda i: F.slice(lines, starts(at, i) + 1, F.greatest(
            F.lit(0), F.coalesce(F.get(at, i), F.size(lines)) - starts(at, i)))))
    kept = F.transform(F.array(F.struct(_lines(F.col("doc")[text]).alias("lines"),
                                        F.col("at_").alias("at"))),
                       lambda d: F.struct(F.size(d["lines"]).alias("n"),
                                          keep(d["lines"], d["at"]).alias("kept")))[0]
    # The documents travel as one struct, so that no column name can clash.
    # Covered lines grow with the corpus, so they are never broadcast.
    out = (docs.select(F.struct("*").alias("doc"), id_.alias("id_"), text_hash.alias("text_"))
           .join(later.hint("merge"), ["id_", "text_"], "left")
           .select("doc", "at_", F.when(F.col("at_").isNotNull(), kept).alias("kept")))
    new_text = F.when(F.col("at_").isNull(), F.col("doc")[text]).otherwise(
        F.array_join(F.col("kept.kept"), "\n"))
    removed = F.coalesce(F.col("kept.n") - F.size("kept.kept"), F.lit(0))
    return out.select(*((new_text if c == text else F.col("doc")[c]).alias(c)
                        for c in docs.columns if c != REMOVED), removed.alias(REMOVED))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that occurred earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, root, "documents").select("doc_id", "text"))
