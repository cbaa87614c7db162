"""Prepares a text corpus for language-model training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.llm import bpe, decontamination, line_dedup, quality, simhash
from snowgraph.llm.common import read_table, save


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop junk and abusive documents, as learnt also from the labels under ``root``."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    # Other columns travel as one, so that none can clash with the classifier's.
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    kept = quality.keep_good(rows, quality.read_labels(spark, root))
    return kept.select(*(F.col("others")[c].alias(c) if c in others else c for c in docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of lines that occurred earlier in the corpus."""
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", size).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return simhash.keep_first(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark under ``root``."""
    return decontamination.remove_leaks(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace each text by its token ids and their number."""
    return bpe.encode(docs).withColumn("n_tokens", F.expr("length(ids) div 4"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, root), f"corpus_{name.replace(' ', '_')}")
    return docs
