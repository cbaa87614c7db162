"""Reading tables and keeping intermediate results, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowgraph.session import new_output_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks of the current step, and
    a table used several times is computed once.  The planner also learns its size, so
    it broadcasts the table only if it is small.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
