"""Parquet layouts that make later reads cheap.

A lookup index becomes a copy sorted by the lookup columns (narrow min/max statistics
per file and row group, optional Bloom filters); a filtered index becomes a filtered
copy; a columnstore becomes a narrow copy; page compression becomes a stronger codec;
a partitioned index becomes a folder per value range, pruned at read time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowgraph.functions.ranges import range_number, range_of_value


def write_clustered(df: DataFrame, cols: Sequence[str], path: str,
                    bloom_columns: Sequence[str] = ()) -> None:
    """Write ``df`` range-partitioned and sorted by ``cols``.

    Range partitioning samples the sort key, so every task writes one contiguous slice
    and each file's statistics cover a narrow range; a value held by many rows is
    spread over several tasks because the trailing columns break it up.
    """
    writer = (df.repartitionByRange(*cols).sortWithinPartitions(*cols).write)
    for column in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def write_filtered_copy(df: DataFrame, condition: Column, cols: Sequence[str],
                        order: Sequence[str], path: str) -> None:
    """Write the rows meeting ``condition``, projected to ``cols`` and sorted."""
    write_clustered(df.where(condition).select(*cols), order, path)


def write_measure_copy(df: DataFrame, cols: Sequence[str], path: str) -> None:
    """Write only ``cols``: a narrow columnar copy for totals."""
    df.select(*cols).write.parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet files under ``path`` (file contents are not read)."""
    row = (spark.read.format("binaryFile")
           .option("pathGlobFilter", "*.parquet")
           .option("recursiveFileLookup", "true")
           .load(path)
           .agg(F.sum("length").alias("n")).first())
    return int(row.n or 0)


def rewrite_compressed(df: DataFrame, path: str, codec: str = "zstd") -> None:
    """Write the same rows with ``codec`` (zstd by default, stronger than snappy)."""
    df.write.option("compression", codec).parquet(path)


def assign_range_partition(df: DataFrame, col: str, bounds: list,
                           out_col: str = "range_no") -> DataFrame:
    """Add the number of the range each row's ``col`` falls in (see range_number)."""
    return df.withColumn(out_col, range_number(F.col(col), bounds))


def write_range_partitioned(df: DataFrame, col: str, bounds: list, order: Sequence[str],
                            path: str, out_col: str = "range_no") -> None:
    """One folder per range number, rows sorted by ``order`` inside each.

    Rows are range-partitioned by (range, order...) so a task writes few folders and a
    large range is shared by several tasks.
    """
    numbered = assign_range_partition(df, col, bounds, out_col)
    keys = [out_col, *order]
    (numbered.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.partitionBy(out_col).parquet(path))


def read_range_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                           out_col: str = "range_no") -> DataFrame:
    """Read a range-partitioned copy with its range column typed as int."""
    full = T.StructType([*schema.fields, T.StructField(out_col, T.IntegerType())])
    return spark.read.schema(full).parquet(path)


def read_date_range(spark: SparkSession, path: str, schema: T.StructType, col: str,
                    bounds: list, lo, hi, out_col: str = "range_no") -> DataFrame:
    """Rows with ``lo <= col <= hi`` reading only the ranges that overlap.

    The range-number predicate prunes folders before any file is opened; the value
    predicate then goes into the Parquet scan as a pushed filter.
    """
    first, last = range_of_value(lo, bounds), range_of_value(hi, bounds)
    return (read_range_partitioned(spark, path, schema, out_col)
            .where(F.col(out_col).between(first, last))
            .where(F.col(col).between(F.lit(lo), F.lit(hi)))
            .drop(out_col))


def _cell(column: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")


def write_lookup_cells(df: DataFrame, cols: Sequence[str], path: str, parts: int = 8) -> None:
    """One copy of ``df`` that finds rows by any of ``cols`` without reading it all.

    Each column is hashed into ``parts`` parts, and the copy has a folder for each combination.
    A lookup by one column then opens one folder in ``parts``.  Inside, rows are sorted by the
    first column, and Bloom filters on the others skip row groups.  Raise ``parts`` with the data:
    the number of files is at least ``parts`` to the power of the number of columns.
    """
    cells = {f"{c}_part": _cell(F.col(c), parts) for c in cols}
    order = [*cells, *cols]
    writer = df.withColumns(cells).repartitionByRange(*order).sortWithinPartitions(*order).write
    for column in cols[1:]:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.partitionBy(*cells).parquet(path)


def find_in_cells(spark: SparkSession, path: str, schema: T.StructType, col: str, value,
                  parts: int = 8) -> DataFrame:
    """The rows whose ``col`` is ``value``, from a copy by :func:`write_lookup_cells`."""
    typed = F.lit(value).cast(schema[col].dataType)
    full = T.StructType([*schema.fields, T.StructField(f"{col}_part", T.IntegerType())])
    return (spark.read.schema(full).parquet(path)
            .where((F.col(f"{col}_part") == _cell(typed, parts)) & (F.col(col) == typed)).select(schema.names))
