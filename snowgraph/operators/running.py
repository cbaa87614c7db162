"""Running totals and ranks over a whole table, without a task that sees all of it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowgraph.session import new_output_dir


def running_totals(df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column]) -> DataFrame:
    """``df`` with, for each new column, the sum of its expression over all earlier rows.

    Earlier means before in ``order``, over the whole table; the first row gets 0, and a
    null counts as 0.  Which of several rows equal in ``order`` comes first is open.

    The rows are dealt into ranges of the order and written once.  Each range is summed by
    its own task; only the sums of the ranges, one row each, are added up on the driver.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_output_dir(spark, "running_totals")
    amounts = {f"_amount{i}": F.coalesce(c, F.lit(0)) for i, c in enumerate(totals.values())}
    keys = {f"_key{i}": c for i, c in enumerate(totals)}
    (df.withColumns(amounts).repartitionByRange(ranges, *order)
     .withColumn("_range", F.spark_partition_id()).write.parquet(path))
    ranged = spark.read.parquet(path)

    summed = ranged.groupBy("_range").agg(*(F.sum(a).alias(k) for a, k in zip(amounts, keys)))
    starts, so_far = [], [0] * len(keys)
    for row in sorted(summed.collect()):
        starts.append((row[0], *so_far))
        so_far = [a + b for a, b in zip(so_far, row[1:])]
    starts = spark.createDataFrame(starts, summed.schema)

    inside = (Window.partitionBy("_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    before = lambda amount: F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumns({name: F.col(k) + before(a)
                          for (k, name), a in zip(keys.items(), amounts)})
            .select(*(c for c in df.columns if c not in totals), *totals))
