"""Relational building blocks shared by the order jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with whole-row copies (equal ``id``) kept once.

    The copies of a line share its ``order_id`` (they are whole-row copies), so the
    lines are hash-partitioned by ``order_id`` once and deduplicated inside those
    partitions with a hash aggregate over the selected columns; the later join or
    aggregation by order reuses that partitioning instead of shuffling again.  Orders
    hold few lines, so the partitioning is not skewed even when one product or one
    account dominates.
    """
    return lines.repartition("order_id").distinct()


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", rank_fn=F.row_number) -> DataFrame:
    """Rows ranked 1..n inside each group of ``keys``.

    With a literal ``n`` Spark plans a partial per-group limit before the shuffle, so a
    group holding a large share of the rows sends at most ``n`` rows per map task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, rank_fn().over(window))
              .where(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def union_distinct(*frames: DataFrame) -> DataFrame:
    """UNION: rows of all inputs by column name, each distinct row once."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.distinct()


def place_chain(dim_names: DataFrame) -> DataFrame:
    """For every lookup id, the names reached by following ``parent_id`` three times.

    Used with a city id it gives city, state, country and market.  A name is null where
    its row, or a row on the way to it, is missing.
    """
    d = dim_names.select("id", "name", "parent_id", "postal_code")
    city = d.select(F.col("id").alias("city_id"), F.col("name").alias("city"),
                    F.col("postal_code"), F.col("parent_id").alias("_state_id"))
    state = d.select(F.col("id").alias("_state_id"), F.col("name").alias("state"),
                     F.col("parent_id").alias("_country_id"))
    country = d.select(F.col("id").alias("_country_id"), F.col("name").alias("country"),
                       F.col("parent_id").alias("_market_id"))
    market = d.select(F.col("id").alias("_market_id"), F.col("name").alias("market"))
    return (city.join(state, "_state_id", "left")
                .join(country, "_country_id", "left")
                .join(market, "_market_id", "left")
                .select("city_id", "city", "postal_code", "state", "country", "market"))


def product_chain(shop_products: DataFrame, dim_names: DataFrame) -> DataFrame:
    """product_id, product name, sub-category name and category name."""
    d = dim_names.select("id", "name", "parent_id")
    sub = d.select(F.col("id").alias("sub_category_id"),
                   F.col("name").alias("sub_category"),
                   F.col("parent_id").alias("_category_id"))
    cat = d.select(F.col("id").alias("_category_id"), F.col("name").alias("category"))
    return (shop_products.select(F.col("id").alias("product_id"),
                                 F.col("name").alias("product"), "sub_category_id")
            .join(sub, "sub_category_id", "left")
            .join(cat, "_category_id", "left")
            .select("product_id", "product", "sub_category", "category"))


def lookup_scalar(df: DataFrame, lookups: DataFrame, key: str, name_col: str = "name",
                  id_col: str = "id", out_col: str = "id") -> DataFrame:
    """Resolve ``df[key]`` to the id of the lookup row with that exact name.

    A name without a row gives null; a name held by several rows is ambiguous and
    fails the query, as a scalar lookup must return one value.
    """
    by_name = (lookups.groupBy(F.col(name_col).alias(key))
               .agg(F.min(id_col).alias("_id"), F.count(F.lit(1)).alias("_n")))
    resolved = F.when(F.col("_n") > 1,
                      F.raise_error(F.concat(F.lit("ambiguous name: "), F.col(key))).cast("string")) \
                .otherwise(F.col("_id"))
    return df.join(by_name, key, "left").withColumn(out_col, resolved).drop("_id", "_n")
