"""Monthly demand forecasts per sub-category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.operators.relational import distinct_lines
from snowgraph.session import new_output_dir
from snowgraph.sources.tables import OrderTables

# Months that a trend is fitted to.
HISTORY = 24


def monthly_units(t: OrderTables) -> DataFrame:
    """(sub_category_id, month, sold): units per month that has orders, each line counted once.

    Lines are summed per product first, so a very popular product is one row per month when
    it meets its sub-category.
    """
    months = t.order_headers.select(F.col("id").alias("order_id"),
                                    F.trunc("order_date", "month").alias("month"))
    per_product = (distinct_lines(t.order_products.select("id", "order_id", "product_id", "quantity"))
                   .join(months, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("sold")))
    products = t.shop_products.select(F.col("id").alias("product_id"), "sub_category_id")
    return per_product.join(products, "product_id").groupBy("sub_category_id", "month").agg(
        F.sum("sold").alias("sold"))


def forecast_sub_category_demand(spark: SparkSession, root: str | OrderTables,
                                 start: str | dt.date = "2026-01-01", out_dir: str | None = None) -> DataFrame:
    """Units that each sub-category will sell in each of the 12 months from ``start``.

    Each sub-category gets a straight trend through its last 24 months, in which a month without
    sales counts as zero; the forecast follows the trend, but not below zero.  Nothing after
    ``start`` enters it.  ``sold`` is what was sold in fact.  The monthly sums go to ``out_dir``.
    """
    first = F.lit(str(start)).cast("date")
    path = out_dir or new_output_dir(spark, "monthly_units")
    monthly_units(OrderTables.read(spark, root)).write.parquet(path)
    sold = spark.read.parquet(path)

    months = F.sequence(F.add_months(first, -HISTORY), F.add_months(first, 11), F.expr("INTERVAL 1 MONTH"))
    calendar = (sold.where(F.col("month") < first).select("sub_category_id").distinct()
                .select("sub_category_id", F.posexplode(months).alias("no", "month"))
                .join(sold, ["sub_category_id", "month"], "left").fillna(0, ["sold"]))
    # Only months before the start have a value to fit.
    known = F.when(F.col("no") < HISTORY, F.col("sold"))
    trend = calendar.groupBy("sub_category_id").agg(F.regr_slope(known, F.col("no")).alias("slope"),
                                                    F.regr_intercept(known, F.col("no")).alias("base"))
    return (calendar.where(F.col("no") >= HISTORY).join(trend, "sub_category_id")
            .select("sub_category_id", "month", "sold",
                    F.greatest(F.lit(0.0), F.col("base") + F.col("slope") * F.col("no")).alias("forecast")))
