"""Analyses that guide sales: baskets, customer scores and demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowgraph.functions.keys import packed_id
from snowgraph.operators.cooccurrence import stored_pair_counts
from snowgraph.operators.relational import distinct_lines
from snowgraph.operators.running import running_totals
from snowgraph.plans.reports import MONEY
from snowgraph.session import new_output_dir
from snowgraph.sources.tables import OrderTables


# ---------------------------------------------------------------------------
# Baskets.
# ---------------------------------------------------------------------------

def products_bought_together(spark: SparkSession, root: str | OrderTables) -> DataFrame:
    """Pairs of products ordered together, and how much more often than by chance.

    ``orders`` counts the distinct orders that hold both.  ``lift`` divides it by what
    independent products would reach; above 1 means more often than by chance.  Lines of
    unknown products or orders are left out.  Ids are packed while pairs are counted.
    """
    t = OrderTables.read(spark, root)
    products = t.shop_products.select(packed_id(F.col("id")).alias("product"), "id", "name")
    baskets = (t.order_products.select(packed_id(F.col("order_id")).alias("order"),
                                       packed_id(F.col("product_id")).alias("product"))
               .join(products, "product", "left_semi")
               .join(t.order_headers.select(packed_id(F.col("id")).alias("order")), "order", "left_semi").distinct())
    path = new_output_dir(spark, "baskets")
    baskets.write.parquet(path)
    baskets = spark.read.parquet(path)

    n = baskets.select("order").distinct().count()
    known = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).join(products, "product")
    named = lambda side: known.select(F.col("product").alias(side), F.struct("id", "name", "orders").alias(f"of_{side}"))
    pairs = stored_pair_counts(baskets, "order", "product").join(named("a"), "a").join(named("b"), "b")
    # Packed ids may be in another order than their texts.
    pairs = pairs.select("together", F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b"))
    lift = F.col("together").cast("double") * n / (F.col("a.orders").cast("double") * F.col("b.orders"))
    return pairs.select(F.col("a.id").alias("product_a"), F.col("b.id").alias("product_b"),
                        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                        F.col("together").alias("orders"), lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l.order_id, l.product_id, p.name FROM order_products l
           JOIN order_headers h ON h.id = l.order_id JOIN shop_products p ON p.id = l.product_id),
c AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, x.name AS name_a, y.name AS name_b,
       COUNT(*) AS orders,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM b) / (any_value(cx.n)::DOUBLE * any_value(cy.n)) AS lift
FROM b x JOIN b y ON y.order_id = x.order_id AND x.product_id < y.product_id
JOIN c cx ON cx.product_id = x.product_id JOIN c cy ON cy.product_id = y.product_id
GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------------------
# Customer scores.
# ---------------------------------------------------------------------------

def _fifth(df: DataFrame, column: str, n: int) -> Column:
    """1 for the lowest fifth of ``column`` to 5 for the highest; equal values score alike.

    A value's score follows from how many of the ``n`` rows are lower.  The running total of
    rows per value gives the four values from which the score rises.
    """
    values = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    lower = running_totals(values, [F.col(column)], {"lower": F.col("rows")})
    steps = lower.agg(*(F.min(F.when(F.col("lower") * 5 >= n * step, F.col(column)))
                        for step in range(1, 5))).first()
    return sum(((F.col(column) >= F.lit(step)).cast("int") for step in steps if step is not None), F.lit(1))


def customer_value_scores(spark: SparkSession, root: str | OrderTables,
                          out_dir: str | None = None) -> DataFrame:
    """Score customers from 1 to 5 by how recently, how often and for how much they ordered.

    Lines are summed per order before they meet the customer, so a very large account costs
    one row per order.  The totals per customer are written to ``out_dir``.
    """
    t = OrderTables.read(spark, root)
    per_order = (distinct_lines(t.order_products.select("id", "order_id", "sales"))
                 .groupBy("order_id").agg(F.sum(F.col("sales").cast(MONEY)).alias("sales")))
    totals = (t.order_headers.select(F.col("id").alias("order_id"), "customer_id", "order_date")
              .join(per_order, "order_id", "left").groupBy("customer_id")
              .agg(F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                   F.round(F.coalesce(F.sum("sales"), F.lit(0)), 2).cast("double").alias("sales")))
    path = out_dir or new_output_dir(spark, "customer_totals")
    totals.write.parquet(path)
    totals = spark.read.parquet(path)
    n = totals.count()
    return totals.select("customer_id", "last_order", "orders", "sales",
                         _fifth(totals, "last_order", n).alias("recency"),
                         _fifth(totals, "orders", n).alias("frequency"),
                         _fifth(totals, "sales", n).alias("monetary"))


CUSTOMER_VALUE_SCORES_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, sales FROM order_products),
s AS (SELECT order_id, SUM(CAST(sales AS DECIMAL(38,10))) AS sales FROM l GROUP BY 1),
t AS (SELECT h.customer_id, MAX(h.order_date) AS last_order, COUNT(*) AS orders,
             CAST(round(COALESCE(SUM(s.sales), 0), 2) AS DOUBLE) AS sales
      FROM order_headers h LEFT JOIN s ON s.order_id = h.id GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // (SELECT COUNT(*) FROM t) AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // (SELECT COUNT(*) FROM t) AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // (SELECT COUNT(*) FROM t) AS INTEGER) AS monetary
FROM t
"""
