"""Sales over all stored orders, right after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.operators.relational import distinct_lines, place_chain, product_chain
from snowgraph.plans.ingest import load_batch
from snowgraph.plans.reports import exact_sum
from snowgraph.session import new_output_dir
from snowgraph.sources.store import OrderStore
from snowgraph.sources.tables import read_table


def sales_by_place_and_product(store: OrderStore, batch: int) -> DataFrame:
    """Lines, sales and profit per country, category and sub-category of all stored orders.

    ``new_lines`` counts the lines that load ``batch`` added.  Lines without a stored order
    or product are left out; a missing lookup row makes a null name, which forms a group.
    """
    tables = store.tables()
    columns = ["id", "order_id", "product_id", "sales", "profit"]
    old = read_table(store.spark, store.base_root, "order_products").select(
        *columns, F.lit(0).alias("new"))
    added = store.added("order_products").select(
        *columns, (F.col("batch") == batch).cast("int").alias("new"))
    headers = tables.order_headers.select(F.col("id").alias("order_id"), "city_id")
    places = place_chain(tables.dim_names).select("city_id", "country")
    products = product_chain(tables.shop_products, tables.dim_names).drop("product")
    return (distinct_lines(old.unionByName(added)).join(headers, "order_id")
            .join(products, "product_id").join(places, "city_id", "left")
            .groupBy("country", "category", "sub_category")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("new").alias("new_lines"),
                 exact_sum("sales").alias("sales"), exact_sum("profit").alias("profit")))


def fold_loads(store: OrderStore, path: str) -> DataFrame:
    """(customer_id, order_count) over all orders of ``store``, kept at ``path``.

    What is kept is the number of orders that each load brought each customer, so a refresh reads
    only loads that are not there yet.  Load 0 stands for the tables before any load.  All new
    loads are added by one job, so a refresh that fails can run again.
    """
    spark, schema = store.spark, "customer_id string, order_count long, load int"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    known = {r.load for r in spark.read.schema(schema).parquet(path).select("load").distinct().collect()}
    new = [batch for batch in store.recorded() if batch not in known]
    orders = store.added("order_headers").where(F.col("batch").isin(new)).select("customer_id", "batch")
    if 0 not in known:
        orders = orders.union(read_table(spark, store.base_root, "order_headers").select("customer_id", F.lit(0)))
    if new or 0 not in known:
        (orders.groupBy("customer_id", F.col("batch").alias("load")).agg(F.count(F.lit(1)).alias("order_count"))
         .select("customer_id", "order_count", "load").write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path).groupBy("customer_id").agg(F.sum("order_count").alias("order_count"))


def report_after_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the order requests of ``root`` and report sales over old and new orders.

    Rejected requests are stored with their reasons, and the new orders are folded into the
    customer counts kept beside the store.
    """
    out = out_dir or new_output_dir(spark, "order_store")
    load = load_batch(spark, root, out, read_table(spark, root, "order_requests"))
    fold_loads(load.store, f"{out}/customer_counts")
    return sales_by_place_and_product(load.store, load.batch)
