"""Reports over the stored order warehouse.

Each public job takes a session and the folder holding the tables and returns a
DataFrame.  Order lines stored twice (whole-row copies with one ``id``) always count
once.  Money is summed as decimals and converted to double at the end, so totals do
not depend on how rows were partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.functions.keys import packed_id, unpacked_id
from snowgraph.operators.relational import (distinct_lines, place_chain, product_chain,
                                            top_n_per_group)
from snowgraph.session import new_output_dir
from snowgraph.sources.tables import OrderTables

MONEY = "decimal(38,10)"


def exact_sum(col: str | Column) -> Column:
    """Sum of a double column computed exactly in decimal; null when all are null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast("double")


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------------------
# Flagship: order lines of one sub-category sold into one country.
# ---------------------------------------------------------------------------

def orders_by_subcategory_country(spark: SparkSession, root: str,
                                  sub_category: str = "Chairs",
                                  country: str = "Valdoria") -> DataFrame:
    """Lines of products in ``sub_category`` (any category) ordered into ``country``.

    The small sides are narrowed first (the named sub-category, the country's states
    and cities) and the two large tables are semi-joined against them, so only
    matching lines reach the order join and the final deduplication.
    """
    t = OrderTables.read(spark, root)
    dims = t.dim_names.select("id", "name", "parent_id")
    sub_ids = dims.where(F.col("name") == sub_category).select(
        F.col("id").alias("sub_category_id"))
    products = (t.shop_products.join(sub_ids, "sub_category_id", "left_semi")
                .select(F.col("id").alias("product_id"), F.col("name").alias("product_name")))
    country_ids = dims.where(F.col("name") == country).select(
        F.col("id").alias("parent_id"))
    state_ids = dims.join(country_ids, "parent_id", "left_semi").select(
        F.col("id").alias("parent_id"))
    city_ids = dims.join(state_ids, "parent_id", "left_semi").select(
        F.col("id").alias("city_id"))
    headers = (t.order_headers.join(city_ids, "city_id", "left_semi")
               .select(F.col("id").alias("order_id"), "order_date", "ship_date"))
    lines = t.order_products.select(F.col("id").alias("line_id"), "order_id", "product_id",
                                    "sales", "quantity", "profit")
    return (lines.join(products, "product_id")
                 .join(headers, "order_id")
                 .select("line_id", "order_id", "order_date", "ship_date", "product_name",
                         "sales", "quantity", "profit")
                 .distinct()
                 .orderBy(F.col("order_date").desc()))


ORDERS_BY_SUBCATEGORY_COUNTRY_SQL = """
SELECT DISTINCT l.id AS line_id, l.order_id, h.order_date, h.ship_date,
       p.name AS product_name, l.sales, l.quantity, l.profit
FROM order_products l
JOIN shop_products p ON p.id = l.product_id
JOIN dim_names sc ON sc.id = p.sub_category_id
JOIN order_headers h ON h.id = l.order_id
JOIN dim_names ci ON ci.id = h.city_id
JOIN dim_names st ON st.id = ci.parent_id
JOIN dim_names co ON co.id = st.parent_id
WHERE sc.name = 'Chairs' AND co.name = 'Valdoria'
ORDER BY h.order_date DESC
"""


# ---------------------------------------------------------------------------
# Order summary.
# ---------------------------------------------------------------------------

def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: plain sums of sales and profit, line count; copies count once."""
    return (distinct_lines(lines)
            .groupBy("order_id")
            .agg(exact_sum("sales").alias("total_sales"),
                 exact_sum("profit").alias("total_profit"),
                 F.count(F.lit(1)).alias("lines")))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stored order with lines, a known customer and a known city: its totals.

    Quantity and discount are not applied; the totals are plain sums of the lines.
    """
    t = OrderTables.read(spark, root)
    totals = order_totals(t.order_products.select("id", "order_id", "sales", "profit"))
    headers = t.order_headers.select(F.col("id").alias("order_id"), "order_date",
                                     "customer_id", "city_id")
    customers = t.shop_customers.select(F.col("id").alias("customer_id"),
                                        F.col("name").alias("customer_name"))
    cities = t.dim_names.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    return (totals.join(headers, "order_id")
                  .join(customers, "customer_id")
                  .join(cities, "city_id")
                  .select("order_id", "order_date", "customer_name", "city_name",
                          "total_sales", "total_profit"))


ORDER_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, sales, profit FROM order_products)
SELECT h.id AS order_id, h.order_date, c.name AS customer_name, d.name AS city_name,
       CAST(SUM(CAST(l.sales AS DECIMAL(38,10))) AS DOUBLE) AS total_sales,
       CAST(SUM(CAST(l.profit AS DECIMAL(38,10))) AS DOUBLE) AS total_profit
FROM order_headers h
JOIN l ON l.order_id = h.id
JOIN shop_customers c ON c.id = h.customer_id
JOIN dim_names d ON d.id = h.city_id
GROUP BY h.id, h.order_date, c.name, d.name
"""


# ---------------------------------------------------------------------------
# Newest lines / orders per customer of a segment.
# ---------------------------------------------------------------------------

def _segment_customers(t: OrderTables, segment: str) -> DataFrame:
    seg_ids = t.dim_names.where(F.col("name") == segment).select(
        F.col("id").alias("segment_id"))
    return (t.shop_customers.join(seg_ids, "segment_id", "left_semi")
            .select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name")))


def _lines_with_products(t: OrderTables) -> DataFrame:
    products = t.shop_products.select(F.col("id").alias("product_id"),
                                      F.col("name").alias("product_name"))
    return (t.order_products.select(F.col("id").alias("line_id"), "order_id", "product_id",
                                    "sales")
            .join(products, "product_id"))


def latest_lines_per_customer(spark: SparkSession, root: str, segment: str = "Household",
                              n: int = 2) -> DataFrame:
    """Each customer's ``n`` newest order lines (two lines of one order may both appear).

    Lines are ranked with ``dense_rank`` over (date desc, order id, line id): copies of
    one line tie, so no early deduplication shuffle is needed, and the per-customer
    limit runs partially before the shuffle, which keeps one huge account cheap.
    """
    t = OrderTables.read(spark, root)
    headers = (t.order_headers.select(F.col("id").alias("order_id"), "order_date",
                                      "customer_id")
               .join(_segment_customers(t, segment), "customer_id"))
    products = t.shop_products.select(F.col("id").alias("product_id"),
                                      F.col("name").alias("product_name"))
    # The segment's headers narrow the lines first; products are joined after.
    candidates = (t.order_products.select(F.col("id").alias("line_id"), "order_id",
                                          "product_id", "sales")
                  .join(headers, "order_id")
                  .join(products, "product_id"))
    ranked = top_n_per_group(
        candidates, ["customer_id"],
        [F.col("order_date").desc(), F.col("order_id").asc(), F.col("line_id").asc()],
        n, rank_fn=F.dense_rank)
    return (ranked.select("customer_id", "customer_name", "rank", "order_id", "order_date",
                          "line_id", "product_name", "sales")
                  .distinct()
                  .orderBy("customer_name", F.col("order_date").desc()))


LATEST_LINES_PER_CUSTOMER_SQL = """
WITH cand AS (
  SELECT DISTINCT c.id AS customer_id, c.name AS customer_name, h.id AS order_id,
         h.order_date, l.id AS line_id, p.name AS product_name, l.sales
  FROM order_products l
  JOIN shop_products p ON p.id = l.product_id
  JOIN order_headers h ON h.id = l.order_id
  JOIN shop_customers c ON c.id = h.customer_id
  JOIN dim_names s ON s.id = c.segment_id
  WHERE s.name = 'Household'),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY order_date DESC, order_id, line_id) AS rn
      FROM cand)
SELECT customer_id, customer_name, CAST(rn AS INTEGER) AS rank, order_id, order_date,
       line_id, product_name, sales
FROM r WHERE rn <= 2
ORDER BY customer_name, order_date DESC
"""


def latest_orders_per_customer(spark: SparkSession, root: str, segment: str = "Household",
                               n: int = 2) -> DataFrame:
    """All lines of each customer's ``n`` newest orders that have lines."""
    t = OrderTables.read(spark, root)
    lines = _lines_with_products(t)
    headers = (t.order_headers.select(F.col("id").alias("order_id"), "order_date",
                                      "customer_id")
               .join(lines.select("order_id"), "order_id", "left_semi")
               .join(_segment_customers(t, segment), "customer_id"))
    kept = top_n_per_group(headers, ["customer_id"],
                           [F.col("order_date").desc(), F.col("order_id").asc()], n,
                           rank_col="order_rank")
    return (kept.join(lines, "order_id")
                .select("customer_id", "customer_name", "order_rank", "order_id",
                        "order_date", "line_id", "product_name", "sales")
                .distinct())


LATEST_ORDERS_PER_CUSTOMER_SQL = """
WITH lp AS (
  SELECT DISTINCT l.id AS line_id, l.order_id, p.name AS product_name, l.sales
  FROM order_products l JOIN shop_products p ON p.id = l.product_id),
o AS (
  SELECT c.id AS customer_id, c.name AS customer_name, h.id AS order_id, h.order_date
  FROM order_headers h
  JOIN shop_customers c ON c.id = h.customer_id
  JOIN dim_names s ON s.id = c.segment_id
  WHERE s.name = 'Household' AND h.id IN (SELECT order_id FROM lp)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY order_date DESC, order_id) AS order_rank
      FROM o)
SELECT r.customer_id, r.customer_name, CAST(r.order_rank AS INTEGER) AS order_rank,
       r.order_id, r.order_date, lp.line_id, lp.product_name, lp.sales
FROM r JOIN lp ON lp.order_id = r.order_id
WHERE r.order_rank <= 2
"""


# ---------------------------------------------------------------------------
# Current month.
# ---------------------------------------------------------------------------

def current_month_orders(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Lines of orders dated in the calendar month containing ``as_of`` (default today).

    The month is half-open, [first day, first day of next month), and the bounds are
    literals, so the date filter reaches the Parquet scan.
    """
    t = OrderTables.read(spark, root)
    if as_of is None:
        start = F.trunc(F.current_date(), "month")
        end = F.add_months(start, 1)
    else:
        day = _as_date(as_of)
        first = day.replace(day=1)
        nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
               else first.replace(month=first.month + 1))
        start, end = F.lit(first), F.lit(nxt)
    headers = (t.order_headers
               .where((F.col("order_date") >= start) & (F.col("order_date") < end))
               .select(F.col("id").alias("order_id"), "order_date"))
    products = t.shop_products.select(F.col("id").alias("product_id"),
                                      F.col("name").alias("product_name"))
    lines = t.order_products.select(F.col("id").alias("line_id"), "order_id", "product_id",
                                    "sales", "quantity")
    return (lines.join(headers, "order_id")
                 .join(products, "product_id")
                 .select("order_id", "order_date", "line_id", "product_name", "sales",
                         "quantity")
                 .distinct()
                 .orderBy(F.col("order_date").desc(), F.col("order_id").asc()))


CURRENT_MONTH_ORDERS_SQL = """
SELECT DISTINCT h.id AS order_id, h.order_date, l.id AS line_id, p.name AS product_name,
       l.sales, l.quantity
FROM order_products l
JOIN order_headers h ON h.id = l.order_id
JOIN shop_products p ON p.id = l.product_id
WHERE h.order_date >= DATE '2026-03-01' AND h.order_date < DATE '2026-04-01'
ORDER BY order_date DESC, order_id
"""


# ---------------------------------------------------------------------------
# Customer view and its refresh.
# ---------------------------------------------------------------------------

def customer_counts(headers: DataFrame, customers: DataFrame, dim_names: DataFrame) -> DataFrame:
    """Order-header count per known customer with a known segment.

    Headers are counted per customer before any join; the partial aggregation keeps a
    very large account from landing on one task.
    """
    return name_counts(headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count")),
                       customers, dim_names)


def name_counts(counts: DataFrame, customers: DataFrame, dim_names: DataFrame) -> DataFrame:
    """(customer_id, order_count) with each customer's present name and segment."""
    named = customers.select(F.col("id").alias("customer_id"),
                             F.col("name").alias("customer_name"), "segment_id")
    segments = dim_names.select(F.col("id").alias("segment_id"), F.col("name").alias("segment"))
    return (counts.join(named, "customer_id")
                  .join(segments, "segment_id")
                  .select("customer_id", "customer_name", "segment",
                          F.col("order_count").cast("long").alias("order_count")))


def customers_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Customers with at least one order, their segment and their order count."""
    t = OrderTables.read(spark, root)
    return customer_counts(t.order_headers, t.shop_customers, t.dim_names)


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.id AS customer_id, c.name AS customer_name, s.name AS segment,
       COUNT(*) AS order_count
FROM order_headers h
JOIN shop_customers c ON c.id = h.customer_id
JOIN dim_names s ON s.id = c.segment_id
GROUP BY c.id, c.name, s.name
"""


COUNT_VIEW = "id string, order_count long, version int, kind string"


def _count_view(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(COUNT_VIEW).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], COUNT_VIEW)


def fold_headers(headers: DataFrame, path: str) -> DataFrame:
    """Fold headers that the view at ``path`` has not counted yet; returns its counts.

    Each version of the view holds the ids of the headers it added and the new count of
    every customer, written by one job, so that a failed run leaves nothing behind.
    Without new headers nothing is written.
    """
    spark = headers.sparkSession
    stored = _count_view(spark, path)
    version = stored.agg(F.max("version")).first()[0] or 0
    counts = lambda rows, no: rows.where((F.col("version") == no) & (F.col("kind") == "customer"))
    new = headers.select("id", "customer_id").join(
        stored.where("kind = 'header'").select("id"), "id", "left_anti")
    if not new.isEmpty():
        added = new.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("order_count"))
        total = (counts(stored, version).select("id", "order_count").union(added)
                 .groupBy("id").agg(F.sum("order_count").alias("order_count")))
        (total.withColumn("kind", F.lit("customer"))
         .unionByName(new.select("id", F.lit(None).cast("long").alias("order_count"),
                                 F.lit("header").alias("kind")))
         .withColumn("version", F.lit(version + 1))
         .write.mode("append").partitionBy("version", "kind").parquet(path))
        version += 1
    return counts(_count_view(spark, path), version).select(
        F.col("id").alias("customer_id"), "order_count")


def refresh_customer_counts(spark: SparkSession, root: str,
                            cutoff="2026-01-01", out_dir: str | None = None) -> DataFrame:
    """Keep the stored customer counts current: only headers not yet counted are read in.

    A new view first counts the headers before ``cutoff`` and then folds in the rest.  A
    refresh without new headers changes nothing.  Counts are kept by customer id and named
    on reading, so a renamed customer keeps one row.
    """
    t = OrderTables.read(spark, root)
    out = out_dir or new_output_dir(spark, "customer_counts")
    if _count_view(spark, out).isEmpty():
        fold_headers(t.order_headers.where(F.col("order_date") < F.lit(_as_date(cutoff))), out)
    return name_counts(fold_headers(t.order_headers, out), t.shop_customers, t.dim_names)


# ---------------------------------------------------------------------------
# Wide facts and roll-ups.
# ---------------------------------------------------------------------------

def order_line_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line with its order, customer, geography and product names.

    Ids are packed while lines move to their products and orders.  Products come first,
    so that the many names of an order are not moved again with each of its lines.
    """
    t = OrderTables.read(spark, root)
    dims = t.dim_names
    pack = lambda df, *ids: df.withColumns({c: packed_id(F.col(c)) for c in ids})
    ship_modes = dims.select(F.col("id").alias("ship_mode_id"), F.col("name").alias("ship_mode"))
    segments = dims.select(F.col("id").alias("segment_id"), F.col("name").alias("segment"))
    customers = (t.shop_customers.select(F.col("id").alias("customer_id"),
                                         F.col("name").alias("customer_name"), "segment_id")
                 .join(segments, "segment_id", "left"))
    headers = (pack(t.order_headers.select(F.col("id").alias("order_id"), "order_date", "ship_date",
                                           "ship_mode_id", "customer_id", "city_id"),
                    "order_id", "customer_id", "city_id")
               .join(ship_modes, "ship_mode_id", "left").drop("ship_mode_id")
               .join(pack(customers, "customer_id"), "customer_id", "left")
               .join(pack(place_chain(dims), "city_id"), "city_id", "left"))
    lines = pack(t.order_products.withColumnRenamed("id", "line_id"),
                 "line_id", "order_id", "product_id").distinct()
    return (lines.join(pack(product_chain(t.shop_products, dims), "product_id"), "product_id")
                 .join(headers, "order_id")
                 .select(unpacked_id(F.col("line_id")).alias("line_id"),
                         unpacked_id(F.col("order_id")).alias("order_id"), "order_date", "ship_date",
                         "ship_mode", unpacked_id(F.col("customer_id")).alias("customer_id"),
                         "customer_name", "segment", "market", "country",
                         "state", "city", "postal_code", "category", "sub_category",
                         "product", "quantity", "sales", "discount", "profit",
                         "shipping_cost"))


ORDER_LINE_FACTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_products)
SELECT l.id AS line_id, l.order_id, h.order_date, h.ship_date, sm.name AS ship_mode,
       h.customer_id, c.name AS customer_name, sg.name AS segment, mk.name AS market,
       co.name AS country, st.name AS state, ci.name AS city, ci.postal_code,
       ca.name AS category, sc.name AS sub_category, p.name AS product,
       l.quantity, l.sales, l.discount, l.profit, l.shipping_cost
FROM l
JOIN order_headers h ON h.id = l.order_id
JOIN shop_products p ON p.id = l.product_id
LEFT JOIN dim_names sc ON sc.id = p.sub_category_id
LEFT JOIN dim_names ca ON ca.id = sc.parent_id
LEFT JOIN dim_names sm ON sm.id = h.ship_mode_id
LEFT JOIN shop_customers c ON c.id = h.customer_id
LEFT JOIN dim_names sg ON sg.id = c.segment_id
LEFT JOIN dim_names ci ON ci.id = h.city_id
LEFT JOIN dim_names st ON st.id = ci.parent_id
LEFT JOIN dim_names co ON co.id = st.parent_id
LEFT JOIN dim_names mk ON mk.id = co.parent_id
"""


def monthly_sales_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit, lines and orders per (order month, market).

    Lines are first rolled up per order (one shuffle by order id, shared with the
    header join); only one row per order travels to the final (month, market) group.
    """
    t = OrderTables.read(spark, root)
    lines = t.order_products.select("id", "order_id", "sales", "profit")
    per_order = (distinct_lines(lines).groupBy("order_id")
                 .agg(F.sum(F.col("sales").cast(MONEY)).alias("sales"),
                      F.sum(F.col("profit").cast(MONEY)).alias("profit"),
                      F.count(F.lit(1)).alias("lines")))
    markets = place_chain(t.dim_names).select("city_id", "market")
    headers = (t.order_headers.select(F.col("id").alias("order_id"),
                                      F.trunc("order_date", "month").alias("month"),
                                      "city_id")
               .join(markets, "city_id", "left"))
    return (per_order.join(headers, "order_id")
                     .groupBy("month", "market")
                     .agg(F.sum("sales").cast("double").alias("sales"),
                          F.sum("profit").cast("double").alias("profit"),
                          F.sum("lines").cast("long").alias("lines"),
                          F.count(F.lit(1)).cast("long").alias("orders")))


MONTHLY_SALES_BY_MARKET_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, sales, profit FROM order_products)
SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, mk.name AS market,
       CAST(SUM(CAST(l.sales AS DECIMAL(38,10))) AS DOUBLE) AS sales,
       CAST(SUM(CAST(l.profit AS DECIMAL(38,10))) AS DOUBLE) AS profit,
       COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders
FROM l
JOIN order_headers h ON h.id = l.order_id
LEFT JOIN dim_names ci ON ci.id = h.city_id
LEFT JOIN dim_names st ON st.id = ci.parent_id
LEFT JOIN dim_names co ON co.id = st.parent_id
LEFT JOIN dim_names mk ON mk.id = co.parent_id
GROUP BY 1, 2
"""


def top_products_per_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of every country.

    Sales are summed per (order's country, product) with map-side partial sums, so the
    one product holding a large share of all lines does not skew a task.
    """
    t = OrderTables.read(spark, root)
    countries = (place_chain(t.dim_names).where(
        F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("country").isNotNull())
        .select("city_id", "country"))
    headers = (t.order_headers.select(F.col("id").alias("order_id"), "city_id")
               .join(countries, "city_id"))
    products = t.shop_products.select(F.col("id").alias("product_id"),
                                      F.col("name").alias("product_name"))
    lines = distinct_lines(t.order_products.select("id", "order_id", "product_id", "sales"))
    # Products are checked after the roll-up: one row per (country, product) instead
    # of one per line, so the hottest product never meets a join.
    totals = (lines.join(headers, "order_id")
                   .groupBy("country", "product_id")
                   .agg(F.sum(F.col("sales").cast(MONEY)).alias("total"))
                   .where(F.col("total").isNotNull())
                   .join(products.select("product_id"), "product_id", "left_semi"))
    ranked = top_n_per_group(totals, ["country"],
                             [F.col("total").desc(), F.col("product_id").asc()], k)
    return (ranked.join(products, "product_id")
                  .select("country", "rank", "product_id", "product_name",
                          F.col("total").cast("double").alias("total_sales")))


TOP_PRODUCTS_PER_COUNTRY_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, product_id, sales FROM order_products),
t AS (
  SELECT co.name AS country, l.product_id, SUM(CAST(l.sales AS DECIMAL(38,10))) AS total
  FROM l
  JOIN order_headers h ON h.id = l.order_id
  JOIN shop_products p ON p.id = l.product_id
  JOIN dim_names ci ON ci.id = h.city_id
  JOIN dim_names st ON st.id = ci.parent_id
  JOIN dim_names co ON co.id = st.parent_id
  GROUP BY 1, 2 HAVING SUM(l.sales) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY total DESC, product_id) AS rk
      FROM t)
SELECT r.country, CAST(r.rk AS INTEGER) AS rank, r.product_id, p.name AS product_name,
       CAST(r.total AS DOUBLE) AS total_sales
FROM r JOIN shop_products p ON p.id = r.product_id
WHERE r.rk <= 3
"""


def customer_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime orders, distinct lines and sales per customer id of the headers.

    Lines roll up per order first; the per-customer step then aggregates one row per
    order with partial sums, which keeps the very large accounts balanced.
    """
    t = OrderTables.read(spark, root)
    per_order = (distinct_lines(t.order_products.select("id", "order_id", "sales"))
                 .groupBy("order_id")
                 .agg(F.sum(F.col("sales").cast(MONEY)).alias("sales"),
                      F.count(F.lit(1)).alias("lines")))
    headers = t.order_headers.select(F.col("id").alias("order_id"), "customer_id")
    return (headers.join(per_order, "order_id", "left")
                   .groupBy("customer_id")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
                        F.sum("sales").cast("double").alias("sales")))


CUSTOMER_ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, sales FROM order_products)
SELECT h.customer_id, COUNT(DISTINCT h.id) AS orders, COUNT(DISTINCT l.id) AS lines,
       CAST(SUM(CAST(l.sales AS DECIMAL(38,10))) AS DOUBLE) AS sales
FROM order_headers h LEFT JOIN l ON l.order_id = h.id
GROUP BY h.customer_id
"""


def shipping_delay_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Shipped and unshipped headers and mean shipping days per ship-mode name.

    Headers are aggregated per ship-mode id first (a handful of rows), and only then
    named; unknown or missing ids fold into one group with a null name.
    """
    t = OrderTables.read(spark, root)
    # Header ids are unique in the store, so each row is one distinct header.
    headers = t.order_headers
    days = F.datediff("ship_date", "order_date")
    per_id = headers.groupBy("ship_mode_id").agg(
        F.count("ship_date").alias("shipped"),
        F.count(F.when(F.col("ship_date").isNull(), 1)).alias("unshipped"),
        F.sum(days).alias("days"))
    names = t.dim_names.select(F.col("id").alias("ship_mode_id"), F.col("name").alias("ship_mode"))
    return (per_id.join(names, "ship_mode_id", "left")
                  .groupBy("ship_mode")
                  .agg(F.sum("shipped").cast("long").alias("shipped"),
                       F.sum("unshipped").cast("long").alias("unshipped"),
                       F.sum("days").alias("days"))
                  .select("ship_mode", "shipped", "unshipped",
                          F.when(F.col("shipped") > 0,
                                 F.col("days") / F.col("shipped")).alias("mean_days")))


SHIPPING_DELAY_BY_MODE_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_headers)
SELECT d.name AS ship_mode, COUNT(h.ship_date) AS shipped,
       COUNT(*) - COUNT(h.ship_date) AS unshipped,
       AVG(date_diff('day', h.order_date, h.ship_date)) AS mean_days
FROM h LEFT JOIN dim_names d ON d.id = h.ship_mode_id
GROUP BY d.name
"""


def approx_monthly_active_customers(spark: SparkSession, root: str,
                                    lg_buckets: int = 14) -> DataFrame:
    """Estimated distinct customers ordering in each calendar month (HyperLogLog sketch)."""
    t = OrderTables.read(spark, root)
    return (t.order_headers.where(F.col("customer_id").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.hll_sketch_estimate(
                F.hll_sketch_agg("customer_id", lg_buckets)).alias("customers")))


# ---------------------------------------------------------------------------
# Margins.
# ---------------------------------------------------------------------------

def order_line_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit and margin (profit over sales) per product category and month.

    Lines count once (copies removed) and must reach an order; lines whose product,
    sub-category or category row is missing fall into a null category.  margin is
    null where sales sum to zero or null.
    """
    t = OrderTables.read(spark, root)
    lines = distinct_lines(t.order_products.select("id", "order_id", "product_id", "sales",
                                                   "profit"))
    headers = t.order_headers.select(F.col("id").alias("order_id"),
                                     F.trunc("order_date", "month").alias("month"))
    categories = product_chain(t.shop_products, t.dim_names).select("product_id", "category")
    per_product = (lines.join(headers, "order_id")
                   .groupBy("month", "product_id")
                   .agg(F.sum(F.col("sales").cast(MONEY)).alias("sales"),
                        F.sum(F.col("profit").cast(MONEY)).alias("profit"),
                        F.count(F.lit(1)).alias("lines")))
    totals = (per_product.join(categories, "product_id", "left")
              .groupBy("category", "month")
              .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                   F.sum("lines").cast("long").alias("lines")))
    margin = F.when(F.col("sales") != 0, F.round(F.col("profit") / F.col("sales"), 6))
    return totals.select("category", "month", F.col("sales").cast("double").alias("sales"),
                         F.col("profit").cast("double").alias("profit"), "lines",
                         margin.cast("double").alias("margin"))


ORDER_LINE_MARGIN_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, product_id, sales, profit FROM order_products),
t AS (
  SELECT ca.name AS category, CAST(date_trunc('month', h.order_date) AS DATE) AS month,
         SUM(CAST(l.sales AS DECIMAL(38,10))) AS sales,
         SUM(CAST(l.profit AS DECIMAL(38,10))) AS profit, COUNT(*) AS lines
  FROM l JOIN order_headers h ON h.id = l.order_id
  LEFT JOIN shop_products p ON p.id = l.product_id
  LEFT JOIN dim_names sc ON sc.id = p.sub_category_id
  LEFT JOIN dim_names ca ON ca.id = sc.parent_id
  GROUP BY 1, 2)
SELECT category, month, CAST(sales AS DOUBLE) AS sales, CAST(profit AS DOUBLE) AS profit,
       lines, CASE WHEN sales <> 0 THEN round(CAST(profit / sales AS DOUBLE), 6) END AS margin
FROM t
"""
