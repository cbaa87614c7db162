"""Layout jobs over the stored order tables.

Each job writes a copy of a stored table into a new folder and returns the copy read
back, so that a caller sees exactly what a later reader will see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.functions.ranges import DEFAULT_BOUNDS
from snowgraph.session import new_output_dir
from snowgraph.sources import layout
from snowgraph.sources.tables import SCHEMAS, read_table

HEADER_SCHEMA = SCHEMAS["order_headers"]


def write_clustered_copy(spark: SparkSession, root: str,
                         out_dir: str | None = None) -> DataFrame:
    """Two lookup copies of the order headers: by (order_date, id) and (customer_id, id).

    Parquet keeps min and max statistics per file and row group; sorted data makes
    them narrow, so date or customer predicates skip most of the data.  The customer
    copy also carries a Bloom filter on customer_id for point lookups.
    """
    out = out_dir or new_output_dir(spark, "order_headers_clustered")
    headers = read_table(spark, root, "order_headers")
    layout.write_clustered(headers, ["order_date", "id"], f"{out}/by_date")
    layout.write_clustered(headers, ["customer_id", "id"], f"{out}/by_customer",
                           bloom_columns=["customer_id"])
    return spark.read.schema(HEADER_SCHEMA).parquet(f"{out}/by_date")


# The copy read back equals the stored headers as a multiset.
WRITE_CLUSTERED_COPY_SQL = "SELECT * FROM order_headers"


def write_line_lookup_copy(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One copy of the order lines in which those of a product and those of an order are found fast.

    Look them up with :func:`snowgraph.sources.layout.find_in_cells`.
    """
    out = out_dir or new_output_dir(spark, "order_lines_by_product_and_order")
    lines = read_table(spark, root, "order_products")
    layout.write_lookup_cells(lines, ["product_id", "order_id"], out)
    return spark.read.schema(lines.schema).parquet(out).select(lines.columns)


WRITE_LINE_LOOKUP_COPY_SQL = "SELECT * FROM order_products"


def write_shipped_orders_copy(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    """A narrow copy of shipped headers only, sorted by ship date then id."""
    out = out_dir or new_output_dir(spark, "shipped_orders")
    headers = read_table(spark, root, "order_headers")
    layout.write_filtered_copy(headers, F.col("ship_date").isNotNull(),
                               ["id", "order_date", "ship_date"], ["ship_date", "id"], out)
    return spark.read.schema(HEADER_SCHEMA).parquet(out).select("id", "order_date",
                                                                  "ship_date")


WRITE_SHIPPED_ORDERS_COPY_SQL = """
SELECT id, order_date, ship_date FROM order_headers WHERE ship_date IS NOT NULL
"""


def write_measure_copy(spark: SparkSession, root: str,
                       out_dir: str | None = None) -> DataFrame:
    """A three-column copy of the order lines: sales, profit and quantity."""
    out = out_dir or new_output_dir(spark, "order_measures")
    lines = read_table(spark, root, "order_products")
    layout.write_measure_copy(lines, ["sales", "profit", "quantity"], out)
    return spark.read.schema(lines.select("sales", "profit", "quantity").schema).parquet(out)


WRITE_MEASURE_COPY_SQL = "SELECT sales, profit, quantity FROM order_products"


def rewrite_compressed(spark: SparkSession, root: str, out_dir: str | None = None,
                       codec: str = "zstd") -> DataFrame:
    """Rewrite the order lines with ``codec`` and record bytes before and after.

    The data goes to ``<out>/data``; a one-row report (source_bytes, rewritten_bytes,
    codec) goes to ``<out>/report``.
    """
    out = out_dir or new_output_dir(spark, "order_products_compressed")
    lines = read_table(spark, root, "order_products")
    layout.rewrite_compressed(lines, f"{out}/data", codec)
    source = f"{root.rstrip('/')}/order_products.parquet"
    report = spark.createDataFrame(
        [(layout.stored_bytes(spark, source), layout.stored_bytes(spark, f"{out}/data"),
          codec)], "source_bytes long, rewritten_bytes long, codec string")
    report.coalesce(1).write.json(f"{out}/report")
    return spark.read.schema(lines.schema).parquet(f"{out}/data")


# Same rows, values and copies as the stored lines.
REWRITE_COMPRESSED_SQL = "SELECT * FROM order_products"


def assign_range_partition(spark: SparkSession, root: str,
                           bounds: list = DEFAULT_BOUNDS) -> DataFrame:
    """Each header's yearly range number; a boundary date opens its range."""
    headers = read_table(spark, root, "order_headers").select("id", "order_date")
    return layout.assign_range_partition(headers, "order_date", bounds)


ASSIGN_RANGE_PARTITION_SQL = """
SELECT id, order_date, CAST(1 + (SELECT COUNT(*) FROM range(2020, 2032) y(v)
                                 WHERE make_date(CAST(y.v AS INTEGER), 1, 1) <= order_date)
                            AS INTEGER) AS range_no
FROM order_headers
"""


def write_range_partitioned(spark: SparkSession, root: str, out_dir: str | None = None,
                            bounds: list = DEFAULT_BOUNDS) -> DataFrame:
    """Headers written to one folder per yearly range, sorted by (order_date, id)."""
    out = out_dir or new_output_dir(spark, "order_headers_by_range")
    headers = read_table(spark, root, "order_headers")
    layout.write_range_partitioned(headers, "order_date", bounds, ["order_date", "id"], out)
    return layout.read_range_partitioned(spark, out, HEADER_SCHEMA)


def read_date_range(spark: SparkSession, root: str, lo="2024-02-01", hi="2024-05-31",
                    out_dir: str | None = None, bounds: list = DEFAULT_BOUNDS,
                    copy_dir: str | None = None) -> DataFrame:
    """Headers dated from ``lo`` to ``hi`` (both included) via the range-partitioned copy.

    Reads the copy that :func:`write_range_partitioned` left in ``copy_dir``, or writes one
    first if none is given.  A range filter prunes every folder outside the dates.
    """
    lo_date, hi_date = dt.date.fromisoformat(str(lo)), dt.date.fromisoformat(str(hi))
    copy = copy_dir or out_dir or new_output_dir(spark, "order_headers_by_range")
    if copy_dir is None:
        headers = read_table(spark, root, "order_headers")
        layout.write_range_partitioned(headers, "order_date", bounds, ["order_date", "id"], copy)
    return layout.read_date_range(spark, copy, HEADER_SCHEMA, "order_date", bounds,
                                  lo_date, hi_date)


READ_DATE_RANGE_SQL = """
SELECT * FROM order_headers
WHERE order_date BETWEEN DATE '2024-02-01' AND DATE '2024-05-31'
"""


WRITE_RANGE_PARTITIONED_SQL = """
SELECT *, CAST(1 + (SELECT COUNT(*) FROM range(2020, 2032) y(v)
                    WHERE make_date(CAST(y.v AS INTEGER), 1, 1) <= order_date)
               AS INTEGER) AS range_no
FROM order_headers
"""
