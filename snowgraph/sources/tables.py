"""Declared schemas of the order model and the campus graph, and their scans.

Every table is one Parquet dataset under a root folder, ``<root>/<name>.parquet``.
Reading always applies the declared schema, so a file with an extra or re-typed
column fails loudly instead of changing a query's result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEM_TYPE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("shipping_cost", T.DoubleType()),
])


_TYPES = {"string": T.StringType(), "date": T.DateType(), "int": T.IntegerType(),
          "bigint": T.LongType(), "double": T.DoubleType()}


def _schema(spec: str) -> T.StructType:
    """Schema from "name type, name type, ..." with the flat types used here."""
    fields = [part.split() for part in spec.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Incoming feed: one row per submitted order, items nested.
    "order_requests": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM_TYPE)),
        T.StructField("received_at", T.TimestampType()),
    ]),
    # Stored snowflake warehouse.
    "order_headers": _schema(
        "id string, order_date date, ship_date date, ship_mode_id string, "
        "customer_id string, city_id string"),
    "order_products": _schema(
        "id string, order_id string, product_id string, quantity int, sales double, "
        "discount double, profit double, shipping_cost double"),
    "shop_customers": _schema("id string, name string, segment_id string"),
    "shop_products": _schema("id string, name string, sub_category_id string"),
    "dim_names": _schema(
        "id string, kind string, name string, parent_id string, postal_code string"),
    # Campus and library property graph.
    "graph_nodes": _schema(
        "node_id bigint, label string, name string, first_name string, surname string, "
        "study_year int, title string, ects int, group_type string, semester string, "
        "exam_date date, room string, grade_value double, book_title string, "
        "pub_year int, copies int, address string"),
    "graph_edges": _schema("src bigint, rel string, dst bigint"),
}

# Tables that make up the stored order warehouse.
STORED_ORDER_TABLES = ("order_headers", "order_products", "shop_customers",
                       "shop_products", "dim_names")

# Widths of stored text columns; longer values are rejected, never cut.
NAME_WIDTH = 100
POSTAL_CODE_WIDTH = 20


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class OrderTables:
    """The five stored tables of the order warehouse."""

    order_headers: DataFrame
    order_products: DataFrame
    shop_customers: DataFrame
    shop_products: DataFrame
    dim_names: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str | OrderTables) -> OrderTables:
        """The tables under ``root``; tables that are given instead of a folder are used as
        they are, so every report can also read a store with its loaded orders."""
        if isinstance(root, cls):
            return root
        return cls(*(read_table(spark, root, name) for name in STORED_ORDER_TABLES))

    def dims(self, kind: str) -> DataFrame:
        """Lookup rows of one kind (market, country, state, city, segment, ...)."""
        return self.dim_names.where(self.dim_names.kind == kind)


def create_tables(spark: SparkSession, root: str,
                  names: tuple[str, ...] = STORED_ORDER_TABLES) -> None:
    """Create empty, typed tables under ``root``; existing tables are left alone."""
    for name in names:
        spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(
            table_path(root, name))
