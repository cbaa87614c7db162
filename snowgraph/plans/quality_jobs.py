"""Data-quality jobs over the stored order warehouse.

The stored tables carry rules they cannot enforce themselves: required columns, unique
ids, references between tables, value ranges, unique product names and column widths.
Each job lists the violations of one kind of rule; :func:`data_quality_report` runs
them all, writes their rows and counts them per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.operators.quality import (duplicate_values, key_violations,
                                         length_violations, null_violations,
                                         orphan_violations, predicate_violations)
from snowgraph.session import new_output_dir
from snowgraph.sources.tables import (NAME_WIDTH, POSTAL_CODE_WIDTH, STORED_ORDER_TABLES,
                                      OrderTables, read_table)

# Kinds of lookup rows that must name a parent, and the parent's kind.
PARENT_KIND = {"country": "market", "state": "country", "city": "state",
               "sub_category": "category"}

# Columns the order model declares required, per stored table.
REQUIRED_COLUMNS = {
    "order_headers": ["id", "order_date", "ship_mode_id", "customer_id", "city_id"],
    "order_products": ["id", "order_id", "product_id", "quantity", "shipping_cost"],
    "shop_customers": ["id", "name", "segment_id"],
    "shop_products": ["id", "name", "sub_category_id"],
    "dim_names": ["id", "kind", "name"],
}


def _not_null_frames(t: OrderTables) -> list[DataFrame]:
    frames = []
    for table in STORED_ORDER_TABLES:
        df = getattr(t, table)
        required = {c: None for c in REQUIRED_COLUMNS[table]}
        if table == "dim_names":
            required["parent_id"] = F.col("kind").isin(*PARENT_KIND)
        frames.append(null_violations(df, table, required))
    return frames


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a null in a column the order model requires."""
    return _union(_not_null_frames(OrderTables.read(spark, root)))


CHECK_NOT_NULL_SQL = "\nUNION\n".join(
    [f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, "
     f"CAST(id AS VARCHAR) AS row_id FROM {t} WHERE {c} IS NULL"
     for t, cols in REQUIRED_COLUMNS.items() for c in cols]
    + ["SELECT DISTINCT 'dim_names', 'parent_id', id FROM dim_names "
       "WHERE parent_id IS NULL AND kind IN ('country', 'state', 'city', 'sub_category')"])


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Ids that are null or held by more than one row, per stored table."""
    t = OrderTables.read(spark, root)
    return _union([key_violations(getattr(t, name), name) for name in STORED_ORDER_TABLES])


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id AS key_value, COUNT(*) AS row_count FROM {t} "
    f"GROUP BY id HAVING id IS NULL OR COUNT(*) > 1" for t in STORED_ORDER_TABLES)


def _foreign_key_frames(t: OrderTables) -> list[DataFrame]:
    def ids(df: DataFrame) -> DataFrame:
        return df.select("id")

    rels = [
        ("order_headers.customer_id->shop_customers", t.order_headers, "customer_id",
         ids(t.shop_customers)),
        ("order_headers.city_id->city", t.order_headers, "city_id", ids(t.dims("city"))),
        ("order_headers.ship_mode_id->ship_mode", t.order_headers, "ship_mode_id",
         ids(t.dims("ship_mode"))),
        ("order_products.order_id->order_headers", t.order_products, "order_id",
         ids(t.order_headers)),
        ("order_products.product_id->shop_products", t.order_products, "product_id",
         ids(t.shop_products)),
        ("shop_products.sub_category_id->sub_category", t.shop_products, "sub_category_id",
         ids(t.dims("sub_category"))),
        ("shop_customers.segment_id->segment", t.shop_customers, "segment_id",
         ids(t.dims("segment"))),
    ]
    rels += [(f"dim_names.parent_id->{parent}", t.dims(kind), "parent_id", ids(t.dims(parent)))
             for kind, parent in PARENT_KIND.items()]
    return [orphan_violations(child, col, parents, name)
            for name, child, col, parents in rels]


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """References that point to no row of the referenced table (and kind)."""
    return _union(_foreign_key_frames(OrderTables.read(spark, root)))


_FK_SQL_PARTS = [
    ("order_headers.customer_id->shop_customers", "order_headers", "customer_id",
     "SELECT id FROM shop_customers"),
    ("order_headers.city_id->city", "order_headers", "city_id",
     "SELECT id FROM dim_names WHERE kind = 'city'"),
    ("order_headers.ship_mode_id->ship_mode", "order_headers", "ship_mode_id",
     "SELECT id FROM dim_names WHERE kind = 'ship_mode'"),
    ("order_products.order_id->order_headers", "order_products", "order_id",
     "SELECT id FROM order_headers"),
    ("order_products.product_id->shop_products", "order_products", "product_id",
     "SELECT id FROM shop_products"),
    ("shop_products.sub_category_id->sub_category", "shop_products", "sub_category_id",
     "SELECT id FROM dim_names WHERE kind = 'sub_category'"),
    ("shop_customers.segment_id->segment", "shop_customers", "segment_id",
     "SELECT id FROM dim_names WHERE kind = 'segment'"),
    ("dim_names.parent_id->market", "(SELECT * FROM dim_names WHERE kind = 'country')",
     "parent_id", "SELECT id FROM dim_names WHERE kind = 'market'"),
    ("dim_names.parent_id->country", "(SELECT * FROM dim_names WHERE kind = 'state')",
     "parent_id", "SELECT id FROM dim_names WHERE kind = 'country'"),
    ("dim_names.parent_id->state", "(SELECT * FROM dim_names WHERE kind = 'city')",
     "parent_id", "SELECT id FROM dim_names WHERE kind = 'state'"),
    ("dim_names.parent_id->category", "(SELECT * FROM dim_names WHERE kind = 'sub_category')",
     "parent_id", "SELECT id FROM dim_names WHERE kind = 'category'"),
]

CHECK_FOREIGN_KEY_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT '{name}' AS relationship, c.id AS child_id, c.{col} AS missing_value "
    f"FROM {child} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN ({parents})"
    for name, child, col, parents in _FK_SQL_PARTS)


def line_rules() -> dict:
    """Value rules of order lines: quantity at least 0, discount at most 90 (percent)."""
    return {
        "quantity_nonnegative": ("quantity", F.col("quantity") >= 0),
        "discount_max_90": ("discount", F.col("discount") <= 90),
    }


def check_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Order lines breaking the value rules, with the failing value."""
    return predicate_violations(read_table(spark, root, "order_products"), line_rules())


CHECK_PREDICATE_SQL = """
SELECT DISTINCT id AS line_id, 'quantity_nonnegative' AS rule,
       CAST(quantity AS DOUBLE) AS value
FROM order_products WHERE quantity < 0
UNION
SELECT DISTINCT id, 'discount_max_90', discount FROM order_products WHERE discount > 90
"""


def check_unique_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Product names held by two or more stored products."""
    return duplicate_values(read_table(spark, root, "shop_products"), "name",
                            count_alias="product_count")


CHECK_UNIQUE_PRODUCT_NAMES_SQL = """
SELECT name, COUNT(DISTINCT id) AS product_count
FROM shop_products WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(DISTINCT id) > 1
"""

# Stored widths of text columns, in characters.
LENGTH_LIMITS = {
    "shop_customers": {"name": NAME_WIDTH},
    "shop_products": {"name": NAME_WIDTH},
    "dim_names": {"name": NAME_WIDTH, "postal_code": POSTAL_CODE_WIDTH},
}


def _length_frames(t: OrderTables) -> list[DataFrame]:
    return [length_violations(getattr(t, table), table, limits)
            for table, limits in LENGTH_LIMITS.items()]


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than the width of their column."""
    return _union(_length_frames(OrderTables.read(spark, root)))


CHECK_LENGTH_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, id AS row_id, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {w}"
    for t, limits in LENGTH_LIMITS.items() for c, w in limits.items())


def _headers_without_lines(t: OrderTables) -> DataFrame:
    return (t.order_headers.join(t.order_products.select(F.col("order_id").alias("id")),
                                 "id", "left_anti")
            .select(F.col("id").alias("order_id"), "order_date", "customer_id"))


def check_has_items(spark: SparkSession, root: str) -> DataFrame:
    """Stored order headers without any order line."""
    return _headers_without_lines(OrderTables.read(spark, root))


CHECK_HAS_ITEMS_SQL = """
SELECT h.id AS order_id, h.order_date, h.customer_id
FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_products l WHERE l.order_id = h.id)
"""


def data_quality_report(spark: SparkSession, root: str,
                        out_dir: str | None = None) -> DataFrame:
    """Violation counts per (check, table) over every stored-table check.

    Each check's violation rows are written under ``out_dir/<check>``; the counts are
    then taken from the written rows, so no check is computed twice.
    """
    t = OrderTables.read(spark, root)
    out = out_dir or new_output_dir(spark, "data_quality")
    checks = {
        "check_not_null": (_union(_not_null_frames(t)), F.col("table_name")),
        "check_primary_key": (_union([key_violations(getattr(t, n), n)
                                      for n in STORED_ORDER_TABLES]), F.col("table_name")),
        "check_foreign_key": (_union(_foreign_key_frames(t)),
                              F.substring_index("relationship", ".", 1)),
        "check_predicate": (predicate_violations(t.order_products, line_rules()),
                            F.lit("order_products")),
        "check_unique_product_names": (duplicate_values(t.shop_products, "name",
                                                        count_alias="product_count"),
                                       F.lit("shop_products")),
        "check_length": (_union(_length_frames(t)), F.col("table_name")),
        "check_has_items": (_headers_without_lines(t), F.lit("order_headers")),
    }
    counts = []
    for name, (violations, table_expr) in checks.items():
        violations.write.parquet(f"{out}/{name}")
        counts.append(spark.read.parquet(f"{out}/{name}")
                      .groupBy(table_expr.alias("table_name")).count()
                      .select(F.lit(name).alias("check_name"), "table_name",
                              F.col("count").cast("long").alias("violations")))
    return _union(counts)


def deduplicate_order_lines(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the order lines with each line (id) kept once, and read them back.

    Copies of one id are whole-row copies from a replayed load, so any copy is the
    line.  Nothing else is removed: orphans and rule-breaking values stay.
    """
    out = out_dir or new_output_dir(spark, "order_products_dedup")
    lines = read_table(spark, root, "order_products")
    lines.dropDuplicates(["id"]).write.parquet(out)
    return spark.read.schema(lines.schema).parquet(out)


DEDUPLICATE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_products"


def lookup_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored lookup names of one kind that differ only by case or outer blanks.

    Exact matching treats 'Warsaw', 'warsaw' and 'Warsaw ' as three places; this
    lists each such family with its distinct spellings (sorted) and row count.
    """
    dims = read_table(spark, root, "dim_names").where(F.col("name").isNotNull())
    key = F.lower(F.trim(F.col("name")))
    return (dims.groupBy("kind", key.alias("folded"))
            .agg(F.sort_array(F.collect_set("name")).alias("names"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("names") > 1))


LOOKUP_NAME_COLLISIONS_SQL = """
SELECT kind, lower(trim(name)) AS folded, list_sort(list(DISTINCT name)) AS names,
       COUNT(*) AS rows
FROM dim_names WHERE name IS NOT NULL
GROUP BY kind, lower(trim(name))
HAVING COUNT(DISTINCT name) > 1
"""


def customer_segment_drift(spark: SparkSession, root: str) -> DataFrame:
    """Requests for stored customers that name another name or segment.

    Loads never update a known customer, so these are the requests whose customer
    details are silently ignored.  One row per (customer, requested name, requested
    segment) differing from the stored values, with the number of requests.
    """
    requests = read_table(spark, root, "order_requests").where(
        F.col("customer_id").isNotNull())
    customers = read_table(spark, root, "shop_customers")
    segments = read_table(spark, root, "dim_names").select(
        F.col("id").alias("segment_id"), F.col("name").alias("stored_segment"))
    stored = (customers.select(F.col("id").alias("customer_id"),
                               F.col("name").alias("stored_name"), "segment_id")
              .join(segments, "segment_id", "left").drop("segment_id"))
    asked = (requests.groupBy("customer_id", F.col("customer_name").alias("request_name"),
                              F.col("segment").alias("request_segment"))
             .agg(F.count(F.lit(1)).alias("requests")))
    differs = (~F.col("request_name").eqNullSafe(F.col("stored_name"))
               & F.col("request_name").isNotNull()) | \
              ~F.col("request_segment").eqNullSafe(F.col("stored_segment"))
    return (asked.join(stored, "customer_id").where(differs)
            .select("customer_id", "stored_name", "stored_segment", "request_name",
                    "request_segment", "requests"))


CUSTOMER_SEGMENT_DRIFT_SQL = """
WITH s AS (SELECT c.id AS customer_id, c.name AS stored_name, d.name AS stored_segment
           FROM shop_customers c LEFT JOIN dim_names d ON d.id = c.segment_id),
a AS (SELECT customer_id, customer_name AS request_name, segment AS request_segment,
             COUNT(*) AS requests
      FROM order_requests WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.customer_id, s.stored_name, s.stored_segment, a.request_name, a.request_segment,
       a.requests
FROM a JOIN s ON s.customer_id = a.customer_id
WHERE (a.request_name IS NOT NULL AND a.request_name IS DISTINCT FROM s.stored_name)
   OR a.request_segment IS DISTINCT FROM s.stored_segment
"""


def _request_content(requests: DataFrame) -> Column:
    """A digest of everything a request says except when it was sent (seq, received_at)."""
    content = [c for c in requests.columns if c not in ("seq", "received_at")]
    return F.sha2(F.to_json(F.struct(*content)), 256)


def resent_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that repeat an earlier request's whole content under a later seq.

    One row per resend: the first request's seq, the resend's seq, the order id (if
    any) and the hours between their arrivals.  Requests are grouped by a digest of
    their content; a request sent many times yields one row per resend, never pairs
    of resends.
    """
    requests = read_table(spark, root, "order_requests")
    keyed = requests.select("seq", "order_id", "received_at",
                            _request_content(requests).alias("_content"))
    firsts = (keyed.groupBy("_content")
              .agg(F.min_by(F.struct("seq", "received_at"), "seq").alias("first"),
                   F.count(F.lit(1)).alias("_copies"))
              .where(F.col("_copies") > 1))
    hours = (F.unix_micros("received_at") - F.unix_micros("first.received_at")) / 3.6e9
    return (keyed.join(firsts, "_content")
            .where(F.col("seq") != F.col("first.seq"))
            .select(F.col("first.seq").alias("first_seq"), "seq", "order_id",
                    F.round(hours, 6).alias("hours_later")))


RESENT_REQUESTS_SQL = """
WITH k AS (
  SELECT seq, order_id, received_at,
         sha256(to_json(struct_pack(order_id, order_date, ship_date, ship_mode, customer_id,
                                    customer_name, segment, market, country, state, city,
                                    postal_code, items))) AS content
  FROM order_requests),
f AS (SELECT content, MIN(seq) AS first_seq, arg_min(received_at, seq) AS first_at
      FROM k GROUP BY content HAVING COUNT(*) > 1)
SELECT f.first_seq, k.seq, k.order_id,
       round((epoch_us(k.received_at) - epoch_us(f.first_at)) / 3.6e9, 6) AS hours_later
FROM k JOIN f ON f.content = k.content
WHERE k.seq <> f.first_seq
"""


def late_requests_by_market(spark: SparkSession, root: str, months: int = 1) -> DataFrame:
    """Requests arriving ``months`` or more after their order date, per market and
    arrival month, with the largest delay in days."""
    requests = read_table(spark, root, "order_requests")
    # The UTC calendar day of arrival, whatever the session time zone.
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    late = requests.where(arrived >= F.add_months("order_date", months))
    return (late.groupBy("market", F.trunc(arrived, "month").alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.max(F.datediff(arrived, "order_date")).alias("max_days_late")))


LATE_REQUESTS_BY_MARKET_SQL = """
WITH r AS (SELECT market, order_date, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrived
           FROM order_requests)
SELECT market, CAST(date_trunc('month', arrived) AS DATE) AS arrival_month,
       COUNT(*) AS requests, MAX(date_diff('day', order_date, arrived)) AS max_days_late
FROM r
WHERE arrived >= order_date + INTERVAL 1 MONTH
GROUP BY 1, 2
"""


# Violation counts per (check, table), from the checks' own expected-result SQL.
DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS check_name, table_name, COUNT(*) AS violations FROM ({sql}) "
     "GROUP BY table_name"
     for name, sql in (("check_not_null", CHECK_NOT_NULL_SQL),
                       ("check_primary_key", CHECK_PRIMARY_KEY_SQL),
                       ("check_length", CHECK_LENGTH_SQL))]
    + [f"SELECT 'check_foreign_key', split_part(relationship, '.', 1), COUNT(*) "
       f"FROM ({CHECK_FOREIGN_KEY_SQL}) GROUP BY 2"]
    + [f"SELECT '{name}', '{table}', COUNT(*) FROM ({sql}) HAVING COUNT(*) > 0"
       for name, table, sql in (
           ("check_predicate", "order_products", CHECK_PREDICATE_SQL),
           ("check_unique_product_names", "shop_products", CHECK_UNIQUE_PRODUCT_NAMES_SQL),
           ("check_has_items", "order_headers", CHECK_HAS_ITEMS_SQL))])
