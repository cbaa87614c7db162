"""Export of the stored warehouse in a state that meets every rule of the order model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.plans.quality_jobs import (CHECK_FOREIGN_KEY_SQL, CHECK_LENGTH_SQL, CHECK_NOT_NULL_SQL,
                                          CHECK_PREDICATE_SQL, LENGTH_LIMITS, PARENT_KIND,
                                          REQUIRED_COLUMNS, line_rules)
from snowgraph.session import new_output_dir
from snowgraph.sources.tables import STORED_ORDER_TABLES, OrderTables, table_path

# Tables that each table refers to; lookup rows are named by their kind.
REFERENCES = {
    "shop_customers": {"segment_id": "segment"},
    "shop_products": {"sub_category_id": "sub_category"},
    "order_headers": {"customer_id": "shop_customers", "city_id": "city", "ship_mode_id": "ship_mode"},
    "order_products": {"order_id": "order_headers", "product_id": "shop_products"},
}


def _breaks_a_rule(table: str) -> Column:
    """Whether a row by itself breaks a rule on required values, widths or value ranges."""
    broken = [F.col(c).isNull() for c in REQUIRED_COLUMNS[table]]
    broken += [F.length(c) > width for c, width in LENGTH_LIMITS.get(table, {}).items()]
    if table == "dim_names":
        broken.append(F.col("parent_id").isNull() & F.col("kind").isin(*PARENT_KIND))
    if table == "order_products":
        broken += [~holds for _, holds in line_rules().values()]
    return F.coalesce(F.greatest(*(F.coalesce(b, F.lit(False)) for b in broken)), F.lit(False))


def _judge(rows: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """(id, direct, stands, row) per id: whether it breaks a rule and the id that stands for it.

    ``stands`` is null for a removed row.  ``parents`` holds, per reference column, the judged rows
    it may name.  Only references that fail or move are joined to the rows, so a table is not
    shuffled by each of its references.  Rows that share an id count as one: the first by
    content is kept, if none of them breaks a rule.
    """
    judged = (rows.select("id", F.struct(*rows.columns).alias("row"), _breaks_a_rule(table).alias("direct"))
              .groupBy("id").agg(F.min("row").alias("row"), F.max("direct").alias("direct"))
              .withColumn("lost", F.lit(False)))
    for column, known in parents.items():
        named = rows.select(F.col(column).alias("ref")).where("ref IS NOT NULL").distinct()
        path = new_output_dir(rows.sparkSession, "changed_references")
        (named.join(known.select(F.col("id").alias("ref"), "stands", F.lit(True).alias("stored")), "ref", "left")
         .where("stands IS NULL OR stands <> ref").write.parquet(path))
        # Written first, so that the planner knows how few these are before it deals out the rows.
        changed = rows.sparkSession.read.schema("ref string, stands string, stored boolean").parquet(path)
        judged = (judged.join(changed, F.col("row")[column] == F.col("ref"), "left")
                  .select("id", F.col("row").withField(column, F.coalesce("stands", F.col("row")[column])).alias("row"),
                          (F.col("direct") | (F.col("ref").isNotNull() & F.col("stored").isNull())).alias("direct"),
                          (F.col("lost") | (F.col("ref").isNotNull() & F.col("stands").isNull())).alias("lost")))
    return judged.select("id", "direct", F.when(~F.col("direct") & ~F.col("lost"), F.col("id")).alias("stands"), "row")


def _one_product_per_name(products: DataFrame) -> DataFrame:
    """Judged products in which the smallest id stands for all that share its name."""
    kept = products.where("stands IS NOT NULL")
    first = kept.groupBy(F.col("row.name").alias("name")).agg(F.min("id").alias("first"))
    moved = (kept.select("id", F.col("row.name").alias("name")).join(first, "name")
             .where("id <> first").select("id", "first"))
    return (products.join(moved, "id", "left")
            .select("id", (F.col("direct") | F.col("first").isNotNull()).alias("direct"),
                    F.coalesce("first", "stands").alias("stands"), "row"))


def export_valid_warehouse(spark: SparkSession, root: str | OrderTables,
                           out_dir: str | None = None) -> DataFrame:
    """Write the stored tables without the rows that break a rule; return what was left out.

    Left out are rows that themselves break a rule (``direct``) and rows that refer to a row left
    out.  Products of one name become one, and their order lines move to it.  Tables are judged
    after all tables they refer to, so one pass suffices.  ``out_dir`` receives ``tables`` (a folder
    that every job can read) and ``removed`` (the rows left out, by table).
    """
    out = out_dir or new_output_dir(spark, "valid_warehouse")
    given = OrderTables.read(spark, root)

    def written(judged: DataFrame, name: str) -> DataFrame:
        judged.write.parquet(f"{out}/judged/{name}")
        return spark.read.schema(judged.schema).parquet(f"{out}/judged/{name}")

    other = ~F.coalesce(F.col("kind").isin(*PARENT_KIND), F.lit(False))
    roots = written(_judge(given.dim_names.where(other), "dim_names", {}), "lookups")
    known = {kind: roots.where(F.col("row.kind") == kind)
             for kind in ("market", "category", "segment", "ship_mode")}
    for kind, parent in PARENT_KIND.items():
        known[kind] = written(_judge(given.dims(kind), "dim_names", {"parent_id": known[parent]}), kind)
    judged = {"dim_names": roots}
    for kind in PARENT_KIND:
        judged["dim_names"] = judged["dim_names"].unionByName(known[kind])
    for table, references in REFERENCES.items():
        rows = _judge(getattr(given, table), table, {c: known[p] for c, p in references.items()})
        judged[table] = known[table] = written(
            _one_product_per_name(rows) if table == "shop_products" else rows, table)

    left_out = []
    for table in STORED_ORDER_TABLES:
        kept = F.col("stands").eqNullSafe(F.col("id")) & F.col("id").isNotNull()
        judged[table].where(kept).select("row.*").write.parquet(table_path(f"{out}/tables", table))
        judged[table].where(~kept).select("direct", "row.*").write.parquet(f"{out}/removed/{table}")
        left_out.append(spark.read.parquet(f"{out}/removed/{table}").select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"), "direct"))
    result = left_out[0]
    for rows in left_out[1:]:
        result = result.unionByName(rows)
    return result


_REFERENCES_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS child, id AS child_id, '{p if p.startswith('shop') or p.startswith('order') else 'dim_names'}' "
     f"AS parent, {c} AS parent_id FROM {t}" for t, refs in REFERENCES.items() for c, p in refs.items()]
    + ["SELECT 'dim_names', id, 'dim_names', parent_id FROM dim_names "
       "WHERE kind IN ('country', 'state', 'city', 'sub_category')"])

# Follows the references upwards from the violations that the checks list.
EXPORT_VALID_WAREHOUSE_SQL = f"""
WITH RECURSIVE direct AS (
  SELECT table_name, row_id FROM ({CHECK_NOT_NULL_SQL})
  UNION SELECT split_part(relationship, '.', 1), child_id FROM ({CHECK_FOREIGN_KEY_SQL})
  UNION SELECT 'order_products', line_id FROM ({CHECK_PREDICATE_SQL})
  UNION SELECT table_name, row_id FROM ({CHECK_LENGTH_SQL})),
refs AS ({_REFERENCES_SQL}),
gone(table_name, row_id) AS (
  SELECT table_name, row_id FROM direct
  UNION SELECT r.child, r.child_id FROM refs r JOIN gone g ON g.table_name = r.parent AND g.row_id = r.parent_id),
twins AS (
  SELECT id FROM (SELECT id, min(id) OVER (PARTITION BY name) AS first FROM shop_products
                  WHERE id NOT IN (SELECT row_id FROM gone WHERE table_name = 'shop_products' AND row_id IS NOT NULL))
  WHERE id <> first)
SELECT g.table_name, g.row_id, d.table_name IS NOT NULL AS direct
FROM gone g LEFT JOIN direct d ON d.table_name = g.table_name AND d.row_id = g.row_id
UNION SELECT 'shop_products', id, true FROM twins
"""
