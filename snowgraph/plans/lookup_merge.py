"""Merging stored lookup rows that differ only in spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snowgraph.session import new_output_dir
from snowgraph.sources.tables import STORED_ORDER_TABLES, OrderTables, table_path

# Columns of each table that name lookup rows.
LOOKUP_REFERENCES = {"order_headers": ["city_id", "ship_mode_id"], "order_products": [],
                     "shop_customers": ["segment_id"], "shop_products": ["sub_category_id"],
                     "dim_names": ["parent_id"]}


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Lower-cased, with accented letters composed and without blanks at both ends."""
    return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n.lower()).strip(" "))


def _kept_ids(rows: DataFrame, *within: str) -> DataFrame:
    """(id, kept_id): the smallest id among the rows of one kind, folded name and ``within``."""
    # A row without a name is only itself.
    named = rows.withColumn("folded", F.coalesce(folded_name("name"), F.concat(F.lit("\0"), "id")))
    keys = ["kind", "folded", *within]
    first = named.groupBy(*keys).agg(F.min("id").alias("kept_id"))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return named.alias("r").join(first.alias("f"), same).select("r.id", "f.kept_id")


def point_to_kept(table: DataFrame, columns: list[str], kept: DataFrame) -> DataFrame:
    """``table`` with merged ids in ``columns`` replaced; unknown ids and nulls stay.

    Only merged rows are joined, which are few, so a value that most rows hold moves nothing.
    """
    merged = kept.where("id <> kept_id").select(F.col("id").alias("_old"), F.col("kept_id").alias("_new")).distinct()
    for column in columns:
        table = (table.join(merged, F.col(column) == F.col("_old"), "left")
                 .withColumn(column, F.coalesce("_new", column)).drop("_old", "_new"))
    return table


def merge_lookup_spellings(spark: SparkSession, root: str | OrderTables, out_dir: str | None = None) -> DataFrame:
    """Keep one lookup row per kind and name, whatever its case, blanks or accent encoding.

    The smallest id of a family stays, with its own name.  Sub-categories are merged within their
    category, after categories.  ``out_dir`` receives ``tables``: the stored tables with all
    references, parents included, pointing to kept rows.  Returns each lookup row with the id that
    now stands for it.
    """
    out = out_dir or new_output_dir(spark, "merged_lookups")
    t = OrderTables.read(spark, root)
    is_sub = F.coalesce(F.col("kind") == "sub_category", F.lit(False))
    _kept_ids(t.dim_names.where(~is_sub)).distinct().write.parquet(f"{out}/kept/others")
    others = spark.read.parquet(f"{out}/kept/others")
    # Two sub-categories are one only if their categories are, so these come first.
    subs = point_to_kept(t.dim_names.where(is_sub), ["parent_id"], others)
    _kept_ids(subs, "parent_id").distinct().write.parquet(f"{out}/kept/sub_categories")
    kept = others.unionByName(spark.read.parquet(f"{out}/kept/sub_categories"))

    for name in STORED_ORDER_TABLES:
        rows = getattr(t, name)
        if name == "dim_names":
            rows = rows.join(kept.where("id <> kept_id").select("id"), "id", "left_anti").select(rows.columns)
        point_to_kept(rows, LOOKUP_REFERENCES[name], kept).write.parquet(table_path(f"{out}/tables", name))
    return t.dim_names.join(kept, "id").select("id", "kind", "name", "kept_id")


MERGE_LOOKUP_SPELLINGS_SQL = """
WITH f AS (SELECT *, lower(nfc_normalize(trim(name, ' '))) AS folded FROM dim_names),
o AS (SELECT id, min(id) OVER (PARTITION BY kind, lower(nfc_normalize(folded))) AS kept_id
      FROM f WHERE kind <> 'sub_category'),
s AS (SELECT f.id, min(f.id) OVER (PARTITION BY folded, COALESCE(o.kept_id, f.parent_id)) AS kept_id
      FROM f LEFT JOIN o ON o.id = f.parent_id WHERE kind = 'sub_category')
SELECT d.id, d.kind, d.name, k.kept_id
FROM dim_names d JOIN (SELECT * FROM o UNION ALL SELECT * FROM s) k ON k.id = d.id
"""
