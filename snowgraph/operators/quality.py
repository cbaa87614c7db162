"""Data-quality checks that return violations instead of refusing writes.

Parquet tables accept nulls in required columns, repeated keys and dangling
references, so each rule of the order model is a query that lists the rows breaking
it.  Every check scans its table once with column expressions (no Python) and only
the violations, normally a tiny fraction, reach a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_violations(df: DataFrame, table: str, required: Mapping[str, Column | None],
                    id_col: str = "id") -> DataFrame:
    """(table_name, column_name, row_id) for each required column holding a null.

    ``required`` maps a column to an optional condition under which it is required.
    """
    flags = []
    for column, condition in required.items():
        broken = F.col(column).isNull()
        if condition is not None:
            broken = broken & F.coalesce(condition, F.lit(False))
        flags.append(F.when(broken, F.lit(column)))
    failed = F.filter(F.array(*flags), lambda c: c.isNotNull())
    return (df.select(F.lit(table).alias("table_name"),
                      F.explode(failed).alias("column_name"),
                      F.col(id_col).cast("string").alias("row_id"))
              .distinct())


def key_violations(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """(table_name, key_value, row_count) for keys that are null or not unique."""
    return (df.groupBy(F.col(key).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
              .select(F.lit(table).alias("table_name"), "key_value", "row_count"))


def orphan_violations(child: DataFrame, ref_col: str, parent_ids: DataFrame,
                      relationship: str, child_id: str = "id") -> DataFrame:
    """(relationship, child_id, missing_value) for non-null references without parent.

    The distinct reference values are found first (partial aggregation shrinks them
    before any shuffle), anti-joined with the parent keys, and only the few missing
    values are joined back to the child rows.  The child table is never shuffled
    whole, and a value referenced by a large share of the rows costs one row.
    """
    refs = child.where(F.col(ref_col).isNotNull()).select(
        F.col(child_id).alias("child_id"), F.col(ref_col).alias("missing_value"))
    parents = parent_ids.select(F.col(parent_ids.columns[0]).alias("missing_value"))
    missing = (refs.select("missing_value").distinct()
               .join(parents, "missing_value", "left_anti"))
    return (refs.join(missing, "missing_value", "left_semi")
                .select(F.lit(relationship).alias("relationship"), "child_id",
                        "missing_value")
                .distinct())


def predicate_violations(df: DataFrame, rules: Mapping[str, tuple[str, Column]],
                         id_col: str = "id", id_alias: str = "line_id") -> DataFrame:
    """(id, rule, value) for each rule a row breaks; a null value passes its rule.

    ``rules`` maps a rule name to (column, condition that must hold).
    """
    parts = []
    for name, (column, holds) in rules.items():
        parts.append(F.when(~F.coalesce(holds, F.lit(True)),
                            F.struct(F.lit(name).alias("rule"),
                                     F.col(column).cast("double").alias("value"))))
    failed = F.filter(F.array(*parts), lambda p: p.isNotNull())
    return (df.select(F.col(id_col).alias(id_alias), F.explode(failed).alias("f"))
              .select(id_alias, "f.rule", "f.value")
              .distinct())


def duplicate_values(df: DataFrame, column: str, id_col: str = "id",
                     count_alias: str = "count") -> DataFrame:
    """Values of ``column`` held by two or more distinct ids (nulls ignored)."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column)
              .agg(F.count_distinct(id_col).alias(count_alias))
              .where(F.col(count_alias) > 1))


def length_violations(df: DataFrame, table: str, limits: Mapping[str, int],
                      id_col: str = "id") -> DataFrame:
    """(table_name, column_name, row_id, length) for text longer than its width.

    Length counts Unicode code points, blanks included; nothing is truncated.
    """
    parts = [F.when(F.length(c) > width,
                    F.struct(F.lit(c).alias("column_name"),
                             F.length(c).alias("length")))
             for c, width in limits.items()]
    failed = F.filter(F.array(*parts), lambda p: p.isNotNull())
    return (df.select(F.col(id_col).alias("row_id"), F.explode(failed).alias("f"))
              .select(F.lit(table).alias("table_name"), "f.column_name", "row_id",
                      F.col("f.length").cast("int").alias("length"))
              .distinct())
