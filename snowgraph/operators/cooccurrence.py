"""How often two items stand in one group together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowgraph.session import new_output_dir


def pair_counts(members: DataFrame, group: str, item: str) -> DataFrame:
    """(a, b, together) for items a < b: the number of groups that hold both.

    Repeated members count once.  Pairs are counted within each task before they are
    shuffled, so an item of most groups costs no more than its pairs.  The distinct members
    are written first: both sides of the join then come straight from a shuffle, and
    adaptive execution can split a group that is very large.
    """
    path = new_output_dir(members.sparkSession, "pair_members")
    members.select(group, item).distinct().write.parquet(path)
    return stored_pair_counts(members.sparkSession.read.parquet(path), group, item)


def stored_pair_counts(members: DataFrame, group: str, item: str) -> DataFrame:
    """:func:`pair_counts` of members that are distinct and read from a file."""
    a, b = (members.select(F.col(group).alias("group"), F.col(item).alias(name)) for name in ("a", "b"))
    return a.join(b, "group").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
