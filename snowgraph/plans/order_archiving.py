"""Moving past years of orders out of the live tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.functions.ranges import DEFAULT_BOUNDS
from snowgraph.session import new_output_dir
from snowgraph.sources.layout import assign_range_partition
from snowgraph.sources.order_archive import OrderArchive


def archive_old_orders(spark: SparkSession, root: str, keep_from: str | dt.date = "2021-01-01",
                       store_dir: str | None = None) -> DataFrame:
    """Archive the orders dated before ``keep_from``, a first of January, with their lines.

    ``store_dir`` holds both places and the record of moves; running again with the same date moves
    nothing, and a later date adds the further years.  Returns every order with the place it is in
    and the number of its distinct lines there.
    """
    first_day = dt.date.fromisoformat(str(keep_from))
    if (first_day.month, first_day.day) != (1, 1):
        raise ValueError("keep_from must be a first of January, as only whole years are moved")
    archive = OrderArchive(spark, root, store_dir or new_output_dir(spark, "order_archive"))
    archive.move_before(first_day)

    def counted(headers: DataFrame, lines: DataFrame, archived: bool) -> DataFrame:
        per_order = lines.groupBy("order_id").agg(F.count_distinct("id").alias("lines"))
        return (assign_range_partition(headers.select(F.col("id").alias("order_id"), "order_date"),
                                       "order_date", DEFAULT_BOUNDS)
                .join(per_order, "order_id", "left")
                .select("order_id", "order_date", "range_no", F.lit(archived).alias("archived"),
                        F.coalesce("lines", F.lit(0)).alias("lines")))

    places = ((archive.archived, True), (archive.live, False))
    old, live = (counted(read("order_headers"), read("order_products"), flag) for read, flag in places)
    return old.unionByName(live)


ARCHIVE_OLD_ORDERS_SQL = """
SELECT h.id AS order_id, h.order_date,
       CAST(1 + greatest(0, least(12, year(h.order_date) - 2019)) AS INTEGER) AS range_no,
       h.order_date < DATE '2021-01-01' AS archived, COUNT(DISTINCT l.id) AS lines
FROM order_headers h LEFT JOIN order_products l ON l.order_id = h.id
GROUP BY 1, 2
"""
