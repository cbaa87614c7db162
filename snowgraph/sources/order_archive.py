"""Stored orders kept in two places: a small live part and an archive by year.

A move of past years writes the orders it takes and those it leaves into new folders, and
records them as its last step.  Readers use recorded moves only, so a move that
stops half-way changes nothing and can be run again.  One job at a time may move orders.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.functions.ranges import DEFAULT_BOUNDS
from snowgraph.sources import layout
from snowgraph.sources.tables import SCHEMAS, read_table

TABLES = ("order_headers", "order_products")
LOG = "no int, move string, keep_from date"


class OrderArchive:
    """The orders under ``root`` (never changed) and the moves recorded under ``folder``."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark, self.root, self.folder = spark, root, folder.rstrip("/")

    def _log(self) -> DataFrame:
        self.spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{self.folder}/log")
        return self.spark.read.schema(LOG).parquet(f"{self.folder}/log")

    def moves(self) -> list:
        """The recorded moves, oldest first: one small row for each."""
        return self._log().orderBy("no").collect()

    def live(self, table: str) -> DataFrame:
        """The orders, or their lines, that no move has taken."""
        moves = self.moves()
        if not moves:
            return read_table(self.spark, self.root, table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(f"{self.folder}/live/{moves[-1].move}/{table}")

    def archived(self, table: str) -> DataFrame:
        """The archived orders or lines, with the number of their yearly range."""
        schema = self.spark.createDataFrame([], SCHEMAS[table]).withColumn("range_no", F.lit(0)).schema
        place, moves = f"{self.folder}/archive/{table}", self.moves()
        if not moves:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", place)
                .parquet(*(f"{place}/move={m.move}" for m in moves)).select(schema.names))

    def move_before(self, keep_from: dt.date) -> None:
        """Move all orders dated before ``keep_from`` to the archive, with their lines.

        An order without a date stays.  Of an order stored in several rows, the latest date counts.
        """
        moves = self.moves()
        if moves and moves[-1].keep_from >= keep_from:
            return
        move = uuid.uuid4().hex
        headers, lines = map(self.live, TABLES)
        old = (headers.groupBy("id").agg(F.max("order_date").alias("order_date"))
               .where(F.col("order_date") < F.lit(keep_from)))
        layout.assign_range_partition(old, "order_date", DEFAULT_BOUNDS).select(
            F.col("id").alias("order_id"), "range_no").write.parquet(f"{self.folder}/moved/{move}")
        moved = self.spark.read.parquet(f"{self.folder}/moved/{move}")
        for table, rows, key in zip(TABLES, (headers, lines), ("id", "order_id")):
            belongs = F.col(key) == F.col("_order")
            taken = rows.join(moved.toDF("_order", "range_no"), belongs).drop("_order")
            order = ["range_no", key]
            (taken.repartitionByRange(*order).sortWithinPartitions(*order)
             .write.partitionBy("range_no").parquet(f"{self.folder}/archive/{table}/move={move}"))
            left = rows.join(moved.select(F.col("order_id").alias("_order")), belongs, "left_anti")
            left.write.parquet(f"{self.folder}/live/{move}/{table}")
        self._record(len(moves) + 1, move, keep_from)

    def _record(self, no: int, move: str, keep_from: dt.date) -> None:
        self.spark.createDataFrame([(no, move, keep_from)], LOG).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/log")
