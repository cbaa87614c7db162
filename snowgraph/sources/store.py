"""The order store: stored tables plus the batches loaded into them.

The stored tables under ``base_root`` are never rewritten.  Each load writes its new
rows under ``<store>/tables/<table>/batch=<n>/attempt=<id>`` and, as its very last
step, one row under ``<store>/loads``.  Readers see the base rows plus the rows of
recorded attempts only, so a load that fails half-way is invisible and can simply run
again (in a new attempt folder); nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowgraph.sources.tables import SCHEMAS, STORED_ORDER_TABLES, OrderTables, read_table

_LOAD_SCHEMA = T.StructType([T.StructField("loaded_at", T.TimestampType()),
                             T.StructField("batch", T.IntegerType()),
                             T.StructField("attempt", T.StringType())])


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.IntegerType()),
                         T.StructField("attempt", T.StringType())])


class OrderStore:
    """Base tables plus committed load batches, read as one table per name."""

    def __init__(self, spark: SparkSession, base_root: str, store_dir: str):
        self.spark = spark
        self.base_root = base_root
        self.store_dir = store_dir.rstrip("/")
        self._recorded: dict[int, str] | None = None
        # Set by a stream, so that its attempts carry its id.
        self.owner = ""

    def _read(self, schema: T.StructType, path: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def _path(self, name: str) -> str:
        return f"{self.store_dir}/tables/{name}"

    def loads(self) -> DataFrame:
        """(batch, attempt) of every recorded load; the first attempt wins a batch."""
        log = self._read(_LOAD_SCHEMA, f"{self.store_dir}/loads")
        first = F.min(F.struct("loaded_at", "attempt"))
        return log.groupBy("batch").agg(first["attempt"].alias("attempt"))

    def recorded(self) -> dict[int, str]:
        """batch -> attempt of the recorded loads, read once until the next commit.

        The log has one row per load (it grows with the number of loads, not with
        the data), so it is small enough to hold on the driver.
        """
        if self._recorded is None:
            self._recorded = {r.batch: r.attempt for r in self.loads().collect()}
        return self._recorded

    def is_loaded(self, batch: int) -> bool:
        return batch in self.recorded()

    def next_batch(self) -> int:
        return max(self.recorded(), default=0) + 1

    def added(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows added to ``name`` by recorded loads, with their batch number."""
        schema = _with_batch(schema or SCHEMAS.get(name, REJECT_SCHEMA))
        delta = self._read(schema, self._path(name))
        keys = [f"{b}/{a}" for b, a in self.recorded().items()]
        # A predicate on partition columns only: unrecorded attempts are pruned when
        # the files are listed, before any task runs.
        recorded = (F.concat_ws("/", F.col("batch").cast("string"), F.col("attempt"))
                    .isin(keys) if keys else F.lit(False))
        return delta.where(recorded)

    def table(self, name: str) -> DataFrame:
        """The stored table as it stands: base rows plus every recorded load."""
        base = read_table(self.spark, self.base_root, name)
        return base.unionByName(self.added(name).drop("batch", "attempt"))

    def tables(self) -> OrderTables:
        """All stored tables with every recorded load, for the reports."""
        return OrderTables(*map(self.table, STORED_ORDER_TABLES))

    def begin(self, batch: int) -> "BatchWriter":
        return BatchWriter(self, batch, f"{self.owner}{uuid.uuid4().hex}")


# Rejected requests keep their key, their id if any and every rule they break.
REJECT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                              T.StructField("order_id", T.StringType()),
                              T.StructField("reasons", T.ArrayType(T.StringType()))])


class BatchWriter:
    """Appends one batch's rows into a fresh attempt folder, then records the load."""

    def __init__(self, store: OrderStore, batch: int, attempt: str):
        self.store, self.batch, self.attempt = store, batch, attempt

    def folder(self, name: str) -> str:
        return f"{self.store._path(name)}/batch={self.batch}/attempt={self.attempt}"

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to this attempt's folder of ``name`` (typed as the table if known)."""
        if name in SCHEMAS or name == "rejected_requests":
            schema = SCHEMAS.get(name, REJECT_SCHEMA)
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        df.write.mode("append").parquet(self.folder(name))

    def read(self, name: str) -> DataFrame:
        schema = SCHEMAS.get(name, REJECT_SCHEMA)
        return self.store.spark.read.schema(schema).parquet(self.folder(name))

    def read_as(self, name: str, schema: T.StructType) -> DataFrame:
        """This attempt's rows of ``name`` under ``schema``."""
        return self.store.spark.read.schema(schema).parquet(self.folder(name))

    def commit(self) -> None:
        """Record the load; only now do readers see the batch."""
        spark = self.store.spark
        (spark.range(1).select(F.current_timestamp().alias("loaded_at"))
         .write.mode("append")
         .parquet(f"{self.store.store_dir}/loads/batch={self.batch}/attempt={self.attempt}"))
        self.store._recorded = None
