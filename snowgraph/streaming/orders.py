"""Streaming order jobs.

Sources are folders that receive Parquet files (``readStream`` file source).  Each
micro-batch is handled in ``foreachBatch`` and written into a fresh attempt folder of
an :class:`OrderStore`, which records the batch last: a batch that is retried after a
stop either finds itself recorded and does nothing, or writes a new attempt that
replaces the unrecorded one for readers.  Progress lives in the query checkpoint, so a
restarted query resumes after the last finished batch.

Each job runs with the ``availableNow`` trigger: it processes every file that has
arrived, in batches of ``files_per_batch`` files, and stops.  Run it on a schedule (or
again after new files land) with the same ``out_dir`` to continue where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowgraph.plans import ingest
from snowgraph.sources.store import OrderStore
from snowgraph.sources.tables import SCHEMAS, read_table

CHECKED_SCHEMA = ingest.CHECKED_SCHEMA

MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("requests", T.LongType()),
    T.StructField("items", T.LongType()), T.StructField("sales", T.DecimalType(38, 10))])

COUNT_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                             T.StructField("order_count", T.LongType())])


def request_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Order requests arriving as Parquet files under ``source_dir``."""
    return (spark.readStream.schema(SCHEMAS["order_requests"])
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def header_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Order headers arriving as Parquet files under ``source_dir``."""
    return (spark.readStream.schema(SCHEMAS["order_headers"])
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def new_batch(store: OrderStore, epoch_id: int) -> int | None:
    """The store batch of a micro-batch, or None if the same stream has recorded it.

    Micro-batches are numbered anew when a checkpoint is replaced.  The stream's id stays
    with its checkpoint, so a batch recorded under another id is other data; the stream
    then fails rather than skip its own.
    """
    store.owner = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId") + "_"
    recorded = store.recorded().get(epoch_id + 1)
    if recorded is None:
        return epoch_id + 1
    if recorded.startswith(store.owner):
        return None
    raise RuntimeError(f"{store.store_dir} holds batches of another stream or load: restore the "
                       "checkpoint that belongs to it, or use a new output folder")


# ---------------------------------------------------------------------------
# Quarantine: validate requests as they arrive.
# ---------------------------------------------------------------------------

def _check_batch(store: OrderStore, base_root: str, batch_df: DataFrame) -> DataFrame:
    """Validate one micro-batch: against the stored tables as they were before the
    stream, plus every request accepted by earlier batches (duplicate_order)."""
    spark = store.spark
    checked = ingest.check_requests(
        batch_df, read_table(spark, base_root, "order_headers").select("id"),
        read_table(spark, base_root, "shop_customers").select("id"),
        read_table(spark, base_root, "shop_products").select("name"))
    earlier = (store.added("checked_requests", CHECKED_SCHEMA)
               .where("accepted AND order_id IS NOT NULL").select("order_id").distinct())
    return ingest.mark_repeated_ids(checked, earlier)


def stream_request_quarantine(spark: SparkSession, base_root: str, source_dir: str,
                              out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Route arriving requests to accepted or quarantined outputs, with reasons.

    Per batch, ``<out>/store/tables/accepted_requests`` receives the accepted request
    rows and ``rejected_requests`` the rejected ones; ``checked_requests`` holds
    (seq, order_id, accepted, reasons) of every request.  Returns the checked rows
    of every recorded batch.
    """
    store = OrderStore(spark, base_root, f"{out_dir}/store")

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        batch = new_batch(store, epoch_id)
        if batch is None:
            return
        writer = store.begin(batch)
        checked = _check_batch(store, base_root, batch_df)
        checked.write.parquet(writer.folder("checked_all"))
        done = spark.read.parquet(writer.folder("checked_all"))
        writer.append("checked_requests", done.select("seq", "order_id", "accepted", "reasons"))
        writer.append("accepted_requests",
                      done.where("accepted").drop("accepted", "reasons", "_known_customer"))
        writer.append("rejected_requests", done.where(~F.col("accepted")))
        writer.commit()

    query = (request_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return store.added("checked_requests", CHECKED_SCHEMA).drop("batch", "attempt")


# ---------------------------------------------------------------------------
# Monthly totals of accepted requests.
# ---------------------------------------------------------------------------

def _monthly(accepted: DataFrame) -> DataFrame:
    return (accepted.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.coalesce(F.size("items"), F.lit(0))).alias("items"),
                 F.sum(F.aggregate(F.coalesce("items", F.array()), F.lit(0).cast("decimal(38,10)"),
                                   lambda acc, x: (acc + F.coalesce(x.sales.cast("decimal(38,10)"),
                                                                   F.lit(0))).cast(
                                       "decimal(38,10)"))).alias("sales_dec"),
                 F.sum(F.size(F.filter("items", lambda x: x.sales.isNotNull())))
                 .alias("priced")))


def stream_monthly_request_sales(spark: SparkSession, base_root: str, source_dir: str,
                                 out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per-month requests, items and sales of accepted requests, kept current.

    Each batch validates its requests (as :func:`stream_request_quarantine`), folds
    the accepted ones into the previous totals and writes the new totals as its
    snapshot.  A late request updates its own month; nothing is dropped.
    """
    store = OrderStore(spark, base_root, f"{out_dir}/store")
    totals_schema = T.StructType([*MONTHLY_SCHEMA.fields,
                                  T.StructField("priced", T.LongType())])

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        batch = new_batch(store, epoch_id)
        if batch is None:
            return
        writer = store.begin(batch)
        checked = _check_batch(store, base_root, batch_df)
        checked.write.parquet(writer.folder("checked_all"))
        done = spark.read.parquet(writer.folder("checked_all"))
        writer.append("checked_requests", done.select("seq", "order_id", "accepted", "reasons"))
        delta = _monthly(done.where("accepted")).select(
            "month", "requests", "items", F.col("sales_dec").alias("sales"), "priced")
        previous = latest_snapshot(store, totals_schema)
        folded = (previous.unionByName(delta).groupBy("month")
                  .agg(F.sum("requests").alias("requests"), F.sum("items").alias("items"),
                       F.sum("sales").cast("decimal(38,10)").alias("sales"),
                       F.sum("priced").alias("priced")))
        writer.append("monthly_totals", folded)
        writer.commit()

    query = (request_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    snap = latest_snapshot(store, totals_schema)
    return snap.select("month", F.col("requests").cast("long"), F.col("items").cast("long"),
                       F.when(F.col("priced") > 0, F.col("sales").cast("double")).alias("sales"))


def latest_snapshot(store: OrderStore, schema: T.StructType,
                    name: str = "monthly_totals") -> DataFrame:
    """Rows of the newest recorded batch that wrote ``name`` (empty before any)."""
    rows = store.added(name, schema)
    newest = rows.agg(F.max("batch").alias("batch"))
    return rows.join(newest, "batch", "left_semi").drop("batch", "attempt")


def monthly_request_sales(checked: DataFrame) -> DataFrame:
    """The same totals computed in one pass over validated requests (for comparison)."""
    return _monthly(checked.where("accepted")).select(
        "month", F.col("requests").cast("long"), F.col("items").cast("long"),
        F.when(F.col("priced") > 0, F.col("sales_dec").cast("double")).alias("sales"))


# ---------------------------------------------------------------------------
# Loading requests as they arrive.
# ---------------------------------------------------------------------------

def stream_ingest_orders(spark: SparkSession, base_root: str, source_dir: str,
                         out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Load arriving requests batch by batch into the order store under ``out_dir``.

    Micro-batch ``n`` is loaded as store batch ``n + 1``.  Requests are validated as
    one load of the whole feed would validate them (the tables before the stream,
    plus ids accepted by earlier batches); names, customers and products resolve
    against the tables as they stand after all earlier batches.  Returns the load
    summaries of every recorded batch, which equal one load of all requests.
    """
    store = OrderStore(spark, base_root, f"{out_dir}/store")

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        batch = new_batch(store, epoch_id)
        if batch is None:
            return
        ingest.OrderLoad(store, batch_df, batch, as_one_load=True).run()

    query = (request_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    summary_schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()), T.StructField("customer_name", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("lines", T.IntegerType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("total_profit", T.DoubleType())])
    return store.added("load_summaries", summary_schema).drop("batch", "attempt")


# ---------------------------------------------------------------------------
# Customer order counts over arriving headers.
# ---------------------------------------------------------------------------

def stream_customer_counts(spark: SparkSession, base_root: str, source_dir: str,
                           out_dir: str, files_per_batch: int = 1,
                           snapshot_every: int = 20) -> DataFrame:
    """Keep per-customer header counts current while headers arrive.

    The count per customer id is Spark streaming state (checkpointed, no watermark,
    so a header of any date still counts).  Each batch publishes the counts it
    changed; every ``snapshot_every`` batches it also writes the full current counts,
    so a reader needs only the newest snapshot and the batches after it.  The view is
    named from the stored customers and segments.
    """
    store = OrderStore(spark, base_root, f"{out_dir}/store")

    def publish(changed: DataFrame, epoch_id: int) -> None:
        batch = new_batch(store, epoch_id)
        if batch is None:
            return
        writer = store.begin(batch)
        writer.append("customer_counts", changed.select("customer_id", "order_count"))
        if batch % snapshot_every == 0:
            current = latest_counts(store, writer.read_as("customer_counts", COUNT_SCHEMA),
                                    batch)
            writer.append("customer_count_snapshots", current)
        writer.commit()

    counts = (header_stream(spark, source_dir, files_per_batch)
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count")))
    query = (counts.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return current_customer_counts(store, base_root)


def latest_counts(store: OrderStore, pending: DataFrame | None = None,
                  pending_batch: int | None = None) -> DataFrame:
    """(customer_id, order_count): the newest count of every customer.

    Reads the newest recorded snapshot and the counts published after it (both by
    partition filters on the batch number), plus ``pending`` rows of a batch that is
    being written.
    """
    snapshots = store.added("customer_count_snapshots", COUNT_SCHEMA)
    last = snapshots.agg(F.max("batch").alias("b")).first().b
    published = store.added("customer_counts", COUNT_SCHEMA)
    if last is not None:
        published = (published.where(F.col("batch") > last)
                     .unionByName(snapshots.where(F.col("batch") == last)))
    published = published.select("customer_id", "order_count", "batch")
    if pending is not None:
        published = published.unionByName(
            pending.select("customer_id", "order_count", F.lit(pending_batch).alias("batch")))
    newest = Window.partitionBy("customer_id").orderBy(F.col("batch").desc())
    return (published.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
            .select("customer_id", "order_count"))


def current_customer_counts(store: OrderStore, base_root: str) -> DataFrame:
    """The newest count of every customer, with name and segment."""
    spark = store.spark
    customers = read_table(spark, base_root, "shop_customers")
    dims = read_table(spark, base_root, "dim_names")
    names = (customers.select(F.col("id").alias("customer_id"),
                              F.col("name").alias("customer_name"), "segment_id")
             .join(dims.select(F.col("id").alias("segment_id"), F.col("name").alias("segment")),
                   "segment_id"))
    return latest_counts(store).join(names, "customer_id").select(
        "customer_id", "customer_name", "segment", F.col("order_count").cast("long"))
