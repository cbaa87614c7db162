"""Streaming jobs: equal to the batch result, and no double counting after a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snowgraph.plans import ingest
from snowgraph.plans.reports import customers_with_orders
from snowgraph.sources.store import OrderStore
from snowgraph.sources.tables import SCHEMAS, create_tables, read_table
from snowgraph.streaming import orders


def _write_files(df, folder, chunks):
    """Files in rising seq order, written one after another."""
    rows = sorted(df.collect(), key=lambda r: r.seq)
    size = -(-len(rows) // chunks)
    spark = df.sparkSession
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(
                f"{folder}/part-{i:04d}")


def _requests(spark, root, low, high):
    return read_table(spark, root, "order_requests").where(
        (F.col("seq") >= low) & (F.col("seq") < high))


def test_quarantine_stream_equals_batch_and_survives_restart(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    requests = read_table(spark, root, "order_requests")
    seqs = sorted(r.seq for r in requests.select("seq").collect())
    middle = seqs[len(seqs) // 2]
    _write_files(requests.where(F.col("seq") < middle), f"{landing}/a", 2)
    first = orders.stream_request_quarantine(spark, root, landing, out)
    assert first.count() == len([s for s in seqs if s < middle])
    _write_files(requests.where(F.col("seq") >= middle), f"{landing}/b", 2)
    final = orders.stream_request_quarantine(spark, root, landing, out)
    got = sorted((r.seq, r.order_id, r.accepted, tuple(r.reasons)) for r in final.collect())
    want = sorted((r.seq, r.order_id, r.accepted, tuple(r.reasons))
                  for r in ingest.checked_requests(spark, root).collect())
    assert got == want


def test_monthly_stream_counts_late_requests(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    requests = read_table(spark, root, "order_requests")
    _write_files(requests, landing, 3)
    streamed = orders.stream_monthly_request_sales(spark, root, landing, out)
    batch = orders.monthly_request_sales(ingest.checked_requests(spark, root))
    norm = lambda df: sorted((r.month, r.requests, r.items, round(r.sales or 0, 6))
                             for r in df.collect())
    assert norm(streamed) == norm(batch)
    again = orders.stream_monthly_request_sales(spark, root, landing, out)
    assert norm(again) == norm(batch)


def test_customer_count_stream_restart(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    headers = read_table(spark, root, "order_headers")
    parts = headers.randomSplit([0.5, 0.5], seed=3)
    parts[0].coalesce(1).write.parquet(f"{landing}/p0")
    orders.stream_customer_counts(spark, root, landing, out)
    parts[1].coalesce(1).write.parquet(f"{landing}/p1")
    final = orders.stream_customer_counts(spark, root, landing, out)
    want = sorted(tuple(r) for r in customers_with_orders(spark, root).collect())
    assert sorted(tuple(r) for r in final.collect()) == want


def test_ingest_stream_matches_one_batch_for_independent_requests(spark, tmp_path):
    base = str(tmp_path / "base")
    create_tables(spark, base)
    # Made-up requests for the test.
    items = [("Garden", "Rakes", "Leaf rake", 4, None, 48.0, None, 3.5)]
    rows = [(s, f"o-{s}" if s % 2 else None, dt.date(2024, 2, s), None, "Canal Boat",
             None, f"Name {s}", "Home Office", "North", "Valdoria", "Eastmark", "Tarn Hollow",
             None, items * (s % 3 + 1), dt.datetime(2024, 3, 1, 8, 30, s))
            for s in range(1, 9)]
    df = spark.createDataFrame(rows, SCHEMAS["order_requests"])
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _write_files(df, landing, 4)
    streamed = orders.stream_ingest_orders(spark, base, landing, out)
    batch = ingest.load_batch(spark, base, str(tmp_path / "one"), df)
    summary = spark.read.parquet(batch.writer.folder("load_summaries"))
    assert sorted(tuple(r) for r in streamed.collect()) == \
        sorted(tuple(r) for r in summary.collect())
    again = orders.stream_ingest_orders(spark, base, landing, out)
    assert again.count() == 8


def test_monthly_totals_match_sql(spark, data_dir):
    from tests.compare import assert_same_rows
    root = f"{data_dir}/sf0.01"
    assert_same_rows(orders.monthly_request_sales(ingest.checked_requests(spark, root)),
                     ingest.MONTHLY_REQUEST_SALES_SQL, root)


def test_customer_count_snapshots_keep_the_view_exact(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    headers = read_table(spark, root, "order_headers")
    parts = headers.randomSplit([0.3, 0.3, 0.4], seed=5)
    want = sorted(tuple(r) for r in customers_with_orders(spark, root).collect())
    parts[0].coalesce(1).write.parquet(f"{landing}/p0")
    parts[1].coalesce(1).write.parquet(f"{landing}/p1")
    orders.stream_customer_counts(spark, root, landing, out, snapshot_every=2)
    parts[2].coalesce(1).write.parquet(f"{landing}/p2")
    final = orders.stream_customer_counts(spark, root, landing, out, snapshot_every=2)
    assert sorted(tuple(r) for r in final.collect()) == want
    snaps = spark.read.parquet(f"{out}/store/tables/customer_count_snapshots")
    assert snaps.select("batch").distinct().count() == 1


def test_new_checkpoint_on_a_used_store_fails_loudly(spark, tmp_path):
    base, store = str(tmp_path / "base"), OrderStore(spark, str(tmp_path), str(tmp_path / "out/store"))
    create_tables(spark, base)
    # An earlier stream, whose checkpoint is gone, has recorded the first batch.
    store.owner = "other_"
    store.begin(1).commit()
    landing = str(tmp_path / "landing")
    spark.createDataFrame([], SCHEMAS["order_requests"]).union(
        spark.createDataFrame([tuple([1] + [None] * 13 + [dt.datetime(2024, 3, 1)])],
                              SCHEMAS["order_requests"])).write.parquet(landing)
    with pytest.raises(Exception, match="another stream"):
        orders.stream_request_quarantine(spark, base, landing, str(tmp_path / "out"))


def test_first_recorded_attempt_wins(spark, tmp_path):
    store = OrderStore(spark, str(tmp_path), str(tmp_path / "store"))
    for owner in ("b_", "a_"):
        store.owner = owner
        store.begin(1).commit()
    assert store.recorded()[1].startswith("b_")
