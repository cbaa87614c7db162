"""Order ingest: validation and loaded rows against expected-result SQL, golden cases."""

from __future__ import annotations

import datetime as dt
import re
import time

import pytest
from pyspark.sql import functions as F

from snowgraph.plans import ingest as I
from snowgraph.sources.store import OrderStore
from snowgraph.sources.tables import SCHEMAS, create_tables
from tests.compare import assert_same_rows

CASES = [
    (I.validate_order_requests, I.VALIDATE_ORDER_REQUESTS_SQL, None),
    (I.rejection_counts, I.REJECTION_COUNTS_SQL, None),
    (I.explode_request_items, I.EXPLODE_REQUEST_ITEMS_SQL, None),
    (I.lookup_dimension_ids, I.LOOKUP_DIMENSION_IDS_SQL, None),
    (I.load_order_headers, I.LOAD_ORDER_HEADERS_SQL, None),
    (I.load_order_lines, I.LOAD_ORDER_LINES_SQL, None),
    (I.resolve_named_dimensions, I.RESOLVE_NAMED_DIMENSIONS_SQL, ["kind", "name", "first_seq"]),
    (I.resolve_geography, I.RESOLVE_GEOGRAPHY_SQL, None),
    (I.resolve_customers, I.RESOLVE_CUSTOMERS_SQL, None),
    (I.load_product_hierarchy, I.LOAD_PRODUCT_HIERARCHY_SQL, None),
    (I.ingest_orders, I.INGEST_ORDERS_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_view_matches_sql(spark, data_dir, scale, job, sql, cols):
    root = f"{data_dir}/{scale}"
    df = job(spark, root)
    assert_same_rows(df.select(*cols) if cols else df, sql, root)


def test_surrogate_keys_are_uuid_shaped_and_distinct(spark, data_dir):
    rows = I.surrogate_keys(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
                            r.id) for r in rows)
    assert len({r.id for r in rows}) == len(rows)
    assert len({(r.kind, r.name) for r in rows}) == len(rows)
    again = {(r.kind, r.name): r.id for r in I.surrogate_keys(spark, f"{data_dir}/sf0.01")
             .collect()}
    assert again == {(r.kind, r.name): r.id for r in rows}


def _item(cat, sub, product, qty=1, disc=0.0, sales=100.0, profit=10.0, ship=5.0):
    return (cat, sub, product, qty, disc, sales, profit, ship)


# Made-up for the test: one item twice, one item without a profit.
SAMPLE_ITEMS = [_item("Garden", "Rakes", "Leaf rake", 4, 5.0, 48.0, 7.5, 3.5),
                _item("Garden", "Rakes", "Leaf rake", 4, 5.0, 48.0, 7.5, 3.5),
                _item("Kitchen", "Kettles", "Whistling kettle", 2, None, 61.5, None, 4.0)]


def _request(seq, items, order_id=None, customer_id=None, name="Ada Quill", segment="Home Office",
             city="Tarn Hollow", state="Eastmark", postal=None):
    return (seq, order_id, dt.date(2024, 2, 29), None, "Canal Boat",
            customer_id, name, segment, "North", "Valdoria", state, city, postal, items,
            dt.datetime(2024, 3, 1, 8, 30, seq))


@pytest.fixture()
def empty_root(spark, tmp_path):
    root = str(tmp_path / "empty")
    create_tables(spark, root)
    return root


def _load(spark, root, store, requests):
    df = spark.createDataFrame(requests, SCHEMAS["order_requests"])
    return I.load_batch(spark, root, store, df)


def test_sample_order_into_empty_tables(spark, empty_root, tmp_path):
    store_dir = str(tmp_path / "store")
    load = _load(spark, empty_root, store_dir, [_request(1, SAMPLE_ITEMS)])
    summary = spark.read.parquet(load.writer.folder("load_summaries")).collect()
    assert [(r.order_date, r.customer_name, r.city, r.total_sales, r.total_profit)
            for r in summary] == [(dt.date(2024, 2, 29), "Ada Quill", "Tarn Hollow", 157.5, 15.0)]
    store = OrderStore(spark, empty_root, store_dir)
    dims = {(r.kind, r.name) for r in store.table("dim_names").collect()}
    assert {k for k, _ in dims} == {"market", "country", "state", "city", "segment",
                                    "ship_mode", "category", "sub_category"}
    assert sum(1 for k, _ in dims if k == "category") == 2
    assert store.table("shop_products").count() == 2
    assert store.table("order_products").count() == 3
    assert store.table("order_headers").count() == 1
    assert store.table("shop_customers").count() == 1


def test_loading_twice_and_rejections(spark, empty_root, tmp_path):
    store_dir = str(tmp_path / "store")
    _load(spark, empty_root, store_dir, [_request(1, SAMPLE_ITEMS, order_id="o-1")])
    second = _load(spark, empty_root, store_dir, [
        _request(2, SAMPLE_ITEMS),                                   # new order, new customer
        _request(3, SAMPLE_ITEMS, order_id="o-1"),                   # id already stored
        _request(4, []),                                             # no items
        _request(5, [_item("Furniture", "Table", "Lamp X", qty=-1)]),  # bad quantity
        _request(6, [_item("Furniture", "Table", "Sofa", disc=90.5)]),  # bad discount
        _request(7, [_item("Office", "Desk", "New One"), _item("Home", "Desk", "New One")]),
        _request(8, [_item("Furniture", "Table", "P" * 101)]),        # name too long
        _request(9, [_item("Furniture", "Table", "Ok", qty=0, disc=-5.0),
                     _item("Furniture", "Table", "Ok", qty=0, disc=None)]),
    ])
    reasons = {r.seq: r.reasons for r in second.checked.collect()}
    assert reasons == {2: [], 3: ["order_exists"], 4: ["no_items"], 5: ["quantity"],
                       6: ["discount"], 7: ["product_conflict"], 8: ["too_long"], 9: []}
    store = OrderStore(spark, empty_root, store_dir)
    assert store.table("order_headers").count() == 3
    # Each accepted request without a customer id creates its own customer.
    assert store.table("shop_customers").count() == 3
    names = [r.name for r in store.table("shop_products").collect()]
    assert sorted(names) == ["Leaf rake", "Ok", "Whistling kettle"]
    lines = store.table("order_products").where(
        F.col("product_id") == store.table("shop_products").where("name = 'Ok'")
        .first().id).collect()
    assert sorted(r.discount for r in lines) == [-5.0, 0.0]
    rejected = store.added("rejected_requests").select("seq").collect()
    assert sorted(r.seq for r in rejected) == [3, 4, 5, 6, 7, 8]


def test_known_customer_and_reused_places(spark, empty_root, tmp_path):
    store_dir = str(tmp_path / "store")
    _load(spark, empty_root, store_dir, [_request(1, SAMPLE_ITEMS, customer_id="c-1")])
    _load(spark, empty_root, store_dir, [
        _request(2, [_item("Furniture", "Chairs", "Leaf rake")], customer_id="c-1",
                 name="Other", segment="Consumer", state="Westmark")])
    store = OrderStore(spark, empty_root, store_dir)
    customers = store.table("shop_customers").collect()
    assert [(c.id, c.name) for c in customers] == [("c-1", "Ada Quill")]
    dims = store.table("dim_names")
    assert dims.where("kind = 'segment'").count() == 2
    assert dims.where("kind = 'city'").count() == 1
    assert dims.where("kind = 'state'").count() == 2
    assert dims.where("kind = 'sub_category'").count() == 3
    assert store.table("shop_products").count() == 2


def test_rerun_of_whole_feed_rejects_ids_and_reloads_the_rest(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store_dir = str(tmp_path / "store")
    requests = spark.read.schema(SCHEMAS["order_requests"]).parquet(
        f"{root}/order_requests.parquet")
    first = I.load_batch(spark, root, store_dir, requests)
    second = I.load_batch(spark, root, store_dir, requests)
    acc1 = {r.seq: r.order_id for r in first.accepted.select("seq", "order_id").collect()}
    acc2 = {r.seq for r in second.accepted.select("seq").collect()}
    assert acc2 == {s for s, oid in acc1.items() if oid is None}
    store = OrderStore(spark, root, store_dir)
    ids = store.table("order_headers").groupBy("id").count().where("count > 1").count()
    assert ids == 0


def test_create_tables_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "t")
    create_tables(spark, root)
    create_tables(spark, root)
    for name in ("order_headers", "dim_names"):
        assert spark.read.parquet(f"{root}/{name}.parquet").count() == 0


def test_conflict_candidates_on_odd_item_lists(spark):
    def it(cat, sub, product):
        return (cat, sub, product, 1, 0.0, 1.0, 1.0, 1.0)
    # Made-up item lists for the test.
    lists = [
        [it("A", "x", "P"), it("B", "x", "P"), it("A", "x", "Q"), it("A", "x", "Q")],
        [it("A", "x", "P")],
        [],
        None,
        [it("A", "x", None), it("B", "y", None)],
        [it("A", "x", "R"), it(None, "x", "R"), it("A", "y", "S"), it("A", "y", "S")],
    ]
    rows = [_request(i + 1, items) for i, items in enumerate(lists)]
    df = spark.createDataFrame(rows, SCHEMAS["order_requests"])
    got = {r.seq: sorted(r.c or []) for r in df.select("seq", I._conflict_candidates().alias("c")).collect()}
    assert got == {1: ["P"], 2: [], 3: [], 4: [], 5: [], 6: ["R"]}


def test_long_item_lists_are_sorted_once(spark):
    # Made-up list for the test; sorting it for each of its items would take minutes.
    items = [_item("A", "x", f"P{i}") for i in range(6000)] + [_item("B", "x", "P7")]
    df = spark.createDataFrame([_request(1, items)], SCHEMAS["order_requests"])
    started = time.monotonic()
    assert df.select(I._conflict_candidates().alias("c")).first().c == ["P7"]
    assert time.monotonic() - started < 20


def test_failed_attempt_stays_invisible_and_rerun_loads_once(spark, empty_root, tmp_path):
    store_dir = str(tmp_path / "store")
    store = OrderStore(spark, empty_root, store_dir)
    # A load that died after writing some rows and before recording itself.
    dead = store.begin(1)
    dead.append("order_headers", spark.createDataFrame(
        [("ghost", dt.date(2025, 1, 1), None, "s", "c", "x")], SCHEMAS["order_headers"]))
    assert store.table("order_headers").count() == 0
    assert store.next_batch() == 1
    load = _load(spark, empty_root, store_dir, [_request(1, SAMPLE_ITEMS)])
    assert load.batch == 1
    fresh = OrderStore(spark, empty_root, store_dir)
    ids = [r.id for r in fresh.table("order_headers").collect()]
    assert len(ids) == 1 and ids != ["ghost"]
    assert fresh.is_loaded(1) and fresh.next_batch() == 2
    # The same batch number is never loaded twice by a stream retry.
    assert fresh.table("order_products").count() == len(SAMPLE_ITEMS)


def test_loaded_lookup_ids_equal_surrogate_keys(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    load = I.load_batch(spark, root, str(tmp_path / "store"),
                        spark.read.schema(SCHEMAS["order_requests"]).parquet(
                            f"{root}/order_requests.parquet"), steps=("dimensions",))
    keys = {(r.kind, r.name): r.id for r in I.surrogate_keys(spark, root).collect()}
    rows = load.new_rows.select("kind", "name", "category", "id").collect()
    assert rows
    for r in rows:
        name = f"{r.name}|{r.category}" if r.kind == "sub_category" else r.name
        assert keys[(r.kind, name)] == r.id


def test_orders_without_a_customer_id_stay_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    requests = spark.range(400, numPartitions=4).select(
        F.col("id").alias("seq"), F.lit(None).cast("string").alias("order_id"),
        F.lit(dt.date(2026, 1, 1)).alias("order_date"), F.expr("IF(id % 4 = 0, 'c' || id % 8, NULL)").alias("customer_id"),
        F.lit("Given").alias("customer_name"), F.lit("Here").alias("city"),
        F.expr("array(named_struct('sales', 1.5D, 'profit', CAST(NULL AS DOUBLE)))").alias("items"))
    customers = spark.createDataFrame([("c0", "Stored")], "id string, name string")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = I.order_summaries(requests, customers).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 400
    assert all((r.lines, r.total_sales, r.total_profit) == (1, 1.5, None) for r in rows)
    assert {r.seq for r in rows if r.customer_name == "Stored"} == set(range(0, 400, 8))
    assert len({r.task for r in rows if r.seq % 4}) == 4
