"""The export against the checks it must pass, and against SQL that follows the references."""

from __future__ import annotations

import datetime as dt

import pytest

from snowgraph.plans import quality_jobs as q
from snowgraph.plans.valid_export import EXPORT_VALID_WAREHOUSE_SQL, export_valid_warehouse
from snowgraph.sources.tables import SCHEMAS, STORED_ORDER_TABLES, OrderTables, read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_is_valid_and_complete(spark, data_dir, tmp_path, scale):
    root, out = f"{data_dir}/{scale}", str(tmp_path / "out")
    removed = export_valid_warehouse(spark, root, out)
    if scale == "sf0.01":
        assert_same_rows(removed, EXPORT_VALID_WAREHOUSE_SQL, root)
    for check in (q.check_not_null, q.check_foreign_key, q.check_predicate, q.check_length,
                  q.check_primary_key, q.check_unique_product_names):
        assert check(spark, f"{out}/tables").count() == 0, check.__name__
    listed = {(r.table_name, r.row_id) for r in removed.collect()}
    for table in STORED_ORDER_TABLES:
        ids = lambda folder: {r.id for r in read_table(spark, folder, table).select("id").collect()}
        gone = {i for t, i in listed if t == table}
        assert ids(f"{out}/tables") | gone == ids(root) and not ids(f"{out}/tables") & gone
    assert export_valid_warehouse(spark, f"{out}/tables").count() == 0


def test_removal_follows_references(spark, tmp_path):
    make = spark.createDataFrame
    dims = [("m", "market", "M", None, None), ("c", "country", "C", "m", None), ("c2", "country", "D", "?", None),
            ("s", "state", "S", "c", None), ("s2", "state", "S", "c2", None), ("t", "city", "T", "s", None),
            ("t2", "city", "U", "s2", None), ("g", "segment", "G", None, None), ("h", "ship_mode", "H", None, None),
            ("k", "category", "K", None, None), ("u", "sub_category", "U", "k", None)]
    table = lambda name, rows: make(rows, SCHEMAS[name])
    day = dt.date(2024, 1, 1)
    tables = OrderTables(
        order_headers=table("order_headers", [("o1", day, None, "h", "a", "t"), ("o2", day, None, "h", "a", "t2")]),
        order_products=table("order_products", [("l1", "o1", "p2", 1, 1.0, 0.0, 1.0, 1.0)] * 2 + [
            ("l2", "o2", "p1", 1, 1.0, 0.0, 1.0, 1.0), ("l3", "o1", "p1", 1, 1.0, 95.0, 1.0, 1.0)]),
        shop_customers=table("shop_customers", [("a", "A", "g")]),
        shop_products=table("shop_products", [("p1", "P", "u"), ("p2", "P", "u")]),
        dim_names=table("dim_names", dims))
    got = {tuple(r) for r in export_valid_warehouse(spark, tables, str(tmp_path / "out")).collect()}
    assert got == {("dim_names", "c2", True), ("dim_names", "s2", False), ("dim_names", "t2", False),
                   ("order_headers", "o2", False), ("order_products", "l2", False),
                   ("order_products", "l3", True), ("shop_products", "p2", True)}
    lines = read_table(spark, str(tmp_path / "out" / "tables"), "order_products").collect()
    assert [(r.id, r.product_id) for r in lines] == [("l1", "p1")]
