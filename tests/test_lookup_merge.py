"""Merged spellings against SQL, and the laws that the written tables keep."""

from __future__ import annotations

from snowgraph.plans.lookup_merge import LOOKUP_REFERENCES, MERGE_LOOKUP_SPELLINGS_SQL, merge_lookup_spellings
from snowgraph.sources.tables import SCHEMAS, OrderTables, read_table
from tests.compare import assert_same_rows


def test_matches_sql_and_moves_references(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.01", str(tmp_path / "out")
    merged = merge_lookup_spellings(spark, root, out)
    assert_same_rows(merged, MERGE_LOOKUP_SPELLINGS_SQL, root)
    kept = {r.id: r.kept_id for r in merged.collect()}
    assert any(old != new for old, new in kept.items())
    for table, columns in LOOKUP_REFERENCES.items():
        before = {r.id: r for r in read_table(spark, root, table).collect()}
        rows = read_table(spark, f"{out}/tables", table).collect()
        for r in rows:
            for c in columns:
                assert r[c] == kept.get(before[r.id][c], before[r.id][c])
        gone = {i for i in kept if kept[i] != i} if table == "dim_names" else set()
        assert {r.id for r in rows} == before.keys() - gone
    assert merge_lookup_spellings(spark, f"{out}/tables").where("id <> kept_id").count() == 0


def test_families(spark):
    dims = [("3", "city", "Lodz ", None, "1"), ("2", "city", "lodz", "x", "2"), ("1", "city", "L odz", None, None),
            ("5", "city", "Café", None, None), ("4", "city", "CAFÉ", None, None), ("6", "city", "cafe", None, None),
            ("7", "category", "A", None, None), ("8", "category", "a", None, None), ("9", "city", None, None, None),
            ("a", "sub_category", "S", "8", None), ("b", "sub_category", "s", "7", None),
            ("c", "sub_category", "s", None, None), ("d", "sub_category", "S ", None, None),
            ("e", "sub_category", "s", "?", None), ("f", "city", None, None, None)]
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in SCHEMAS}
    tables = OrderTables(*(empty[n] for n in ("order_headers", "order_products", "shop_customers", "shop_products")),
                         spark.createDataFrame(dims, SCHEMAS["dim_names"]))
    got = {r.id: r.kept_id for r in merge_lookup_spellings(spark, tables).collect() if r.id != r.kept_id}
    assert got == {"3": "2", "5": "4", "8": "7", "b": "a", "d": "c"}
