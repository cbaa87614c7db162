"""Reports over stored orders together with loaded ones."""

from __future__ import annotations

from collections import defaultdict

from snowgraph.plans import load_report, reports
from snowgraph.sources.store import OrderStore


def test_reports_see_loaded_orders(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "store")
    got = load_report.report_after_load(spark, root, folder).collect()
    store = OrderStore(spark, root, folder)
    new_lines = {r.id for r in store.added("order_products").collect()}
    new_orders = {r.id for r in store.added("order_headers").collect()}
    assert new_lines and new_orders

    want = defaultdict(lambda: [0, 0, 0.0])
    for r in reports.order_line_facts(spark, store.tables()).collect():
        group = want[r.country, r.category, r.sub_category]
        group[0] += 1
        group[1] += r.line_id in new_lines
        group[2] += r.sales or 0
    assert sum(r.new_lines for r in got) == len(new_lines)
    assert {(r.country, r.category, r.sub_category): (r.lines, r.new_lines, round(r.sales or 0, 3))
            for r in got} == {k: (a, b, round(c, 3)) for k, (a, b, c) in want.items()}

    assert new_orders & {r.order_id for r in reports.order_summary(spark, store.tables()).collect()}
    counts = {r.customer_id: r.order_count for r in reports.customers_with_orders(spark, store.tables()).collect()}
    files = lambda: set((tmp_path / "store" / "customer_counts").glob("*.parquet"))
    before = files()
    kept = {r.customer_id: r.order_count for r in load_report.fold_loads(store, f"{folder}/customer_counts").collect()}
    # Orders of customers without a stored row are counted, but not listed in the report.
    assert counts.items() <= kept.items() and sum(kept.values()) == store.tables().order_headers.count()
    assert files() == before
