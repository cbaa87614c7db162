"""Order reports against expected-result SQL, at two scales and on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from snowgraph.plans import reports
from snowgraph.sources.tables import OrderTables
from tests.compare import assert_same_rows

CASES = [
    (reports.orders_by_subcategory_country, reports.ORDERS_BY_SUBCATEGORY_COUNTRY_SQL, {}),
    (reports.order_summary, reports.ORDER_SUMMARY_SQL, {}),
    (reports.latest_lines_per_customer, reports.LATEST_LINES_PER_CUSTOMER_SQL, {}),
    (reports.latest_orders_per_customer, reports.LATEST_ORDERS_PER_CUSTOMER_SQL, {}),
    (reports.current_month_orders, reports.CURRENT_MONTH_ORDERS_SQL, {"as_of": "2026-03-15"}),
    (reports.customers_with_orders, reports.CUSTOMERS_WITH_ORDERS_SQL, {}),
    (reports.order_line_facts, reports.ORDER_LINE_FACTS_SQL, {}),
    (reports.monthly_sales_by_market, reports.MONTHLY_SALES_BY_MARKET_SQL, {}),
    (reports.top_products_per_country, reports.TOP_PRODUCTS_PER_COUNTRY_SQL, {}),
    (reports.customer_order_totals, reports.CUSTOMER_ORDER_TOTALS_SQL, {}),
    (reports.shipping_delay_by_mode, reports.SHIPPING_DELAY_BY_MODE_SQL, {}),
    (reports.order_line_margin_by_category, reports.ORDER_LINE_MARGIN_BY_CATEGORY_SQL, {}),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, scale, job, sql, params):
    root = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, root, **params), sql, root)


def test_refresh_equals_full_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    refreshed = reports.refresh_customer_counts(spark, root)
    assert_same_rows(refreshed, reports.CUSTOMERS_WITH_ORDERS_SQL, root)


def test_current_month_default_is_this_month(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = reports.current_month_orders(spark, root).collect()
    today = dt.date.today()
    assert all(r.order_date.year == today.year and r.order_date.month == today.month
               for r in rows)


def test_flagship_sorted_newest_first(spark, data_dir):
    rows = reports.orders_by_subcategory_country(spark, f"{data_dir}/sf0.01").collect()
    assert rows, "the default sub-category and country match some lines"
    dates = [r.order_date for r in rows]
    assert dates == sorted(dates, reverse=True)


def test_latest_lines_order(spark, data_dir):
    rows = reports.latest_lines_per_customer(spark, f"{data_dir}/sf0.01").collect()
    keys = [(r.customer_name, -r.order_date.toordinal()) for r in rows]
    assert keys == sorted(keys)
    assert all(1 <= r.rank <= 2 for r in rows)


def test_monthly_active_customers_close_to_exact(spark, data_dir):
    from pyspark.sql import functions as F
    root = f"{data_dir}/sf0.01"
    approx = {r.month: r.customers for r in
              reports.approx_monthly_active_customers(spark, root).collect()}
    exact = {r.month: r.n for r in
             spark.read.parquet(f"{root}/order_headers.parquet")
             .where("customer_id is not null")
             .groupBy(F.trunc("order_date", "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n + 1


def test_refresh_folds_only_new_headers(spark, data_dir, tmp_path):
    tables = OrderTables.read(spark, f"{data_dir}/sf0.001")
    path, headers = str(tmp_path / "view"), tables.order_headers
    reports.fold_headers(headers.where("order_date < '2024-01-01'"), path)
    for _ in range(2):  # the second run finds nothing new
        counts = {r.customer_id: r.order_count for r in reports.fold_headers(headers, path).collect()}
        assert counts == {r.customer_id: r["count"] for r in headers.groupBy("customer_id").count().collect()}
        assert spark.read.parquet(path).agg({"version": "max"}).first()[0] == 2
