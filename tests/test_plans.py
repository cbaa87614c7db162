"""Plan properties: no cross products, pushed filters, partial limits, and results that
do not depend on the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io

import pytest

from snowgraph.plans import campus, ingest, quality_jobs, reports

LAZY_JOBS = [
    reports.orders_by_subcategory_country, reports.order_summary,
    reports.latest_lines_per_customer, reports.latest_orders_per_customer,
    reports.customers_with_orders, reports.order_line_facts,
    reports.monthly_sales_by_market, reports.top_products_per_country,
    reports.customer_order_totals, reports.shipping_delay_by_mode,
    reports.approx_monthly_active_customers, reports.order_line_margin_by_category,
    quality_jobs.check_not_null, quality_jobs.check_primary_key,
    quality_jobs.check_foreign_key, quality_jobs.check_predicate,
    quality_jobs.check_unique_product_names, quality_jobs.check_length,
    quality_jobs.check_has_items, quality_jobs.lookup_name_collisions,
    quality_jobs.customer_segment_drift,
    campus.subject_average_grades, campus.top_students, campus.lecturer_reach,
    campus.approx_lecturer_reach, campus.approx_book_borrowers, campus.enrolment_by_unit,
    campus.programme_borrowed_books, campus.classmate_counts, campus.lecturer_own_books,
    campus.borrowing_vs_authorship,
    ingest.checked_requests, ingest.rejection_counts, ingest.explode_request_items,
    ingest.surrogate_keys, ingest.lookup_dimension_ids,
]


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    buffer = io.StringIO()
    try:
        with contextlib.redirect_stdout(buffer):
            df.explain()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    return buffer.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_cross_products(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_flagship_pushes_filters_into_scans(spark, data_dir):
    plan = _plan(reports.orders_by_subcategory_country(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Chairs)" in plan
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Valdoria)" in plan
    # The line scan reads only the columns the report needs.
    assert "ReadSchema: struct<id:string,order_id:string,product_id:string,quantity:int," \
           "sales:double,profit:double>" in plan


def test_line_facts_move_packed_ids_and_meet_orders_last(spark, data_dir):
    plan = _plan(reports.order_line_facts(spark, f"{data_dir}/sf0.01"))
    assert "unhex" in plan
    lines, headers, products = (plan.index(f"{t}.parquet") for t in ("order_products", "order_headers", "shop_products"))
    assert lines < products < headers


def test_current_month_date_filter_reaches_scan(spark, data_dir):
    plan = _plan(reports.current_month_orders(spark, f"{data_dir}/sf0.01", as_of="2026-03-15"))
    assert "GreaterThanOrEqual(order_date,2026-03-01)" in plan
    assert "LessThan(order_date,2026-04-01)" in plan


def test_top_n_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(reports.latest_lines_per_customer(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [reports.order_summary, reports.top_products_per_country,
                                 reports.monthly_sales_by_market, campus.lecturer_reach,
                                 campus.classmate_counts, ingest.checked_requests],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, data_dir, job):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(repr, job(spark, root).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(repr, job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_validation_reads_the_requests_twice_at_most(spark, data_dir):
    plan = _plan(ingest.checked_requests(spark, f"{data_dir}/sf0.001"))
    assert plan.count("order_requests.parquet") <= 2
