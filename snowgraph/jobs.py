"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from snowgraph.plans import (book_suggestions, campus, demand_forecast, ingest, layout_jobs, load_report,
                             lookup_merge, order_archiving, quality_jobs, reports, sales_analysis, valid_export)

# Batch jobs taking (spark, root, **params).  Streaming jobs take a source folder as
# well and are run from snowgraph.streaming.orders.
JOBS: dict[str, Callable] = {
    fn.__name__: fn for fn in [
        reports.orders_by_subcategory_country, reports.order_summary,
        reports.latest_lines_per_customer, reports.latest_orders_per_customer,
        reports.current_month_orders, reports.customers_with_orders,
        reports.refresh_customer_counts, reports.order_line_facts,
        reports.monthly_sales_by_market, reports.top_products_per_country,
        reports.customer_order_totals, reports.shipping_delay_by_mode,
        reports.approx_monthly_active_customers, reports.order_line_margin_by_category,
        quality_jobs.check_not_null, quality_jobs.check_primary_key,
        quality_jobs.check_foreign_key, quality_jobs.check_predicate,
        quality_jobs.check_unique_product_names, quality_jobs.check_length,
        quality_jobs.check_has_items, quality_jobs.data_quality_report,
        quality_jobs.deduplicate_order_lines, quality_jobs.lookup_name_collisions,
        quality_jobs.customer_segment_drift, quality_jobs.resent_requests,
        quality_jobs.late_requests_by_market,
        layout_jobs.write_clustered_copy, layout_jobs.write_shipped_orders_copy,
        layout_jobs.write_measure_copy, layout_jobs.rewrite_compressed,
        layout_jobs.assign_range_partition, layout_jobs.write_range_partitioned,
        layout_jobs.read_date_range,
        ingest.validate_order_requests, ingest.rejection_counts,
        ingest.explode_request_items, ingest.surrogate_keys, ingest.lookup_dimension_ids,
        ingest.resolve_named_dimensions, ingest.resolve_geography, ingest.resolve_customers,
        ingest.load_product_hierarchy, ingest.load_order_headers, ingest.load_order_lines,
        ingest.ingest_orders, load_report.report_after_load,
        campus.build_campus_graph, campus.subject_average_grades,
        campus.student_average_grades, campus.top_students, campus.lecturer_reach,
        campus.approx_lecturer_reach, campus.approx_book_borrowers,
        campus.enrolment_by_unit, campus.programme_borrowed_books, campus.link_classmates,
        campus.classmate_counts, campus.link_lecturer_authors, campus.lecturer_own_books,
        campus.borrowing_vs_authorship, campus.graph_detach_delete,
        campus.graph_sample_edges, campus.lecturer_workload, campus.book_demand_vs_copies,
        campus.exam_pass_rates, campus.library_loans_by_programme, campus.exam_clashes,
        campus.enrich_campus_graph, campus.graph_match_path, book_suggestions.recommend_books,
        valid_export.export_valid_warehouse, lookup_merge.merge_lookup_spellings,
        order_archiving.archive_old_orders, layout_jobs.write_line_lookup_copy,
        sales_analysis.products_bought_together, sales_analysis.customer_value_scores,
        demand_forecast.forecast_sub_category_demand,
    ]
}
