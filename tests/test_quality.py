"""Data-quality checks against expected-result SQL and on hand-made rows."""

from __future__ import annotations

import pytest

from snowgraph.plans import quality_jobs as q
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (q.check_not_null, q.CHECK_NOT_NULL_SQL),
    (q.check_primary_key, q.CHECK_PRIMARY_KEY_SQL),
    (q.check_foreign_key, q.CHECK_FOREIGN_KEY_SQL),
    (q.check_predicate, q.CHECK_PREDICATE_SQL),
    (q.check_unique_product_names, q.CHECK_UNIQUE_PRODUCT_NAMES_SQL),
    (q.check_length, q.CHECK_LENGTH_SQL),
    (q.check_has_items, q.CHECK_HAS_ITEMS_SQL),
    (q.deduplicate_order_lines, q.DEDUPLICATE_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, root), sql, root)


def test_report_counts_each_check(spark, data_dir):
    root = f"{data_dir}/odd"
    report = {(r.check_name, r.table_name): r.violations
              for r in q.data_quality_report(spark, root).collect()}
    _, fk = duckdb_rows(q.CHECK_FOREIGN_KEY_SQL, root)
    expected_fk = {}
    for rel, _, _ in fk:
        table = rel.split(".")[0]
        expected_fk[table] = expected_fk.get(table, 0) + 1
    for table, n in expected_fk.items():
        assert report[("check_foreign_key", table)] == n
    _, dup = duckdb_rows(q.CHECK_UNIQUE_PRODUCT_NAMES_SQL, root)
    assert report.get(("check_unique_product_names", "shop_products"), 0) == len(dup)
    _, items = duckdb_rows(q.CHECK_HAS_ITEMS_SQL, root)
    assert report.get(("check_has_items", "order_headers"), 0) == len(items)
    assert all(v > 0 for v in report.values())


def test_planted_violations(spark):
    from pyspark.sql import functions as F
    from snowgraph.operators.quality import (length_violations, null_violations,
                                             predicate_violations)
    rows = [("a", 1, 5.0, "x" * 100), ("b", -1, 90.5, "y" * 101), ("b", -1, 90.5, "y" * 101),
            (None, None, None, None), ("c", 0, -5.0, "é" * 50)]
    df = spark.createDataFrame(rows, "id string, quantity int, discount double, name string")
    nulls = {tuple(r) for r in null_violations(df, "t", {"id": None, "quantity": None}).collect()}
    assert nulls == {("t", "id", None), ("t", "quantity", None)}
    rules = {"quantity_nonnegative": ("quantity", F.col("quantity") >= 0),
             "discount_max_90": ("discount", F.col("discount") <= 90)}
    preds = {tuple(r) for r in predicate_violations(df, rules).collect()}
    assert preds == {("b", "quantity_nonnegative", -1.0), ("b", "discount_max_90", 90.5)}
    lengths = {tuple(r) for r in length_violations(df, "t", {"name": 100}).collect()}
    assert lengths == {("t", "name", "b", 101)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (q.lookup_name_collisions, q.LOOKUP_NAME_COLLISIONS_SQL),
    (q.customer_segment_drift, q.CUSTOMER_SEGMENT_DRIFT_SQL),
    (q.late_requests_by_market, q.LATE_REQUESTS_BY_MARKET_SQL),
    (q.resent_requests, q.RESENT_REQUESTS_SQL),
], ids=["lookup_name_collisions", "customer_segment_drift", "late_requests_by_market",
        "resent_requests"])
def test_added_checks_match_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, root), sql, root)


def test_resent_requests(spark, data_dir):
    from pyspark.sql import functions as F
    root = f"{data_dir}/sf0.01"
    rows = q.resent_requests(spark, root).collect()
    assert rows and all(r.seq > r.first_seq and r.hours_later >= 0 for r in rows)
    requests = spark.read.parquet(f"{root}/order_requests.parquet")
    content = [c for c in requests.columns if c not in ("seq", "received_at")]
    by_seq = {r.seq: r for r in requests.collect()}
    for r in rows[:50]:
        a, b = by_seq[r.first_seq], by_seq[r.seq]
        assert all(a[c] == b[c] for c in content)
    # Brute force: every request whose content appeared at a lower seq is listed once.
    seen, want = {}, set()
    for s in sorted(by_seq):
        key = repr([by_seq[s][c] for c in content])
        if key in seen:
            want.add((seen[key], s))
        else:
            seen[key] = s
    assert {(r.first_seq, r.seq) for r in rows} == want
    _ = F


def test_late_requests_do_not_depend_on_session_time_zone(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far_east = sorted(map(tuple, q.late_requests_by_market(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted(map(tuple, q.late_requests_by_market(spark, root).collect()))
    assert far_east == utc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same_rows(q.data_quality_report(spark, root), q.DATA_QUALITY_REPORT_SQL, root)
