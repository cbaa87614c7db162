"""Baskets and customer scores against SQL, also with one very popular product."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from snowgraph.operators.cooccurrence import pair_counts
from snowgraph.plans import sales_analysis as s
from snowgraph.sources.tables import OrderTables
from tests.compare import assert_same_rows
from tests.test_plans import _plan


@pytest.mark.parametrize("job,sql", [(s.products_bought_together, s.PRODUCTS_BOUGHT_TOGETHER_SQL),
                                     (s.customer_value_scores, s.CUSTOMER_VALUE_SCORES_SQL)],
                         ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, f"{data_dir}/sf0.01"), sql, f"{data_dir}/sf0.01")
    job(spark, f"{data_dir}/odd").collect()


def test_pairs_with_one_item_in_every_group(spark):
    members = [(g, i) for g in range(60) for i in {0, g % 7, g % 11}]
    df = spark.createDataFrame(members * 2, "basket int, product int")
    got = {(r.a, r.b): r.together for r in pair_counts(df, "basket", "product").collect()}
    want = {}
    for g in range(60):
        items = sorted({0, g % 7, g % 11})
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                want[a, b] = want.get((a, b), 0) + 1
    assert got == want


def test_scores_rank_without_one_task_for_all(spark, data_dir):
    plan = _plan(s.customer_value_scores(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan and "SinglePartition" not in plan
    everyone = spark.range(10).select(F.lit(3).alias("v"))
    assert {r[0] for r in everyone.select(s._fifth(everyone, "v", 10)).collect()} == {1}


def test_pairs_are_ordered_by_text_whatever_the_ids(spark, data_dir):
    ids = ["0a1b2c3d-0000-ffff-8888-0123456789ab", "00", "f", "ffffffff-0000-ffff-8888-0123456789ab"]
    stored = OrderTables.read(spark, f"{data_dir}/sf0.001")
    tables = replace(stored, shop_products=spark.createDataFrame([(i, f"n{i}") for i in ids], "id string, name string"),
                     order_headers=spark.createDataFrame([("o1",)], "id string"),
                     order_products=spark.createDataFrame([("o1", i) for i in ids], "order_id string, product_id string"))
    job = s.products_bought_together(spark, tables)
    got = job.collect()
    assert {(r.product_a, r.product_b) for r in got} == {(a, b) for a in ids for b in ids if a < b}
    assert all((r.name_a, r.name_b, r.orders, r.lift) == (f"n{r.product_a}", f"n{r.product_b}", 1, 1.0) for r in got)
    # Pairs are counted by packed ids.
    assert "binary" in str(spark.read.parquet(*job.inputFiles()[:1]).schema).lower()
