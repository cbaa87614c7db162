"""The forecast beats last year's months and sees nothing after its start."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from snowgraph.plans.demand_forecast import forecast_sub_category_demand
from snowgraph.sources.tables import OrderTables
from tests.compare import duckdb_rows

UNITS = """
SELECT p.sub_category_id, CAST(date_trunc('month', h.order_date) AS DATE), SUM(l.quantity)
FROM (SELECT DISTINCT id, order_id, product_id, quantity FROM order_products) l
JOIN order_headers h ON h.id = l.order_id JOIN shop_products p ON p.id = l.product_id GROUP BY 1, 2
"""


@pytest.mark.parametrize("start", ["2025-01-01", "2026-01-01"])
def test_beats_last_year(spark, data_dir, start):
    root = f"{data_dir}/sf0.01"
    units = {(sub, month): int(n) for sub, month, n in duckdb_rows(UNITS, root)[1]}
    rows = forecast_sub_category_demand(spark, root, start).collect()
    groups = {sub for sub, month in units if str(month) < start}
    assert len(rows) == len({(r.sub_category_id, r.month) for r in rows}) == 12 * len(groups)
    assert all(r.sold == units.get((r.sub_category_id, r.month), 0) for r in rows)
    assert all(math.isfinite(r.forecast) for r in rows)
    last = lambda r: units.get((r.sub_category_id, r.month.replace(year=r.month.year - 1)), 0)
    assert sum(abs(r.forecast - r.sold) for r in rows) < sum(abs(last(r) - r.sold) for r in rows)


def test_later_orders_change_no_forecast(spark, data_dir):
    tables = OrderTables.read(spark, f"{data_dir}/odd")
    past = replace(tables, order_headers=tables.order_headers.where(F.col("order_date") < "2025-01-01"))
    forecasts = lambda t: {(r.sub_category_id, r.month): r.forecast
                           for r in forecast_sub_category_demand(spark, t, "2025-01-01").collect()}
    assert forecasts(past) == forecasts(tables) != {}
