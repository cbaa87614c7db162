"""Archiving keeps every row in one place, also when a move stops half-way."""

from __future__ import annotations

from collections import Counter

import pytest

from snowgraph.plans.order_archiving import ARCHIVE_OLD_ORDERS_SQL, archive_old_orders
from snowgraph.sources.order_archive import TABLES, OrderArchive
from snowgraph.sources.tables import read_table
from tests.compare import assert_same_rows


def rows_of(df, table, spark, root):
    return Counter(map(tuple, df.select(read_table(spark, root, table).columns).collect()))


def assert_complete(spark, root, folder):
    archive = OrderArchive(spark, root, folder)
    for table in TABLES:
        live, old = (rows_of(df, table, spark, root) for df in (archive.live(table), archive.archived(table)))
        assert live + old == rows_of(read_table(spark, root, table), table, spark, root)
        assert not live & old


def test_moves_years_once(spark, data_dir, tmp_path, monkeypatch):
    root, folder = f"{data_dir}/sf0.01", str(tmp_path / "store")
    with monkeypatch.context() as broken:
        broken.setattr(OrderArchive, "_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive_old_orders(spark, root, store_dir=folder)
    assert_complete(spark, root, folder)
    assert_same_rows(archive_old_orders(spark, root, store_dir=folder), ARCHIVE_OLD_ORDERS_SQL, root)
    archive_old_orders(spark, root, store_dir=folder)
    assert len(OrderArchive(spark, root, folder).moves()) == 1
    later = archive_old_orders(spark, root, "2023-01-01", folder)
    assert_same_rows(later, ARCHIVE_OLD_ORDERS_SQL.replace("2021-01-01", "2023-01-01"), root)
    assert_complete(spark, root, folder)


def test_odd_rows_and_dates(spark, data_dir, tmp_path):
    archive_old_orders(spark, f"{data_dir}/odd", store_dir=str(tmp_path / "odd")).collect()
    assert_complete(spark, f"{data_dir}/odd", str(tmp_path / "odd"))
    with pytest.raises(ValueError):
        archive_old_orders(spark, f"{data_dir}/odd", "2021-05-01")
