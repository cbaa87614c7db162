"""Layouts keep every row, sort as promised and prune on read."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import glob

import pyarrow.parquet as pq

from snowgraph.functions.ranges import DEFAULT_BOUNDS
from snowgraph.plans import layout_jobs as lj
from snowgraph.sources.layout import assign_range_partition, find_in_cells
from snowgraph.sources.tables import SCHEMAS
from tests.compare import assert_same_rows


def test_clustered_copy_keeps_rows_and_sorts(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    out = str(tmp_path / "clustered")
    back = lj.write_clustered_copy(spark, root, out_dir=out)
    assert_same_rows(back, "SELECT * FROM order_headers", root)
    for folder, key in (("by_date", "order_date"), ("by_customer", "customer_id")):
        files = sorted(glob.glob(f"{out}/{folder}/*.parquet"))
        assert files
        for f in files:
            col = pq.read_table(f).column(key).to_pylist()
            non_null = [v for v in col if v is not None]
            assert non_null == sorted(non_null)
            stats = pq.ParquetFile(f).metadata.row_group(0).column(
                pq.ParquetFile(f).schema_arrow.get_field_index(key)).statistics
            assert stats is not None and stats.has_min_max


def test_shipped_copy(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_same_rows(lj.write_shipped_orders_copy(spark, root),
                     "SELECT id, order_date, ship_date FROM order_headers "
                     "WHERE ship_date IS NOT NULL", root)


def test_measure_copy(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_same_rows(lj.write_measure_copy(spark, root),
                     "SELECT sales, profit, quantity FROM order_products", root)


def test_compressed_copy_is_identical_and_reported(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    out = str(tmp_path / "zstd")
    back = lj.rewrite_compressed(spark, root, out_dir=out)
    assert_same_rows(back, "SELECT * FROM order_products", root)
    report = spark.read.json(f"{out}/report").first()
    assert report.codec == "zstd" and report.source_bytes > 0 and report.rewritten_bytes > 0
    codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression
              for f in glob.glob(f"{out}/data/*.parquet")}
    assert codecs == {"ZSTD"}


def test_range_numbers_at_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.date(2019, 12, 31),), (dt.date(2020, 1, 1),), (dt.date(2025, 10, 12),),
         (dt.date(2031, 1, 1),), (None,)], "order_date date")
    got = [r.range_no for r in assign_range_partition(df, "order_date", DEFAULT_BOUNDS)
           .collect()]
    assert got == [1, 2, 7, 13, 1]


def test_assign_range_partition_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert_same_rows(lj.assign_range_partition(spark, root), lj.ASSIGN_RANGE_PARTITION_SQL,
                     root)


def test_range_partitioned_copy(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    out = str(tmp_path / "ranges")
    back = lj.write_range_partitioned(spark, root, out_dir=out)
    assert_same_rows(back, lj.WRITE_RANGE_PARTITIONED_SQL, root)
    folders = sorted(p.split("range_no=")[1] for p in glob.glob(f"{out}/range_no=*"))
    assert folders and all(1 <= int(f) <= 13 for f in folders)
    for f in glob.glob(f"{out}/range_no=*/*.parquet"):
        t = pq.read_table(f).select(["order_date", "id"]).to_pylist()
        keys = [(r["order_date"], r["id"]) for r in t]
        assert keys == sorted(keys)


def test_read_date_range_prunes(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    df = lj.read_date_range(spark, root, out_dir=str(tmp_path / "r"))
    assert_same_rows(df, lj.READ_DATE_RANGE_SQL, root)
    again = lj.read_date_range(spark, root, copy_dir=str(tmp_path / "r"))
    assert sorted(map(str, again.collect())) == sorted(map(str, df.collect()))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    plan = buffer.getvalue()
    assert "PartitionFilters: [isnotnull(range_no" in plan
    assert "range_no#" in plan and "<= 6" in plan


def files_read(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.metrics().get("numFiles").get().value()


def test_lines_are_found_by_product_and_by_order(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.01", str(tmp_path / "lines")
    assert_same_rows(lj.write_line_lookup_copy(spark, root, out), lj.WRITE_LINE_LOOKUP_COPY_SQL, root)
    schema, n_files = SCHEMAS["order_products"], len(glob.glob(f"{out}/*/*/*.parquet"))
    line = spark.read.parquet(f"{root}/order_products.parquet").first()
    for column in ("product_id", "order_id"):
        found = find_in_cells(spark, out, schema, column, line[column])
        assert_same_rows(found, f"SELECT * FROM order_products WHERE {column} = '{line[column]}'", root)
        assert files_read(found) <= n_files / 4
    lj.write_line_lookup_copy(spark, f"{data_dir}/odd").collect()
