"""Scalar helpers: keys, rounding, ranges, dates, truncation, picks, draws, lookups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snowgraph.functions import (day_add, list_pick, packed_id, round_half_up_ratio, seeded_uniform,
                                 surrogate_key, to_integer, unpacked_id)
from snowgraph.operators.relational import lookup_scalar


def test_round_half_up_is_exact(spark):
    rows = [(1.005, 1), (4.015, 1), (-2.345, 1), (10.0, 3), (7.0, 0), (2.5, 2)]
    df = spark.createDataFrame(rows, "s double, n long")
    got = [r.v for r in df.select(round_half_up_ratio(F.col("s").cast("decimal(20,6)"),
                                                      F.col("n")).alias("v")).collect()]
    assert got == [1.01, 4.02, -2.35, 3.33, None, 1.25]


def test_surrogate_key_is_repeatable_and_null_safe(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "name string")
    keys = [r.k for r in df.select(surrogate_key("city", F.col("name")).alias("k")).collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2] and keys[3] is None
    assert len(keys[0]) == 36 and keys[0].count("-") == 4


def test_packed_ids_keep_every_text(spark):
    uuid = "0a1b2c3d-0000-ffff-8888-0123456789ab"
    texts = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "", "c1", "sixteen letters!", "żółć", None]
    packed = packed_id(F.col("id"))
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select(packed.alias("p"), unpacked_id(packed).alias("id")).collect()
    assert [r.id for r in rows] == texts
    assert len({r.p and bytes(r.p) for r in rows}) == len(texts) and len(rows[0].p) == 16


def test_day_add_and_to_integer(spark):
    df = spark.createDataFrame([("2025-06-01", 2.9), ("2025-12-31", -2.9), ("junk", None)],
                               "d string, x double")
    rows = df.select(day_add(F.col("d"), 30).alias("d"), to_integer(F.col("x")).alias("i")) \
        .collect()
    assert [r.d for r in rows] == [dt.date(2025, 7, 1), dt.date(2026, 1, 30), None]
    assert [r.i for r in rows] == [2, -2, None]


def test_list_pick(spark):
    grades = [2.0, 3.0, 3.5, 4.0, 4.5, 5.0]
    df = spark.range(8).select(list_pick(grades, F.col("id")).alias("g"))
    assert [r.g for r in df.collect()] == grades + [None, None]


def test_seeded_uniform_is_repeatable_and_spread(spark):
    df = spark.range(20000)
    u1 = [r.u for r in df.select(seeded_uniform(1, F.col("id")).alias("u")).collect()]
    u1b = [r.u for r in df.repartition(7).orderBy("id")
           .select(seeded_uniform(1, F.col("id")).alias("u")).collect()]
    u2 = [r.u for r in df.select(seeded_uniform(2, F.col("id")).alias("u")).collect()]
    assert u1 == u1b and u1 != u2
    assert all(0 <= u < 1 for u in u1)
    assert abs(sum(u1) / len(u1) - 0.5) < 0.01
    assert abs(sum(u < 0.3 for u in u1) / len(u1) - 0.3) < 0.02


def test_lookup_scalar(spark):
    lookups = spark.createDataFrame([("1", "Ground"), ("2", "Air"), ("3", "Air")],
                                    "id string, name string")
    df = spark.createDataFrame([("Ground",), ("Sea",)], "ship_mode string")
    got = {r.ship_mode: r.id for r in lookup_scalar(df, lookups, "ship_mode").collect()}
    assert got == {"Ground": "1", "Sea": None}
    bad = spark.createDataFrame([("Air",)], "ship_mode string")
    with pytest.raises(Exception, match="ambiguous"):
        lookup_scalar(bad, lookups, "ship_mode").collect()
