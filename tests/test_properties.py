"""Randomised properties checked against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snowgraph.functions import range_number, round_half_up_ratio
from snowgraph.functions.ranges import DEFAULT_BOUNDS, range_of_value
from snowgraph.operators.graph import pairs_within_groups

SETTINGS = settings(max_examples=15, deadline=None)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**6)),
                min_size=1, max_size=40))
def test_rounding_matches_decimal_arithmetic(spark, rows):
    # Totals in hundredths of a unit, as exact decimals.
    df = spark.createDataFrame([(Decimal(t) / 100, n) for t, n in rows],
                               "t decimal(20,2), n long")
    got = [r.v for r in df.select(round_half_up_ratio(F.col("t"), F.col("n")).alias("v"))
           .collect()]
    want = []
    for t, n in rows:
        if n == 0:
            want.append(None)
            continue
        q = (Decimal(t) / 100 / Decimal(n))
        want.append(float(abs(q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
                    * (1 if q >= 0 else -1))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 40)), max_size=120),
       st.integers(1, 9))
def test_blocked_pairs_match_brute_force(spark, rows, block):
    members = spark.createDataFrame(rows or [(0, 0)], "g long, m long")
    if not rows:
        members = members.limit(0)
    got = {tuple(r) for r in pairs_within_groups(members, "g", "m", block).collect()}
    groups: dict[int, set[int]] = {}
    for g, m in rows:
        groups.setdefault(g, set()).add(m)
    want = {(a, b) for ms in groups.values() for a in ms for b in ms if a < b}
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.dates(dt.date(2015, 1, 1), dt.date(2035, 12, 31))),
                min_size=1, max_size=60))
def test_range_numbers_match_python(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.r for r in df.select(range_number(F.col("d"), DEFAULT_BOUNDS).alias("r"))
           .collect()]
    assert got == [1 if d is None else range_of_value(d, DEFAULT_BOUNDS) for d in days]
