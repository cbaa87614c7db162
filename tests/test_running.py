"""Running totals against a plain pass over the sorted rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snowgraph.operators.running import running_totals


def test_matches_plain_pass(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, 0, 1, 5])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, kind string, n int")
    got = running_totals(df, [F.col("kind").desc_nulls_last(), F.col("id")],
                         {"place": F.lit(1), "before": F.col("n")}).collect()
    want, total = {}, 0
    kinds = {"b": 0, "a": 1, None: 2}
    for place, (i, kind, n) in enumerate(sorted(rows, key=lambda r: (kinds[r[1]], r[0]))):
        want[i] = (kind, n, place, total)
        total += n or 0
    assert {r.id: (r.kind, r.n, r.place, r.before) for r in got} == want


def test_empty_table(spark):
    df = spark.createDataFrame([], "id int")
    assert running_totals(df, [F.col("id")], {"place": F.lit(1)}).collect() == []
