"""The mix against its targets, computed by hand, and against a plain queue."""

from __future__ import annotations

import random
from collections import defaultdict

from snowgraph.llm import mixing

SCHEMA = "doc_id long, source string, size long, target string"


def plain_targets(sizes, weights, budget, repeats):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, still = {}, set(names)
    while True:
        left = budget - sum(target.values())
        level = left / sum(weight[s] for s in still) if still else 0
        full = {s for s in still if level * weight[s] >= repeats * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in still}
        target |= {s: repeats * sizes[s] for s in full}
        still -= full


def test_takes_near_targets(spark):
    rng = random.Random(2)
    # A third of the rows has one source, two sources are small, and one has no name.
    names = ["a"] * 400 + [rng.choice(["b", "c", None]) for _ in range(800)] + ["d"] * 3 + ["e"]
    rows = [(i, s, rng.choice([0, 1, 5, 40]), "x") for i, s in enumerate(names)] + [(5000, "e", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size or 0
        taken[r.source] += (r.size or 0) * len(r.finish_times)
        assert len(r.finish_times) <= 3
    total = sum(sizes.values())
    want = plain_targets(sizes, (1, 2, 3), total, 3)
    assert {r.source for r in got if abs(r.target - want[r.source]) > 1e-6} == set()
    assert all(r.source_size == sizes[r.source] for r in got)
    assert all(abs(taken[s] - want[s]) <= 80 for s in sizes)
    assert total - 40 <= sum(taken.values()) <= total
    again = mixing.mix(docs.repartition(2)).collect()
    assert {r.doc_id: r.finish_times for r in again} == {r.doc_id: r.finish_times for r in got}


def test_written_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 1 + i % 7, "x") for i in range(300)], SCHEMA)
    mixed = mixing.mix(docs, weights=(1, 3), share=0.5)
    mixing.write_mix(mixed, str(tmp_path / "mix"))
    rows = [r for f in sorted((tmp_path / "mix").glob("*.parquet"))
            for r in spark.read.parquet(str(f)).collect()]
    times = [r.finish_time for r in rows]
    assert times == sorted(times)
    assert sorted(times) == sorted(t for r in mixed.collect() for t in r.finish_times)
    half = sum(r.size for r in rows[:len(rows) // 2])
    late = sum(r.size for r in rows[:len(rows) // 2] if r.source == "b")
    assert abs(late / half - 0.75) < 0.05


def test_odd_rows(spark):
    same = [(1, "a", 5, "x")] * 3 + [(None, "a", 5, "x"), (None, None, None, None)]
    got = mixing.mix(spark.createDataFrame(same, SCHEMA)).collect()
    assert len(got) == 5 and len({str(r.finish_times[:1]) for r in got if r.doc_id}) <= 3
    for rows in ([], [(1, None, 0, None)], [(1, "a", None, "x")]):
        empty = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
        assert [r.finish_times for r in empty] == [[]] * len(rows)


def test_counts_words(spark):
    docs = spark.createDataFrame([(" a\tb\x0bc\n\nd ",), ("",), (None,), (" x",), ("w " * 9,)], "text string")
    assert [r.n for r in docs.select(mixing.count_words("text").alias("n")).collect()] == [4, 0, 0, 1, 9]
