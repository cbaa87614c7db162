"""The classifier against truths that the test knows, with made-up abusive words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from snowgraph.llm import quality

SCHEMA = "doc_id long, text string, junk string, doc string"


def made(rng: random.Random) -> tuple[str, str]:
    kind = rng.choice(["good"] * 8 + ["symbols", "shouting", "abuse"])
    words = [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else
             "".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(3, 9))) for _ in range(120)]
    if kind == "symbols":
        words = [w + rng.choice(["***", "$$", "&&&"]) for w in words]
    elif kind == "shouting":
        words = [w.upper() + "!!" for w in words]
    elif kind == "abuse":
        words[20:90:30] = rng.sample(["idiot", "stupid", "pathetic", "loser"], 3)
    return kind, " ".join(words)


@pytest.mark.parametrize("partitions", [1, 8])
def test_held_out_accuracy(spark, partitions):
    rng = random.Random(5)
    truth, texts = zip(*(made(rng) for _ in range(900)))
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [
        (None, None, None, None), (901, "", "x", "y"), (902, "word " * 50_000, "x", "y"), (0, texts[0], "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    # A third of the rows trains the scorer; all of them are judged.
    scored = quality.score(docs, training_rows=300).collect()
    assert len(scored) == len(rows) and scored[0].asDict().keys() == {"doc_id", "text", "doc", "junk", "abuse"}
    kept = {r.doc_id for r in scored if max(r.junk, r.abuse) < quality.THRESHOLD}
    right = Counter(kind for i, kind in enumerate(truth) if (i in kept) == (kind == "good"))
    for kind, n in Counter(truth).items():
        assert right[kind] >= 0.9 * n, kind
    assert {None, 901} <= kept


def test_learns_from_labels(spark):
    """Words of a made-up stem are abuse that no heuristic knows; half the rows are labelled."""
    rng = random.Random(6)
    rows = []
    for i in range(800):
        words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(3, 9))) for _ in range(100)]
        if i % 8 < 2:
            words[10:90:10] = ["krumpel" + "".join(rng.choices("abcde", k=3)) for _ in range(8)]
        rows.append((i, " ".join(words), None, None))
    labels = spark.createDataFrame(
        [(i, None if i % 3 else 0, int(i % 8 < 2)) for i in (*range(0, 800, 2), 0, 5000)] + [(None, 1, 1)],
        "doc_id long, junk int, abuse int")
    scored = quality.score(spark.createDataFrame(rows, SCHEMA), labels).collect()
    held_out = [(r.abuse >= 0.5, r.doc_id % 8 < 2) for r in scored if r.doc_id % 2]
    assert len(held_out) == 400 and sum(a == b for a, b in held_out) >= 390


def test_estimates_accuracies():
    rng = np.random.default_rng(1)
    faulty = rng.random(30_000) < 0.2
    chances = [(0.99, 0.9), (0.98, 0.7), (0.97, 0.8), (0.99, 0.6)]  # right on sound, on faulty
    votes = np.array([np.where(faulty, rng.random(30_000) < bad, rng.random(30_000) > good)
                      for good, bad in chances]).T
    counts = Counter("".join("01"[v] for v in row) for row in votes.astype(int))
    found = quality.estimate(counts, usual=((1e-3, 1e-4), (1e-4, 1e-4)))[1]
    assert np.abs(found - np.array(chances)).max() < 0.08


def test_empty_table(spark):
    assert quality.keep_good(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_python_worker_per_task_reads_the_sample(spark):
    """Votes and features of a text come from the same Python function."""
    rows = spark.createDataFrame([("the old mill by the river", None, 1.0), ("idiot " * 5, 0.0, None), (None, None, None)],
                                 "text string, junk double, abuse double")
    found = quality.with_features(rows)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    for row, read in zip(rows.collect(), found.collect()):
        votes = [vote(row.text or "") for vote in quality.FAULTS.values()]
        assert (read.votes, set(read.b), read.junk, read.abuse) == (
            votes, set(quality.features(row.text or "", votes)), row.junk, row.abuse)
