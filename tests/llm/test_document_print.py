"""Anchors against plain Python, and likeness of edited and unrelated texts."""

from __future__ import annotations

import random

import numpy as np

from snowgraph.llm import document_print as dp


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghié", k=rng.randrange(2, 9))) for _ in range(words))


def test_anchors_are_closed_syncmers():
    data = prose(random.Random(1), 300).encode()
    value = lambda i: int(dp._mixed(np.frombuffer(data[i:i + dp.INNER], "<u8"))[0])
    expected = []
    for i in range(len(data) - dp.KMER + 1):
        inner = [value(j) for j in range(i, i + dp.KMER - dp.INNER + 1)]
        if min(inner) in (inner[0], inner[-1]):
            expected.append(i)
    assert dp.anchors(data)[0].tolist() == expected


def test_blocks_change_nothing(monkeypatch):
    text = prose(random.Random(2), 3000)
    whole = dp.fingerprint(text)
    monkeypatch.setattr(dp, "BLOCK", 701)
    assert dp.fingerprint(text) == whole


def test_texts_hashed_together_keep_their_fingerprints():
    rng = random.Random(4)
    texts = [prose(rng, rng.choice((0, 1, 2, 5, 40, 400, 4000))) for _ in range(200)]
    texts += ["", None, "a", "same " * 30, "same " * 30, "é" * 10, "x" * dp.KMER]
    assert dp.fingerprints(texts) == [dp.fingerprint(t) for t in texts]


def test_likeness():
    rng = random.Random(3)
    near, far = [], []
    for _ in range(60):
        text, other = prose(rng, 300), prose(rng, 300)
        cut = len(text) * 3 // 4
        near.append(dp.likeness(dp.fingerprint(text), dp.fingerprint(text[:cut] + other[:100])))
        far.append(dp.likeness(dp.fingerprint(text), dp.fingerprint(other)))
    assert min(near) > 0.35 and sum(near) / 60 > 0.6 and max(far) < 0.1
    half = prose(rng, 400), prose(rng, 400)
    swapped = dp.likeness(dp.fingerprint(" ".join(half)), dp.fingerprint(" ".join(half[::-1])))
    assert 0.3 < swapped < 0.8  # the same anchors in another order


def test_odd_rows(spark):
    rows = [(1, "same text", 5), (2, "same text", 5), (3, None, 5), (4, "", None), (5, "x" * 3_000_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    got = {r.doc_id: r["print"] for r in dp.with_fingerprints(docs, {"text": "print"}).collect()}
    assert got[1] == got[2] and len(got[1]) == dp.DIGITS and got[3] == got[4] == ""
    assert dp.likeness("", "") == 1 and dp.likeness("", got[1]) == 0 and len(got[5]) == dp.DIGITS
    assert dp.with_fingerprints(docs.limit(0), {"text": "print"}).count() == 0
