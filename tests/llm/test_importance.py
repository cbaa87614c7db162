"""Resampling against a plain computation, and checksums against zlib."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from snowgraph.llm import importance

SCHEMA = "doc_id long, text string, score string, doc int"


def test_checksums_of_any_length():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000, np.uint8)
    starts = rng.integers(0, 4000, 400)
    ends = starts + np.concatenate([rng.integers(1, 70, 300), rng.integers(60, 1000, 96), [64, 65, 128, 129]])
    got = importance.crc32_of_spans(data, starts, ends)
    assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert len(importance.crc32_of_spans(data, starts[:0], ends[:0])) == 0


def plain(rows, target, longest, buckets, least_words=20):
    def features(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    s = Counter(b for _, text, *_ in rows for b in features(text)[1])
    t = Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out, able = {}, []
    for key, text, *_ in rows:
        n, found = features(text)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = (n, len(found), weight, score, None)
        if n >= least_words:
            able.append((-score, key))
    for rank, (_, key) in enumerate(sorted(able)[:len(able) // 10], 1):
        out[key] = (*out[key][:4], rank)
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_plain_computation(spark, longest):
    rng = random.Random(4)
    words = ["Apple", "tree", "x1", "Ünder", "漢字" * 40, "don't", "a_b", "z" * 200, "é", "über-Alles", "STRASSE"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(60))), "x", 1) for i in range(300)]
    rows += [(None, "lone", "x", 1), (900, None, None, None), (901, "", "x", 1), (902, "tree " * 30_000, "x", 1)]
    target = ["apple tree x1", "漢字 apple apple", None]
    got = importance.resample(spark.createDataFrame(rows, SCHEMA).repartition(3),
                              spark.createDataFrame([(t,) for t in target], "text string"),
                              longest=longest, buckets=97).collect()
    assert len(got) == len(rows) and all(r.doc in (1, None) for r in got)
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r.rank) for r in got} == plain(
        rows, [t or "" for t in target], longest, 97)


def test_empty_and_repeated_rows(spark):
    target = spark.createDataFrame([("apple",)], "text string")
    assert importance.resample(spark.createDataFrame([], SCHEMA), target).count() == 0
    same = spark.createDataFrame([(1, "apple " * 20, "x", 1)] * 20, SCHEMA)
    got = importance.resample(same, target.limit(0)).collect()
    assert len({r.score for r in got}) == 1
    assert sorted(r.rank for r in got if r.rank) == [1, 2]
