"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from snowgraph.llm import collocations as C

SCHEMA = "phrase string, lang string, text string, count int"


def plain_counts(rows, longest):
    found, total = Counter(), Counter()
    for _, lang, text, _ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i:i + n]))
                         for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return found, total


def plain(rows, longest, threshold, top):
    found, total = plain_counts(rows, longest)
    frequent = {k: a for k, a in found.items() if a >= threshold and len(k[1]) > 1}
    held = {}
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                key = lang, words[i:i + n]
                held[key] = max(held.get(key, 0), a)
    out = {}
    for (lang, words), a in frequent.items():
        if held.get((lang, words), 0) >= a:
            continue
        cuts = [(1000 * a * total[lang] // (found[lang, words[:k]] * found[lang, words[k:]]), k,
                 found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, all_ in out.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(all_)[:top], 1)}


def made_rows(rng):
    words = ["the", "New", "york", "Über", "é", "a.b", "fox", "漢字", "x" * 90, "it's"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"])
                     for _ in range(rng.randrange(80))) + "new york city hall" for _ in range(300)]
    return ([("x", rng.choice(["en", "de", None]), t, 1) for t in texts]
            + [("x", "en", None, 1), (None, "fr", "", None), ("x", "de", "fox fox " * 9000, 1)])


def test_matches_plain_count(spark):
    rows = made_rows(random.Random(6))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = plain(rows, 5, 20, 50)
    assert len(want) > 100
    # Few counters: summaries must drop phrases, and grow where that would lose a frequent one.
    for capacity in (C.CAPACITY, 64, 2):
        got = C.collocations(docs, 5, 20, 50, capacity=capacity, filter_bits=12)
        assert {tuple(r) for r in got.collect()} == want


def test_summary_keeps_what_is_frequent():
    rng = np.random.default_rng(3)
    hashes = np.concatenate([rng.integers(0, 2**63, 50_000), np.repeat(np.arange(20), 60)]).astype(np.uint64)
    rng.shuffle(hashes)
    summary = C.Summary(60, 1 + len(hashes) // 60)
    for some in np.array_split(hashes, 40):
        summary.add(*np.unique(some, return_counts=True))
    left = summary.survivors()
    assert set(range(20)) <= set(left.tolist()) and len(left) <= 1 + len(hashes) // 60
    assert 0 < summary.error < 60 and summary.capacity == 1 + len(hashes) // 60


def test_empty_and_short_texts(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([("x", None, None, 1), ("x", "en", "one", 1)], SCHEMA)
    assert C.collocations(docs, threshold=1).count() == 0
    assert C.collocations(spark.createDataFrame([("x", "en", "a b", 1)] * 3, SCHEMA), 2, 3).collect()[0][:6] == (
        "en", 1, "a b", 3, 3, 3)
