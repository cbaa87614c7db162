"""Fingerprints and components against plain Python over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from snowgraph.llm import simhash
from snowgraph.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_documents(spark, tmp_path):
    rng = random.Random(2)
    long = [f"Word{rng.randrange(300)}" for _ in range(400)]
    rows = []
    for i in range(250):
        words = list(long)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "É\x0bx"
        text = " ".join(words) if i % 2 else " ".join(rng.choices(long, k=rng.randrange(6)))
        rows.append((i * 7 % 251, text, "x"))
    rows += [(900, None, None), (901, "", "x"), (902, "\t \n", "x"), (903, " ".join(long * 300), "x")]
    spark.createDataFrame(rows, "doc_id long, text string, f string").write.parquet(
        f"{tmp_path}/documents.parquet")
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    roots = plain_components(prints, [(a, b) for a in prints for b in prints
                                      if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.document_near_duplicates(spark, str(tmp_path)).collect()}
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}
    assert len(set(roots.values())) < len(roots) - 50


def test_links_find_every_close_pair(spark):
    rng = random.Random(4)
    near = [rng.getrandbits(63) for _ in range(40)]
    prints = sorted({p ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(5)))
                     for p in near for _ in range(12)})
    for bits in (0, 1, 2, 3):
        got = simhash.links(spark.createDataFrame([(p,) for p in prints], "f long"), bits)
        assert {tuple(r) for r in got.collect()} == {
            (a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "x y z")],
                                 "doc_id long, text string")
    got = [(r.key, r.component) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 5), (5, 5), (5, 5), (None, None)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(100)] + [(rng.randrange(200, 400), rng.randrange(200, 400))
                                                for _ in range(120)] + [(500, i) for i in range(501, 540)]
    expected = plain_components({n for link in links if link[0] != link[1] for n in link}, links)
    got = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert sorted(map(tuple, got)) == sorted(expected.items())
