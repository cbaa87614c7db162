"""Line removal against a plain pass over the documents in order."""

from __future__ import annotations

import random

from snowgraph.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, id_ string, line int"


def plain(rows):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        lines = (text or "").split("\n")
        covered = set()
        for i in range(len(lines) - 2):
            window = tuple(x if x.strip(" ") else "" for x in lines[i:i + 3])
            if any(window) and window in seen:
                covered |= {i, i + 1, i + 2}
            seen.add(window)
        out[doc_id] = ("\n".join(x for i, x in enumerate(lines) if i not in covered), len(covered))
    return out


def test_matches_plain_pass(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["a", "b", "c", "", " ", "dé"]) for _ in range(rng.randrange(12))),
             "x", 1) for i in range(200)]
    rows += [(900, "\n".join(str(i % 997) for i in range(3000)), None, None), (901, "", "x", 1)]
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: (r.text, r.lines_removed) for r in got.collect()} == plain(rows)


def test_odd_rows(spark):
    text = "one\ntwo\nthree\nfour"
    rows = [(1, text, "x", 1), (1, text, "x", 1), (None, text, "x", 2), (2, None, "x", 3)]
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [
        ("1", text), ("1", text), ("2", None), ("None", "")]
    assert sorted((r.id_, r.line) for r in got) == [("x", 1), ("x", 1), ("x", 2), ("x", 3)]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
