"""Secret spans against a plain search, and verdicts by the number of owners.

All credentials here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from snowgraph.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text: str) -> list[str]:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text)
              if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def write(spark, root, rows):
    spark.createDataFrame(rows, "doc_id long, text string, source string, row string").write.parquet(
        f"{root}/documents.parquet")


def test_base_spans_match_plain_search(spark, tmp_path):
    rng = random.Random(5)
    parts = ["token", "=", ":", " ", "'", '"', "api_key", "APIKEY", "secret", "AKIA", "A1B2C3D4E5",
             "abcdef01", "0123456789ab", "é", "\U0001f600", "\n", "Password", "xy", ".", "-"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(60))), f"s{i % 3}", "x")
            for i in range(400)]
    rows += [(400, None, None, None), (401, "", "s1", None), (402, "token=abcdef " * 5000, "s1", None),
             (402, "token=abcdef " * 5000, "s1", None), (None, "secret=abcdef", "s1", None)]
    write(spark, tmp_path, rows)
    got = secret_scan.document_secrets(spark, str(tmp_path)).collect()
    expected = sorted((str(i), hashlib.sha256(",".join(base_spans(t or "")).encode()).hexdigest())
                      for i, t, *_ in rows)
    assert sorted((str(r.doc_id), r.base_sha256) for r in got) == expected
    assert all(r.n_assign + r.n_access + r.n_hex + r.n_bare == len(r.spans.split(",")) or not r.spans
               for r in got)


def test_copied_examples_and_live_values(spark):
    own, copied = "Zq81kLm20pXw", "example123456"
    rows = [(f"o{i}", f"r{i}", f"password={copied}") for i in range(4)]
    rows += [("o1", "r1", f"token: {own}"), ("o1", "r9", f"see {own}, and {copied}")]
    docs = spark.createDataFrame(rows, "owner string, repository string, text string")
    _, spans = secret_scan.scan_secrets(docs)
    got = {(r.kind, r.verdict, r.owners, r.repositories) for r in spans.collect()}
    assert got == {("assign", "example", 5 - 1, 5), ("assign", "live", 1, 2),
                   ("bare", "live", 1, 2)}


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, [])
    assert secret_scan.document_secrets(spark, str(tmp_path)).count() == 0
