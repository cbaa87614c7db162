"""Plain spans against a plain search, and disguised ones with their source positions.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from snowgraph.llm import personal_data
from snowgraph.llm.personal_data import luhn, spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_search(text: str) -> list[str]:
    found = []
    for no, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), no, f"{kind}:{m.start()}:{m.end()}"))
    return [f for *_, f in sorted(found)]


def test_plain_spans(spark, tmp_path):
    rng = random.Random(9)
    parts = ["a", "@", ".", "b.c", "-", "+", "1", "255", "256", "4111 1111 1111 1111", " ", "(", ")",
             "é", "\U0001f600", "x@y.org", "007", "+1 (555) 010-0000", "\n", "_", "10.0.0.1", "٣"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(40))), "x") for i in range(3000)]
    rows += [(5000, None, None), (5001, "", "x"), (5002, "1" * 60_000 + "a" * 60_000, "x"), (5001, "", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    expected = {i: plain_search(t or "") for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        base = expected[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(b.startswith(k) for b in base) for k in PATTERNS]
        assert set(base) <= set(r.spans.split(","))


def test_disguised_spans():
    for text, kind in {"jane.doe [at] mail (dot) example [dot] org": "email",
                       "jane at mail dot example dot org": "email",
                       "jаne@exаmple.оrg": "email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ": "email",
                       "ja​ne@exam­ple.org": "email",
                       "plus one five five five zero one zero two three four four": "phone",
                       "four one one one one one one one one one one one one one one one": "card",
                       "one nine two dot 0 dot 2 dot 1": "ip",
                       "one nine two dot one six eight dot one dot one": "ip",
                       "one zero (dot) zero (dot) two [dot] one five": "ip",
                       "192.168.one.one": "ip",
                       "plus one 555 zero one 0 two three 4 five": "phone"}.items():
        around = f"Écrivez, {text}, merci"
        assert (kind, 9, 9 + len(text), True) in spans(around), text


def test_clean_texts_stay_clean():
    for text in ["We met at noon. One two three, go.", "Look at example.org", "a dot on the map",
                 "One of two, plus one at home", "Привет, мир"]:
        assert spans(text) == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(docs).count() == 0
