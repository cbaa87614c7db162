"""The archive gives back every record, stores payloads once and links equal ones."""

from __future__ import annotations

import hashlib

import pytest

from snowgraph.llm import archive

SCHEMA = "page_id long, url string, html string, digest string"
BIG = "é" * 600
PAGES = [(1, "http://a", BIG, "x"), (2, "http://b\r\nX: y", BIG, "x"), (3, None, BIG, None),
         (4, "http://d", "small", "x"), (5, "http://e", "small", "x"), (6, "http://f", None, "x"),
         (7, "http://g", "", "x"), (8, "http://h", "w" * 50_000, "x"), (None, "http://i", BIG, "x"),
         (8, "http://h", "w" * 50_000, "x")]


@pytest.fixture(scope="module")
def built(spark):
    return archive.write_archive(spark.createDataFrame(PAGES, SCHEMA))


def test_records_round_trip(built):
    rows = archive.read_records(built).collect()
    assert sorted(bytes(r.payload).decode() for r in rows) == sorted(p[2] or "" for p in PAGES)
    for r in rows:
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        revisit = b"WARC-Type: revisit" in head
        assert body == (b"" if revisit else bytes(r.payload)) + b"\r\n\r\n"
        length = int(head.split(b"Content-Length: ")[1])
        assert length == len(body) - 4


def test_payloads_are_stored_once(built):
    stored = [hashlib.sha256(p.payload).digest() for p in built.payloads.collect()]
    assert len(stored) == len(set(stored)) == len({p[2] or "" for p in PAGES})


def test_pages_query(spark, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    rows = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
            for r in archive.archive_pages(spark, str(tmp_path)).collect()}
    expected = set()
    for page_id, _, html, _ in PAGES:
        body = (html or "").encode()
        newest = max(p[0] for p in PAGES if p[0] and (p[2] or "") == (html or ""))
        revisit = len(body) >= 1000 and page_id != newest
        expected.add((page_id, "revisit" if revisit else "response", newest if revisit else None,
                      len(body), hashlib.sha1(body).hexdigest()))
    assert rows == expected


def test_damaged_payload_is_an_error(spark, built):
    damaged = archive.Archive(built.headers, built.payloads.selectExpr(
        "digest", "cast('other' as binary) payload"))
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_records(damaged).collect()


def test_empty_table(spark):
    empty = archive.write_archive(spark.createDataFrame([], SCHEMA))
    assert archive.read_records(empty).count() == 0
