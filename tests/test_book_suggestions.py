"""Suggested books against SQL that walks over all readers."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from snowgraph.plans.book_suggestions import RECOMMEND_BOOKS_SQL, _near_the_top, _shared_readers, recommend_books
from snowgraph.sources.tables import SCHEMAS
from tests.compare import TABLES, assert_same_rows


def test_matches_sql(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        assert_same_rows(recommend_books(spark, f"{data_dir}/{scale}"), RECOMMEND_BOOKS_SQL, f"{data_dir}/{scale}")


def test_book_that_everybody_borrowed(spark, tmp_path):
    nodes = [(i, "Student" if i < 40 else "Book", f"t{i}") for i in range(60)]
    loans = [(i, "borrowed", b) for i in range(40) for b in {40, 41 + i % 5, 46 + i % 11}]
    empty = [None] * len(nodes)
    columns = dict(zip(("node_id", "label", "book_title"), zip(*nodes)))
    for name in TABLES:
        rows = {f.name: empty for f in SCHEMAS[name]} if name == "graph_nodes" else {f.name: [] for f in SCHEMAS[name]}
        if name == "graph_nodes":
            rows |= columns
        if name == "graph_edges":
            rows = dict(zip(("src", "rel", "dst"), zip(*loans)))
        schema = spark.createDataFrame([], SCHEMAS[name]).toArrow().schema
        pq.write_table(pa.table({k: list(v) for k, v in rows.items()}, schema), tmp_path / f"{name}.parquet")
    got = recommend_books(spark, str(tmp_path))
    assert_same_rows(got, RECOMMEND_BOOKS_SQL, str(tmp_path))
    assert got.count() == 200


def test_only_strong_pairs_of_a_popular_book_are_walked_over(spark, tmp_path):
    students, books = 2000, 1000
    own = {i: {0, 1 + i**6 * books // students**6} for i in range(students)}
    spark.createDataFrame([(i, b) for i, some in own.items() for b in some], "student int, book int").write.parquet(
        f"{tmp_path}/loans")
    loans = spark.read.parquet(f"{tmp_path}/loans")
    _shared_readers(loans).write.parquet(f"{tmp_path}/shared")
    found: dict[int, set] = {}
    for r in _near_the_top(loans, spark.read.parquet(f"{tmp_path}/shared"), 5).collect():
        found.setdefault(r.student, set()).add(r.other)
    readers = [sum(b in some for some in own.values()) for b in range(books + 1)]
    best = sorted(range(1, books + 1), key=lambda b: (-readers[b], b))
    for i, some in own.items():
        # Any other book shares readers with book 0 only.
        assert set([b for b in best if b not in some][:5]) <= found[i]
    assert sum(map(len, found.values())) < students * sum(n > 0 for n in readers) / 4
