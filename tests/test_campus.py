"""Campus graph jobs against expected-result SQL, hand-made graphs and brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snowgraph.operators import graph as G
from snowgraph.plans import campus as c
from snowgraph.sources.graph_store import GraphStore
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (c.build_campus_graph, c.BUILD_CAMPUS_GRAPH_SQL),
    (c.subject_average_grades, c.SUBJECT_AVERAGE_GRADES_SQL),
    (c.student_average_grades, c.STUDENT_AVERAGE_GRADES_SQL),
    (c.top_students, c.TOP_STUDENTS_SQL),
    (c.lecturer_reach, c.LECTURER_REACH_SQL),
    (c.enrolment_by_unit, c.ENROLMENT_BY_UNIT_SQL),
    (c.programme_borrowed_books, c.PROGRAMME_BORROWED_BOOKS_SQL),
    (c.link_classmates, c.LINK_CLASSMATES_SQL),
    (c.classmate_counts, c.CLASSMATE_COUNTS_SQL),
    (c.link_lecturer_authors, c.LINK_LECTURER_AUTHORS_SQL),
    (c.lecturer_own_books, c.LECTURER_OWN_BOOKS_SQL),
    (c.borrowing_vs_authorship, c.BORROWING_VS_AUTHORSHIP_SQL),
    (c.graph_detach_delete, c.GRAPH_DETACH_DELETE_SQL),
    (c.lecturer_workload, c.LECTURER_WORKLOAD_SQL),
    (c.book_demand_vs_copies, c.BOOK_DEMAND_VS_COPIES_SQL),
    (c.exam_pass_rates, c.EXAM_PASS_RATES_SQL),
    (c.library_loans_by_programme, c.LIBRARY_LOANS_BY_PROGRAMME_SQL),
    (c.exam_clashes, c.EXAM_CLASHES_SQL),
    (c.enrich_campus_graph, c.ENRICH_CAMPUS_GRAPH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_graph_job_matches_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, root), sql, root)


def _close(approx: dict, exact: dict) -> None:
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_lecturer_reach(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {(r.first_name, r.surname): r.students
              for r in c.approx_lecturer_reach(spark, root).collect()}
    _, rows = duckdb_rows(c.EXACT_LECTURER_REACH_SQL, root)
    _close(approx, {(a, b): n for a, b, n in rows})


def test_approx_book_borrowers(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r.book_id: r.borrowers for r in c.approx_book_borrowers(spark, root).collect()}
    _, rows = duckdb_rows(c.EXACT_BOOK_BORROWERS_SQL, root)
    _close(approx, dict(rows))


def _graph(spark, nodes, edges):
    node_df = spark.createDataFrame(
        nodes, "node_id bigint, label string, first_name string, surname string, "
               "grade_value double, name string, book_title string")
    node_df = node_df.withColumn("study_year", F.lit(1))
    edge_df = spark.createDataFrame(edges, "src bigint, rel string, dst bigint")
    return G.PropertyGraph(node_df, edge_df)


def test_hand_made_graph_cases(spark):
    # Made-up people and books for the test.
    nodes = [
        (1, "Student", "Ada", "Nowak", None, None, None),
        (2, "Student", "Bo", "Lis", None, None, None),
        (3, "Student", "Cy", "Lis", None, None, None),
        (10, "Group", None, None, None, None, None),
        (11, "Group", None, None, None, None, None),
        (20, "Grade", None, None, 4.5, None, None),
        (21, "Grade", None, None, 3.0, None, None),
        (30, "Lecturer", "Jan", "Kos", None, None, None),
        (31, "Lecturer", "Jan", "Kos", None, None, None),
        (40, "Author", "Iza", "Kos", None, None, None),
        (50, "Book", None, None, None, None, "Inside"),
        (51, "Book", None, None, None, None, "Outside"),
        (60, "Subject", None, None, None, "Algebra", None),
        (61, "Subject", None, None, None, "Botany", None),
    ]
    edges = [
        (2, "attends", 10), (3, "attends", 10), (2, "attends", 11), (3, "attends", 11),
        (3, "attends", 11), (1, "attends", 99),  # an edge to a missing group
        (2, "earned", 20), (2, "earned", 21), (3, "earned", 20), (3, "earned", 20),
        (40, "wrote", 50), (40, "wrote", 51),
        (50, "recommended_for", 60), (51, "recommended_for", 61),
        (30, "teaches", 60),
    ]
    g = _graph(spark, nodes, edges)
    assert {tuple(r) for r in c.classmate_pairs(g).collect()} == {(2, 3)}
    averages = {r.node_id: r.average_grade for r in c.student_averages(g).collect()}
    assert averages == {1: None, 2: 3.75, 3: 4.5}
    pairs = {tuple(r) for r in c.lecturer_author_pairs(g).collect()}
    assert pairs == {(30, 40), (31, 40)}


def test_merges_are_idempotent(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    g = c.read_graph(spark, root)
    once = G.merge_edges(c.classmate_pairs(g), c.classmate_pairs(g))
    twice = G.merge_edges(once, c.classmate_pairs(g))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_stored_graph_stays_the_same_when_jobs_run_again(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "graph")
    store = GraphStore(spark, folder)
    before = c.enrich_campus_graph(spark, root, folder).collect()
    nodes, edges = sorted(r.node_id for r in store.nodes().collect()), sorted(store.edges().collect())
    assert len(edges) > len({(r.rel, r.src, r.dst) for r in edges})  # parallel edges are kept
    assert sorted(c.enrich_campus_graph(spark, root, folder).collect()) == sorted(before)
    for job in (c.link_classmates, c.link_lecturer_authors):
        assert job(spark, root, folder).count() > 0
    assert sorted(r.node_id for r in store.nodes().collect()) == nodes
    assert sorted(store.edges().collect()) == edges


def test_blocked_pairs_equal_brute_force(spark):
    # One large group, forced into many blocks, plus small ones.
    rows = [(1, m) for m in range(60)] + [(2, 5), (2, 70), (3, 70), (3, 71), (3, 71)]
    members = spark.createDataFrame(rows, "g bigint, m bigint")
    got = {tuple(r) for r in G.pairs_within_groups(members, "g", "m", block_size=7).collect()}
    by_group: dict[int, set[int]] = {}
    for grp, m in rows:
        by_group.setdefault(grp, set()).add(m)
    want = {(a, b) for ms in by_group.values() for a in ms for b in ms if a < b}
    assert got == want


def test_sampled_edges(spark, tmp_path):
    left = spark.range(0, 300).select(F.col("id").alias("node_id"))
    right = spark.range(1000, 1400).select(F.col("id").alias("node_id"))
    p = 0.3
    first = G.sample_edges(spark, left, right, p, 11, str(tmp_path / "a"))
    rows = first.collect()
    n = 300 * 400
    assert abs(len(rows) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    assert len(set(rows)) == len(rows)
    assert all(0 <= r.src < 300 and 1000 <= r.dst < 1400 for r in rows)
    per_src: dict[int, int] = {}
    for r in rows:
        per_src[r.src] = per_src.get(r.src, 0) + 1
    bound = 4 * math.sqrt(400 * p * (1 - p))
    assert all(abs(per_src.get(s, 0) - 400 * p) <= bound for s in range(300))
    again = G.sample_edges(spark, left.repartition(7), right.repartition(3), p, 11,
                           str(tmp_path / "b"))
    assert sorted(rows) == sorted(again.collect())
    other = G.sample_edges(spark, left, right, p, 12, str(tmp_path / "c")).collect()
    assert sorted(other) != sorted(rows)


def test_graph_sample_edges_job(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = c.graph_sample_edges(spark, root).collect()
    _, [(n_left,)] = duckdb_rows(
        "SELECT COUNT(*) FROM graph_nodes WHERE label = 'Programme'", root)
    _, [(n_right,)] = duckdb_rows(
        "SELECT COUNT(*) FROM graph_nodes WHERE label = 'Faculty'", root)
    n = n_left * n_right
    assert abs(len(rows) - n * 0.5) <= 4 * math.sqrt(n * 0.25)
    assert len(set(rows)) == len(rows)


def test_sampling_keeps_the_stored_graph(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", GraphStore(spark, str(tmp_path / "graph"))
    given = c.read_graph(spark, root)
    store.add_edges(given.edges("studies").selectExpr("'studies' AS rel", "src", "dst").union(
        given.edges("belongs_to").selectExpr("'belongs_to' AS rel", "src", "dst")))
    before = Counter(store.edges().select("rel", "src", "dst").collect())
    kept = c.graph_sample_edges(spark, root, graph_dir=store.folder).collect()
    after = Counter(store.edges().select("rel", "src", "dst").collect())
    new = {("belongs_to", *r) for r in kept} - before.keys()
    assert new and after == before + Counter(new)
    c.graph_sample_edges(spark, root, graph_dir=store.folder)
    assert Counter(store.edges().select("rel", "src", "dst").collect()) == after


def plain_paths(edges, hops):
    """Every path by itself, with the numbers of the edges it has used."""
    paths = None
    for rel, way in hops:
        steps = [(i, *((s, d) if way == "along" else (d, s))) for i, (s, r, d) in enumerate(edges) if r == rel]
        paths = ([(a, b, {i}) for i, a, b in steps] if paths is None else
                 [(start, b, used | {i}) for start, end, used in paths for i, a, b in steps
                  if a == end and i not in used])
    return Counter((start, end) for start, end, _ in paths)


@pytest.mark.parametrize("hops", [
    [("likes", "along")], [("likes", "against"), ("likes", "along")],
    [("likes", "along"), ("likes", "against"), ("likes", "along")],
    [("likes", "along"), ("likes", "along"), ("knows", "against"), ("likes", "against")],
    [("knows", "along"), ("likes", "along"), ("likes", "against"), ("knows", "against")]], ids=str)
def test_match_path_counts_every_path_once(spark, hops):
    rng = random.Random(len(hops))
    edges = [(rng.randrange(6), rng.choice(["likes", "likes", "knows"]), rng.randrange(6)) for _ in range(40)]
    graph = G.PropertyGraph(spark.createDataFrame([(i, "Person") for i in range(6)], "node_id long, label string"),
                            spark.createDataFrame(edges, "src long, rel string, dst long"),
                            {"likes": ("Person", "Person"), "knows": ("Person", "Person")})
    count = lambda hops: {(r.start, r.end): r.paths for r in G.match_path(graph, hops).collect()}
    assert count(hops) == plain_paths(edges, hops)
    back = [(rel, "against" if way == "along" else "along") for rel, way in reversed(hops)]
    assert count(back) == {(b, a): n for (a, b), n in count(hops).items()}


def test_match_path_job(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same_rows(c.graph_match_path(spark, root), c.GRAPH_MATCH_PATH_SQL, root)


def test_build_writes_sorted_lookups_by_label(spark, data_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq
    out = str(tmp_path / "g")
    c.build_campus_graph(spark, f"{data_dir}/sf0.01", out_dir=out)
    labels = {p.split("label=")[1] for p in glob.glob(f"{out}/vertices/label=*")}
    assert {"Student", "Lecturer", "Book", "Grade"} <= labels
    for f in glob.glob(f"{out}/vertices/label=Student/*.parquet"):
        keys = [k for k in pq.read_table(f).column("lookup_key").to_pylist() if k is not None]
        assert keys == sorted(keys)
    rels = {p.split("rel=")[1] for p in glob.glob(f"{out}/edges/rel=*")}
    assert rels <= set(G.EDGE_TYPES)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.where("valid").count() == 0
