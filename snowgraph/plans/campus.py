"""Campus and library graph analyses.

Every job reads ``graph_nodes`` and ``graph_edges`` from a folder, uses only edges that
fit their type (see :class:`PropertyGraph`), and returns a DataFrame.  Aggregates see
paths: a parallel edge is another path and counts again unless a job counts distinct
nodes.  Groups of people are formed by name, so namesakes merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowgraph.functions.numeric import round_half_up_ratio
from snowgraph.operators import graph as G
from snowgraph.operators.relational import union_distinct
from snowgraph.session import new_output_dir
from snowgraph.sources.graph_store import GraphStore
from snowgraph.sources.tables import read_table

GRADE = "decimal(20,6)"


def read_graph(spark: SparkSession, root: str) -> G.PropertyGraph:
    return G.PropertyGraph(read_table(spark, root, "graph_nodes"),
                           read_table(spark, root, "graph_edges"))


def _top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with rank 1..k.

    The limit runs per partition before the merge (take-ordered), so only k rows per
    task reach the single ranking step.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Valid edges in expected-result SQL: an edge whose ends exist with its type's labels.
VALID_EDGES_SQL = "WITH types(rel, sl, dl) AS (VALUES " + ", ".join(
    f"('{r}', '{s}', '{d}')" for r, (s, d) in G.EDGE_TYPES.items()) + """),
ve AS (SELECT e.src, e.rel, e.dst FROM graph_edges e
       JOIN types t ON t.rel = e.rel
       JOIN graph_nodes s ON s.node_id = e.src AND s.label = t.sl
       JOIN graph_nodes d ON d.node_id = e.dst AND d.label = t.dl)
"""

# Exact half-away-from-zero rounding of sum/count to two places, in expected-result SQL.
_ROUND2 = ("CASE WHEN {n} > 0 THEN sign({s}) * CAST((CAST(abs({s}) * 1000000 AS HUGEINT) * 200 "
           "+ {n} * 1000000) // ({n} * 2000000) AS DOUBLE) / 100 END")


# ---------------------------------------------------------------------------
# Loading.
# ---------------------------------------------------------------------------

# Vertex properties that lookups by name use, per label.
LOOKUP_PROPERTIES = {"Student": "first_name", "Lecturer": "surname", "Subject": "name",
                     "Programme": "name", "Faculty": "name"}


def build_campus_graph(spark: SparkSession, root: str,
                       out_dir: str | None = None) -> DataFrame:
    """Check every edge against its type, then store vertices and edges.

    Writes ``vertices`` (one folder per label, with a ``lookup_key`` column holding the
    property that name lookups use, sorted by it), ``edges`` (one folder per type,
    valid edges only, sorted by source) and ``quarantine`` (the other edges).  Returns every edge row with
    its end labels and validity.
    """
    out = out_dir or new_output_dir(spark, "campus_graph")
    nodes = read_table(spark, root, "graph_nodes")
    edges = read_table(spark, root, "graph_edges")
    G.classify_edges(spark, nodes, edges, G.EDGE_TYPES).write.parquet(f"{out}/edge_check")
    checked = spark.read.parquet(f"{out}/edge_check")
    # Vertices are sorted by their lookup property inside each label folder, so file
    # and row-group statistics serve lookups by name; range partitioning gives each
    # task few labels (few files per folder) while a large label is still written by
    # many tasks.
    key = F.lit(None).cast("string")
    for label, prop in LOOKUP_PROPERTIES.items():
        key = F.when(F.col("label") == label, F.col(prop)).otherwise(key)
    order = ["label", "lookup_key", "node_id"]
    (nodes.withColumn("lookup_key", key)
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("label").parquet(f"{out}/vertices"))
    (checked.where("valid").select("src", "rel", "dst")
     .repartitionByRange("rel", "src", "dst").sortWithinPartitions("rel", "src", "dst")
     .write.partitionBy("rel").parquet(f"{out}/edges"))
    checked.where(~F.col("valid")).write.parquet(f"{out}/quarantine")
    return checked


BUILD_CAMPUS_GRAPH_SQL = "WITH types(rel, sl, dl) AS (VALUES " + ", ".join(
    f"('{r}', '{s}', '{d}')" for r, (s, d) in G.EDGE_TYPES.items()) + """)
SELECT e.rel, e.src, e.dst, s.label AS src_label, d.label AS dst_label,
       COALESCE(s.label = t.sl AND d.label = t.dl, false) AS valid
FROM graph_edges e
LEFT JOIN types t ON t.rel = e.rel
LEFT JOIN graph_nodes s ON s.node_id = e.src
LEFT JOIN graph_nodes d ON d.node_id = e.dst
"""


# ---------------------------------------------------------------------------
# Grades.
# ---------------------------------------------------------------------------

def subject_average_grades(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` subject names by mean grade over Grade-Exam-Subject paths.

    Grades are summed exactly per subject node, then per subject name; a name whose
    paths hold only null grades has a null mean and ranks first.
    """
    g = read_graph(spark, root)
    grades = g.vertices("Grade").select(F.col("node_id").alias("grade"), "grade_value")
    subjects = g.vertices("Subject").select(F.col("node_id").alias("subject"),
                                            F.col("name").alias("subject_name"))
    paths = G.match_path(g, [("for_exam", "along"), ("exam_in", "along")])
    per_subject = (paths.select(F.col("start").alias("grade"), F.col("end").alias("subject"), "paths")
                   .join(grades, "grade").groupBy("subject")
                   .agg(F.sum(F.col("grade_value").cast(GRADE) * F.col("paths")).cast(GRADE).alias("s"),
                        F.sum(F.when(F.col("grade_value").isNotNull(), F.col("paths"))).alias("n")))
    per_name = (per_subject.join(subjects, "subject")
                .groupBy(F.col("subject_name").alias("subject"))
                .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
                .select("subject", round_half_up_ratio(F.col("s"), F.col("n")).alias("average")))
    top = _top_k(per_name, [F.col("average").desc_nulls_first(), F.col("subject").asc()], k)
    return top.select("rank", "subject", "average")


SUBJECT_AVERAGE_GRADES_SQL = VALID_EDGES_SQL + """,
agg AS (
  SELECT sub.name AS subject, SUM(CAST(gr.grade_value AS DECIMAL(20,6))) AS s,
         COUNT(gr.grade_value) AS n
  FROM ve fe
  JOIN ve ei ON ei.src = fe.dst AND ei.rel = 'exam_in'
  JOIN graph_nodes gr ON gr.node_id = fe.src
  JOIN graph_nodes sub ON sub.node_id = ei.dst
  WHERE fe.rel = 'for_exam'
  GROUP BY sub.name),
avg AS (SELECT subject, """ + _ROUND2.format(s="s", n="n") + """ AS average FROM agg)
SELECT CAST(row_number() OVER (ORDER BY average DESC NULLS FIRST, subject) AS INTEGER) AS rank,
       subject, average
FROM avg ORDER BY average DESC NULLS FIRST, subject LIMIT 10
"""


def student_averages(g: G.PropertyGraph) -> DataFrame:
    """Every student with ``average_grade``: rounded mean over earned grades, or null."""
    grades = g.vertices("Grade").select(F.col("node_id").alias("dst"), "grade_value")
    means = (g.edges("earned").join(grades, "dst")
             .groupBy(F.col("src").alias("node_id"))
             .agg(round_half_up_ratio(F.sum(F.col("grade_value").cast(GRADE)),
                                      F.count("grade_value")).alias("average_grade")))
    students = g.vertices("Student").select("node_id", "first_name", "surname", "study_year")
    return G.set_property(students, means, "average_grade")


def student_average_grades(spark: SparkSession, root: str,
                           out_dir: str | None = None) -> DataFrame:
    """Store each student's rounded mean grade as a new vertex property.

    The student vertex table with ``average_grade`` is written to ``out_dir`` and
    returned as read back.
    """
    out = out_dir or new_output_dir(spark, "students")
    student_averages(read_graph(spark, root)).write.parquet(out)
    return spark.read.parquet(out).select("node_id", "first_name", "surname", "study_year",
                                          "average_grade")


STUDENT_AVERAGE_GRADES_SQL = VALID_EDGES_SQL + """,
m AS (
  SELECT e.src AS node_id, SUM(CAST(gr.grade_value AS DECIMAL(20,6))) AS s,
         COUNT(gr.grade_value) AS n
  FROM ve e JOIN graph_nodes gr ON gr.node_id = e.dst
  WHERE e.rel = 'earned' GROUP BY e.src)
SELECT st.node_id, st.first_name, st.surname, st.study_year,
       """ + _ROUND2.format(s="m.s", n="m.n") + """ AS average_grade
FROM graph_nodes st LEFT JOIN m ON m.node_id = st.node_id
WHERE st.label = 'Student'
"""


def top_students(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` students with the best mean grade; a missing mean sorts first."""
    averages = student_averages(read_graph(spark, root))
    top = _top_k(averages, [F.col("average_grade").desc_nulls_first(),
                            F.col("node_id").asc()], k)
    return top.select("rank", "node_id", "first_name", "surname", "average_grade")


TOP_STUDENTS_SQL = "WITH sa AS (" + STUDENT_AVERAGE_GRADES_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY average_grade DESC NULLS FIRST, node_id) AS INTEGER)
         AS rank, node_id, first_name, surname, average_grade
FROM sa ORDER BY average_grade DESC NULLS FIRST, node_id LIMIT 10
"""


# ---------------------------------------------------------------------------
# Lecturer reach.
# ---------------------------------------------------------------------------

def _subject_students(g: G.PropertyGraph) -> DataFrame:
    """Distinct (subject, student) over Subject <-group_of- Group <-attends- Student."""
    return G.match_path(g, [("group_of", "against"), ("attends", "against")]).select(
        F.col("start").alias("subject"), F.col("end").alias("student"))


def _lecturer_subjects(g: G.PropertyGraph) -> DataFrame:
    """Distinct (first_name, surname, subject) over Lecturer -teaches-> Subject."""
    lecturers = g.vertices("Lecturer").select(F.col("node_id").alias("src"), "first_name",
                                              "surname")
    return (g.edges("teaches").join(lecturers, "src")
            .select("first_name", "surname", F.col("dst").alias("subject")).distinct())


def lecturer_reach(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` lecturer names by distinct students reached via subjects and groups.

    Duplicates are dropped after every hop (distinct students are counted, so paths
    need not be kept), which bounds each join by distinct pairs, not by paths.
    """
    g = read_graph(spark, root)
    reach = (_lecturer_subjects(g).join(_subject_students(g), "subject")
             .select("first_name", "surname", "student").distinct()
             .groupBy("first_name", "surname")
             .agg(F.count(F.lit(1)).alias("students")))
    top = _top_k(reach, [F.col("students").desc(), F.col("first_name").asc_nulls_last(),
                         F.col("surname").asc_nulls_last()], k)
    return top.select("rank", "first_name", "surname", "students")


_REACH_SQL = VALID_EDGES_SQL + """,
reach AS (
  SELECT l.first_name, l.surname, COUNT(DISTINCT a.src) AS students
  FROM ve t
  JOIN graph_nodes l ON l.node_id = t.src
  JOIN ve go ON go.dst = t.dst AND go.rel = 'group_of'
  JOIN ve a ON a.dst = go.src AND a.rel = 'attends'
  WHERE t.rel = 'teaches'
  GROUP BY l.first_name, l.surname)
"""

LECTURER_REACH_SQL = _REACH_SQL + """
SELECT CAST(row_number() OVER (ORDER BY students DESC, first_name ASC NULLS LAST,
                                        surname ASC NULLS LAST) AS INTEGER) AS rank,
       first_name, surname, students
FROM reach ORDER BY students DESC, first_name ASC NULLS LAST, surname ASC NULLS LAST LIMIT 10
"""

# Exact counts that the approximate job estimates.
EXACT_LECTURER_REACH_SQL = _REACH_SQL + "SELECT first_name, surname, students FROM reach"


def approx_lecturer_reach(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct students per lecturer name, for every name with a path.

    Each subject's students are summarised once in a HyperLogLog sketch; a lecturer
    name's estimate is the union of its subjects' sketches.  No lecturer-student pair
    is ever materialised.
    """
    g = read_graph(spark, root)
    sketches = (_subject_students(g).groupBy("subject")
                .agg(F.hll_sketch_agg("student", lg_config_k).alias("sketch")))
    return (_lecturer_subjects(g).join(sketches, "subject")
            .groupBy("first_name", "surname")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students")))


def approx_book_borrowers(spark: SparkSession, root: str,
                          lg_buckets: int = 14) -> DataFrame:
    """Estimated distinct borrowers per borrowed book (HyperLogLog++).

    Partial sketches are merged after the shuffle, so a book borrowed by a large share
    of students costs no more than any other.
    """
    g = read_graph(spark, root)
    return (g.edges("borrowed").groupBy(F.col("dst").alias("book_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_buckets)).alias("borrowers")))


EXACT_BOOK_BORROWERS_SQL = VALID_EDGES_SQL + """
SELECT dst AS book_id, COUNT(DISTINCT src) AS borrowers FROM ve
WHERE rel = 'borrowed' GROUP BY dst
"""


# ---------------------------------------------------------------------------
# Enrolment and loans.
# ---------------------------------------------------------------------------

def enrolment_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """(type, name, enrolled): studies paths per programme and per faculty.

    Paths are counted per programme id first; a faculty's count is the sum over its
    belongs_to edges of the programme counts, so no student-level path is built.
    """
    g = read_graph(spark, root)
    per_programme = (g.edges("studies").groupBy(F.col("dst").alias("programme"))
                     .agg(F.count(F.lit(1)).alias("paths")))
    programmes = g.vertices("Programme").select(F.col("node_id").alias("programme"), "name")
    faculties = g.vertices("Faculty").select(F.col("node_id").alias("faculty"), "name")
    by_programme = (per_programme.join(programmes, "programme")
                    .groupBy("name").agg(F.sum("paths").alias("enrolled"))
                    .select(F.lit("Programme").alias("type"), "name", "enrolled"))
    by_faculty = (per_programme
                  .join(g.edges("belongs_to").select(F.col("src").alias("programme"),
                                                     F.col("dst").alias("faculty")),
                        "programme")
                  .join(faculties, "faculty")
                  .groupBy("name").agg(F.sum("paths").alias("enrolled"))
                  .select(F.lit("Faculty").alias("type"), "name", "enrolled"))
    return (union_distinct(by_programme, by_faculty)
            .select("type", "name", F.col("enrolled").cast("long").alias("enrolled"))
            .orderBy(F.col("enrolled").desc()))


ENROLMENT_BY_UNIT_SQL = VALID_EDGES_SQL + """
SELECT 'Programme' AS type, p.name, COUNT(*) AS enrolled
FROM ve s JOIN graph_nodes p ON p.node_id = s.dst
WHERE s.rel = 'studies' GROUP BY p.name
UNION
SELECT 'Faculty', f.name, COUNT(*)
FROM ve s JOIN ve b ON b.src = s.dst AND b.rel = 'belongs_to'
JOIN graph_nodes f ON f.node_id = b.dst
WHERE s.rel = 'studies' GROUP BY f.name
ORDER BY enrolled DESC
"""


def programme_borrowed_books(spark: SparkSession, root: str,
                             programme: str = "Applied Computing") -> DataFrame:
    """Distinct books borrowed by students of the programme(s) named ``programme``."""
    g = read_graph(spark, root)
    programmes = (g.vertices("Programme").where(F.col("name") == programme)
                  .select(F.col("node_id").alias("dst")))
    students = (g.edges("studies").join(programmes, "dst", "left_semi")
                .select(F.col("src").alias("student")).distinct())
    books = (g.edges("borrowed").select(F.col("src").alias("student"), F.col("dst").alias("book"))
             .join(students, "student", "left_semi")
             .agg(F.count_distinct("book").alias("books")))
    return (books.where(F.col("books") > 0)
            .select(F.lit(programme).alias("programme"), "books"))


PROGRAMME_BORROWED_BOOKS_SQL = VALID_EDGES_SQL + """
SELECT p.name AS programme, COUNT(DISTINCT b.dst) AS books
FROM graph_nodes p
JOIN ve s ON s.dst = p.node_id AND s.rel = 'studies'
JOIN ve b ON b.src = s.src AND b.rel = 'borrowed'
WHERE p.label = 'Programme' AND p.name = 'Applied Computing'
GROUP BY p.name
"""


# ---------------------------------------------------------------------------
# Derived edges: classmates and lecturer-authors.
# ---------------------------------------------------------------------------

def classmate_pairs(g: G.PropertyGraph) -> DataFrame:
    """(src < dst) for two different students attending at least one common group."""
    return G.pairs_within_groups(g.edges("attends"), "dst", "src")


def link_classmates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge one classmate edge per pair of students sharing a group.

    The edges join the stored graph in ``out_dir`` and are returned as stored; running the
    job again on the same graph adds nothing.
    """
    g = read_graph(spark, root)
    existing = g.raw_edges.where(F.col("rel") == "classmate").select("src", "dst")
    store = GraphStore(spark, out_dir or new_output_dir(spark, "classmate"))
    return store.merge_edges("classmate", existing.union(classmate_pairs(g)))


LINK_CLASSMATES_SQL = VALID_EDGES_SQL + """
SELECT DISTINCT a.src AS src, b.src AS dst
FROM ve a JOIN ve b ON a.dst = b.dst AND a.src < b.src
WHERE a.rel = 'attends' AND b.rel = 'attends'
"""


def classmate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct classmates per student who shares a group with anyone."""
    pairs = classmate_pairs(read_graph(spark, root))
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("node_id"))
    return ends.groupBy("node_id").agg(F.count(F.lit(1)).alias("classmates"))


CLASSMATE_COUNTS_SQL = "WITH p AS (" + LINK_CLASSMATES_SQL + """)
SELECT node_id, COUNT(*) AS classmates FROM (
  SELECT src AS node_id FROM p UNION ALL SELECT dst FROM p) GROUP BY node_id
"""


def lecturer_author_pairs(g: G.PropertyGraph) -> DataFrame:
    """(lecturer, author) pairs with exactly equal surnames; null matches nothing."""
    lecturers = g.vertices("Lecturer").select(F.col("node_id").alias("src"), "surname")
    authors = g.vertices("Author").select(F.col("node_id").alias("dst"), "surname")
    return lecturers.join(authors, "surname").select("src", "dst").distinct()


def link_lecturer_authors(spark: SparkSession, root: str,
                          out_dir: str | None = None) -> DataFrame:
    """Merge an is_author edge from each lecturer to every same-surname author.

    The edges join the stored graph in ``out_dir``, as those of :func:`link_classmates`.
    """
    g = read_graph(spark, root)
    existing = g.raw_edges.where(F.col("rel") == "is_author").select("src", "dst")
    store = GraphStore(spark, out_dir or new_output_dir(spark, "is_author"))
    return store.merge_edges("is_author", existing.union(lecturer_author_pairs(g)))


LINK_LECTURER_AUTHORS_SQL = """
SELECT DISTINCT l.node_id AS src, a.node_id AS dst
FROM graph_nodes l JOIN graph_nodes a ON a.surname = l.surname
WHERE l.label = 'Lecturer' AND a.label = 'Author'
"""


def lecturer_own_books(spark: SparkSession, root: str) -> DataFrame:
    """Per lecturer name, sorted distinct titles of books by their linked authors that
    are recommended for a subject the same lecturer teaches."""
    g = read_graph(spark, root)
    # Surname and subject are matched together, so a common surname makes no pairs of
    # lecturers and authors who have no subject in common.
    authors = g.vertices("Author").select(F.col("node_id").alias("author"), "surname")
    recommended = (g.edges("wrote").select(F.col("src").alias("author"), F.col("dst").alias("book"))
                   .join(authors, "author")
                   .join(g.edges("recommended_for").select(F.col("src").alias("book"),
                                                           F.col("dst").alias("subject")), "book")
                   .select("surname", "subject", "book").distinct())
    teachers = g.vertices("Lecturer").select(F.col("node_id").alias("lecturer"), "surname")
    teaches = (g.edges("teaches").select(F.col("src").alias("lecturer"),
                                         F.col("dst").alias("subject"))
               .join(teachers, "lecturer").distinct())
    own = teaches.join(recommended, ["surname", "subject"]).select("lecturer", "book").distinct()
    books = g.vertices("Book").select(F.col("node_id").alias("book"), "book_title")
    lecturers = g.vertices("Lecturer").select(F.col("node_id").alias("lecturer"),
                                              "first_name", "surname")
    return (own.join(books, "book").join(lecturers, "lecturer")
            .where(F.col("book_title").isNotNull())
            .select("first_name", "surname", "book_title").distinct()
            .groupBy("first_name", "surname")
            .agg(F.sort_array(F.collect_list("book_title")).alias("titles")))


LECTURER_OWN_BOOKS_SQL = VALID_EDGES_SQL + """,
ia AS (SELECT DISTINCT l.node_id AS lecturer, a.node_id AS author
       FROM graph_nodes l JOIN graph_nodes a ON a.surname = l.surname
       WHERE l.label = 'Lecturer' AND a.label = 'Author')
SELECT l.first_name, l.surname, list_sort(list(DISTINCT b.book_title)) AS titles
FROM ia
JOIN ve w ON w.src = ia.author AND w.rel = 'wrote'
JOIN ve r ON r.src = w.dst AND r.rel = 'recommended_for'
JOIN ve t ON t.src = ia.lecturer AND t.dst = r.dst AND t.rel = 'teaches'
JOIN graph_nodes b ON b.node_id = w.dst
JOIN graph_nodes l ON l.node_id = ia.lecturer
WHERE b.book_title IS NOT NULL
GROUP BY l.first_name, l.surname
"""


def borrowing_vs_authorship(spark: SparkSession, root: str) -> DataFrame:
    """(type, name, total): loans per student name and books per lecturer-author name."""
    g = read_graph(spark, root)
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("surname"))
    students = g.vertices("Student").select(F.col("node_id").alias("who"),
                                            full_name.alias("name"))
    lecturers = g.vertices("Lecturer").select("surname", full_name.alias("name"))
    loans = (g.edges("borrowed").groupBy(F.col("src").alias("who"))
             .agg(F.count(F.lit(1)).alias("paths")))
    # Books are summed per surname, so a common one makes no pairs of people.
    authors = g.vertices("Author").select(F.col("node_id").alias("src"), "surname")
    books = (g.edges("wrote").groupBy("src").agg(F.count(F.lit(1)).alias("n"))
             .join(authors, "src").groupBy("surname").agg(F.sum("n").alias("paths")))
    authored = lecturers.join(books, "surname")
    by_student = (loans.join(students, "who").groupBy("name")
                  .agg(F.sum("paths").alias("total"))
                  .select(F.lit("Student").alias("type"), "name", "total"))
    by_lecturer = (authored.groupBy("name")
                   .agg(F.sum("paths").alias("total"))
                   .select(F.lit("Lecturer").alias("type"), "name", "total"))
    return (union_distinct(by_student, by_lecturer)
            .select("type", "name", F.col("total").cast("long").alias("total"))
            .orderBy(F.col("total").desc()))


BORROWING_VS_AUTHORSHIP_SQL = VALID_EDGES_SQL + """,
ia AS (SELECT DISTINCT l.node_id AS lecturer, a.node_id AS author
       FROM graph_nodes l JOIN graph_nodes a ON a.surname = l.surname
       WHERE l.label = 'Lecturer' AND a.label = 'Author')
SELECT 'Student' AS type, s.first_name || ' ' || s.surname AS name, COUNT(*) AS total
FROM ve b JOIN graph_nodes s ON s.node_id = b.src
WHERE b.rel = 'borrowed' GROUP BY 2
UNION
SELECT 'Lecturer', l.first_name || ' ' || l.surname, COUNT(*)
FROM ia JOIN ve w ON w.src = ia.author AND w.rel = 'wrote'
JOIN graph_nodes l ON l.node_id = ia.lecturer
GROUP BY 2
ORDER BY total DESC
"""


# ---------------------------------------------------------------------------
# Deleting and sampling.
# ---------------------------------------------------------------------------

def graph_detach_delete(spark: SparkSession, root: str, label: str = "Exam",
                        condition: Column | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Delete the ``label`` nodes meeting ``condition`` with every edge touching them.

    The default deletes exams dated before 2021-01-01 (an undated exam stays).  The
    remaining nodes and edges are written to ``out_dir``; the edges are returned.
    """
    out = out_dir or new_output_dir(spark, "graph_after_delete")
    if condition is None:
        condition = F.col("exam_date") < F.lit(dt.date(2021, 1, 1))
    nodes = read_table(spark, root, "graph_nodes")
    edges = read_table(spark, root, "graph_edges")
    kept_nodes, kept_edges = G.detach_delete(nodes, edges,
                                             (F.col("label") == label) & condition)
    kept_nodes.write.parquet(f"{out}/nodes")
    kept_edges.select("src", "rel", "dst").write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges").select("src", "rel", "dst")


GRAPH_DETACH_DELETE_SQL = """
WITH doomed AS (SELECT node_id FROM graph_nodes
                WHERE label = 'Exam' AND exam_date < DATE '2021-01-01')
SELECT src, rel, dst FROM graph_edges
WHERE src NOT IN (SELECT node_id FROM doomed) AND dst NOT IN (SELECT node_id FROM doomed)
"""


def graph_sample_edges(spark: SparkSession, root: str, left: str = "Programme",
                       right: str = "Faculty", p: float = 0.5, seed: int = 7,
                       rel: str = "belongs_to", graph_dir: str | None = None) -> DataFrame:
    """Link each (left node, right node) pair independently with chance ``p``.

    The kept pairs are added as edges of type ``rel`` to the graph stored in ``graph_dir`` and
    returned.  Edges that are there stay, and a pair already linked by ``rel`` gets no second
    edge, so running the job again adds nothing.
    """
    nodes = read_table(spark, root, "graph_nodes")
    left_ids = nodes.where(F.col("label") == left).select("node_id")
    right_ids = nodes.where(F.col("label") == right).select("node_id")
    drawn = new_output_dir(spark, "sampled_edges")
    G.sample_edges(spark, left_ids, right_ids, p, seed, new_output_dir(spark, "sampling")).write.parquet(drawn)
    kept = spark.read.parquet(drawn)
    GraphStore(spark, graph_dir or new_output_dir(spark, "campus_graph")).merge_edges(rel, kept)
    return kept


def graph_match_path(spark: SparkSession, root: str, hops: Sequence[tuple[str, str]] = (
        ("borrowed", "against"), ("borrowed", "along"), ("recommended_for", "along"))) -> DataFrame:
    """Which nodes a chain of edge types connects, and by how many paths.

    By default, from a book over its readers' other loans to the subjects these are recommended for.
    """
    return G.match_path(read_graph(spark, root), hops).select(
        F.col("start").alias("start_id"), F.col("end").alias("end_id"), "paths")


GRAPH_MATCH_PATH_SQL = VALID_EDGES_SQL + """,
numbered AS (SELECT *, row_number() OVER () AS edge FROM ve)
SELECT a.dst AS start_id, c.dst AS end_id, COUNT(*) AS paths
FROM numbered a JOIN numbered b ON b.src = a.src AND b.rel = 'borrowed' AND b.edge <> a.edge
JOIN numbered c ON c.src = b.dst AND c.rel = 'recommended_for'
WHERE a.rel = 'borrowed' GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Workload and book demand.
# ---------------------------------------------------------------------------

def lecturer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per lecturer name: distinct subjects taught, their groups and their exams.

    Namesakes merge; a group or exam shared by two of the name's subjects counts
    once.  Pairs are deduplicated after every hop, so the work is bounded by distinct
    (name, subject), (name, group) and (name, exam) pairs.
    """
    g = read_graph(spark, root)
    taught = _lecturer_subjects(g)
    units = [taught.select("first_name", "surname", F.lit("subject").alias("kind"),
                           F.col("subject").alias("unit"))]
    for rel, kind in (("group_of", "group"), ("exam_in", "exam")):
        links = g.edges(rel).select(F.col("src").alias("unit"),
                                    F.col("dst").alias("subject")).distinct()
        units.append(taught.join(links, "subject")
                     .select("first_name", "surname", F.lit(kind).alias("kind"), "unit"))
    # One grouping (null names form their own group) instead of joins on names.
    counted = (units[0].unionByName(units[1]).unionByName(units[2]).distinct()
               .groupBy("first_name", "surname")
               .agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(f"{k}s")
                      for k in ("subject", "group", "exam")]))
    return counted.select("first_name", "surname", "subjects", "groups", "exams")


LECTURER_WORKLOAD_SQL = VALID_EDGES_SQL + """,
ls AS (SELECT DISTINCT l.first_name, l.surname, t.dst AS subject
       FROM ve t JOIN graph_nodes l ON l.node_id = t.src WHERE t.rel = 'teaches'),
s AS (SELECT first_name, surname, COUNT(*) AS subjects FROM ls GROUP BY 1, 2),
gr AS (SELECT ls.first_name, ls.surname, COUNT(DISTINCT e.src) AS groups
       FROM ls JOIN ve e ON e.dst = ls.subject AND e.rel = 'group_of' GROUP BY 1, 2),
ex AS (SELECT ls.first_name, ls.surname, COUNT(DISTINCT e.src) AS exams
       FROM ls JOIN ve e ON e.dst = ls.subject AND e.rel = 'exam_in' GROUP BY 1, 2)
SELECT s.first_name, s.surname, s.subjects, COALESCE(gr.groups, 0) AS groups,
       COALESCE(ex.exams, 0) AS exams
FROM s
LEFT JOIN gr ON gr.first_name IS NOT DISTINCT FROM s.first_name
            AND gr.surname IS NOT DISTINCT FROM s.surname
LEFT JOIN ex ON ex.first_name IS NOT DISTINCT FROM s.first_name
            AND ex.surname IS NOT DISTINCT FROM s.surname
"""


def book_demand_vs_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per book: distinct borrowers, its copies, the libraries holding it, and
    borrowers per copy (null without a positive copy count)."""
    g = read_graph(spark, root)
    books = g.vertices("Book").select(F.col("node_id").alias("book_id"), "book_title",
                                      "copies")
    borrowers = (g.edges("borrowed").select(F.col("dst").alias("book_id"), "src").distinct()
                 .groupBy("book_id").agg(F.count(F.lit(1)).alias("borrowers")))
    libraries = (g.edges("held_in").select(F.col("src").alias("book_id"), "dst").distinct()
                 .groupBy("book_id").agg(F.count(F.lit(1)).alias("libraries")))
    out = (books.join(borrowers, "book_id", "left").join(libraries, "book_id", "left")
           .select("book_id", "book_title", "copies",
                   F.coalesce("borrowers", F.lit(0)).cast("long").alias("borrowers"),
                   F.coalesce("libraries", F.lit(0)).cast("long").alias("libraries")))
    per_copy = F.when(F.col("copies") > 0,
                      F.round(F.col("borrowers") / F.col("copies"), 6))
    return out.withColumn("borrowers_per_copy", per_copy)


BOOK_DEMAND_VS_COPIES_SQL = VALID_EDGES_SQL + """,
b AS (SELECT dst AS book_id, COUNT(DISTINCT src) AS borrowers FROM ve
      WHERE rel = 'borrowed' GROUP BY dst),
h AS (SELECT src AS book_id, COUNT(DISTINCT dst) AS libraries FROM ve
      WHERE rel = 'held_in' GROUP BY src)
SELECT n.node_id AS book_id, n.book_title, n.copies, COALESCE(b.borrowers, 0) AS borrowers,
       COALESCE(h.libraries, 0) AS libraries,
       CASE WHEN n.copies > 0 THEN round(COALESCE(b.borrowers, 0) / n.copies, 6) END
         AS borrowers_per_copy
FROM graph_nodes n LEFT JOIN b ON b.book_id = n.node_id LEFT JOIN h ON h.book_id = n.node_id
WHERE n.label = 'Book'
"""


def exam_pass_rates(spark: SparkSession, root: str, failing_grade: float = 2.0) -> DataFrame:
    """Per subject name and exam date: graded paths, passes and the pass share.

    Paths are Grade -for_exam-> Exam -exam_in-> Subject over valid edges (a parallel
    edge is another path).  A grade above ``failing_grade`` passes; null grades are
    not graded.  Counts are taken per exam node first and then per (name, date).
    """
    g = read_graph(spark, root)
    grades = g.vertices("Grade").select(F.col("node_id").alias("grade"), "grade_value")
    per_exam = (g.edges("for_exam").select(F.col("src").alias("grade"),
                                           F.col("dst").alias("exam"))
                .join(grades, "grade")
                .groupBy("exam")
                .agg(F.count("grade_value").alias("graded"),
                     F.count(F.when(F.col("grade_value") > failing_grade, 1)).alias("passed")))
    exams = g.vertices("Exam").select(F.col("node_id").alias("exam"), "exam_date")
    subjects = g.vertices("Subject").select(F.col("node_id").alias("subject"),
                                            F.col("name").alias("subject_name"))
    out = (per_exam.join(exams, "exam")
           .join(g.edges("exam_in").select(F.col("src").alias("exam"),
                                           F.col("dst").alias("subject")), "exam")
           .join(subjects, "subject")
           .groupBy(F.col("subject_name").alias("subject"), "exam_date")
           .agg(F.sum("graded").cast("long").alias("graded"),
                F.sum("passed").cast("long").alias("passed")))
    return out.withColumn("pass_rate", F.when(F.col("graded") > 0,
                                              F.round(F.col("passed") / F.col("graded"), 6)))


EXAM_PASS_RATES_SQL = VALID_EDGES_SQL + """,
t AS (
  SELECT s.name AS subject, x.exam_date, COUNT(gr.grade_value) AS graded,
         COUNT(CASE WHEN gr.grade_value > 2 THEN 1 END) AS passed
  FROM ve fe
  JOIN graph_nodes gr ON gr.node_id = fe.src
  JOIN graph_nodes x ON x.node_id = fe.dst
  JOIN ve ei ON ei.src = fe.dst AND ei.rel = 'exam_in'
  JOIN graph_nodes s ON s.node_id = ei.dst
  WHERE fe.rel = 'for_exam'
  GROUP BY 1, 2)
SELECT subject, exam_date, graded, passed,
       CASE WHEN graded > 0 THEN round(passed / graded, 6) END AS pass_rate
FROM t
"""


def library_loans_by_programme(spark: SparkSession, root: str) -> DataFrame:
    """Distinct books that each programme's students borrowed, per library holding them.

    Names form the groups, and a book counts once per pair of names.  Loans are first
    reduced to distinct (programme, book) pairs, so popular books bring few rows along.
    """
    g = read_graph(spark, root)
    named = lambda label, end, name: g.vertices(label).select(F.col("node_id").alias(end),
                                                              F.col("name").alias(name))
    students = (g.edges("studies").join(named("Programme", "dst", "programme"), "dst")
                .select("src", "programme").distinct())
    loans = (g.edges("borrowed").distinct().join(students, "src")
             .select("programme", F.col("dst").alias("book")).distinct())
    held = (g.edges("held_in").join(named("Library", "dst", "library"), "dst")
            .select(F.col("src").alias("book"), "library").distinct())
    return loans.join(held, "book").groupBy("programme", "library").agg(
        F.count(F.lit(1)).alias("books"))


LIBRARY_LOANS_BY_PROGRAMME_SQL = VALID_EDGES_SQL + """
SELECT p.name AS programme, l.name AS library, COUNT(DISTINCT b.dst) AS books
FROM ve s JOIN ve b ON b.src = s.src AND b.rel = 'borrowed'
JOIN ve h ON h.src = b.dst AND h.rel = 'held_in'
JOIN graph_nodes p ON p.node_id = s.dst
JOIN graph_nodes l ON l.node_id = h.dst
WHERE s.rel = 'studies' GROUP BY 1, 2
"""


def exam_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of exams on one day with the number of students who sit both.

    Exams are paired per student and day, so the work follows what students sit.
    """
    g = read_graph(spark, root)
    exams = (g.edges("exam_in").select(F.col("src").alias("exam"), F.col("dst").alias("subject"))
             .join(g.vertices("Exam").where("exam_date IS NOT NULL")
                   .select(F.col("node_id").alias("exam"), "exam_date"), "exam").distinct())
    attended = (g.edges("attends").select(F.col("src").alias("student"), F.col("dst").alias("group"))
                .join(g.edges("group_of").select(F.col("src").alias("group"),
                                                 F.col("dst").alias("subject")), "group")
                .select("student", "subject").distinct())
    per_day = (attended.join(exams, "subject").groupBy("student", "exam_date")
               .agg(F.array_sort(F.collect_set("exam")).alias("exams")).where(F.size("exams") > 1))
    later = F.expr("slice(exams, at + 2, size(exams))")
    return (per_day.select("exam_date", "exams", F.posexplode("exams").alias("at", "exam_a"))
            .select("exam_date", "exam_a", F.explode(later).alias("exam_b"))
            .groupBy("exam_a", "exam_b", "exam_date").agg(F.count(F.lit(1)).alias("students")))


EXAM_CLASHES_SQL = VALID_EDGES_SQL + """,
sits AS (SELECT DISTINCT a.src AS student, e.src AS exam, n.exam_date
         FROM ve a JOIN ve g ON g.src = a.dst AND g.rel = 'group_of'
         JOIN ve e ON e.dst = g.dst AND e.rel = 'exam_in'
         JOIN graph_nodes n ON n.node_id = e.src
         WHERE a.rel = 'attends')
SELECT a.exam AS exam_a, b.exam AS exam_b, a.exam_date, COUNT(*) AS students
FROM sits a JOIN sits b ON b.student = a.student AND b.exam_date = a.exam_date AND a.exam < b.exam
GROUP BY 1, 2, 3
"""


UNIVERSITY = ["Student", "Lecturer", "Faculty", "Programme", "Subject", "Group", "Exam", "Grade"]


def enrich_campus_graph(spark: SparkSession, root: str, graph_dir: str | None = None) -> DataFrame:
    """Store the campus graph with averages and derived links; compare students from it.

    The university comes first, then the library is appended to it; edges that do not fit
    their type are set aside in a folder of each run.  Returns per student the stored average grade,
    the number of classmates and their mean average, and the distinct books borrowed.
    Running the job again on the same folder leaves the graph as it is.
    """
    folder = graph_dir or new_output_dir(spark, "campus_graph")
    store, given = GraphStore(spark, folder), read_graph(spark, root)
    check_dir = new_output_dir(spark, "edge_check")
    G.classify_edges(spark, given.nodes, given.raw_edges, G.EDGE_TYPES).write.parquet(check_dir)
    checked = spark.read.parquet(check_dir)
    university = F.col("label").isin(UNIVERSITY)
    store.add_nodes(given.nodes.where(university))
    inside = F.col("src_label").isin(UNIVERSITY) & F.col("dst_label").isin(UNIVERSITY)
    store.add_edges(checked.where("valid").where(inside))
    store.add_nodes(given.nodes.where(~university))
    store.add_edges(checked.where("valid").where(~inside))
    checked.where("NOT valid").write.parquet(new_output_dir(spark, "invalid_edges"))

    stored = G.PropertyGraph(store.nodes(), store.edges())
    store.set_property("average_grade", student_averages(stored))
    classmates = store.merge_edges("classmate", classmate_pairs(stored))
    store.merge_edges("is_author", lecturer_author_pairs(stored))

    averages = store.property("average_grade")
    both = classmates.select(F.inline(F.array(
        F.struct(F.col("src").alias("student"), F.col("dst").alias("node_id")),
        F.struct(F.col("dst").alias("student"), F.col("src").alias("node_id")))))
    mates = (both.join(averages, "node_id", "left").groupBy(F.col("student").alias("node_id"))
             .agg(F.count(F.lit(1)).alias("classmates"),
                  (F.sum(F.col("average_grade").cast(GRADE)).cast("double")
                   / F.count("average_grade")).alias("classmates_average")))
    books = (store.edges("borrowed").select(F.col("src").alias("node_id"), "dst").distinct()
             .groupBy("node_id").agg(F.count(F.lit(1)).alias("books")))
    return (store.nodes().where("label = 'Student'").select("node_id")
            .join(averages, "node_id", "left").join(mates, "node_id", "left")
            .join(books, "node_id", "left")
            .select("node_id", "average_grade", F.coalesce("classmates", F.lit(0)).alias("classmates"),
                    "classmates_average", F.coalesce("books", F.lit(0)).alias("books")))


ENRICH_CAMPUS_GRAPH_SQL = "WITH a AS (" + STUDENT_AVERAGE_GRADES_SQL + "), c AS (" + \
    LINK_CLASSMATES_SQL + "), l AS (" + VALID_EDGES_SQL + """
  SELECT src AS node_id, COUNT(DISTINCT dst) AS books FROM ve WHERE rel = 'borrowed' GROUP BY src),
m AS (SELECT b.x AS node_id, COUNT(*) AS classmates,
             CAST(SUM(CAST(a.average_grade AS DECIMAL(20,6))) AS DOUBLE)
               / NULLIF(COUNT(a.average_grade), 0) AS classmates_average
      FROM (SELECT src AS x, dst AS y FROM c UNION ALL SELECT dst, src FROM c) b
      JOIN a ON a.node_id = b.y GROUP BY 1)
SELECT a.node_id, a.average_grade, COALESCE(m.classmates, 0) AS classmates, m.classmates_average,
       COALESCE(l.books, 0) AS books
FROM a LEFT JOIN m ON m.node_id = a.node_id LEFT JOIN l ON l.node_id = a.node_id
"""
