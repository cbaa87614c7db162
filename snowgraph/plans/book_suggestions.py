"""Suggesting books to students from what readers of the same books borrowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowgraph.operators.cooccurrence import stored_pair_counts
from snowgraph.operators.relational import top_n_per_group
from snowgraph.plans.campus import VALID_EDGES_SQL, read_graph
from snowgraph.session import new_output_dir


def _shared_readers(loans: DataFrame) -> DataFrame:
    """(book, other, together, bits): the students who borrowed both books, in either order.

    ``bits`` is the number of binary digits of ``together``.
    """
    pairs = stored_pair_counts(loans, "student", "book").withColumn("bits", F.length(F.bin("together")))
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("book"), F.col("b").alias("other"), "together", "bits"),
        F.struct(F.col("b").alias("book"), F.col("a").alias("other"), "together", "bits"))))


def _near_the_top(loans: DataFrame, shared: DataFrame, k: int) -> DataFrame:
    """(student, other): every book that can be among a student's best ``k``, and few more.

    If ``k`` books besides the student's own share ``2^x`` readers with one of these, then a
    book of the best ``k`` scores as much, and shares at least ``2^x / own books`` readers with
    one of them.  Pairs of books are looked up by the binary digits of their readers, so
    the many weak pairs of a popular book are never walked over.
    """
    lower = Window.partitionBy("book").orderBy(F.desc("bits"))
    steps = (shared.groupBy("book", "bits").agg(F.count(F.lit(1)).alias("n"))
             .select("book", "bits", F.sum("n").over(lower).alias("others")))
    own = loans.groupBy("student").agg(F.count(F.lit(1)).alias("own"))
    # A score over several books may be that many times the largest of its parts.
    spread = F.when(F.col("own") > 1, F.length(F.bin(F.col("own") - 1))).otherwise(0)
    least = (loans.join(own, "student").join(steps, "book").groupBy("student")
             .agg(F.max(F.when(F.col("others") >= F.col("own") + k, F.col("bits") - spread)).alias("least")))
    wanted = (loans.join(least, "student").join(steps.select("book", "bits"), "book")
              .where("bits >= coalesce(least, 0)").select("student", "book", "bits"))
    return wanted.join(shared, ["book", "bits"]).select("student", "other").distinct()


def recommend_books(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Up to ``k`` books per student that they have not borrowed, but readers of their books did.

    The score counts the paths student - book - other reader - suggested book; a reader who
    shares two books counts twice.  Instead of walking over readers, whose number squares for a
    popular book, the job counts once per pair of books how many students borrowed both, and adds
    these counts up over each student's books, for the books that can be among the best.
    """
    g = read_graph(spark, root)
    path = new_output_dir(spark, "loans")
    g.edges("borrowed").select(F.col("src").alias("student"), F.col("dst").alias("book")).distinct().write.parquet(
        f"{path}/loans")
    loans = spark.read.parquet(f"{path}/loans")
    _shared_readers(loans).write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    _near_the_top(loans, shared, k).write.parquet(f"{path}/candidates")
    # Both sides come straight from a shuffle, so the readers of a popular book are split over tasks.
    scores = (spark.read.parquet(f"{path}/candidates").join(loans, "student")
              .join(shared.drop("bits"), ["book", "other"], "left").groupBy("student", "other")
              .agg(F.sum("together").alias("score"), F.max(F.col("book") == F.col("other")).alias("read"))
              .where("NOT read").select("student", F.col("other").alias("book"), "score"))
    top = top_n_per_group(scores, ["student"], [F.desc("score"), F.asc("book")], k)
    titles = g.vertices("Book").select(F.col("node_id").alias("book"), "book_title")
    return top.join(titles, "book").select(F.col("student").alias("student_id"), "rank",
                                           F.col("book").alias("book_id"), "book_title", "score")


RECOMMEND_BOOKS_SQL = VALID_EDGES_SQL + """,
loans AS (SELECT DISTINCT src AS student, dst AS book FROM ve WHERE rel = 'borrowed'),
scores AS (SELECT s.student, b.book, COUNT(*) AS score
           FROM loans s JOIN loans t ON t.book = s.book AND t.student <> s.student
           JOIN loans b ON b.student = t.student
           WHERE NOT EXISTS (SELECT 1 FROM loans o WHERE o.student = s.student AND o.book = b.book)
           GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY student ORDER BY score DESC, book) AS rank FROM scores)
SELECT student AS student_id, CAST(rank AS INTEGER) AS rank, book AS book_id, n.book_title, score
FROM ranked JOIN graph_nodes n ON n.node_id = ranked.book WHERE rank <= 5
"""
