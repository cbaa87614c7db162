"""Benchmark items in a corpus, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders.  Windows of
template words are hashed and joined with those of the benchmark.  A match counts only if
the values behind the placeholders are equal or correspond one to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snowgraph.llm.common import read_table, save
from snowgraph.llm.text_bytes import slices

# Template words of a window; a shorter item is one window.
WINDOW = 8
# Where fewer of a window's words are ordinary, numbers, names and units count as they stand.
LITERAL = 0.5
# An item is found in a document that holds this share of its words.
COVERED = 0.5
# Of the words found, this share must be equal as they stand: else two texts are merely built alike.
SAME = 0.6
# Benchmark windows that are sent to the tasks at once; more are handled in further passes.
BLOCK = 2_000_000

UNITS = frozenset("""mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t
    gram grams kilogram kilograms oz ounce ounces lb pound pounds ml cl l litre litres liter liters
    gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month
    months year years percent % $ € £ dollar dollars euro euros cent cents degree degrees
    kilometre kilometres kilometer kilometers metre metres meter meters""".split())
# Number words from two on in English, German, French and Spanish.
NUMBER_WORDS = {word: str(n) for words in (
    """two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty""",
    "zwei drei vier fünf sechs sieben acht neun zehn elf zwölf",
    "deux trois quatre cinq six sept huit neuf dix onze douze",
    "dos tres cuatro cinco seis siete ocho nueve diez") for n, word in enumerate(words.split(), 2)} | {
    word: str(n) for n, word in zip(range(30, 101, 10), """thirty forty fifty sixty seventy eighty
    ninety hundred""".split())}
# After these, a word with a capital letter is a noun, as in German, rather than a name.
ARTICLES = frozenset("""the der die das den dem des ein eine einen einem einer eines kein keine keinen
    im zum zur vom beim le la les un une du el los las una del""".split())
# Words that open sentences with a capital letter and are no names.
OPENERS = frozenset("""a about after all although an and another are as at because before both but by
    calculate can compute could did do does during each every explain find for from give given had has
    have he her his how however i if in into is it its let many more most my no not now of on one or
    our she should since so some suppose that the their then there these they this those to two under
    until was we were what when where which while who whose why will with would write you
    your""".split())
TOKEN = regex.compile(r"\p{N}+(?:[.,]\p{N}+)*|[\p{L}\p{M}]+|[%$€£]|[.!?\n\0]")

# What a token can be.
STOP, NUMBER, UNIT, CURRENCY, CAPITAL, OPENING_NAME, ARTICLE, TEXT_END = (1 << i for i in range(8))
# Placeholders in templates, and what they hash as.
KINDS = " #@%"
PLACEHOLDERS = np.array([0, *(xxh64_intdigest(f"\0{kind}") for kind in KINDS[1:])], "<u8")


def value(token: str) -> str:
    """What is compared where a token must be equal: no letter case, numbers in figures."""
    low = token.lower()
    return NUMBER_WORDS.get(low, low)


class _Marks(dict):
    """Hash of each token's value in the upper 56 bits and what it can be in the lower 8.

    They are remembered until there are many.
    """

    def __missing__(self, token: str) -> int:
        if len(self) > 200_000:
            self.clear()
        low = token.lower()
        upper = token[0] != low[0]
        marks = (STOP * (token in ".!?\n\0") | NUMBER * (token[0].isnumeric() or low in NUMBER_WORDS)
                 | UNIT * (low in UNITS) | CURRENCY * (token in "$€£")
                 | CAPITAL * (upper and not token.isupper())
                 | OPENING_NAME * (upper and low not in OPENERS)
                 | ARTICLE * (low in ARTICLES) | TEXT_END * (token == "\0"))
        self[token] = found = xxh64_intdigest(value(token)) >> 8 << 8 | marks
        return found


MARKS_OF = _Marks().__getitem__


class Template(NamedTuple):
    """The words of several texts, one after the other."""

    tokens: list[str]
    place: np.ndarray  # of each word among the tokens
    text: np.ndarray  # number of the text that holds it
    start: np.ndarray  # first word of each text
    value: np.ndarray  # hash of each word as it stands
    kind: np.ndarray  # 0 for an ordinary word, else the place of its placeholder in KINDS
    unsure: np.ndarray  # whether an ordinary word may be a name


def template(texts: list[str]) -> Template:
    """Words of ``texts``, with numbers, names and units told from ordinary ones.

    A name is a word with a capital letter inside a sentence, unless an article, a number or
    a unit comes before it; a unit follows or, as a currency sign, precedes a number.  Letter
    case is otherwise ignored.  A word that opens a sentence with a capital letter stands as
    an ordinary one, but may be a name.
    """
    tokens = TOKEN.findall("".join([t.replace("\0", " ") + "\0" for t in texts]))
    marks = np.fromiter(map(MARKS_OF, tokens), "<u8", len(tokens))
    now = marks.astype(np.uint8)
    before, after = np.roll(now, 1), np.roll(now, -1)  # the last token ends a text, as if before the first
    number = now & NUMBER != 0
    unit = (now & UNIT != 0) & ((before & NUMBER != 0) | (now & CURRENCY != 0) & (after & NUMBER != 0))
    opening = before & STOP != 0
    noun = (before & (ARTICLE | NUMBER) != 0) | np.roll(unit, 1)
    name = (now & CAPITAL != 0) & ~opening & ~noun
    kind = np.where(number, 1, np.where(unit, 2, np.where(name, 3, 0))).astype(np.uint8)
    place = np.flatnonzero(now & STOP == 0)
    text = (np.cumsum(now & TEXT_END != 0))[place]
    return Template(tokens, place, text, np.searchsorted(text, np.arange(len(texts))), marks[place] >> np.uint64(8),
                    kind[place], (opening & (now & OPENING_NAME != 0) & (kind == 0))[place])


def _rolled(each: np.ndarray, size: int) -> np.ndarray:
    n = len(each) - size + 1
    total = np.zeros(n, "<u8")
    for i in range(size):
        total ^= each[i:i + n]
        total *= np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _held(marked: np.ndarray, size: int) -> np.ndarray:
    """How many of each window's words are marked."""
    upto = np.concatenate([[0], np.cumsum(marked)])
    return upto[size:] - upto[:-size]


def window_hashes(words: Template, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes of all windows of ``size`` words, kinds of the words), for each reading of them.

    Words that may be names are read as words first and then as names.  Windows with too few
    ordinary words are hashed with the values behind their placeholders.  The hash 0 matches
    nothing: it stands for a lone placeholder, for windows that span two texts and for those
    that the second reading leaves as they are.
    """
    if len(words.place) < size:
        return
    apart = words.text[size - 1:] != words.text[:len(words.text) - size + 1]
    literal = _rolled(words.value, size) if size > 1 else np.uint64(0)
    for kind in (words.kind, np.where(words.unsure, 3, words.kind)):
        total = _rolled(np.where(kind > 0, PLACEHOLDERS[kind], words.value), size)
        total = np.where(_held(kind == 0, size) < LITERAL * size, literal, total)
        total[apart] = 0
        if kind is not words.kind:
            total[_held(words.unsure, size) == 0] = 0
        yield total, kind


def _slots(words: Template, kind: np.ndarray, at: int, size: int) -> tuple[list[int], list[str]]:
    """Places, and kinds with values, of the placeholders of one window."""
    held = (at + np.flatnonzero(kind[at:at + size])).tolist()
    return held, [KINDS[kind[i]] + value(words.tokens[words.place[i]]) for i in held]


def _item_windows(items: DataFrame) -> DataFrame:
    """(item_no, item_at, size, hash, item_slots, item_places, item_words) of every window of the benchmark."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for no, text in zip(batch["item_no"], batch["text"]):
                words = template([text])
                n = len(words.place)
                size = min(WINDOW, n)
                for hashes, kind in window_hashes(words, size) if n else ():
                    for at in np.flatnonzero(hashes).tolist():
                        places, slots = _slots(words, kind, at, size)
                        rows.append((no, at, size, int(hashes[at:at + 1].view("<i8")[0]), slots, places, n))
            yield pd.DataFrame(rows, columns=["item_no", "item_at", "size", "hash", "item_slots",
                                              "item_places", "item_words"])

    return items.mapInPandas(run, "item_no long, item_at int, size int, hash long, "
                                  "item_slots array<string>, item_places array<int>, item_words int")


def _hits(texts: DataFrame, sizes: list[int], hashes: np.ndarray) -> DataFrame:
    """Windows of ``texts`` (doc_no, text) whose hash is among ``hashes``."""
    wanted = texts.sparkSession.sparkContext.broadcast(np.sort(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value
        # Most windows are ruled out by some bits of their hash.
        some = np.zeros(1 << 22, bool)
        some[known & np.uint64(len(some) - 1)] = True
        for batch in slices(batches, 1):
            rows, numbers = [], batch.column(0).to_pylist()
            words = template(batch.column(1).to_pylist())
            for size in sizes:
                for found, kind in window_hashes(words, size):
                    maybe = np.flatnonzero(some[found & np.uint64(len(some) - 1)] & (found != 0))
                    place = np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)
                    for at in maybe[known[place] == found[maybe]].tolist():
                        text = words.text[at]
                        rows.append((numbers[text], at - int(words.start[text]), size,
                                     int(found[at:at + 1].view("<i8")[0]), _slots(words, kind, at, size)[1]))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(),
                                                          pa.int64(), pa.list_(pa.string())))],
                ["doc_no", "doc_at", "size", "hash", "doc_slots"])

    return texts.mapInArrow(run, "doc_no long, doc_at int, size int, hash long, "
                                 "doc_slots array<string>")


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
               text: str = "text", covered: float = COVERED) -> DataFrame:
    """(key, item_key, share) for each document that holds most of a benchmark item.

    ``share`` is the part of the item's words, at least ``covered``, that lie in matching
    windows.  Of several copies in one document the fullest counts.  Changed values must
    correspond one to one throughout a copy, also where words were added to it; windows in
    which they do not are left out.  Most of the words found must be equal as they stand.
    Windows made up mostly of numbers, names and units must be equal word for word.  As
    rows of numbers recur by chance, such windows alone count only if they hold the whole
    item.  Null and empty texts match nothing, nor does an item of one number.  Rows that
    repeat a key are one document or item; a null key stays null.
    """
    # The benchmark is read in blocks of a fixed number of windows, whatever its size.
    bench = save(_item_windows(items.where(F.length(text) > 0).select(
        F.col(item_key).cast("long").alias("item_no"), F.col(text).alias("text"))), "item_windows")
    distinct = bench.select("hash", "size").distinct()
    blocks = -(-distinct.count() // BLOCK)
    texts = docs.where(F.length(text) > 0).select(F.col(key).cast("long").alias("doc_no"),
                                                  F.col(text).alias("text"))
    hits = None
    for no in range(blocks):
        some = distinct.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == no).toPandas()
        found = _hits(texts, sorted(set(some["size"])), some["hash"].to_numpy().view("<u8"))
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = _hits(texts, [], np.zeros(1, "<u8"))
    hits = save(hits, "template_hits")

    pairs = F.arrays_zip(F.col("doc_slots").alias("a"), F.col("item_slots").alias("b"))
    changed = F.filter(F.arrays_zip(F.col("doc_slots").alias("a"), F.col("item_slots").alias("b"),
                                    F.col("item_places").alias("at")), lambda p: p["a"] != p["b"])
    windows = (hits.join(bench, ["hash", "size"])
               .select("doc_no", "item_no", "item_words", "item_at", "size",
                       (F.col("doc_at") - F.col("item_at")).alias("shift"), pairs.alias("pairs"),
                       F.transform(changed, lambda p: p["at"]).alias("changed")))
    aligned = windows.groupBy("doc_no", "item_no", "item_words", "shift").agg(
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
        F.collect_set(F.struct("item_at", "size", "pairs", "changed")).alias("windows"))
    # Alignments close to each other belong to one copy with words added or left out.
    of_item = W.partitionBy("doc_no", "item_no").orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(of_item) > F.col("item_words") / 2
    copies = (aligned.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("copy", F.sum("apart").over(of_item)))
    # The longest alignment of a copy decides what a changed value corresponds to.
    main = F.max_by("pairs", F.struct(F.size("windows"), "shift")).over(
        W.partitionBy("doc_no", "item_no", "copy"))
    # A changed value clashes with any other pair that shares one of its two sides.
    clashes = F.filter("pairs", lambda p: (p["a"] != p["b"]) & F.exists(
        "known", lambda q: (p["a"] == q["a"]) != (p["b"] == q["b"])))
    kept = (copies.withColumn("known", F.array_union("pairs", main))
            .withColumn("clashes", clashes)
            .withColumn("windows", F.filter("windows", lambda w: ~F.arrays_overlap(
                w["pairs"], F.col("clashes"))))
            .select("doc_no", "item_no", "item_words", "copy",
                    F.array_distinct(F.flatten(F.transform("windows", lambda w: F.sequence(
                        w["item_at"], w["item_at"] + w["size"] - 1)))).alias("words"),
                    F.flatten("windows.changed").alias("changed"),
                    F.exists("windows", lambda w: F.size(w["pairs"]) <= (1 - LITERAL) * w["size"])
                    .alias("telling")))
    distinct_of = lambda c: F.size(F.array_distinct(F.flatten(F.collect_list(c))))
    return (kept.groupBy("doc_no", "item_no", "item_words", "copy")
            .agg(distinct_of("words").alias("n"), distinct_of("changed").alias("n_changed"),
                 F.max("telling").alias("telling"))
            .where(F.col("telling") | (F.col("n") == F.col("item_words")))
            .where(F.col("n") - F.col("n_changed") >= SAME * F.col("n"))
            .groupBy(F.col("doc_no").alias(key), F.col("item_no").alias(item_key))
            .agg(F.max(F.col("n") / F.col("item_words")).alias("share"))
            .where(F.col("share") >= covered))


def remove_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = find_leaks(docs, items, key).select(F.col(key).alias("leak_")).distinct()
    return docs.join(leaks.hint("merge"), F.col(key).eqNullSafe(F.col("leak_")), "left_anti")


def documents_with_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the share of its words."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
