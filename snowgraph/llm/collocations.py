"""Phrases whose words stand together more often than chance, counted in bounded memory.

Texts are read twice for candidates and once for exact counts.  First, hashed words and
pairs, then longer phrases made of frequent pairs, are dealt into hash partitions.  Each
partition keeps a Misra-Gries summary, which loses no phrase that reaches the threshold.  The
survivors set bits in a filter of fixed size, and a last pass counts the phrases it lets
through exactly, by their text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.llm import text_bytes
from snowgraph.llm.common import read_table, save
from snowgraph.operators.relational import top_n_per_group

NO_LANGUAGE = "und"
SLICE = 4 << 20
# Counters that a summary starts with.  It grows where these could lose a frequent phrase.
CAPACITY = 1 << 20
FILTER_BITS = 27
# Counted phrases that a task holds before it adds up equal ones.
HELD = 1 << 20

SPACES = [0x20, 0x09]
BREAKS = [*b".,;:!?", *range(0x0A, 0x0E)]
WORD_BYTES, BREAK_BYTES = np.ones(256, bool), np.zeros(256, bool)
WORD_BYTES[SPACES + BREAKS] = False
BREAK_BYTES[BREAKS] = True

ODD = 0x9E3779B97F4A7C15
PAGE = 4096


def _mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every bit depending on all others."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93)):
        h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
    return h ^ h >> np.uint64(32)


def _power_series(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2 ** 64."""
    factors = np.full(n, base % 2**64, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


FIRST_POWERS = {base: _power_series(base, PAGE) for base in (ODD, pow(ODD, -1, 2**64))}


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each exponent, modulo 2 ** 64, put together from two short tables."""
    pages = _power_series(pow(base, PAGE, 2**64), int(exponents.max(initial=0)) // PAGE + 1)
    return FIRST_POWERS[base][exponents % PAGE] * pages[exponents // PAGE]


class Phrases:
    """The words of a slice of documents, and hashes of all phrases of some length."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        self.data, text_starts = text_bytes.joined(texts)
        self.starts, self.ends = text_bytes.words(self.data, WORD_BYTES)
        text_of = np.searchsorted(text_starts, self.starts, "right") - 1
        coded = pc.fill_null(languages, NO_LANGUAGE).dictionary_encode()
        self.languages = coded.dictionary.to_pylist()
        self.language = coded.indices.to_numpy()[text_of]
        seeds = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in self.languages]
        self.seed = np.array(seeds, np.uint64)[self.language]
        # A piece ends at a punctuation mark or line break.
        self.piece = np.cumsum(BREAK_BYTES[self.data], dtype=np.int32)[self.starts]
        summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            (self.data.astype(np.uint64) + np.uint64(1)) * _powers(ODD, np.arange(len(self.data))))])
        self.word = _mixed((summed[self.ends] - summed[self.starts]) * _powers(pow(ODD, -1, 2**64), self.starts)
                           + (self.ends - self.starts).astype(np.uint64))

    def hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``n`` words, and the phrases' hashes."""
        last = max(0, len(self.word) - n + 1)
        h = self.seed[:last]
        for i in range(n):
            h = (h ^ self.word[i:last + i]) * np.uint64(ODD) + np.uint64(n)
        at = np.flatnonzero(self.piece[:last] == self.piece[n - 1:])
        return at, _mixed(h[at])

    def text(self, at: int, n: int) -> str:
        return b" ".join(self.data[self.starts[at]:self.ends[at + n - 1]].tobytes().split()).decode()


class PhraseFilter:
    """A bit for each hash that may be frequent; others share it now and then."""

    def __init__(self, words: np.ndarray, bits: int):
        self.words, self.shift = words, np.uint64(64 - bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.shift
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class Summary:
    """Misra-Gries counters: each is too low by at most ``error``, which stays below the threshold.

    With more counters than the counted mass divided by the threshold that always holds.
    Where they turn out too few, their number doubles.
    """

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.error = threshold, capacity, 0
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((hashes, counts))
        self.n_waiting += len(hashes)
        if self.n_waiting > self.capacity:
            self._merge()

    def _merge(self) -> None:
        hashes, counts = (np.concatenate(x) for x in zip((self.hashes, self.counts), *self.waiting))
        self.hashes, place = np.unique(hashes, return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.hashes)).astype(np.int64)
        self.waiting, self.n_waiting = [], 0
        while len(self.hashes) > self.capacity:
            least = len(self.hashes) - self.capacity - 1
            cut = int(np.partition(self.counts, least)[least])
            if self.error + cut >= self.threshold:
                self.capacity *= 2
                continue
            self.error += cut
            left = self.counts > cut
            self.hashes, self.counts = self.hashes[left], self.counts[left] - cut

    def survivors(self) -> np.ndarray:
        """Every hash added ``threshold`` times or more, and perhaps some others."""
        if self.waiting:
            self._merge()
        return self.hashes[self.counts + self.error >= self.threshold]


def _candidates(phrases: Phrases, lengths: Sequence[int],
                known: PhraseFilter | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, first words, hashes) of phrases; long ones only where all their pairs are known."""
    frequent = np.zeros(len(phrases.word), bool)
    if max(lengths) > 2:
        pairs, hashes = phrases.hashes(2)
        frequent[pairs] = known.holds(hashes)
    for n in lengths:
        at, hashes = phrases.hashes(n)
        if n > 2:
            left = np.logical_and.reduce([frequent[at + i] for i in range(n - 1)])
            at, hashes = at[left], hashes[left]
        yield n, at, hashes


def _hash_ranges(parts: int) -> np.ndarray:
    """Where the equal ranges of hashes begin that the partitions own."""
    return np.array([-(-(i << 64) // parts) for i in range(parts)], np.uint64)


def _survivors(docs: DataFrame, lengths: Sequence[int], known: Broadcast | None,
               threshold: int, capacity: int) -> DataFrame:
    """(hash): every phrase of these lengths found ``threshold`` times, and perhaps some more."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _hash_ranges(parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in text_bytes.slices(batches, 1, SLICE):
            found = _candidates(Phrases(some.column(1), some.column(0)), lengths, known and known.value)
            hashes, counts = np.unique(np.concatenate([h for *_, h in found]), return_counts=True)
            edges = [*np.searchsorted(hashes, bounds), len(hashes)]
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), cut(hashes),
                                              cut(counts.astype(np.uint32))], ["part", "hashes", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(threshold, capacity)
        for batch in batches:
            for hashes, counts in zip(batch.column(1), batch.column(2)):
                summary.add(np.frombuffer(hashes.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32))
        yield pa.RecordBatch.from_arrays([pa.array(summary.survivors().view(np.int64))], ["hash"])

    return (docs.mapInArrow(deal, "part int, hashes binary, counts binary")
            .repartitionById(parts, F.col("part")).mapInArrow(summarise, "hash long"))


def _filter_of(hashes: DataFrame, bits: int) -> PhraseFilter:
    """The filter's set words come to the driver: ``2 ** bits / 4`` bytes at most."""
    place = F.shiftrightunsigned("hash", 64 - bits)
    found = (hashes.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))).toArrow()
    table = np.zeros(1 << bits - 6, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return PhraseFilter(table, bits)


def _added_up(counted: list[pa.Table]) -> pa.Table:
    """The tables of (part, lang, phrase, count) as one, sorted by part."""
    keys = ["part", "lang", "phrase"]
    sums = pa.concat_tables(counted).group_by(keys).aggregate([("count", "sum")])
    return sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"]).sort_by("part")


def _packed(counted: pa.Table) -> pa.RecordBatch:
    """One row per part with lists of its phrases, so that few rows are shuffled."""
    parts, starts = np.unique(counted["part"].to_numpy(), return_index=True)
    offsets = pa.array([*starts, len(counted)], pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.concat_arrays(counted[c].chunks)) for c in ("lang", "phrase", "count")]
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *lists], ["part", "lang", "phrase", "count"])


def phrase_counts(docs: DataFrame, longest: int = 5, threshold: int = 100, text: str = "text",
                  language: str = "lang", capacity: int = CAPACITY, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, count) of all phrases of up to ``longest`` words found ``threshold`` times.

    Counts are per language and exact.  One more row per language, with a null phrase, counts all
    its words.  Texts end a phrase at ``.,;:!?`` and line breaks; A-Z is lower-cased; blanks
    part words.  A null text is empty, and a null language is ``und``.
    """
    share = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.col(language).cast("string"), F.col(text))
    found = save(_survivors(docs, range(1, min(longest, 2) + 1), None, threshold, capacity), "phrases")
    shared = share(_filter_of(found, filter_bits))
    if longest > 2:
        longer = save(_survivors(docs, range(3, longest + 1), shared, threshold, capacity), "phrases")
        shared = share(_filter_of(found.union(longer), filter_bits))
    lengths = range(1, longest + 1)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _hash_ranges(parts)

    def count(some: pa.RecordBatch, known: PhraseFilter) -> pa.Table:
        phrases = Phrases(some.column(1), some.column(0))
        totals = np.bincount(phrases.language, minlength=len(phrases.languages))
        owners, langs, texts, counts = [0 * totals], [np.arange(len(totals))], [None] * len(totals), [totals]
        for n, at, hashes in _candidates(phrases, lengths, known):
            left = known.holds(hashes)
            found, first, times = np.unique(hashes[left], return_index=True, return_counts=True)
            first = at[left][first]
            owners.append(np.searchsorted(bounds, found, "right") - 1)
            langs.append(phrases.language[first])
            texts += [phrases.text(i, n) for i in first.tolist()]
            counts.append(times)
        names = pa.array(phrases.languages, pa.string()).take(pa.array(np.concatenate(langs)))
        return pa.table({"part": pa.array(np.concatenate(owners), pa.int32()), "lang": names,
                         "phrase": pa.array(texts, pa.string()), "count": pa.array(np.concatenate(counts), pa.int64())})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for some in text_bytes.slices(batches, 1, SLICE):
            held.append(count(some, shared.value))
            if sum(map(len, held)) > HELD:
                yield _packed(_added_up(held))
                held = []
        if held:
            yield _packed(_added_up(held))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            sizes = pc.list_value_length(batch.column(3)).to_numpy()
            held.append(pa.table([pa.array(np.repeat(batch.column(0).to_numpy(), sizes)),
                                  *(batch.column(i).flatten() for i in (1, 2, 3))],
                                 ["part", "lang", "phrase", "count"]))
            if sum(map(len, held)) > HELD + 2 * len(held[0]):
                held = [_added_up(held)]
        if held:
            sums = _added_up(held)
            wanted = pc.or_(pc.is_null(sums["phrase"]), pc.greater_equal(sums["count"], threshold))
            yield from sums.filter(wanted).select(["lang", "phrase", "count"]).to_batches()

    return (docs.mapInArrow(deal, "part int, lang array<string>, phrase array<string>, count array<long>")
            .repartitionById(parts, F.col("part")).mapInArrow(add_up, "lang string, phrase string, count long"))


def collocations(docs: DataFrame, longest: int = 5, threshold: int = 100, top: int = 2000,
                 covered_percent: int = 100, **settings) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together more than by chance.

    A phrase of 2 to ``longest`` words found a >= ``threshold`` times is cut after each of its
    words.  A cut into parts found l and r times scores 1000 * a * n / (l * r), rounded down, in a
    language of n words, and the lowest score counts (of equal ones, the first cut).  A phrase is
    left out where a longer one holds it and has ``covered_percent`` of its count.  Returns lang, rank,
    phrase, a, l, r, n and score.  ``settings`` go to :func:`phrase_counts`, which says how texts
    are read and what nulls mean.
    """
    counts = save(phrase_counts(docs, longest, threshold, **settings), "phrases")
    words = F.split("phrase", " ")
    phrases = (counts.where("phrase IS NOT NULL").select("lang", "phrase", F.col("count").alias("a"),
                                                         words.alias("words")).where(F.size("words") > 1))
    part = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    of = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(n))

    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.size("words")).alias("rest"))
            .join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
            .join(counts.where("phrase IS NULL").select("lang", F.col("count").alias("n")), "lang"))
    # Whole division of decimals is exact beyond 64 bits.
    score = F.expr("(1000 * CAST(a AS DECIMAL(15)) * CAST(n AS DECIMAL(17)))"
                   " div (CAST(l AS DECIMAL(15)) * CAST(r AS DECIMAL(15)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    covers = (phrases.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True))
    left = scored.join(covers, ["lang", "phrase"], "left").where(alone)
    return (top_n_per_group(left, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language over all documents."""
    return collocations(read_table(spark, root, "documents"))
