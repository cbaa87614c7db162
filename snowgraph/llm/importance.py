"""Resampling documents so that they resemble a target collection.

Texts become counts of hashed words and word runs.  A document is weighed by how much
likelier its features are in the target than in the corpus, and a weighted sample without
replacement is drawn by adding seeded Gumbel noise to the weights and taking the highest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.llm import text_bytes
from snowgraph.llm.common import read_table, save
from snowgraph.operators.running import running_totals

# Longest stretch that is looked up byte by byte; longer features are folded from stretches.
BLOCK = 64
# Bytes of features that are hashed at a time.
FEATURE_BYTES = 1 << 20
ADDED = ("n_words", "n_features", "weight", "score", "rank")

# Digits, lower-case letters and every byte of characters outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _zeros(n: int) -> int:
    return zlib.crc32(bytes(n))


# CRC-32 is linear over XOR but for a constant that depends on the length alone.  A byte
# therefore contributes a fixed value, given how many bytes of the feature follow it.
CONTRIBUTION = np.array([[zlib.crc32(bytes([b]) + bytes(after)) ^ _zeros(after + 1) for b in range(256)]
                         for after in range(BLOCK)], np.uint32)
LENGTH_CONSTANT = np.array([_zeros(n) for n in range(BLOCK + 1)], np.uint32)
# What each byte of a checksum becomes when BLOCK more bytes follow.
CARRIED = np.array([[zlib.crc32((b << 8 * i).to_bytes(4, "little") + bytes(BLOCK - 4)) ^ _zeros(BLOCK)
                     for b in range(256)] for i in range(4)], np.uint32)


def _carry(state: np.ndarray) -> np.ndarray:
    return (CARRIED[0][state & 0xFF] ^ CARRIED[1][state >> 8 & 0xFF]
            ^ CARRIED[2][state >> 16 & 0xFF] ^ CARRIED[3][state >> 24])


def _stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of the contributions of each stretch of at most BLOCK bytes; none is empty."""
    out = np.empty(len(starts), np.uint32)
    total = np.cumsum(ends - starts)
    first = 0
    while first < len(starts):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + FEATURE_BYTES, "right")))
        start, length = starts[first:last], (ends - starts)[first:last]
        begin = np.cumsum(length) - length
        place = np.arange(begin[-1] + length[-1]) - np.repeat(begin, length)
        values = CONTRIBUTION[np.repeat(length, length) - 1 - place, data[np.repeat(start, length) + place]]
        out[first:last] = np.bitwise_xor.reduceat(values, begin)
        first = last
    return out


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``; spans may overlap and are not empty."""
    length = ends - starts
    if not len(length) or length.max() <= BLOCK:
        return _stretches(data, starts, ends) ^ LENGTH_CONSTANT[length] if len(length) else length.astype(np.uint32)
    # The first stretch of a long span is the short one, so that whole ones follow it.
    blocks = -(-length // BLOCK)
    first = np.cumsum(blocks) - blocks
    no = np.arange(blocks.sum()) - np.repeat(first, blocks)
    stop = np.repeat(ends, blocks) - BLOCK * (np.repeat(blocks, blocks) - 1 - no)
    values = _stretches(data, np.maximum(stop - BLOCK, np.repeat(starts, blocks)), stop)
    constant = LENGTH_CONSTANT[length - BLOCK * (blocks - 1)]
    state, open_ = values[first] ^ constant, np.flatnonzero(blocks > 1)
    step = 1
    while len(open_):
        # The constant of a length is the checksum of that many zero bytes, and is carried on.
        state[open_] = _carry(state[open_]) ^ values[first[open_] + step] ^ LENGTH_CONSTANT[BLOCK]
        step += 1
        open_ = open_[blocks[open_] > step]
    return state


def _feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, features of each text, and the buckets of all features by text."""
    data, text_starts = text_bytes.joined(texts)
    starts, ends = text_bytes.words(data, WORD_BYTES)
    text_of = np.searchsorted(text_starts, starts, "right") - 1
    if longest > 1:
        # Words that one space parts, so that every run of words is one span.
        length = ends - starts
        new_ends = np.cumsum(length + 1) - 1
        packed = np.full(int(length.sum()) + len(length), 0x20, np.uint8)
        shift = np.repeat(new_ends - ends, length)
        inside = np.flatnonzero(WORD_BYTES[data])
        packed[inside + shift] = data[inside]
        data, starts, ends = packed, new_ends - length, new_ends
    found, owners = [], []
    for n in range(1, min(longest, len(starts)) + 1):
        last = len(starts) - n + 1
        whole = np.flatnonzero(text_of[:last] == text_of[n - 1:])
        found.append(crc32_of_spans(data, starts[whole], ends[whole + n - 1]) % np.uint32(buckets))
        owners.append(text_of[whole])
    owner = np.concatenate([*owners, np.zeros(0, np.int64)]).astype(np.int64)
    values = np.concatenate([*found, np.zeros(0, np.uint32)]).astype(np.int32)
    return (np.bincount(text_of, minlength=len(texts)), np.bincount(owner, minlength=len(texts)),
            values[np.argsort(owner, kind="stable")])


def with_features(docs: DataFrame, text: str = "text", longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """(doc, n_words, features): each row of ``docs`` but its text, and its features' buckets.

    Features are all runs of 1 to ``longest`` words joined by a space, repeats included.  A
    word is a run of digits, letters and characters outside ASCII, with A-Z lower-cased.  The
    bucket is the CRC-32 of the feature modulo ``buckets``.  A null text has no features.
    """
    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.col(text).alias("text"), F.struct(F.lit(0).alias("_"), *rest).alias("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in text_bytes.slices(batches):
            n_words, n_features, values = _feature_buckets(some.column(0), longest, buckets)
            offsets = pa.array(np.concatenate([[0], np.cumsum(n_features)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [some.column(1), pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(values))],
                ["doc", "n_words", "features"])

    schema = rows.select("doc", F.lit(0).cast("long").alias("n_words"),
                         F.array(F.lit(0)).alias("features")).schema
    return rows.mapInArrow(run, schema)


def _bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """Per bucket, 1000 times the logarithm of how much likelier it is in ``target``.

    Only one row per bucket reaches the driver.
    """
    counted = (corpus.select(F.lit(0).alias("side"), F.explode("features").alias("bucket"))
               .union(target.select(F.lit(1), F.explode("features")))
               .groupBy("bucket").agg(F.count(F.when(F.col("side") == 0, 1)).alias("corpus"),
                                      F.count(F.when(F.col("side") == 1, 1)).alias("target"))).toArrow()
    s, t = np.zeros(buckets), np.zeros(buckets)
    s[counted["bucket"].to_numpy()] = counted["corpus"].to_numpy()
    t[counted["bucket"].to_numpy()] = counted["target"].to_numpy()
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
             longest: int = 2, buckets: int = 10_000, percent: int = 10, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents so that the sample resembles ``target``.

    ``target`` has a column ``text``.  Returns every row of ``docs`` without its text, with
    ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, which replace columns of these
    names.  The rank counts from 1 over the drawn documents, highest score first, and is null for
    the others; ties go to the smaller key.  Texts of fewer than ``least_words`` words are
    weighed, but neither drawn nor counted.  A null text has no words, and a null key hashes as
    empty text.  Rows equal in key and text score alike.
    """
    docs = docs.drop(*(c for c in ADDED if c not in (key, text)))
    kept = save(with_features(docs, text, longest, buckets), "features")
    gains = _bucket_gains(kept, with_features(target.select("text"), "text", longest, buckets), buckets)

    @F.pandas_udf("long")
    def weigh(features):
        return features.map(lambda f: int(gains[f].sum()) if len(f) else 0)

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("doc")[key].cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = save(kept.select("doc", "n_words", F.size("features").cast("long").alias("n_features"),
                              weigh("features").alias("weight"), noise.alias("noise"))
                  .withColumn("score", F.col("weight") + F.col("noise")), "scores")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = running_totals(able, [F.col("score").desc(), F.col("doc")[key].asc_nulls_last()],
                            {"rank": F.lit(1)})
    place = F.when(F.col("rank") < drawn, F.col("rank") + 1).cast("long")
    out = ranked.withColumn("rank", place).unionByName(
        scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
    return out.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != text), *ADDED)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, root, "benchmark"), longest=1).select(
        "doc_id", "n_features", "weight", "score", "rank")
