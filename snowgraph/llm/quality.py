"""Quality classifier trained on the votes of heuristics and, where there are any, labels.

Overlapping heuristics vote on every document.  Expectation maximisation estimates how far
each heuristic can be trusted, and the resulting probabilities train a linear scorer over
hashed words, which then judges documents on which the heuristics are silent.  Known labels
correct these probabilities, so that the scorer learns faults that no heuristic knows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.llm.common import read_table

# The linear scorer is fitted on about this many documents; votes are counted over all.
TRAINING_ROWS = 10_000
# A label counts this much, and the heuristics' probability the rest.
LABEL_WEIGHT = 0.9
# Lengths of word beginnings that are features where several words of a text share them.
BEGINNINGS = (5, 7)
FEATURES = 1 << 17
THRESHOLD = 0.5
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+|[\d_]+")
# Shares of votes '0' and '1' expected on sound and on faulty documents, each times its
# weight against the votes counted: heuristics seldom accuse a sound document.
USUAL = ((4.999, 0.001), (0.07, 0.03))

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""the and of to in is that for it with was on are as this be at by an or
    der die das und von zu den mit ist ein eine im auf für des dem nicht sich auch als
    le la les des et un une du dans que est pour au en par sur pas qui ce avec
    el los las y de del se por con una para no es lo su al como""".split())
INSULTS = frozenset("""idiot idiots moron morons clown clowns scum loser losers fool fools jerk
    jerks imbecile imbeciles cretin bastard bastards trash vermin pig pigs""".split())
CONTEMPT = frozenset("""stupid pathetic worthless disgusting dumb useless ugly filthy idiotic
    brainless repulsive despicable""".split())
SYMBOLS = np.array([chr(i) in "#$%&*+<=>[\\]^_`{|}~" for i in range(256)])


def _between(value: float, fine: float, bad: float) -> str:
    """'0' (no fault) up to ``fine``, '1' (fault) from ``bad`` on, else '-' (no vote)."""
    return "0" if value <= fine else "1" if value >= bad else "-"


def junk_votes(text: str) -> str:
    """Votes for "this is junk": symbols, capitals, exclamations, word length, function
    words and repetition.  Texts of under five words get no vote."""
    words = text.split()
    n = len(words)
    if n < 5:
        return "------"
    bytes_ = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    letters = max(1, bytes_[65:91].sum() + bytes_[97:123].sum())
    common = sum(map(FUNCTION_WORDS.__contains__, text.lower().split()))
    return "".join((
        _between(bytes_[SYMBOLS].sum() / n, 0.05, 0.3),
        _between(bytes_[65:91].sum() / letters, 0.2, 0.5),
        _between(bytes_[33] / n, 0.1, 0.3),
        _between(len(text) / n, 9, 13),
        _between(-common / n, -0.06, -0.015) if n >= 50 else "-",
        _between(-len(set(words)) / n, -0.3, -0.1) if n >= 50 else "-"))


def abuse_votes(text: str) -> str:
    """Votes for "this is abusive": insults, words of contempt, and two different ones."""
    words = set(text.lower().replace(".", " ").replace(",", " ").replace("!", " ").split())
    insults, contempt = len(words & INSULTS), len(words & CONTEMPT)
    return "".join("01"[x] for x in (insults > 0, contempt > 0, insults + contempt > 1))


FAULTS: dict[str, Callable[[str], str]] = {"junk": junk_votes, "abuse": abuse_votes}


def estimate(counts: dict[str, int], usual: tuple = USUAL, rounds: int = 200) -> tuple[dict[str, float], np.ndarray]:
    """Probability of a fault for each pattern of votes, and each labeller's accuracies.

    Labellers are taken as independent given the truth.  The accuracies are the chances of
    voting '0' on a sound and '1' on a faulty document.  They lean to ``usual``, so that
    a fault which only one labeller can see is not outvoted.
    """
    votes = np.array([["01-".index(v) for v in pattern] for pattern in counts])
    n = np.fromiter(counts.values(), float)
    seen = votes[:, :, None] == np.arange(2)  # an abstention says nothing
    p = np.where((votes == 1).any(axis=1), 0.9, 0.02)
    prior = n.sum() * np.array(usual)
    for _ in range(rounds):
        share = (n * p).sum() / n.sum()
        rates = []
        for weight, usual in zip((n * (1 - p), n * p), prior):
            count = np.einsum("p,pjv->jv", weight, seen) + np.array(usual)
            rates.append(count / count.sum(axis=1, keepdims=True))
        sound, faulty = (np.einsum("pjv,jv->p", seen, np.log(r)) for r in rates)
        odds = np.log(max(share, 1e-9)) - np.log(max(1 - share, 1e-9)) + faulty - sound
        before, p = p, 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(p - before).max() < 1e-6:
            break
    return dict(zip(counts, p.tolist())), np.stack([rates[0][:, 0], rates[1][:, 1]], axis=1)


def features(text: str, votes: list[str]) -> list[int]:
    """Hashed buckets of the votes, of the distinct words and runs of other characters, and
    of the beginnings that several of the words share."""
    marks = [f"{fault}:{i}:{vote}" for fault, given in enumerate(votes)
             for i, vote in enumerate(given) if vote != "-"]
    # Words are cut into tokens once each, however often they recur.
    words = set(TOKEN.findall(" ".join(set(text.lower().split()))))
    for size in BEGINNINGS:
        shared = Counter([w[:size] for w in words if len(w) > size])
        marks += [f"{start}:" for start, n in shared.items() if n > 1]
    return list({zlib.crc32(w.encode()) % FEATURES for w in (*marks, *words)})


def with_features(rows: DataFrame) -> DataFrame:
    """(votes, b, junk, abuse): the votes and buckets of each text, found together.

    Two functions in a row would keep two Python workers per task, each with its own memory.
    """
    @F.pandas_udf("struct<votes:array<string>,b:array<int>>")
    def read(texts: pd.Series) -> pd.DataFrame:
        votes = [[votes(t or "") for votes in FAULTS.values()] for t in texts]
        return pd.DataFrame({"votes": votes, "b": [features(t or "", v) for t, v in zip(texts, votes)]})

    return rows.select(read("text").alias("read"), *FAULTS).select("read.*", *FAULTS)


def fit(rows: list[np.ndarray], chance: np.ndarray, rounds: int = 250) -> np.ndarray:
    """Weights of a logistic scorer, by accelerated gradient steps over all ``rows``.

    ``rows`` hold the buckets of each document and ``chance`` its probability of a fault.
    A bucket's value is the log-ratio of its frequencies in faulty and sound documents, and
    the values of a document are scaled to length one.  Returns, for each bucket and last
    for the bias, its weight times its value and its squared value.
    """
    sizes = np.fromiter(map(len, rows), int, len(rows))
    row, column = np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows)
    faulty = np.bincount(column, chance[row], FEATURES)
    sound = np.bincount(column, minlength=FEATURES) - faulty
    ratio = np.log((faulty + 1) / (chance.sum() + 2) / (sound + 1) * ((1 - chance).sum() + 2))
    value = np.abs(ratio)[column]
    value /= np.sqrt(np.bincount(row, value ** 2, len(rows)) + 1e-9)[row]
    weights = ahead = np.zeros(FEATURES + 1)
    for step in range(rounds):
        z = np.bincount(row, value * ahead[column], len(rows)) + ahead[-1]
        off = chance - 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        slope = np.append(np.bincount(column, value * off[row], FEATURES), off.sum()) / len(rows)
        before, weights = weights, ahead + 2 * (slope - 1e-6 * ahead)
        ahead = weights + step / (step + 3) * (weights - before)
    return np.stack([weights * np.append(np.abs(ratio), 1), np.append(ratio ** 2, 0)])


def score(docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id",
          text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with the columns ``junk`` and ``abuse``: the probability of each fault.

    Votes are counted over all documents.  The scorer is fitted on a random sample of about
    ``training_rows`` documents: of those that ``labels`` (key, junk, abuse; 1 for a fault,
    0 for none, null if unknown) names, or of all where it names none.  Labels that repeat a
    key are averaged.  Keys decide what is sampled, so partitions do not matter.

    A text without words, null and empty ones included, has no fault: both are 0.  Repeated rows count as often as
    they occur; an empty table stays empty.  Older columns named like the new ones are
    replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in FAULTS]

    @F.pandas_udf("array<string>")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [votes(t or "") for votes in FAULTS.values()])

    def sampled(rows: DataFrame, of: int) -> DataFrame:
        share = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 32)) / float(1 << 32)
        return rows.where(share < training_rows / max(1, of))

    def collect(rows: DataFrame) -> pd.DataFrame:
        # Repeated rows are sampled together, and one of them is enough.
        return with_features(rows.dropDuplicates(["key", "text"])).toPandas()

    patterns = docs.select(vote(text).alias("votes")).groupBy("votes").count().collect()
    total = sum(r["count"] for r in patterns)
    if not total:
        return docs.select(*kept, *(F.lit(0.0).alias(k) for k in FAULTS))
    sample = pd.DataFrame()
    if labels is not None:
        # The sampled labels are few whatever the size of the corpus, so they are broadcast.
        some = (sampled(labels.withColumnRenamed(key, "key"), labels.count())
                .groupBy("key").agg(*(F.avg(k).alias(k) for k in FAULTS)))
        sample = collect(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                         .join(F.broadcast(some), "key"))
    if not len(sample):
        sample = collect(sampled(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *(
            F.lit(None).cast("double").alias(k) for k in FAULTS)), total))

    weights = []
    for i, fault in enumerate(FAULTS):
        counts: Counter[str] = Counter()
        for r in patterns:
            counts[r["votes"][i]] += r["count"]
        chance = estimate(counts)[0]
        voted = np.array([chance[v[i]] for v in sample["votes"]])
        known = sample[fault].to_numpy(float)
        known = np.where(np.isnan(known), voted, LABEL_WEIGHT * known + (1 - LABEL_WEIGHT) * voted)
        weights.append(fit(list(sample["b"]), known) if len(sample) else np.zeros((2, FEATURES + 1)))
    # One row per bucket, so that a document gathers whole rows.
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(
        np.array(weights).reshape(-1, FEATURES + 1).T))

    @F.pandas_udf("array<double>")
    def judge(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> np.ndarray:
            if not t or t.isspace():
                return np.zeros(len(FAULTS))
            found = features(t, [votes(t) for votes in FAULTS.values()])
            sums = table.take(found, axis=0).sum(axis=0)
            return 1 / (1 + np.exp(-sums[::2] / np.sqrt(sums[1::2] + 1e-9) - table[-1, ::2]))
        table = shared.value
        return texts.map(one)

    return (docs.select(*kept, judge(text).alias("judged_"))
            .withColumns({k: F.col("judged_")[i] for i, k in enumerate(FAULTS)}).drop("judged_"))


def keep_good(docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id",
              text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose probabilities of junk and abuse are both under ``threshold``."""
    return score(docs, labels, key, text).where(
        " and ".join(f"{k} < {threshold}" for k in FAULTS))


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, junk, abuse) of the documents whose quality is known."""
    return read_table(spark, root, "labels").selectExpr(
        "doc_id", "1 - quality as junk", "toxic as abuse")


def documents_of_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document that passes the classifier, with its probabilities of faults."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return keep_good(docs, read_labels(spark, root)).drop("text")
