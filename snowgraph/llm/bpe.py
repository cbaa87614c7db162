"""Byte-pair encoding and decoding: propose greedily, verify, merge exactly only on failure.

Each new word is cut greedily into its longest known tokens.  A cut is the true encoding
exactly when every two neighbouring tokens are compatible, which numpy tests for the pairs
of all new words at once.  Only words with an incompatible pair go through merging.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.llm.common import read_table

VOCABULARY = "word_bpe_49k.json"
# Stands for the end of a word inside tokens; private use, so no byte character equals it.
END = "\ue000"
# About how many bytes of encoded pieces a worker remembers; it forgets them all beyond that.
REMEMBERED = 80_000_000
ENTRY = 200
# Characters by which the tokens to try at a place are looked up.
START = 4
# Longer words are merged one by one.
SHORT = 64
NO_MERGE = 2**31 - 1
# Texts whose new words are checked together.
TEXTS = 256
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# str.split() also parts words at these, which are not white space in Unicode.
SEPARATORS = regex.compile("[\x1c-\x1f]")
# Capitals of Unicode 16, which older tables of letters do not lower-case, and their small letters.
NEW_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
                **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}}
NEW_CAPITAL = regex.compile("[" + "".join(map(chr, NEW_CAPITALS)) + "]")


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _parts(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Runs of ``ids`` of the given sizes, as little-endian unsigned 32-bit integers."""
    data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


class WordBpe:
    """A lower-casing byte-pair vocabulary with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        suffix = spec["model"]["end_of_word_suffix"]
        inner = lambda token: token.removesuffix(suffix) + END if token.endswith(suffix) else token
        vocab = spec["model"]["vocab"]
        self.ids = {inner(token): i for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_ids = {name: i.to_bytes(4, "little") for name, i in self.special.items()}
        # A text without this has no special token.
        self.special_start = os.path.commonprefix(list(self.special))
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # The length of the longest token that begins with each four characters.
        self.reach: dict[str, int] = {}
        for token in self.ids:
            self.reach[token[:START]] = max(len(token), self.reach.get(token[:START], 0))
        names = {i: token for token, i in (vocab | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.to_characters = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}
        self.size = 0

        # For each token: the rank of the merge that makes it (-1: none) and its two parts.
        self.made, self.left, self.right = (np.full(len(self.names), -1) for _ in range(3))
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = vocab[a], vocab[b], vocab[a + b]
            self.ranks[a, b] = rank, whole
            self.made[whole], self.left[whole], self.right[whole] = rank, a, b
        pairs = np.array([(a << 32 | b, rank) for (a, b), (rank, _) in self.ranks.items()])
        self.pair_keys, self.pair_ranks = np.ascontiguousarray(pairs[np.argsort(pairs[:, 0])].T)
        self.whole = np.array([whole for _, whole in self.ranks.values()])
        # Tokens of single characters, inside words and at their ends.
        self.inner, self.last = (np.array([self.ids.get(chr(c) + end, -1) for c in range(512)]) for end in ("", END))

    def propose(self, word: str) -> list[int]:
        """Longest tokens from left to right; the end mark stays with its letter."""
        found, at, size = [], 0, len(word)
        token_of, reach_of = self.ids.get, self.reach.get
        while at < size:
            # Tokens shorter than START are looked up even where no longer one begins alike.
            end = at + reach_of(word[at:at + START], START - 1)
            if end < at + START:
                end = at + START - 1
            if end > size:
                end = size
            while (token := token_of(word[at:end])) is None or end == size - 1:
                end -= 1
            found.append(token)
            at = end
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging would leave each token a[i] standing before b[i].

        The two tokens are taken apart again, last merge first.  Before each of these
        merges, the parts that then touched must not have had a merge of their own that
        was due earlier.  Of equal merges the left one comes first.
        """
        a, b, good = a.copy(), b.copy(), np.ones(len(a), bool)
        due = np.full(len(a), np.iinfo(np.int64).max)  # ranks below this came earlier
        active = np.arange(len(a))
        while len(active):
            x, y = a[active], b[active]
            keys = x << 32 | y
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            early = (self.pair_keys[at] == keys) & (self.pair_ranks[at] < due[active])
            good[active[early]] = False
            made_x, made_y = self.made[x], self.made[y]
            undo_x = made_x > made_y
            a[active] = np.where(undo_x, self.right[x], x)
            b[active] = np.where(undo_x, y, self.left[y])
            due[active] = np.where(undo_x, made_x, made_y + 1)
            active = active[~early & (np.maximum(made_x, made_y) >= 0)]
        return good

    def merge(self, word: str) -> list[int]:
        """The exact encoding: apply the earliest merge, leftmost first, until none is left."""
        tokens = [self.ids[c] for c in word[:-2]] + [self.ids[word[-2:]]]
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        queue = [(self.ranks[pair][0], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:]))
                 if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j < 0 or tokens[j] != b:
                continue
            tokens[i], tokens[j] = self.ranks[a, b][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0:
                    pair = tokens[k], tokens[after[k]]
                    if pair in self.ranks:
                        heapq.heappush(queue, (self.ranks[pair][0], k, *pair))
        return [t for t in tokens if t >= 0]

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each a[i] with b[i], or ``NO_MERGE``."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def merge_together(self, words: list[str]) -> list[bytes]:
        """What :meth:`merge` gives for each of many short words, as 32-bit integers.

        In every step each word has its earliest merge applied, leftmost first.
        """
        characters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ends = np.flatnonzero(characters == ord(END))
        closing = np.zeros(len(characters), bool)
        closing[ends - 1] = True
        inside = characters != ord(END)
        letters, closing = characters[inside], closing[inside]
        tokens = np.where(closing, self.last[letters], self.inner[letters])
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-1) - 1)
        rank = np.full(len(tokens), NO_MERGE)
        pairs = np.flatnonzero(~closing)
        rank[pairs] = self._rank(tokens[pairs], tokens[pairs + 1])
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(rank << 32 | np.arange(len(tokens)), starts)
            going = least >> 32 < NO_MERGE
            at = least[going] & 0xFFFFFFFF
            tokens[at] = self.whole[rank[at]]
            keep = np.repeat(going, np.diff(starts, append=len(tokens)))
            done.append((word[~keep], tokens[~keep]))
            # A merged pair's right half goes; only the pairs around the new token change.
            keep[at + 1] = False
            fresh = np.zeros(len(tokens), bool)
            fresh[at] = True
            tokens, word, rank, fresh = tokens[keep], word[keep], rank[keep], fresh[keep]
            fresh[:-1] |= fresh[1:]
            at = np.flatnonzero(fresh)
            rank[at] = NO_MERGE
            at = at[at + 1 < len(word)]
            at = at[word[at] == word[at + 1]]
            rank[at] = self._rank(tokens[at], tokens[at + 1])
        word, tokens = map(np.concatenate, zip(*done))
        return _parts(tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words)))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of words given in byte characters and closed by ``END``."""
        cuts = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, cuts), int, len(cuts))
        ids = np.fromiter(chain.from_iterable(cuts), int, sizes.sum())
        word = np.repeat(np.arange(len(cuts)), sizes)
        inside = np.flatnonzero(word[1:] == word[:-1])
        bad = np.unique(word[inside[~self.compatible(ids[inside], ids[inside + 1])]]).tolist()
        found = _parts(ids, sizes)
        short = [i for i in bad if len(words[i]) <= SHORT]
        if short:
            for i, merged in zip(short, self.merge_together([words[i] for i in short])):
                found[i] = merged
        for i in bad:
            if len(words[i]) > SHORT:
                found[i] = np.array(self.merge(words[i]), "<u4").tobytes()
        return found

    def learn(self, chunks: list[str]) -> None:
        """Remember the encodings of text pieces that hold no white space."""
        parts = [[w.encode().decode("latin-1").translate(self.to_characters) + END
                  for w in WORD.findall(c)] for c in chunks]
        words = list({w for part in parts for w in part})
        codes = dict(zip(words, self.encode_words(words))) if words else {}
        for c, part in zip(chunks, parts):
            self.known[c] = ids = b"".join(map(codes.__getitem__, part))
            self.size += ENTRY + len(c) + len(ids)

    def chunks(self, text: str) -> list[str]:
        if not text.isascii():
            # Without a capital sigma, lower() maps every letter by itself.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            if NEW_CAPITAL.search(text):
                text = text.translate(NEW_CAPITALS)
        text = text.lower()
        if SEPARATORS.search(text):
            return regex.split(r"\p{White_Space}+", text)
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        # Special tokens are cut out first; the text between them is encoded as usual.
        parts = [self.at_special.split(t) if self.special and self.special_start in t else [t] for t in texts]
        cut = [[self.special_ids.get(p) or self.chunks(p) for p in part] for part in parts]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        pieces = {c for part in cut for chunks in part if isinstance(chunks, list) for c in chunks}
        new = [c for c in pieces if c not in self.known]
        if new:
            self.learn(new)
        known = self.known.__getitem__
        return [b"".join(chunks if isinstance(chunks, bytes) else b"".join(map(known, chunks)) for chunks in part)
                for part in cut]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts joined by blanks, as this vocabulary defines no decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _loaded(definition: str) -> WordBpe:
    return WordBpe(definition)


def _definition(vocabulary: str | None) -> str:
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)) as file:
        return file.read()


def encode(docs: DataFrame, text: str = "text", vocabulary: str | None = None,
           decoded: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids`` (binary, four little-endian bytes a token) in place
    of ``text``; ``decoded`` may name one more column, for the text decoded from them.

    ``vocabulary`` is the path of a tokenizer definition, by default that in the folder
    TOKENIZER_DIR.  A null or empty text has no tokens.  Rows are encoded one by one, so
    repeated rows and an empty table need no rule; older columns of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary))
    added = ["ids", decoded] if decoded else ["ids"]
    kept = [c for c in docs.columns if c not in (text, *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                some = batch.slice(at, TEXTS)
                ids = bpe.encode([t or "" for t in some.column(0).to_pylist()])
                new = [pa.array(ids, pa.binary())]
                if decoded:
                    new.append(pa.array(map(bpe.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays([*new, *some.columns[1:]], [*added, *kept])

    values = [F.lit(b"").alias("ids"), F.lit("").alias(decoded or "_")][:len(added)]
    schema = docs.select(*values, *(F.col(f"`{c}`") for c in kept)).schema
    return docs.select(text, *(f"`{c}`" for c in kept)).mapInArrow(run, schema)


def decode(docs: DataFrame, ids: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the column ``decoded``, the text of the tokens in ``ids``; null for null.

    Rows are decoded one by one; an older column ``decoded`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        bpe = _loaded(shared.value)
        return ids.map(lambda i: None if i is None else bpe.decode(i))

    return docs.withColumn("decoded", text_of(ids))


def token_digests(docs: DataFrame) -> DataFrame:
    """Token counts and digests of the ids and the decoded text, per document."""
    done = encode(docs.select("doc_id", "text"), decoded="decoded")
    return done.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document."""
    return token_digests(read_table(spark, root, "documents"))
