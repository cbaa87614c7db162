"""Document fingerprints made of closed syncmers, compared by order of position.

A k-mer of bytes is an anchor if its least inner substring lies at one of its edges.  Only
the k-mer's own bytes decide this, so an edit elsewhere never moves an anchor.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMER = 20
INNER = 8
# Anchors are dealt into this many bins by hash, and each bin keeps its least anchor.
BINS = 64
# Bytes of a text that are hashed together.
BLOCK = 1 << 20
# Short texts are hashed together until they hold this many bytes.
JOINED = 1 << 14
DIGITS = 6  # of one anchor in a fingerprint


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 64-bit hashes of the closed syncmers of at least ``KMER`` bytes."""
    inner = np.ndarray(len(data) - INNER + 1, "<u8", data, strides=(1,))
    inner = _mixed(inner)
    least, width, span = inner, 1, KMER - INNER + 1
    while width < span:  # minima over windows that grow to the whole k-mer
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    last = KMER - INNER
    at = np.flatnonzero((inner[:len(least)] == least) | (inner[last:] == least))
    parts = inner[at] + np.uint64(3) * inner[at + INNER] + np.uint64(5) * inner[at + last]
    return at, _mixed(parts)


def fingerprint(text: str | None) -> str:
    """Up to ``BINS`` anchors of the whole text, in the order of their positions.

    A text shorter than a k-mer is padded to one; a null or empty text gives "".
    """
    data = (text or "").encode()
    if not data:
        return ""
    data = data.ljust(KMER, b"\0")
    best: dict[int, tuple[int, int]] = {}
    for begin in range(0, len(data) - KMER + 1, BLOCK):
        at, hashes = anchors(data[begin:begin + BLOCK + KMER - 1])
        hashes, first = np.unique(hashes, return_index=True)
        bins, least = np.unique(hashes >> np.uint64(58), return_index=True)
        for no, value, place in zip(bins.tolist(), hashes[least].tolist(),
                                    (begin + at[first[least]]).tolist()):
            best[no] = min(best.get(no, (value, place)), (value, place))
    ordered = sorted((place, no << 18 | value & 0x3FFFF) for no, (value, place) in best.items())
    return "".join(f"{anchor:06x}" for _, anchor in ordered)


def _joined_fingerprints(texts: list[bytes]) -> list[str]:
    """The fingerprints of texts of at least ``KMER`` bytes, found in one pass over all of them."""
    ends = np.cumsum([len(t) for t in texts])
    at, hashes = anchors(b"".join(texts))
    owner = np.searchsorted(ends, at, "right")
    inside = at + KMER <= ends[owner]
    at, hashes, owner = at[inside], hashes[inside], owner[inside]
    order = np.lexsort((hashes, owner))  # equal hashes stay in the order of their positions
    at, hashes, owner = at[order], hashes[order], owner[order]
    bins = hashes >> np.uint64(58)
    least = np.ones(len(at), bool)
    least[1:] = (owner[1:] != owner[:-1]) | (bins[1:] != bins[:-1])
    values = (bins << np.uint64(18) | hashes & np.uint64(0x3FFFF))[least][np.argsort(at[least])]
    digits = values.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes().hex()
    stops = DIGITS * np.cumsum(np.bincount(owner[least], minlength=len(texts)))
    return [digits[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]


def fingerprints(texts: Iterable[str | None]) -> list[str]:
    """:func:`fingerprint` of each text; short texts share their passes over the bytes."""
    out: list[str] = []
    waiting: list[tuple[int, bytes]] = []
    size = 0

    def finish() -> None:
        for (no, _), found in zip(waiting, _joined_fingerprints([data for _, data in waiting])):
            out[no] = found
        waiting.clear()

    for no, text in enumerate(texts):
        out.append("")
        if not text:
            continue
        data = text.encode()
        if len(data) > JOINED:
            out[no] = fingerprint(text)
            continue
        waiting.append((no, data.ljust(KMER, b"\0")))
        size += len(data)
        if size > JOINED:
            finish()
            size = 0
    if waiting:
        finish()
    return out


def likeness(a: str, b: str) -> float:
    """Share of the bins of either fingerprint whose anchors agree and come in one order."""
    if a == b:
        return 1.0
    x, y = ([f[i:i + DIGITS] for i in range(0, len(f), DIGITS)] for f in (a, b))
    places = {anchor: i for i, anchor in enumerate(y)}
    chain: list[int] = []  # ends of the longest rising runs of places
    for place in (places[anchor] for anchor in x if anchor in places):
        at = bisect_left(chain, place)
        chain[at:at + 1] = [place]
    used = BINS if BINS in (len(x), len(y)) else len({int(anchor, 16) >> 18 for anchor in x + y})
    return len(chain) / used


def fingerprint_of(text: str | Column) -> Column:
    """The fingerprint of a text column."""
    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts), dtype=object)

    return prints(text)


def likeness_of(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprint columns are, from 0 to 1; null if either is null."""
    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y)
                          for x, y in zip(a, b)], dtype="float64")

    return alike(a, b)


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column; ``texts`` maps them to new names.

    Equal texts have equal fingerprints.  Each row is treated by itself, so repeated rows
    and an empty table need no rule; an older column of a new name is replaced.
    """
    return docs.withColumns({name: fingerprint_of(text) for text, name in texts.items()})
