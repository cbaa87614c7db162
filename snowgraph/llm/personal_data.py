"""Personal data in texts, found also where it is disguised.

A text is searched as it stands.  Then small rewriting rules undo common disguises
(look-alike letters, "at" and "dot" in words, spelled digits), the result is searched
again, and each new span is mapped back to the characters that it came from.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, each above its Latin letter.
LOOKALIKES = dict(zip("аАВсСеЕНіІјЈКМоОрРѕЅТухХԁԛԝαΑΒΕΖΗιΙΚΜΝοΟρΡΤυΥΧ",
                      "aABcCeEHiIjJKMoOpPsSTyxXdqwaABEZHiIKMNoOpPTuYX", strict=True))
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
          "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = f"(?:{'|'.join(DIGITS)})"
_AT, _DOT = (rf"\s?[\[({{<]\s?{word}\s?[\])}}>]\s?" for word in ("at", "dot"))
_SPACED_DOT = r"(?<=[a-z0-9])\sdot\s(?=[a-z0-9])"
# "at" between blanks counts only before a domain that has a disguised dot.
DISGUISE = re.compile(
    rf"(?P<at>{_AT}|\sat\s(?=[a-z0-9-]+(?:{_DOT}|\sdot\s)[a-z0-9]))"
    rf"|(?P<dot>{_DOT}|{_SPACED_DOT})"
    rf"|(?P<plus>\bplus\s(?={_DIGIT}\b|[0-9]))"
    rf"|(?P<digits>\b{_DIGIT}(?:[\s-]{_DIGIT}){{2,}}\b)"
    rf"|(?P<few>\b{_DIGIT}(?:[\s-]{_DIGIT})?\b)"
    "|(?P<hidden>[­​-‍⁠﻿])", re.IGNORECASE)
# One or two spelled digits count only next to other digits, a dot in words or a plus sign.
BEFORE = re.compile(r"[0-9+][\s.-]?$")
AFTER = re.compile(rf"{_DOT}(?:{_DIGIT}\b|[0-9])|\sdot\s(?:{_DIGIT}\b|[0-9])|\.{_DIGIT}\b|[\s.-]?[0-9]",
                   re.IGNORECASE)
WRITTEN = {"at": "@", "dot": ".", "plus": "+", "hidden": ""}


class _Plain(dict):
    """Maps each character to the ASCII one it stands for, or to itself."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        digit = unicodedata.decimal(c, None)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms
            plain = chr(code - 0xFEE0)
        elif digit is not None:
            plain = str(digit)
        else:
            plain = LOOKALIKES.get(c, c)
        self[code] = plain
        return plain


PLAIN = _Plain()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find(text: str) -> Iterator[tuple[int, str, int]]:
    """(start, kind, end) of every identifier that is written plainly."""
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, "email", last
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in m[0].split(".")):
            yield m.start(), "ip", m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield m.start(), "card", m.end()
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdecimal, m[0])) <= 15:
            yield m.start(), "phone", m.end()


def undisguise(text: str) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """The plain text, where each of its pieces begins, and the pieces' sources.

    A source is (start, end, rewritten).  Pieces that were not rewritten map character by
    character.
    """
    plain = text if text.isascii() else text.translate(PLAIN)
    pieces, begins, sources, at, length = [], [], [], 0, 0

    def add(piece: str, start: int, end: int, rewritten: bool) -> None:
        nonlocal length
        if piece:
            pieces.append(piece)
            begins.append(length)
            sources.append((start, end, rewritten))
            length += len(piece)

    for m in DISGUISE.finditer(plain):
        if m.lastgroup == "few":
            joined = at and plain[at:m.start()] in ("", " ", "-", ".")
            if not (joined or BEFORE.search(plain[max(0, m.start() - 2):m.start()])
                    or AFTER.match(plain, m.end())):
                continue
        add(plain[at:m.start()], at, m.start(), False)
        at = m.end()
        if m.lastgroup in ("digits", "few"):
            for word in re.finditer("[a-z]+", m[0], re.IGNORECASE):
                add(DIGITS[word[0].lower()], m.start() + word.start(), m.start() + word.end(),
                    True)
        else:
            add(WRITTEN[m.lastgroup], m.start(), at, True)
    add(plain[at:], at, len(plain), False)
    return "".join(pieces), begins, sources


def spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by start and kind, in code points of ``text``."""
    found = [(start, KINDS.index(kind), end, False) for start, kind, end in find(text)]
    plain, begins, sources = undisguise(text)
    if plain != text:
        taken = sorted((start, end) for start, _, end, _ in found)
        ends = [end for _, end in taken]
        for i in range(1, len(ends)):
            ends[i] = max(ends[i], ends[i - 1])
        for start, kind, end in find(plain):
            i, j = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
            (first, _, new), (source, stop, rewritten) = sources[i], sources[j]
            start = first if new else first + start - begins[i]
            end = stop if rewritten else source + end - begins[j]
            before = bisect_right(taken, (end - 1, len(text))) - 1
            if before < 0 or ends[before] <= start:
                found.append((start, KINDS.index(kind), end, True))
    return [(KINDS[kind], start, end, disguised) for start, kind, end, disguised in sorted(found)]


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` without ``text`` and with ``name``, the spans of personal data in it.

    Each span has its kind (email, ip, card or phone), start and end in code points and
    whether it was disguised.  Disguised spans that overlap a plain one are left out.  A
    null or empty text has no spans.  Each row is searched by itself, so repeated rows
    and an empty table need no rule; an older column ``name`` is replaced.
    """
    @F.arrow_udf(SPANS)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                          ("disguised", pa.bool_())])
        return pa.array([spans(t) if t else [] for t in texts.to_pylist()], pa.list_(kind))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, name)]
    return docs.select(*kept, search(text).alias(name))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document.

    The counts ``n_email`` to ``n_phone`` and the digest cover what is written plainly;
    ``n_disguised`` counts the rest, and ``spans`` lists both.
    """
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
        (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised"),
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
