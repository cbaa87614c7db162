"""Repeatable surrogate keys.

New rows get an id derived from their table (or kind) and natural key instead of a
random UUID, so that a retried load writes identical rows and two loads of the same
name agree on its id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separates the parts of a key before hashing; it cannot occur in a name's text parts
# in a way that makes two different part lists hash the same input.
_SEP = "\u001f"


def uuid_text(hex32: Column) -> Column:
    """Format 32 hexadecimal digits as lower-case 8-4-4-4-12 text (null stays null)."""
    return F.concat(F.substring(hex32, 1, 8), F.lit("-"), F.substring(hex32, 9, 4),
                    F.lit("-"), F.substring(hex32, 13, 4), F.lit("-"),
                    F.substring(hex32, 17, 4), F.lit("-"), F.substring(hex32, 21, 12))


def surrogate_key(kind: str | Column, *parts: Column) -> Column:
    """md5 of the kind and the key parts, as a UUID-shaped string.

    A null part gives a null key: a row without a natural key has no identity.
    """
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    text = F.concat(kind_col, *[F.concat(F.lit(_SEP), p.cast("string")) for p in parts])
    return uuid_text(F.md5(text))


# Texts that are no UUID begin with this many zero bytes, so that none is as short as a packed UUID.
_OTHER = 17


def packed_id(id_text: Column) -> Column:
    """An id in less than half the bytes, for jobs that shuffle many ids.

    UUID-shaped text in lower case becomes its 16 bytes; any other text is kept as it is
    behind a mark.  Equal ids, and only these, are equal when packed; their order may differ.
    """
    part = lambda start, length: F.substring(id_text, start, length)
    shaped = (F.length(id_text) == 36) & (F.lower(id_text) == id_text)
    for dash in (9, 14, 19, 24):
        shaped = shaped & (part(dash, 1) == "-")
    digits = F.concat(part(1, 8), part(10, 4), part(15, 4), part(20, 4), part(25, 12))
    return F.coalesce(F.when(shaped, F.unhex(digits)),
                      F.concat(F.lit(bytes(_OTHER)), id_text.cast("binary")))


def unpacked_id(packed: Column) -> Column:
    """The text that :func:`packed_id` was given."""
    return F.when(F.length(packed) == 16, uuid_text(F.lower(F.hex(packed)))) \
            .otherwise(F.substring(packed, _OTHER + 1, 2**31 - 1).cast("string"))
