"""Small scalar column functions: date arithmetic on text, truncation, list picks and
repeatable uniform draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_add(text: Column, days: int | Column) -> Column:
    """Parse an ISO date (yyyy-MM-dd) and add a number of days; bad text gives null."""
    n = F.lit(days) if isinstance(days, int) else days
    return F.date_add(F.try_to_date(text, "yyyy-MM-dd"), n)


def to_integer(expr: Column) -> Column:
    """Truncate a number toward zero, as an integer conversion does (not rounding)."""
    return expr.cast("double").cast("long")


def list_pick(values: list, index: Column) -> Column:
    """Zero-based pick from a literal list; an index outside it gives null."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.when((index >= 0) & (index < len(values)), F.get(arr, index.cast("int")))


def seeded_uniform(seed: int | str, *keys: Column) -> Column:
    """A repeatable value in [0, 1) per key and seed.

    The first 32 bits of md5(seed, key...) divided by 2^32: the same key and seed
    always give the same draw, and different seeds give independent draws.
    """
    text = F.concat_ws("\u001f", F.lit(str(seed)), *[k.cast("string") for k in keys])
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return top.cast("double") / F.lit(float(1 << 32))
