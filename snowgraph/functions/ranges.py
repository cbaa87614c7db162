"""Range numbers for range-partitioned layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def yearly_bounds(first_year: int = 2020, last_year: int = 2031) -> list[dt.date]:
    """First of January of each year from ``first_year`` to ``last_year``."""
    return [dt.date(y, 1, 1) for y in range(first_year, last_year + 1)]


# Default boundaries of the yearly order-date ranges: twelve dates, thirteen ranges.
DEFAULT_BOUNDS = yearly_bounds(2020, 2031)


def range_number(col: Column, bounds: list) -> Column:
    """1 plus the number of bounds less than or equal to ``col``.

    A boundary value belongs to the range on its right; values before the first bound
    are in range 1 and a null value is in range 1 too.
    """
    flags = [F.coalesce((col >= F.lit(b)).cast("int"), F.lit(0)) for b in bounds]
    total = F.lit(1)
    for flag in flags:
        total = total + flag
    return total.cast("int")


def range_of_value(value, bounds: list) -> int:
    """The range number of one literal value (used to prune partitions)."""
    return 1 + sum(1 for b in bounds if value >= b)
