"""Exact rounding of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor of ``numerator / denominator`` for non-negative decimals.

    Decimal division keeps a limited number of fraction digits, so the floor of the
    rounded quotient can be one too high (or low); both cases are corrected with exact
    decimal multiplications.
    """
    guess = F.floor(numerator / denominator).cast("decimal(38,0)")
    guess = F.when(guess * denominator > numerator, guess - 1).otherwise(guess)
    return F.when((guess + 1) * denominator <= numerator, guess + 1).otherwise(guess)


def round_half_up_ratio(total: Column, count: Column, digits: int = 2) -> Column:
    """Round ``total / count`` half away from zero to ``digits`` places, exactly.

    ``total`` should be an exact decimal sum (sum a decimal cast of the values).  The
    quotient is never held as a double, so a mean of exactly 1.005 rounds to 1.01
    however many values were summed.  A zero or null count gives null.
    """
    scale = 10 ** digits
    count_dec = count.cast("decimal(20,0)")
    # |mean| * 10^d rounded half up == floor((2 * |total| * 10^d + n) / (2n)).
    numerator = F.abs(total) * F.lit(2 * scale) + count_dec
    units = _floor_div(numerator, count_dec * 2)
    magnitude = (units / F.lit(scale)).cast("double")
    return F.when(count > 0, F.when(total < 0, -magnitude).otherwise(magnitude))
