"""Exact decimal arithmetic and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.text import col_


def round_half_up(c: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """Round half away from zero to ``scale`` places, typed ``decimal(precision, scale)``.

    Spark's ``round`` on a decimal is exact and rounds halves away from zero;
    binary floats are first turned into their shortest decimal spelling.
    """
    c = col_(c)
    return F.round(c, scale).cast(T.DecimalType(precision, scale))


def scale_price(c: str | Column, factor: str, scale: int = 2, precision: int = 10) -> Column:
    """Multiply a decimal by an exact decimal factor (e.g. ``'1.10'``) and round."""
    f = F.lit(factor).cast(T.DecimalType(10, 4))
    return round_half_up(col_(c) * f, scale, precision)


def percent_half_up(part: str | Column, total: str | Column, scale: int = 2, precision: int = 5) -> Column:
    """``100 * part / total`` rounded half away from zero, computed exactly.

    Both inputs are non-negative counts. Integer arithmetic avoids the double
    rounding of a decimal division followed by ``round``. Null when total is 0.
    """
    p = col_(part).cast("decimal(38,0)")
    t = F.nullif(col_(total).cast("long"), F.lit(0)).cast("decimal(38,0)")
    unit = 10 ** (scale + 2)
    # floor(unit * p / t + 1/2) == (2 * unit * p + t) div (2 * t)
    q = F.call_function("div", F.lit(2 * unit) * p + t, F.lit(2) * t)
    return (q.cast("decimal(38,0)") / F.lit(10**scale)).cast(T.DecimalType(precision, scale))


def relative_fall_above(before: str | Column, after: str | Column, share: str) -> Column:
    """``(before - after) / before > share``, exact, without dividing.

    Null when either value is null or ``before`` is zero.
    """
    b, a = col_(before), col_(after)
    s = F.lit(share).cast("decimal(10,6)")
    ok = b.isNotNull() & a.isNotNull() & (b != 0)
    # Multiply out the division, flipping the comparison for a negative base.
    pos = (b - a) > s * b
    neg = (b - a) < s * b
    return F.when(ok, F.when(b > 0, pos).otherwise(neg))


def mean_half_up(c: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """Mean of the non-null decimals rounded half away from zero, computed exactly.

    The sum is exact; the rounding is an integral division of the scaled sum,
    so no intermediate decimal rounding can push a value across a half.
    Null when there is no value.
    """
    c = col_(c)
    unit = 10**scale
    s = (F.sum(c) * F.lit(unit)).cast("decimal(38,0)")
    n = F.nullif(F.count(c), F.lit(0)).cast("decimal(38,0)")
    mag = (F.abs(s) * F.lit(2) + n).cast("decimal(38,0)")
    whole = F.signum(s).cast("long") * F.call_function("div", mag, (n * F.lit(2)).cast("decimal(38,0)"))
    return (whole.cast("decimal(38,0)") / F.lit(unit)).cast(T.DecimalType(precision, scale))


def mean_as_double(c: str | Column) -> Column:
    """Mean of the non-null decimals as a double, rounded once from an exact quotient.

    The sum is exact and the division is carried out in decimal arithmetic
    (about twenty decimal places for sums of money-sized decimals) before the
    single rounding to double. Spark's ``avg`` keeps only four extra decimal
    places, and dividing a double sum rounds twice. Null when there is no value.
    """
    c = col_(c)
    return F.try_divide(F.sum(c), F.count(c)).cast("double")
