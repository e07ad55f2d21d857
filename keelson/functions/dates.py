"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.text import col_


def weekday_name_padded(d: str | Column, width: int = 9) -> Column:
    """English day name in lower case, blank-padded to ``width`` ('sunday   ')."""
    return F.rpad(F.lower(F.date_format(col_(d), "EEEE")), width, " ")


def is_weekend(d: str | Column) -> Column:
    """Saturday or Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(col_(d)).isin(1, 7)


def in_year(d: str | Column, year: int) -> Column:
    """``year(d) = year`` written as a half-open date range.

    A range compares the column itself, so the Parquet reader can skip row
    groups by their min/max statistics; ``year(d) = n`` cannot be pushed down.
    """
    lo = F.lit(dt.date(year, 1, 1))
    hi = F.lit(dt.date(year + 1, 1, 1))
    c = col_(d)
    return (c >= lo) & (c < hi)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed whole days ``later - earlier``; null when either is null."""
    return F.datediff(col_(later), col_(earlier))
