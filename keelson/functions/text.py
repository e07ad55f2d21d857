"""Text expressions built from Spark's native string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character that is not Unicode whitespace. Java's regex engine with the
# (?U) flag treats tabs, line breaks, no-break and other Unicode spaces alike.
_NON_SPACE = r"(?U)\S"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is null or holds nothing but whitespace."""
    c = col_(c)
    return c.isNull() | ~c.rlike(_NON_SPACE)


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last``: null when either part is null."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def full_name_lenient(first: str | Column, last: str | Column) -> Column:
    """First name, one blank, last name, a null part taken as empty text.

    This is what a null-skipping ``CONCAT(first, ' ', last)`` yields.
    """
    return F.concat(F.coalesce(col_(first), F.lit("")), F.lit(" "), F.coalesce(col_(last), F.lit("")))


def word(c: str | Column, n: int, sep: str = " ") -> Column:
    """The n-th (1-based) piece of ``c`` split on ``sep``; empty text past the end."""
    return F.split_part(col_(c), F.lit(sep), F.lit(n))


def blank_to_label(c: str | Column, label: str = "Unknown") -> Column:
    """Replace null and the empty string by ``label``; keep everything else."""
    return F.coalesce(F.nullif(col_(c), F.lit("")), F.lit(label))


def position_ci(c: str | Column, needle: str) -> Column:
    """1-based position of ``needle`` in the lower-cased text, 0 when absent."""
    return F.instr(F.lower(col_(c)), needle.lower())


def char_length(c: str | Column) -> Column:
    """Length in characters (not bytes)."""
    return F.char_length(col_(c))
