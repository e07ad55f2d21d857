"""Uncorrelated subquery predicates: scalar lookup, IN top-k, ANY and ALL.

Each subquery is reduced to an aggregate of one row (or a key set) first and
evaluated once as a scalar subquery, so the outer table is filtered in a
single pass with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_lookup(values: DataFrame, column: str) -> Column:
    """The single value of ``column`` in ``values`` as a scalar subquery.

    Null when there is no row; the job fails when there are several, exactly
    as ``x = (SELECT ...)`` does.
    """
    return values.select(column).scalar()


def greater_than_any(df: DataFrame, column: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows whose ``column`` exceeds at least one non-null value (``> ANY``).

    Equivalent to exceeding the minimum, computed once as a scalar subquery;
    false on an empty or all-null set and for a null ``column``.
    """
    low = values.agg(F.min(value_col)).scalar()
    return df.where(F.col(column) > low)


def greater_than_all(df: DataFrame, column: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows whose ``column`` exceeds every value (``> ALL``).

    True for every row when the set is empty; never true when the set holds
    a null; otherwise ``column > max``. The three figures come from one
    aggregate, evaluated once as a scalar subquery.
    """
    stats = values.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"), F.count(value_col).alias("nn"), F.max(value_col).alias("mx")
        )
    ).scalar()
    keep = (stats.getField("n") == 0) | (
        (stats.getField("nn") == stats.getField("n")) & (F.col(column) > stats.getField("mx"))
    )
    return df.where(keep)


def top_key_by_count(df: DataFrame, key: str) -> DataFrame:
    """The one non-null ``key`` with the most rows (ties broken by the smaller key).

    The count is a partial aggregate per key; only the top row survives the
    ``ORDER BY ... LIMIT 1``, so the result is one row.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(key).asc()).limit(1).select(key)
