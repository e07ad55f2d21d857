"""Gapless numbers within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_group_number(df: DataFrame, group: str, key: str, name: str, rows: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a fixed shuffled order.

    A plain ``row_number`` per group puts a group holding a third of all rows
    into one task. Here each group is dealt into about ``sqrt(rows)`` parts by
    a hash of ``key``; rows are numbered inside their part, and a part starts
    where the parts before it end. Both the parts and the table of their
    counts stay near the square root of the table's size. ``rows`` is the
    table's row count. Rows alike in ``group`` and ``key`` get different
    numbers in no particular order; a null group is a group like any other.
    """
    parts = max(1, math.isqrt(max(rows, 1)))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)))
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_group", "_at", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_part").orderBy(F.xxhash64(F.lit("order"), key), key)
    numbered = dealt.withColumn("_inside", F.row_number().over(inside) - 1)
    on = numbered[group].eqNullSafe(starts["_group"]) & (numbered["_part"] == starts["_at"])
    return numbered.join(starts, on).withColumn(name, F.col("_start") + F.col("_inside")).drop(
        "_part", "_group", "_at", "_start", "_inside"
    )
