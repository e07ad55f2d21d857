"""Constraint checks over whole tables: keys, uniqueness, nulls, references, lengths.

Each check returns the offending rows or counts as a DataFrame instead of
rejecting writes one row at a time. Counting happens before any join, as a
partial aggregate, so a key held by a third of all rows is reduced map-side
to one row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.text import is_blank
from keelson.operators.maintenance import Reference


def key_violations(df: DataFrame, keys: list[str], count_col: str = "row_count") -> DataFrame:
    """Key values stored on more than one row, or with a null part (``PRIMARY KEY``)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counts.where((F.col(count_col) > 1) | any_null)


def duplicate_values(
    df: DataFrame, column: str, id_col: str, count_name: str = "row_count", ids_name: str = "ids"
) -> DataFrame:
    """Non-null values of ``column`` on two or more rows, with the sorted ids holding them (``UNIQUE``).

    The count is taken first; ids are gathered only for the values that
    actually repeat.
    """
    present = df.where(F.col(column).isNotNull())
    repeated = (
        present.groupBy(column).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) >= 2)
    )
    ids = present.join(repeated.select(column), column, "left_semi").groupBy(column).agg(
        F.sort_array(F.collect_list(id_col)).alias(ids_name)
    )
    return repeated.join(ids, column)


def null_counts(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls per listed column (``NOT NULL``) in one scan: (table_name, column_name, null_count)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(columns)}, {pairs}) AS (column_name, null_count)"
    )


def orphans(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str, as_text: bool = False
) -> DataFrame:
    """Non-null child values with no parent row, with how many child rows hold each (``REFERENCES``).

    Child values are counted first (partial aggregate), then anti-joined with
    the distinct parent keys.
    """
    counts = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_child"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    keys = parent.select(F.col(parent_col).alias("_parent")).distinct()
    missing = counts.join(keys, counts["_child"] == keys["_parent"], "left_anti")
    value = F.col("_child").cast("string") if as_text else F.col("_child")
    return missing.select(F.lit(name).alias("reference_name"), value.alias("child_value"), "row_count")


def reference_violations(tables: Mapping[str, DataFrame], refs: list[Reference]) -> DataFrame:
    """Orphaned child values for every declared reference, values as text."""
    out = None
    for r in refs:
        part = orphans(tables[r.child], r.child_col, tables[r.parent], r.parent_col, r.name, as_text=True)
        out = part if out is None else out.unionByName(part)
    return out


def length_violations(table_name: str, df: DataFrame, key_col: str, limits: Mapping[str, int]) -> DataFrame:
    """Text longer than its declared limit, in characters: one row per row and column.

    One scan per table: each row yields the array of its violating columns,
    which is exploded.
    """
    hits = [
        F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("char_length")))
        for c, n in limits.items()
    ]
    exploded = df.select(
        F.col(key_col).cast("string").alias("row_key"), F.explode(F.array_compact(F.array(*hits))).alias("_v")
    )
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        "_v.column_name",
        "row_key",
        F.col("_v.char_length").cast("int").alias("char_length"),
    )


def blank_fields(fields: list[str]) -> Column:
    """The listed fields that are null or whitespace only, in the listed order."""
    return F.array_compact(F.array(*[F.when(is_blank(f), F.lit(f)) for f in fields])).cast("array<string>")


def is_unique_and_filled(df: DataFrame, column: str) -> bool:
    """True when ``column`` has no null and no repeated value (one aggregate)."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(column).alias("nn"),
        F.count_distinct(column).alias("d"),
    ).first()
    return row["n"] == row["nn"] == row["d"]


def decimal_fit_violations(
    table_name: str, df: DataFrame, key_col: str, column: str | Column, name: str, precision: int, scale: int
) -> DataFrame:
    """Values that cannot be stored in ``decimal(precision, scale)`` (too large, NaN or infinite).

    A value fits when it is null or converts; digits beyond ``scale`` are
    rounded, not refused. One row per offending row: table, column, key as
    text and the value as text.
    """
    value = F.col(column) if isinstance(column, str) else column
    as_text = value.cast("string")
    fits = as_text.try_cast(f"decimal({precision},{scale})").isNotNull()
    return df.where(value.isNotNull() & ~fits).select(
        F.lit(table_name).alias("table_name"),
        F.lit(name).alias("column_name"),
        F.col(key_col).cast("string").alias("row_key"),
        as_text.alias("value"),
    )
