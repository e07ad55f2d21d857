"""Defining, creating and filling Parquet tables with declared column types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Project ``df`` onto a declared schema: same column order, each value cast to its declared type.

    A column the input omits takes its default expression, or null; an
    explicit null in a present column stays null. Columns the schema does not
    declare are dropped.
    """
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            value = F.col(f.name)
        else:
            value = defaults.get(f.name, F.lit(None))
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def values(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """Literal rows with a declared schema (``VALUES (...), (...)``)."""
    return spark.createDataFrame(list(rows), schema)


def create_table(spark: SparkSession, path: str, schema: T.StructType, if_not_exists: bool = True) -> str:
    """Create an empty table with ``schema`` at ``path``.

    With ``if_not_exists`` an existing table is left as it is; otherwise an
    existing table is an error.
    """
    empty = spark.createDataFrame([], schema)
    empty.write.mode("ignore" if if_not_exists else "errorifexists").parquet(path)
    return path


def create_table_as(df: DataFrame, path: str, with_data: bool = True) -> str:
    """``CREATE TABLE t AS SELECT ...``; without data only the schema is copied."""
    out = df if with_data else df.sparkSession.createDataFrame([], df.schema)
    out.write.mode("errorifexists").parquet(path)
    return path


def insert_rows(
    df: DataFrame, path: str, schema: T.StructType, defaults: Mapping[str, Column] | None = None
) -> str:
    """``INSERT INTO t(cols) ...``: conform the rows to the table's schema and append them."""
    conform(df, schema, defaults).write.mode("append").parquet(path)
    return path
