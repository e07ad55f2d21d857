"""Readers for the warehouse tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keelson.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    result is a plain scan node; callers select and filter lazily.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, base_dir, n) for n in names)


def register_views(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> list[str]:
    """Register each table as a temporary view under its own name."""
    names = list(names or SCHEMAS)
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return names

