"""Tables that change as a whole: readers see what was published last, whatever a stopped run left beside it.

A place (a folder) holds one or more tables, each as parts: folders that are written
once and never changed. Publishing names the parts that make up every table
from now on, in one small write that comes last. A run that stops before it
changes nothing for readers, and the next run starts from the same state. One writer
at a time may publish in a place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.sinks import read_if_written

STATE = "number long, tables map<string,array<string>>"


def _state(spark: SparkSession, place: str) -> tuple[int, dict[str, list[str]]]:
    rows = read_if_written(spark, f"{place}/published", STATE)
    last = None if rows is None else rows.agg(F.max("number"), F.max_by("tables", "number")).first()
    return (0, {}) if last is None or last[0] is None else (last[0], dict(last[1]))


def published_parts(spark: SparkSession, place: str) -> dict[str, list[str]]:
    """The parts of each table published in ``place``; empty before the first publication."""
    return _state(spark, place)[1]


def write_part(df: DataFrame, place: str, table: str, prefix: str = "") -> str:
    """Write ``df`` as a new part of ``table`` and return the part's name; readers do not see it yet."""
    part = f"{prefix}{uuid.uuid4().hex}"
    df.write.parquet(f"{place}/{table}/part={part}")
    return part


def publish(spark: SparkSession, place: str, tables: Mapping[str, Iterable[str]]) -> None:
    """Make the given parts what readers of these tables see; other tables of the place stay as they are."""
    number, before = _state(spark, place)
    after = before | {name: list(parts) for name, parts in tables.items()}
    spark.createDataFrame([(number + 1, after)], STATE).coalesce(1).write.mode("append").parquet(f"{place}/published")


def read_parts(spark: SparkSession, place: str, table: str, parts: Iterable[str], schema) -> DataFrame:
    """The rows of some parts of a table."""
    paths = [f"{place}/{table}/part={part}" for part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_published(spark: SparkSession, place: str, table: str, schema) -> DataFrame:
    """``table`` as published last; empty if it never was."""
    return read_parts(spark, place, table, published_parts(spark, place).get(table, []), schema)


def replace_table(df: DataFrame, place: str, table: str) -> DataFrame:
    """Write ``df`` as the whole of ``table``, in place of any earlier copy, and return it as written."""
    part = write_part(df, place, table)
    publish(df.sparkSession, place, {table: [part]})
    return read_parts(df.sparkSession, place, table, [part], df.schema)
