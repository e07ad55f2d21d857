"""Writers for job outputs: tables and quarantines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at a new location ``path`` and return the path.

    An existing table at ``path`` is an error: a changed table is written to
    a new location and readers switch to it, so nothing is ever deleted.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there; other errors are raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_routed(df: DataFrame, path: str, route: str = "outcome") -> str:
    """Write every row once, split into ``path/<route>=<value>`` folders by the ``route`` column.

    Accepted rows and their quarantine come out of one pass over the input,
    so the checks deciding the route are computed once and nothing has to be
    materialized in between.
    """
    df.write.mode("errorifexists").partitionBy(route).parquet(path)
    return path


def read_routed(spark: SparkSession, path: str, value: str, schema, route: str = "outcome") -> DataFrame:
    """The rows written under one route value; empty (with ``schema``) when none were."""
    found = read_if_written(spark, f"{path}/{route}={value}", schema)
    return spark.createDataFrame([], schema) if found is None else found
