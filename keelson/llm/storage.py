"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelson.sources.storage import job_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and return it reread.

    Later steps start from the files, so a lost executor never sends them
    back to the texts, and a value drawn once (a range bound, a partition
    number) stays as drawn. Texts take most of the room, so files are compressed by zstd.
    """
    path = f"{job_folder(df.sparkSession, 'llm')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
