"""Keeping the current version of each keyed record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows that tie on (key, version) must be identical copies; any one of them
    is returned. Planned as a ``row_number() = 1`` filter, which Spark turns
    into a group limit applied on both sides of the shuffle: a key re-sent
    millions of times is cut to one row per map task before it is exchanged,
    so a hot key cannot swamp the task that owns it.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """Current orders: per ``order_id`` the row that arrived last (greatest ``loaded_at``)."""
    return latest_per_key(shop_orders, ["order_id"], "loaded_at")
