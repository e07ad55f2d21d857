"""Join helpers that decide on broadcasting from a measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.sources.storage import materialize

# Largest row count a lookup side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


# Rows that a task sorts or groups at once, where tasks are numbered by ``tasks_for``.
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame, rows: int = ROWS_PER_TASK) -> int:
    """Tasks among which ``df`` gives each about ``rows`` rows, so that a task's memory does not grow with the table."""
    return max(1, -(-df.count() // rows))


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` materialized and counted, marked for broadcast when within ``max_rows``."""
    small = materialize(small)
    return F.broadcast(small) if small.count() <= max_rows else small


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to a lookup side whose size is not known in advance.

    The lookup side (typically an aggregate of ``big``, one row per group) is
    materialized once and counted. Within ``max_rows`` it is broadcast, so a
    group key held by a third of all rows never lands in a single join task;
    beyond that the join is left to a shuffle join, where adaptive execution
    splits skewed partitions.
    """
    return big.join(broadcast_if_small(small, max_rows), on, how)
