"""Cross tables and batch numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.sequence import with_ordinal


def crosstab_counts(
    df: DataFrame, row: Column, column: Column, categories: list[str], null_label: str = "null"
) -> DataFrame:
    """Row count per (row value, column category); a combination with no row is null, not 0.

    ``column`` is rendered as text with null shown as ``null_label``;
    ``categories`` fixes the output columns, so Spark does not need an extra
    pass to discover them. The output has one row per distinct row value.
    """
    col_label = F.coalesce(column.cast("string"), F.lit(null_label))
    return df.select(row.alias("_row"), col_label.alias("_col")).groupBy("_row").pivot("_col", categories).count()


def with_batches(
    df: DataFrame, key: str, batch_size: int, copied: int = 0, name: str = "batch_id"
) -> DataFrame:
    """Number rows in ascending ``key`` order and cut them into batches of ``batch_size``.

    ``batch_id = (copied + position - 1) div batch_size``, where ``copied`` rows have
    gone before; every batch is full except possibly the last. Positions come from the distributed ordinal,
    so no task ever holds more than its range of keys.
    """
    numbered = with_ordinal(df, [F.col(key).asc()], name="_position", start=copied)
    return numbered.withColumn(
        name, F.call_function("div", F.col("_position"), F.lit(batch_size).cast("long"))
    ).drop("_position")
