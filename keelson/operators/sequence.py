"""Ordinals and previous/next neighbours over a global or grouped order.

A window with no partition key (``ROW_NUMBER() OVER (ORDER BY id)``,
``LAG(x) OVER (ORDER BY id)``) makes Spark move every row into a single task;
a window partitioned by a hot key does the same for that key's rows. Both
operators here keep the work spread over many tasks and stitch the pieces
together with a summary whose size is bounded by the number of pieces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.joins import BROADCAST_MAX_ROWS
from keelson.sources.storage import materialize

_PID = "_seq_part"
_LOCAL = "_seq_local"
_CHUNK = "_seq_chunk"
_BIG = "_seq_big"
_SUB = "_seq_sub"


def _default_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_ordinal(
    df: DataFrame,
    order_by: list[Column],
    name: str = "ordinal",
    start: int = 1,
    step: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + step, ...`` in ``order_by`` order, with no gaps.

    ``order_by`` should be a total order (end it with a unique key) so that
    reruns number rows identically. Rows are range-partitioned on the sort key
    (one shuffle, balanced by sampling), sorted inside each range, and given
    their offset within the range; a summary of one count per range (at most
    ``num_partitions`` rows, so safe to broadcast) turns that into a global
    position. This is ``zipWithIndex`` without leaving the JVM.

    The tagged ranges are materialized once in the shared checkpoint folder
    before they are counted: range bounds come from sampling, and a second
    evaluation of the exchange could draw different bounds than the first.
    """
    n = num_partitions or _default_parts(df)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL,
        F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
    )
    tagged = materialize(tagged)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_offset")
    )
    position = F.col("_seq_offset") + F.col(_LOCAL)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.lit(start).cast("long") + F.lit(step).cast("long") * position)
        .drop(_PID, _LOCAL, "_seq_offset")
    )


def with_running_total(
    df: DataFrame, group: list[str], order_by: list[str], value: str, name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its ``group``, in ``order_by`` order (first row: 0).

    ``group`` and ``order_by`` together are unique. Rows are range-partitioned by both, so a
    group with a third of all rows is spread over many tasks. Sums run within each range; a
    group that goes on from one range to the next takes up the sum so far. Only one
    group can cross each border between ranges, so the table of those sums is broadcast safely.
    """
    n = num_partitions or _default_parts(df)
    # Written once: range bounds are sampled, and a second evaluation could draw others.
    ranged = materialize(df.repartitionByRange(n, *group, *order_by).withColumn(_PID, F.spark_partition_id()))
    before = (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(*before)
    carried = (
        ranged.groupBy(*group, _PID).agg(F.sum(value).alias("_seq_sum"))
        .withColumn("_seq_carried", F.sum("_seq_sum").over(earlier))
        .where("_seq_carried is not null")
        .select(*[F.col(c).alias(f"_seq_g_{c}") for c in group], F.col(_PID).alias("_seq_g_part"), "_seq_carried")
    )
    same = ranged[_PID] == carried["_seq_g_part"]
    for c in group:
        same = same & ranged[c].eqNullSafe(carried[f"_seq_g_{c}"])
    inside = Window.partitionBy(_PID, *group).orderBy(*order_by).rowsBetween(*before)
    total = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.coalesce("_seq_carried", F.lit(0))
    return ranged.join(F.broadcast(carried), same, "left").withColumn(name, total).select(*df.columns, name)


def with_rank(
    df: DataFrame,
    column: str,
    name: str = "rank",
    descending: bool = False,
    max_histogram: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """``RANK() OVER (ORDER BY column)``: 1 + the number of rows strictly before, ties sharing.

    A window without partition keys would pull every row into one task.
    Instead the distinct values are counted (a partial aggregate, one row per
    value) and the histogram is materialized and measured. Up to
    ``max_histogram`` values, the running count before each value is windowed
    over the histogram alone and broadcast back. Beyond that, every row gets
    its position from the distributed ordinal and a value's rank is the first
    position holding it (a grouped minimum joined back), so no step ever
    gathers more than a bounded set in one task.
    """
    order = F.col(column).desc() if descending else F.col(column).asc()
    hist = materialize(df.groupBy(column).agg(F.count(F.lit(1)).alias("_rank_n")))
    if hist.count() <= max_histogram:
        before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ranks = hist.select(
            F.col(column).alias("_rank_v"),
            (F.lit(1) + F.coalesce(F.sum("_rank_n").over(before), F.lit(0))).cast("int").alias(name),
        )
        return df.join(F.broadcast(ranks), df[column].eqNullSafe(ranks["_rank_v"]), "inner").drop("_rank_v")
    numbered = with_ordinal(df.select(column), [order], name="_rank_pos")
    firsts = numbered.groupBy(F.col(column).alias("_rank_v")).agg(F.min("_rank_pos").cast("int").alias(name))
    return df.join(firsts, df[column].eqNullSafe(firsts["_rank_v"]), "inner").drop("_rank_v")


def chunk_width(domain: DataFrame, order_col: str, rows_per_chunk: int) -> tuple[int, int]:
    """(lowest value, chunk width) so that chunks of ``order_col`` hold about ``rows_per_chunk`` rows.

    Reads one column with a partial aggregate; only one row reaches the driver.
    """
    row = domain.agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(order_col).alias("n")
    ).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if not n:
        return 0, 1
    span = int(hi) - int(lo) + 1
    return int(lo), max(1, math.ceil(span * rows_per_chunk / n))


def with_neighbours(
    df: DataFrame,
    order_col: str,
    values: dict[str, tuple[str, str]],
    partition_by: list[str] | None = None,
    rows_per_chunk: int = 1_000_000,
    domain: DataFrame | None = None,
) -> DataFrame:
    """Add the previous and next row's values in ``order_col`` order.

    ``values`` maps each value column to the names of its (previous, next)
    output columns. ``order_col`` is integral and unique within each
    ``partition_by`` group (null group keys form one group); the first row of
    a group has no previous row and the last no next row.

    Groups of at most ``rows_per_chunk`` rows are windowed whole. Larger
    groups (and the single group when there are no partition keys) are cut
    into fixed-width chunks of the order key holding about ``rows_per_chunk``
    rows, and ``lag``/``lead`` run per (group, chunk), so a group holding a
    third of all rows is still spread over many tasks. Only the first and
    last row of each chunk of a large group can miss a neighbour; they take it
    from a summary with the first and last row of every chunk, so that all
    rows are windowed once.

    A chunk that still holds more than twice ``rows_per_chunk`` rows (keys
    bunched in a dense run) is cut again with a width taken from its own row
    count and key span. There can be at most ``rows / rows_per_chunk`` large groups and
    ``rows / (2 * rows_per_chunk)`` overfull chunks, so both lists are
    broadcast safely. ``domain`` (default ``df``) supplies the value
    range for the chunk width; any superset of the order values works, e.g.
    the raw, undeduplicated input.
    """
    part = list(partition_by or [])
    lo, width = chunk_width(domain if domain is not None else df, order_col, rows_per_chunk)
    # Integral division keeps chunk numbers exact for keys of any size.
    chunk = F.call_function("div", F.col(order_col).cast("long") - F.lit(lo), F.lit(width).cast("long"))
    if part:
        big = (
            df.groupBy(*part)
            .agg(F.count(F.lit(1)).alias("_seq_n"))
            .where(F.col("_seq_n") > rows_per_chunk)
            .select(*[F.col(c).alias(f"_seq_big_{c}") for c in part])
            .withColumn(_BIG, F.lit(True))
        )
        cond = None
        for c in part:
            e = df[c].eqNullSafe(big[f"_seq_big_{c}"])
            cond = e if cond is None else cond & e
        base = df.join(F.broadcast(big), cond, "left").drop(*[f"_seq_big_{c}" for c in part])
        base = base.withColumn(_BIG, F.coalesce(F.col(_BIG), F.lit(False)))
        base = base.withColumn(_CHUNK, F.when(F.col(_BIG), chunk).otherwise(F.lit(0).cast("long")))
    else:
        base = df.withColumn(_BIG, F.lit(True)).withColumn(_CHUNK, chunk)

    # Split chunks that came out overfull (a dense run of keys) with a finer
    # width taken from their own row count and key span. At most
    # rows / (2 * rows_per_chunk) chunks can be overfull, so their list is
    # broadcast safely.
    key = F.col(order_col).cast("long")
    over = (
        base.where(F.col(_BIG))
        .groupBy(*part, _CHUNK)
        .agg(F.count(F.lit(1)).alias("_seq_n"), F.min(key).alias("_seq_lo"), F.max(key).alias("_seq_hi"))
        .where(F.col("_seq_n") > 2 * rows_per_chunk)
        .select(
            *[F.col(c).alias(f"_seq_ov_{c}") for c in part],
            F.col(_CHUNK).alias("_seq_ov_chunk"),
            "_seq_lo",
            F.ceil(
                (F.col("_seq_hi") - F.col("_seq_lo") + 1).cast("decimal(38,0)") * F.lit(rows_per_chunk) / F.col("_seq_n")
            )
            .cast("long")
            .alias("_seq_sub_width"),
        )
    )
    cond = base[_CHUNK] == over["_seq_ov_chunk"]
    for c in part:
        cond = cond & base[c].eqNullSafe(over[f"_seq_ov_{c}"])
    base = base.join(F.broadcast(over), cond, "left")
    base = base.withColumn(
        _SUB,
        F.when(
            F.col("_seq_sub_width").isNotNull(),
            F.call_function("div", key - F.col("_seq_lo"), F.col("_seq_sub_width")),
        ).otherwise(F.lit(0).cast("long")),
    ).drop("_seq_ov_chunk", "_seq_lo", "_seq_sub_width", *[f"_seq_ov_{c}" for c in part])

    # The last row of the chunk before and the first row of the chunk after, from one summary row per chunk.
    held = F.struct(F.col(order_col).alias("_seq_key"), *[F.col(v).alias(f"_seq_v_{v}") for v in values])
    keys = [F.col(c).alias(f"_seq_e_{c}") for c in part]
    ends = base.where(F.col(_BIG)).groupBy(*keys, F.col(_CHUNK).alias("_seq_e_chunk"), F.col(_SUB).alias("_seq_e_sub")).agg(
        F.min(held).alias("_seq_first"), F.max(held).alias("_seq_last")
    )
    along = Window.partitionBy(*[f"_seq_e_{c}" for c in part]).orderBy("_seq_e_chunk", "_seq_e_sub")
    ends = ends.select(
        *[f"_seq_e_{c}" for c in part], "_seq_e_chunk", "_seq_e_sub",
        F.lag("_seq_last").over(along).alias("_seq_before"), F.lead("_seq_first").over(along).alias("_seq_after"),
    )
    cond = (base[_CHUNK] == ends["_seq_e_chunk"]) & (base[_SUB] == ends["_seq_e_sub"]) & base[_BIG]
    for c in part:
        cond = cond & base[c].eqNullSafe(ends[f"_seq_e_{c}"])
    base = base.join(ends, cond, "left")

    inner = Window.partitionBy(*part, _CHUNK, _SUB).orderBy(order_col)
    first, last = F.lag(F.lit(True)).over(inner).isNull(), F.lead(F.lit(True)).over(inner).isNull()
    added = {}
    for v, (prev_name, next_name) in values.items():
        added[prev_name] = F.when(first, F.col(f"_seq_before._seq_v_{v}")).otherwise(F.lag(v).over(inner))
        added[next_name] = F.when(last, F.col(f"_seq_after._seq_v_{v}")).otherwise(F.lead(v).over(inner))
    return base.withColumns(added).select(*df.columns, *added)
