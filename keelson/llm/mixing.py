"""Interleaving of sources to target weights by proportionate-fair scheduling."""

from __future__ import annotations

import heapq
import math
from array import array
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.numbering import with_group_number
from keelson.llm.storage import written


def fair_order(weights: list[float], blocks: list[int]) -> np.ndarray:
    """Which source has each slot of an order in which source i gets at least ``blocks[i]``.

    Block j of a source with weight w (its share of all weights) may start at
    floor(j / w) and must be over by ceil((j + 1) / w). Each slot goes to the
    released block with the earliest deadline. After any number of slots each
    source is then less than one block from its exact share. Weights are
    taken as exact fractions, so no rounding adds up however long the order is.
    """
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * scale) for w in exact]
    whole = sum(parts)
    waiting = [(0, i) for i in range(len(parts))]
    ready: list[tuple[int, int]] = []
    had, short = [0] * len(parts), sum(n > 0 for n in blocks)
    order = array("i")
    while short:
        while waiting and waiting[0][0] <= len(order):
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(had[i] + 1) * whole // parts[i]), i))
        _, i = heapq.heappop(ready)
        order.append(i)
        had[i] += 1
        short -= had[i] == blocks[i]
        heapq.heappush(waiting, (had[i] * whole // parts[i], i))
    return np.frombuffer(order, dtype=np.int32) if order else np.empty(0, dtype=np.int32)


def mix_sources(
    docs: DataFrame,
    weights: dict | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    smoothing: float = 0.8,
    block_rows: int = 8,
    max_blocks: int = 2_000_000,
) -> DataFrame:
    """A training order in which every source keeps its target weight all along.

    Returns ``id_col``, ``source_col``, ``position`` (from 0, the place in the
    order), ``block`` (of its source) and ``epoch``. Every document comes at
    least once. The source that is largest for its weight is read once; the
    others start again from their first document until the order ends, which
    is what raises them to their weights. ``weights`` maps sources to target
    weights; a source it leaves out takes no part. Without it, a source
    weighs its row count to the power of ``smoothing``.

    Rows of a source are taken in a fixed shuffled order in blocks, and the
    blocks are laid out by ``fair_order``: the number
    of blocks a source has had is always less than one from its share. Each
    slot depends on those before it, so Spark's driver lays out the blocks (a
    few bytes each) one after another. Blocks have ``block_rows`` rows, or as many more as
    keep a long order at about ``max_blocks`` blocks, so that work has a bound for
    tables of any size; of the rows only one count per source reaches the driver. A null source is a source of its own; an empty table gives an
    empty order.
    """
    spark = docs.sparkSession
    rows = docs.select(id_col, source_col)
    sizes = {r[0]: r[1] for r in rows.groupBy(source_col).count().collect() if weights is None or weights.get(r[0], 0) > 0}
    kinds = dict(rows.dtypes)
    names = sorted(sizes, key=str)
    target = [weights[s] if weights else sizes[s] ** smoothing for s in names]
    length = max((sizes[s] * sum(target) / w for s, w in zip(names, target, strict=True)), default=0)
    block_rows = max(block_rows, math.ceil(length / max_blocks))
    order = fair_order(target, [-(-sizes[s] // block_rows) for s in names])
    due = np.bincount(order, minlength=len(names))
    slots = np.argsort(order, kind="stable")
    blocks = np.arange(len(order)) - np.repeat(np.cumsum(due) - due, due)
    laid_out = written(spark.createDataFrame(pa.table({"_index": order[slots], "block": blocks, "_slot": slots})), "slots")
    plan = [(s, i, sizes[s], int(due[i]) * block_rows) for i, s in enumerate(names)]
    layout = spark.createDataFrame(plan, f"_source {kinds[source_col]}, _index int, _size long, _due long")
    numbered = with_group_number(rows, source_col, id_col, "_number", sum(sizes.values()))
    # One row per epoch that still has this row before the source's last block ends.
    turns = F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("div", F.col("_due") - 1 - F.col("_number"), F.col("_size"))))
    placed = (
        numbered.join(F.broadcast(layout), F.col(source_col).eqNullSafe(F.col("_source")))
        .where(F.col("_number") < F.col("_due"))
        .withColumn("epoch", turns)
        .withColumn("_turn", F.col("epoch") * F.col("_size") + F.col("_number"))
        .withColumn("block", F.call_function("div", F.col("_turn"), F.lit(block_rows).cast("long")))
        .join(laid_out, ["_index", "block"])
    )
    return placed.select(
        id_col, source_col, (F.col("_slot") * block_rows + F.col("_turn") % block_rows).alias("position"), "block", "epoch"
    )
