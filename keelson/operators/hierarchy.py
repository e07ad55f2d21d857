"""Depth of each node in a forest stored as an adjacency list (id, parent id)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.storage import materialize


def hierarchy_levels(df: DataFrame, id_col: str, parent_col: str, level_col: str = "level") -> DataFrame:
    """Every row reachable from a root, with its depth below the root.

    Roots (null parent) are level 0; a row whose parent is at level n is at
    level n + 1. Rows under an unknown parent, rows on a cycle and everything
    below them are never reached and are omitted. Depth is not capped.

    Pointer jumping: every unresolved node keeps an ancestor pointer and its
    distance to it. Each round joins the unresolved nodes to their ancestors'
    state: a node whose ancestor has a level takes ``distance + level``;
    otherwise it jumps to its ancestor's ancestor and the distances add up.
    A pointer thus covers 2^k steps after k rounds, so a tree of any depth
    resolves in about log2(depth) rounds (not one round per level). The walk
    stops after a round that resolves nothing, since a pending node that can
    still reach a root always has a pending node nearer that root which
    resolves; ceil(log2(rows)) + 1 rounds bound it in any case. A pointer to
    an id that does not exist drops out at its join.
    Each round's state is materialized in the shared checkpoint folder, so
    lineage stays one round long.
    """
    nodes = df.select(F.col(id_col).alias("_h_id"), F.col(parent_col).alias("_h_anc"))
    total = nodes.count()
    rounds = math.ceil(math.log2(max(total, 2))) + 1
    root = F.col("_h_anc").isNull()
    state = materialize(
        nodes.select(
            "_h_id",
            "_h_anc",
            F.when(root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("_h_dist"),
            F.when(root, F.lit(0)).cast("long").alias("_h_level"),
        )
    )
    resolved = state.where(F.col("_h_level").isNotNull()).count()
    for _ in range(rounds):
        if resolved == state.count():
            break
        pending = state.where(F.col("_h_level").isNull())
        done = state.where(F.col("_h_level").isNotNull())
        ahead = state.select(
            F.col("_h_id").alias("_a_id"),
            F.col("_h_anc").alias("_a_anc"),
            F.col("_h_dist").alias("_a_dist"),
            F.col("_h_level").alias("_a_level"),
        )
        reached = F.col("_a_level").isNotNull()
        stepped = pending.join(ahead, pending["_h_anc"] == ahead["_a_id"], "inner").select(
            "_h_id",
            F.when(reached, F.lit(None)).otherwise(F.col("_a_anc")).alias("_h_anc"),
            F.when(reached, F.col("_h_dist")).otherwise(F.col("_h_dist") + F.col("_a_dist")).alias("_h_dist"),
            F.when(reached, F.col("_h_dist") + F.col("_a_level")).alias("_h_level"),
        )
        state = materialize(done.unionByName(stepped))
        now = state.where(F.col("_h_level").isNotNull()).count()
        if now == resolved:
            # Whenever a pending node can still reach a root, the pending node
            # nearest that root resolves; a round resolving none leaves only
            # unreachable nodes.
            break
        resolved = now
    levels = state.where(F.col("_h_level").isNotNull()).select(
        F.col("_h_id").alias("_lv_id"), F.col("_h_level").cast("int").alias(level_col)
    )
    return df.join(levels, df[id_col] == levels["_lv_id"], "inner").drop("_lv_id")


def loop_members(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """The nodes that lie on a loop of parent links: columns ``node`` and ``loop`` (the loop's smallest id).

    Pointer jumping again: after k rounds a node's pointer is its ancestor 2^k
    steps up, and pointers that leave the forest are gone. When a round changes
    neither how many pointers are left nor how many nodes they point at, those
    nodes are exactly the ones on loops. Their smallest id is then spread around
    each loop by the same doubling. Forests without loops cost about log2(depth)
    rounds over ids only.
    """
    steps = df.where(F.col(parent_col).isNotNull()).select(F.col(id_col).alias("node"), F.col(parent_col).alias("up"))
    known = df.select(F.col(id_col).alias("up"))
    links = materialize(steps.join(known, "up", "left_semi").select("node", "up"))
    ahead, before = links, None
    while (now := tuple(ahead.agg(F.count("up"), F.count_distinct("up")).first())) != before and now[0]:
        before = now
        ahead = materialize(ahead.join(ahead.select(F.col("node").alias("up"), F.col("up").alias("next")), "up").select("node", F.col("next").alias("up")))
    on_loop = ahead.select(F.col("up").alias("node")).distinct()
    around = materialize(links.join(on_loop, "node", "left_semi").withColumn("loop", F.least("node", "up")))
    while True:
        beyond = around.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("loop").alias("far"))
        stepped = materialize(around.join(beyond, "up").select("node", F.col("next").alias("up"), F.least("loop", "far").alias("loop"), (F.col("far") < F.col("loop")).alias("lower")))
        around = stepped.drop("lower")
        if stepped.where("lower").isEmpty():
            return around.select("node", "loop")


def subtree_totals(df: DataFrame, id_col: str, parent_col: str, values: list[str]) -> DataFrame:
    """Each node's sums of ``values`` over itself and everything below it, to any depth: ``id_col`` and ``values``.

    Ids are unique. A null or unknown parent ends a chain. Members of a loop are
    below each other, so each has the sums of the whole loop and all that hangs on
    it. A sum without any non-null value is null. Value types are kept, so they must have room for the sums.

    Pairs of a node and its descendants are never listed. Every node holds the
    sums over the levels within 2^k steps below it and a pointer to the ancestor
    2^k steps up; a round adds each node's sums to that ancestor's and doubles the
    reach, so a tree takes about log2(depth) rounds of one grouped sum and two
    joins over one row per node. Loops are cut first, and their members' sums added up
    at the end.
    """
    types = dict(df.dtypes)
    loops = loop_members(df, id_col, parent_col)
    nodes = df.select(F.col(id_col).alias("node"), F.col(parent_col).alias("up"), *values)
    state = materialize(nodes.join(loops, "node", "left").withColumn("up", F.when(F.col("loop").isNull(), F.col("up"))))
    while not state.where(F.col("up").isNotNull()).isEmpty():
        raised = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        ahead = state.select(F.col("node").alias("up"), F.col("up").alias("_next"))
        added = [F.coalesce(F.col(v) + F.col(f"_{v}"), v, f"_{v}").cast(types[v]).alias(v) for v in values]
        state = materialize(state.join(raised, "node", "left").join(ahead, "up", "left").select("node", F.col("_next").alias("up"), "loop", *added))
    whole = state.where(F.col("loop").isNotNull()).groupBy("loop").agg(*[F.sum(v).cast(types[v]).alias(v) for v in values])
    shared = state.select("node", "loop").join(whole, "loop").select("node", *values)
    return state.where(F.col("loop").isNull()).select("node", *values).union(shared).withColumnRenamed("node", id_col)
