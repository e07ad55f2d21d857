"""Loading related tables under declared rules, where a rejected row takes the rows that refer to it along."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.joins import ROWS_PER_TASK, broadcast_if_small, join_lookup, tasks_for
from keelson.operators.maintenance import MaintenanceError, Reference
from keelson.operators.sequence import with_ordinal
from keelson.sources.storage import materialize


@dataclass(frozen=True)
class TableRules:
    """What a row of a table must keep to: its key, mandatory columns and greatest text lengths (in characters).

    Of rows that share a key one is accepted: with ``newest``, one with the greatest value of that column.
    """

    key: tuple[str, ...]
    newest: str | None = None
    filled: tuple[str, ...] = ()
    longest: Mapping[str, int] = field(default_factory=dict)


def parents_first(tables: list[str], refs: list[Reference]) -> list[str]:
    """``tables`` in an order in which each comes after all that it refers to."""
    order: list[str] = []
    while len(order) < len(tables):
        ready = [t for t in tables if t not in order and all(r.parent in order or r.parent == t for r in refs if r.child == t)]
        if not ready:
            raise MaintenanceError(f"references form a loop among {sorted(set(tables) - set(order))}")
        order += ready
    return order


def crowded_values(df: DataFrame, column: str, tasks: int, rows_per_task: int) -> DataFrame:
    """The values of ``column`` on more than ``rows_per_task`` rows, as ``_crowded``; few, whatever the size of ``df``.

    Rows are counted by a hash of the value first, so that only values of an
    overfull hash are counted one by one.
    """
    place = F.pmod(F.xxhash64(column), F.lit(8 * tasks))
    full = df.groupBy(place.alias("_place")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task).select("_place")
    counted = df.join(F.broadcast(materialize(full)), place == F.col("_place"), "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return materialize(counted.where(F.col("_n") > rows_per_task).select(F.col(column).alias("_crowded")))


def with_repeats_marked(
    df: DataFrame, key: tuple[str, ...], newest: str | None, name: str, rows_per_task: int = ROWS_PER_TASK
) -> list[DataFrame]:
    """Add ``name``: true for every row of a key but the one that is kept. The rows come in one or two parts.

    The first part is moved once, by the key's first column, and stays dealt out by
    it. Rows whose first column has a crowded value are the second part: they are
    put in order by ranges over the whole cluster, so a key on a third of all rows
    is spread over many tasks.
    """
    columns, tasks = df.columns, tasks_for(df, rows_per_task)
    newest_first = [F.col(newest).desc_nulls_last()] if newest else []
    df = df.withColumn("_turn", F.monotonically_increasing_id())
    crowded = crowded_values(df, key[0], tasks, rows_per_task) if tasks > 1 else None
    some = crowded is not None and not crowded.isEmpty()
    is_crowded = F.col(key[0]).eqNullSafe(F.col("_crowded"))
    rest = df.join(F.broadcast(crowded), is_crowded, "left_anti") if some else df
    turn = F.row_number().over(Window.partitionBy(*key).orderBy(*newest_first, "_turn"))
    parts = [rest.repartition(tasks, key[0]).withColumn(name, turn > 1).select(*columns, name)]
    if some:
        many = df.join(F.broadcast(crowded), is_crowded, "left_semi")
        placed = with_ordinal(many, [*map(F.col, key), *newest_first, F.col("_turn")], name="_at")
        kept = placed.groupBy(*key).agg(F.min("_at").alias("_first")).select("_first")
        marked = join_lookup(placed, kept, F.col("_at") == F.col("_first"), "left").withColumn(name, F.col("_first").isNull())
        parts.append(marked.select(*columns, name))
    return parts


def load_checked(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules], refs: list[Reference],
    write: Callable[[str, DataFrame], DataFrame], rows_per_task: int = ROWS_PER_TASK,
) -> dict[str, DataFrame]:
    """Check every row of ``tables`` against its table's rules and references, parents first.

    ``write(name, rows)`` stores a table's rows, which carry ``broken_rules`` (names of the
    rules that the row breaks; none if it is accepted), and returns them as stored. A
    reference must be null or name an accepted row, so the rejection of a row
    passes on to all that refer to it, to any depth. References between rows of one
    table are not followed. Returns the stored rows by table.
    """
    stored: dict[str, DataFrame] = {}
    refs = [r for r in refs if r.child in tables and r.parent in tables and r.child != r.parent]
    for name in parents_first(list(tables), refs):
        rule, df = rules[name], tables[name]
        broken: list[Column] = [F.when(F.col("_repeat"), F.lit(f"unique {', '.join(rule.key)}"))]
        broken += [F.when(F.col(c).isNull(), F.lit(f"{c} not null")) for c in dict.fromkeys([*rule.key, *rule.filled])]
        broken += [F.when(F.char_length(c) > n, F.lit(f"{c} within {n} characters")) for c, n in rule.longest.items()]
        parts = with_repeats_marked(df, rule.key, rule.newest, "_repeat", rows_per_task)
        for i, r in enumerate(r for r in refs if r.child == name):
            # Values that name no accepted row are far fewer than the accepted rows, so the table need seldom move to meet them.
            accepted = stored[r.parent].where(F.size("broken_rules") == 0).select(F.col(r.parent_col).alias("_accepted"))
            named = df.select(F.col(r.child_col).alias(f"_p{i}")).where(F.col(f"_p{i}").isNotNull()).distinct()
            unknown = named.join(accepted, F.col(f"_p{i}") == F.col("_accepted"), "left_anti")
            # Dealt out evenly, they come to where the table's rows are instead of drawing the rows to them.
            unknown = broadcast_if_small(unknown.repartition(tasks_for(df, rows_per_task)))
            parts = [rows.join(unknown, F.col(r.child_col) == F.col(f"_p{i}"), "left") for rows in parts]
            broken.append(F.when(F.col(f"_p{i}").isNotNull(), F.lit(f"{r.child_col} in {r.parent}")))
        judged = [rows.select(*df.columns, F.array_compact(F.array(*broken)).alias("broken_rules")) for rows in parts]
        stored[name] = write(name, reduce(DataFrame.unionByName, judged))
    return stored
