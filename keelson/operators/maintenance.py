"""Set-based table maintenance: update, delete, upsert, merge, cascades, audit.

Parquet files are immutable, so every change is a function from DataFrames
to DataFrames; the caller writes the result to a new location. Each operator
is one declarative plan (projections, joins, filters), never a loop over rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.context import change_time, change_user
from keelson.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from keelson.operators.sequence import with_ordinal
from keelson.sources.storage import materialize


class MaintenanceError(RuntimeError):
    """A change was refused: it would break a rule or is ambiguous."""


def _true(c: Column) -> Column:
    """A predicate's value with NULL read as false, as ``WHERE`` does."""
    return F.coalesce(c, F.lit(False))


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = e [WHERE p]``: one projection, types kept.

    Every expression reads the old row values. A null predicate leaves the row
    unchanged; no predicate updates every row.
    """
    hit = F.lit(True) if where is None else _true(where)
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.when(hit, e.cast(types[c])).otherwise(F.col(c)) for c, e in assignments.items()}
    )


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: rows where ``p`` is null are kept."""
    return df.where(~_true(where))


def add_column(df: DataFrame, name: str, dtype: str, fill: Column | None = None) -> DataFrame:
    """``ALTER TABLE ADD COLUMN`` with an optional backfill expression."""
    value = F.lit(None).cast(dtype) if fill is None else fill.cast(dtype)
    return df.withColumn(name, value)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """``ALTER TABLE DROP COLUMN``."""
    return df.drop(name)


def retype_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """``ALTER COLUMN TYPE``; a value that does not fit fails the change (``unfit_values`` lists them)."""
    typed = F.col(name).try_cast(dtype)
    refused = F.raise_error(F.concat(F.lit(f"{name} does not fit {dtype}: "), F.col(name).cast("string")))
    return df.withColumn(name, F.when(F.col(name).isNotNull() & typed.isNull(), refused.cast(dtype)).otherwise(typed))


def unfit_values(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Rows whose value in ``name`` is not null and does not fit ``dtype``."""
    return df.where(F.col(name).isNotNull() & F.col(name).try_cast(dtype).isNull())


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill columns the input omits; an explicit null in a present column stays null."""
    return df.withColumns({c: e for c, e in defaults.items() if c not in df.columns})


# ---------------------------------------------------------------------------
# Staging and merge


def latest_staged(staged: DataFrame, keys: list[str], version_col: str) -> tuple[DataFrame, DataFrame]:
    """Reduce a change feed to one source row per key.

    Rows with a null key are ignored and exact repeats count once. The row with
    the latest ``version_col`` wins. Returns (source rows, conflicts): keys
    whose latest version has more than one distinct row, which make a merge
    ambiguous. The latest version per key is a partial aggregate, so a key
    staged very often is reduced before it is exchanged.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    rows = staged.where(present).dropDuplicates()
    latest = rows.groupBy(*keys).agg(F.max(version_col).alias("_latest"))
    at_latest = rows.join(latest, keys).where(F.col(version_col) == F.col("_latest")).drop("_latest")
    conflicts = at_latest.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    return at_latest, conflicts


def staged_more_than_once(staged: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that appear on more than one distinct staged row, with that count."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        staged.where(present)
        .dropDuplicates()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("staged_rows"))
        .where("staged_rows > 1")
    )


@dataclass
class Clause:
    """One ``WHEN [NOT] MATCHED [AND cond] THEN action`` clause of a merge.

    ``action`` is ``'update'``, ``'delete'`` or ``'insert'``. ``values`` maps
    target columns to expressions over ``t.*`` (target) and ``s.*`` (source).
    """

    action: str
    condition: Column | None = None
    values: dict[str, Column] = field(default_factory=dict)


def merge_into(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    when_matched: list[Clause],
    when_not_matched: list[Clause],
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
    check_source: bool = True,
) -> DataFrame:
    """``MERGE INTO target USING source ON keys``.

    Presence flags, not key nullness, tell matched from unmatched rows, and
    null keys never match. The first clause whose condition is true decides a
    row's action; a row no clause takes is left as it was (target) or skipped
    (source). Columns an update does not assign keep their values; columns an
    insert does not assign are null. ``source`` must hold one row per
    non-null key (see :func:`latest_staged`); with ``check_source`` a key
    held by two source rows fails the merge, since it could change one target
    row twice.

    A change feed is usually far smaller than the table it changes. When the
    source has at most ``broadcast_max_rows`` rows (counted first), it is
    broadcast: the target is left-joined to it where it lies, and the source
    rows to insert are those whose key no target row holds (a semi join of the
    target keys against the broadcast source keys), so the target is never
    shuffled. Otherwise the merge is one full outer join.
    """
    if check_source:
        repeated = (
            source.where(_all_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))
            .where("source_rows > 1")
        )
        assert_no_conflicts(repeated, "merge source holds a key more than once")
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s_rows = source.withColumn("_in_s", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    if broadcast_max_rows is None or source.count() > broadcast_max_rows:
        return _apply_clauses(t.join(s_rows.alias("s"), cond, "full_outer"), target, when_matched, when_not_matched)

    in_place = t.join(F.broadcast(s_rows).alias("s"), cond, "left")
    src_keys = source.select(*keys).where(_all_present(keys))
    held = target.select(*keys).join(F.broadcast(src_keys), keys, "left_semi").distinct()
    fresh = source.join(held, keys, "left_anti").withColumn("_in_s", F.lit(True)).alias("s")
    types = dict(target.dtypes)
    return _apply_clauses(in_place, target, when_matched, []).unionByName(
        _apply_clauses(
            fresh,
            target,
            when_matched,
            when_not_matched,
            target_col=lambda c: F.lit(None).cast(types[c]),
            in_target=F.lit(False),
        )
    )


def _all_present(keys: list[str]) -> Column:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return present


def _apply_clauses(
    j: DataFrame,
    target: DataFrame,
    when_matched: list[Clause],
    when_not_matched: list[Clause],
    target_col=lambda c: F.col(f"t.{c}"),
    in_target: Column | None = None,
) -> DataFrame:
    """Decide each joined row's action from the ordered clauses and project the target columns.

    ``target_col`` gives a target column's value in ``j`` (typed nulls for
    rows that have no target side at all).
    """
    in_t = F.col("t._in_t").isNotNull() if in_target is None else in_target
    in_s = F.col("s._in_s").isNotNull()
    matched = in_t & in_s

    action = None
    tags: list[tuple[str, Clause]] = []
    for i, cl in enumerate(when_matched):
        tag = f"m{i}"
        test = matched & (_true(cl.condition) if cl.condition is not None else F.lit(True))
        action = F.when(test, tag) if action is None else action.when(test, tag)
        tags.append((tag, cl))
    for i, cl in enumerate(when_not_matched):
        tag = f"n{i}"
        test = in_s & ~in_t & (_true(cl.condition) if cl.condition is not None else F.lit(True))
        action = F.when(test, tag) if action is None else action.when(test, tag)
        tags.append((tag, cl))
    if action is None:
        action = F.lit(None).cast("string")
    j = j.withColumn("_action", action.otherwise(F.lit(None)) if tags else action)

    keep = in_t & ~in_s
    keep = keep | (matched & (F.col("_action").isNull()))
    types = dict(target.dtypes)
    outputs = {}
    for c in target.columns:
        expr = target_col(c)
        for tag, cl in tags:
            if cl.action == "update" and c in cl.values:
                expr = F.when(F.col("_action") == tag, cl.values[c].cast(types[c])).otherwise(expr)
            if cl.action == "insert":
                value = cl.values.get(c, F.lit(None))
                expr = F.when(F.col("_action") == tag, value.cast(types[c])).otherwise(expr)
        outputs[c] = expr
    for tag, cl in tags:
        if cl.action in ("update", "insert"):
            keep = keep | (F.col("_action") == tag)
    return j.where(keep).select(*[outputs[c].alias(c) for c in target.columns])


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    columns: list[str],
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
    check_source: bool = True,
) -> DataFrame:
    """``INSERT ... ON CONFLICT (keys) DO UPDATE SET c = EXCLUDED.c`` for ``columns``.

    New keys are inserted with ``columns`` from the source and other columns
    null; existing keys get ``columns`` from the source, nulls included.
    """
    vals = {c: F.col(f"s.{c}") for c in columns}
    ins = dict(vals)
    for k in keys:
        ins[k] = F.col(f"s.{k}")
    return merge_into(
        target, source, keys, [Clause("update", None, vals)], [Clause("insert", None, ins)], broadcast_max_rows,
        check_source,
    )


def assert_no_conflicts(conflicts: DataFrame, what: str) -> None:
    """Fail when a conflict set is not empty (one small job)."""
    if not conflicts.isEmpty():
        sample = [r.asDict() for r in conflicts.limit(5).collect()]
        raise MaintenanceError(f"{what}: conflicting rows for keys such as {sample}")


# ---------------------------------------------------------------------------
# Cascades


@dataclass(frozen=True)
class Reference:
    """A declared reference: ``child.child_col`` points at ``parent.parent_col``.

    ``on_delete`` is what deleting a referenced parent does to the child:
    ``"cascade"`` deletes the child rows, ``"set_null"`` keeps them with a null
    reference, ``"restrict"`` refuses the delete.
    """

    child: str
    child_col: str
    parent: str
    parent_col: str
    on_delete: str = "cascade"

    @property
    def name(self) -> str:
        return f"{self.child}.{self.child_col}"


def _check_acyclic(refs: list[Reference]) -> None:
    graph: dict[str, set[str]] = {}
    for r in refs:
        if r.child != r.parent:
            graph.setdefault(r.parent, set()).add(r.child)
    state: dict[str, int] = {}

    def visit(node: str) -> None:
        if state.get(node) == 1:
            raise MaintenanceError(f"cascade definitions form a cycle through {node}")
        if state.get(node) == 2:
            return
        state[node] = 1
        for nxt in graph.get(node, ()):
            visit(nxt)
        state[node] = 2

    for node in list(graph):
        visit(node)


def remap_keys(df: DataFrame, column: str, mapping: Mapping) -> DataFrame:
    """Replace old key values by new ones in ``column`` (literal old -> new map)."""
    expr = F.col(column)
    for old, new in mapping.items():
        expr = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr.cast(dict(df.dtypes)[column]))


def cascade_update(
    tables: Mapping[str, DataFrame], refs: list[Reference], table: str, column: str, mapping: Mapping
) -> dict[str, DataFrame]:
    """``ON UPDATE CASCADE``: change key values in ``table`` and in every child pointing at them, itself included."""
    _check_acyclic(refs)
    out = dict(tables)
    out[table] = remap_keys(out[table], column, mapping)
    pending, changed = [(table, column)], {(table, column)}
    while pending:
        parent, pcol = pending.pop()
        for r in refs:
            if r.parent == parent and r.parent_col == pcol and (r.child, r.child_col) not in changed:
                changed.add((r.child, r.child_col))
                out[r.child] = remap_keys(out[r.child], r.child_col, mapping)
                pending.append((r.child, r.child_col))
    return out


def change_keys(
    tables: Mapping[str, DataFrame], refs: list[Reference], table: str, column: str, changes: DataFrame
) -> dict[str, DataFrame]:
    """Change any number of key values at once, in ``table`` and in every child pointing at them.

    ``changes`` has one row ``old``, ``new`` for each key that changes. All changes
    happen at the same time, so keys may be swapped or passed on. The change is
    refused if an old key is named twice, if a key would be null, or if
    two rows of ``table`` would end up with one key. Several old keys may share a new one
    only where ``table`` no longer holds them (their rows were merged).

    Each table is joined once to the changes, which are broadcast only within a
    counted bound; beyond it the join keeps the table on the side that adaptive
    execution can split, so a hot key is no problem.
    """
    _check_acyclic(refs)
    changes = materialize(changes.select("old", "new"))
    assert_no_conflicts(changes.groupBy("old").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "a key changes more than once")
    assert_no_conflicts(changes.where("old is null or new is null"), "a key is null")
    lookup = broadcast_if_small(changes.select(F.col("old").alias("_old"), F.col("new").alias("_new")))

    def changed(df: DataFrame, key: str) -> DataFrame:
        new = F.coalesce(F.col("_new"), F.col(key)).cast(dict(df.dtypes)[key])
        return df.join(lookup, F.col(key) == F.col("_old"), "left").withColumn(key, new).drop("_old", "_new")

    out = dict(tables)
    out[table] = changed(out[table], column)
    repeated = out[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    assert_no_conflicts(repeated, f"rows of {table} would share a key")
    pending, done = [(table, column)], {(table, column)}
    while pending:
        parent = pending.pop()
        for r in refs:
            if (r.parent, r.parent_col) == parent and (r.child, r.child_col) not in done:
                done.add((r.child, r.child_col))
                out[r.child] = changed(out[r.child], r.child_col)
                pending.append((r.child, r.child_col))
    return out


def cascade_delete(
    tables: Mapping[str, DataFrame], refs: list[Reference], table: str, where: Column
) -> dict[str, DataFrame]:
    """Delete rows of ``table`` and apply each reference's delete action, level by level.

    References are walked parent first on the driver; the key sets stay
    distributed. For a cascading reference, the removed child rows are found
    with a semi join and the survivors kept with an anti join on the distinct
    removed keys, and their own dependants follow. A set-null reference keeps
    the child rows with a null reference. A restricting reference that still
    has child rows pointing at a removed key fails the delete (one small job).
    A reference from a table to itself is followed first, down the tree until
    no further rows are hit.
    """
    _check_acyclic(refs)
    out = dict(tables)
    removed = {table: out[table].where(_true(where))}
    out[table] = delete_where(out[table], where)
    queue = [table]
    while queue:
        parent = queue.pop(0)
        for r in refs:
            if r.parent == r.child == parent:
                _delete_within(out, removed, r)
        for r in refs:
            if r.parent != parent or r.child == parent:
                continue
            gone_keys = broadcast_if_small(removed[parent].select(F.col(r.parent_col).alias("_gone")).distinct())
            child = out[r.child]
            hit = child.join(gone_keys, child[r.child_col] == gone_keys["_gone"], "left_semi")
            if r.on_delete == "restrict":
                if not hit.isEmpty():
                    raise MaintenanceError(f"delete from {parent} is restricted by {r.name}")
                continue
            if r.on_delete == "set_null":
                out[r.child] = cascade_set_null(child, r.child_col, gone_keys, "_gone")
                continue
            if r.on_delete != "cascade":
                raise ValueError(f"unknown delete action {r.on_delete!r} on {r.name}")
            out[r.child] = child.join(gone_keys, child[r.child_col] == gone_keys["_gone"], "left_anti")
            removed[r.child] = hit if r.child not in removed else removed[r.child].unionByName(hit)
            queue.append(r.child)
    return out


def _delete_within(out: dict[str, DataFrame], removed: dict[str, DataFrame], r: Reference) -> None:
    """Apply the delete action of a reference from a table to itself."""
    level = removed[r.parent]
    while True:
        gone = broadcast_if_small(level.select(F.col(r.parent_col).alias("_gone")).distinct())
        rows = out[r.parent]
        if r.on_delete == "set_null":
            out[r.parent] = cascade_set_null(rows, r.child_col, gone, "_gone")
            return
        level = materialize(rows.join(gone, rows[r.child_col] == gone["_gone"], "left_semi"))
        if level.isEmpty():
            return
        if r.on_delete == "restrict":
            raise MaintenanceError(f"delete from {r.parent} is restricted by {r.name}")
        out[r.parent] = rows.join(gone, rows[r.child_col] == gone["_gone"], "left_anti")
        removed[r.parent] = removed[r.parent].unionByName(level)


def cascade_set_null(child: DataFrame, column: str, removed_keys: DataFrame, key_col: str) -> DataFrame:
    """``ON DELETE SET NULL``: child rows pointing at removed keys keep a null reference."""
    gone = broadcast_if_small(removed_keys.select(F.col(key_col).alias("_gone"), F.lit(True).alias("_hit")).distinct())
    cols = child.columns
    j = child.join(gone, child[column] == gone["_gone"], "left")
    return j.select(
        *[
            (F.when(F.col("_hit"), F.lit(None)).otherwise(F.col(c)).cast(dict(child.dtypes)[c]).alias(c))
            if c == column
            else F.col(c)
            for c in cols
        ]
    )


# ---------------------------------------------------------------------------
# Checked, guarded and audited changes


def checked_view_update(
    df: DataFrame, view: Column, assignments: Mapping[str, Column], where: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """``UPDATE`` through a view ``WITH CHECK OPTION``.

    Only rows visible in the view (``view`` true) and matching ``where`` are
    changed. Returns (changed table, violations): touched rows whose new values
    no longer satisfy ``view``. The caller refuses the change when violations
    exist.
    """
    touched = _true(view) & (F.lit(True) if where is None else _true(where))
    flagged = df.withColumn("_touched", touched)
    updated = update_where(flagged, assignments, F.col("_touched"))
    violations = updated.where(F.col("_touched") & ~_true(view)).drop("_touched")
    return updated.drop("_touched"), violations


def guarded(original: DataFrame, candidate: DataFrame, broken: DataFrame) -> tuple[DataFrame, int]:
    """All or nothing: the candidate when no row breaks the rule, else the original.

    ``broken`` holds the candidate rows that break the rule; counting them is
    the one action, and the choice is made on the driver from that count.
    """
    n = broken.count()
    return (original if n else candidate), n


def audited_update(
    df: DataFrame,
    key: str,
    watch: str,
    new_value: Column,
    where: Column,
    at=None,
    user: str | None = None,
    name_col: str | None = None,
    audit_start: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Update ``watch`` and log one audit row per assigned row, even when unchanged.

    Returns (changed table, audit rows). Audit rows carry an id numbered from
    ``audit_start`` in key order, the key, optional name, old and new value,
    the change time and the user (given as literals so two outputs of one
    change agree; when omitted, the session's local time and current user).
    """
    hit = _true(where)
    dtype = dict(df.dtypes)[watch]
    marked = df.withColumn("_hit", hit).withColumn("_new", F.when(hit, new_value.cast(dtype)))
    changed = marked.withColumn(watch, F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(watch))).drop(
        "_hit", "_new"
    )
    cols = [F.col(key).alias(key)]
    if name_col:
        cols.append(F.col(name_col))
    log = marked.where("_hit").select(
        *cols, F.col(watch).alias("old_price"), F.col("_new").alias("new_price")
    )
    log = with_ordinal(log, [F.col(key).asc()], name="audit_id", start=audit_start)
    log = log.select(
        "audit_id",
        *([key] + ([name_col] if name_col else [])),
        "old_price",
        "new_price",
        change_time(at).alias("change_date"),
        change_user(user).alias("user_name"),
    )
    return changed, log
