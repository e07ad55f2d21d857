"""Reusable relational operators over DataFrames."""

from keelson.operators.dedupe import current_orders, latest_per_key
from keelson.operators.hierarchy import hierarchy_levels, loop_members, subtree_totals
from keelson.operators.loading import TableRules, load_checked
from keelson.operators.maintenance import (
    Clause,
    MaintenanceError,
    Reference,
    add_column,
    assert_no_conflicts,
    audited_update,
    cascade_delete,
    cascade_set_null,
    cascade_update,
    change_keys,
    checked_view_update,
    delete_where,
    drop_column,
    guarded,
    latest_staged,
    merge_into,
    remap_keys,
    retype_column,
    staged_more_than_once,
    update_where,
    upsert,
    with_defaults,
)
from keelson.operators.reshape import crosstab_counts, with_batches
from keelson.operators.sequence import with_neighbours, with_ordinal
from keelson.operators.subquery import greater_than_all, greater_than_any, scalar_lookup, top_key_by_count
from keelson.operators.validation import (
    blank_fields,
    decimal_fit_violations,
    duplicate_values,
    is_unique_and_filled,
    key_violations,
    length_violations,
    null_counts,
    orphans,
    reference_violations,
)

__all__ = [
    "Clause",
    "TableRules",
    "MaintenanceError",
    "Reference",
    "add_column",
    "assert_no_conflicts",
    "change_keys",
    "audited_update",
    "blank_fields",
    "cascade_delete",
    "cascade_set_null",
    "cascade_update",
    "checked_view_update",
    "crosstab_counts",
    "decimal_fit_violations",
    "current_orders",
    "delete_where",
    "drop_column",
    "duplicate_values",
    "greater_than_all",
    "greater_than_any",
    "guarded",
    "hierarchy_levels",
    "is_unique_and_filled",
    "key_violations",
    "latest_per_key",
    "latest_staged",
    "length_violations",
    "load_checked",
    "loop_members",
    "merge_into",
    "null_counts",
    "orphans",
    "reference_violations",
    "remap_keys",
    "retype_column",
    "scalar_lookup",
    "staged_more_than_once",
    "subtree_totals",
    "top_key_by_count",
    "update_where",
    "upsert",
    "with_batches",
    "with_defaults",
    "with_neighbours",
    "with_ordinal",
]
