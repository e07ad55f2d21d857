"""Physical plan checks: no Python in the hot path, pushdown reaches the scan, no single-task windows."""

from __future__ import annotations

import os

import pytest

from keelson.plans.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BOUNDING_NODES = (
    "HashAggregateExec",
    "ObjectHashAggregateExec",
    "SortAggregateExec",
    "TakeOrderedAndProjectExec",
    "GlobalLimitExec",
    "CollectLimitExec",
)


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.initialPlan()
    return plan


def _children(node):
    ch = node.children()
    return [ch.apply(i) for i in range(ch.size())]


def _name(node) -> str:
    return node.getClass().getSimpleName()


def _is_boundary_filter(node) -> bool:
    """The filter that keeps only the first and last row of each chunk (no previous or no next row)."""
    cond = node.condition().toString()
    below = _children(node)
    return "isnull(" in cond and bool(below) and _name(below[0]) == "WindowExec" and "lag(true" in below[0].toString()


def _bounded_below(node) -> bool:
    """Is the input of a single-partition step reduced to a bounded set before it is gathered?

    Bounded: an aggregate (one row per group of a small key), a limit, the
    boundary-row filter of the chunked neighbour stitching, or a summary that
    was materialized and counted before this plan was built (a checkpointed
    scan; the operators take the gathering path only when that count is
    within their bound).
    """
    stack = list(_children(node))
    while stack:
        n = stack.pop()
        name = _name(n)
        if name in BOUNDING_NODES:
            return True
        if name == "FilterExec" and _is_boundary_filter(n):
            return True
        if name == "RDDScanExec":
            return True
        if name in ("ShuffleExchangeExec", "BroadcastExchangeExec") and "SinglePartition" not in n.outputPartitioning().toString():
            continue
        stack.extend(_children(n))
    return False


def _unpartitioned_windows(node):
    found = []
    stack = [node]
    while stack:
        n = stack.pop()
        if _name(n) == "WindowExec" and n.partitionSpec().isEmpty():
            found.append(n)
        stack.extend(_children(n))
    return found


@pytest.fixture(scope="module")
def plans(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    return {name: _physical(fn(spark, base)) for name, fn in JOBS.items()}


def test_no_python_evaluation_in_any_job(plans):
    bad = {n: [k for k in PYTHON_NODES if k in p.toString()] for n, p in plans.items()}
    assert {n: v for n, v in bad.items() if v} == {}


def test_windows_without_partition_keys_only_see_bounded_input(plans):
    offenders = [n for n, p in plans.items() if any(not _bounded_below(w) for w in _unpartitioned_windows(p))]
    assert offenders == []


def _pushed_filters(node) -> str:
    out, stack = [], [node]
    while stack:
        n = stack.pop()
        if _name(n) == "FileSourceScanExec":
            out.append(n.pushedDownFilters().toString())
        stack.extend(_children(n))
    return " ".join(out)


def test_year_filter_is_pushed_as_a_date_range(plans):
    pushed = _pushed_filters(plans["white_2015_cohort"])
    assert "GreaterThanOrEqual(edd_v1,2015-01-01)" in pushed
    assert "LessThan(edd_v1,2016-01-01)" in pushed


def test_prefix_filter_reaches_the_scan(plans):
    assert "StringStartsWith(company_name,A)" in _pushed_filters(plans["customers_name_prefix"])


def test_only_needed_columns_are_read(plans):
    schemas, stack = [], [plans["order_line_details"]]
    while stack:
        n = stack.pop()
        if _name(n) == "FileSourceScanExec" and "order_lines" in n.relation().location().toString():
            schemas.append(n.requiredSchema().simpleString())
        stack.extend(_children(n))
    assert schemas == ["struct<order_id:bigint,product_id:bigint,quantity:int>"]


def test_dedupe_limits_rows_before_the_shuffle(plans):
    text = plans["orders_in_date_range"].toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def _reads_raw(node, table: str) -> bool:
    """Does this subtree feed rows of ``table`` through without aggregating them first?"""
    stack = [node]
    while stack:
        n = stack.pop()
        name = _name(n)
        if name in BOUNDING_NODES:
            continue
        if name == "FileSourceScanExec" and f"/{table}.parquet" in n.relation().location().toString():
            return True
        stack.extend(_children(n))
    return False


def test_largest_table_is_never_on_the_unsplittable_side_of_an_outer_join(plans):
    """Adaptive execution can split a skewed join partition only on the side an outer join preserves."""
    offenders = []
    for job, plan in plans.items():
        stack = [plan]
        while stack:
            n = stack.pop()
            if _name(n) in ("SortMergeJoinExec", "ShuffledHashJoinExec", "BroadcastHashJoinExec"):
                kind = n.joinType().toString()
                left, right = _children(n)[:2]
                if (kind == "LeftOuter" and _reads_raw(right, "order_lines")) or (
                    kind == "RightOuter" and _reads_raw(left, "order_lines")
                ) or (kind == "FullOuter" and (_reads_raw(left, "order_lines") or _reads_raw(right, "order_lines"))):
                    offenders.append(job)
            stack.extend(_children(n))
    assert sorted(set(offenders)) == []


def test_order_lines_are_shuffled_at_most_twice_for_line_details(spark, data_root):
    """With no table small enough to broadcast (as at scale), the largest table moves only twice."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _physical(JOBS["order_line_details"](spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges, stack = 0, [plan]
    while stack:
        n = stack.pop()
        if _name(n) == "ShuffleExchangeExec" and _reads_raw(n, "order_lines"):
            exchanges += 1
        stack.extend(_children(n))
    assert exchanges == 2


def test_json_bodies_are_parsed_once_per_row(plans):
    """Jobs that read fields parse a body's values once; the key check needs no values at all."""
    parses = {"response_json_keys": 0, "error_message_check": 1, "api_outcome_reconcile": 1}
    # A reading of fields has an object v; checks of the whole text read it as a string.
    assert {j: plans[j].toString().count("StructField(v,StructType") for j in parses} == parses
