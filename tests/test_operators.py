"""Operators on small hand-built rows, including nulls, repeats and other odd rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.functions import (
    full_name,
    full_name_lenient,
    is_blank,
    is_valid_json,
    missing_keys,
    percent_half_up,
    relative_fall_above,
    weekday_name_padded,
)
from keelson.operators import (
    Clause,
    MaintenanceError,
    Reference,
    assert_no_conflicts,
    audited_update,
    cascade_delete,
    cascade_set_null,
    cascade_update,
    checked_view_update,
    crosstab_counts,
    delete_where,
    greater_than_all,
    greater_than_any,
    hierarchy_levels,
    key_violations,
    latest_per_key,
    latest_staged,
    merge_into,
    update_where,
    upsert,
    with_batches,
    with_neighbours,
    with_ordinal,
)
from keelson.operators.sequence import with_rank

PRODUCTS = "product_id long, product_name string, unit_price decimal(10,2), units_in_stock int, discontinued int, category_id int"


def products(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS)


# ---------------------------------------------------------------------------
# Ordinals, ranks and neighbours


def test_ordinal_is_consecutive_in_sort_order(spark):
    rng = random.Random(7)
    keys = rng.sample(range(100000), 3000)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k long, g int")
    out = with_ordinal(df, [F.col("k").asc()], name="pos", start=10248, num_partitions=7)
    got = {r.k: r.pos for r in out.collect()}
    assert got == {k: 10248 + i for i, k in enumerate(sorted(keys))}


def test_ordinal_with_nulls_last_and_step(spark):
    rows = [(1, None), (2, dt.date(2024, 1, 2)), (3, dt.date(2024, 1, 1)), (4, None), (5, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "id long, d date")
    out = with_ordinal(df, [F.col("d").asc_nulls_last(), F.col("id").asc()], name="n", start=0, step=10)
    assert {r.id: r.n for r in out.collect()} == {3: 0, 5: 10, 2: 20, 1: 30, 4: 40}


def test_rank_matches_window_rank(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2, 2, 3, 5, 5, 5])) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, n long")
    plain = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(Window.orderBy("n"))).collect()}
    plain_desc = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.col("n").desc()))).collect()}
    for limit in (1000, 2):  # histogram path and distributed path
        assert {r.id: r.rk for r in with_rank(df, "n", name="rk", max_histogram=limit).collect()} == plain
        got_desc = with_rank(df, "n", name="rk", descending=True, max_histogram=limit)
        assert {r.id: r.rk for r in got_desc.collect()} == plain_desc


@pytest.mark.parametrize("rows_per_chunk", [1, 3, 50, 10_000])
def test_stitched_neighbours_equal_plain_window(spark, rows_per_chunk):
    rng = random.Random(rows_per_chunk)
    ids = rng.sample(range(1, 5000), 400)
    # A hot group, a null group, small groups, and null values.
    groups = ["HOT"] * 5 + [None, "a", "b", "c"]
    rows = [(i, rng.choice(groups), rng.choice([None, Decimal("1.50"), Decimal(str(i))])) for i in ids]
    df = spark.createDataFrame(rows, "id long, g string, v decimal(10,2)")
    for part in (None, ["g"]):
        got = with_neighbours(df, "id", {"v": ("pv", "nv")}, partition_by=part, rows_per_chunk=rows_per_chunk)
        w = Window.partitionBy(*(part or [])).orderBy("id")
        want = df.withColumn("pv", F.lag("v").over(w)).withColumn("nv", F.lead("v").over(w))
        g = sorted(tuple(r) for r in got.select("id", "g", "v", "pv", "nv").collect())
        e = sorted(tuple(r) for r in want.select("id", "g", "v", "pv", "nv").collect())
        assert g == e


def test_batches_of_100_skip_the_watermark(spark):
    df = spark.createDataFrame([(i,) for i in range(0, 251)], "id long")
    out = with_batches(df.where(F.col("id") > 0), "id", 100)
    sizes = {r.batch_id: r.n for r in out.groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    assert sizes == {0: 100, 1: 100, 2: 50}
    assert out.where("id = 0").count() == 0
    assert out.select("id").distinct().count() == 250


# ---------------------------------------------------------------------------
# Subquery predicates


@pytest.mark.parametrize(
    "values, any_keeps, all_keeps",
    [([], False, True), ([1], True, True), ([1, None], True, False), ([1, 9], True, False)],
)
def test_any_and_all_against_sets(spark, values, any_keeps, all_keeps):
    x = spark.createDataFrame([(5,)], "x int")
    v = spark.createDataFrame([(a,) for a in values], "v int")
    assert (greater_than_any(x, "x", v, "v").count() == 1) is any_keeps
    assert (greater_than_all(x, "x", v, "v").count() == 1) is all_keeps


# ---------------------------------------------------------------------------
# Hierarchy


def test_hierarchy_keeps_trees_and_drops_orphans_and_cycles(spark):
    rows = [
        (1, None), (2, 1), (3, 2), (4, 3),  # first tree, depth 3
        (10, None), (11, 10), (12, 10),  # second tree
        (20, 99),  # orphan: manager does not exist
        (30, 31), (31, 32), (32, 30),  # detached cycle
        (40, 40),  # reports to themself
        (41, 20),  # below the orphan
    ]
    df = spark.createDataFrame(rows, "id long, boss long")
    got = {r.id: r.level for r in hierarchy_levels(df, "id", "boss").collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 10: 0, 11: 1, 12: 1}


# ---------------------------------------------------------------------------
# Update, delete, merge


def test_null_predicate_leaves_rows_alone(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id int, v int")
    pred = F.col("v") > 15
    upd = {r.id: r.v for r in update_where(df, {"v": F.col("v") + 1}, pred).collect()}
    assert upd == {1: 10, 2: None, 3: 31}
    assert sorted(r.id for r in delete_where(df, pred).collect()) == [1, 2]


def test_upsert_then_merge(spark):
    target = products(
        spark,
        [(100, "Whole wheat", Decimal("3.00"), 5, 0, 1), (101, "White bread", Decimal("15.00"), 7, 0, 1), (1, "Coffee", Decimal("9.99"), 50, 0, 2)],
    )
    staged = products(
        spark,
        [
            (100, "Whole wheat", Decimal("3.50"), None, 1, 1),
            (101, "white bread (new)", Decimal("19.99"), None, 0, 1),
            (102, "Rye", Decimal("4.25"), None, 0, 1),
            (103, "Spelt", Decimal("5.00"), None, 0, 1),
            (104, "Old stock", Decimal("1.00"), None, 1, 1),
        ],
    )
    s = F.col
    merged = merge_into(
        target,
        staged,
        ["product_id"],
        [Clause("delete", s("s.discontinued") == 1),
         Clause("update", s("s.discontinued") == 0, {"unit_price": s("s.unit_price"), "discontinued": s("s.discontinued")})],
        [Clause("insert", s("s.discontinued") == 0, {c: s(f"s.{c}") for c in ["product_id", "product_name", "unit_price", "discontinued", "category_id"]})],
    )
    got = {r.product_id: r for r in merged.collect()}
    assert sorted(got) == [1, 101, 102, 103]
    full_outer = merge_into(
        target,
        staged,
        ["product_id"],
        [Clause("delete", s("s.discontinued") == 1),
         Clause("update", s("s.discontinued") == 0, {"unit_price": s("s.unit_price"), "discontinued": s("s.discontinued")})],
        [Clause("insert", s("s.discontinued") == 0, {c: s(f"s.{c}") for c in ["product_id", "product_name", "unit_price", "discontinued", "category_id"]})],
        broadcast_max_rows=None,
    )
    assert sorted(map(tuple, full_outer.collect())) == sorted(map(tuple, merged.collect()))
    assert got[101].unit_price == Decimal("19.99") and got[101].product_name == "White bread"
    assert got[101].units_in_stock == 7
    assert got[102].units_in_stock is None

    cols = ["product_name", "unit_price", "discontinued", "category_id"]
    once = upsert(target, staged, ["product_id"], cols)
    twice = upsert(once, staged, ["product_id"], cols)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.product_id for r in once.collect()} == {1, 100, 101, 102, 103, 104}


def test_null_keys_never_match(spark):
    target = products(spark, [(None, "ghost", Decimal("1.00"), 1, 0, 1)])
    staged = products(spark, [(None, "other ghost", Decimal("2.00"), 1, 0, 1)])
    for limit in (None, 100):
        out = upsert(target, staged, ["product_id"], ["product_name"], broadcast_max_rows=limit)
        assert sorted(r.product_name for r in out.collect()) == ["ghost", "other ghost"]


def test_conflicting_staged_rows_fail(spark):
    t0 = dt.datetime(2024, 1, 1)
    staged = spark.createDataFrame(
        [(5, "a", t0), (5, "b", t0), (6, "x", t0), (6, "x", t0), (7, "old", t0), (7, "new", t0 + dt.timedelta(1)), (None, "z", t0)],
        "product_id long, product_name string, staged_at timestamp_ntz",
    )
    source, conflicts = latest_staged(staged, ["product_id"], "staged_at")
    assert [r.product_id for r in conflicts.collect()] == [5]
    assert {r.product_id: r.product_name for r in source.where("product_id <> 5").collect()} == {6: "x", 7: "new"}
    with pytest.raises(MaintenanceError):
        assert_no_conflicts(conflicts, "staged products")


def test_latest_per_key_keeps_latest_arrival(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "a", t), (1, "b", t + dt.timedelta(days=3)), (1, "b", t + dt.timedelta(days=3)), (2, "c", t)]
    df = spark.createDataFrame(rows, "order_id long, v string, loaded_at timestamp_ntz")
    got = {r.order_id: r.v for r in latest_per_key(df, ["order_id"], "loaded_at").collect()}
    assert got == {1: "b", 2: "c"}


# ---------------------------------------------------------------------------
# Cascades and checked changes

REFS = [
    Reference("products", "category_id", "categories", "category_id"),
    Reference("order_lines", "product_id", "products", "product_id"),
]


def _retail(spark):
    cats = spark.createDataFrame([(1, "Beverages"), (3, "Confections"), (4, "Dairy")], "category_id int, category_name string")
    prods = products(
        spark,
        [(10, "Tea", Decimal("4.00"), 5, 0, 1), (11, "Toffee", Decimal("2.00"), 5, 0, 3), (12, "Milk", Decimal("1.00"), 5, 0, None)],
    )
    lines = spark.createDataFrame([(1, 10), (1, 11), (2, 11), (2, 11), (3, 99), (4, None)], "order_id long, product_id long")
    return {"categories": cats, "products": prods, "order_lines": lines}


def test_cascade_update_carries_new_key(spark):
    t = cascade_update(_retail(spark), REFS, "categories", "category_id", {1: 1001})
    assert sorted(r.category_id for r in t["categories"].collect()) == [3, 4, 1001]
    assert {r.product_id: r.category_id for r in t["products"].collect()} == {10: 1001, 11: 3, 12: None}


def test_cascade_delete_removes_descendants_only(spark):
    t = cascade_delete(_retail(spark), REFS, "categories", F.col("category_id") == 3)
    assert sorted(r.category_id for r in t["categories"].collect()) == [1, 4]
    assert sorted(r.product_id for r in t["products"].collect()) == [10, 12]
    remaining = sorted((r.order_id, r.product_id) for r in t["order_lines"].collect() if r.product_id is not None)
    assert remaining == [(1, 10), (3, 99)]
    assert t["order_lines"].count() == 3


def test_cyclic_cascade_definitions_are_refused(spark):
    refs = [Reference("a", "x", "b", "y"), Reference("b", "y", "a", "x")]
    df = spark.createDataFrame([(1, 1)], "x int, y int")
    with pytest.raises(MaintenanceError):
        cascade_delete({"a": df, "b": df}, refs, "a", F.lit(True))


def test_set_null_keeps_orders(spark):
    orders = spark.createDataFrame([(1, "GRAND-1"), (2, "ALFKI-1"), (3, None), (4, "GRAND-1")], "order_id long, customer_id string")
    gone = spark.createDataFrame([("GRAND-1",)], "customer_id string")
    got = {r.order_id: r.customer_id for r in cascade_set_null(orders, "customer_id", gone, "customer_id").collect()}
    assert got == {1: None, 2: "ALFKI-1", 3: None, 4: None}


def test_checked_view_update_reports_rows_leaving_the_view(spark):
    p = products(spark, [(1, "a", Decimal("1.00"), 5, 0, 1), (2, "b", Decimal("1.00"), 50, 0, 1), (3, "c", Decimal("1.00"), 5, None, 1)])
    changed, bad = checked_view_update(p, F.col("discontinued") == 0, {"discontinued": F.lit(1)}, F.col("units_in_stock") < 10)
    assert [r.product_id for r in bad.collect()] == [1]
    ok, none = checked_view_update(p, F.col("discontinued") == 0, {"unit_price": F.col("unit_price") * 2}, F.col("units_in_stock") < 10)
    assert none.count() == 0
    assert {r.product_id: r.unit_price for r in ok.collect()} == {1: Decimal("2.00"), 2: Decimal("1.00"), 3: Decimal("1.00")}


def test_audit_row_even_when_value_is_unchanged(spark):
    p = products(spark, [(3, "Syrup", Decimal("10.00"), 1, 0, 2), (4, "Salt", Decimal("1.00"), 1, 0, 2)])
    at = dt.datetime(2024, 5, 1, 8, 30)
    changed, log = audited_update(p, "product_id", "unit_price", F.col("unit_price"), F.col("product_id") == 3, at, "tester", "product_name")
    rows = log.collect()
    assert len(rows) == 1
    assert (rows[0].audit_id, rows[0].old_price, rows[0].new_price, rows[0].user_name) == (1, Decimal("10.00"), Decimal("10.00"), "tester")
    assert rows[0].change_date == at


def test_key_violations_count_repeats_and_null_parts(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (2, None), (2, None)], "a long, b long")
    got = {(r.a, r.b): r.row_count for r in key_violations(df, ["a", "b"]).collect()}
    assert got == {(1, 1): 2, (None, 3): 1, (2, None): 2}


# ---------------------------------------------------------------------------
# Expressions


def test_names_with_null_parts(spark):
    df = spark.createDataFrame([("Ann", None), ("Bo", "Li")], "f string, l string")
    r = df.select(full_name("f", "l").alias("a"), full_name_lenient("f", "l").alias("b")).collect()
    assert [(x.a, x.b) for x in r] == [(None, "Ann "), ("Bo Li", "Bo Li")]


def test_relative_fall(spark):
    df = spark.createDataFrame([(80, 40), (80, 39), (0, 5), (None, 1)], "a int, b int").select(
        F.col("a").cast("decimal(6,2)").alias("a"), F.col("b").cast("decimal(6,2)").alias("b")
    )
    got = [r.f for r in df.select(relative_fall_above("a", "b", "0.5").alias("f")).collect()]
    assert got == [False, True, None, None]


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 32), (2, 3), (0, 0)], "p long, t long")
    got = [r.x for r in df.select(percent_half_up("p", "t").alias("x")).collect()]
    assert got == [Decimal("12.50"), Decimal("3.13"), Decimal("66.67"), None]


def test_crosstab_leaves_empty_cells_null(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (0, 0), (None, 1)], "ghp int, pe int")
    ct = crosstab_counts(df, F.col("ghp").cast("string"), F.col("pe"), ["1", "0", "null"])
    got = {r["_row"]: (r["1"], r["0"], r["null"]) for r in ct.collect()}
    assert got == {"1": (1, None, 1), "0": (None, 1, None), None: (1, None, None)}


def test_blank_and_email_rules(spark):
    # Made-up field values for the test: tab-only, no-break space, and two odd emails.
    df = spark.createDataFrame([("\t",), ("  ",), ("x",), (None,), ("a@b",), (".@",)], "s string")
    got = [r.b for r in df.select(is_blank("s").alias("b")).collect()]
    assert got == [True, True, False, True, False, False]
    emails = df.where(F.col("s").isin("a@b", ".@")).select(
        "s", (F.col("s").contains("@") & F.col("s").contains(".")).alias("ok")
    )
    assert {r.s: r.ok for r in emails.collect()} == {"a@b": False, ".@": True}


def test_json_keys_and_validity(spark):
    # Made-up response bodies for the test.
    bodies = ['{"id": null}', '{"id": 1, "x": 2}', "oops", "[1, 2]", None, '{"name": "a"']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [(r.m, r.v) for r in df.select(missing_keys("b", ["id", "x"]).alias("m"), is_valid_json("b").alias("v")).collect()]
    assert got == [(["x"], True), ([], True), (["id", "x"], False), (["id", "x"], True), (["id", "x"], False), (["id", "x"], False)]


def test_weekday_names_are_padded(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),)], "d date")
    assert [r.w for r in df.select(weekday_name_padded("d").alias("w")).collect()] == ["saturday ", "sunday   "]


def test_hierarchy_resolves_a_very_deep_chain(spark):
    # A single chain 3000 deep, plus a loop hanging off nothing.
    rows = [(0, None)] + [(i, i - 1) for i in range(1, 3000)] + [(5000, 5001), (5001, 5000), (5002, 5001)]
    df = spark.createDataFrame(rows, "id long, boss long")
    got = {r.id: r.level for r in hierarchy_levels(df, "id", "boss").collect()}
    assert got == {i: i for i in range(3000)}


def test_merge_refuses_a_source_key_held_twice(spark):
    target = products(spark, [(1, "a", Decimal("1.00"), 1, 0, 1)])
    staged = products(spark, [(1, "b", Decimal("2.00"), 1, 0, 1), (1, "c", Decimal("3.00"), 1, 0, 1), (None, "x", None, 1, 0, 1), (None, "y", None, 1, 0, 1)])
    with pytest.raises(MaintenanceError):
        upsert(target, staged, ["product_id"], ["product_name"])
    ok = upsert(target, staged.where("product_name <> 'c'"), ["product_id"], ["product_name"])
    assert sorted((r.product_id, r.product_name) for r in ok.collect() if r.product_id is not None) == [(1, "b")]


def test_delete_actions_restrict_and_set_null(spark):
    base = _retail(spark)
    orders = spark.createDataFrame([(1, 10), (2, 12), (3, None)], "order_id long, product_id long")
    tables = dict(base, orders=orders)
    restrict = [Reference("products", "category_id", "categories", "category_id", on_delete="restrict")]
    with pytest.raises(MaintenanceError):
        cascade_delete(tables, restrict, "categories", F.col("category_id") == 1)
    # Category 4 has no products, so the restricted delete goes through.
    ok = cascade_delete(tables, restrict, "categories", F.col("category_id") == 4)
    assert sorted(r.category_id for r in ok["categories"].collect()) == [1, 3]
    refs = [
        Reference("products", "category_id", "categories", "category_id"),
        Reference("orders", "product_id", "products", "product_id", on_delete="set_null"),
    ]
    out = cascade_delete(tables, refs, "categories", F.col("category_id") == 1)
    assert sorted(r.product_id for r in out["products"].collect()) == [11, 12]
    assert {r.order_id: r.product_id for r in out["orders"].collect()} == {1: None, 2: 12, 3: None}


@pytest.mark.parametrize("part", [None, ["g"]])
def test_neighbours_split_a_dense_run_of_keys(spark, part):
    # Sparse keys over a wide range plus one dense burst of 600 consecutive keys.
    ids = list(range(0, 1_000_000, 5000)) + list(range(500_000, 500_600))
    rows = [(i, "HOT" if i % 2 else None, i % 13) for i in sorted(set(ids))]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = with_neighbours(df, "id", {"v": ("p", "n")}, partition_by=part, rows_per_chunk=20)
    w = Window.partitionBy(*(part or [])).orderBy("id")
    want = df.withColumn("p", F.lag("v").over(w)).withColumn("n", F.lead("v").over(w))
    cols = ["id", "p", "n"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
