"""Team totals, checked loads, record files, rebuilt tables and key changes, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelson.operators import MaintenanceError, Reference, TableRules, change_keys, load_checked, loop_members, subtree_totals
from keelson.operators import joins, loading
from keelson.plans import api, clinical, upkeep
from keelson.sources import published
from keelson.sources.published import publish, read_published, write_part
from keelson.sources.records import read_records
from keelson.sources.schemas import RECORDS, SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def folder(spark):
    return tempfile.mkdtemp(prefix="loads-", dir=spark.conf.get("spark.checkpoint.dir"))


def tables(spark, **rows_by_table):
    base = folder(spark)
    for name, rows in rows_by_table.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema).write.parquet(f"{base}/{name}.parquet")
    return base


def totals_by_hand(rows):
    boss = {i: b for i, b, _ in rows}
    out = {i: [0, None] for i in boss}
    for i, _, value in rows:
        seen, at = set(), i
        while at in boss and at not in seen:
            seen.add(at)
            out[at][0] += 1
            if value is not None:
                out[at][1] = (out[at][1] or 0) + value
            at = boss[at]
    return {i: tuple(v) for i, v in out.items()}


def test_totals_of_trees_loops_and_orphans(spark):
    rng = random.Random(8)
    chain = [(100 + i, 99 + i if i else None, 1) for i in range(70)]
    loops = [(1, 2, 10), (2, 3, None), (3, 1, 30), (4, 1, 40), (5, 4, None), (6, 6, 7), (7, 6, 1), (8, 999, None), (9, 8, None), (10, None, 5)]
    long_tail = [(300 + i, 301 + i if i < 40 else 320, i) for i in range(41)]
    wild = [(1000 + i, rng.choice([None, 5000, *range(1000, 1120)]), rng.choice([None, i])) for i in range(120)]
    for rows in (chain, loops, chain + loops + long_tail, wild, [(1, None, None)], []):
        df = spark.createDataFrame(rows, "id long, boss long, value long").withColumn("people", F.lit(1).cast("long"))
        got = subtree_totals(df, "id", "boss", ["people", "value"]).collect()
        assert {r.id: (r.people, r.value) for r in got} == totals_by_hand(rows) and len(got) == len(rows)
    found = loop_members(spark.createDataFrame(loops + long_tail, "id long, boss long, value long"), "id", "boss").collect()
    assert {r.node: r.loop for r in found} == {1: 1, 2: 1, 3: 1, 6: 6} | {i: 320 for i in range(320, 341)}


def test_a_rejected_row_rejects_all_that_refer_to_it(spark):
    order = {"order_date": T0.date(), "required_date": T0.date(), "shipped_date": T0.date(), "loaded_at": T0}
    product = {"product_name": "p", "quantity_per_unit": "1", "unit_price": Decimal("1.00")}
    base = tables(
        spark,
        categories=[{"category_id": 1, "category_name": "x" * 51}, {"category_id": 2, "category_name": "y" * 50}],
        products=[{**product, "product_id": 10, "category_id": 1}, {**product, "product_id": 11, "category_id": 2}, {**product, "product_id": 12}],
        shop_customers=[{"customer_id": "a", "company_name": "c", "contact_name": "n"}],
        employees=[{"employee_id": 5, "city": "z" * 31}],
        shop_orders=[
            {**order, "order_id": 1, "customer_id": "a"}, {**order, "order_id": 1, "customer_id": "a"},
            {**order, "order_id": 2}, {**order, "order_id": 2, "loaded_at": T0 + dt.timedelta(1), "shipped_date": None},
            {**order, "order_id": 3, "employee_id": 5}, {**order, "order_id": 4, "customer_id": "A"},
        ],
        order_lines=[{"order_id": o, "product_id": p, "quantity": q} for o, p, q in [(1, 10, 1), (1, 11, 1), (1, 11, 2), (1, 12, 1), (2, 11, 1), (3, 11, 1), (1, 99, 1)]],
    )
    out = folder(spark) + "/load"
    got = {r.table_name: (r.rows_read, r.rows_accepted, r.rows_rejected) for r in upkeep.retail_schema_load(spark, base, out_dir=out).collect()}
    assert got == {
        "categories": (2, 1, 1), "products": (3, 2, 1), "shop_customers": (1, 1, 0), "employees": (1, 0, 1),
        "shop_orders": (6, 1, 5), "order_lines": (7, 2, 5),
    }
    broken = {(r.order_id, r.product_id): r.broken_rules for r in spark.read.parquet(f"{out}/order_lines/outcome=rejected").collect()}
    assert broken[1, 10] == ["product_id in products"] and broken[2, 11] == ["order_id in shop_orders"]
    assert broken[1, 11] == ["unique order_id, product_id"]


def load_by_hand(parents, rows):
    """The accepted (id, at) of ``rows`` and the number of rows, where the newest row of an id counts if its parent is known."""
    newest = {i: max(at for j, at, _ in rows if j == i) for i, _, _ in rows}
    parent = {(i, at): p for i, at, p in rows}
    return sorted((i, at) for i, at in newest.items() if i is not None and parent[i, at] in (None, *parents)), len(rows)


def test_one_row_of_a_crowded_key_is_accepted(spark):
    rng = random.Random(3)
    rows = [(1, at, 5) for at in range(150)] + [(None, at, 5) for at in range(60)] + [(i, 0, rng.choice([None, 5, 6, 7])) for i in range(2, 80)]
    rows += [(i, 1, rng.choice([None, 5, 6, 7])) for i in range(2, 80, 3)]
    rng.shuffle(rows)
    given = {"parents": spark.createDataFrame([(5,), (6,)], "id long"), "rows": spark.createDataFrame(rows, "id long, at long, parent long").repartition(5)}
    rules = {"parents": TableRules(("id",)), "rows": TableRules(("id",), newest="at")}
    for rows_per_task in (20, 1000):
        loaded = load_checked(given, rules, [Reference("rows", "parent", "parents", "id")], lambda _, df: df.localCheckpoint(), rows_per_task=rows_per_task)["rows"]
        assert (sorted((r.id, r.at) for r in loaded.where(F.size("broken_rules") == 0).collect()), loaded.count()) == load_by_hand([5, 6], rows)


def times_moved(node, column):
    """How often the plan at ``node`` deals out rows that hold ``column``."""
    below = node.children()
    moved = node.getClass().getSimpleName() == "ShuffleExchangeExec" and f"{column}#" in node.output().toString()
    return moved + sum(times_moved(below.apply(i), column) for i in range(below.size()))


def test_a_loaded_table_is_moved_once(spark, monkeypatch):
    """Also where neither the repeated keys nor the parents are few enough to be sent to every task."""
    for module in (joins, loading):
        monkeypatch.setattr(module, "broadcast_if_small", lambda small, max_rows=0: joins.materialize(small))
    monkeypatch.setattr(loading, "tasks_for", lambda *_: 5, raising=False)
    moved = {}

    def write(name, rows):
        moved[name] = times_moved(rows._jdf.queryExecution().executedPlan().initialPlan(), "note")
        return rows.localCheckpoint()

    lines = spark.range(400).select((F.col("id") % 150).alias("order_id"), (F.col("id") % 7).alias("product_id"), F.col("id").cast("string").alias("note"))
    given = {"orders": spark.range(1, 140).withColumnRenamed("id", "order_id"), "lines": lines.localCheckpoint()}
    rules = {"orders": TableRules(("order_id",)), "lines": TableRules(("order_id", "product_id"))}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loaded = load_checked(given, rules, [Reference("lines", "order_id", "orders", "order_id")], write)["lines"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    pairs = {(i % 150, i % 7) for i in range(400)}
    assert loaded.where(F.size("broken_rules") == 0).count() == sum(1 <= o < 140 for o, _ in pairs)
    assert moved["lines"] == 1


def test_references_in_a_loop_are_refused(spark):
    df = spark.createDataFrame([(1, 1)], "id long, other long")
    refs = [Reference("a", "other", "b", "id"), Reference("b", "other", "a", "id")]
    with pytest.raises(MaintenanceError):
        load_checked({"a": df, "b": df}, dict.fromkeys("ab", TableRules(("id",))), refs, lambda _, rows: rows)


def csv_line(*fields):
    return ",".join([*fields, *[""] * (len(RECORDS) - len(fields))])


# Made-up record lines, some damaged on purpose, each with the fields that it must give or None if it cannot be read.
LINES = [
    ("a.csv", csv_line("1", "patient", "", '""', '" a, ""b"" "', " x "), {"record_id": 1, "entity": "patient", "first_name": "", "last_name": ' a, "b" ', "contact_number": " x "}),
    ("a.csv", csv_line('"12"', 'in"side'), {"record_id": 12, "entity": 'in"side'}),
    ("a.csv", csv_line("1") + ",", None), ("a.csv", "1,2", None), ("a.csv", csv_line("one"), None), ("a.csv", csv_line("1.0"), None),
    ("a.csv", csv_line('""'), None), ("a.csv", csv_line("1", '"open'), None), ("a.csv", csv_line("1", '"shut"x'), None),
    ("a.csv", csv_line("9223372036854775808"), None), ("a.csv", "-- export interrupted --", None),
    ("a.csv", csv_line("3", '"' + 'long ""text"", ' * 3000 + '"'), {"record_id": 3, "entity": 'long "text", ' * 3000}),
    ("b.json", '{"record_id": 7, "entity": "x", "more": {"a": [1]}, "email": null, "expected_status": 400}', {"record_id": 7, "entity": "x", "expected_status": 400}),
    ("b.json", "{}", {}), ("b.json", ' {"entity": ""} ', {"entity": ""}),
    ("b.json", '{"record_id": "7"}', None), ("b.json", '{"record_id": 7.0}', None), ("b.json", '{"entity": 7}', None), ("b.json", '{"entity": "x"} y', None),
    ("b.json", '{"entity": "x"}}', None), ("b.json", '{"entity": "x"}]', None), ("b.json", '{"entity": "x"}, {"entity": "y"}', None), ("b.json", "[]", None),
    ("b.json", "null", None), ("b.json", '{"entity": "x"', None), ("b.json", '{"expected_status": 2147483648}', None), ("b.json", '{"entity": {"a": 1}}', None),
]


def test_record_lines_are_read_strictly(spark):
    header = ",".join(RECORDS.names)
    rows = [("a.csv", 1, header), ("a.csv", 2, ""), ("b.json", 1, " \t"), *[(f, i + 3, line) for i, (f, line, _) in enumerate(LINES)]]
    base = tables(spark, record_lines=[{"line_id": i, "file_name": f, "line_number": n, "line": line} for i, (f, n, line) in enumerate(rows)])
    got = api.api_records_from_files(spark, base).collect()
    assert got[0].asDict().keys() == {"file_name", *RECORDS.names, "unreadable_line"}
    want = [(f, *((want or {}).get(name) for name in RECORDS.names), line if want is None else None) for f, line, want in LINES]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_record_files_keep_unreadable_lines(spark):
    place = folder(spark)
    with open(os.path.join(place, "sent.csv"), "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(RECORDS.names), csv_line("1", "Zoë"), "cut", ""]))
    got = {(r.file_name, r.record_id, r.entity, r.unreadable_line) for r in read_records(spark, place, RECORDS).collect()}
    assert got == {("sent.csv", 1, "Zoë", None), ("sent.csv", None, None, "cut")}


def test_bodies_that_repeat_a_key(spark):
    ok = {"response_status": 201, "expected_status": 201, "response_content_type": "application/json", "entity": "dietician", "test_type": "positive"}
    bodies = {1: '{"id":1,"id":2}', 2: '{"id":null}', 3: '{"id":1} x', 4: "[1]", 5: '{"a":1,"a":2}'}
    base = tables(spark, api_exchanges=[{**ok, "record_id": i, "response_body": b} for i, b in bodies.items()])
    assert {r.record_id: r.id_ok for r in api.api_outcome_reconcile(spark, base).collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    refused = {**ok, "response_status": 400, "expected_message": ""}
    bodies = {1: '{"message":"x","message":1}', 2: '{"a":1,"a":2,"error":"y"}', 3: '{"message":1,"errorMessage":"z"}'}
    base = tables(spark, api_exchanges=[{**refused, "record_id": i, "response_body": b} for i, b in bodies.items()])
    assert {r.record_id: r.error_message for r in api.error_message_check(spark, base).collect()} == {1: "", 2: "y", 3: "z"}


class Stopped(Exception):
    """Stands for a crash."""


def stop(*_):
    raise Stopped


def test_a_table_is_rebuilt_in_place(spark, monkeypatch):
    base = lambda n: tables(
        spark, participants=[{"participant_id": i} for i in range(n)],
        lab_results=[{"participant_id": 1, "diagnosed_gdm": 1}] * 2 + [{"participant_id": 77}], birth_outcomes=[{"participant_id": 2, "apgar_1_min": 9}],
    )
    out = folder(spark)
    want = lambda n: [(i, 1 if i == 1 else None, 9 if i == 2 else None) for i in range(n)]
    read = lambda df: sorted((r.participant_id, r.diagnosed_gdm, r.apgar_1_min) for r in df.collect())
    first = clinical.study_table_rebuild(spark, base(5), out_dir=out)
    assert read(first) == want(5)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(published, "publish", stop)
        clinical.study_table_rebuild(spark, base(3), out_dir=out)
    assert read(read_published(spark, out, "study", first.schema)) == want(5)
    clinical.study_table_rebuild(spark, base(4), out_dir=out)
    clinical.study_table_rebuild(spark, base(4), out_dir=out)
    assert read(read_published(spark, out, "study", first.schema)) == want(4)


def test_a_stopped_copy_is_completed(spark, monkeypatch):
    people = lambda n: tables(spark, participants=[{"participant_id": i} for i in range(1, n + 1)])
    out = folder(spark)
    clinical.participant_batched_copy(spark, people(150), out_dir=out)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(clinical, "publish", stop)
        clinical.participant_batched_copy(spark, people(280), out_dir=out, resume=True)
    copy = clinical.participant_batched_copy(spark, people(300), out_dir=out, resume=True)
    assert sorted((r.participant_id, r.batch_id) for r in copy.collect()) == [(i, (i - 1) // 100) for i in range(1, 301)]
    manifest = read_published(spark, out, "manifest", clinical.BATCH_MANIFEST).collect()
    assert sorted(map(tuple, manifest)) == [(0, 100, 100), (1, 100, 200), (2, 100, 300)]


def test_a_stopped_price_change_is_completed(spark, monkeypatch):
    base = tables(spark, products=[{"product_id": 3, "product_name": "x", "unit_price": Decimal("10.00")}])
    out = folder(spark)
    change = lambda: [(r.audit_id, str(r.old_price), str(r.new_price)) for r in upkeep.audited_price_update(spark, base, out_dir=out).collect()]
    assert change() == [(1, "10.00", "11.00")]
    for step in ("write_part", "publish"):
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            wrapped = getattr(upkeep, step)
            patched.setattr(upkeep, step, lambda *a, f=wrapped, s=step: stop() if s == "publish" or a[2] == "product_price_audit" else f(*a))
            change()
    monkeypatch.setattr(upkeep, "AUDIT_PARTS", 1)
    assert change() == [(2, "11.00", "12.10")] and change() == [(3, "12.10", "13.31")]
    assert [r.audit_id for r in read_published(spark, out, "product_price_audit", upkeep.AUDIT).orderBy("audit_id").collect()] == [1, 2, 3]


def test_tables_of_a_place_are_published_together(spark):
    place, rows = folder(spark), spark.range(3)
    publish(spark, place, {"a": [write_part(rows, place, "a")]})
    publish(spark, place, {"b": [write_part(rows, place, "b"), write_part(rows, place, "b")]})
    assert [read_published(spark, place, t, rows.schema).count() for t in "abc"] == [3, 6, 0]


def test_many_keys_change_at_once(spark):
    people = spark.createDataFrame([(1, 2), (2, None), (3, 1), (4, 9)], "id long, boss long")
    refs = [Reference("people", "boss", "people", "id"), Reference("tasks", "who", "people", "id")]
    tasks = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "who long")
    changes = lambda *rows: spark.createDataFrame(rows, "old long, new long")
    change = lambda *rows: change_keys({"people": people, "tasks": tasks}, refs, "people", "id", changes(*rows))
    swapped = change((1, 2), (2, 1), (3, 30))
    assert sorted(swapped["people"].collect(), key=lambda r: r.id) == [(1, None), (2, 1), (4, 9), (30, 2)]
    assert sorted((r.who or 0) for r in swapped["tasks"].collect()) == [0, 1, 1, 2, 9]
    for bad in ([(1, 2)], [(1, 7), (1, 8)], [(1, 7), (2, 7)], [(1, None)]):
        with pytest.raises(MaintenanceError):
            change(*bad)


def test_products_are_renumbered_with_their_lines(spark):
    base = tables(
        spark, products=[{"product_id": i, "category_id": c, "product_name": n} for i, c, n in [(1, None, "a"), (2, 5, "b"), (3, 5, "B"), (7, 1, "z")]],
        order_lines=[{"order_id": 1, "product_id": p, "quantity": p} for p in (1, 1, 2, 3, 4, 7)],
    )
    out = folder(spark) + "/renumbered"
    got = upkeep.product_renumber(spark, base, out_dir=out)
    assert sorted((r.quantity, r.product_id) for r in got.collect()) == [(1, 4), (1, 4), (2, 3), (3, 2), (7, 1)]
    assert [r.product_id for r in spark.read.parquet(f"{out}/unknown_product_lines").collect()] == [4]


def test_customers_with_one_email_become_one(spark):
    mail = {"a": " X@y.org", "b": "x@Y.org ", "c": "x@y.org", "d": "x@y", "e": None, "f": "x@y"}
    customers = [{"customer_id": i, "email": m, "created_at": T0 + dt.timedelta(i == "a")} for i, m in mail.items()]
    orders = [{"order_id": i, "customer_id": c, "loaded_at": T0} for i, c in enumerate([*mail, "a", "zz", None])]
    out = folder(spark) + "/merged"
    base = tables(spark, shop_customers=customers, shop_orders=orders)
    got = upkeep.customer_merge(spark, base, out_dir=out)
    assert [r.customer_id for r in got.orderBy("order_id").collect()] == ["b", "b", "b", "d", "e", "f", "b", "zz", None]
    assert sorted(r.customer_id for r in spark.read.parquet(f"{out}/shop_customers").collect()) == ["b", "d", "e", "f"]


def test_deleting_an_unknown_category_deletes_nothing(spark):
    base = tables(spark, categories=[{"category_id": 1}], products=[{"product_id": 1, "category_id": 1}], order_lines=[{"order_id": 1, "product_id": 1}])
    got = {r.table_name: r.rows_deleted for r in upkeep.category_delete_cascade(spark, base, category_id=9).collect()}
    assert got == {"categories": 0, "products": 0, "order_lines": 0}
