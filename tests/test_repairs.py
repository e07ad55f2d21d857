"""Restarts, repeated changes, trees within a table and strict JSON, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelson.functions.json import is_valid_json, missing_keys, string_field
from keelson.operators import MaintenanceError, Reference, cascade_delete, cascade_update
from keelson.plans import api, clinical, upkeep
from keelson.sources.schemas import SCHEMAS


def folder(spark):
    return tempfile.mkdtemp(prefix="repairs-", dir=spark.conf.get("spark.checkpoint.dir"))


def tables(spark, name, rows):
    base = folder(spark)
    schema = SCHEMAS[name]
    filled = [tuple(row.get(f.name) for f in schema) for row in rows]
    spark.createDataFrame(filled, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def test_copy_completes_a_part_filled_batch_and_reruns_in_place(spark):
    people = lambda n: tables(spark, "participants", [{"participant_id": i, "enrolled_at": dt.datetime(2015, 1, 1)} for i in range(1, n + 1)])
    whole, out = people(300), folder(spark)
    wanted = [(i, (i - 1) // 100) for i in range(1, 301)]
    read = lambda df: sorted((r.participant_id, r.batch_id) for r in df.collect())
    clinical.participant_batched_copy(spark, people(150), out_dir=out)
    assert read(clinical.participant_batched_copy(spark, whole, out_dir=out, resume=True)) == wanted
    assert read(clinical.participant_batched_copy(spark, whole, out_dir=out, resume=True)) == wanted
    assert read(clinical.participant_batched_copy(spark, whole, out_dir=out)) == wanted


def test_audit_table_grows_and_prices_add_up(spark):
    base = tables(spark, "products", [{"product_id": i, "product_name": "x", "unit_price": Decimal("10.00")} for i in (3, 4)])
    out = folder(spark)
    for expected in [(1, "10.00", "11.00"), (2, "11.00", "12.10")]:
        row = upkeep.audited_price_update(spark, base, out_dir=out).collect()
        assert [(r.audit_id, str(r.old_price), str(r.new_price)) for r in row] == [expected]
    assert spark.read.parquet(f"{out}/product_price_audit").count() == 2


@pytest.mark.parametrize("action", ["cascade", "set_null", "restrict"])
def test_deletes_follow_a_tree_within_its_table(spark, action):
    people = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, None), (5, 4)], "id long, boss long")
    refs = [Reference("people", "boss", "people", "id", on_delete=action)]
    if action == "restrict":
        with pytest.raises(MaintenanceError):
            cascade_delete({"people": people}, refs, "people", F.col("id") == 1)
        return
    left = cascade_delete({"people": people}, refs, "people", F.col("id") == 1)["people"]
    kept = {"cascade": [(4, None), (5, 4)], "set_null": [(2, None), (3, 2), (4, None), (5, 4)]}
    assert sorted(map(tuple, left.collect())) == kept[action]


def test_key_changes_reach_the_same_table(spark):
    people = spark.createDataFrame([(1, None), (2, 1)], "id long, boss long")
    changed = cascade_update({"people": people}, [Reference("people", "boss", "people", "id")], "people", "id", {1: 100})
    assert sorted(map(tuple, changed["people"].collect())) == [(2, 100), (100, None)]


def test_json_is_judged_as_a_whole(spark):
    valid = ['{"a":1}', ' {"a":1,"a":2} ', "1", '"x"', "null", "[]", "[1,2]", '{"a":{"b":[1]}}', "true", "-1.5e3"]
    broken = ['{"a":1} junk', "1 2", "1,2", "", " ", "{'a':1}", "NaN", '{"a":1', '1,"b":2', "1}", "]", '1],"x":[2', "junk"]
    rows = spark.createDataFrame([(t,) for t in [*valid, *broken]], "t string")
    got = {r.t: r.v for r in rows.select("t", is_valid_json("t").alias("v")).collect()}
    assert got == dict.fromkeys(valid, True) | dict.fromkeys(broken, False)
    fields = rows.select("t", missing_keys("t", ["a"]).alias("m"), string_field("t", "a").alias("s")).collect()
    assert {r.t for r in fields if not r.m} == {t for t in valid if '"a"' in t}


def test_staged_prices_round_the_stored_value(spark):
    rows = spark.createDataFrame([(2.675,), (1048576.1,), (0.125,), (None,)], "p float")
    assert [r[0] and str(r[0]) for r in rows.select(upkeep.staged_price("p")).collect()] == ["2.67", "1048576.13", "0.13", None]


def test_birth_dates_that_do_not_fit_are_reported(spark):
    good = {"1990-02-28": dt.date(1990, 2, 28), "29/02/2024": dt.date(2024, 2, 29), "0001-01-01": dt.date(1, 1, 1)}
    bad = ["2023-02-30", "0000-01-01", "31/04/2000", "1990-2-28", " 1990-02-28", "1990-02-28\n", "", " ", "12/31/1990"]
    texts = [*good, *bad, None]
    base = tables(spark, "api_exchanges", [{"record_id": i, "date_of_birth": t} for i, t in enumerate(texts)])
    got = {r.record_id: (r.date_of_birth, r.unfit_value) for r in api.birth_date_retype(spark, base).collect()}
    assert got == {i: (good.get(t), t if t in bad else None) for i, t in enumerate(texts)}
