"""Jobs run on small tables written by the test, with repeats, nulls and conflicts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators import MaintenanceError
from keelson.plans import clinical, upkeep
from keelson.sources.records import read_records
from keelson.sources.schemas import PARTICIPANTS, PRODUCT_UPDATES, PRODUCTS


def _tables(spark, **tables):
    base = tempfile.mkdtemp(prefix="tables-", dir=spark.conf.get("spark.checkpoint.dir"))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def _product(pid, price, stock, disc, cat, name="p"):
    return (pid, name, "1 box", None if price is None else Decimal(price), stock, 0, 0, disc, cat)


T0 = dt.datetime(2024, 3, 1, 9, 0)


def test_merge_fails_on_conflicting_staged_rows(spark):
    base = _tables(
        spark,
        products=([_product(1, "5.00", 3, 0, 1)], PRODUCTS),
        product_updates=([(1, "a", "1 box", 6.0, 0, 1, T0), (1, "b", "1 box", 7.0, 0, 1, T0)], PRODUCT_UPDATES),
    )
    with pytest.raises(MaintenanceError):
        upkeep.product_merge(spark, base)


def test_merge_and_upsert_on_staged_feed(spark):
    later = T0 + dt.timedelta(hours=1)
    base = _tables(
        spark,
        products=([_product(100, "3.00", 5, 0, 1), _product(101, "15.00", 7, 0, 1, "White bread")], PRODUCTS),
        product_updates=(
            [
                (100, "x", "1 box", 3.5, 1, 1, T0),
                (101, "white bread", "1 box", 18.0, 0, 1, T0),
                (101, "white bread", "1 box", 19.99, 0, 1, later),
                (101, "white bread", "1 box", 19.99, 0, 1, later),  # sent twice
                (102, "rye", "1 loaf", 4.25, 0, 2, T0),
                (103, "stale", "1 loaf", 1.0, 1, 2, T0),
                (104, "unknown", "1 loaf", 1.0, None, 2, T0),
                (None, "no key", "1 loaf", 1.0, 0, 2, T0),
            ],
            PRODUCT_UPDATES,
        ),
    )
    merged = {r.product_id: r for r in upkeep.product_merge(spark, base).collect()}
    assert sorted(merged) == [101, 102]
    assert merged[101].unit_price == Decimal("19.99") and merged[101].product_name == "White bread"
    up = {r.product_id: r for r in upkeep.product_upsert(spark, base).collect()}
    assert sorted(up) == [100, 101, 102, 103, 104]
    assert up[101].product_name == "white bread" and up[101].units_in_stock == 7
    assert up[104].discontinued is None and up[104].units_in_stock is None


def test_conditional_reprice_example(spark):
    base = _tables(
        spark,
        products=([_product(1, "10.00", 9, 0, 1), _product(2, "10.00", 10, 0, 1), _product(3, "10.00", None, 0, 1),
                   _product(4, "10.00", 1, 1, 1), _product(5, None, 1, 0, 1)], PRODUCTS),
    )
    got = {r.product_id: r.new_price for r in upkeep.conditional_reprice(spark, base).collect()}
    assert got == {1: Decimal("11.00"), 2: Decimal("9.50"), 3: Decimal("9.50"), 5: None}


def test_guard_keeps_original_when_a_price_would_exceed_the_limit(spark):
    rows = [_product(1, "40.00", 1, 0, 1), _product(2, "46.00", 1, 0, 1), _product(3, "99.00", 1, 0, 2)]
    base = _tables(spark, products=(rows, PRODUCTS))
    got = {r.product_id: r.unit_price for r in upkeep.guarded_category_reprice(spark, base).collect()}
    assert got == {1: Decimal("40.00"), 2: Decimal("46.00"), 3: Decimal("99.00")}
    base2 = _tables(spark, products=(rows[:1] + rows[2:], PRODUCTS))
    got2 = {r.product_id: r.unit_price for r in upkeep.guarded_category_reprice(spark, base2).collect()}
    assert got2 == {1: Decimal("44.00"), 3: Decimal("99.00")}


def _participant(pid):
    return (pid, "White", 0, 0, 0, 0, dt.date(2015, 1, 1), dt.date(2015, 1, 2), 1, "0", T0)


def test_batched_copy_resumes_with_the_same_result(spark):
    full = _tables(spark, participants=([_participant(i) for i in range(0, 251)], PARTICIPANTS))
    whole = clinical.participant_batched_copy(spark, full)
    assert {r.batch_id: r.n for r in whole.groupBy("batch_id").agg(F.count("*").alias("n")).collect()} == {0: 100, 1: 100, 2: 50}

    # A first run that only saw the first 200 rows, then a restart on the full table.
    partial = _tables(spark, participants=([_participant(i) for i in range(0, 201)], PARTICIPANTS))
    out = tempfile.mkdtemp(prefix="copy-", dir=spark.conf.get("spark.checkpoint.dir"))
    clinical.participant_batched_copy(spark, partial, out_dir=out)
    resumed = clinical.participant_batched_copy(spark, full, out_dir=out, resume=True)
    assert sorted((r.participant_id, r.batch_id) for r in resumed.collect()) == sorted(
        (r.participant_id, r.batch_id) for r in whole.collect()
    )


def test_snapshot_survives_overwrite_of_its_source(spark):
    base = tempfile.mkdtemp(prefix="tables-", dir=spark.conf.get("spark.checkpoint.dir"))
    lab = os.path.join(base, "lab_results.parquet")
    schema = "participant_id long, diagnosed_gdm int, insulin_metformnin string, ogtt_high_10 int, " \
             "hba1c_v3 decimal(5,2), hb_change_percent decimal(6,2), ohd_v1 decimal(6,2), ohd_v3 decimal(6,2)"
    spark.createDataFrame([(1, 1, "No", 0, None, None, None, None)] * 2, schema).write.parquet(lab)
    snap = clinical.lab_session_snapshot(spark, base)
    spark.createDataFrame([(9, 0, "Insulin", 1, None, None, None, None)], schema).write.mode("overwrite").parquet(lab)
    assert sorted(r.participant_id for r in snap.collect()) == [1, 1]


def test_record_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="records-", dir=spark.conf.get("spark.checkpoint.dir"))
    schema = T.StructType([T.StructField("first_name", T.StringType()), T.StructField("email", T.StringType())])
    # Made-up test records, including a blank name and a missing email.
    rows = [("Ana", "ana@example.org"), ("  ", None), ("Bo", "bo.example.org")]
    df = spark.createDataFrame(rows, schema)
    df.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(os.path.join(folder, "csv"))
    df.write.json(os.path.join(folder, "json"))
    for fmt in ("csv", "json"):
        back = read_records(spark, os.path.join(folder, fmt), schema, fmt)
        got = sorted(((r.first_name, r.email) for r in back.collect()), key=repr)
        assert got == sorted(rows, key=repr)


def test_category_lookup_fails_on_two_matches_and_is_empty_on_none(spark):
    from keelson.plans import retail
    from keelson.sources.schemas import CATEGORIES

    prods = ([_product(1, "5.00", 3, 0, 1), _product(2, "6.00", 3, 0, 2)], PRODUCTS)
    two = _tables(spark, products=prods, categories=([(1, "Beverages", None, T0), (2, "Beverages", None, T0)], CATEGORIES))
    with pytest.raises(Exception):
        retail.beverages_products(spark, two).collect()
    none = _tables(spark, products=prods, categories=([(1, "beverages", None, T0)], CATEGORIES))
    assert retail.beverages_products(spark, none).count() == 0
    one = _tables(spark, products=prods, categories=([(1, "beverages", None, T0), (2, "Beverages", None, T0)], CATEGORIES))
    assert [r.product_id for r in retail.beverages_products(spark, one).collect()] == [2]


def test_load_routes_every_distinct_line_once(spark, data_root):
    from keelson.plans import upkeep
    from keelson.sources import read_table
    from keelson.sources.schemas import ORDER_LINES

    base = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="load-", dir=spark.conf.get("spark.checkpoint.dir"))
    accepted = upkeep.order_lines_load(spark, base, out_dir=out)
    rejected = spark.read.parquet(os.path.join(out, "lines", "outcome=rejected"))
    assert rejected.where(F.size("failed_references") == 0).count() == 0
    both = accepted.unionByName(rejected.select(*ORDER_LINES.fieldNames()))
    distinct_input = read_table(spark, base, "order_lines").distinct()
    assert both.count() == distinct_input.count()
    assert both.exceptAll(distinct_input).count() == 0


def test_ingest_routes_every_row_once(spark, data_root):
    from keelson.sources import read_table

    base = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="ingest-", dir=spark.conf.get("spark.checkpoint.dir"))
    accepted = clinical.infant_json_ingest(spark, base, out_dir=out)
    rejected = spark.read.parquet(os.path.join(out, "birth_outcomes", "outcome=rejected"))
    assert rejected.where(F.col("reason").isNull()).count() == 0
    src = read_table(spark, base, "birth_outcomes")
    both = accepted.unionByName(rejected.select(*src.columns))
    assert both.count() == src.count() and both.exceptAll(src).count() == 0


def test_medication_labels_merge_blank_and_null(spark):
    from keelson.sources.schemas import LAB_RESULTS

    def lab(pid, med):
        return (pid, 1, med, 0, None, None, None, None)

    # Made-up lab rows: empty text, null, repeats and a label with stray case and blanks.
    rows = [lab(1, ""), lab(2, None), lab(3, "Insulin"), lab(3, "Insulin"), lab(4, "No"), lab(5, " insulin ")]
    base = _tables(spark, lab_results=(rows, LAB_RESULTS))
    got = {r.medication_cleaned: r.n_position for r in clinical.medication_label_positions(spark, base).collect()}
    assert got == {"Unknown": 2, "Insulin": 2, "No": 1, " insulin ": 3}


def test_keyset_and_offset_paging_agree(spark, data_root):
    from keelson.plans import retail

    base = os.path.join(data_root, "odd")
    first = retail.order_page(spark, base, offset=0, size=10).orderBy("position").collect()
    second = retail.order_page(spark, base, offset=10, size=10).orderBy("position").collect()
    after = retail.keyset_page(spark, base, after_order_id=first[-1].order_id, size=10).collect()
    assert [r.position for r in second] == list(range(11, 21))
    assert [r.order_id for r in after] == [r.order_id for r in second]
