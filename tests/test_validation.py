"""Validation operators, lookup joins, compaction and session sizing on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keelson.operators import (
    Reference,
    duplicate_values,
    length_violations,
    null_counts,
    reference_violations,
    staged_more_than_once,
)
from keelson.operators.joins import join_lookup
from keelson.session import RECOMMENDED_CONF, apply_recommended, shuffle_partitions_for
from keelson.sources.schemas import SHOP_ORDERS
from keelson.streaming.orders import compact, read_current, upsert_batch


def test_duplicate_values_exempt_nulls_and_compare_exactly(spark):
    # Made-up customer emails for the test.
    rows = [("A", "x@y.org"), ("B", "x@y.org"), ("C", "X@y.org"), ("D", None), ("E", None), ("F", "x@y.org ")]
    df = spark.createDataFrame(rows, "customer_id string, email string")
    got = {r.email: (r.n, r.ids) for r in duplicate_values(df, "email", "customer_id", "n", "ids").collect()}
    assert got == {"x@y.org": (2, ["A", "B"])}


def test_length_limits_count_characters_not_bytes(spark):
    df = spark.createDataFrame([(1, "é" * 30, "abc"), (2, "e" * 31, None), (3, "  " * 16, "x" * 21)], "id int, name string, country string")
    got = sorted(tuple(r) for r in length_violations("t", df, "id", {"name": 30, "country": 20}).collect())
    assert got == [("t", "country", "3", 21), ("t", "name", "2", 31), ("t", "name", "3", 32)]


def test_null_counts_treat_empty_text_as_present(spark):
    df = spark.createDataFrame([("", None), (None, None), ("a", 1)], "s string, n int")
    got = {r.column_name: r.null_count for r in null_counts("t", df, ["s", "n"]).collect()}
    assert got == {"s": 1, "n": 2}


def test_reference_violations_count_child_rows_per_missing_value(spark):
    parents = spark.createDataFrame([(1,), (2,)], "id long")
    children = spark.createDataFrame([(1,), (3,), (3,), (None,), (4,)], "parent long")
    refs = [Reference("children", "parent", "parents", "id")]
    got = {r.child_value: r.row_count for r in reference_violations({"children": children, "parents": parents}, refs).collect()}
    assert got == {"3": 2, "4": 1}


def test_staged_more_than_once_ignores_exact_repeats(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "a", t), (1, "a", t), (2, "a", t), (2, "b", t), (None, "z", t), (None, "y", t)], "k long, v string, at timestamp_ntz")
    assert {r.k: r.staged_rows for r in staged_more_than_once(df, ["k"]).collect()} == {2: 2}


def test_lookup_join_is_the_same_broadcast_or_not(spark):
    big = spark.createDataFrame([(i, i % 3 if i % 5 else None) for i in range(60)], "id int, g int")
    small = big.groupBy(F.col("g").alias("lg")).agg(F.count("*").alias("n"))
    on = big["g"].eqNullSafe(small["lg"])
    wide = sorted(map(tuple, join_lookup(big, small, on, max_rows=100).select("id", "n").collect()))
    narrow = sorted(map(tuple, join_lookup(big, small, on, max_rows=1).select("id", "n").collect()))
    assert wide == narrow and len(wide) == 60


def test_compaction_writes_the_current_table(spark):
    root = tempfile.mkdtemp(prefix="compact-", dir=spark.conf.get("spark.checkpoint.dir"))

    def order(i, day, freight):
        return (i, "C", 1, dt.date(2024, 1, 1), dt.date(2024, 1, 9), None, 1, Decimal(freight), "s", "c", None, "1", "UK",
                dt.datetime(2024, 1, 1) + dt.timedelta(days=day))

    upsert_batch(spark.createDataFrame([order(1, 1, "1.00"), order(2, 1, "2.00")], SHOP_ORDERS), 0, root)
    upsert_batch(spark.createDataFrame([order(1, 3, "1.50")], SHOP_ORDERS), 1, root)
    snapshot = compact(spark, root, os.path.join(root, "snapshot"))
    assert sorted(map(tuple, snapshot.collect())) == sorted(map(tuple, read_current(spark, root).collect()))
    assert {r.order_id: r.freight for r in snapshot.collect()} == {1: Decimal("1.50"), 2: Decimal("2.00")}


def test_session_sizing():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 819200
    builder = apply_recommended(SparkSession.builder, input_bytes=10 * 1024**3)
    assert builder._options["spark.sql.shuffle.partitions"] == "80"
    assert all(builder._options[k] == v for k, v in RECOMMENDED_CONF.items())
