"""Table definitions, inserts with defaults, stamps and the decimal fit check."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.context import change_date, change_time, change_user
from keelson.operators import decimal_fit_violations
from keelson.sources.definitions import conform, create_table, create_table_as, insert_rows, values

TASKS = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("assigned_date", T.DateType()),
    ]
)


def _folder(spark):
    return tempfile.mkdtemp(prefix="defs-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_create_and_insert(spark):
    path = os.path.join(_folder(spark), "employee_tasks")
    create_table(spark, path, TASKS)
    create_table(spark, path, TASKS)  # exists already: left as it is
    assert spark.read.parquet(path).count() == 0
    today = dt.date(2024, 6, 1)
    rows = values(spark, [(1, 7, "Call"), (2, 8, None)], "task_id long, employee_id int, task_name string")
    explicit = values(spark, [(3, 9, "Visit", None)], "task_id long, employee_id long, task_name string, assigned_date date")
    insert_rows(rows, path, TASKS, {"assigned_date": change_date(today)})
    insert_rows(explicit, path, TASKS, {"assigned_date": change_date(today)})
    got = {r.task_id: (r.employee_id, r.task_name, r.assigned_date) for r in spark.read.parquet(path).collect()}
    # An omitted column takes its default; an explicit null stays null.
    assert got == {1: (7, "Call", today), 2: (8, None, today), 3: (9, "Visit", None)}
    with pytest.raises(Exception):
        create_table(spark, path, TASKS, if_not_exists=False)


def test_create_table_as_can_copy_only_the_schema(spark):
    folder = _folder(spark)
    df = values(spark, [(1, "a")], "id long, name string")
    create_table_as(df, os.path.join(folder, "copy"))
    create_table_as(df, os.path.join(folder, "shape"), with_data=False)
    assert spark.read.parquet(os.path.join(folder, "copy")).count() == 1
    shape = spark.read.parquet(os.path.join(folder, "shape"))
    assert shape.count() == 0 and shape.schema == df.schema


def test_conform_casts_and_orders_columns(spark):
    df = values(spark, [("12", "x", 1)], "employee_id string, task_name string, extra int")
    out = conform(df, TASKS)
    assert out.columns == ["task_id", "employee_id", "task_name", "assigned_date"]
    assert out.first().asDict() == {"task_id": None, "employee_id": 12, "task_name": "x", "assigned_date": None}


def test_stamps_use_literals_or_the_session(spark):
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    row = spark.range(1).select(change_time(at).alias("t"), change_user("ops").alias("u"), change_user().alias("cu"),
                                change_time().alias("now")).first()
    assert row.t == at and row.u == "ops" and row.cu and row.now is not None


def test_decimal_fit_violations(spark):
    df = spark.createDataFrame(
        [(1, 12.5), (2, 123456789.0), (3, float("nan")), (4, None), (5, float("inf")), (6, 99999999.99)],
        "id long, price double",
    )
    bad = decimal_fit_violations("t", df, "id", "price", "price", 10, 2)
    assert sorted(r.row_key for r in bad.collect()) == ["2", "3", "5"]
    assert df.where(F.col("id") == 6).select(F.col("price").cast("decimal(10,2)")).first()[0] == Decimal("99999999.99")


def test_add_retype_and_drop_column(spark):
    from keelson.operators import add_column, drop_column, retype_column
    from keelson.operators.maintenance import unfit_values

    # Made-up values for the test: one that fits decimal(4,1) and one that does not.
    df = values(spark, [(1, "12.5"), (2, "123456.7"), (3, None)], "id long, v string")
    assert [r.id for r in unfit_values(df, "v", "decimal(4,1)").collect()] == [2]
    with pytest.raises(Exception, match="v does not fit"):
        retype_column(df, "v", "decimal(4,1)").collect()
    typed = retype_column(df.where("id IS DISTINCT FROM 2"), "v", "decimal(4,1)")
    assert {r.id: r.v for r in typed.collect()} == {1: Decimal("12.5"), 3: None}
    added = add_column(typed, "note", "string")
    filled = add_column(typed, "code", "string", F.concat(F.col("id").cast("string"), F.lit("x")))
    assert added.columns == ["id", "v", "note"] and added.where("note IS NOT NULL").count() == 0
    assert sorted(r.code for r in filled.collect()) == ["1x", "3x"]
    assert drop_column(filled, "code").columns == ["id", "v"]
