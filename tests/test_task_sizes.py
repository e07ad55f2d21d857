"""Tasks grow in number, not in size, with the tables they group."""

from __future__ import annotations

import pytest

from keelson.operators.joins import tasks_for
from keelson.plans import retail, upkeep
from keelson.sources.schemas import SCHEMAS


def test_tasks_follow_the_rows(spark):
    assert [tasks_for(spark.range(n), rows=100) for n in (0, 100, 101, 1000)] == [1, 1, 2, 10]


@pytest.mark.parametrize("module, job", [(retail, "product_companions"), (upkeep, "order_lines_load")])
def test_rows_do_not_depend_on_the_number_of_tasks(spark, tmp_path, monkeypatch, module, job):
    # Orders and products made up for this test; some lines name neither.
    lines = [(i % 40, i * i % 11, None, 1 + i % 2, None) for i in range(200)]
    spark.createDataFrame(lines, SCHEMAS["order_lines"]).write.parquet(f"{tmp_path}/order_lines.parquet")
    spark.range(35).withColumnRenamed("id", "order_id").write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.range(9).withColumnRenamed("id", "product_id").write.parquet(f"{tmp_path}/products.parquet")
    asked, tables = [], str(tmp_path)
    want = sorted(map(str, getattr(module, job)(spark, tables).collect()))
    monkeypatch.setattr(module, "tasks_for", lambda df: asked.append(df.columns) or 5)
    assert sorted(map(str, getattr(module, job)(spark, tables).collect())) == want
    assert want and len(asked) == 1 and "order_id" in asked[0]
