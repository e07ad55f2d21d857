"""Stock allocation, running totals, group comparison and logistic regression on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from keelson.operators.regression import has_finite_maximum, logistic_fit
from keelson.operators.sequence import with_running_total
from keelson.plans.catalog import JOBS
from keelson.sources.schemas import SCHEMAS

PATIENTS = "y int, a int, b int, m decimal(6,2)"


def tables(spark, folder, **rows):
    """Write the named tables with the columns given (dicts), the rest null."""
    for name, records in rows.items():
        schema = SCHEMAS[name]
        full = [tuple(r.get(f) for f in schema.names) for r in records]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_running_total_matches_plain_sums_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "a", "b", None]), i, rng.randint(0, 9)) for i in range(500)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, i int, v int")
    for parts in (1, 7, 60):
        got = with_running_total(df, ["g"], ["i"], "v", "before", parts).collect()
        assert len(got) == 500
        for r in got:
            assert r.before == sum(v for g, i, v in rows if g == r.g and i < r.i)
    assert with_running_total(df.limit(0), ["g"], ["i"], "v", "before").count() == 0


def test_stock_goes_to_the_oldest_open_orders(spark, tmp_path):
    day, loaded = lambda d: dt.date(2024, 1, d), dt.datetime(2024, 2, 1)
    orders = [{"order_id": i, "order_date": day(d), "loaded_at": loaded} for i, d in ((1, 9), (2, 3), (3, 3), (5, 1))]
    # A later arrival says that order 5 has shipped.
    orders.append({"order_id": 5, "order_date": day(1), "shipped_date": day(2), "loaded_at": loaded + dt.timedelta(1)})
    lines = [(1, 7, 4), (2, 7, 3), (2, 7, 3), (2, 7, 1), (3, 7, 5), (5, 7, 50), (1, 8, 2), (3, 9, 1), (3, 8, 0), (9, 7, 1)]
    base = tables(
        spark, tmp_path, shop_orders=orders,
        order_lines=[{"order_id": o, "product_id": p, "quantity": q} for o, p, q in lines],
        products=[{"product_id": 7, "units_in_stock": 6}, {"product_id": 8, "units_in_stock": -3}],
    )
    got = {(r.order_id, r.product_id): (r.quantity, r.allocated, r.backordered) for r in JOBS["open_order_allocation"](spark, base).collect()}
    assert got == {(2, 7): (4, 4, 0), (3, 7): (5, 2, 3), (1, 7): (4, 0, 4), (1, 8): (2, 0, 2)}


def test_comparison_names_both_groups_even_if_one_is_empty(spark, tmp_path):
    base = tables(
        spark, tmp_path, participants=[{"participant_id": i, "still_birth": s} for i, s in ((1, "1"), (2, "0"), (3, "no"), (4, "1"))],
        lab_results=[{"participant_id": i, "diagnosed_gdm": 1} for i in (1, 2, 2, 3)] + [{"participant_id": 4, "diagnosed_gdm": 2}],
        birth_outcomes=[{"participant_id": 1, "apgar_1_min": 8}] * 2,
    )
    got = {(r.measure, r.gdm_status): r[2:] for r in JOBS["gdm_group_comparison"](spark, base).collect()}
    assert len(got) == 28 and got["still_birth", "with_GDM"] == (3, 2, 0.5, pytest.approx(math.sqrt(0.5)))
    assert got["apgar_1_min", "with_GDM"] == (3, 1, 8.0, None) and got["apgar_1_min", "Non_GDM"] == (0, 0, None, None)


def test_logistic_fit_gives_the_odds_ratio_of_a_table(spark):
    """With one flag that matters alone, the fit is the cross product of its two-by-two table."""
    cells = {(1, 1): 30, (0, 1): 10, (1, 0): 20, (0, 0): 40}
    rows = [(y, a, b, m) for (y, a), n in cells.items() for _ in range(n) for b in (0, 1) for m in (Decimal("1.00"), Decimal("3.50"))]
    df = spark.createDataFrame(rows, PATIENTS)
    fit = logistic_fit(df, "y", ["a", "b"], "m")
    assert fit.rows == 400 and fit.coefficients[1:] == pytest.approx([math.log(30 * 40 / (10 * 20)), 0, 0], abs=1e-9)
    assert fit.errors[1] == pytest.approx(math.sqrt(sum(1 / (4 * n) for n in cells.values())))


def test_logistic_fit_has_no_result_without_a_finite_maximum(spark):
    mixed = [(y, (a, m)) for y in (True, False) for a in (0, 1) for m in (1, 2)]
    assert has_finite_maximum(mixed)
    assert not has_finite_maximum([(m > 1, (a, m)) for _, (a, m) in mixed])  # parted by m
    assert not has_finite_maximum([(y, (a, m)) for y, (a, m) in mixed if y or a])  # no negative outcome with a = 0
    assert not has_finite_maximum([(y, (0, m)) for y, (_, m) in mixed])  # a never changes
    assert not has_finite_maximum([(True, f) for _, f in mixed]) and not has_finite_maximum([])
    none = logistic_fit(spark.createDataFrame([], PATIENTS), "y", ["a", "b"], "m")
    assert none == (0, None, None)
