"""Laws the operators keep, checked on generated rows."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.operators import Reference, cascade_delete, upsert, with_batches, with_neighbours, with_ordinal

SETTINGS = settings(
    max_examples=6, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=list(HealthCheck)
)

keys = st.lists(st.integers(min_value=-1000, max_value=100_000), min_size=0, max_size=120, unique=True)
groups = st.sampled_from(["HOT", "HOT", "HOT", None, "a", "b"])
values = st.one_of(st.none(), st.integers(min_value=-500, max_value=500))


@SETTINGS
@given(keys=keys, parts=st.integers(min_value=1, max_value=9))
def test_ordinal_is_the_sorted_position(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.n for r in with_ordinal(df, [F.col("k").asc()], name="n", num_partitions=parts).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


@SETTINGS
@given(rows=st.lists(st.tuples(groups, values), min_size=1, max_size=150), chunk=st.integers(min_value=1, max_value=40))
def test_stitched_neighbours_equal_plain_window(spark, rows, chunk):
    data = [(i * 7 + 3, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, v long")
    for part in (None, ["g"]):
        got = with_neighbours(df, "id", {"v": ("p", "n")}, partition_by=part, rows_per_chunk=chunk)
        w = Window.partitionBy(*(part or [])).orderBy("id")
        want = df.withColumn("p", F.lag("v").over(w)).withColumn("n", F.lead("v").over(w))
        cols = ["id", "p", "n"]
        assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


@SETTINGS
@given(
    target=st.dictionaries(st.integers(0, 30), st.integers(0, 9), max_size=20),
    source=st.dictionaries(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 9)), max_size=20),
)
def test_upsert_is_idempotent_and_keeps_every_key(spark, target, source):
    schema = "k long, v int, other string"
    t = spark.createDataFrame([(k, v, f"t{k}") for k, v in target.items()], schema)
    s = spark.createDataFrame([(k, v, None) for k, v in source.items()], schema)
    once = upsert(t, s, ["k"], ["v"])
    twice = upsert(once, s, ["k"], ["v"])
    shuffled = upsert(t, s, ["k"], ["v"], broadcast_max_rows=None)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, shuffled.collect()))
    got = {r.k: (r.v, r.other) for r in once.collect()}
    assert set(got) == set(target) | set(source)
    for k, v in source.items():
        assert got[k] == (v, f"t{k}" if k in target else None)


@SETTINGS
@given(
    cats=st.lists(st.integers(0, 6), min_size=1, max_size=6, unique=True),
    prods=st.lists(st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(0, 8))), max_size=25, unique_by=lambda p: p[0]),
    lines=st.lists(st.one_of(st.none(), st.integers(0, 45)), max_size=40),
    gone=st.integers(0, 6),
)
def test_cascade_delete_leaves_no_orphans(spark, cats, prods, lines, gone):
    tables = {
        "categories": spark.createDataFrame([(c,) for c in cats], "category_id int"),
        "products": spark.createDataFrame(prods, "product_id long, category_id int"),
        "order_lines": spark.createDataFrame([(i, p) for i, p in enumerate(lines)], "line long, product_id long"),
    }
    refs = [
        Reference("products", "category_id", "categories", "category_id"),
        Reference("order_lines", "product_id", "products", "product_id"),
    ]
    out = cascade_delete(tables, refs, "categories", F.col("category_id") == gone)
    # Only dependants of a removed category go; products of an unknown category stay.
    removed_products = {p for p, c in prods if c == gone and gone in cats}
    assert {r.category_id for r in out["categories"].collect()} == set(cats) - {gone}
    assert {r.product_id for r in out["products"].collect()} == {p for p, _ in prods} - removed_products
    kept_lines = sorted(r.line for r in out["order_lines"].collect())
    assert kept_lines == [i for i, p in enumerate(lines) if p is None or p not in removed_products]


@SETTINGS
@given(keys=keys, size=st.integers(min_value=1, max_value=30))
def test_batches_cover_each_row_once(spark, keys, size):
    df = spark.createDataFrame([(k, Decimal(1)) for k in keys], "k long, x decimal(3,0)")
    out = with_batches(df, "k", size).collect()
    assert sorted(r.k for r in out) == sorted(keys)
    per_batch: dict[int, list[int]] = {}
    for r in out:
        per_batch.setdefault(r.batch_id, []).append(r.k)
    ordered = [sorted(per_batch[b]) for b in sorted(per_batch)]
    assert [k for batch in ordered for k in batch] == sorted(keys)
    assert all(len(b) == size for b in ordered[:-1])


@SETTINGS
@given(
    spread=st.lists(st.integers(0, 10_000_000), max_size=60, unique=True),
    burst_start=st.integers(0, 10_000_000),
    burst=st.integers(1, 120),
    chunk=st.integers(min_value=1, max_value=15),
)
def test_neighbours_with_a_dense_burst_equal_plain_window(spark, spread, burst_start, burst, chunk):
    keys = sorted(set(spread) | set(range(burst_start, burst_start + burst)))
    data = [(k, "HOT" if k % 3 else None, k % 11) for k in keys]
    df = spark.createDataFrame(data, "id long, g string, v long")
    for part in (None, ["g"]):
        got = with_neighbours(df, "id", {"v": ("p", "n")}, partition_by=part, rows_per_chunk=chunk)
        w = Window.partitionBy(*(part or [])).orderBy("id")
        want = df.withColumn("p", F.lag("v").over(w)).withColumn("n", F.lead("v").over(w))
        cols = ["id", "p", "n"]
        assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
