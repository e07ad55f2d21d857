"""The streaming order upsert: final table, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from keelson.operators import current_orders
from keelson.sources.schemas import SHOP_ORDERS
from keelson.sources.published import published_parts
from keelson.streaming.orders import fold_slices, read_current, start_order_stream, upsert_batch


def _order(order_id, day, freight, customer="C-1"):
    loaded = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    return (order_id, customer, 7, dt.date(2023, 12, 1), dt.date(2024, 2, 1), None, 1, Decimal(freight),
            "ship", "city", None, "1000", "UK", loaded)


def test_stream_survives_restart_and_applies_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    src = os.path.join(root, "feed")
    parts = [
        [_order(1, 5, "10.00"), _order(2, 1, "20.00")],
        [_order(1, 2, "11.00"), _order(3, 1, "30.00"), _order(3, 1, "30.00")],  # late correction of 1, a re-send of 3
        [_order(2, 9, "22.00"), _order(4, 3, "40.00", customer=None)],
    ]
    flat = [r for p in parts for r in p]
    table, ckpt = os.path.join(root, "orders"), os.path.join(root, "ckpt")

    # The first file arrives and is processed; the stream stops.
    spark.createDataFrame(parts[0], SHOP_ORDERS).coalesce(1).write.mode("append").parquet(src)
    start_order_stream(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # Two more files arrive; the stream restarts from its checkpoint.
    for rows in parts[1:]:
        spark.createDataFrame(rows, SHOP_ORDERS).coalesce(1).write.mode("append").parquet(src)
    start_order_stream(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()

    got = {r.order_id: (r.freight, r.loaded_at) for r in read_current(spark, table).collect()}
    want = {r.order_id: (r.freight, r.loaded_at) for r in current_orders(spark.createDataFrame(flat, SHOP_ORDERS)).collect()}
    assert got == want
    assert got[1][0] == Decimal("10.00")  # the later-loaded row wins over the late correction


def test_restart_from_checkpoint_does_not_reapply(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    src = os.path.join(root, "feed")
    rows = [_order(i, i % 4, f"{i}.00") for i in range(1, 40)]
    spark.createDataFrame(rows, SHOP_ORDERS).repartition(4).write.parquet(src)
    table, ckpt = os.path.join(root, "orders"), os.path.join(root, "ckpt")
    start_order_stream(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    slices = os.path.join(table, "changes", os.listdir(os.path.join(table, "changes"))[0])
    batches_before = sorted(os.listdir(slices))
    # Nothing new arrived: a restart commits no further batch.
    start_order_stream(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(os.listdir(slices)) == batches_before
    assert read_current(spark, table).count() == 39


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    batch = spark.createDataFrame([_order(1, 1, "1.00"), _order(1, 2, "2.00")], SHOP_ORDERS)
    upsert_batch(batch, 0, root)
    once = sorted(map(tuple, read_current(spark, root).collect()))
    upsert_batch(batch, 0, root)
    assert sorted(map(tuple, read_current(spark, root).collect())) == once
    assert read_current(spark, root).agg(F.max("freight")).first()[0] == Decimal("2.00")


def test_empty_feed_gives_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    src = os.path.join(root, "feed")
    spark.createDataFrame([], SHOP_ORDERS).write.parquet(src)
    start_order_stream(spark, src, os.path.join(root, "orders"), os.path.join(root, "ckpt")).awaitTermination()
    out = read_current(spark, os.path.join(root, "orders"))
    assert out.count() == 0 and out.columns == SHOP_ORDERS.fieldNames()


def test_slices_are_folded_and_old_batches_can_be_replayed(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    batches = [[_order(i % 4, (7 * i) % 10, f"{i}.00"), _order(100 + i, 1, "1.00")] for i in range(11)]
    frames = [spark.createDataFrame(rows, SHOP_ORDERS) for rows in batches]
    want = current_orders(spark.createDataFrame([r for rows in batches for r in rows], SHOP_ORDERS))
    want = sorted((r.order_id, r.loaded_at) for r in want.collect())
    for i, frame in enumerate(frames):
        upsert_batch(frame, i, root)
        if i % 3 == 2:
            fold_slices(spark, root, "main", i, width=3)
    parts = published_parts(spark, root)
    assert parts["folded"] == ["main=8"] and [p.split("-")[0] for p in parts["orders"]] == ["2"]
    got = lambda: sorted((r.order_id, r.loaded_at) for r in read_current(spark, root).collect())
    assert got() == want
    # A folded slice is not read any more, so a file that is no Parquet does no harm there.
    with open(f"{root}/changes/stream=main/batch_id=4/broken.parquet", "w") as file:
        file.write("no Parquet")
    assert got() == want
    upsert_batch(frames[2], 2, root)
    upsert_batch(frames[10], 10, root)
    assert got() == want
