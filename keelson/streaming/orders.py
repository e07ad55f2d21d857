"""Keep the current orders table up to date from the order feed, as a Structured Streaming job.

The feed (``shop_orders`` files) is read as a stream in arrival order. Each
micro-batch is reduced to its latest row per order and written as that
batch's slice of the orders table (``changes/stream=S/batch_id=N``). Readers see the
table as the latest row per order over all it consists of, so a record replaces the
stored row only when its ``loaded_at`` is later: late and out-of-order records
are applied by time, never dropped.

Slices do not pile up. Every tenth batch folds the ten slices before it into one part with a single
row per order, ten such parts are folded into one of the next size, and so on. A
reader thus meets a few parts and at most ten slices however long the stream has run,
and each row is rewritten about as often as the number of batches has digits.

Exactly once: the stream's checkpoint records which files belong to which
batch and which batches committed, and a batch that is re-run after a
failure reads the same files. Its rows are appended to its slice again;
as readers take the latest row per order, copies of a row
change nothing, and a slice that is folded already is not read again. So a restart at
any point neither loses a record nor applies one twice, and nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators import current_orders
from keelson.sources import job_folder, table_path
from keelson.sources.published import publish, published_parts, read_parts, write_part
from keelson.sources.schemas import SHOP_ORDERS
from keelson.sources.sinks import read_if_written

ORDER_COLUMNS = SHOP_ORDERS.fieldNames()


def _changes(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return read_if_written(spark, f"{table_dir}/changes", T.StructType([*SHOP_ORDERS, *T.StructType.fromDDL("stream string, batch_id long")]))


def _folded(parts: dict[str, list[str]]) -> dict[str, int]:
    """The last folded batch of each stream."""
    return {stream: int(batch) for stream, batch in (entry.split("=") for entry in parts.get("folded", []))}


def upsert_batch(batch: DataFrame, batch_id: int, table_dir: str, stream: str = "main") -> None:
    """Append one micro-batch's latest row per order to the batch's slice, and fold slices that are due.

    The slice is named by the stream and batch id; a re-run batch appends
    the same rows again, which readers collapse.
    """
    latest = current_orders(batch.select(*ORDER_COLUMNS))
    latest.write.mode("append").parquet(f"{table_dir}/changes/stream={stream}/batch_id={batch_id}")
    fold_slices(batch.sparkSession, table_dir, stream, batch_id)


def fold_slices(spark: SparkSession, table_dir: str, stream: str, batch_id: int, width: int = 10) -> None:
    """Once ``width`` slices of ``stream`` up to ``batch_id`` are not folded, fold them, and then parts of one size."""
    parts = published_parts(spark, table_dir)
    folded = _folded(parts)
    done = folded.get(stream, -1)
    if batch_id - done < width:
        return
    mine = (F.col("stream") == stream) & (F.col("batch_id") > done) & (F.col("batch_id") <= batch_id)
    rows, size, orders = _changes(spark, table_dir).where(mine).select(*ORDER_COLUMNS), 1, parts.get("orders", [])
    while True:
        orders = [*orders, write_part(current_orders(rows), table_dir, "orders", f"{size}-")]
        alike = [part for part in orders if part.startswith(f"{size}-")]
        if len(alike) < width:
            break
        rows, size = read_parts(spark, table_dir, "orders", alike, SHOP_ORDERS), size + 1
        orders = [part for part in orders if part not in alike]
    publish(spark, table_dir, {"orders": orders, "folded": [f"{s}={b}" for s, b in (folded | {stream: batch_id}).items()]})


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The orders table as of the last committed batch: the latest row per order over folded parts and later slices.

    Empty (with the orders schema) before the first batch has been written.
    """
    parts, changes = published_parts(spark, table_dir), _changes(spark, table_dir)
    if changes is None:
        return spark.createDataFrame([], SHOP_ORDERS)
    for stream, batch in _folded(parts).items():
        changes = changes.where((F.col("stream") != stream) | (F.col("batch_id") > batch))
    rows = changes.select(*ORDER_COLUMNS)
    if orders := parts.get("orders"):
        rows = rows.unionByName(read_parts(spark, table_dir, "orders", orders, SHOP_ORDERS))
    return current_orders(rows).select(*ORDER_COLUMNS)


def compact(spark: SparkSession, table_dir: str, target: str) -> DataFrame:
    """Write the current table as one table at a new location ``target`` and return it."""
    read_current(spark, table_dir).write.mode("errorifexists").parquet(target)
    return spark.read.schema(SHOP_ORDERS).parquet(target)


def start_order_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the upserting stream from the order files at ``source``; returns the streaming query.

    ``source`` is the folder the order files land in (or a single file).
    """
    reader = spark.readStream.schema(SHOP_ORDERS)
    if "://" not in source and os.path.isfile(source):
        # A feed stored as one file: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source)
    # Batch ids restart with a new checkpoint, so slices are also named after it.
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]
    writer = (
        feed.writeStream.foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, table_dir, stream))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def order_stream_upsert(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the order stream over everything available, then return the current orders table."""
    out = out_dir or job_folder(spark, "order_stream_upsert")
    query = start_order_stream(
        spark, table_path(base_dir, "shop_orders"), f"{out}/orders", f"{out}/checkpoint", max_files_per_trigger
    )
    query.awaitTermination()
    return read_current(spark, f"{out}/orders")


def order_stream_summary(table: DataFrame) -> DataFrame:
    """Orders and last arrival time in the table, for monitoring a running stream."""
    return table.agg(F.count(F.lit(1)).alias("orders"), F.max("loaded_at").alias("last_loaded_at"))
