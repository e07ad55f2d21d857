"""Session settings the jobs are designed for.

The jobs never change session settings themselves; a cluster applies these
when it builds the session. Adaptive execution re-plans at each exchange from
measured sizes: it coalesces small shuffle partitions, turns a join into a
broadcast only when a side measures below the threshold, and splits skewed
partitions of sort-merge joins (the house coffee on a tenth of all order
lines, the wholesale account with a twentieth of all orders).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A partition is skewed when it is 5x the median and above 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # Target shuffle partition size after coalescing; fits comfortably in executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Parquet split size for scans.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Runtime broadcast of measured-small join sides only.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Window group limits cut "latest row per key" before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Initial shuffle partition count for an input of ``input_bytes`` (AQE coalesces from there)."""
    return max(8, -(-input_bytes // target_bytes))


def apply_recommended(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Add the recommended settings (and a shuffle partition count sized to the input) to a builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if input_bytes:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return builder
