"""Shared storage for materialized intermediate results and job outputs.

Everything a job materializes (checkpoints, snapshots, written tables) goes
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
on storage every executor can reach. Nothing here falls back to a machine-local
temporary folder: a lost executor would take such files with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context)
    and makes sure ``DataFrame.checkpoint`` writes there too. When neither is
    set, a folder under the session's warehouse directory is used.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The context appends a random subfolder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    # Unset: use the session's warehouse, which a cluster keeps on shared storage.
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/keelson/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable shared storage and return it with lineage cut.

    Uses ``checkpoint`` (files in the shared checkpoint folder), so the copy
    survives the loss of any executor and later reads never recompute or
    re-read the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
