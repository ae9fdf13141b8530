"""Shared working storage: the session's reliable checkpoint folder.

Jobs that need to cut lineage or stage intermediate tables write below the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting (tests, a laptop) gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) that every executor can read")
        configured = tempfile.mkdtemp(prefix="clicktide-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a (small) intermediate once and cut its lineage.

    Uses a reliable checkpoint, so a lost executor does not force the whole
    upstream scan to rerun.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when a materialized table has at most max_rows rows."""
    return df.count() <= max_rows
