"""Session settings the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a cluster session should carry for these jobs. Adaptive execution
# re-plans joins from runtime sizes (broadcasting only what proved small) and
# splits skewed join partitions; ANSI mode keeps bad casts from passing silently.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so it must be
    storage every executor can reach (HDFS, S3, ...). On a cluster a missing
    setting is a configuration error. Only a local-mode session, whose
    executors all run on this machine, gets a fresh local folder when the
    setting is absent.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="clicktrail-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, computing its rows once.

    A plain eager checkpoint computes the rows twice (once to count, once to
    write); caching them in between makes the write read the cache. The
    stored copy survives lost executors and cuts the lineage.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    stored = df.checkpoint(eager=True)
    df.unpersist()
    return stored
