"""Session-level helpers: where shared output goes and how lineage is cut.

Jobs never create a session or change its tuning.  The only setting read here is
``spark.checkpoint.dir``, the shared folder a cluster names for checkpoints and
written intermediate tables.  When it is unset on a local master (tests, a
laptop) a fresh private folder is created once per session; on a cluster an
unset folder is an error, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-ckpt-"))
    return sc.getCheckpointDir()


def _written_below(spark: SparkSession) -> str:
    """The configured shared folder itself; Spark's own part of it is new in every session."""
    own = shared_dir(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/") + "/panelcast"


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Where a job over the tables in ``root`` publishes: the same place in every session."""
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return "/".join([_written_below(spark), source, *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A path unique to this call, for tables that must not collide between runs."""
    return "/".join([_written_below(spark), "runs", *parts, uuid.uuid4().hex[:12]])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for fitted state (dictionaries, domains) that several later plans read:
    the copy is computed once, survives executor loss and cuts the lineage.
    """
    shared_dir(df.sparkSession)
    # Without a persisted input the checkpoint computes the plan twice: once
    # to count, once to write the files.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and continue from the files.

    Unlike a checkpoint, written files tell Spark their size, so a join with the
    table needs no hint to send a small one to every task.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
