"""Where jobs keep durable intermediate data.

Jobs cut lineage and stage tables in the shared folder the cluster names as
its checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``).  Only a local-mode session without one
gets a fresh temporary folder, so tests run anywhere; a cluster session
without a shared folder is refused rather than writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "checkpoints and staged tables"
            )
        configured = tempfile.mkdtemp(prefix="ledgerloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's tables."""
    return f"{shared_dir(spark).rstrip('/')}/ledgerloom/{name}-{uuid.uuid4().hex}"


def durable(df: DataFrame, name: str = "stage", *, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts lineage like a reliable checkpoint, survives the loss of the
    executors that computed it, and freezes values that depend on how rows
    were partitioned (partition ids, positions) for every later reader.  It
    computes ``df`` once, where an eager checkpoint computes it a second
    time to write it, and later readers can prune its columns.
    ``compression`` is a Parquet codec; without one the session's is used.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
