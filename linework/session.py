"""Session helpers: where durable intermediate data lives.

Jobs that cut lineage or keep state write to the shared folder named by the session setting
``spark.checkpoint.dir``. That folder must be visible to every executor (HDFS, S3, a shared
mount), never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder configured as ``spark.checkpoint.dir``.

    Raises when the session names none: durable state must not silently land on local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under ``spark.checkpoint.dir``; return that folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/linework/{name}-{uuid.uuid4().hex[:12]}"


def durable(df):
    """Materialise ``df`` into the checkpoint folder and cut its lineage.

    Used where a result feeds several writes or iterations: executors lost later recompute
    from the checkpoint files, not from the raw input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` as compressed Parquet into the checkpoint folder and read it back.

    Like :func:`durable`, with a fraction of its disk use, for tables whose partitions need not stay as they are.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
