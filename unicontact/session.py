"""Where the library keeps what it writes: staging tables, outputs and checkpoints.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.  Only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one only for a local session that has none."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="unicontact-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions, and broadcast a join side only once its measured size
    # is below the broadcast threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove checkpoint files once the data they hold is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session(app: str = "unicontact", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are planned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable in this session."""
    checkpoint_dir(spark)


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept as compressed columns in the checkpoint folder.

    They take a fraction of the space of a checkpoint, but stay until the folder is
    removed, so use this in jobs that run once, not at every trigger of a stream.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/unicontact-stages/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def default_root(spark: SparkSession, data_dir: str) -> str:
    """A work folder for the feeds under ``data_dir``, inside the shared folder."""
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/unicontact/{digest}"
