"""Session settings the jobs rely on, and where jobs keep their snapshots."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Clock of every job unless the caller passes another one (UTC, whole seconds).
AS_OF = _dt.datetime(2026, 2, 12, 0, 0, 0)

# Landed JSON may repeat a member name; the last occurrence must win, as in
# most JSON readers.  Spark reads this setting when a plan is built.
_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the JSON handling needs; safe to call repeatedly."""
    for key, value in _JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and snapshots.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh temporary folder, so tests
    and single-machine runs work; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="orderflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, lineage cut.

    For intermediate results that several branches of one job read: each branch
    reads the written rows instead of recomputing them, and a lost executor
    recovers from the files."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def arrow_location(path: str) -> str:
    """``path`` as Arrow's file systems name it: local paths without a scheme, S3 with its plain one."""
    for hadoop, plain in (("s3a://", "s3://"), ("s3n://", "s3://"), ("abfss://", "abfs://")):
        if path.startswith(hadoop):
            return plain + path[len(hadoop):]
    return local_path(path)
