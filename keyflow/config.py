"""Shared settings and the run folder under the cluster's checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Width of an offset bucket in the skew-proof ordered scans. With dense offsets
# a bucket never holds more than this many records of one topic partition.
OFFSET_BUCKET = 1_000_000

# Width of a record-time bucket, in milliseconds, for scans ordered by time.
# A (key, bucket) slice is finished in one task, so the width bounds what the
# hottest key can put in one task: its records per second, not its total.
TIME_BUCKET_MS = 1_000

# Width of a sequence bucket for per-entity step numbers.
SEQ_BUCKET = 1_000_000

# Tumbling window of the windowed counts.
WINDOW = "5 seconds"
WINDOW_MS = 5_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs write their checkpoints, state tables and outputs below it, so a lost
    executor never takes state with it. Without that setting the session's
    warehouse folder, which a cluster also keeps on shared storage, holds a
    `_keyflow` folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_keyflow"
    return root.rstrip("/")


_run_folders: set[str] = set()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, below the checkpoint root."""
    folder = f"{checkpoint_root(spark)}/keyflow/{job}/{uuid.uuid4().hex}"
    _run_folders.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Remove an intermediate result: a folder that `run_folder` named in this process, and no other."""
    _run_folders.remove(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
