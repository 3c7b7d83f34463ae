"""Session settings and the shared scratch area for written tables.

Jobs that cut lineage or stage output write under the folder the cluster names
in ``spark.checkpoint.dir``. That folder must be shared storage (HDFS, S3, ...)
so that a lost executor's work can be recomputed from it; this module never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings a deployment is expected to use. Times in this library are UTC and
# adaptive execution re-plans joins, coalesces partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Render and bucket all times in UTC, the zone every report is defined in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streaming windows in RocksDB, on disk, instead of on the executors' heap."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


@contextmanager
def at_least_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Streams started inside keep their state in so many partitions, or in the session's number if that is larger."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(max(number, int(usual))))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most a thousand, so that their buffers outside the heap stay small.

    Executors keep the memory of the largest batches that they had.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def use_session_merging(spark: SparkSession) -> None:
    """Merge the rows of session windows where they are read, so that a busy place moves its spells, not its readings."""
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the session has none: jobs that stage data need shared
    storage, and picking a local folder would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate tables"
        )
    return str(root).rstrip("/")


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the session's checkpoint folder.

    The context takes ``spark.checkpoint.dir`` at start-up; a folder named
    later only in the session settings is applied here. Returns the folder.
    """
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/meteoflow/{name}-{uuid.uuid4().hex[:12]}"
