"""Spark session defaults and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let small but CPU-heavy stages (line parsing, frame decoding) keep
    # several tasks instead of being coalesced into one.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A capture row holds a whole file: bound Arrow batches by bytes, not only rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "tapwire", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    ``shuffle_partitions`` is Spark's own default unless given: adaptive
    execution merges small partitions but cannot split too few large ones.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: How many rows, and bytes of them, Python workers get at once where a row holds a whole file.
FILE_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "64", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


@contextmanager
def file_batches(spark: SparkSession) -> Iterator[None]:
    """For jobs that start inside, give Python workers few files at once, whatever the session's own settings are.

    A worker holds a whole batch in memory, so thousands of captures in one
    take as much memory as all of them together.
    """
    before = {key: spark.conf.get(key) for key in FILE_BATCHES}
    try:
        for key, value in FILE_BATCHES.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put their written tables and stream checkpoints under it, so that a
    lost executor or a restarted job finds them again. Where the session has
    no such setting, a fresh folder is made and set in local mode; a cluster
    raises an error, since its machines would not see that folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
        if not path:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
            path = tempfile.mkdtemp(prefix="tapwire-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` inside the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
