"""Intermediate tables of one run, written where every executor can read them."""

from __future__ import annotations

import ctypes
import gc
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwire.session import job_dir


#: Folders that this process has written, by their own unique names.
_written: dict[str, str] = {}
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_and_read(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet to the shared folder and read it back, so later steps neither recompute it nor depend on lost executors.

    The shuffle files behind it are of no more use then, and Spark removes them at once.
    """
    spark = frame.sparkSession
    path, before = job_dir(spark, name), spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    _written[os.path.basename(path)] = path
    return spark.read.schema(frame.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Remove a table that ``write_and_read`` wrote in this process and that no later step reads."""
    spark = table.sparkSession
    for name in {os.path.basename(os.path.dirname(f)) for f in table.inputFiles()} & set(_written):
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(name))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def release_memory() -> None:
    """Give back what a finished task has used, as its Python worker lives on for other tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def with_row_keys(frame: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write and read ``frame`` with a number of its own for each row; also return the new column's name, which no other column has."""
    key = "row_key"
    while key in map(str.lower, frame.columns):
        key += "_"
    return write_and_read(frame.withColumn(key, F.monotonically_increasing_id()), name), key
