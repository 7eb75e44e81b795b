"""The packet table on plain Parquet: batch directories plus a commit manifest.

Layout under a table folder::

    <table>/batch=<n>/capture_direction=<in|out>/part-*.parquet
    <table>/_manifest/batch=<n>/part-*.parquet     (batch, source_file)

A load writes its rows to a new batch directory first and then appends one
manifest row per source file it covers; the manifest is the commit. Readers
see only committed batches, and for every source file only the rows of the
latest batch that holds it, so re-loading a file replaces all its rows and
a load stopped before its commit leaves no visible rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _manifest_path(table: str) -> str:
    return os.path.join(table, "_manifest")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def manifest(spark: SparkSession, table: str) -> DataFrame:
    """Committed ``(batch, source_file)`` rows of the table (empty when the table is new)."""
    path = _manifest_path(table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "batch string, source_file string")
    return spark.read.parquet(path).select("batch", "source_file")


def committed_files(spark: SparkSession, table: str) -> DataFrame:
    """Distinct source files already loaded into the table."""
    return manifest(spark, table).select("source_file").distinct()


def read_packets(spark: SparkSession, table: str) -> DataFrame:
    """The table's current rows: for each source file, the rows of its latest committed batch."""
    m = manifest(spark, table)
    batches = [r["batch"] for r in m.select("batch").distinct().collect()]
    if not batches:
        return None
    rows = spark.read.parquet(table).filter(F.col("batch").isin(batches))
    latest = m.groupBy("source_file").agg(F.max("batch").alias("batch"))
    superseded = m.join(latest, ["source_file", "batch"], "left_anti")
    return rows.join(superseded, ["source_file", "batch"], "left_anti").drop("batch")


def write_packets(spark: SparkSession, rows: DataFrame, table: str, files: DataFrame | None = None) -> str:
    """Append ``rows`` as one new batch and commit it for ``files`` (default: the rows' source files).

    Batch names sort in commit order (a zero-padded time stamp plus a
    random suffix). ``files`` lets a load commit files that produced no
    rows, so that they too count as loaded.
    """
    import time

    batch = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(table, f"batch={batch}")
    rows.write.mode("errorifexists").partitionBy("capture_direction").parquet(path)
    # The written names, not those of ``rows``, which would have to be computed again.
    covered = files if files is not None else spark.read.schema(rows.schema).parquet(path)
    (covered.select("source_file").distinct().withColumn("batch", F.lit(batch))
     .write.mode("errorifexists").parquet(os.path.join(_manifest_path(table), f"batch={batch}")))
    return batch


def max_id(spark: SparkSession, table: str) -> int:
    """Largest ``id`` in the table's current rows, or -1 when it has none."""
    rows = read_packets(spark, table)
    if rows is None:
        return -1
    value = rows.agg(F.max("id")).first()[0]
    return -1 if value is None else int(value)


# ---------------------------------------------------------------- versioned tables

def _new_folder(slot: str) -> str:
    import time

    return f"{slot}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(spark: SparkSession, df: DataFrame, table: str, slot: str = "current") -> str:
    """Write ``df`` as a new version of ``slot`` in ``table`` without touching earlier data.

    The rows go to a fresh folder; then one commit row ``(slot, folder)`` is
    appended. Readers take, per slot, the latest committed folder, so a
    rewrite replaces a slot's rows and an interrupted write is never seen.
    """
    folder = _new_folder(slot)
    df.write.mode("errorifexists").parquet(os.path.join(table, f"version={folder}"))
    (spark.createDataFrame([(slot, folder)], "slot string, folder string")
     .write.mode("errorifexists").parquet(os.path.join(table, "_commits", f"c={folder}")))
    return folder


def read_versions(spark: SparkSession, table: str) -> DataFrame | None:
    """Union of the latest committed version of every slot of ``table`` (None when nothing is committed)."""
    commits = os.path.join(table, "_commits")
    if not path_exists(spark, commits):
        return None
    latest = spark.read.parquet(commits).groupBy("slot").agg(F.max("folder").alias("folder")).collect()
    if not latest:
        return None
    return spark.read.parquet(*[os.path.join(table, f"version={r['folder']}") for r in latest])
