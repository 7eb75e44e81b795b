"""Read folders of text dumps (one ``.txt`` file per capture) as dump lines.

Files are read with ``binaryFile`` (whole file per row, raw path names) and
split into lines on ``\\n``, ``\\r\\n`` or ``\\r``, the way a text file is read
line by line; bytes that are not UTF-8 become replacement characters;
``line_no`` counts from 1 and a final line break does not add
an empty line. ``source_file`` is the path relative to the folder given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _root_uri(folder: str) -> str:
    if "://" in folder or folder.startswith("file:"):
        return folder.rstrip("/") + "/"
    return "file:" + os.path.abspath(folder).rstrip("/") + "/"


def relative_path(path: F.Column, folder: str) -> F.Column:
    """``path`` relative to ``folder`` (as Spark lists it), unchanged when outside it."""
    root = _root_uri(folder)
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 20)).otherwise(path)


def file_lines(content: F.Column) -> F.Column:
    """The lines of a file's bytes, in order; an empty file has none."""
    text = F.make_valid_utf8(content.cast("string"))
    body = F.regexp_replace(text, r"(\r\n|\r|\n)$", "")
    return F.when(F.length(text) > 0, F.split(body, r"\r\n|\r|\n")).otherwise(F.array().cast("array<string>"))


def dump_lines(files: DataFrame, folder: str) -> DataFrame:
    """Split the rows of a ``binaryFile`` source, batch or stream, into dump lines."""
    return (files.select(relative_path(F.col("path"), folder).alias("source_file"),
                         F.col("modificationTime").alias("file_modified"),
                         F.posexplode(file_lines(F.col("content"))).alias("pos", "value"))
            .select("source_file", "file_modified", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"))


def read_dump_folder(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Dump lines under ``folder``: ``source_file, file_modified, line_no, value``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder))
    return dump_lines(files, folder)
