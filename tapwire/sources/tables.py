"""Read the stored and raw tables of one data folder.

A data folder holds one Parquet table per name (``store_packets.parquet``,
``summary_lines.parquet``, ...). Every reader takes the folder as an argument;
nothing here names a fixed location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ["store_switches", "store_ports", "store_links", "store_hosts", "store_packets"]
RAW_TABLES = ["topology_docs", "summary_lines", "capture_blobs"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, as a lazily scanned Parquet DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class Store:
    """The five stored tables of a folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def switches(self) -> DataFrame:
        return read_table(self.spark, self.folder, "store_switches")

    @property
    def ports(self) -> DataFrame:
        return read_table(self.spark, self.folder, "store_ports")

    @property
    def links(self) -> DataFrame:
        return read_table(self.spark, self.folder, "store_links")

    @property
    def hosts(self) -> DataFrame:
        return read_table(self.spark, self.folder, "store_hosts")

    @property
    def packets(self) -> DataFrame:
        return read_table(self.spark, self.folder, "store_packets")
