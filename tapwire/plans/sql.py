"""Run a user's SQL over the store's five tables, registered under their plain names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapwire.sources.tables import Store

STORE_VIEWS = ["switches", "ports", "links", "hosts", "packets"]

# How many connections each switch saw refused or broken off, and how many of its captures show one.
RESETS_BY_SWITCH = """
WITH resets AS (
  SELECT coalesce(src_port_id, dst_port_id) AS port_id, source_file
  FROM packets
  WHERE array_contains(split(tcp_flags, '[^A-Z]+'), 'RST')
)
SELECT name AS switch, count(source_file) AS resets, count(DISTINCT source_file) AS captures
FROM switches
LEFT JOIN ports ON ports.switch_id = switches.id
LEFT JOIN resets ON port_id = ports.id
GROUP BY name
"""


def register(spark: SparkSession, store: Store) -> None:
    """Register the five store tables as temporary views ``switches``, ``ports``, ``links``, ``hosts``, ``packets``."""
    for name in STORE_VIEWS:
        getattr(store, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL text (with optional named parameters ``:name``) against the registered views."""
    return spark.sql(text, args=args) if args else spark.sql(text)


def run_sql_file(spark: SparkSession, path: str, args: dict | None = None) -> DataFrame:
    with open(path, encoding="utf-8") as fh:
        return run_sql(spark, fh.read(), args)
