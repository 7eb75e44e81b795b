"""Read the network topology document (the JSON network file).

The document stores ``topology.links`` as a list of ``[node, node]`` or
``[node, node, {"bw": Mbit/s}]`` entries and ``topology.switches`` as an object
keyed by switch name. Every other key is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwire.schemas import TOPOLOGY_BODY


def current_document(docs: DataFrame) -> DataFrame:
    """The most recently modified topology document of a ``topology_docs`` table."""
    return docs.orderBy(F.col("modified_at").desc(), F.col("path")).limit(1)


def parse_body(body: Column) -> Column:
    """Parse the JSON text into ``struct<topology: struct<links, switches>>``.

    A link's optional third element (the ``{"bw": n}`` object) arrives as its
    JSON text, and the ``switches`` map keeps the key order of the file.
    """
    return F.from_json(body, TOPOLOGY_BODY)


def topology_scan(docs: DataFrame) -> DataFrame:
    """One row per link of the document, in file order.

    Columns: ``link_pos`` (0-based), ``node1``, ``node2`` and ``bw`` (the
    integer under ``bw`` of the optional third element, else NULL). A missing
    ``links`` key gives no rows.
    """
    doc = current_document(docs).select(parse_body(F.col("body")).alias("doc"))
    links = doc.select(F.posexplode(F.col("doc.topology.links")).alias("link_pos", "link"))
    return links.select(
        F.col("link_pos").cast("int").alias("link_pos"),
        F.get(F.col("link"), 0).alias("node1"),
        F.get(F.col("link"), 1).alias("node2"),
        F.get_json_object(F.get(F.col("link"), 2), "$.bw").try_cast("int").alias("bw"),
    )


def declared_switches(docs: DataFrame) -> DataFrame:
    """Keys of ``topology.switches`` with their 0-based position in the file."""
    doc = current_document(docs).select(parse_body(F.col("body")).alias("doc"))
    return doc.select(
        F.posexplode(F.map_keys(F.col("doc.topology.switches"))).alias("pos", "name")
    )
