"""Where traffic comes from and goes to: busy networks, and traffic between switches."""

from __future__ import annotations

import ipaddress
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tapwire.operators.quality import dedup_packets

#: Bytes of the networks that are looked at, longest first: for addresses of 4 bytes and for those of 16.
PREFIXES = ((4, 16), (3, 8), (2, 6), (1, 4))


def address_bytes(text: str) -> bytes | None:
    """An IPv4 or IPv6 address as 4 or 16 bytes; None for any other text."""
    numbers = text.split(".")
    if len(numbers) == 4 and all(n.isascii() and n.isdigit() and int(n) < 256 for n in numbers):
        return bytes(map(int, numbers))
    try:
        return None if "%" in text else ipaddress.IPv6Address(text).packed
    except ValueError:
        return None


@F.arrow_udf(BinaryType())
def _packed(addresses: pa.Array) -> pa.Array:
    return pa.array([None if a is None else address_bytes(a) for a in addresses.to_pylist()], pa.binary())


@F.arrow_udf(StringType())
def _network(prefixes: pa.Array, sizes: pa.Array) -> pa.Array:
    return pa.array([f"{ipaddress.ip_address(p.ljust(n, bytes(1)))}/{8 * len(p)}" for p, n in zip(prefixes.to_pylist(), sizes.to_pylist())], pa.string())


def talker_networks(packets: DataFrame, least_percent: int = 1) -> DataFrame:
    """Hosts and networks that send or receive at least ``least_percent`` of the traffic: role, network, packets, all_packets, share.

    Longer prefixes come first. What a reported network has doesn't count again
    for the networks around it, so ``packets`` is what makes a network busy
    besides its busy parts; ``all_packets`` is all that it has. Other texts than
    IP addresses, such as MAC addresses, don't count.

    Packets are counted per address once. Each step only adds up the counts of
    the step before, with those of reported networks set to zero.
    """
    roles = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("address")) for role, c in (("sent", "src_ip"), ("received", "dst_ip"))]))
    texts = packets.select(roles.alias("r")).groupBy("r.role", "r.address").agg(F.count("*").alias("packets"))
    hosts = texts.withColumn("prefix", _packed("address")).where("prefix is not null").withColumn("size", F.length("prefix"))
    totals = hosts.groupBy("role").agg(F.sum("packets").alias("total"))
    level = hosts.join(F.broadcast(totals), "role").select("role", "total", "size", "prefix", "packets", F.col("packets").alias("all_packets"))
    found, busy = [], F.col("packets") * 100 >= F.col("total") * least_percent
    for short, long in PREFIXES:
        prefix = F.when(F.col("size") == 4, F.substring("prefix", 1, short)).otherwise(F.substring("prefix", 1, long))
        level = level.groupBy("role", "total", "size", prefix.alias("prefix")).agg(F.sum("packets").alias("packets"), F.sum("all_packets").alias("all_packets"))
        found.append(level.where(busy))
        level = level.withColumn("packets", F.when(busy, 0).otherwise(F.col("packets")))
    return reduce(DataFrame.unionByName, found).select("role", _network("prefix", "size").alias("network"), "packets", "all_packets", (F.col("packets") / F.col("total")).alias("share"))


def traffic_matrix(packets: DataFrame, links: DataFrame, ports: DataFrame, switches: DataFrame) -> DataFrame:
    """Traffic by the switch where it enters the network and the one it is bound for: src_switch, dst_switch, packets, bytes, share.

    A packet counts at the port where its host sends it in. An address is at
    home at the switch where most of its packets enter; dst_switch is NULL for
    addresses that send nothing. Dumps loaded twice count once.
    """
    host_links = links.where("link_type in ('host-switch', 'switch-host')").select(F.explode(F.array("port1_id", "port2_id")).alias("dst_port_id")).distinct()
    entries = (host_links.join(ports.select(F.col("id").alias("dst_port_id"), F.col("switch_id")), "dst_port_id")
               .join(switches.select(F.col("id").alias("switch_id"), F.col("name").alias("src_switch")), "switch_id").select("dst_port_id", "src_switch"))
    rows = dedup_packets(packets, ["capture_direction", "dst_port_id", "src_ip", "dst_ip", "total_length"]).where("capture_direction = 'in'")
    pairs = rows.join(F.broadcast(entries), "dst_port_id").groupBy("src_switch", "src_ip", "dst_ip").agg(
        F.count("*").alias("packets"), F.coalesce(F.sum("total_length"), F.lit(0)).alias("bytes"))
    sent = pairs.groupBy("src_ip", "src_switch").agg(F.sum("packets").alias("packets"))
    homes = sent.groupBy(F.col("src_ip").alias("dst_ip")).agg(F.min(F.struct(-F.col("packets"), "src_switch"))["src_switch"].alias("dst_switch"))
    matrix = pairs.join(homes, "dst_ip", "left").groupBy("src_switch", "dst_switch").agg(F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"))
    # One row per pair of switches, whatever the number of packets.
    return matrix.withColumn("share", F.try_divide(F.col("bytes").cast("double"), F.sum("bytes").over(Window.partitionBy())))


TRAFFIC_MATRIX_SQL = """
WITH entries AS (
  SELECT p.id AS port_id, s.name AS src_switch FROM store_ports p JOIN store_switches s ON s.id = p.switch_id
  WHERE p.id IN (SELECT unnest([port1_id, port2_id]) FROM store_links WHERE link_type IN ('host-switch', 'switch-host'))),
r AS (SELECT e.src_switch, d.src_ip, d.dst_ip, d.total_length FROM entries e JOIN (
        SELECT * FROM store_packets QUALIFY row_number() OVER (PARTITION BY source_file, packet_number ORDER BY id) = 1) d
      ON d.dst_port_id = e.port_id WHERE d.capture_direction = 'in'),
sent AS (SELECT src_ip, src_switch, count(*) AS n FROM r GROUP BY ALL),
homes AS (SELECT src_ip, src_switch FROM sent QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY n DESC, src_switch) = 1),
m AS (SELECT r.src_switch, h.src_switch AS dst_switch, count(*) AS packets, CAST(coalesce(sum(r.total_length), 0) AS BIGINT) AS bytes
      FROM r LEFT JOIN homes h ON h.src_ip = r.dst_ip GROUP BY ALL)
SELECT src_switch, dst_switch, packets, bytes, CASE WHEN sum(bytes) OVER () > 0 THEN bytes / sum(bytes) OVER () END AS share FROM m
"""
