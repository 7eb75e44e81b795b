"""What captured traffic tells about the hosts: their addresses, their switch ports and their round-trip times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwire.operators.captures import attributed_decode
from tapwire.operators.topology import topology_hosts, topology_links, topology_ports
from tapwire.operators.traffic import run_of

_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"\A{_BYTE}(\.{_BYTE}){{3}}\z"


def host_ports(docs: DataFrame) -> DataFrame:
    """Each host's links to switches: ``name, link_id, port_id``."""
    links = topology_links(docs).filter(F.col("link_type") != "switch-switch")
    return links.select(F.when(F.col("link_type") == "host-switch", F.col("node1")).otherwise(F.col("node2")).alias("name"),
                        F.col("id").alias("link_id"), F.col("port1_id").alias("port_id"))


def host_addresses(packets: DataFrame, docs: DataFrame) -> DataFrame:
    """The hosts table completed from traffic: ``id, name, mac_address, ip_address, location, packets, addresses``.

    A host's address is the IPv4 source address of most rows that enter the
    network at its port (the smaller string among equals); ``packets`` counts
    these rows, ``addresses`` the different ones seen. ``location`` names the
    switch port of its first link. Silent hosts have no address, unlinked
    ones no location.
    """
    attached = host_ports(docs)
    names = topology_ports(docs).select(F.col("id").alias("port_id"),
                                        F.concat("switch_name", F.lit("-eth"), F.col("port_number")).alias("location"))
    places = attached.join(names, "port_id").groupBy("name").agg(F.min_by("location", "link_id").alias("location"))
    sent = (packets.filter((F.col("capture_direction") == "in") & F.col("src_ip").rlike(IPV4))
            .groupBy(F.col("dst_port_id").alias("port_id"), "src_ip").agg(F.count(F.lit(1)).alias("n")))
    per_address = sent.join(attached, "port_id").groupBy("name", "src_ip").agg(F.sum("n").alias("n"))
    seen = per_address.groupBy("name").agg(F.min(F.struct((-F.col("n")).alias("less"), "src_ip")).alias("top"),
                                           F.count(F.lit(1)).alias("addresses"))
    return (topology_hosts(docs).select("id", "name", "mac_address").join(places, "name", "left").join(seen, "name", "left")
            .select("id", "name", "mac_address", F.col("top.src_ip").alias("ip_address"), "location",
                    F.coalesce(-F.col("top.less"), F.lit(0)).alias("packets"),
                    F.coalesce("addresses", F.lit(0)).alias("addresses")))


def tcp_round_trip(blobs: DataFrame, docs: DataFrame) -> DataFrame:
    """Round-trip times per TCP flow in microseconds, seen from the port of the host that sends.

    A sample is the time from a data segment entering the network to the first
    packet that leaves towards the sender and acknowledges exactly its end.
    Segments sent more than once, and those never acknowledged so, count in
    ``segments`` only.
    """
    flow = ["src_ip", "dst_ip", "src_l4_port", "dst_l4_port"]
    # One row per host link of the topology document.
    ports = F.broadcast(host_ports(docs).select("port_id").distinct())
    rows = (attributed_decode(blobs, docs).filter(F.col("protocol") == "TCP").join(ports, "port_id", "left_semi")
            .withColumns({"run": run_of(F.col("source_file")), "t": F.unix_micros("event_time")}))
    where = ["run", "port_id", *flow]
    segments = (rows.filter((F.col("capture_direction") == "in") & (F.col("payload_length") > 0) & F.col("seq").isNotNull())
                .groupBy(*where, "seq").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("sent"),
                                            F.min((F.col("seq") + F.col("payload_length")) % (1 << 32)).alias("ack")))
    acks = rows.filter((F.col("capture_direction") == "out") & F.col("ack").isNotNull()).select(
        "run", "port_id", F.col("dst_ip").alias("src_ip"), F.col("src_ip").alias("dst_ip"),
        F.col("dst_l4_port").alias("src_l4_port"), F.col("src_l4_port").alias("dst_l4_port"), "ack", "t")
    # A long download repeats one acknowledgement number; grouping without it lets Spark split such a number over tasks.
    samples = (segments.filter("n = 1").join(acks, [*where, "ack"]).filter("t >= sent")
               .groupBy(*where, "seq").agg(F.min(F.col("t") - F.col("sent")).alias("rtt")))
    both = segments.select(*flow, "n", F.lit(None).cast("bigint").alias("rtt")).unionByName(samples.select(*flow, F.lit(0).cast("bigint").alias("n"), "rtt"))
    return both.groupBy(*flow).agg(F.sum("n").alias("segments"), F.count("rtt").alias("samples"), F.min("rtt").alias("min_rtt_us"),
                                   F.avg("rtt").alias("mean_rtt_us"), F.max("rtt").alias("max_rtt_us"))
