"""Traffic analytics over stored packets: ports, links, flows and payloads.

Every operator aggregates packets down to one row per port, port pair or
flow *before* joining the small dimension tables, so the only wide work is
a partially aggregated (map-side combined) hash aggregate over the packets.
Dimension tables are joined without hints: Spark broadcasts them when their
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked
at run time by adaptive execution) and falls back to a sort-merge join when
they are not.

The ``*_SQL`` constants state each result in DuckDB SQL over the same
tables, registered as views under their table names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwire.functions.numeric import ratio_half_up, round_half_even, safe_ratio
from tapwire.schemas import FLOW_KEY, PACKET_COLUMNS

HOST = "10.0.0.1"


def port_names(ports: DataFrame, switches: DataFrame) -> DataFrame:
    """``port_id, switch_name, port_number`` for every stored port (switch name NULL if missing)."""
    sw = switches.select(F.col("id").alias("switch_id"), F.col("name").alias("switch_name"))
    return (ports.select(F.col("id").alias("port_id"), "switch_id", "port_number")
            .join(sw, "switch_id", "left")
            .select("port_id", "switch_name", "port_number"))


def capture_port(packets: DataFrame) -> F.Column:
    """The switch port a row was captured at: ``src_port_id`` if set, else ``dst_port_id``."""
    return F.coalesce(F.col("src_port_id"), F.col("dst_port_id"))


# ---------------------------------------------------------------- ports

def packets_per_port(packets: DataFrame, ports: DataFrame, switches: DataFrame) -> DataFrame:
    """Outbound packet count and share of all outbound rows per switch port.

    ``percent_of_total`` is ``count * 100 / total`` rounded half away from
    zero to 2 places; ``total`` counts every outbound row, including rows
    whose port or switch is missing.
    """
    per_port = (packets.filter(F.col("capture_direction") == "out")
                .groupBy("src_port_id").agg(F.count(F.lit(1)).alias("packet_count")))
    # One row per port (NULL port included): the total is a window over this small aggregate,
    # so the packets are scanned once.
    with_total = per_port.withColumn("total", F.sum("packet_count").over(Window.partitionBy()))
    named = with_total.join(
        ports.select(F.col("id").alias("src_port_id"), "switch_id", "port_number"), "src_port_id"
    ).join(switches.select(F.col("id").alias("switch_id"), F.col("name").alias("switch_name")), "switch_id")
    return (named.select("switch_name", "port_number", "packet_count",
                         ratio_half_up(F.col("packet_count") * 100, F.col("total"), 2).alias("percent_of_total"))
            .orderBy(F.desc("percent_of_total"), "switch_name", "port_number"))


PACKETS_PER_PORT_SQL = """
WITH out_rows AS (SELECT src_port_id FROM store_packets WHERE capture_direction = 'out'),
total AS (SELECT count(*) AS n FROM out_rows)
SELECT s.name AS switch_name, p.port_number, count(*) AS packet_count,
       ((count(*) * 20000 + (SELECT n FROM total)) // (2 * (SELECT n FROM total))) / 100.0 AS percent_of_total
FROM out_rows o JOIN store_ports p ON o.src_port_id = p.id JOIN store_switches s ON p.switch_id = s.id
GROUP BY s.name, p.port_number
ORDER BY percent_of_total DESC, switch_name, port_number
"""


def port_traffic(packets: DataFrame, ports: DataFrame, switches: DataFrame) -> DataFrame:
    """Packets, bytes, payload bytes and distinct flows per capture port and direction."""
    rows = packets.withColumn("port_id", capture_port(packets))
    has_ports = F.col("src_l4_port").isNotNull() & F.col("dst_l4_port").isNotNull()
    flow = F.when(has_ports, F.struct(*FLOW_KEY))
    agg = rows.groupBy("port_id", "capture_direction").agg(
        F.count(F.lit(1)).alias("packets"),
        F.coalesce(F.sum("total_length"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("payload_length"), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.count_distinct(flow).alias("flows"),
    )
    return (agg.join(port_names(ports, switches), "port_id", "left")
            .select("port_id", "capture_direction", "switch_name", "port_number",
                    "packets", "bytes", "payload_bytes", "flows"))


PORT_TRAFFIC_SQL = """
WITH r AS (SELECT *, coalesce(src_port_id, dst_port_id) AS port_id FROM store_packets),
a AS (
  SELECT port_id, capture_direction, count(*) AS packets,
         CAST(coalesce(sum(total_length), 0) AS BIGINT) AS bytes,
         CAST(coalesce(sum(payload_length), 0) AS BIGINT) AS payload_bytes,
         count(DISTINCT CASE WHEN src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL
               THEN (src_ip, dst_ip, src_l4_port, dst_l4_port, protocol) END) AS flows
  FROM r GROUP BY port_id, capture_direction)
SELECT a.port_id, a.capture_direction, s.name AS switch_name, p.port_number,
       a.packets, a.bytes, a.payload_bytes, a.flows
FROM a LEFT JOIN store_ports p ON a.port_id = p.id LEFT JOIN store_switches s ON p.switch_id = s.id
"""


def protocol_mix(packets: DataFrame, ports: DataFrame, switches: DataFrame) -> DataFrame:
    """Packets, bytes and share of each protocol per switch (NULL switch for unknown ports)."""
    per_port = (packets.withColumn("port_id", capture_port(packets))
                .groupBy("port_id", "protocol")
                .agg(F.count(F.lit(1)).alias("packets"), F.sum("total_length").alias("bytes")))
    named = per_port.join(port_names(ports, switches).select("port_id", "switch_name"), "port_id", "left")
    per_switch = named.groupBy("switch_name", "protocol").agg(
        F.sum("packets").alias("packets"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    switch_packets = F.sum("packets").over(Window.partitionBy("switch_name"))
    return per_switch.select("switch_name", "protocol", "packets", "bytes",
                             ratio_half_up(F.col("packets"), switch_packets, 4).alias("share"))


PROTOCOL_MIX_SQL = """
WITH r AS (
  SELECT s.name AS switch_name, k.protocol, k.total_length
  FROM store_packets k
  LEFT JOIN store_ports p ON coalesce(k.src_port_id, k.dst_port_id) = p.id
  LEFT JOIN store_switches s ON p.switch_id = s.id),
a AS (SELECT switch_name, protocol, count(*) AS packets,
             CAST(coalesce(sum(total_length), 0) AS BIGINT) AS bytes
      FROM r GROUP BY switch_name, protocol)
SELECT switch_name, protocol, packets, bytes,
       round(packets / sum(packets) OVER (PARTITION BY switch_name), 4) AS share
FROM a
"""


# ---------------------------------------------------------------- links

def _link_endpoints(links: DataFrame, ports: DataFrame, switches: DataFrame) -> DataFrame:
    names = port_names(ports, switches)
    e1 = names.select(F.col("port_id").alias("port1_id"), F.col("switch_name").alias("endpoint1"))
    e2 = names.select(F.col("port_id").alias("port2_id"), F.col("switch_name").alias("endpoint2"))
    return (links.select(F.col("id").alias("link_id"), "port1_id", "port2_id", "link_type")
            .join(e1, "port1_id", "left").join(e2, "port2_id", "left"))


def _rates(df: DataFrame) -> DataFrame:
    span = F.col("last_ts") - F.col("first_ts")
    bps = F.when(span != 0, F.col("total_bytes") / span)
    kbps = F.when(span != 0, F.col("total_bytes") * 8 / span / 1000)
    return (df.withColumn("bytes_per_second", round_half_even(bps, 2))
              .withColumn("kilobits_per_second", round_half_even(kbps, 2)))


def _port_pair_load(packets: DataFrame) -> DataFrame:
    """Packets with a length reduced to one row per (src_port_id, dst_port_id)."""
    return (packets.filter(F.col("total_length").isNotNull())
            .groupBy("src_port_id", "dst_port_id")
            .agg(F.sum("total_length").alias("bytes"),
                 F.min("timestamp_seconds").alias("t0"), F.max("timestamp_seconds").alias("t1")))


def _match_or(load: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of ``load`` matched to links by ``src_port_id = port1_id OR dst_port_id = port2_id``.

    Each port-pair row is expanded to its two candidate keys (``src`` port,
    ``dst`` port) and equi-joined with the links' keys (``port1_id`` as
    ``src``, ``port2_id`` as ``dst``); a pair meeting both conditions of one
    link is then counted once. Both sides are small aggregates.
    """
    keyed = load.select("*", F.explode(F.array(
        F.struct(F.lit("src").alias("role"), F.col("src_port_id").alias("port")),
        F.struct(F.lit("dst").alias("role"), F.col("dst_port_id").alias("port")))).alias("k"))
    link_keys = (links.select("link_id", F.lit("src").alias("role"), F.col("port1_id").alias("port"))
                 .unionByName(links.select("link_id", F.lit("dst").alias("role"), F.col("port2_id").alias("port"))))
    matched = keyed.join(link_keys, (keyed["k.role"] == link_keys["role"]) & (keyed["k.port"] == link_keys["port"]))
    per_pair = (matched.groupBy("link_id", "src_port_id", "dst_port_id")
                .agg(F.first("bytes").alias("bytes"), F.first("t0").alias("t0"), F.first("t1").alias("t1")))
    return per_pair.groupBy("link_id").agg(
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))


THROUGHPUT_COLUMNS = ["link_id", "endpoint1", "endpoint2", "link_type", "total_bytes",
                      "first_ts", "last_ts", "bytes_per_second", "kilobits_per_second"]


def link_throughput(packets: DataFrame, links: DataFrame, ports: DataFrame,
                    switches: DataFrame) -> DataFrame:
    """Bytes, time span and mean rate per stored link.

    A packet row belongs to every link with ``src_port_id = port1_id`` or
    ``dst_port_id = port2_id``; a switch-switch link therefore counts its
    forward traffic twice (out at one end, in at the other) and its reverse
    traffic not at all, and a host link names its switch twice.
    """
    ends = _link_endpoints(links, ports, switches)
    totals = _match_or(_port_pair_load(packets),
                       links.select(F.col("id").alias("link_id"), "port1_id", "port2_id"))
    out = _rates(totals.join(ends.drop("port1_id", "port2_id"), "link_id"))
    return out.select(*THROUGHPUT_COLUMNS).orderBy(
        F.desc_nulls_last("kilobits_per_second"), "link_id")


LINK_THROUGHPUT_SQL = """
WITH m AS (
  SELECT l.id AS link_id, l.port1_id, l.port2_id, l.link_type,
         CAST(sum(k.total_length) AS BIGINT) AS total_bytes,
         min(k.timestamp_seconds) AS first_ts, max(k.timestamp_seconds) AS last_ts
  FROM store_packets k JOIN store_links l
    ON k.src_port_id = l.port1_id OR k.dst_port_id = l.port2_id
  WHERE k.total_length IS NOT NULL
  GROUP BY l.id, l.port1_id, l.port2_id, l.link_type)
SELECT m.link_id, s1.name AS endpoint1, s2.name AS endpoint2, m.link_type, m.total_bytes,
       m.first_ts, m.last_ts,
       CASE WHEN m.last_ts - m.first_ts <> 0
            THEN round_even(m.total_bytes / (m.last_ts - m.first_ts) * 100, 0) / 100 END AS bytes_per_second,
       CASE WHEN m.last_ts - m.first_ts <> 0
            THEN round_even(m.total_bytes * 8 / (m.last_ts - m.first_ts) / 1000 * 100, 0) / 100 END
            AS kilobits_per_second
FROM m
LEFT JOIN store_ports p1 ON m.port1_id = p1.id LEFT JOIN store_switches s1 ON p1.switch_id = s1.id
LEFT JOIN store_ports p2 ON m.port2_id = p2.id LEFT JOIN store_switches s2 ON p2.switch_id = s2.id
ORDER BY kilobits_per_second DESC NULLS LAST, link_id
"""


def directional_port_load(packets: DataFrame) -> DataFrame:
    """Packets with a length reduced to one row per (capture_direction, port_id).

    ``port_id`` is ``src_port_id`` for ``out`` rows and ``dst_port_id`` for ``in`` rows.
    """
    port = F.when(F.col("capture_direction") == "out", F.col("src_port_id")) \
            .when(F.col("capture_direction") == "in", F.col("dst_port_id"))
    return (packets.filter(F.col("total_length").isNotNull())
            .withColumn("port_id", port)
            .groupBy("capture_direction", "port_id")
            .agg(F.sum("total_length").alias("bytes"),
                 F.min("timestamp_seconds").alias("t0"), F.max("timestamp_seconds").alias("t1")))


def link_directions(links: DataFrame) -> DataFrame:
    """Each link expanded to ``(link_id, direction, port_id, capture_direction)`` keys.

    switch-switch: forward = out at port1, reverse = out at port2.
    host-switch: forward = in at the port (sent by the host), reverse = out.
    switch-host: forward = out at the port, reverse = in.
    """
    t = F.col("link_type")
    spec = F.when(t == "switch-switch", F.array(
        F.struct(F.lit("forward").alias("direction"), F.col("port1_id").alias("port_id"), F.lit("out").alias("capture_direction")),
        F.struct(F.lit("reverse").alias("direction"), F.col("port2_id").alias("port_id"), F.lit("out").alias("capture_direction")),
    )).when(t == "host-switch", F.array(
        F.struct(F.lit("forward").alias("direction"), F.col("port1_id").alias("port_id"), F.lit("in").alias("capture_direction")),
        F.struct(F.lit("reverse").alias("direction"), F.col("port1_id").alias("port_id"), F.lit("out").alias("capture_direction")),
    )).when(t == "switch-host", F.array(
        F.struct(F.lit("forward").alias("direction"), F.col("port1_id").alias("port_id"), F.lit("out").alias("capture_direction")),
        F.struct(F.lit("reverse").alias("direction"), F.col("port1_id").alias("port_id"), F.lit("in").alias("capture_direction")),
    ))
    return (links.select(F.col("id").alias("link_id"), F.explode(spec).alias("k"))
            .select("link_id", "k.direction", "k.port_id", "k.capture_direction"))


def link_throughput_directional(packets: DataFrame, links: DataFrame, ports: DataFrame,
                                switches: DataFrame) -> DataFrame:
    """Bytes and rates per link and direction, each packet counted once per direction."""
    keys = link_directions(links)
    load = directional_port_load(packets)
    per = (keys.join(load, ["port_id", "capture_direction"])
           .groupBy("link_id", "direction")
           .agg(F.sum("bytes").cast("bigint").alias("total_bytes"),
                F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts")))
    ends = _link_endpoints(links, ports, switches).drop("port1_id", "port2_id")
    out = _rates(per.join(ends, "link_id"))
    return out.select("link_id", "direction", "endpoint1", "endpoint2", "link_type", "total_bytes",
                      "first_ts", "last_ts", "bytes_per_second", "kilobits_per_second")


LINK_THROUGHPUT_DIRECTIONAL_SQL = """
WITH keys AS (
  SELECT id AS link_id, 'forward' AS direction, port1_id AS port_id,
         CASE WHEN link_type = 'host-switch' THEN 'in' ELSE 'out' END AS cap
  FROM store_links WHERE link_type IN ('switch-switch', 'host-switch', 'switch-host')
  UNION ALL
  SELECT id, 'reverse', CASE WHEN link_type = 'switch-switch' THEN port2_id ELSE port1_id END,
         CASE WHEN link_type = 'switch-host' THEN 'in' ELSE 'out' END
  FROM store_links WHERE link_type IN ('switch-switch', 'host-switch', 'switch-host')),
m AS (
  SELECT k.link_id, k.direction, CAST(sum(p.total_length) AS BIGINT) AS total_bytes,
         min(p.timestamp_seconds) AS first_ts, max(p.timestamp_seconds) AS last_ts
  FROM keys k JOIN store_packets p
    ON p.capture_direction = k.cap
   AND k.port_id = CASE WHEN p.capture_direction = 'out' THEN p.src_port_id
                        WHEN p.capture_direction = 'in' THEN p.dst_port_id END
  WHERE p.total_length IS NOT NULL
  GROUP BY k.link_id, k.direction)
SELECT m.link_id, m.direction, s1.name AS endpoint1, s2.name AS endpoint2, l.link_type,
       m.total_bytes, m.first_ts, m.last_ts,
       CASE WHEN m.last_ts - m.first_ts <> 0
            THEN round_even(m.total_bytes / (m.last_ts - m.first_ts) * 100, 0) / 100 END AS bytes_per_second,
       CASE WHEN m.last_ts - m.first_ts <> 0
            THEN round_even(m.total_bytes * 8 / (m.last_ts - m.first_ts) / 1000 * 100, 0) / 100 END
            AS kilobits_per_second
FROM m JOIN store_links l ON m.link_id = l.id
LEFT JOIN store_ports p1 ON l.port1_id = p1.id LEFT JOIN store_switches s1 ON p1.switch_id = s1.id
LEFT JOIN store_ports p2 ON l.port2_id = p2.id LEFT JOIN store_switches s2 ON p2.switch_id = s2.id
"""


def link_throughput_named(packets: DataFrame, topo_links: DataFrame) -> DataFrame:
    """Link throughput over the topology's own links, named by their end nodes."""
    links = topo_links.select(F.col("id").alias("link_id"), "port1_id", "port2_id", "link_type",
                              F.col("node1").alias("endpoint1"), F.col("node2").alias("endpoint2"))
    totals = _match_or(_port_pair_load(packets), links.select("link_id", "port1_id", "port2_id"))
    out = _rates(totals.join(links.drop("port1_id", "port2_id"), "link_id"))
    return out.select(*THROUGHPUT_COLUMNS).orderBy(F.desc_nulls_last("kilobits_per_second"), "link_id")


def _named_sql() -> str:
    from tapwire.operators.topology import TOPOLOGY_LINKS_SQL
    links = TOPOLOGY_LINKS_SQL.strip()
    head, select = links.split("\nSELECT ", 1)
    return (head + ",\ntl AS (SELECT " + select + """),
m AS (
  SELECT l.id AS link_id, l.node1, l.node2, l.link_type, CAST(sum(k.total_length) AS BIGINT) AS total_bytes,
         min(k.timestamp_seconds) AS first_ts, max(k.timestamp_seconds) AS last_ts
  FROM store_packets k JOIN tl l ON k.src_port_id = l.port1_id OR k.dst_port_id = l.port2_id
  WHERE k.total_length IS NOT NULL GROUP BY ALL)
SELECT link_id, node1 AS endpoint1, node2 AS endpoint2, link_type, total_bytes, first_ts, last_ts,
       CASE WHEN last_ts - first_ts <> 0 THEN round_even(total_bytes / (last_ts - first_ts) * 100, 0) / 100 END
         AS bytes_per_second,
       CASE WHEN last_ts - first_ts <> 0 THEN round_even(total_bytes * 8 / (last_ts - first_ts) / 1000 * 100, 0) / 100 END
         AS kilobits_per_second
FROM m ORDER BY kilobits_per_second DESC NULLS LAST, link_id""")


LINK_THROUGHPUT_NAMED_SQL = _named_sql()


# ---------------------------------------------------------------- flows

def _flow_rows(packets: DataFrame, src_ip: str | None) -> DataFrame:
    rows = packets.filter(F.col("src_l4_port").isNotNull() & F.col("dst_l4_port").isNotNull()
                          & F.col("total_length").isNotNull())
    if src_ip is not None:
        rows = rows.filter(F.col("src_ip") == src_ip)
    return rows


def distinct_flows(packets: DataFrame, src_ip: str | None = HOST, per_port: bool = False) -> DataFrame:
    """Packets and bytes per 5-tuple flow, for one sender (``src_ip``) or all (``None``).

    Every observation counts: a packet seen at six ports counts six times.
    ``per_port=True`` adds the capture port and direction to the key.
    """
    rows = _flow_rows(packets, src_ip)
    key = list(FLOW_KEY)
    if per_port:
        rows = rows.withColumn("port_id", capture_port(rows))
        key += ["port_id", "capture_direction"]
    return (rows.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("packet_count"),
                 F.sum("total_length").cast("bigint").alias("total_bytes"))
            .orderBy(F.desc("total_bytes"), *key))


DISTINCT_FLOWS_SQL = """
SELECT src_ip, dst_ip, src_l4_port, dst_l4_port, protocol, count(*) AS packet_count,
       CAST(sum(total_length) AS BIGINT) AS total_bytes
FROM store_packets
WHERE src_ip = '10.0.0.1' AND src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL
  AND total_length IS NOT NULL
GROUP BY src_ip, dst_ip, src_l4_port, dst_l4_port, protocol
ORDER BY total_bytes DESC
"""

DISTINCT_FLOWS_ALL_SQL = """
SELECT src_ip, dst_ip, src_l4_port, dst_l4_port, protocol, count(*) AS packet_count,
       CAST(sum(total_length) AS BIGINT) AS total_bytes
FROM store_packets
WHERE src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL AND total_length IS NOT NULL
GROUP BY src_ip, dst_ip, src_l4_port, dst_l4_port, protocol
ORDER BY total_bytes DESC
"""

DISTINCT_FLOWS_PER_PORT_SQL = """
SELECT src_ip, dst_ip, src_l4_port, dst_l4_port, protocol,
       coalesce(src_port_id, dst_port_id) AS port_id, capture_direction,
       count(*) AS packet_count, CAST(sum(total_length) AS BIGINT) AS total_bytes
FROM store_packets
WHERE src_ip = '10.0.0.1' AND src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL
  AND total_length IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------------- payloads

def average_payload(packets: DataFrame) -> DataFrame:
    """Mean payload length per capture direction, rounded half away from zero to 4 places.

    NULL payloads are left out; zero-length payloads (bare ACKs) count.
    """
    rows = packets.filter(F.col("payload_length").isNotNull())
    return (rows.groupBy("capture_direction")
            .agg(F.sum("payload_length").alias("s"), F.count(F.lit(1)).alias("n"))
            .select("capture_direction", ratio_half_up(F.col("s"), F.col("n"), 4).alias("avg_payload_length")))


AVERAGE_PAYLOAD_SQL = """
SELECT capture_direction, round(avg(payload_length), 4) AS avg_payload_length
FROM store_packets WHERE payload_length IS NOT NULL
GROUP BY capture_direction
"""


def payload_histogram(packets: DataFrame, width: int = 100) -> DataFrame:
    """Rows per capture direction and payload bucket of ``width`` bytes (``bucket_start``)."""
    rows = packets.filter(F.col("payload_length").isNotNull())
    bucket = (F.floor(F.col("payload_length") / F.lit(width)) * width).cast("int")
    return (rows.groupBy("capture_direction", bucket.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("packets")))


PAYLOAD_HISTOGRAM_SQL = """
SELECT capture_direction, CAST(floor(payload_length / 100) * 100 AS INTEGER) AS bucket_start,
       count(*) AS packets
FROM store_packets WHERE payload_length IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------------- talkers

def top_talkers(packets: DataFrame, k: int = 10, roles: tuple[str, ...] = ("sent", "received")) -> DataFrame:
    """Top ``k`` addresses by packets sent (``src_ip``) and received (``dst_ip``).

    Ties are broken by address in plain string order. Each role is an
    aggregate of two columns followed by a top-k (``orderBy().limit(k)``),
    which Spark runs as a per-partition top-k and a merge of ``k`` rows per
    partition.
    """
    out = None
    for role in roles:
        col = "src_ip" if role == "sent" else "dst_ip"
        agg = (packets.groupBy(F.col(col).alias("address"))
               .agg(F.count(F.lit(1)).alias("packets"),
                    F.sum("total_length").cast("bigint").alias("bytes")))
        top = agg.orderBy(F.desc("packets"), "address").limit(k).select(F.lit(role).alias("role"), "*")
        out = top if out is None else out.unionByName(top)
    rank = F.row_number().over(Window.partitionBy("role").orderBy(F.desc("packets"), "address"))
    return out.select("role", rank.cast("int").alias("rank"), "address", "packets", "bytes")


TOP_TALKERS_SQL = """
WITH a AS (
  SELECT 'sent' AS role, src_ip AS address, count(*) AS packets, CAST(sum(total_length) AS BIGINT) AS bytes
  FROM store_packets GROUP BY src_ip
  UNION ALL
  SELECT 'received', dst_ip, count(*), CAST(sum(total_length) AS BIGINT) FROM store_packets GROUP BY dst_ip),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY role ORDER BY packets DESC, address) AS INTEGER) AS rank FROM a)
SELECT role, rank, address, packets, bytes FROM r WHERE rank <= 10
"""


def heavy_hitters(packets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sending addresses holding at least ``min_share`` of all rows, with their share.

    The count per address is an exact map-side combined aggregate; only
    addresses over the threshold (at most ``1 / min_share`` of them) leave it.
    """
    per = packets.groupBy(F.col("src_ip").alias("address")).agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n").alias("total"))
    return (per.crossJoin(total)
            .select("address", (F.col("n") / F.col("total")).alias("est_share"))
            .filter(F.col("est_share") >= min_share))


# ---------------------------------------------------------------- browsing

def packet_filter(packets: DataFrame, protocols: list[str] | None = None, address: str | None = None,
                  after_id: int = 0, page: int = 1000, ports: list[int] | None = None,
                  time_from: float | None = None, time_to: float | None = None) -> DataFrame:
    """One page of packets matching protocol, address, L4 port and time filters, in id order.

    Keyset paging: pass the last ``id`` of a page as ``after_id`` to get the
    next. Protocols compare case-insensitively.
    """
    cond = F.col("id") > F.lit(after_id)
    if protocols:
        cond = cond & F.upper(F.col("protocol")).isin([p.upper() for p in protocols])
    if address is not None:
        cond = cond & ((F.col("src_ip") == address) | (F.col("dst_ip") == address))
    if ports:
        cond = cond & (F.col("src_l4_port").isin(ports) | F.col("dst_l4_port").isin(ports))
    if time_from is not None:
        cond = cond & (F.col("timestamp_seconds") >= time_from)
    if time_to is not None:
        cond = cond & (F.col("timestamp_seconds") < time_to)
    return packets.filter(cond).orderBy("id").limit(page).select(*PACKET_COLUMNS)


PACKET_FILTER_SQL = """
SELECT id, packet_number, timestamp_seconds, src_ip, dst_ip, protocol, total_length, tcp_flags, seq, ack,
       window_size, payload_length, mss, sack_perm, tsval, tsecr, window_scale, capture_direction,
       src_port_id, dst_port_id, src_l4_port, dst_l4_port, source_file
FROM store_packets
WHERE upper(protocol) IN ('TCP', 'ICMP') AND (src_ip = '10.0.0.1' OR dst_ip = '10.0.0.1') AND id > 0
ORDER BY id LIMIT 1000
"""


# ---------------------------------------------------------------- runs

def run_of(path_col: F.Column) -> F.Column:
    """The capture run of a path: the text before its first ``/``."""
    return F.substring_index(path_col, "/", 1)


def run_summary(packets: DataFrame) -> DataFrame:
    """Per capture run: files, rows, duplicate rows, TCP / UDP / other rows and the last time."""
    per_key = (packets.groupBy(run_of(F.col("source_file")).alias("run"), "source_file", "packet_number")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("protocol") == "TCP").alias("tcp"),
                    F.count_if(F.col("protocol") == "UDP").alias("udp"),
                    F.max("timestamp_seconds").alias("t")))
    per_file = per_key.groupBy("run", "source_file").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("keys"),
        F.sum("tcp").alias("tcp"), F.sum("udp").alias("udp"), F.max("t").alias("t"))
    return per_file.groupBy("run").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.sum("keys")).cast("bigint").alias("duplicate_rows"),
        F.sum("tcp").cast("bigint").alias("tcp_rows"),
        F.sum("udp").cast("bigint").alias("udp_rows"),
        (F.sum("n") - F.sum("tcp") - F.sum("udp")).cast("bigint").alias("other_rows"),
        F.max("t").alias("last_ts"))


RUN_SUMMARY_SQL = """
SELECT split_part(source_file, '/', 1) AS run, count(DISTINCT source_file) AS files, count(*) AS rows,
       count(*) - count(DISTINCT (source_file, packet_number)) AS duplicate_rows,
       count(*) FILTER (WHERE protocol = 'TCP') AS tcp_rows,
       count(*) FILTER (WHERE protocol = 'UDP') AS udp_rows,
       count(*) FILTER (WHERE protocol IS DISTINCT FROM 'TCP' AND protocol IS DISTINCT FROM 'UDP') AS other_rows,
       max(timestamp_seconds) AS last_ts
FROM store_packets GROUP BY 1
"""
