"""Typed schemas of the five-table store and of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

SWITCHES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
])

HOSTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("mac_address", T.StringType()),
    T.StructField("location", T.StringType()),
])

PORTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("switch_id", T.IntegerType()),
    T.StructField("port_number", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

LINKS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("port1_id", T.IntegerType()),
    T.StructField("port2_id", T.IntegerType()),
    T.StructField("link_type", T.StringType()),
    T.StructField("bandwidth", T.IntegerType()),
])

# Column order of a stored packet row; ``source_file`` is the natural-key
# companion of ``packet_number``.
PACKET_COLUMNS = [
    "id", "packet_number", "timestamp_seconds", "src_ip", "dst_ip", "protocol",
    "total_length", "tcp_flags", "seq", "ack", "window_size", "payload_length",
    "mss", "sack_perm", "tsval", "tsecr", "window_scale", "capture_direction",
    "src_port_id", "dst_port_id", "src_l4_port", "dst_l4_port", "source_file",
]

PACKETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("packet_number", T.LongType()),
    T.StructField("timestamp_seconds", T.DoubleType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("total_length", T.IntegerType()),
    T.StructField("tcp_flags", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ack", T.LongType()),
    T.StructField("window_size", T.IntegerType()),
    T.StructField("payload_length", T.IntegerType()),
    T.StructField("mss", T.IntegerType()),
    T.StructField("sack_perm", T.BooleanType()),
    T.StructField("tsval", T.LongType()),
    T.StructField("tsecr", T.LongType()),
    T.StructField("window_scale", T.IntegerType()),
    T.StructField("capture_direction", T.StringType()),
    T.StructField("src_port_id", T.IntegerType()),
    T.StructField("dst_port_id", T.IntegerType()),
    T.StructField("src_l4_port", T.IntegerType()),
    T.StructField("dst_l4_port", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])

# Packets decoded from capture bytes carry absolute and relative clocks.
CAPTURE_PACKET_COLUMNS = [
    "id", "source_file", "packet_number", "event_time", "ts_us",
    "timestamp_seconds", "src_ip", "dst_ip", "protocol", "total_length",
    "tcp_flags", "seq", "ack", "window_size", "payload_length", "mss",
    "sack_perm", "tsval", "tsecr", "window_scale", "capture_direction",
    "src_port_id", "dst_port_id", "src_l4_port", "dst_l4_port",
]

FLOW_KEY = ["src_ip", "dst_ip", "src_l4_port", "dst_l4_port", "protocol"]

TOPOLOGY_BODY = T.StructType([
    T.StructField("topology", T.StructType([
        T.StructField("links", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("switches", T.MapType(T.StringType(), T.StringType())),
    ])),
])
