"""Duplicate loads are removed without moving the packets of files that were loaded once."""

import pytest

from helpers import LAB_TOPOLOGY, docs_frame, packets_frame, store_dims
from tapwire.plans import loads as LO
from test_parsing import lines_frame

FLOW = dict(src_ip="10.0.0.1", dst_ip="10.0.0.2", src_l4_port=40000, dst_l4_port=5001, protocol="TCP", tcp_flags="[SYN]", payload_length=10,
            seq=1, timestamp_seconds=0.5, total_length=64, capture_direction="out", src_port_id=1)


def loads(spark):
    """Made-up loads: a file loaded twice, one with far, negative and neighbouring numbers once."""
    twice = [dict(FLOW, id=i, packet_number=n, source_file="a.txt") for i, n in enumerate([1, 2, 64, 1, 2, 64, 3], 10)]
    once = [dict(FLOW, id=i, packet_number=n, source_file="b.txt") for i, n in enumerate([1, 63, 64, 65, 128, -1, -64, 1 << 40], 30)]
    return packets_frame(spark, twice + once)


def made_up_loads(spark, *loads):
    """Each load: its file, its first id and its packet numbers."""
    return packets_frame(spark, [dict(FLOW, id=i, packet_number=n, source_file=f) for f, first, numbers in loads for i, n in enumerate(numbers, first)])


def test_resumed_load_matches_files_by_name_only(spark):
    """No packets are moved to find the files that a load replaces."""
    switches, ports, _, hosts = store_dims(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = LO.load_resume(loads(spark), lines_frame(spark), docs_frame(spark, LAB_TOPOLOGY), ports, switches, hosts)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    matches = [line for line in plan.splitlines() if "Join [source_file#" in line and "], [source_file#" in line and ", n#" not in line]
    assert matches and all("BroadcastHashJoin" in line for line in matches)
