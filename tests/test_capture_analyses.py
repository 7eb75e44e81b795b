"""Analyses of capture files, worked out by hand for a few made-up packets between two hosts."""

from datetime import datetime, timezone

import pytest

from helpers import LAB_TOPOLOGY, docs_frame, packets_frame
from tapwire.operators import hosts

H1, H2 = (10, 0, 0, 1), (10, 0, 0, 2)
BLOBS = "path string, modification_time timestamp, length bigint, content binary"
LINES = "source_file string, file_modified timestamp, line_no bigint, value string"
WHEN = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def docs(spark):
    return docs_frame(spark, LAB_TOPOLOGY)


def test_host_addresses_come_from_traffic_at_the_hosts_port(spark, docs):
    sent = [(1, "10.0.0.9"), (1, "10.0.0.1"), (1, "10.0.0.1"), (1, "10.0.0.9"), (1, "fe80::1"), (1, "10.0.0.256"), (3, "10.0.0.7")]
    packets = packets_frame(spark, [{"capture_direction": "in", "dst_port_id": p, "src_ip": ip} for p, ip in sent]
                            + [{"capture_direction": "out", "src_port_id": 1, "src_ip": "10.0.0.2"}] * 5)
    got = {r.name: tuple(r)[2:] for r in hosts.host_addresses(packets, docs).collect()}
    assert got == {"h1": ("00:00:00:00:00:01", "10.0.0.1", "s1-eth1", 2, 2), "h2": ("00:00:00:00:00:02", None, "s4-eth3", 0, 0)}
