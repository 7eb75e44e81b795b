"""Small in-test tables in the store's shapes."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from tapwire.schemas import PACKETS

# The two-path lab topology: h1 to h2 over s1-s2-s4 or the slower s1-s3-s4.
LAB_TOPOLOGY = {
    "topology": {
        "hosts": {"h1": {}, "h2": {}},
        "switches": {"s1": {}, "s2": {}, "s3": {}, "s4": {}},
        "links": [["h1", "s1"], ["s1", "s2", {"bw": 4}], ["s2", "s4", {"bw": 4}], ["s1", "s3", {"bw": 4}],
                  ["s3", "s4", {"bw": 2}], ["s4", "h2"]],
    }
}


def docs_frame(spark, body: dict | str):
    text = body if isinstance(body, str) else json.dumps(body)
    return spark.createDataFrame([("topology/test.json", datetime(2026, 3, 1, tzinfo=timezone.utc), text)],
                                 "path string, modified_at timestamp, body string")


def packets_frame(spark, rows: list[dict]):
    names = PACKETS.fieldNames()
    defaults = {"sack_perm": False, "tcp_flags": "", "source_file": "f.txt"}
    data = []
    for i, r in enumerate(rows, 1):
        full = {n: r.get(n, defaults.get(n)) for n in names}
        full["id"] = r.get("id", i)
        full["packet_number"] = r.get("packet_number", i)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, PACKETS)


def store_dims(spark):
    """Store tables of the lab topology on an empty store."""
    switches = spark.createDataFrame([(i, f"s{i}", None) for i in range(1, 5)], "id int, name string, location string")
    ports = spark.createDataFrame(
        [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 2, 2), (5, 4, 1), (6, 1, 3), (7, 3, 1), (8, 3, 2), (9, 4, 2), (10, 4, 3)],
        "id int, switch_id int, port_number int").selectExpr("*", "'auto' AS description")
    links = spark.createDataFrame(
        [(1, 1, 1, "host-switch", None), (2, 2, 3, "switch-switch", 4), (3, 4, 5, "switch-switch", 4),
         (4, 6, 7, "switch-switch", 4), (5, 8, 9, "switch-switch", 2), (6, 10, 10, "switch-host", None)],
        "id int, port1_id int, port2_id int, link_type string, bandwidth int")
    hosts = spark.createDataFrame([(1, "h1", None, "00:00:00:00:00:01", None), (2, "h2", None, "00:00:00:00:00:02", None)],
                                  "id int, name string, ip_address string, mac_address string, location string")
    return switches, ports, links, hosts
