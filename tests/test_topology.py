import pytest
from pyspark.sql import functions as F

from helpers import LAB_TOPOLOGY, docs_frame
from tapwire.operators import topology as TP
from tapwire.plans.loads import TopologyError, validate_topology
from tapwire.sources.topology import topology_scan


def test_lab_topology_tables(spark):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    assert [tuple(r) for r in TP.topology_switches(docs).orderBy("id").collect()] == [
        (1, "s1", None), (2, "s2", None), (3, "s3", None), (4, "s4", None)]
    ports = [(r.id, r.switch_name, r.port_number) for r in TP.topology_ports(docs).orderBy("id").collect()]
    assert ports == [(1, "s1", 1), (2, "s1", 2), (3, "s2", 1), (4, "s2", 2), (5, "s4", 1), (6, "s1", 3),
                     (7, "s3", 1), (8, "s3", 2), (9, "s4", 2), (10, "s4", 3)]
    links = [(r.id, r.bandwidth, r.port1_id, r.port2_id, r.link_type)
             for r in TP.topology_links(docs).orderBy("id").collect()]
    assert links == [(1, None, 1, 1, "host-switch"), (2, 4, 2, 3, "switch-switch"), (3, 4, 4, 5, "switch-switch"),
                     (4, 4, 6, 7, "switch-switch"), (5, 2, 8, 9, "switch-switch"), (6, None, 10, 10, "switch-host")]
    hosts = [(r.name, r.mac_address) for r in TP.topology_hosts(docs).orderBy("id").collect()]
    assert hosts == [("h1", "00:00:00:00:00:01"), ("h2", "00:00:00:00:00:02")]


def test_odd_topology_cases(spark):
    body = {"topology": {"switches": {"s1": {}, "s2": {}, "s9": {}},
                         "links": [["h1", "h2"], ["s1", "r1"], ["s1", "s2"], ["s1", "s2", {"bw": 7}], ["h256", "s2"]]}}
    docs = docs_frame(spark, body)
    ports = [(r.switch_name, r.port_number) for r in TP.topology_ports(docs).orderBy("id").collect()]
    # the link to r1 uses up port 1 of s1; parallel links take new ports
    assert ports == [("s1", 1), ("s1", 2), ("s2", 1), ("s1", 3), ("s2", 2), ("s2", 3)]
    links = [(r.node1, r.node2, r.link_type, r.bandwidth) for r in TP.topology_links(docs).orderBy("id").collect()]
    assert links == [("s1", "s2", "switch-switch", None), ("s1", "s2", "switch-switch", 7), ("h256", "s2", "host-switch", None)]
    hosts = {r.name: r.mac_address for r in TP.topology_hosts(docs).collect()}
    assert hosts == {"h1": "00:00:00:00:00:01", "h2": "00:00:00:00:00:02", "h256": "00:00:00:00:00:100"}
    problems = {(r.problem, r.node) for r in TP.topology_validation(docs).collect()}
    assert problems == {("host_host_link", "h1"), ("other_node", "r1"), ("unlinked_switch", "s9")}
    validate_topology(docs)


def test_blocking_problems_stop_the_load(spark):
    docs = docs_frame(spark, {"topology": {"switches": {"s1": {}}, "links": [["s1", "s7"], ["hx", "s1"]]}})
    with pytest.raises(TopologyError, match="undeclared_switch s7"):
        validate_topology(docs)


def test_scan_keeps_file_order_and_missing_keys(spark):
    docs = docs_frame(spark, {"topology": {"switches": {"s2": {}, "s1": {}}}, "other": 1})
    assert topology_scan(docs).count() == 0
    assert [r.name for r in TP.topology_switches(docs).orderBy("id").collect()] == ["s2", "s1"]


def test_switch_paths_counts_parallel_links(spark):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    paths = {(r.src_switch, r.dst_switch): (r.hops, r.paths) for r in TP.switch_paths(docs).collect()}
    assert paths[("s1", "s4")] == (2, 2)
    assert paths[("s1", "s1")] == (0, 1)
    assert paths[("s2", "s3")] == (2, 2)
    assert all(paths[(a, b)] == paths[(b, a)] for a, b in paths)
    par = docs_frame(spark, {"topology": {"switches": {"s1": {}, "s2": {}, "s3": {}},
                                          "links": [["s1", "s2"], ["s1", "s2"], ["s2", "s3"]]}})
    p2 = {(r.src_switch, r.dst_switch): (r.hops, r.paths) for r in TP.switch_paths(par).collect()}
    assert p2[("s1", "s3")] == (2, 2)
