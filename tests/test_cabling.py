"""Clocks and cables told from packets that the test sends through a small network; all of them are made up."""

from datetime import datetime, timedelta, timezone

from helpers import LAB_TOPOLOGY, docs_frame
from tapwire.operators.cabling import clock_alignment, link_discovery, on_one_clock

PACKETS = ("source_file string, event_time timestamp, src_ip string, dst_ip string, src_l4_port int, dst_l4_port int, protocol string, ip_id int, "
           "capture_direction string, switch_name string, port_id int")
ZERO = datetime(2026, 3, 1, tzinfo=timezone.utc)
PORTS = {1: "s1", 2: "s1", 3: "s2", 4: "s2", 5: "s4", 6: "s1", 7: "s3", 8: "s3", 9: "s4", 10: "s4"}
THERE = [(1, "in"), (2, "out"), (3, "in"), (4, "out"), (5, "in"), (10, "out")]
BACK = [(10, "in"), (5, "out"), (4, "in"), (3, "out"), (2, "in"), (1, "out")]


def travel(run, ident, start, way, hop_us, ahead):
    """One packet's captures; each switch writes the time of its own clock, in microseconds ``ahead``."""
    ips = ("10.0.0.1", "10.0.0.2") if way[0][0] == 1 else ("10.0.0.2", "10.0.0.1")
    return [(f"{run}/{PORTS[port]}.pcap", ZERO + timedelta(microseconds=start + hop_us * (hop // 2) + ahead.get(PORTS[port], 0)), *ips, 1, 2, "UDP", ident, side, PORTS[port], port)
            for hop, (port, side) in enumerate(way)]


def test_made_up_offsets_are_found_within_the_error(spark):
    docs, ahead = docs_frame(spark, LAB_TOPOLOGY), {"s2": 7_000, "s4": -3_000_000}
    rows = []
    for n, hop in enumerate([300, 100, 250]):
        rows += travel("r1", n, n * 10_000, THERE, hop, ahead) + travel("r1", n, n * 10_000, BACK, hop + 40, ahead)
    rows += travel("r1", 50, 0, [(7, "in")], 0, {})
    # In this run a clock was set back between two packets, so that one seems to arrive long before it left.
    rows += travel("r2", 1, 0, THERE, 100, {"s2": -5_000}) + travel("r2", 2, 0, BACK, 100, {"s2": 5_000})
    packets = spark.createDataFrame(rows, PACKETS)
    clocks = clock_alignment(packets, docs)
    got = {(r.run, r.switch_name): tuple(r)[2:] for r in clocks.collect()}
    assert got == {("r1", "s1"): ("s1", 0, 0), ("r1", "s2"): ("s1", 6_980, 120), ("r1", "s4"): ("s1", -3_000_040, 240), ("r1", "s3"): ("s3", 0, 0),
                   ("r2", "s1"): ("s1", None, None), ("r2", "s2"): ("s1", None, None), ("r2", "s4"): ("s1", None, None)}
    aligned = on_one_clock(packets, clocks).where("source_file = 'r1/s4.pcap' and ip_id = 0 and port_id = 10 and capture_direction = 'out'").first()
    assert aligned.aligned_time == (ZERO + timedelta(microseconds=640)).replace(tzinfo=None) and aligned.reference == "s1"


def test_a_wrongly_documented_link_is_reported(spark):
    # The cables from s1 lead to s2 and s3 the other way round than documented for one of them.
    crossed = [(1, "in"), (6, "out"), (3, "in"), (4, "out"), (5, "in"), (10, "out")]
    rows = [r for n in range(3) for r in travel("r1", n, n * 1000, crossed, 100, {})] + travel("r1", 9, 0, [(1, "in"), (6, "out"), (7, "in")], 999_999, {})
    rows += travel("r1", 10, 0, [(10, "in"), (10, "out"), (7, "in")], 1_500_000, {})
    got = {r.port_id: tuple(r)[1:] for r in link_discovery(spark.createDataFrame(rows, PACKETS), docs_frame(spark, LAB_TOPOLOGY)).collect()}
    assert got[6] == ("s1", 3, "s3-eth1", "s2-eth1", 4, 3, "miswired")
    assert got[4] == ("s2", 2, "s4-eth1", "s4-eth1", 3, 3, "confirmed")
    assert got[10] == ("s4", 3, None, "s3-eth1", 1, 1, "undocumented")
    assert got[2] == ("s1", 2, "s2-eth1", None, 0, 0, "unseen") and len(got) == 9
