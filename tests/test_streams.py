import os
from tapwire.operators import captures as CA
from tapwire.operators import parsing as PA
from tapwire.sources.tables import read_table

DUMP = "r1/s1-eth2_out.pcap.txt"


def test_converted_captures_load_every_packet(spark, sf001):
    """Also packets without ports, such as ICMP and ARP ones, survive conversion and loading."""
    docs, lines, blobs = (read_table(spark, sf001, t) for t in ("topology_docs", "summary_lines", "capture_blobs"))
    converted = CA.capture_convert(blobs, lines)
    assert PA.ingest_rejects(PA.parse_lines(converted, docs)).where("reason = 'short_line'").isEmpty()
