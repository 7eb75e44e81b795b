from pyspark.sql import functions as F

from helpers import LAB_TOPOLOGY, docs_frame
from tapwire.operators import parsing as PA

ARROW = "→"
# Summary lines written for the test, one per parsing case.
LINES = [
    f"1 0.000000 10.0.0.1 {ARROW} 10.0.0.2 TCP 74 42000 {ARROW} 5001 [SYN] Seq=0 Win=42340 Len=0 MSS=1460 SACK_PERM TSval=100 TSecr=0 WS=512",
    f"2 0.000900 10.0.0.2 {ARROW} 10.0.0.1 TCP 74 5001 {ARROW} 42000 [SYN, ACK] Seq=0 Ack=1 Win=43440 Len=0",
    f"3 0.060000 10.0.0.1 {ARROW} 10.0.0.2 TCP 1514 [TCP Retransmission] 42000 {ARROW} 5001 [ACK] Seq=1 Ack=1 Win=83 Len=1448",
    f"4 0.070000 10.0.0.1 {ARROW} 10.0.0.2 UDP 74 5000 {ARROW} 5001 Len=32",
    f"5 0.080000 10.0.0.1 {ARROW} 10.0.0.2 ICMP 98 Echo (ping) request id=0x0001, seq=1/256, ttl=64",
    f"6 0.090000 10.0.0.1 {ARROW} 10.0.0.2 TCP 66",
    f"x 0.100000 10.0.0.1 {ARROW} 10.0.0.2 UDP 74 5000 {ARROW} 5001 Len=32",
    f"8 0.110000 10.0.0.1 {ARROW} 10.0.0.2 TCP n/a 42000 {ARROW} 5001 [ACK] Len=1 Len=2 SACK_PERM=1",
    f"9 0.120000 10.0.0.1 {ARROW} 10.0.0.2 TCP 66 42000 {ARROW} 5001 [ACK] Len=0[Malformed Packet]",
    f"\t  10 0.130000 10.0.0.1 -> 10.0.0.2 TCP 66 42000 -> 5001 [ACK] Seq=1 Ack=1 Len=0",
    f"  11 0.140000 10.0.0.1 {ARROW} 10.0.0.2 TCP 66 42000 {ARROW} 5001 [ACK] Seq=1 Ack=1 Len=0 [TCP segment of a reassembled PDU]",
]


def lines_frame(spark, name="r1/s1-eth2_out.pcap.txt", lines=LINES):
    rows = [(name, None, i, v) for i, v in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "source_file string, file_modified timestamp, line_no bigint, value string")


def test_line_fields(spark):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    parsed = {r.line_no: r for r in PA.parse_lines(lines_frame(spark), docs).collect()}
    r1 = parsed[1]
    assert (r1.total_length, r1.tcp_flags, r1.payload_length, r1.src_l4_port, r1.dst_l4_port) == (74, "[SYN]", 0, 42000, 5001)
    assert (r1.ack, r1.mss, r1.sack_perm, r1.window_scale, r1.tsval) == (None, 1460, True, 512, 100)
    assert parsed[2].tcp_flags == "[SYN," and parsed[2].src_l4_port == 5001
    assert parsed[3].tcp_flags == "[ACK]" and parsed[3].payload_length == 1448
    assert parsed[4].tcp_flags == "" and parsed[4].payload_length == 32
    assert parsed[5].seq is None and parsed[5].payload_length is None and parsed[5].src_l4_port is None
    assert parsed[6].reason == "short_line"
    assert parsed[7].reason == "bad_header"
    r8 = parsed[8]
    assert (r8.total_length, r8.tcp_flags, r8.payload_length, r8.sack_perm) == (None, "[ACK]", 2, False)
    assert parsed[9].reason == "bad_field"
    assert parsed[10].reason == "short_line"
    assert parsed[11].tcp_flags == "[TCP" and parsed[11].reason is None
    for i in (1, 2, 3, 4, 5, 8, 11):
        assert parsed[i].reason is None and parsed[i].capture_direction == "out" and parsed[i].src_port_id == 2


def test_flag_sets(spark):
    out = {r.line_no: r.tcp_flag_set for r in PA.tcp_flags(lines_frame(spark)).collect()}
    assert out[1] == ["SYN"] and out[2] == ["SYN", "ACK"] and out[4] == [] and out[11] == ["ACK"]


def test_file_attribution(spark):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    names = ["r/s1-eth2_out.pcap.txt", "r/s2-eth1_in.pcapng.txt", "r/s1-eth3_x.pcap.txt",
             "r/s1-eth2_out_initial.pcap.txt", "r/s1-eth9_in.pcap.txt", "r/s1-eth1.pcap.txt", "r/notes.txt",
             "r/s1-eth1_in.log"]
    lines = spark.createDataFrame([(n, None, 1, "x") for n in names],
                                  "source_file string, file_modified timestamp, line_no bigint, value string")
    got = {r.source_file.split("/")[1]: (r.capture_direction, r.port_id, r.status)
           for r in PA.capture_attribution(lines, docs).collect()}
    assert got == {
        "s1-eth2_out.pcap.txt": ("out", 2, "ok"),
        "s2-eth1_in.pcapng.txt": ("in", 3, "ok"),
        "s1-eth3_x.pcap.txt": ("out", 6, "ok"),
        "s1-eth2_out_initial.pcap.txt": ("in", 2, "ok"),
        "s1-eth9_in.pcap.txt": ("in", None, "unknown_port"),
        "s1-eth1.pcap.txt": (None, None, "bad_name"),
        "notes.txt": (None, None, "bad_name"),
    }


def test_kept_plus_rejected_equals_lines_read(spark):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    lines = lines_frame(spark).unionByName(lines_frame(spark))  # exact repeats count once
    parsed = PA.parse_lines(lines, docs)
    report = PA.ingest_report(lines, parsed).collect()[0]
    assert report.lines_read == len(LINES)
    assert report.rows_loaded + report.lines_rejected == report.lines_read
    ids = [r.id for r in PA.text_ingest(lines, docs).collect()]
    assert len(ids) == len(set(ids)) == report.rows_loaded


def test_duplicate_dumps(spark):
    a = lines_frame(spark, "r/s1-eth2_out.pcap.txt", ["l1", "l2"])
    b = lines_frame(spark, "r/s1-eth2_out.pcap (1).txt", ["l1", "l2"])
    c = lines_frame(spark, "r/s1-eth3_out.pcap.txt", ["l1", "l2 "])
    got = {r.source_file: (r.group_first, r.files_in_group) for r in PA.duplicate_dumps(a.union(b).union(c)).collect()}
    assert got == {"r/s1-eth2_out.pcap.txt": ("r/s1-eth2_out.pcap (1).txt", 2),
                   "r/s1-eth2_out.pcap (1).txt": ("r/s1-eth2_out.pcap (1).txt", 2)}


def test_dump_folder_round_trip(spark, tmp_path):
    from tapwire.sources.dumps import read_dump_folder
    run = tmp_path / "r000001"
    run.mkdir()
    (run / "s1-eth2_out.pcap (1).txt").write_text("\n".join(LINES[:4]) + "\n", encoding="utf-8")
    (run / "s2-eth1_in.pcap.txt").write_bytes("a\r\n\r\nb".encode())
    (run / "s2-eth1_in.log").write_text("ignored\n")
    got = sorted((r.source_file, r.line_no, r.value) for r in read_dump_folder(spark, str(tmp_path)).collect())
    assert got == sorted([("r000001/s1-eth2_out.pcap (1).txt", i, v) for i, v in enumerate(LINES[:4], 1)]
                         + [("r000001/s2-eth1_in.pcap.txt", 1, "a"), ("r000001/s2-eth1_in.pcap.txt", 2, ""),
                            ("r000001/s2-eth1_in.pcap.txt", 3, "b")])
