"""TCP connections and streams, by hand and against a walk over single bytes, on packets made up for the test."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from helpers import LAB_TOPOLOGY, docs_frame
from tapwire.operators import connections

PACKETS = ("source_file string, packet_number long, event_time timestamp, src_ip string, dst_ip string, protocol string, src_l4_port int, dst_l4_port int, "
           "seq long, ack long, window_size int, tcp_flag_set array<string>, window_scale int, payload_length int")
ZERO = datetime(2026, 3, 1, tzinfo=timezone.utc)
A, B = ("10.0.0.1", 4000), ("10.0.0.2", 80)


def packet(number, micros, sender, receiver, seq, ack=0, flags=(), scale=None, size=0, file="r/s4-eth3_out.pcap"):
    return (file, number, ZERO + timedelta(microseconds=micros), sender[0], receiver[0], "TCP", sender[1], receiver[1], seq, ack, 500, list(flags), scale, size)


@pytest.fixture(scope="module")
def docs(spark):
    return docs_frame(spark, LAB_TOPOLOGY)


def test_ports_used_again_start_a_new_connection(spark):
    second = 3_000_000
    rows = [packet(1, 0, A, B, 95, 7, ["ACK"]),  # Before any SYN: numbers count from the first packet.
            packet(2, 10, A, B, 2**32 - 2, 0, ["SYN"], 128), packet(3, 15, A, B, 2**32 - 2, 0, ["SYN"], 128),
            packet(4, 20, B, A, 50, 2**32 - 1, ["SYN", "ACK"], 4), packet(5, 30, A, B, 2**32 - 1, 51, ["ACK"]), packet(6, 40, A, B, 3, 51, ["ACK"]),
            packet(7, second, A, B, 1000, 0, ["SYN"], 128), packet(8, second + 9, B, A, 70, 1001, ["SYN", "ACK"]), packet(9, second + 20, A, B, 1001, 71, ["ACK"])]
    got = {r.packet_number: tuple(r)[2:] for r in connections.tcp_relative_numbers(spark.createDataFrame(rows, PACKETS)).collect()}
    assert got == {1: (0, 1, None, 500), 2: (1, 0, None, 500), 3: (1, 0, None, 500), 4: (1, 0, 1, 500), 5: (1, 1, 1, 64000), 6: (1, 5, 1, 64000),
                   7: (2, 0, None, 500), 8: (2, 0, 1, 500), 9: (2, 1, 1, 500)}


def files(spark, *names):
    return spark.createDataFrame([(f"r/{n}.pcap", "ok", port, way) for n, port, way in names], "path string, status string, port_id int, capture_direction string")


def walk(segments):
    """Count each byte of a stream: (position, size, fin)."""
    held, sent = {}, 0
    for start, size, fin in segments:
        for p in range(start, start + size):
            if p > 0:
                held[p] = held.get(p, 0) + 1
                sent = max(sent, p)
        if fin and not size:
            sent = max(sent, start - 1)
    lost = [p for p in range(1, sent + 1) if p not in held]
    return sent, len(held), sum(held.values()) - len(held), len(lost), sum(p - 1 not in lost for p in lost)


@pytest.mark.parametrize("seed", range(3))
def test_streams_equal_a_walk_over_their_bytes(spark, docs, monkeypatch, seed):
    # Small cells, so that the few packets here cross many.
    monkeypatch.setattr(connections, "CELL_BYTES", 64)
    monkeypatch.setattr(connections, "CELL_PACKETS", 7)
    pick = random.Random(seed)
    rows, expected = [], {}
    for stream in range(12):
        sender, base = ("10.0.0.1", 5000 + stream), pick.choice([5, 2**32 - 300])
        rows.append(packet(100 * stream, 0, sender, B, base, flags=["SYN"]))
        segments = []
        for n in range(1, 40 if stream else 1):
            start, size, fin = pick.randrange(1, 900), pick.choice([0, 0, 10, 30]), n > 36
            segments.append((start, size, fin))
            rows.append(packet(100 * stream + n, n, sender, B, (base + start) % 2**32, 1, ["FIN", "ACK"] if fin else ["ACK"], size=size))
        expected[5000 + stream] = walk(segments)
    rows.append(packet(9000, 50, ("10.0.0.1", 5001), B, 5000, flags=["RST"], size=9))
    rows.append(packet(1, 50, ("10.0.0.1", 5002), B, 5000, flags=["ACK"], size=9, file="r/s1-eth1_in.pcap"))
    seen = files(spark, ("s4-eth3_out", 10, "out"), ("s1-eth1_in", 1, "in"))
    got = connections.tcp_reassembly(spark.createDataFrame(rows, PACKETS), seen, docs).collect()
    assert {r.src_l4_port: tuple(r)[6:] for r in got} == expected


def test_streams_go_on_past_four_gigabytes(spark, docs):
    step = 1_500_000_000
    rows = [packet(0, 0, A, B, 9, flags=["SYN"])] + [packet(n, n, A, B, (10 + n * step) % 2**32, 1, ["ACK"], size=100) for n in range(5)][1:]
    row = connections.tcp_reassembly(spark.createDataFrame(rows, PACKETS), files(spark, ("s4-eth3_out", 10, "out")), docs).collect()[0]
    assert tuple(row)[5:] == (1, 4 * step + 100, 400, 0, 4 * step - 300, 4)
