from helpers import packets_frame, store_dims
from tapwire.operators import flowlets as FL
from tapwire.operators import traffic as TR

A = dict(src_ip="10.0.0.1", dst_ip="10.0.0.2", src_l4_port=40000, dst_l4_port=5001, protocol="TCP")
B = dict(src_ip="10.0.0.2", dst_ip="10.0.0.1", src_l4_port=5001, dst_l4_port=40000, protocol="TCP")
C = dict(src_ip="10.0.0.1", dst_ip="10.0.0.2", src_l4_port=40001, dst_l4_port=5002, protocol="UDP")
D = dict(src_ip="10.0.0.1", dst_ip="10.0.0.2", protocol="ICMP")


def golden(spark):
    def row(ts, flow, length, payload, direction, port):
        r = dict(flow, timestamp_seconds=ts, total_length=length, payload_length=payload, capture_direction=direction)
        r["src_port_id" if direction == "out" else "dst_port_id"] = port
        return r
    return packets_frame(spark, [
        row(0.00, A, 100, 34, "in", 1), row(0.00, A, 100, 34, "out", 2), row(0.00, A, 100, 34, "in", 3),
        row(0.15, A, 200, 134, "out", 2), row(0.20, A, 300, 234, "out", 2), row(0.21, B, 66, 0, "out", 3),
        row(0.50, D, 98, None, "out", 10), row(1.00, C, None, 32, "out", 6), row(1.00, C, 74, 32, "in", 1),
    ])


def test_packets_per_port(spark):
    switches, ports, links, hosts = store_dims(spark)
    got = [tuple(r) for r in TR.packets_per_port(golden(spark), ports, switches).collect()]
    assert got == [("s1", 2, 3, 50.0), ("s1", 3, 1, 16.67), ("s2", 1, 1, 16.67), ("s4", 3, 1, 16.67)]


def test_link_throughput_counts_as_stored(spark):
    switches, ports, links, hosts = store_dims(spark)
    got = [tuple(r) for r in TR.link_throughput(golden(spark), links, ports, switches).collect()]
    assert got == [(2, "s1", "s2", "switch-switch", 700, 0.0, 0.2, 3500.0, 28.0),
                   (1, "s1", "s1", "host-switch", 174, 0.0, 1.0, 174.0, 1.39),
                   (6, "s4", "s4", "switch-host", 98, 0.5, 0.5, None, None)]


def test_distinct_flows_and_payload(spark):
    got = {(r.src_l4_port, r.protocol): (r.packet_count, r.total_bytes) for r in TR.distinct_flows(golden(spark)).collect()}
    assert got == {(40000, "TCP"): (5, 800), (40001, "UDP"): (1, 74)}
    avg = {r.capture_direction: r.avg_payload_length for r in TR.average_payload(golden(spark)).collect()}
    assert avg == {"in": 33.3333, "out": 86.8}


def test_flowlets_double_and_exact(spark):
    assert FL.flowlet_count(golden(spark)).collect()[0][0] == 5
    assert FL.flowlet_count(golden(spark), exact=True).collect()[0][0] == 4
    assert FL.flowlet_count(packets_frame(spark, [])).collect()[0][0] == 0


def test_directional_counts_each_packet_once(spark):
    switches, ports, links, hosts = store_dims(spark)
    got = {(r.link_id, r.direction): r.total_bytes
           for r in TR.link_throughput_directional(golden(spark), links, ports, switches).collect()}
    assert got[(2, "forward")] == 600 and got[(2, "reverse")] == 66
    assert got[(1, "forward")] == 174 and got[(6, "forward")] == 98


def test_top_talkers_ties_by_address(spark):
    rows = packets_frame(spark, [dict(src_ip=a, dst_ip="x", protocol="TCP", capture_direction="out", total_length=1)
                                 for a in ["b", "a", "c", "c"]])
    got = [(r.rank, r.address, r.packets) for r in TR.top_talkers(rows, k=2).filter("role = 'sent'").collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def test_forecast_fits_a_line(spark):
    from tapwire.operators.forecast import forecast_load
    # bits grow by 10 per second from 100 over seconds 0..99, with second 5 idle
    span = 100
    rows = [(1, "forward", s, 100 + 10 * s) for s in range(span) if s != 5]
    rows += [(2, "forward", s, 50) for s in range(10)]
    per_second = spark.createDataFrame(rows, "link_id int, direction string, second bigint, bits bigint")
    got = {(r.link_id, r.horizon_minute): r for r in forecast_load(per_second, minutes=2).collect()}
    xs = list(range(span))
    ys = [0 if s == 5 else 100 + 10 * s for s in xs]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    a = my - b * mx
    assert abs(got[(1, 1)].trend_bps_per_s - b) < 1e-9
    assert abs(got[(1, 2)].forecast_bps - (a + b * (span - 1 + 60 + 30.5))) < 1e-6
    assert got[(1, 1)].history_seconds == span
    # ten seconds of history forecast their mean
    assert got[(2, 1)].forecast_bps == got[(2, 2)].forecast_bps == 50.0
