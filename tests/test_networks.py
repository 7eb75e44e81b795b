"""Busy networks against a direct count, and traffic between switches by hand, on packets made up for the test."""

import random
from collections import Counter
from ipaddress import ip_address, ip_network

from helpers import packets_frame, store_dims
from tapwire.operators.networks import talker_networks, traffic_matrix

OTHER_TEXTS = ["aa:bb:cc:dd:ee:ff", "Broadcast", "1.2.3.400"]


def expected(addresses):
    known = [ip_address(a) for a in addresses if a not in OTHER_TEXTS]
    result, taken = {}, set()
    for v4, v6 in ((32, 128), (24, 64), (16, 48), (8, 32)):
        network = lambda a: ip_network((a, v4 if a.version == 4 else v6), strict=False)
        every, fresh = Counter(map(network, known)), Counter(network(a) for i, a in enumerate(known) if i not in taken)
        busy = {n for n, count in fresh.items() if 100 * count >= len(known)}
        result |= {str(n): (fresh[n], every[n], fresh[n] / len(known)) for n in busy}
        taken |= {i for i, a in enumerate(known) if network(a) in busy}
    return result


def test_busy_networks_equal_a_direct_count(spark):
    pick = random.Random(3)
    addresses = ["10.0.0.1"] * 300 + [f"10.0.{pick.randrange(4)}.{pick.randrange(256)}" for _ in range(400)] + [f"172.{pick.randrange(16, 32)}.{pick.randrange(256)}.9" for _ in range(150)]
    addresses += [f"{pick.randrange(1, 224)}.1.1.1" for _ in range(100)] + ["2001:db8::1", "2001:0DB8:0::0001"] * 10 + [f"2001:db8:0:{i:x}::5" for i in range(60)]
    addresses += OTHER_TEXTS * 20
    other = pick.sample(addresses, len(addresses))[:500] + ["10.0.0.7"] * (len(addresses) - 500)
    packets = packets_frame(spark, [{"src_ip": a, "dst_ip": b, "protocol": "TCP", "capture_direction": "out", "timestamp_seconds": 0.0} for a, b in zip(addresses, other)])
    got = {"sent": {}, "received": {}}
    for r in talker_networks(packets).collect():
        got[r.role][r.network] = (r.packets, r.all_packets, r.share)
    assert got == {"sent": expected(addresses), "received": expected(other)}
    assert "2001:db8::1/128" in got["sent"] and "10.0.0.0/24" in got["sent"]


def test_packets_count_once_where_their_host_sends_them_in(spark):
    switches, ports, links, _ = store_dims(spark)
    # Port 1 is where h1 meets s1, port 10 where h2 meets s4; port 3 lies inside the network.
    sent = [(1, "a", "b", 100), (1, "a", "b", 50), (10, "b", "a", 30), (3, "a", "b", 100), (1, "a", "Broadcast", 20), (10, "a", "a", None)]
    packets = packets_frame(spark, [{"dst_port_id": p, "src_ip": a, "dst_ip": b, "total_length": n, "protocol": "TCP", "capture_direction": "in", "timestamp_seconds": 0.0} for p, a, b, n in sent])
    got = {(r.src_switch, r.dst_switch): (r.packets, r.bytes, r.share) for r in traffic_matrix(packets, links, ports, switches).collect()}
    assert got == {("s1", "s4"): (2, 150, 0.75), ("s4", "s1"): (2, 30, 0.15), ("s1", None): (1, 20, 0.1)}
