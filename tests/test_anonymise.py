"""Replaced addresses keep exactly their common prefixes. The secrets are made up for the test."""

from ipaddress import ip_address

from hypothesis import given
from hypothesis import strategies as st

from helpers import packets_frame
from tapwire.operators.anonymise import address_mapping, anonymised_packets

MAPPING = address_mapping(b"made up")
ADDRESSES = st.one_of(st.tuples(st.ip_addresses(v=4), st.ip_addresses(v=4)), st.tuples(st.ip_addresses(v=6), st.ip_addresses(v=6)))


def common_bits(a, b):
    return a.max_prefixlen - (int(a) ^ int(b)).bit_length()


@given(ADDRESSES, st.integers(0, 127))
def test_common_prefixes_stay_as_long_as_they_are(pair, bit):
    a, b = pair
    near = type(a)(int(a) ^ 1 << bit % a.max_prefixlen)
    for other in (b, near, a):
        x, y = ip_address(MAPPING(str(a))), ip_address(MAPPING(str(other)))
        assert x.version == a.version and common_bits(x, y) == common_bits(a, other)


def test_packets_keep_all_but_their_addresses(spark):
    texts = ["10.0.0.1", "10.0.0.2", "2001:DB8:0::1", "2001:db8::1", "AA:bb:cc:dd:ee:01", "aa:bb:cc:dd:ee:01", "Broadcast", "1.2.3.400", "", None]
    packets = packets_frame(spark, [{"src_ip": a, "dst_ip": b, "protocol": "TCP", "seq": 7} for a, b in zip(texts, reversed(texts))])
    rows = anonymised_packets(packets, b"made up").orderBy("id").collect()
    new = [r.src_ip for r in rows]
    assert new == [r.dst_ip for r in rows][::-1] == [None if t is None else MAPPING(t) for t in texts]
    assert new[2] == new[3] != texts[3] and new[4] == new[5] == new[5].lower() != texts[5] and new[6:] == texts[6:]
    assert anonymised_packets(packets, b"another").first().src_ip != new[0] != texts[0]
    assert [r.asDict() | {"src_ip": 0, "dst_ip": 0} for r in rows] == [r.asDict() | {"src_ip": 0, "dst_ip": 0} for r in packets.collect()]
