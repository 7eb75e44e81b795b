"""Replace addresses in packets so that they can be shared, while networks stay recognisable as networks."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tapwire.operators.networks import address_bytes

MAC = re.compile("[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}")


# One mapping per secret and worker process, so that its caches last from batch to batch.
@lru_cache(4)
def address_mapping(secret: bytes) -> Callable[[str], str]:
    """The replacement of an address under a secret of up to 64 bytes.

    Each bit is flipped or not by a keyed hash of the bits before it. Two
    addresses that begin alike hence keep beginning alike for exactly as many
    bits, and no two become the same.
    """

    @lru_cache(1 << 17)
    def flips(kind: int, length: int, prefix: int) -> int:
        return blake2b(prefix.to_bytes(16, "big"), key=secret, digest_size=1, salt=bytes([kind, length])).digest()[0] & 1

    def replaced(packed: bytes) -> bytes:
        bits, value, result = 8 * len(packed), int.from_bytes(packed, "big"), 0
        for done in range(bits):
            result = result << 1 | (value >> (bits - done - 1) & 1) ^ flips(len(packed), done, value >> (bits - done))
        return result.to_bytes(len(packed), "big")

    @lru_cache(1 << 16)
    def replacement(text: str) -> str:
        if MAC.fullmatch(text):
            return replaced(bytes.fromhex(text.replace(":", ""))).hex(":")
        packed = address_bytes(text)
        return text if packed is None else str(ipaddress.ip_address(replaced(packed)))

    return replacement


def anonymised(address: str | Column, secret: bytes) -> Column:
    """A column of addresses under the mapping of ``secret``; other texts and NULL stay."""

    @F.arrow_udf(StringType())
    def replace(addresses: pa.Array) -> pa.Array:
        mapping = address_mapping(secret)
        coded = pc.dictionary_encode(addresses)
        return pa.array([None if a is None else mapping(a) for a in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)

    return replace(address)


def anonymised_packets(packets: DataFrame, secret: bytes) -> DataFrame:
    """The packets with ``src_ip`` and ``dst_ip`` replaced by one mapping that ``secret`` fixes; all else stays.

    IPv4, IPv6 and MAC addresses stay of their kind. Whoever has the secret
    can tell which replacement belongs to an address, so keep it apart from
    the packets.
    """
    return packets.withColumns({c: anonymised(c, secret) for c in ("src_ip", "dst_ip")})
