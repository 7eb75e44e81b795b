"""Every query with a SQL statement of its result, compared with DuckDB over the same tables."""

import os

import pytest


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_sketches_within_bounds(spark, sf001):
    import duckdb
    from tapwire.operators import sketches as SK
    from tapwire.sources.tables import Store
    packets = Store(spark, sf001).packets
    est = {r.capture_direction: r.estimated_flows for r in SK.distinct_flow_estimate(packets).collect()}
    con = duckdb.connect()
    path = os.path.join(sf001, "store_packets.parquet")
    exact = dict(con.execute(f"""SELECT capture_direction, count(DISTINCT (src_ip, dst_ip, src_l4_port, dst_l4_port, protocol))
        FROM '{path}' WHERE src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL GROUP BY ROLLUP (capture_direction)""").fetchall())
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
    for r in SK.payload_quantiles(packets).collect():
        vals = [x[0] for x in con.execute(f"SELECT payload_length FROM '{path}' WHERE payload_length IS NOT NULL "
                                          f"AND capture_direction = '{r.capture_direction}'").fetchall()]
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n and sum(x < v for x in vals) <= (q + 0.01) * n
