"""The cell-based flowlet operators against a direct walk over sorted times."""

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import packets_frame
from tapwire.operators import flowlets as FL

FLOW = dict(src_ip="10.0.0.1", dst_ip="10.0.0.2", dst_l4_port=80, protocol="TCP", capture_direction="out")


def brute_force(times_by_flow, gap):
    flowlets = []
    for flow, times in times_by_flow.items():
        prev, start, count = None, None, 0
        for t in sorted(times):
            if prev is None or t - prev > gap:
                if prev is not None:
                    flowlets.append((flow, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        if prev is not None:
            flowlets.append((flow, start, prev, count))
    return sorted(flowlets)


times = st.lists(st.sampled_from([0.0, 0.05, 0.1, 0.15, 0.2, 0.21, 0.3, 1.0, 1.0125, 1.05, 2.5, 2.55, 7.0]),
                 min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(a=times, b=times)
def test_cells_match_brute_force(spark, a, b):
    rows = [dict(FLOW, src_l4_port=1, timestamp_seconds=t, total_length=10) for t in a] + \
           [dict(FLOW, src_l4_port=2, timestamp_seconds=t, total_length=10) for t in b]
    df = packets_frame(spark, rows)
    expected = brute_force({1: a, 2: b}, 0.05)
    got = sorted((r.src_l4_port, r.start_ts, r.end_ts, r.packets) for r in FL.flowlet_table(df).collect())
    assert got == expected
    assert FL.flowlet_count(df).collect()[0][0] == len(expected)
    # a larger gap never adds flowlets
    assert FL.flowlet_count(df, gap=0.5).collect()[0][0] <= len(expected)
