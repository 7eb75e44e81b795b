"""Approximate answers from mergeable sketches: distinct flows and payload quantiles.

Both are single aggregates with partial (map-side) states: HyperLogLog++
for distinct counts and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles, so their memory does not grow with
the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwire.schemas import FLOW_KEY


def distinct_flow_estimate(packets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct 5-tuples per capture direction, plus a NULL-direction row for all rows."""
    rows = packets.filter(F.col("src_l4_port").isNotNull() & F.col("dst_l4_port").isNotNull())
    return (rows.rollup("capture_direction")
            .agg(F.approx_count_distinct(F.xxhash64(*FLOW_KEY), rsd).cast("double").alias("estimated_flows")))


def payload_quantiles(packets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of payload length per direction (rank error 1/accuracy)."""
    rows = packets.filter(F.col("payload_length").isNotNull())
    q = F.percentile_approx("payload_length", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("capture_direction").agg(q.alias("q"))
            .select("capture_direction", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))
