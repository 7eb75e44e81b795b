"""Routes of packets through the switches, put together from the captures at every port they pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwire.operators.captures import attributed_decode
from tapwire.operators.hosts import host_ports
from tapwire.operators.traffic import run_of
from tapwire.schemas import FLOW_KEY

FLOW = ["run", "src_ip", "dst_ip", "src_l4_port", "dst_l4_port", "protocol"]
GAP_US = 50_000
CELL_US = 1_000_000


def packet_routes(blobs: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per IPv4 packet of a flow: the flow, ``ip_id``, ``start`` (µs) and ``route``, like ``s1>s2``.

    ``route`` is NULL unless the packet was seen entering from a host and leaving to one.
    """
    # One row per host link of the topology document.
    edge = F.broadcast(host_ports(docs).select("port_id", F.lit(True).alias("at_host")).distinct())
    seen = (attributed_decode(blobs, docs, extra=("ip_id",))
            .filter(F.col("ip_id").isNotNull() & F.col("src_l4_port").isNotNull() & F.col("dst_l4_port").isNotNull())
            .join(edge, "port_id", "left")
            .select(run_of(F.col("source_file")).alias("run"), *FLOW_KEY, "ip_id", F.unix_micros("event_time").alias("t"),
                    "capture_direction", "switch_name", F.coalesce("at_host", F.lit(False)).alias("at_host")))
    hop = F.struct("t", "capture_direction", "switch_name", "at_host")
    way = Window.partitionBy(*FLOW, "ip_id").orderBy("t", "capture_direction", "switch_name")
    moved = ~F.lag("switch_name").over(way).eqNullSafe(F.col("switch_name"))
    packets = (seen.withColumn("moved", moved).groupBy(*FLOW, "ip_id")
               .agg(F.min(hop).alias("first"), F.max(hop).alias("last"), F.array_sort(F.collect_list(F.when(F.col("moved"), hop))).alias("hops")))
    complete = F.expr("first.capture_direction = 'in' AND first.at_host AND last.capture_direction = 'out' AND last.at_host")
    return packets.select(*FLOW, "ip_id", F.col("first.t").alias("start"), F.when(complete, F.array_join("hops.switch_name", ">")).alias("route"))


def flow_paths(blobs: DataFrame, docs: DataFrame) -> DataFrame:
    """Routes per flow and run, and how often consecutive packets took different ones.

    ``changes_in_flowlet`` counts changes between packets that start at most
    50 ms apart, which can reorder the flow. Packets are compared within
    seconds first and then only from one second to the next, so a long flow is
    never ordered whole in one task.
    """
    packets = packet_routes(blobs, docs)
    counts = packets.groupBy(*FLOW).agg(F.count(F.lit(1)).alias("packets"), F.count_if(F.col("route").isNull()).alias("incomplete"))

    whole = packets.filter(F.col("route").isNotNull())
    used = (whole.groupBy(*FLOW, "route").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*FLOW).agg(F.count(F.lit(1)).alias("routes"), F.min(F.struct((-F.col("n")).alias("less"), "route")).alias("main")))

    def changes(before: str, now: str) -> list[F.Column]:
        changed = F.expr(f"coalesce({before}.route <> {now}.route, false)")
        return [changed.cast("long"), (changed & F.expr(f"{now}.start - {before}.start <= {GAP_US}")).cast("long")]

    ordered = whole.select(*FLOW, F.floor(F.col("start") / CELL_US).alias("cell"), F.struct("start", "ip_id", "route").alias("packet"))
    within = ordered.withColumn("before", F.lag("packet").over(Window.partitionBy(*FLOW, "cell").orderBy("packet")))
    any_change, close_change = changes("before", "packet")
    cells = within.groupBy(*FLOW, "cell").agg(F.min("packet").alias("first"), F.max("packet").alias("last"),
                                              F.sum(any_change).alias("any"), F.sum(close_change).alias("close"))
    cells = cells.withColumn("before", F.lag("last").over(Window.partitionBy(*FLOW).orderBy("cell")))
    any_change, close_change = changes("before", "first")
    changed = cells.groupBy(*FLOW).agg(F.sum(F.col("any") + any_change).alias("route_changes"),
                                       F.sum(F.col("close") + close_change).alias("changes_in_flowlet"))
    return (counts.join(used, FLOW, "left").join(changed, FLOW, "left")
            .select(*FLOW, "packets", "incomplete", F.coalesce("routes", F.lit(0)).alias("routes"), F.col("main.route").alias("main_route"),
                    F.coalesce("route_changes", F.lit(0)).alias("route_changes"), F.coalesce("changes_in_flowlet", F.lit(0)).alias("changes_in_flowlet")))
