"""What packets tell about the links between switches: clocks that differ, and ports cabled otherwise than documented."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwire.operators.routes import CELL_US, FLOW
from tapwire.operators.topology import topology_links, topology_ports
from tapwire.operators.traffic import run_of
from tapwire.schemas import FLOW_KEY

CLOCKS = "run string, switch_name string, reference string, offset_us double, error_us double"


def _seen(packets: DataFrame) -> DataFrame:
    """Where and when each IPv4 packet of a flow was captured."""
    return packets.where("ip_id is not null and src_l4_port is not null and dst_l4_port is not null").select(
        run_of(F.col("source_file")).alias("run"), *FLOW_KEY, "ip_id", F.unix_micros("event_time").alias("t"), "capture_direction", "switch_name", "port_id")


def _ends(docs: DataFrame) -> DataFrame:
    """Both ways along each link between switches: ``from_port`` to ``to_port``."""
    links = topology_links(docs).where("link_type = 'switch-switch'")
    return links.selectExpr("port1_id as from_port", "port2_id as to_port").unionByName(links.selectExpr("port2_id as from_port", "port1_id as to_port"))


def _clocks_of_run(delays: pd.DataFrame) -> pd.DataFrame:
    """Clock offsets of one run; rows have the least delay from one switch to another, or a switch alone."""
    names = sorted(set(delays.from_switch))
    place = {name: i for i, name in enumerate(names)}
    reach = np.full((len(names), len(names)), np.inf)
    np.fill_diagonal(reach, 0)
    for a, b, delay in delays[["from_switch", "to_switch", "delay"]].dropna().itertuples(index=False):
        reach[place[a], place[b]] = min(reach[place[a], place[b]], delay)
    for via in range(len(names)):
        # Contradicting clocks shrink a chain without end; the floor keeps such sums finite.
        reach = np.maximum(np.minimum(reach, reach[:, via, None] + reach[None, via, :]), -1e15)
    both = np.isfinite(reach) & np.isfinite(reach.T)
    rows = []
    for i, name in enumerate(names):
        group = np.flatnonzero(both[i])
        ref = group[0]
        known = (np.diag(reach)[group] >= 0).all()
        there, back = reach[ref, i], reach[i, ref]
        rows.append((delays.run.iloc[0], name, names[ref], (there - back) / 2 if known else None, (there + back) / 2 if known else None))
    return pd.DataFrame(rows, columns=["run", "switch_name", "reference", "offset_us", "error_us"])


def clock_alignment(packets: DataFrame, docs: DataFrame) -> DataFrame:
    """How far each switch's clock is ahead of a reference switch in its run: run, switch_name, reference, offset_us, error_us.

    ``packets`` are decoded captures with the switch, port and direction of
    each. No packet arrives before it leaves, so the least delays seen both
    ways along chains of links bound the offset from both sides; half the
    space between the bounds is ``error_us``. Switches that packets don't
    connect both ways have references of their own. Delays that contradict
    each other, from a clock that was set during the run, give NULL.

    Packets shrink to one row per pair of switches and run; only that table,
    which the topology bounds, is solved run by run.
    """
    seen = _seen(packets)
    ends = _ends(docs)
    roles = (ends.select("from_port", "to_port", F.col("from_port").alias("port_id"), F.lit("out").alias("capture_direction"))
             .unionByName(ends.select("from_port", "to_port", F.col("to_port").alias("port_id"), F.lit("in").alias("capture_direction"))))
    left, arrived = F.col("capture_direction") == "out", F.col("capture_direction") == "in"
    crossed = (seen.join(F.broadcast(roles), ["port_id", "capture_direction"]).groupBy("from_port", "to_port", *FLOW, "ip_id")
               .agg(F.count_if(left).alias("departures"), F.count_if(arrived).alias("arrivals"),
                    (F.max(F.when(arrived, F.col("t"))) - F.max(F.when(left, F.col("t")))).alias("delay"))
               .where("departures = 1 and arrivals = 1").groupBy("run", "from_port", "to_port").agg(F.min("delay").alias("delay")))
    switch = topology_ports(docs).select(F.col("id").alias("port"), "switch_name")
    delays = (crossed.join(switch.toDF("from_port", "from_switch"), "from_port").join(switch.toDF("to_port", "to_switch"), "to_port")
              .select("run", "from_switch", "to_switch", F.col("delay").cast("double")))
    alone = seen.select("run", F.col("switch_name").alias("from_switch")).distinct()
    return delays.unionByName(alone, allowMissingColumns=True).groupBy("run").applyInPandas(_clocks_of_run, CLOCKS)


def on_one_clock(packets: DataFrame, clocks: DataFrame) -> DataFrame:
    """Add ``reference`` and ``aligned_time``, the time on the reference's clock; NULL where a clock's offset isn't known."""
    # One row per run and switch.
    known = clocks.select("run", "switch_name", "reference", "offset_us")
    rows = packets.withColumn("run", run_of(F.col("source_file"))).join(known, ["run", "switch_name"], "left")
    aligned = F.timestamp_micros(F.unix_micros("event_time") - F.round("offset_us").cast("long"))
    return rows.withColumn("aligned_time", aligned).drop("run", "offset_us")


def _handovers(seen: DataFrame) -> DataFrame:
    """Counts of packets that left at one port and were next seen arriving at another switch: from_port, to_port, packets."""
    stop = F.struct("t", "capture_direction", "switch_name", "port_id").alias("stop")
    stops = seen.select(*FLOW, "ip_id", F.floor(F.col("t") / CELL_US).alias("cell"), stop)
    # Neighbours within a second first, then from one second to the next: senders that number no packets make one long packet of a flow.
    within = stops.withColumn("before", F.lag("stop").over(Window.partitionBy(*FLOW, "ip_id", "cell").orderBy("stop"))).select("before", "stop")
    cells = stops.groupBy(*FLOW, "ip_id", "cell").agg(F.min("stop").alias("stop"), F.max("stop").alias("last"))
    between = cells.withColumn("before", F.lag("last").over(Window.partitionBy(*FLOW, "ip_id").orderBy("cell"))).select("before", "stop")
    moved = F.expr("before.capture_direction = 'out' and stop.capture_direction = 'in' and before.switch_name <> stop.switch_name")
    return (within.unionByName(between).where(moved)
            .groupBy(F.col("before.port_id").alias("from_port"), F.col("stop.port_id").alias("to_port")).agg(F.count("*").alias("packets")))


def link_discovery(packets: DataFrame, docs: DataFrame) -> DataFrame:
    """Where each switch port's packets arrive next, against the link that the topology documents.

    ``status`` is ``confirmed``, ``miswired`` (most packets arrive at another
    port than documented), ``undocumented`` (packets leave to another switch
    where no link is known) or ``unseen``. ``packets`` are decoded captures
    with the switch, port and direction of each.
    """
    ports = topology_ports(docs).select(F.col("id").alias("port_id"), "switch_name", "port_number",
                                        F.concat("switch_name", F.lit("-eth"), F.col("port_number")).alias("port"))
    name = ports.select("port_id", "port")
    observed = (_handovers(_seen(packets)).groupBy(F.col("from_port").alias("port_id"))
                .agg(F.sum("packets").alias("handovers"), F.min(F.struct((-F.col("packets")).alias("less"), "to_port")).alias("top"))
                .select("port_id", "handovers", (-F.col("top.less")).alias("to_observed_peer"), F.col("top.to_port").alias("observed")))
    documented = _ends(docs).groupBy(F.col("from_port").alias("port_id")).agg(F.min("to_port").alias("documented"))
    rows = (documented.join(observed, "port_id", "full").join(ports.drop("port"), "port_id")
            .join(name.toDF("documented", "documented_peer"), "documented", "left").join(name.toDF("observed", "observed_peer"), "observed", "left"))
    status = (F.when(F.col("observed").isNull(), "unseen").when(F.col("documented").isNull(), "undocumented")
              .when(F.col("observed") == F.col("documented"), "confirmed").otherwise("miswired"))
    return rows.select("port_id", "switch_name", "port_number", "documented_peer", "observed_peer", F.coalesce("handovers", F.lit(0)).alias("handovers"),
                       F.coalesce("to_observed_peer", F.lit(0)).alias("to_observed_peer"), status.alias("status"))
