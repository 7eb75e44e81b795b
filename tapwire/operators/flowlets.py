"""Flowlets: runs of one flow's packets with no gap above a threshold.

A row starts a flowlet when it is the first of its flow or follows the
previous row of the flow (in time order) by more than ``gap``.

How it is computed without sorting a whole flow in one task:

1. Time is cut into cells a quarter of the gap wide (``cell = floor(t / w)``,
   monotone in ``t``). Two rows of one cell are less than ``gap`` apart, so
   a flowlet can only start at the first row of a cell. Each
   ``(flow, cell)`` is reduced by a plain aggregate (``min``, ``max``,
   count, bytes), which Spark combines map-side, so a hot flow or a hot
   instant never lands whole in one task.
2. Per flow, cells are ordered and ``lag`` gives the previous cell's last
   time; the first row of a cell starts a flowlet when it is the flow's
   first or ``min(cell) - max(previous cell) > gap``, evaluated on the real
   times. The number of cells of a flow is bounded by its time span
   divided by ``w``, not by its number of rows.

With ``exact=True`` times are whole microseconds (``ts_us``) and the test
is on integers, so a gap of exactly 50 ms never splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwire.schemas import FLOW_KEY

GAP_SECONDS = 0.05


def outbound_flow_rows(packets: DataFrame) -> DataFrame:
    """Outbound rows with both L4 ports: the rows flowlets are counted over."""
    return packets.filter((F.col("capture_direction") == "out") & F.col("src_l4_port").isNotNull()
                          & F.col("dst_l4_port").isNotNull())


def micros(seconds: F.Column) -> F.Column:
    """Seconds as whole microseconds, rounded to the nearest integer."""
    return F.round(seconds * F.lit(1_000_000.0)).cast("bigint")


def flowlet_cells(rows: DataFrame, key: list[str], time_col: str, gap, exact: bool) -> DataFrame:
    """Per ``(key, cell)``: first and last time, rows, bytes and whether the cell starts a flowlet.

    ``time_col`` is a double in seconds (``exact=False``) or a bigint in
    microseconds (``exact=True``); ``gap`` is in the same unit.
    """
    t = F.col(time_col)
    if exact:
        width = max(int(gap) // 4, 1) if gap > 0 else None
        cell = (t.cast("bigint") if width is None
                else F.floor(t / F.lit(width)).cast("bigint"))
    else:
        width = float(gap) / 4.0 if gap > 0 else None
        cell = F.floor(t / F.lit(width)) if width is not None else t
    cells = (rows.groupBy(*key, cell.alias("cell"))
             .agg(F.min(time_col).alias("first_t"), F.max(time_col).alias("last_t"),
                  F.count(F.lit(1)).alias("packets"), F.sum("total_length").alias("bytes")))
    w = Window.partitionBy(*key).orderBy("cell")
    prev_last = F.lag("last_t").over(w)
    return cells.withColumn(
        "starts", F.when(prev_last.isNull() | ((F.col("first_t") - prev_last) > F.lit(gap)), 1).otherwise(0))


def _gap_for(exact: bool, gap_seconds: float):
    return int(round(gap_seconds * 1_000_000)) if exact else gap_seconds


def flowlet_count(packets: DataFrame, gap: float = GAP_SECONDS, exact: bool = False) -> DataFrame:
    """Number of outbound flowlets (one row, 0 on empty input)."""
    rows = outbound_flow_rows(packets)
    if exact:
        rows = rows.withColumn("_t", micros(F.col("timestamp_seconds")))
    else:
        rows = rows.withColumn("_t", F.col("timestamp_seconds"))
    cells = flowlet_cells(rows, FLOW_KEY, "_t", _gap_for(exact, gap), exact)
    return cells.agg(F.coalesce(F.sum("starts"), F.lit(0)).cast("bigint").alias("estimated_outbound_flowlet_count"))


FLOWLET_COUNT_SQL = """
WITH r AS (
  SELECT src_ip, dst_ip, src_l4_port, dst_l4_port, protocol, timestamp_seconds AS t,
         lag(timestamp_seconds) OVER (PARTITION BY src_ip, dst_ip, src_l4_port, dst_l4_port, protocol
                                      ORDER BY timestamp_seconds) AS prev
  FROM store_packets
  WHERE capture_direction = 'out' AND src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL)
SELECT CAST(count(*) FILTER (WHERE prev IS NULL OR t - prev > 0.05) AS BIGINT) AS estimated_outbound_flowlet_count
FROM r
"""

FLOWLET_COUNT_EXACT_SQL = """
WITH r AS (
  SELECT CAST(round(timestamp_seconds * 1000000) AS BIGINT) AS t,
         lag(CAST(round(timestamp_seconds * 1000000) AS BIGINT)) OVER (
           PARTITION BY src_ip, dst_ip, src_l4_port, dst_l4_port, protocol ORDER BY timestamp_seconds) AS prev
  FROM store_packets
  WHERE capture_direction = 'out' AND src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL)
SELECT CAST(count(*) FILTER (WHERE prev IS NULL OR t - prev > 50000) AS BIGINT) AS estimated_outbound_flowlet_count
FROM r
"""


def flowlet_count_per_port(packets: DataFrame, ports: DataFrame, switches: DataFrame,
                           gap: float = GAP_SECONDS) -> DataFrame:
    """Flows and flowlets per outbound switch port, so hops of one flow don't interleave."""
    from tapwire.operators.traffic import port_names

    rows = outbound_flow_rows(packets).withColumn("_t", F.col("timestamp_seconds"))
    key = ["src_port_id"] + FLOW_KEY
    cells = flowlet_cells(rows, key, "_t", gap, False)
    per_flow = cells.groupBy(*key).agg(F.sum("starts").alias("flowlets"))
    per_port = per_flow.groupBy("src_port_id").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("flowlets").cast("bigint").alias("flowlets"))
    names = port_names(ports, switches).withColumnRenamed("port_id", "src_port_id")
    return (per_port.join(names, "src_port_id", "left")
            .select("src_port_id", "switch_name", "port_number", "flows", "flowlets"))


FLOWLET_COUNT_PER_PORT_SQL = """
WITH r AS (
  SELECT src_port_id, src_ip, dst_ip, src_l4_port, dst_l4_port, protocol, timestamp_seconds AS t,
         lag(timestamp_seconds) OVER (PARTITION BY src_port_id, src_ip, dst_ip, src_l4_port, dst_l4_port, protocol
                                      ORDER BY timestamp_seconds) AS prev
  FROM store_packets
  WHERE capture_direction = 'out' AND src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL),
a AS (
  SELECT src_port_id, count(DISTINCT (src_ip, dst_ip, src_l4_port, dst_l4_port, protocol)) AS flows,
         count(*) FILTER (WHERE prev IS NULL OR t - prev > 0.05) AS flowlets
  FROM r GROUP BY src_port_id)
SELECT a.src_port_id, s.name AS switch_name, p.port_number, a.flows, a.flowlets
FROM a LEFT JOIN store_ports p ON a.src_port_id = p.id LEFT JOIN store_switches s ON p.switch_id = s.id
"""


def flowlets(rows: DataFrame, key: list[str], time_col: str, gap, exact: bool) -> DataFrame:
    """One row per flowlet: ``key``, ``flowlet_index`` (1, 2, ... by time), first/last time, packets, bytes."""
    cells = flowlet_cells(rows, key, time_col, gap, exact)
    w = Window.partitionBy(*key).orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    indexed = cells.withColumn("flowlet_index", F.sum("starts").over(w).cast("int"))
    return (indexed.groupBy(*key, "flowlet_index")
            .agg(F.min("first_t").alias("start_t"), F.max("last_t").alias("end_t"),
                 F.sum("packets").cast("bigint").alias("packets"),
                 F.sum("bytes").cast("bigint").alias("bytes")))


def flowlet_table(packets: DataFrame, gap: float = GAP_SECONDS) -> DataFrame:
    """One row per outbound flowlet with its start, end, packets and bytes."""
    rows = outbound_flow_rows(packets).withColumn("_t", F.col("timestamp_seconds"))
    out = flowlets(rows, FLOW_KEY, "_t", gap, False)
    return out.select(*FLOW_KEY, "flowlet_index", F.col("start_t").alias("start_ts"),
                      F.col("end_t").alias("end_ts"), "packets", "bytes")


FLOWLET_TABLE_SQL = """
WITH r AS (
  SELECT src_ip, dst_ip, src_l4_port, dst_l4_port, protocol, timestamp_seconds AS t, total_length,
         lag(timestamp_seconds) OVER (PARTITION BY src_ip, dst_ip, src_l4_port, dst_l4_port, protocol
                                      ORDER BY timestamp_seconds) AS prev
  FROM store_packets
  WHERE capture_direction = 'out' AND src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL),
s AS (
  SELECT *, CASE WHEN prev IS NULL OR t - prev > 0.05 THEN 1 ELSE 0 END AS st FROM r),
i AS (
  SELECT *, CAST(sum(st) OVER (PARTITION BY src_ip, dst_ip, src_l4_port, dst_l4_port, protocol
                               ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS flowlet_index
  FROM s)
SELECT src_ip, dst_ip, src_l4_port, dst_l4_port, protocol, flowlet_index,
       min(t) AS start_ts, max(t) AS end_ts, count(*) AS packets, CAST(sum(total_length) AS BIGINT) AS bytes
FROM i GROUP BY ALL
"""
