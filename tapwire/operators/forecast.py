"""Forecast link load from its per-second history.

Per switch link and direction, the load of every second from the first to
the last busy one (idle seconds count as zero) is fitted with a
least-squares line. The fit needs only five sums per link direction
(``n``, ``Σx``, ``Σx²``, ``Σy``, ``Σxy``; the first three follow from the
time span in closed form), so it is a plain aggregate over per-second
loads. The forecast for minute ``h`` after the last second is the line's
mean over that minute, never below zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwire.operators.captures import attributed_decode
from tapwire.operators.load import switch_link_sides
from tapwire.operators.topology import topology_links


def per_second_link_load(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Bits per second of absolute capture time per switch link and direction (outbound captures)."""
    sides = F.broadcast(switch_link_sides(links))
    out = rows.filter((F.col("capture_direction") == "out") & F.col("total_length").isNotNull())
    return (out.join(sides, out["port_id"] == sides["port_id"])
            .groupBy("link_id", "direction", F.floor(F.unix_micros("event_time") / 1_000_000).alias("second"))
            .agg((F.sum("total_length") * 8).alias("bits")))


def forecast_load(per_second: DataFrame, minutes: int = 5) -> DataFrame:
    """Trend fit over the whole history and forecast for the next ``minutes`` minutes."""
    fit = per_second.groupBy("link_id", "direction").agg(
        F.min("second").alias("t0"), F.max("second").alias("t1"),
        F.sum("bits").cast("double").alias("sy"),
        F.sum(F.col("bits").cast("double") * F.col("second")).alias("sty"))
    n = (F.col("t1") - F.col("t0") + 1).cast("double")
    # x = second - t0; Σxy = Σ(second * y) - t0 * Σy
    sxy = F.col("sty") - F.col("t0") * F.col("sy")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    denom = n * sxx - sx * sx
    slope = F.coalesce(F.try_divide(n * sxy - sx * F.col("sy"), denom), F.lit(0.0))
    fitted = fit.select("link_id", "direction", "t0", "t1", n.alias("n"), (F.col("sy") / n).alias("mean_bps"),
                        slope.alias("trend_bps_per_s"),
                        ((F.col("sy") - slope * sx) / n).alias("intercept"))
    horizons = F.explode(F.sequence(F.lit(1), F.lit(minutes)))
    out = fitted.select("*", horizons.alias("horizon_minute"))
    center = (F.col("n") - 1) + (F.col("horizon_minute") - 1) * 60 + 30.5
    return out.select(
        "link_id", "direction", F.col("horizon_minute").cast("int"),
        F.timestamp_seconds(F.col("t1") + 1 + (F.col("horizon_minute") - 1) * 60).alias("minute_start"),
        F.greatest(F.col("intercept") + F.col("trend_bps_per_s") * center, F.lit(0.0)).alias("forecast_bps"),
        F.col("n").cast("bigint").alias("history_seconds"), "mean_bps", "trend_bps_per_s")


def link_load_forecast(blobs: DataFrame, docs: DataFrame, minutes: int = 5) -> DataFrame:
    """Forecast the next ``minutes`` minutes of load on each switch link from decoded captures."""
    rows = attributed_decode(blobs, docs)
    return forecast_load(per_second_link_load(rows, topology_links(docs)), minutes)
