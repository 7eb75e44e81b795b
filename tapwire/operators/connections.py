"""TCP connections in captures: relative numbers and scaled windows, and streams put together as received.

Running counts and sums over a long connection are taken in two steps, inside
short cells first and then over one row per cell, so that no task has to order
all packets of a busy pair of hosts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwire.operators.hosts import host_ports
from tapwire.operators.traffic import run_of

PAIR = ["run", "end_a", "end_b"]
CELL_US = 1_000_000
STREAM = ["source_file", "src_ip", "dst_ip", "src_l4_port", "dst_l4_port", "connection"]
CELL_PACKETS = 100_000
CELL_BYTES = 1 << 24
WRAP = 1 << 32


def _tcp_records(packets: DataFrame) -> DataFrame:
    """TCP records with the pair of ends that they belong to; ``from_a`` tells which end sent one."""
    sender, receiver = (F.struct(F.col(f"{end}_ip").alias("ip"), F.col(f"{end}_l4_port").alias("port")) for end in ("src", "dst"))
    has = lambda flag: F.coalesce(F.array_contains("tcp_flag_set", flag), F.lit(False))
    return packets.where("protocol = 'TCP' and window_size is not null").select(
        "source_file", "packet_number", run_of(F.col("source_file")).alias("run"), F.unix_micros("event_time").alias("t"),
        F.least(sender, receiver).alias("end_a"), F.greatest(sender, receiver).alias("end_b"), (sender <= receiver).alias("from_a"),
        "src_ip", "dst_ip", "src_l4_port", "dst_l4_port", "seq", "ack", "window_size", "window_scale", "payload_length",
        has("SYN").alias("syn"), has("ACK").alias("with_ack"), has("FIN").alias("fin"), has("RST").alias("rst"))


def _numbered(records: DataFrame) -> DataFrame:
    """Add ``connection``: how many connections of the pair have begun by the time of each record."""
    records = records.withColumn("cell", F.floor(F.col("t") / CELL_US)).withColumn("begun", F.lit(0).cast("long"))
    starts = records.where("syn and not with_ack").groupBy(*PAIR, "from_a", "seq").agg(F.min("t").alias("t"))
    starts = starts.groupBy(*PAIR, "t").agg(F.count("*").alias("begun")).withColumn("cell", F.floor(F.col("t") / CELL_US))
    before = Window.partitionBy(*PAIR).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (records.select(*PAIR, "cell", "begun").unionByName(starts.select(*PAIR, "cell", "begun"))
             .groupBy(*PAIR, "cell").agg(F.sum("begun").alias("begun")).withColumn("begun", F.sum("begun").over(before)))
    # What began in earlier cells counts from just before the cell's first microsecond.
    carried = cells.where("begun > 0").select(*PAIR, "cell", (F.col("cell") * CELL_US - 1).alias("t"), "begun")
    so_far = Window.partitionBy(*PAIR, "cell").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (records.unionByName(starts, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
            .withColumn("connection", F.sum("begun").over(so_far).cast("int")).where("source_file is not null").drop("begun", "cell"))


def _relative(packets: DataFrame) -> DataFrame:
    records = _numbered(_tcp_records(packets))
    key = [*PAIR, "connection"]

    def of_end(sent: str, prefix: str) -> list[F.Column]:
        first = lambda rows, *what: F.min(F.when(F.expr(f"{sent} and {rows}"), F.struct("t", *what)))
        return [F.coalesce(first("syn", "seq")["seq"], first("true", "seq")["seq"] - 1).alias(f"{prefix}_base"),
                first("syn and window_scale is not null", "seq", "window_scale")["window_scale"].alias(f"{prefix}_scale")]

    ends = records.groupBy(*key).agg(*of_end("from_a", "a"), *of_end("not from_a", "b"))
    # An end that talks to itself is its own other end.
    own = F.when(F.col("from_a"), F.col("a_base")).otherwise(F.col("b_base"))
    other = F.when(F.col("from_a") & (F.col("end_a") != F.col("end_b")), F.col("b_base")).otherwise(F.col("a_base"))
    own_scale = F.when(F.col("from_a"), F.col("a_scale")).otherwise(F.col("b_scale"))
    scaled = F.expr("not syn and a_scale is not null and (b_scale is not null or end_a = end_b)")
    return records.join(ends, key).select(
        "*", F.pmod(F.col("seq") - own, F.lit(WRAP)).alias("relative_seq"),
        F.when(F.col("with_ack"), F.pmod(F.col("ack") - other, F.lit(WRAP))).alias("relative_ack"),
        (F.col("window_size").cast("long") * F.when(scaled, own_scale).otherwise(1)).alias("window_bytes"))


def tcp_relative_numbers(packets: DataFrame) -> DataFrame:
    """Connection number, sequence numbers counted from its start, and window in bytes, per captured TCP packet.

    ``packets`` has the columns of decoded captures. Two ends that use the
    same ports again start a new connection with each new SYN; a repeated SYN
    starts none, and packets before the first SYN belong to connection 0. An
    end's numbers count from its SYN, or from its first packet where the
    handshake was not captured. Windows are scaled only if both ends agreed to it.
    """
    return _relative(packets).select("source_file", "packet_number", "connection", "relative_seq", "relative_ack", "window_bytes")


def _positions(records: DataFrame) -> DataFrame:
    """Add ``position``: the relative number carried on past 4 GB, each as near as it can be to the one before."""
    step = lambda now, before: F.pmod(now - before + WRAP // 2, F.lit(WRAP)) - WRAP // 2
    rows = records.withColumn("cell", F.floor(F.col("packet_number") / CELL_PACKETS))
    inside = Window.partitionBy(*STREAM, "cell").orderBy("packet_number")
    moved = F.coalesce(step(F.col("relative_seq"), F.lag("relative_seq").over(inside)), F.lit(0))
    rows = rows.withColumn("moved", moved).withColumn("moved", F.sum("moved").over(inside))
    cells = rows.groupBy(*STREAM, "cell").agg(F.min(F.struct("packet_number", "relative_seq"))["relative_seq"].alias("first"),
                                              F.max(F.struct("packet_number", "relative_seq", "moved")).alias("last"))
    along = Window.partitionBy(*STREAM).orderBy("cell")
    entered = step(F.col("first"), F.coalesce(F.lag("last.relative_seq").over(along), F.lit(0)))
    cells = cells.withColumn("start", entered + F.coalesce(F.lag("last.moved").over(along), F.lit(0))).select(
        *STREAM, "cell", F.sum("start").over(along).alias("start"))
    return rows.join(cells, [*STREAM, "cell"]).withColumn("position", F.col("start") + F.col("moved"))


def _joined(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Join stretches ``[start, stop)`` that touch or overlap within the same keys; ``carried`` adds up."""
    earlier = Window.partitionBy(*keys).orderBy("start", "stop")
    reached = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("long")
    return (stretches.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "stretch").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("carried").alias("carried")).drop("stretch"))


def tcp_reassembly(packets: DataFrame, files: DataFrame, docs: DataFrame) -> DataFrame:
    """Per TCP stream, as captured where it leaves for its receiver: bytes sent, delivered, repeated and missing, and gaps.

    ``files`` tells each capture's ``status``, ``port_id`` and
    ``capture_direction``. Payloads are stretches of stream positions. They are
    joined within ranges of 16 MB first, and only what remains is joined over
    the whole stream. A FIN tells how far the stream goes where its last bytes are missing.
    """
    last_hops = (files.where("status = 'ok' and capture_direction = 'out'").join(F.broadcast(host_ports(docs).select("port_id").distinct()), "port_id", "left_semi")
                 .select(F.col("path").alias("source_file")).distinct())
    records = _relative(packets).where("not rst").join(last_hops, "source_file", "left_semi")
    start = F.col("position") + F.col("syn").cast("long")
    size = F.greatest(F.coalesce("payload_length", F.lit(0)), F.lit(0)).cast("long")
    one = F.lit(1).cast("long")
    # A packet without payload or FIN leaves an empty stretch at the stream's start, which counts nothing but keeps the stream.
    stretches = (_positions(records).select(*STREAM, start.alias("from"), size.alias("size"), "fin")
                 .select(*STREAM, F.when(F.expr("size > 0 or fin"), F.greatest("from", one)).otherwise(one).alias("start"),
                         F.when(F.expr("size > 0 or fin"), F.greatest(F.col("from") + F.col("size"), one)).otherwise(one).alias("stop"))
                 .groupBy(*STREAM, "start", "stop").agg(F.count("*").alias("copies")))
    carried = stretches.select(*STREAM, "start", "stop", F.floor(F.col("start") / CELL_BYTES).alias("range"),
                               (F.col("copies") * (F.col("stop") - F.col("start"))).alias("carried"))
    whole = _joined(_joined(carried, [*STREAM, "range"]), STREAM)
    totals = whole.groupBy(*STREAM).agg(
        (F.max("stop") - 1).alias("sent_bytes"), F.sum(F.col("stop") - F.col("start")).alias("delivered_bytes"), F.sum("carried").alias("carried"),
        F.count_if(F.expr("start > 1 and stop > start")).alias("holes"), F.max(F.struct("stop", "start")).alias("last"))
    ends_missing = F.expr("last.start = last.stop and last.stop > 1").cast("long")
    return totals.select(*STREAM, "sent_bytes", "delivered_bytes", (F.col("carried") - F.col("delivered_bytes")).alias("repeated_bytes"),
                         (F.col("sent_bytes") - F.col("delivered_bytes")).alias("missing_bytes"), (F.col("holes") + ends_missing).alias("gaps")).select(
        *STREAM[:5], "connection", "sent_bytes", "delivered_bytes", "repeated_bytes", "missing_bytes", "gaps")
