"""Decode capture files into packet rows, and analyses that need absolute capture time.

Files are attributed to switch ports by their base name *before* any bytes
are read, so files on unknown ports are never opened; frames are then cut
out in Python per file and every header field is decoded by Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwire.operators.parsing import attribute, loaded_rows, packet_headers, parse_lines
from tapwire.operators.topology import topology_links
from tapwire.schemas import CAPTURE_PACKET_COLUMNS, FLOW_KEY
from tapwire.sources.captures import (PCAP_MAGIC, PCAPNG_SHB, capture_records, capture_scan, converted_paths, file_formats,
                                      is_capture, pending_captures)

DECODE_COLUMNS = ["source_file", "packet_number", "event_time", "ts_us", "timestamp_seconds", "total_length",
                  "src_ip", "dst_ip", "protocol", "src_l4_port", "dst_l4_port", "seq", "ack", "window_size",
                  "tcp_flag_set", "mss", "sack_perm", "tsval", "tsecr", "window_scale", "payload_length"]


def decode_records(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded capture rows with absolute (``event_time``) and per-file relative clocks, and ``extra`` record columns."""
    return records.select(
        "source_file", "packet_number",
        F.timestamp_micros("event_us").alias("event_time"), "ts_us",
        (F.col("ts_us") / F.lit(1_000_000.0)).alias("timestamp_seconds"),
        "total_length", *DECODE_COLUMNS[6:], *extra)


def capture_decode(blobs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per complete record of every capture file, with header fields decoded."""
    return decode_records(capture_records(blobs.filter(is_capture(F.col("path")))), extra)


def _attributed_files(blobs: DataFrame, docs: DataFrame) -> DataFrame:
    files = blobs.filter(is_capture(F.col("path")))
    return attribute(files, docs, name_col="path")


def pending_attributed(blobs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Capture files without a text dump, with their attribution (``status``, ``port_id``, ...)."""
    pending = pending_captures(blobs, lines).select("path")
    return _attributed_files(blobs.join(pending, "path", "left_semi"), docs)


def attributed_decode(blobs: DataFrame, docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded rows of capture files attributed ``ok``, with switch, port id and direction."""
    ok = _attributed_files(blobs, docs).filter(F.col("status") == "ok")
    meta = ok.select(F.col("path").alias("source_file"), "switch_name", "port_id", "capture_direction")
    decoded = capture_decode(ok.select("path", "content"), extra)
    # One row per attributed file, bounded by the number of files; joined on the file name.
    return decoded.join(meta, "source_file")


def flags_text(flag_set: F.Column) -> F.Column:
    """``[A, B]`` from a flag list, ``''`` when it is empty or NULL."""
    return F.when(F.size(F.coalesce(flag_set, F.array().cast("array<string>"))) > 0,
                  F.concat(F.lit("["), F.array_join(flag_set, ", "), F.lit("]"))).otherwise(F.lit(""))


def capture_ingest(blobs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Packet rows of capture files that have no text dump, attributed to switch ports.

    ``id`` is unique over the output (numbered per partition after decoding).
    """
    pending = pending_captures(blobs, lines).select("path")
    files = blobs.join(pending, "path", "left_semi")
    rows = attributed_decode(files, docs)
    out = F.col("capture_direction")
    return rows.select(
        F.monotonically_increasing_id().alias("id"),
        "source_file", "packet_number", "event_time", "ts_us", "timestamp_seconds", "src_ip", "dst_ip",
        "protocol", "total_length", flags_text(F.col("tcp_flag_set")).alias("tcp_flags"), "seq", "ack",
        "window_size", "payload_length", "mss", "sack_perm", "tsval", "tsecr", "window_scale",
        "capture_direction",
        F.when(out == "out", F.col("port_id")).alias("src_port_id"),
        F.when(out == "in", F.col("port_id")).alias("dst_port_id"),
        "src_l4_port", "dst_l4_port",
    ).select(*CAPTURE_PACKET_COLUMNS)


def capture_rejects(blobs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Pending capture files that can't be loaded: ``source_file, reason``.

    Reasons: the file name's attribution status (``bad_name``,
    ``unknown_port``), or ``bad_magic`` for unreadable files on known ports.
    """
    # Only the magic number is looked at, so no more of a file is moved.
    files = pending_attributed(blobs.withColumn("content", F.substring("content", 1, 4)), lines, docs)
    by_name = files.filter(F.col("status") != "ok").select(F.col("path").alias("source_file"),
                                                         F.col("status").alias("reason"))
    magic = F.substring(F.col("content"), 1, 4)
    known = [F.lit(m) for m in (*PCAP_MAGIC, PCAPNG_SHB)]
    bad = files.filter((F.col("status") == "ok") & ~magic.isin(*known)).select(F.col("path").alias("source_file"), F.lit("bad_magic").alias("reason"))
    return by_name.unionByName(bad)


def capture_inventory(blobs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file of the capture folders: format, byte order, clock unit, snap length, records, truncation."""
    formats = file_formats(blobs)
    done = converted_paths(lines).withColumn("has_text_dump", F.lit(True))
    out = formats.join(done, "path", "left")
    ok = F.col("kind") != "other"
    return out.select("path", F.substring_index("path", "/", 1).alias("run"), "kind",
                      F.when(ok, F.col("byte_order")).alias("byte_order"),
                      F.when(ok, F.col("time_unit")).alias("time_unit"),
                      F.when(ok, F.col("snap_length")).alias("snap_length"),
                      F.when(ok, F.col("records")).alias("records"),
                      F.when(ok, F.col("truncated")).alias("truncated"),
                      F.coalesce(F.col("has_text_dump"), F.lit(False)).alias("has_text_dump"))


def traffic_trend(blobs: DataFrame, docs: DataFrame) -> DataFrame:
    """Packets and bytes per switch, direction and minute of absolute capture time (UTC)."""
    rows = attributed_decode(blobs, docs)
    return (rows.groupBy("switch_name", "capture_direction",
                         F.date_trunc("minute", F.col("event_time")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("packets"), F.sum("total_length").cast("bigint").alias("bytes")))


HOP_KEY = ["run", "src_ip", "dst_ip", "src_l4_port", "dst_l4_port", "seq", "ack", "tsval", "total_length"]


def hop_latency(blobs: DataFrame, docs: DataFrame) -> DataFrame:
    """Time packets take to cross each switch link, pairing departure and arrival captures.

    For link direction forward, departures are ``out`` rows at port1 and
    arrivals ``in`` rows at port2 (reverse: the other way round), matched
    within a run on addresses, ports, sequence and acknowledgement numbers,
    TSval and frame length. Among equal keys the k-th departure (by time)
    pairs with the k-th arrival.
    """
    rows = (attributed_decode(blobs, docs)
            .filter((F.col("protocol") == "TCP") & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()
                    & F.col("src_l4_port").isNotNull() & F.col("dst_l4_port").isNotNull()
                    & F.col("seq").isNotNull() & F.col("ack").isNotNull() & F.col("tsval").isNotNull()
                    & F.col("total_length").isNotNull())
            .withColumn("run", F.substring_index("source_file", "/", 1)))
    links = topology_links(docs).filter(F.col("link_type") == "switch-switch")
    sides = (links.select(F.col("id").alias("link_id"), F.lit("forward").alias("direction"),
                          F.col("port1_id").alias("dep_port"), F.col("port2_id").alias("arr_port"))
             .unionByName(links.select(F.col("id").alias("link_id"), F.lit("reverse").alias("direction"),
                                       F.col("port2_id").alias("dep_port"), F.col("port1_id").alias("arr_port"))))
    roles = (sides.select("link_id", "direction", F.col("dep_port").alias("port_id"),
                          F.lit("out").alias("capture_direction"), F.lit("dep").alias("role"))
             .unionByName(sides.select("link_id", "direction", F.col("arr_port").alias("port_id"),
                                       F.lit("in").alias("capture_direction"), F.lit("arr").alias("role"))))
    # The link table derives from the single topology document.
    keyed = rows.join(F.broadcast(roles), ["port_id", "capture_direction"])
    key = ["link_id", "direction", *HOP_KEY]
    order = Window.partitionBy(*key, "role").orderBy("event_time", "source_file", "packet_number")
    ranked = keyed.withColumn("k", F.row_number().over(order))
    t = F.unix_micros("event_time")
    pairs = (ranked.groupBy(*key, "k")
             .agg(F.max(F.when(F.col("role") == "dep", t)).alias("t_dep"),
                  F.max(F.when(F.col("role") == "arr", t)).alias("t_arr"))
             .filter(F.col("t_dep").isNotNull() & F.col("t_arr").isNotNull()))
    latency = F.col("t_arr") - F.col("t_dep")
    return (pairs.groupBy("link_id", "direction")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(latency).alias("mean_latency_us"),
                 F.max(latency).alias("max_latency_us")))


def text_capture_reconcile(blobs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare each capture file with the text dump made from it, record by record.

    Records pair on ``packet_number``; a pair matches when frame lengths
    are equal and the times differ by at most 1 µs. The text side is the
    dump's loaded rows, or its well-formed header rows if the dump's name
    is not attributed to a port.
    """
    caps = capture_scan(blobs).select("path").join(converted_paths(lines), "path")
    cap_rows = (capture_decode(blobs.join(caps, "path", "left_semi"))
                .select(F.col("source_file").alias("path"), "packet_number",
                        F.col("total_length").alias("c_len"), F.col("ts_us").alias("c_us")))
    parsed = parse_lines(lines.join(caps.select(F.concat("path", F.lit(".txt")).alias("source_file")),
                                    "source_file", "left_semi"), docs)
    loaded = loaded_rows(parsed).select("source_file", "packet_number", "total_length", "timestamp_seconds")
    headers = (packet_headers(lines.join(
        parsed.filter(F.col("status") != "ok").select("source_file").distinct(), "source_file", "left_semi"))
        .select("source_file", "packet_number", "total_length", "timestamp_seconds"))
    text_rows = (loaded.unionByName(headers)
                 .select(F.expr("substring(source_file, 1, length(source_file) - 4)").alias("path"),
                         "packet_number", F.col("total_length").alias("t_len"),
                         F.round(F.col("timestamp_seconds") * 1_000_000.0).cast("bigint").alias("t_us")))
    in_c = F.col("_c").isNotNull()
    in_t = F.col("_t").isNotNull()
    both = (cap_rows.withColumn("_c", F.lit(1))
            .join(text_rows.withColumn("_t", F.lit(1)), ["path", "packet_number"], "full"))
    match = in_c & in_t & F.coalesce(F.col("c_len") == F.col("t_len"), F.lit(False)) \
        & F.coalesce(F.abs(F.col("c_us") - F.col("t_us")) <= 1, F.lit(False))
    out = both.groupBy("path").agg(
        F.count_if(in_c).alias("capture_records"),
        F.count_if(in_t).alias("text_rows"),
        F.count_if(match).alias("matched"),
        F.count_if(in_c & in_t & ~match).alias("mismatched"),
        F.count_if(in_c & ~in_t).alias("only_capture"),
        F.count_if(in_t & ~in_c).alias("only_text"))
    return caps.join(out, "path", "left").select(
        "path", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                  ["capture_records", "text_rows", "matched", "mismatched", "only_capture", "only_text"]])


def summary_text(rows: DataFrame) -> F.Column:
    """One-line text summary of a decoded packet, in the layout of the text dumps.

    ``frame  time  src → dst  PROTO  length  [sport → dport] [flags] Seq= Ack= Win= Len= MSS= SACK_PERM TSval= TSecr= WS=``

    Packets without ports say so in words, since a dump line needs some
    information after its length to be loaded. Unknown addresses and protocols read ``-``.
    """
    def kv(key, col):
        return F.when(F.col(col).isNotNull(), F.concat(F.lit(f" {key}="), F.col(col).cast("string")))

    ports = F.when(F.col("src_l4_port").isNotNull(),
                   F.concat(F.lit(" "), F.col("src_l4_port").cast("string"), F.lit(" → "),
                            F.col("dst_l4_port").cast("string")))
    flags = F.when(F.size(F.coalesce("tcp_flag_set", F.array().cast("array<string>"))) > 0,
                   F.concat(F.lit(" "), flags_text(F.col("tcp_flag_set"))))
    tcp = F.col("protocol") == "TCP"
    return F.concat(
        F.format_string("%7d %12.6f ", F.col("packet_number"), F.col("timestamp_seconds")),
        F.coalesce(F.col("src_ip"), F.lit("-")), F.lit(" → "), F.coalesce(F.col("dst_ip"), F.lit("-")),
        F.lit(" "), F.coalesce(F.col("protocol"), F.lit("-")), F.lit(" "), F.col("total_length").cast("string"),
        F.coalesce(ports, F.lit(" no transport ports")), F.coalesce(flags, F.lit("")),
        F.coalesce(F.when(tcp, kv("Seq", "seq")), F.lit("")),
        F.coalesce(F.when(tcp, kv("Ack", "ack")), F.lit("")),
        F.coalesce(F.when(tcp, kv("Win", "window_size")), F.lit("")),
        F.coalesce(kv("Len", "payload_length"), F.lit("")),
        F.coalesce(F.when(tcp, kv("MSS", "mss")), F.lit("")),
        F.when(tcp & F.col("sack_perm"), F.lit(" SACK_PERM")).otherwise(F.lit("")),
        F.coalesce(F.when(tcp, kv("TSval", "tsval")), F.lit("")),
        F.coalesce(F.when(tcp, kv("TSecr", "tsecr")), F.lit("")),
        F.coalesce(F.when(tcp, kv("WS", "window_scale")), F.lit("")),
    )


def capture_convert(blobs: DataFrame, lines: DataFrame) -> DataFrame:
    """Text dump lines for every pending capture file, named ``<capture path>.txt``.

    Columns match the dump-line table (``source_file``, ``file_modified``,
    ``line_no``, ``value``), so the result can be appended to it and loaded
    by the text path.
    """
    pending = pending_captures(blobs, lines).select("path")
    files = blobs.join(pending, "path", "left_semi")
    decoded = capture_decode(files)
    modified = files.select(F.col("path").alias("source_file"), F.col("modification_time").alias("file_modified"))
    rows = decoded.join(modified, "source_file")
    return rows.select(F.concat("source_file", F.lit(".txt")).alias("source_file"), "file_modified",
                       F.col("packet_number").alias("line_no"), summary_text(rows).alias("value"))
