"""Load jobs: topology tables, text dumps and captures into the store, and store maintenance."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapwire.operators import captures as CA
from tapwire.operators import parsing as PA
from tapwire.operators import topology as TP
from tapwire.operators.quality import dedup_packets
from tapwire.schemas import PACKET_COLUMNS
from tapwire.session import file_batches
from tapwire.sources import store as ST
from tapwire.sources.captures import pending_captures

TOPOLOGY_TABLES = ["switches", "ports", "links", "hosts"]
STORED_PACKET_COLUMNS = PACKET_COLUMNS + ["ts_us", "event_time"]


class TopologyError(ValueError):
    """The topology document has problems that would break a load."""


def validate_topology(docs: DataFrame) -> None:
    """Raise ``TopologyError`` naming every blocking problem (undeclared switch, bad host name)."""
    problems = (TP.topology_validation(docs).filter(F.col("problem").isin(*TP.BLOCKING_PROBLEMS))
                .orderBy("link_pos", "node").collect())
    if problems:
        text = ", ".join(f"{p['problem']} {p['node']} (link {p['link_pos']})" for p in problems)
        raise TopologyError(f"topology document has blocking problems: {text}")


def topology_tables(docs: DataFrame) -> dict[str, DataFrame]:
    return {
        "switches": TP.topology_switches(docs),
        "ports": TP.topology_ports(docs).select("id", "switch_id", "port_number", "description"),
        "links": TP.topology_links(docs),
        "hosts": TP.topology_hosts(docs),
    }


def _counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    rows = [(name, ST.read_versions(spark, path).count()) for name, path in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def read_table_version(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The current version of a table written by ``topology_load`` under ``out``."""
    return ST.read_versions(spark, os.path.join(out, name))


def topology_load(spark: SparkSession, docs: DataFrame, out: str) -> DataFrame:
    """Validate the document, then write the switches, ports, links and hosts tables.

    Each table is written as a new committed version (``sources.store``);
    readers see the latest one, so running it again gives the same tables,
    not doubled ones, and nothing earlier is deleted.
    Returns ``table_name, row_count``.
    """
    validate_topology(docs)
    paths = {}
    for name, df in topology_tables(docs).items():
        paths[name] = os.path.join(out, name)
        ST.write_version(spark, df, paths[name])
    return _counts(spark, paths)


def _text_rows(parsed: DataFrame, base: int) -> DataFrame:
    rows = PA.loaded_rows(parsed, id_col=F.lit(base) + F.col("row_id") * 2)
    from tapwire.operators.flowlets import micros
    return rows.select(*PACKET_COLUMNS, micros(F.col("timestamp_seconds")).alias("ts_us"),
                       F.lit(None).cast("timestamp").alias("event_time"))


def _capture_rows(rows: DataFrame, base: int) -> DataFrame:
    return rows.withColumn("id", F.lit(base) + F.col("id") * 2 + 1).select(*STORED_PACKET_COLUMNS)


def _replace_files(spark: SparkSession, rows: DataFrame, files: DataFrame, table: str) -> None:
    """Give ``table`` the new ``rows`` of ``files`` and keep those of all other files."""
    stored = ST.read_versions(spark, table)
    if stored is not None:
        rows = stored.join(files, "source_file", "left_anti").unionByName(rows)
    ST.write_version(spark, rows, table)


def load_dumps(spark: SparkSession, lines: DataFrame, docs: DataFrame, out: str) -> None:
    """Load the text dumps that ``out`` does not hold yet: ``packets``, ``rejects`` and ``ingest_report``.

    A file counts as done once its packets are committed, which happens last.
    After a stop the next run replaces what was already written of it.
    Rejected files are tried again by every run, with the same result.
    """
    table = os.path.join(out, "packets")
    new_lines = lines.join(ST.committed_files(spark, table), "source_file", "left_anti")
    parsed = PA.parse_lines(new_lines, docs).persist()
    files = parsed.select("source_file").distinct()
    if not parsed.isEmpty():
        _replace_files(spark, PA.ingest_rejects(parsed), files, os.path.join(out, "rejects"))
        _replace_files(spark, PA.ingest_report(new_lines, parsed), files, os.path.join(out, "ingest_report"))
        loaded = parsed.filter(F.col("status") == "ok").select("source_file").distinct()
        if not loaded.isEmpty():
            ST.write_packets(spark, _text_rows(parsed, ST.max_id(spark, table) + 1), table, files=loaded)
    parsed.unpersist()


def load_captures(spark: SparkSession, blobs: DataFrame, lines: DataFrame, docs: DataFrame, out: str) -> None:
    """Load the captures that have no text dump and that ``out`` does not hold yet, in the same order of writes."""
    table = os.path.join(out, "packets")
    converted = lines.select("source_file").distinct()
    pending = blobs.join(ST.committed_files(spark, table).withColumnRenamed("source_file", "path"), "path", "left_anti")
    files = CA.pending_attributed(pending, converted, docs).select(F.col("path").alias("source_file"), "status").persist()
    if not files.isEmpty():
        rejected = CA.capture_rejects(pending, converted, docs).persist()
        rejects = rejected.select("source_file", F.lit(None).cast("bigint").alias("line_no"), "reason", F.lit(None).cast("string").alias("value"))
        _replace_files(spark, rejects, files.select("source_file"), os.path.join(out, "rejects"))
        loaded = files.filter(F.col("status") == "ok").select("source_file").join(rejected, "source_file", "left_anti")
        if not loaded.isEmpty():
            rows = _capture_rows(CA.capture_ingest(pending, converted, docs), ST.max_id(spark, table) + 1)
            with file_batches(spark):
                ST.write_packets(spark, rows, table, files=loaded)
        rejected.unpersist()
    files.unpersist()


def convert_and_load(spark: SparkSession, blobs: DataFrame, lines: DataFrame, docs: DataFrame, out: str) -> None:
    """Convert every capture without a text dump into one, then load these dumps by the text path.

    ``lines`` are the dumps that exist already. The new ones go to ``dumps``
    under ``out`` and are seen only once all are complete; ``packets``,
    ``rejects`` (unreadable captures among them) and ``ingest_report`` stand
    beside them. A run after a stop goes on from there, and a repeated one
    adds nothing.
    """
    dumps = os.path.join(out, "dumps")
    converted, names = ST.read_versions(spark, dumps), lines.select("source_file")
    new = CA.capture_convert(blobs, names if converted is None else names.union(converted.select("source_file")))
    with file_batches(spark):
        if converted is None or not new.isEmpty():
            ST.write_version(spark, new, dumps, slot=uuid.uuid4().hex)
    load_dumps(spark, ST.read_versions(spark, dumps), docs, out)
    unreadable = CA.capture_rejects(blobs, names, docs).filter("reason = 'bad_magic'").select(
        "source_file", F.lit(None).cast("bigint").alias("line_no"), "reason", F.lit(None).cast("string").alias("value"))
    _replace_files(spark, unreadable, unreadable.select("source_file"), os.path.join(out, "rejects"))


def full_load(spark: SparkSession, docs: DataFrame, lines: DataFrame, blobs: DataFrame, out: str) -> DataFrame:
    """Build the topology tables, load every text dump and every capture not yet converted.

    Writes under ``out``: the four topology tables, ``packets`` (batches
    partitioned by direction, committed per file), ``rejects`` and
    ``ingest_report``. A second run, and a run after a stop, leave all
    tables as one complete run does.
    Returns ``table_name, row_count`` for the five store tables.
    """
    topology_load(spark, docs, out)
    load_dumps(spark, lines, docs, out)
    load_captures(spark, blobs, lines, docs, out)
    counts = [(name, read_table_version(spark, out, name).count()) for name in TOPOLOGY_TABLES]
    packets = ST.read_packets(spark, os.path.join(out, "packets"))
    counts.append(("packets", 0 if packets is None else packets.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def packet_sink(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Write packet rows keyed on ``source_file`` (replacing a file's earlier rows) and read the table back."""
    ST.write_packets(spark, rows, table)
    return ST.read_packets(spark, table).select(*PACKET_COLUMNS)


# ---------------------------------------------------------------- dimensions

def dimension_upsert(switches: DataFrame, ports: DataFrame, hosts: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored switches, ports and hosts plus the topology's new ones, with ids for the new ones.

    Natural keys: switch name; (switch name, port number); host name. New
    entities take ``max(stored id) + 1, + 2, ...``: switches in file order,
    ports by topology id, hosts by name. Stored rows keep id and values.
    All inputs are dimension tables, bounded by the topology and the store.
    """
    topo_sw = TP.topology_switches(docs).select(F.col("id").alias("pos"), "name")
    topo_ports = TP.topology_ports(docs).select(F.col("id").alias("pos"), F.col("switch_name").alias("name"),
                                                "port_number")
    topo_hosts = TP.topology_hosts(docs).select("name", "mac_address")

    def numbered(new: DataFrame, stored: DataFrame, order: list[str]) -> DataFrame:
        top = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
        return new.crossJoin(top).withColumn(
            "id", (F.col("_top") + F.row_number().over(Window.orderBy(*order))).cast("int")).drop("_top")

    sw_old = switches.select("id", "name", F.lit(False).alias("is_new"))
    sw_new = numbered(topo_sw.join(switches.select("name"), "name", "left_anti"), switches, ["pos"]) \
        .select("id", "name", F.lit(True).alias("is_new"))
    sw_all = sw_old.unionByName(sw_new)

    names = switches.select(F.col("id").alias("switch_id"), F.col("name"))
    port_old = (ports.join(names, "switch_id", "left")
                .select("id", "name", "port_number", "switch_id", F.lit(False).alias("is_new")))
    port_new = numbered(topo_ports.join(port_old.select("name", "port_number"), ["name", "port_number"], "left_anti"),
                        ports, ["pos"])
    port_new = (port_new.join(sw_all.select(F.col("id").alias("switch_id"), "name"), "name", "left")
                .select("id", "name", "port_number", "switch_id", F.lit(True).alias("is_new")))

    host_old = hosts.select("id", "name", "mac_address", F.lit(False).alias("is_new"))
    host_new = numbered(topo_hosts.join(hosts.select("name"), "name", "left_anti"), hosts, ["name"]) \
        .select("id", "name", "mac_address", F.lit(True).alias("is_new"))

    def shape(df, entity):
        cols = df.columns
        return df.select(
            F.lit(entity).alias("entity"), F.col("id").cast("int").alias("id"), "name",
            (F.col("port_number") if "port_number" in cols else F.lit(None)).cast("int").alias("port_number"),
            (F.col("switch_id") if "switch_id" in cols else F.lit(None)).cast("int").alias("switch_id"),
            (F.col("mac_address") if "mac_address" in cols else F.lit(None)).cast("string").alias("mac_address"),
            "is_new")

    return (shape(sw_all, "switch").unionByName(shape(port_old.unionByName(port_new), "port"))
            .unionByName(shape(host_old.unionByName(host_new), "host")))


def split_dimensions(upserted: DataFrame, switches: DataFrame, ports: DataFrame, hosts: DataFrame) -> dict[str, DataFrame]:
    """Store-shaped switches, ports and hosts tables from ``dimension_upsert`` output; stored rows keep all their values."""
    def table(entity: str, stored: DataFrame, *new) -> DataFrame:
        added = upserted.filter((F.col("entity") == entity) & F.col("is_new")).select(*new)
        return stored.select(*added.columns).unionByName(added)

    return {
        "switches": table("switch", switches, "id", "name", F.lit(None).cast("string").alias("location")),
        "ports": table("port", ports, "id", "switch_id", "port_number", F.lit("auto").alias("description")),
        "hosts": table("host", hosts, "id", "name", F.lit(None).cast("string").alias("ip_address"), "mac_address",
                       F.lit(None).cast("string").alias("location")),
    }


# ---------------------------------------------------------------- resume

def load_resume(packets: DataFrame, lines: DataFrame, docs: DataFrame, ports: DataFrame,
                switches: DataFrame, hosts: DataFrame) -> DataFrame:
    """Merge parsed text dumps into stored packets so that every file's rows appear exactly once.

    A file with parsed rows takes exactly those rows, unless its stored
    rows (duplicate loads removed) already hold the same values, in which
    case the stored rows stay as they are: re-running on the result changes
    nothing. Other stored files keep their rows, duplicate loads removed.
    New rows get ids above the largest stored id; their port ids are the
    store's ids for the same (switch name, port number).
    """
    upserted = dimension_upsert(switches, ports, hosts, docs)
    store_ports = upserted.filter("entity = 'port'").select(F.col("name").alias("switch_name"), "port_number",
                                                             F.col("id").alias("store_port"))
    topo_ports = TP.topology_ports(docs).select(F.col("id").alias("topo_port"), "switch_name", "port_number")
    port_map = F.broadcast(topo_ports.join(store_ports, ["switch_name", "port_number"]).select("topo_port", "store_port"))

    new = PA.text_ingest(lines, docs)
    new = (new.join(port_map.withColumnRenamed("topo_port", "src_port_id"), "src_port_id", "left")
           .withColumn("src_port_id", F.col("store_port")).drop("store_port")
           .join(port_map.withColumnRenamed("topo_port", "dst_port_id"), "dst_port_id", "left")
           .withColumn("dst_port_id", F.col("store_port")).drop("store_port"))

    stored = dedup_packets(packets)
    value_cols = [c for c in PACKET_COLUMNS if c != "id"]

    def fingerprint(df):
        h = F.xxhash64(*value_cols).cast("decimal(20,0)")
        return df.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h"))

    fp_new, fp_old = fingerprint(new), fingerprint(stored)
    # One name per changed file, found from the fingerprints alone; so neither side's packets are moved to be matched.
    replaced_files = F.broadcast(fp_new.join(fp_old, ["source_file", "n", "h"], "left_anti").select("source_file"))
    replace = new.join(replaced_files, "source_file", "left_semi")
    keep = stored.join(replaced_files, "source_file", "left_anti")
    top = packets.agg(F.coalesce(F.max("id"), F.lit(-1)).alias("_top"))
    fresh = (replace.drop("id").crossJoin(top)
             .withColumn("id", F.col("_top") + 1 + F.monotonically_increasing_id()).drop("_top"))
    return keep.select(*PACKET_COLUMNS).unionByName(fresh.select(*PACKET_COLUMNS))


# ---------------------------------------------------------------- JDBC

def jdbc_roundtrip(spark: SparkSession, tables: dict[str, DataFrame], url: str, partitions: int = 4,
                   properties: dict | None = None) -> DataFrame:
    """Write each table to a database table of the same name, read it back in id ranges, compare.

    Returns ``table_name, rows_written, rows_read, equal``; ``equal`` is a
    multiset comparison over all columns (``exceptAll`` both ways).
    """
    props = dict(properties or {})
    out = []
    for name, df in tables.items():
        df.write.mode("overwrite").option("truncate", "false").jdbc(url, name, properties=props)
        bounds = df.agg(F.min("id"), F.max("id")).first()
        lo, hi = (bounds[0] or 0), (bounds[1] or 0)
        back = spark.read.jdbc(url, name, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                               numPartitions=partitions, properties=props)
        back = back.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns])
        written = df.count()
        read = back.count()
        equal = df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()
        out.append((name, written, read, equal))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint, equal boolean")
