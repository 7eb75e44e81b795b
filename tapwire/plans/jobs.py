"""Jobs: each reads the tables of one data folder and returns a result DataFrame.

Every function here takes ``(spark, folder)``, where ``folder`` holds one
Parquet table per name, and runs one operator over the whole tables.
"""

from __future__ import annotations

import os
from hashlib import blake2b
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwire.operators import anonymise as AN
from tapwire.operators import cabling as CB
from tapwire.operators import captures as CA
from tapwire.operators import connections as CO
from tapwire.operators import flowlets as FL
from tapwire.operators import flows as FW
from tapwire.operators import forecast as FC
from tapwire.operators import hosts as HO
from tapwire.operators import load as LD
from tapwire.operators import lookup as LU
from tapwire.operators import networks as NW
from tapwire.operators import parsing as PA
from tapwire.operators import quality as QU
from tapwire.operators import routes as RO
from tapwire.operators import sketches as SK
from tapwire.operators import topology as TP
from tapwire.operators import traffic as TR
from tapwire.plans import dashboard as DB
from tapwire.plans import loads as LO
from tapwire.plans import sql as SQ
from tapwire.schemas import CAPTURE_PACKET_COLUMNS, PACKET_COLUMNS
from tapwire.session import job_dir
from tapwire.sources import captures as CS
from tapwire.sources import store as ST
from tapwire.sources import topology as TS
from tapwire.sources.tables import Store, read_table


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topology_docs")


# ---------------------------------------------------------------- topology

def topology_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return TS.topology_scan(_docs(spark, folder))


def topology_switches_job(spark: SparkSession, folder: str) -> DataFrame:
    return TP.topology_switches(_docs(spark, folder))


def topology_ports_job(spark: SparkSession, folder: str) -> DataFrame:
    return TP.topology_ports(_docs(spark, folder)).drop("link_pos", "side")


def topology_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return TP.topology_links(_docs(spark, folder))


def topology_hosts_job(spark: SparkSession, folder: str) -> DataFrame:
    return TP.topology_hosts(_docs(spark, folder))


def topology_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    return TP.topology_validation(_docs(spark, folder))


def switch_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    return TP.switch_paths(_docs(spark, folder))


# ---------------------------------------------------------------- traffic

def packets_per_port_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return TR.packets_per_port(s.packets, s.ports, s.switches)


def link_throughput_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return TR.link_throughput(s.packets, s.links, s.ports, s.switches)


def link_throughput_directional_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return TR.link_throughput_directional(s.packets, s.links, s.ports, s.switches)


def link_throughput_named_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return TR.link_throughput_named(s.packets, TP.topology_links(_docs(spark, folder)))


def distinct_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return TR.distinct_flows(Store(spark, folder).packets)


def distinct_flows_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return TR.distinct_flows(Store(spark, folder).packets, src_ip=None)


def distinct_flows_per_port_job(spark: SparkSession, folder: str) -> DataFrame:
    return TR.distinct_flows(Store(spark, folder).packets, per_port=True)


def average_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    return TR.average_payload(Store(spark, folder).packets)


def payload_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return TR.payload_histogram(Store(spark, folder).packets)


def port_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return TR.port_traffic(s.packets, s.ports, s.switches)


def protocol_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return TR.protocol_mix(s.packets, s.ports, s.switches)


def top_talkers_job(spark: SparkSession, folder: str) -> DataFrame:
    return TR.top_talkers(Store(spark, folder).packets, k=10)


def talker_networks_job(spark: SparkSession, folder: str) -> DataFrame:
    return NW.talker_networks(Store(spark, folder).packets)


def traffic_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    store = Store(spark, folder)
    return NW.traffic_matrix(store.packets, store.links, store.ports, store.switches)


def heavy_hitter_talkers_job(spark: SparkSession, folder: str) -> DataFrame:
    return TR.heavy_hitters(Store(spark, folder).packets, min_share=0.01)


def packet_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return TR.packet_filter(Store(spark, folder).packets, protocols=["tcp", "icmp"],
                            address=TR.HOST, after_id=0, page=1000)


def run_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return TR.run_summary(Store(spark, folder).packets)


# ---------------------------------------------------------------- flowlets

def flowlet_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return FL.flowlet_count(Store(spark, folder).packets)


def flowlet_count_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    return FL.flowlet_count(Store(spark, folder).packets, exact=True)


def flowlet_count_per_port_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FL.flowlet_count_per_port(s.packets, s.ports, s.switches)


def flowlet_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return FL.flowlet_table(Store(spark, folder).packets)


# ---------------------------------------------------------------- text dumps

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "summary_lines")


def summary_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return PA.summary_scan(_lines(spark, folder))


def capture_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return PA.capture_attribution(_lines(spark, folder), _docs(spark, folder))


def packet_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    return PA.packet_headers(_lines(spark, folder))


def tcp_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return PA.tcp_fields(_lines(spark, folder))


def tcp_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return PA.tcp_flags(_lines(spark, folder))


def l4_ports_job(spark: SparkSession, folder: str) -> DataFrame:
    return PA.l4_ports(_lines(spark, folder))


def text_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every dump into a new packets table, with its rejects and report beside it."""
    out = job_dir(spark, "text_ingest")
    LO.load_dumps(spark, _lines(spark, folder), _docs(spark, folder), out)
    return ST.read_packets(spark, os.path.join(out, "packets")).select(*PACKET_COLUMNS)


def ingest_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every dump and return the rejects table; rejected files stay open for the next load."""
    out = job_dir(spark, "ingest_rejects")
    LO.load_dumps(spark, _lines(spark, folder), _docs(spark, folder), out)
    return ST.read_versions(spark, os.path.join(out, "rejects"))


def ingest_report_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return PA.ingest_report(lines, PA.parse_lines(lines, _docs(spark, folder)))


def duplicate_dumps_job(spark: SparkSession, folder: str) -> DataFrame:
    return PA.duplicate_dumps(_lines(spark, folder))


# ---------------------------------------------------------------- quality, flows, load

def packet_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the packets with duplicate loads removed to a new table and return it as read back."""
    out = os.path.join(job_dir(spark, "packet_dedup"), "packets")
    QU.dedup_packets(Store(spark, folder).packets).write.mode("errorifexists") \
        .partitionBy("capture_direction").parquet(out)
    return spark.read.parquet(out).select(*PACKET_COLUMNS)


def integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return QU.integrity_check(s.switches, s.ports, s.links, s.hosts, s.packets)


def flow_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return FW.flow_summary(Store(spark, folder).packets)


def conversations_job(spark: SparkSession, folder: str) -> DataFrame:
    return FW.conversations(Store(spark, folder).packets)


def tcp_handshakes_job(spark: SparkSession, folder: str) -> DataFrame:
    return FW.tcp_handshakes(Store(spark, folder).packets)


def tcp_retransmissions_job(spark: SparkSession, folder: str) -> DataFrame:
    return FW.tcp_retransmissions(Store(spark, folder).packets)


def flow_anomaly_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return FW.flow_anomaly_score(Store(spark, folder).packets)


def bottlenecks_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return LD.bottlenecks(s.packets, s.links)


def switch_load_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return LD.switch_load(s.packets, s.ports, s.switches)


def link_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return LD.link_loss(s.packets, s.links)


def load_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return LD.load_balance(s.packets, s.links, s.ports, s.switches)


def distinct_flow_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    return SK.distinct_flow_estimate(Store(spark, folder).packets)


def payload_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return SK.payload_quantiles(Store(spark, folder).packets)


# ---------------------------------------------------------------- captures

def _blobs(spark: SparkSession, folder: str) -> DataFrame:
    # The table holds many files in few row groups; dealt by path, they can be decoded side by side.
    return read_table(spark, folder, "capture_blobs").repartition("path")


def capture_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return CS.capture_scan(_blobs(spark, folder))


def pending_captures_job(spark: SparkSession, folder: str) -> DataFrame:
    return CS.pending_captures(_blobs(spark, folder), _lines(spark, folder))


def capture_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    return CA.capture_decode(_blobs(spark, folder))


def capture_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return CA.capture_inventory(_blobs(spark, folder), _lines(spark, folder))


def capture_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every capture without a text dump into a new packets table, with the rejected files beside it."""
    out = job_dir(spark, "capture_ingest")
    LO.load_captures(spark, _blobs(spark, folder), _lines(spark, folder), _docs(spark, folder), out)
    return ST.read_packets(spark, os.path.join(out, "packets")).select(*CAPTURE_PACKET_COLUMNS)


def traffic_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return CA.traffic_trend(_blobs(spark, folder), _docs(spark, folder))


def hop_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    return CA.hop_latency(_blobs(spark, folder), _docs(spark, folder))


def text_capture_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    return CA.text_capture_reconcile(_blobs(spark, folder), _lines(spark, folder), _docs(spark, folder))


def capture_convert_job(spark: SparkSession, folder: str) -> DataFrame:
    return CA.capture_convert(_blobs(spark, folder), _lines(spark, folder))


def tcp_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    return HO.tcp_round_trip(_blobs(spark, folder), _docs(spark, folder))


def flow_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    return RO.flow_paths(_blobs(spark, folder), _docs(spark, folder))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _decoded_once(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All captured packets, decoded into a table, since their analysis goes over them more than once."""
    return _written(CA.capture_decode(_blobs(spark, folder)), os.path.join(job_dir(spark, name), "packets"))


def _placed_packets(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return CA.attributed_decode(_blobs(spark, folder), _docs(spark, folder), extra)


def tcp_relative_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    return CO.tcp_relative_numbers(_decoded_once(spark, folder, "tcp_relative_numbers"))


def tcp_reassembly_job(spark: SparkSession, folder: str) -> DataFrame:
    docs = _docs(spark, folder)
    files = PA.attribute(CS.capture_scan(_blobs(spark, folder)), docs, name_col="path")
    return CO.tcp_reassembly(_decoded_once(spark, folder, "tcp_reassembly"), files, docs)


def clock_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align the clocks of each run, and write the packets with aligned times beside the offsets."""
    out = job_dir(spark, "clock_alignment")
    packets = _written(_placed_packets(spark, folder, "ip_id"), os.path.join(out, "packets"))
    clocks = _written(CB.clock_alignment(packets, _docs(spark, folder)), os.path.join(out, "clocks"))
    CB.on_one_clock(packets, clocks).write.parquet(os.path.join(out, "aligned_packets"))
    return clocks


def link_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    return CB.link_discovery(_placed_packets(spark, folder, "ip_id"), _docs(spark, folder))


def packet_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store all packets for lookups, then find those of one day, of one switch port and of one host."""
    out = os.path.join(job_dir(spark, "packet_lookup"), "packets")
    docs = _docs(spark, folder)
    port_numbers = TP.topology_ports(docs).select(F.col("id").alias("port_id"), "port_number")
    LU.write_for_lookup(_placed_packets(spark, folder).join(F.broadcast(port_numbers), "port_id"), out)
    found = LU.look_up(spark.read.parquet(out), {
        "time": F.expr("event_time >= timestamp '2026-03-07 00:00:00Z' and event_time < timestamp '2026-03-08 00:00:00Z'"),
        "port": F.expr("switch_name = 's5' and port_number = 1"),
        "address": F.expr("src_ip = '10.0.0.1' or dst_ip = '10.0.0.1'")})
    return found.select("lookup", "source_file", "packet_number", "event_time", "switch_name", "port_number", "capture_direction",
                        "src_ip", "dst_ip", "protocol", "total_length", "src_l4_port", "dst_l4_port")


def anonymised_packets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored packets with replaced addresses and return them as read back.

    The mapping follows the session's setting ``spark.tapwire.anonymise.secret``.
    Without it, every run takes a new secret that nobody keeps.
    """
    secret = spark.conf.get("spark.tapwire.anonymise.secret", None)
    key = blake2b(secret.encode()).digest() if secret else token_bytes(32)
    return _written(AN.anonymised_packets(Store(spark, folder).packets, key), os.path.join(job_dir(spark, "anonymised_packets"), "packets"))


def host_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hosts table completed from the text dumps' traffic and return it as read back."""
    out = os.path.join(job_dir(spark, "host_addresses"), "hosts")
    docs = _docs(spark, folder)
    HO.host_addresses(PA.text_ingest(_lines(spark, folder), docs), docs).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- loads, exports, SQL

def topology_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return LO.topology_load(spark, _docs(spark, folder), os.path.join(job_dir(spark, "topology_load"), "store"))


def full_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return LO.full_load(spark, _docs(spark, folder), _lines(spark, folder), _blobs(spark, folder),
                        os.path.join(job_dir(spark, "full_load"), "store"))


def convert_and_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Turn captures without a dump into text dumps, load these into a new packets table and return its rows."""
    out = job_dir(spark, "convert_and_load")
    LO.convert_and_load(spark, _blobs(spark, folder), _lines(spark, folder), _docs(spark, folder), out)
    return ST.read_packets(spark, os.path.join(out, "packets")).select(
        "source_file", "packet_number", "timestamp_seconds", "src_ip", "dst_ip", "protocol", "total_length", "tcp_flags",
        "payload_length", "src_l4_port", "dst_l4_port", "capture_direction", "src_port_id", "dst_port_id")


def packet_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = PA.text_ingest(_lines(spark, folder), _docs(spark, folder))
    return LO.packet_sink(spark, rows, os.path.join(job_dir(spark, "packet_sink"), "packets"))


def dimension_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    out = job_dir(spark, "dimension_upsert")
    upserted = LO.dimension_upsert(s.switches, s.ports, s.hosts, _docs(spark, folder))
    upserted.write.mode("errorifexists").parquet(os.path.join(out, "dimensions"))
    written = spark.read.parquet(os.path.join(out, "dimensions"))
    for name, df in LO.split_dimensions(written, s.switches, s.ports, s.hosts).items():
        df.write.mode("errorifexists").parquet(os.path.join(out, name))
    return written


def load_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    out = os.path.join(job_dir(spark, "load_resume"), "packets")
    merged = LO.load_resume(s.packets, _lines(spark, folder), _docs(spark, folder), s.ports, s.switches, s.hosts)
    merged.write.mode("errorifexists").partitionBy("capture_direction").parquet(out)
    return spark.read.parquet(out).select(*PACKET_COLUMNS)


def jdbc_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    tables = {"switches": s.switches, "ports": s.ports, "links": s.links, "hosts": s.hosts, "packets": s.packets}
    url = "jdbc:derby:memory:tapwire_store;create=true"
    return LO.jdbc_roundtrip(spark, tables, url, properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def _dashboard_inputs(spark: SparkSession, folder: str):
    s = Store(spark, folder)
    return (TR.packets_per_port(s.packets, s.ports, s.switches),
            TR.link_throughput(s.packets, s.links, s.ports, s.switches),
            TR.average_payload(s.packets))


def report_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return DB.report_series(*_dashboard_inputs(spark, folder))


def json_export_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    out = DB.json_export(TR.packets_per_port(s.packets, s.ports, s.switches))
    DB.write_json_lines(out, os.path.join(job_dir(spark, "json_export"), "packets_per_port"))
    return out


def dashboard_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return DB.dashboard_export(*_dashboard_inputs(spark, folder), out=job_dir(spark, "dashboard_export"))


def sql_query_job(spark: SparkSession, folder: str) -> DataFrame:
    SQ.register(spark, Store(spark, folder))
    return SQ.run_sql(spark, SQ.RESETS_BY_SWITCH)


def link_load_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return FC.link_load_forecast(_blobs(spark, folder), _docs(spark, folder))
