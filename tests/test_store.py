import os

import pyarrow as pa
from pyspark.sql import functions as F

from helpers import LAB_TOPOLOGY, docs_frame
from tapwire.plans import loads as LO
from tapwire.session import FILE_BATCHES, file_batches
from tapwire.sources import store as ST
from test_parsing import lines_frame
from tapwire.operators import parsing as PA


def test_sink_replaces_files(spark, tmp_path):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    lines = lines_frame(spark).unionByName(lines_frame(spark, "r1/s2-eth1_in.pcap.txt"))
    rows = PA.text_ingest(lines, docs)
    table = str(tmp_path / "packets")
    first = LO.packet_sink(spark, rows, table)
    n = first.count()
    again = LO.packet_sink(spark, rows.filter(F.col("source_file").contains("s2-")), table)
    assert again.count() == n
    assert again.groupBy("source_file", "packet_number").count().filter("count > 1").count() == 0


def test_sink_commits_the_files_it_wrote(spark, tmp_path):
    """Rows that come out otherwise when computed again are committed as they were written."""
    docs, table = docs_frame(spark, LAB_TOPOLOGY), str(tmp_path / "packets")
    rows = PA.text_ingest(lines_frame(spark), docs).withColumn("source_file", F.expr("uuid()"))
    written = {r.source_file for r in LO.packet_sink(spark, rows, table).collect()}
    assert {r.source_file for r in ST.committed_files(spark, table).collect()} == written


def test_topology_load_is_repeatable(spark, tmp_path):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    a = {r.table_name: r.row_count for r in LO.topology_load(spark, docs, str(tmp_path)).collect()}
    b = {r.table_name: r.row_count for r in LO.topology_load(spark, docs, str(tmp_path)).collect()}
    assert a == b == {"switches": 4, "ports": 10, "links": 6, "hosts": 2}


def test_workers_get_few_files_at_once(spark):
    """Made-up rows of 100 kB each: a batch ends at 64 of them, or earlier at a few MB, and the session's settings come back."""
    def sizes(batches):
        yield from (pa.RecordBatch.from_pydict({"files": [b.num_rows], "bytes": [b.nbytes]}) for b in batches)

    files = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) content").mapInArrow(sizes, "files long, bytes long")
    before = {key: spark.conf.get(key) for key in FILE_BATCHES}
    with file_batches(spark):
        found = files.collect()
    assert sum(b.files for b in found) == 200 and max(b.files for b in found) <= 64 and max(b.bytes for b in found) < 8 << 20
    assert before == {key: spark.conf.get(key) for key in FILE_BATCHES}


def test_captures_are_loaded_in_small_batches(spark, tmp_path, sf001, monkeypatch):
    from tapwire.sources.tables import read_table

    docs, lines, blobs = (read_table(spark, sf001, t) for t in ("topology_docs", "summary_lines", "capture_blobs"))
    seen = []
    monkeypatch.setattr(ST, "write_packets", lambda spark, *_, **__: seen.append({key: spark.conf.get(key) for key in FILE_BATCHES}))
    LO.load_captures(spark, blobs, lines, docs, str(tmp_path))
    assert seen == [FILE_BATCHES]


def test_full_load_twice_changes_nothing(spark, tmp_path, sf001):
    from tapwire.sources.tables import read_table
    docs = read_table(spark, sf001, "topology_docs")
    lines = read_table(spark, sf001, "summary_lines")
    blobs = read_table(spark, sf001, "capture_blobs")
    out = str(tmp_path / "store")
    first = {r.table_name: r.row_count for r in LO.full_load(spark, docs, lines, blobs, out).collect()}
    second = {r.table_name: r.row_count for r in LO.full_load(spark, docs, lines, blobs, out).collect()}
    assert first == second
    text = PA.text_ingest(lines, docs).count()
    from tapwire.operators.captures import capture_ingest
    assert first["packets"] == text + capture_ingest(blobs, lines, docs).count()
    packets = ST.read_packets(spark, os.path.join(out, "packets"))
    assert packets.select("id").distinct().count() == first["packets"]


def test_uncommitted_batch_is_invisible(spark, tmp_path):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    rows = PA.text_ingest(lines_frame(spark), docs)
    table = str(tmp_path / "packets")
    n = LO.packet_sink(spark, rows, table).count()
    # a load stopped after writing its rows but before its commit
    rows.write.partitionBy("capture_direction").parquet(os.path.join(table, "batch=99999999999999999999-stopped"))
    assert ST.read_packets(spark, table).count() == n


def test_every_table_of_a_load_survives_reruns_and_stops(spark, tmp_path):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    lines = lines_frame(spark).unionByName(lines_frame(spark, "r1/notes.txt"))
    out = str(tmp_path / "store")

    def tables():
        named = {n: ST.read_versions(spark, os.path.join(out, n)) for n in ("rejects", "ingest_report")}
        named["packets"] = ST.read_packets(spark, os.path.join(out, "packets")).drop("id")
        return {n: sorted(map(str, df.select(*sorted(df.columns)).collect())) for n, df in named.items()}

    LO.load_dumps(spark, lines, docs, out)
    once = tables()
    assert all(once.values())
    LO.load_dumps(spark, lines, docs, out)
    assert tables() == once
    # a load stopped after its rejects and report, before its packets were committed
    stopped = str(tmp_path / "stopped")
    parsed = PA.parse_lines(lines, docs)
    ST.write_version(spark, PA.ingest_rejects(parsed), os.path.join(stopped, "rejects"))
    ST.write_version(spark, PA.ingest_report(lines, parsed), os.path.join(stopped, "ingest_report"))
    out = stopped
    LO.load_dumps(spark, lines, docs, out)
    assert tables() == once


def test_upsert_keeps_stored_values(spark):
    docs = docs_frame(spark, LAB_TOPOLOGY)
    switches = spark.createDataFrame([(7, "s1", "rack 4")], "id int, name string, location string")
    ports = spark.createDataFrame([(9, 7, 1, "uplink")], "id int, switch_id int, port_number int, description string")
    hosts = spark.createDataFrame([(3, "h1", "10.0.0.1", "00:00:00:00:00:01", "desk")], "id int, name string, ip_address string, mac_address string, location string")
    tables = LO.split_dimensions(LO.dimension_upsert(switches, ports, hosts, docs), switches, ports, hosts)
    assert tables["switches"].filter("name = 's1'").first() == (7, "s1", "rack 4")
    assert tables["ports"].filter("id = 9").first() == (9, 7, 1, "uplink")
    assert tables["hosts"].filter("name = 'h1'").first() == (3, "h1", "10.0.0.1", "00:00:00:00:00:01", "desk")
    assert tables["switches"].count() == 4
