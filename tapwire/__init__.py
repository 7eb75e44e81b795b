"""tapwire: packet-capture analytics on Spark.

Loads per-port packet captures (classic pcap, pcapng or one-line text
summaries) and a network topology document into typed Spark tables, then
answers questions about ports, links, flows, flowlets and payloads.

Subpackages:

- ``sources``: readers for the raw inputs (topology documents, text dumps,
  capture files) and for the stored five-table model.
- ``functions``: column-expression helpers (tokenising summary lines,
  decoding frame headers, rounding, id assignment).
- ``operators``: DataFrame -> DataFrame operators (topology tables, text
  parsing, traffic analytics, flowlets, flows, load, data quality).
- ``plans``: whole jobs that read a folder of tables, run operators and
  write results (loads, exports, dashboards, SQL).
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
