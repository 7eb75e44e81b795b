"""Parse text dumps into typed packet rows, with rejects and a per-file report.

Input is a table of dump lines (``source_file``, ``line_no``, ``value``, ...).
The work is one scan of the lines, one shuffle to drop exactly repeated
rows, and native expressions per line. Each line is attributed to its
switch port from its own file name (no per-file table is built or joined),
using a broadcast of the topology's ports, which derive from one document.

Outcomes:

- a file whose name is malformed (``bad_name``) or names a port the
  topology lacks (``unknown_port``) loads nothing and becomes one reject;
- a line of an attributed file is rejected as ``short_line`` (fewer than 10
  tokens or no ``→`` token), ``bad_header`` (token 0 not an integer or
  token 1 not a decimal number) or ``bad_field`` (a ``Key=value`` field
  whose value is not an integer);
- every other line becomes one packet row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwire.functions import text as X
from tapwire.operators.topology import created_ports
from tapwire.schemas import PACKET_COLUMNS

ORIGIN_TEXT = 0


def summary_scan(lines: DataFrame) -> DataFrame:
    """Distinct ``(source_file, line_no, value)`` rows of ``.txt`` dumps, with ``base_name``."""
    rows = lines.filter(F.col("source_file").endswith(".txt")) \
                .select("source_file", "line_no", "value").dropDuplicates(["source_file", "line_no", "value"])
    return rows.select("source_file", X.base_name(F.col("source_file")).alias("base_name"), "line_no", "value")


def _topology_port_keys(docs: DataFrame) -> DataFrame:
    ports = created_ports(docs).select(F.col("switch_name").alias("_sw"),
                                        F.col("port_number").alias("_pn"), F.col("id").alias("port_id"))
    # Bounded by the single topology document, so always safe to broadcast.
    return F.broadcast(ports)


def attribute(df: DataFrame, docs: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Add ``switch_name, port_number, capture_direction, port_id, status`` from each row's file name.

    Only the base name counts. ``status`` is ``bad_name``, ``unknown_port``
    or ``ok``; ``port_id`` is set only for ``ok``.
    """
    parts = X.name_parts(X.base_name(F.col(name_col)))
    named = df.select("*", parts["valid"].alias("_valid"), parts["switch_name"].alias("switch_name"),
                      parts["port_number"].alias("port_number"),
                      parts["capture_direction"].alias("capture_direction"))
    keys = _topology_port_keys(docs)
    joined = named.join(keys, (named["switch_name"] == keys["_sw"]) & (named["port_number"] == keys["_pn"]), "left")
    status = (F.when(~F.col("_valid"), "bad_name")
              .when(F.col("port_id").isNull(), "unknown_port").otherwise("ok"))
    return joined.withColumn("status", status).drop("_valid", "_sw", "_pn")


def capture_attribution(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per distinct ``.txt`` dump name: switch, port, direction, port id and status."""
    files = lines.filter(F.col("source_file").endswith(".txt")).select("source_file").distinct()
    return attribute(files, docs).select("source_file", "switch_name", "port_number",
                                         "capture_direction", "port_id", "status")


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Add the normalised line, its tokens, field arrays and last field values, each computed once per line.

    The helper columns come out of one-row generators (``inline``) so that
    the optimizer keeps the later filters on them above these steps rather
    than re-evaluating the string functions inside each condition.
    """
    norm = lines.select("*", F.inline(F.array(F.struct(X.normalised(F.col("value")).alias("_norm")))))
    keys, values, ints = X.field_arrays(F.col("_norm"))
    parsed = F.struct(X.tokens(F.col("_norm")).alias("_tok"), keys.alias("_fk"), values.alias("_fv"),
                      ints.alias("_fi"))
    arrays = norm.select("*", F.inline(F.array(parsed)))
    arrays = arrays.select("*", F.inline(F.array(F.struct(F.reverse(F.col("_fk")).alias("_fkr")))))
    texts = F.struct(*[X.field_text(F.col("_fk"), F.col("_fv"), prefix, F.col("_fkr")).alias(f"_x_{name}")
                       for prefix, name, _ in X.TCP_FIELDS])
    return arrays.select("*", F.inline(F.array(texts)))


def _fields_ok() -> F.Column:
    texts = {name: F.col(f"_x_{name}") for _, name, _ in X.TCP_FIELDS}
    return X.fields_ok_from(F.col("_fk"), F.col("_fi"), texts)


def _header_columns(tok: F.Column) -> list[F.Column]:
    return [
        F.get(tok, 0).try_cast("bigint").alias("packet_number"),
        F.get(tok, 1).try_cast("double").alias("timestamp_seconds"),
        F.get(tok, 2).alias("src_ip"),
        F.get(tok, 4).alias("dst_ip"),
        F.get(tok, 5).alias("protocol"),
        F.when(F.get(tok, 6).rlike(X.DIGITS), F.get(tok, 6).try_cast("int")).alias("total_length"),
    ]


def _kept(tok: F.Column) -> F.Column:
    return X.header_ok(tok) & X.numbers_ok(tok)


def packet_headers(lines: DataFrame) -> DataFrame:
    """Well-formed summary lines and their six leading fields."""
    t = _with_tokens(summary_scan(lines))
    tok = F.col("_tok")
    return t.filter(_kept(tok)).select("source_file", "line_no", *_header_columns(tok))


def _field_columns() -> list[F.Column]:
    cols = [F.col(f"_x_{name}").try_cast(typ).alias(name) for _, name, typ in X.TCP_FIELDS]
    cols.insert(5, F.array_contains(F.col("_tok"), "SACK_PERM").alias("sack_perm"))
    return cols


def tcp_fields(lines: DataFrame) -> DataFrame:
    """``Key=value`` TCP fields and ``sack_perm`` of kept lines whose fields are all integers."""
    t = _with_tokens(summary_scan(lines))
    tok = F.col("_tok")
    return (t.filter(_kept(tok) & _fields_ok())
            .select("source_file", "line_no", *_field_columns()))


def tcp_flags(lines: DataFrame) -> DataFrame:
    """Stored flag text (last ``[`` token) and the full flag set of kept lines."""
    t = _with_tokens(summary_scan(lines))
    tok = F.col("_tok")
    return t.filter(_kept(tok)).select("source_file", "line_no", X.tcp_flags_text(F.col("_norm")).alias("tcp_flags"),
                                       X.tcp_flag_set(F.col("value")).alias("tcp_flag_set"))


def l4_ports(lines: DataFrame) -> DataFrame:
    """Transport ports of kept lines from their first ``digits → digits`` triple."""
    t = _with_tokens(summary_scan(lines))
    src, dst = X.l4_ports(F.col("_norm"))
    return t.filter(_kept(F.col("_tok"))).select("source_file", "line_no", src.alias("src_l4_port"),
                                                dst.alias("dst_l4_port"))


def parse_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Every distinct dump line with its file attribution, outcome and parsed fields.

    ``reason`` is NULL for lines that load, else ``short_line``,
    ``bad_header`` or ``bad_field``; lines of unattributed files keep their
    file ``status`` and a NULL reason.
    """
    scanned = summary_scan(lines).withColumn("_row", F.monotonically_increasing_id())
    attributed = attribute(scanned, docs)
    t = _with_tokens(attributed)
    tok = F.col("_tok")
    reason = (F.when(~X.header_ok(tok), "short_line")
              .when(~X.numbers_ok(tok), "bad_header")
              .when(~_fields_ok(), "bad_field"))
    src_l4, dst_l4 = X.l4_ports(F.col("_norm"))
    out = F.col("capture_direction")
    return t.select(
        F.col("_row").alias("row_id"),
        "source_file", "line_no", "value", "status", "capture_direction", "port_id",
        F.when(F.col("status") == "ok", reason).alias("reason"),
        *_header_columns(tok),
        X.tcp_flags_text(F.col("_norm")).alias("tcp_flags"),
        *_field_columns(),
        F.when(out == "out", F.col("port_id")).alias("src_port_id"),
        F.when(out == "in", F.col("port_id")).alias("dst_port_id"),
        src_l4.alias("src_l4_port"), dst_l4.alias("dst_l4_port"),
    )


def loaded_rows(parsed: DataFrame, id_col: F.Column | None = None) -> DataFrame:
    """Packet rows of the lines that load, in the stored column order."""
    rows = parsed.filter((F.col("status") == "ok") & F.col("reason").isNull())
    if id_col is None:
        id_col = F.col("row_id")
    return rows.withColumn("id", id_col).select(*PACKET_COLUMNS)


def text_ingest(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Typed packet rows of every loadable line of every attributed dump.

    ``id`` is unique over the output: lines are numbered after the
    de-duplicating shuffle.
    """
    return loaded_rows(parse_lines(lines, docs))


def ingest_rejects(parsed: DataFrame) -> DataFrame:
    """Files and lines that can't be loaded, each with a ``reason``.

    File rows (``bad_name``, ``unknown_port``) have NULL ``line_no`` and ``value``.
    """
    files = (parsed.filter(F.col("status") != "ok").select("source_file", "status").distinct()
             .select("source_file", F.lit(None).cast("bigint").alias("line_no"),
                     F.col("status").alias("reason"), F.lit(None).cast("string").alias("value")))
    lines = parsed.filter((F.col("status") == "ok") & F.col("reason").isNotNull()) \
                  .select("source_file", "line_no", "reason", "value")
    return files.unionByName(lines)


def ingest_report(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per dump file: lines read, rows loaded, lines rejected and status.

    ``status`` is ``ignored`` for names not ending ``.txt``, else the file's
    attribution status; non-``ok`` files load and reject nothing.
    """
    read = lines.groupBy("source_file").agg(F.count_distinct("line_no", "value").alias("lines_read"))
    outcome = parsed.groupBy("source_file").agg(
        F.first("status").alias("status"),
        F.count_if((F.col("status") == "ok") & F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if((F.col("status") == "ok") & F.col("reason").isNotNull()).alias("lines_rejected"))
    return (read.join(outcome, "source_file", "left")
            .select("source_file",
                    F.coalesce(F.col("status"), F.lit("ignored")).alias("status"),
                    "lines_read",
                    F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.coalesce(F.col("lines_rejected"), F.lit(0)).cast("bigint").alias("lines_rejected")))


def duplicate_dumps(lines: DataFrame) -> DataFrame:
    """Dump files whose content (the set of ``(line_no, value)``) equals another file's.

    Files are grouped by a fingerprint (line count and two independent
    64-bit hash sums, insensitive to line order), then every member is
    checked line by line against the group's first file with an equi-join
    on ``(group_first, line_no, value)``; only confirmed members are kept.
    """
    scanned = summary_scan(lines).select("source_file", "line_no", "value")
    h1 = F.xxhash64("line_no", "value").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("salt"), "value", "line_no").cast("decimal(20,0)")
    fp = scanned.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"),
                                            F.sum(h2).alias("h2"))
    groups = (fp.groupBy("n", "h1", "h2")
              .agg(F.min("source_file").alias("group_first"), F.count(F.lit(1)).alias("members"))
              .filter(F.col("members") >= 2))
    members = fp.join(groups, ["n", "h1", "h2"]).select("source_file", "group_first", "n")
    member_lines = scanned.join(members, "source_file")
    first_lines = scanned.select(F.col("source_file").alias("group_first"), "line_no", "value")
    matched = (member_lines.join(first_lines, ["group_first", "line_no", "value"])
               .groupBy("source_file", "group_first", "n").agg(F.count(F.lit(1)).alias("matched")))
    confirmed = matched.filter(F.col("matched") == F.col("n")).select("source_file", "group_first")
    sizes = confirmed.groupBy("group_first").agg(F.count(F.lit(1)).alias("files_in_group"))
    return (confirmed.join(sizes, "group_first").filter(F.col("files_in_group") >= 2)
            .select("source_file", "group_first", "files_in_group"))


# DuckDB statements of the same results, over the raw tables as views.
_SCAN = """
s AS (SELECT DISTINCT source_file, line_no, value FROM summary_lines WHERE suffix(source_file, '.txt')),
t AS (SELECT *, regexp_extract_all(value, '[^ \\t\\n\\r\\f\\v]+') AS tok FROM s),
k AS (SELECT * FROM t WHERE len(tok) >= 10 AND list_contains(tok, '→')
        AND regexp_full_match(tok[1], '[+-]?[0-9]+')
        AND regexp_full_match(tok[2], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))"""


def _sql_field(prefix: str) -> str:
    n = len(prefix) + 1
    return f"list_transform(list_filter(tok, lambda x: starts_with(x, '{prefix}')), lambda x: x[{n}:])"


def _sql_fields_ok() -> str:
    parts = []
    for prefix, _, typ in X.TCP_FIELDS:
        sql_t = "BIGINT" if typ == "bigint" else "INTEGER"
        parts.append(f"coalesce(list_bool_and(list_transform({_sql_field(prefix)}, "
                     f"lambda v: regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS {sql_t}) IS NOT NULL)), true)")
    return " AND ".join(parts)


def _sql_field_cols() -> str:
    cols = []
    for prefix, name, typ in X.TCP_FIELDS:
        sql_t = "BIGINT" if typ == "bigint" else "INTEGER"
        cols.append(f"TRY_CAST(({_sql_field(prefix)})[-1] AS {sql_t}) AS {name}")
    cols.insert(5, "list_contains(tok, 'SACK_PERM') AS sack_perm")
    return ", ".join(cols)


_HEADER_COLS = """CAST(tok[1] AS BIGINT) AS packet_number, CAST(tok[2] AS DOUBLE) AS timestamp_seconds,
  tok[3] AS src_ip, tok[5] AS dst_ip, tok[6] AS protocol,
  CASE WHEN regexp_full_match(tok[7], '[0-9]+') THEN TRY_CAST(tok[7] AS INTEGER) END AS total_length"""

_PORT_POS = ("list_filter(range(2, len(tok)), lambda i: tok[i] = '→' AND regexp_full_match(tok[i - 1], '[0-9]+') "
             "AND regexp_full_match(tok[i + 1], '[0-9]+'))[1]")

_FLAGS = "coalesce((list_filter(tok, lambda x: starts_with(x, '[')))[-1], '')"

SUMMARY_SCAN_SQL = """
SELECT DISTINCT source_file, regexp_extract(source_file, '[^/]*$') AS base_name, line_no, value
FROM summary_lines WHERE suffix(source_file, '.txt')
"""

_ATTRIBUTION = """
f AS (SELECT DISTINCT source_file, regexp_extract(source_file, '[^/]*$') AS b FROM summary_lines
      WHERE suffix(source_file, '.txt')),
g AS (SELECT source_file, b, strpos(b, '-') > 0 AS has_dash, split_part(b, '-', 1) AS sw,
             replace(split_part(substr(b, strpos(b, '-') + 1), '_', 1), 'eth', '') AS digits FROM f),
h AS (SELECT source_file,
             has_dash AND regexp_full_match(digits, '[0-9]+') AND TRY_CAST(digits AS INTEGER) IS NOT NULL AS valid,
             sw, TRY_CAST(digits AS INTEGER) AS pn,
             CASE WHEN contains(b, '_in') THEN 'in' ELSE 'out' END AS dir FROM g),
attr AS (SELECT h.source_file,
                CASE WHEN valid THEN sw END AS switch_name, CASE WHEN valid THEN pn END AS port_number,
                CASE WHEN valid THEN dir END AS capture_direction,
                CASE WHEN valid THEN tp.id END AS port_id,
                CASE WHEN NOT valid THEN 'bad_name' WHEN tp.id IS NULL THEN 'unknown_port' ELSE 'ok' END AS status
         FROM h LEFT JOIN topo_ports tp ON valid AND tp.switch_name = h.sw AND tp.port_number = h.pn)"""

# Topology ports of the document, stated independently in DuckDB.
TOPO_PORTS_CTE = """
doc AS (SELECT CAST(json_extract(body, '$.topology.links') AS JSON[]) AS links FROM topology_docs
        ORDER BY modified_at DESC, path LIMIT 1),
lk AS (SELECT i - 1 AS link_pos, links[i] AS link FROM doc, range(1, len(links) + 1) r(i)),
en AS (SELECT link_pos, 0 AS side, json_extract_string(link, '$[0]') AS node FROM lk
       UNION ALL SELECT link_pos, 1, json_extract_string(link, '$[1]') FROM lk),
topo_ports AS (SELECT CAST(row_number() OVER (ORDER BY link_pos, side) AS INTEGER) AS id, node AS switch_name,
                      CAST(row_number() OVER (PARTITION BY node ORDER BY link_pos, side) AS INTEGER) AS port_number
               FROM en WHERE starts_with(node, 's'))"""

CAPTURE_ATTRIBUTION_SQL = ("WITH " + TOPO_PORTS_CTE + "," + _ATTRIBUTION +
                           "\nSELECT source_file, switch_name, port_number, capture_direction, port_id, status FROM attr")

PACKET_HEADERS_SQL = "WITH " + _SCAN + "\nSELECT source_file, line_no, " + _HEADER_COLS + " FROM k"

TCP_FIELDS_SQL = ("WITH " + _SCAN + "\nSELECT source_file, line_no, " + _sql_field_cols() +
                  " FROM k WHERE " + _sql_fields_ok())

TCP_FLAGS_SQL = ("WITH " + _SCAN + """,
g AS (SELECT *, list_filter(regexp_extract_all(value, '\\[([^\\[\\]]*)\\]', 1),
        lambda x: list_bool_and(list_transform(string_split(x, ', '),
             lambda p: list_contains(['FIN', 'SYN', 'RST', 'PSH', 'ACK', 'URG', 'ECE', 'CWR', 'NS'], p)))) AS fg FROM k)
SELECT source_file, line_no, """ + _FLAGS + """ AS tcp_flags,
       CASE WHEN len(fg) = 0 THEN []::VARCHAR[] ELSE string_split(fg[-1], ', ') END AS tcp_flag_set FROM g""")

L4_PORTS_SQL = ("WITH " + _SCAN + ", p AS (SELECT *, " + _PORT_POS + " AS pos FROM k)\n"
                "SELECT source_file, line_no, TRY_CAST(tok[pos - 1] AS INTEGER) AS src_l4_port, "
                "TRY_CAST(tok[pos + 1] AS INTEGER) AS dst_l4_port FROM p")

_LINE_OUTCOME = ("WITH " + TOPO_PORTS_CTE + "," + _ATTRIBUTION + """,
s AS (SELECT DISTINCT source_file, line_no, value FROM summary_lines WHERE suffix(source_file, '.txt')),
t AS (SELECT s.*, a.status, a.capture_direction, a.port_id, regexp_extract_all(value, '[^ \\t\\n\\r\\f\\v]+') AS tok
      FROM s JOIN attr a USING (source_file)),
o AS (SELECT *, CASE
        WHEN NOT (len(tok) >= 10 AND list_contains(tok, '→')) THEN 'short_line'
        WHEN NOT (regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
                  AND regexp_full_match(tok[2], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_header'
        WHEN NOT (""" + _sql_fields_ok() + """) THEN 'bad_field' END AS reason FROM t)""")

TEXT_INGEST_SQL = (_LINE_OUTCOME + ", p AS (SELECT *, " + _PORT_POS + " AS pos FROM o WHERE status = 'ok' AND reason IS NULL)\n"
                   "SELECT " + _HEADER_COLS +
                   ", " + _FLAGS + " AS tcp_flags, " + _sql_field_cols() + """,
  capture_direction, CASE WHEN capture_direction = 'out' THEN port_id END AS src_port_id,
  CASE WHEN capture_direction = 'in' THEN port_id END AS dst_port_id,
  CASE WHEN TRY_CAST(tok[pos + 1] AS INTEGER) IS NOT NULL THEN TRY_CAST(tok[pos - 1] AS INTEGER) END AS src_l4_port,
  CASE WHEN TRY_CAST(tok[pos - 1] AS INTEGER) IS NOT NULL THEN TRY_CAST(tok[pos + 1] AS INTEGER) END AS dst_l4_port,
  source_file FROM p""")

INGEST_REJECTS_SQL = (_LINE_OUTCOME + """
SELECT source_file, NULL::BIGINT AS line_no, status AS reason, NULL::VARCHAR AS value FROM attr WHERE status <> 'ok'
UNION ALL
SELECT source_file, line_no, reason, value FROM o WHERE status = 'ok' AND reason IS NOT NULL""")

INGEST_REPORT_SQL = (_LINE_OUTCOME + """,
r AS (SELECT source_file, count(DISTINCT (line_no, value)) AS lines_read FROM summary_lines GROUP BY source_file),
c AS (SELECT source_file, count(*) FILTER (WHERE reason IS NULL AND status = 'ok') AS rows_loaded,
             count(*) FILTER (WHERE reason IS NOT NULL AND status = 'ok') AS lines_rejected FROM o GROUP BY source_file)
SELECT r.source_file, coalesce(a.status, 'ignored') AS status, r.lines_read,
       coalesce(c.rows_loaded, 0) AS rows_loaded, coalesce(c.lines_rejected, 0) AS lines_rejected
FROM r LEFT JOIN attr a USING (source_file) LEFT JOIN c USING (source_file)""")

DUPLICATE_DUMPS_SQL = """
WITH s AS (SELECT DISTINCT source_file, line_no, value FROM summary_lines WHERE suffix(source_file, '.txt')),
c AS (SELECT source_file, list(struct_pack(l := line_no, v := value) ORDER BY line_no, value) AS content
      FROM s GROUP BY source_file),
g AS (SELECT source_file, min(source_file) OVER (PARTITION BY content) AS group_first,
             count(*) OVER (PARTITION BY content) AS files_in_group FROM c)
SELECT source_file, group_first, files_in_group FROM g WHERE files_in_group >= 2
"""
