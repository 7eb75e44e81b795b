"""Normalise the topology document into switches, ports, links and hosts.

All tables here derive from one document, so each is bounded by the size of
that document; the numbering windows below run over it whole, which is the
intended semantics (ids in file order), not a scaling risk.

Rules:

- A node's kind is the first letter of its name: ``s`` switch, ``h`` host,
  anything else "other".
- Walking the links in file order, node1 before node2, every switch end
  creates a new port on that switch, numbered from 1 per switch; port ids
  count all created ports from 1.
- A link gives a row when both ends are switches (``switch-switch``: the two
  created ports), or a host and a switch (``host-switch`` / ``switch-host``:
  the switch end's port stored twice). Host-host links and links to other
  nodes use ports but give no row.
- Hosts are the distinct link ends starting with ``h``, numbered by name,
  with MAC ``00:00:00:00:00:`` + the host number in lower-case hex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwire.sources.topology import declared_switches, topology_scan


def _ends(scan: DataFrame) -> DataFrame:
    """Both ends of every link: ``link_pos``, ``side`` (0 = node1, 1 = node2), ``node``."""
    return scan.select(
        "link_pos",
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("node1").alias("node")),
            F.struct(F.lit(1).alias("side"), F.col("node2").alias("node")),
        )).alias("end"),
    ).select("link_pos", "end.side", "end.node")


def topology_switches(docs: DataFrame) -> DataFrame:
    """One row per declared switch: ``id`` (file order from 1), ``name``, ``location``."""
    return declared_switches(docs).select(
        (F.col("pos") + 1).cast("int").alias("id"),
        F.col("name"),
        F.lit(None).cast("string").alias("location"),
    )


def created_ports(docs: DataFrame) -> DataFrame:
    """Ports created by the link walk: ``id, switch_name, port_number, link_pos, side``."""
    ends = _ends(topology_scan(docs)).filter(F.col("node").startswith("s"))
    walk = Window.orderBy("link_pos", "side")
    per_switch = Window.partitionBy("node").orderBy("link_pos", "side")
    return ends.select(
        F.row_number().over(walk).cast("int").alias("id"),
        F.col("node").alias("switch_name"),
        F.row_number().over(per_switch).cast("int").alias("port_number"),
        "link_pos", "side",
    )


def topology_ports(docs: DataFrame) -> DataFrame:
    """Ports created by walking the links: ``id, switch_id, switch_name, port_number, description``."""
    switches = topology_switches(docs).select(
        F.col("id").alias("switch_id"), F.col("name").alias("switch_name"))
    return (created_ports(docs).join(switches, "switch_name", "left")
            .select("id", "switch_id", "switch_name", "port_number",
                    F.lit("auto").alias("description"), "link_pos", "side"))


def topology_links(docs: DataFrame) -> DataFrame:
    """Typed links: ``id, port1_id, port2_id, link_type, bandwidth, node1, node2``."""
    scan = topology_scan(docs)
    kind1 = F.substring("node1", 1, 1)
    kind2 = F.substring("node2", 1, 1)
    typed = scan.withColumn(
        "link_type",
        F.when((kind1 == "s") & (kind2 == "s"), "switch-switch")
        .when((kind1 == "h") & (kind2 == "s"), "host-switch")
        .when((kind1 == "s") & (kind2 == "h"), "switch-host"),
    ).filter(F.col("link_type").isNotNull())
    ends = (created_ports(docs).groupBy("link_pos")
            .agg(F.max(F.when(F.col("side") == 0, F.col("id"))).alias("p_node1"),
                 F.max(F.when(F.col("side") == 1, F.col("id"))).alias("p_node2")))
    joined = typed.join(ends, "link_pos", "left")
    port1 = F.when(F.col("link_type") == "host-switch", F.col("p_node2")).otherwise(F.col("p_node1"))
    port2 = F.when(F.col("link_type") == "switch-host", F.col("p_node1")).otherwise(F.col("p_node2"))
    return joined.select(
        F.row_number().over(Window.orderBy("link_pos")).cast("int").alias("id"),
        port1.alias("port1_id"),
        port2.alias("port2_id"),
        "link_type",
        F.col("bw").alias("bandwidth"),
        "node1", "node2",
    )


def host_mac(name_col) -> F.Column:
    """MAC of host ``hN``: ``00:00:00:00:00:`` + N in lower-case hex, at least two digits."""
    number = F.substring(name_col, 2, 1 << 20).try_cast("bigint")
    return F.when(number.isNotNull(),
                  F.concat(F.lit("00:00:00:00:00:"), F.format_string("%02x", number)))


def topology_hosts(docs: DataFrame) -> DataFrame:
    """Distinct host link ends: ``id`` (rank by name), ``name``, ``ip_address``, ``mac_address``, ``location``."""
    names = (_ends(topology_scan(docs)).filter(F.col("node").startswith("h"))
             .select(F.col("node").alias("name")).distinct())
    return names.select(
        F.row_number().over(Window.orderBy("name")).cast("int").alias("id"),
        "name",
        F.lit(None).cast("string").alias("ip_address"),
        host_mac(F.col("name")).alias("mac_address"),
        F.lit(None).cast("string").alias("location"),
    )


def topology_validation(docs: DataFrame) -> DataFrame:
    """Problems that would break or silently change a load: ``problem, node, link_pos``.

    - ``undeclared_switch``: an end starting ``s`` that is not a key of ``switches``;
    - ``bad_host_name``: an end starting ``h`` not followed by ASCII digits only;
    - ``other_node``: an end starting with neither (it uses a port, gives no link);
    - ``host_host_link``: both ends are hosts (``node`` is node1);
    - ``unlinked_switch``: a declared switch in no link (``link_pos`` NULL).
    """
    scan = topology_scan(docs)
    ends = _ends(scan)
    declared = declared_switches(docs).select(F.col("name").alias("node"), F.lit(True).alias("declared"))
    end_kind = ends.join(declared, "node", "left")
    per_end = end_kind.select(
        F.when(F.col("node").startswith("s") & F.col("declared").isNull(), "undeclared_switch")
        .when(F.col("node").startswith("h") & ~F.col("node").rlike("^h[0-9]+$"), "bad_host_name")
        .when(~F.col("node").startswith("s") & ~F.col("node").startswith("h"), "other_node")
        .alias("problem"),
        "node", "link_pos",
    ).filter(F.col("problem").isNotNull())
    host_host = scan.filter(F.col("node1").startswith("h") & F.col("node2").startswith("h")).select(
        F.lit("host_host_link").alias("problem"), F.col("node1").alias("node"), "link_pos")
    used = ends.select("node").distinct()
    unlinked = (declared_switches(docs).select(F.col("name").alias("node"))
                .join(used, "node", "left_anti")
                .select(F.lit("unlinked_switch").alias("problem"), "node",
                        F.lit(None).cast("int").alias("link_pos")))
    return per_end.unionByName(host_host).unionByName(unlinked).distinct()


BLOCKING_PROBLEMS = ("undeclared_switch", "bad_host_name")


def switch_paths(docs: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Fewest hops and the number of shortest paths between every pair of switches.

    Breadth-first search as iterated joins: level k holds, per (source,
    node), the number of shortest paths of k edges; the next level joins it
    with the edge list (parallel links are separate edges, so they multiply
    path counts) and keeps only pairs not reached before. The loop runs once
    per hop of the graph's diameter; each level is materialised with
    ``checkpoint`` so the plan does not grow with the number of levels.
    """
    switches = topology_switches(docs).select(F.col("name").alias("node"))
    links = topology_links(docs).filter(F.col("link_type") == "switch-switch")
    edges = (links.select(F.col("node1").alias("a"), F.col("node2").alias("b"))
             .unionByName(links.select(F.col("node2").alias("a"), F.col("node1").alias("b"))))
    edges = edges.join(switches.withColumnRenamed("node", "a"), "a", "left_semi") \
                 .join(switches.withColumnRenamed("node", "b"), "b", "left_semi")
    edges = edges.groupBy("a", "b").agg(F.count("*").alias("mult")).checkpoint()
    frontier = switches.select(F.col("node").alias("src_switch"), F.col("node").alias("dst_switch"),
                               F.lit(0).alias("hops"), F.lit(1).cast("bigint").alias("paths"))
    reached = frontier.checkpoint()
    frontier = reached
    hops = 0
    while True:
        hops += 1
        if max_hops is not None and hops > max_hops:
            break
        step = (frontier.join(edges, frontier["dst_switch"] == edges["a"])
                .groupBy("src_switch", F.col("b").alias("dst_switch"))
                .agg(F.sum(F.col("paths") * F.col("mult")).alias("paths")))
        step = step.join(reached.select("src_switch", "dst_switch"),
                         ["src_switch", "dst_switch"], "left_anti")
        step = step.select("src_switch", "dst_switch", F.lit(hops).alias("hops"),
                           F.col("paths").cast("bigint").alias("paths")).checkpoint()
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached.select("src_switch", "dst_switch", F.col("hops").cast("int").alias("hops"), "paths")


# DuckDB statements of the same tables, read from the JSON text with DuckDB's own functions.
_DOC_CTE = """doc AS (SELECT body FROM topology_docs ORDER BY modified_at DESC, path LIMIT 1),
lk AS (SELECT CAST(json_extract(body, '$.topology.links') AS JSON[]) AS links FROM doc),
scan AS (SELECT CAST(i - 1 AS INTEGER) AS link_pos, json_extract_string(links[i], '$[0]') AS node1,
                json_extract_string(links[i], '$[1]') AS node2,
                TRY_CAST(json_extract_string(links[i], '$[2].bw') AS INTEGER) AS bw
         FROM lk, range(1, len(links) + 1) r(i)),
sk AS (SELECT json_keys(json_extract(body, '$.topology.switches')) AS keys FROM doc),
sw AS (SELECT CAST(i AS INTEGER) AS id, keys[i] AS name FROM sk, range(1, len(keys) + 1) r(i)),
ends AS (SELECT link_pos, 0 AS side, node1 AS node FROM scan UNION ALL SELECT link_pos, 1, node2 FROM scan),
pt AS (SELECT CAST(row_number() OVER (ORDER BY link_pos, side) AS INTEGER) AS id, node AS switch_name,
              CAST(row_number() OVER (PARTITION BY node ORDER BY link_pos, side) AS INTEGER) AS port_number,
              link_pos, side
       FROM ends WHERE starts_with(node, 's'))"""

TOPOLOGY_SCAN_SQL = "WITH " + _DOC_CTE + "\nSELECT link_pos, node1, node2, bw FROM scan"

TOPOLOGY_SWITCHES_SQL = "WITH " + _DOC_CTE + "\nSELECT id, name, NULL::VARCHAR AS location FROM sw"

TOPOLOGY_PORTS_SQL = ("WITH " + _DOC_CTE + "\nSELECT pt.id, sw.id AS switch_id, pt.switch_name, pt.port_number, "
                      "'auto' AS description FROM pt LEFT JOIN sw ON sw.name = pt.switch_name")

TOPOLOGY_LINKS_SQL = "WITH " + _DOC_CTE + """,
typed AS (SELECT *, CASE WHEN starts_with(node1, 's') AND starts_with(node2, 's') THEN 'switch-switch'
                         WHEN starts_with(node1, 'h') AND starts_with(node2, 's') THEN 'host-switch'
                         WHEN starts_with(node1, 's') AND starts_with(node2, 'h') THEN 'switch-host' END AS link_type
          FROM scan)
SELECT CAST(row_number() OVER (ORDER BY t.link_pos) AS INTEGER) AS id,
       CASE WHEN link_type = 'host-switch' THEN p2.id ELSE p1.id END AS port1_id,
       CASE WHEN link_type = 'switch-host' THEN p1.id ELSE p2.id END AS port2_id,
       link_type, bw AS bandwidth, node1, node2
FROM typed t LEFT JOIN pt p1 ON p1.link_pos = t.link_pos AND p1.side = 0
             LEFT JOIN pt p2 ON p2.link_pos = t.link_pos AND p2.side = 1
WHERE link_type IS NOT NULL
"""

TOPOLOGY_HOSTS_SQL = "WITH " + _DOC_CTE + """,
h AS (SELECT DISTINCT node AS name FROM ends WHERE starts_with(node, 'h'))
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS id, name, NULL::VARCHAR AS ip_address,
       '00:00:00:00:00:' || printf('%02x', TRY_CAST(substr(name, 2) AS BIGINT)) AS mac_address,
       NULL::VARCHAR AS location
FROM h
"""

TOPOLOGY_VALIDATION_SQL = "WITH " + _DOC_CTE + """
SELECT DISTINCT * FROM (
  SELECT CASE WHEN starts_with(node, 's') AND node NOT IN (SELECT name FROM sw) THEN 'undeclared_switch'
              WHEN starts_with(node, 'h') AND NOT regexp_full_match(node, 'h[0-9]+') THEN 'bad_host_name'
              WHEN NOT starts_with(node, 's') AND NOT starts_with(node, 'h') THEN 'other_node' END AS problem,
         node, link_pos
  FROM ends
  UNION ALL
  SELECT 'host_host_link', node1, link_pos FROM scan WHERE starts_with(node1, 'h') AND starts_with(node2, 'h')
  UNION ALL
  SELECT 'unlinked_switch', name, NULL::INTEGER FROM sw WHERE name NOT IN (SELECT node FROM ends)
) WHERE problem IS NOT NULL
"""
