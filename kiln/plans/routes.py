"""Jobs over the weighted directed graph (``edges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import workspace
from kiln.operators import graph
from kiln.operators.components import connected_components
from kiln.operators.skew import salted_join
from kiln.tables import read_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edges", "src", "dst", "weight")


def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its sorted out-edges (empty for sinks)."""
    return graph.adjacency(_edges(spark, data_dir))


def shortest_paths_from_source(spark: SparkSession, data_dir: str, source: str = "N0") -> DataFrame:
    """Distance, hops and route from ``source`` to every vertex; unreachable ones are null."""
    return graph.shortest_paths(_edges(spark, data_dir), source)


def shortest_path_report(spark: SparkSession, data_dir: str, source: str = "N0",
                         out_dir: str | None = None) -> DataFrame:
    """Routes from ``source`` written as ``node,distance,path`` lines sorted by distance then node."""
    report = workspace.materialize(graph.route_report(graph.shortest_paths(_edges(spark, data_dir), source), source))
    graph.write_report(report, out_dir or workspace.new_run_dir(spark, "text", "shortest_path_report"))
    return report


def islands(edges: DataFrame) -> DataFrame:
    """The island of every vertex: ``node, island`` (its smallest vertex) and ``n_vertices`` of the island.

    Edges join their ends whatever their direction and weight; null and -1 weights mark missing edges.
    """
    joined = connected_components(edges.filter("weight != -1"))
    members = workspace.write_step(
        graph.vertices(edges).join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("island")), "islands")
    sizes = members.groupBy("island").agg(F.count(F.lit(1)).alias("n_vertices"))
    return salted_join(members, sizes, ["island"], ["node"]).select("node", "island", "n_vertices")


def graph_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices grouped into islands that no edge connects; no route leads from one to another."""
    return islands(_edges(spark, data_dir))


GRAPH_ISLANDS_SQL = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM edges WHERE weight <> -1 UNION SELECT dst, src FROM edges WHERE weight <> -1),
v AS (SELECT src AS node FROM edges WHERE src IS NOT NULL UNION SELECT dst FROM edges WHERE dst IS NOT NULL),
reach AS (SELECT node, node AS other FROM v UNION SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other WHERE e.b IS NOT NULL),
i AS (SELECT node, min(other) AS island FROM reach GROUP BY node)
SELECT node, island, count(*) OVER (PARTITION BY island) AS n_vertices FROM i
"""

GRAPH_ADJACENCY_SQL = """
WITH e AS (SELECT src, dst, weight FROM edges WHERE weight IS NOT NULL AND weight <> -1),
v AS (SELECT src AS node FROM edges WHERE src IS NOT NULL UNION SELECT dst FROM edges WHERE dst IS NOT NULL),
o AS (SELECT src, list_sort(list({'dst': dst, 'weight': weight})) AS out_edges FROM e GROUP BY src)
SELECT v.node, coalesce(o.out_edges, []) AS out_edges FROM v LEFT JOIN o ON o.src = v.node
"""
