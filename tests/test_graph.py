import heapq

import pytest

from kiln.operators import graph

# An invented map: the short way from hub to the east leads through the west.
EDGES = [("hub", "east", 5), ("hub", "west", 2), ("west", "east", 1), ("east", "far", 4), ("west", "far", 9),
         ("far", "end", 3), ("far", "sink", 1), ("end", "hub", 1), ("north", "hub", 2)]


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src string, dst string, weight int")


def test_small_graph_routes(spark):
    paths = {r.node: (r.distance, r.hops, r.path) for r in graph.shortest_paths(_edges(spark, EDGES), "hub").collect()}
    assert paths["hub"] == (0, 0, ["hub"])
    assert paths["east"] == (3, 2, ["hub", "west", "east"])
    assert paths["end"] == (10, 4, ["hub", "west", "east", "far", "end"])
    assert paths["north"] == (None, None, None)


def test_markers_ties_and_unreachable(spark):
    rows = [("S", "A", 1), ("S", "B", 1), ("A", "T", 1), ("B", "T", 1), ("S", "T", 2), ("S", "Z", None),
            ("S", "Y", -1), ("Q", "R", 1), ("A", "A", 0), ("T", "S", 0)]
    paths = {r.node: (r.distance, r.hops, r.path) for r in graph.shortest_paths(_edges(spark, rows), "S").collect()}
    assert paths["T"] == (2, 1, ["S", "T"])
    assert paths["Z"] == (None, None, None) and paths["Q"] == (None, None, None)
    report = {r.node: (r.distance, r.path) for r in graph.route_report(
        graph.shortest_paths(_edges(spark, rows), "S"), "S").collect()}
    assert report["Z"] == (-1, "") and "S" not in report


def test_equal_distance_and_hops_take_smallest_sequence(spark):
    rows = [("S", "B", 1), ("S", "A", 1), ("A", "T", 1), ("B", "T", 1)]
    paths = {r.node: r.path for r in graph.shortest_paths(_edges(spark, rows), "S").collect()}
    assert paths["T"] == ["S", "A", "T"]


def test_negative_weight_and_unknown_source_fail(spark):
    with pytest.raises(Exception, match="negative edge weight"):
        graph.shortest_paths(_edges(spark, [("S", "A", -3)]), "S")
    with pytest.raises(ValueError):
        graph.shortest_paths(_edges(spark, EDGES), "nowhere")


def test_distances_match_dijkstra(spark, small_dir):
    edges = spark.read.parquet(f"{small_dir}/edges.parquet")
    adj = {}
    for r in edges.collect():
        if r.weight is None or r.weight == -1 or r.src is None or r.dst is None:
            continue
        adj.setdefault(r.src, []).append((r.dst, r.weight))
    best = {"N0": 0}
    heap = [(0, "N0")]
    while heap:
        d, v = heapq.heappop(heap)
        if d > best.get(v, float("inf")):
            continue
        for w, c in adj.get(v, []):
            if d + c < best.get(w, float("inf")):
                best[w] = d + c
                heapq.heappush(heap, (d + c, w))
    got = {r.node: r.distance for r in graph.shortest_paths(edges, "N0").collect() if r.distance is not None}
    assert got == best


def test_adjacency_lists_sinks_and_negative_weights(spark):
    edges = _edges(spark, [*EDGES, ("sink", "hub", -1), ("end", "east", -5), ("west", "hub", None)])
    adj = {r.node: [(e.dst, e.weight) for e in r.out_edges] for r in graph.adjacency(edges).collect()}
    assert adj["sink"] == [] and adj["far"] == [("end", 3), ("sink", 1)]
    assert adj["end"] == [("east", -5), ("hub", 1)] and adj["west"] == [("east", 1), ("far", 9)]


def test_salted_hub_edges_give_the_same_routes(spark, small_dir):
    edges = spark.read.parquet(f"{small_dir}/edges.parquet")
    plain = sorted(graph.shortest_paths(edges, "N0").collect())
    salted = sorted(graph.shortest_paths(edges, "N0", hot_vertex_edges=2).collect())
    assert plain == salted


def test_reached_vertices_are_not_sent_through_the_driver(spark):
    edges = _edges(spark, EDGES).selectExpr("src", "dst", "weight", "0 AS _salt")
    hot = spark.createDataFrame([], "src string, _salts int")
    reached = spark.createDataFrame([("hub", 0, 0)], "node string, distance long, hops int")
    plan = graph._out_edges(reached, edges, hot)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [src" in plan
