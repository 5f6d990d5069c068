"""Weighted directed graphs: adjacency lists and single-source shortest paths.

Shortest paths take two passes.  The first is a synchronous Bellman-Ford over a frontier that
carries only ``(distance, hops)``: each round joins the vertices that improved in the previous
one to their out-edges and keeps the best offer per target.  A route with a cycle is never
preferred (it has more hops), so the loop ends after at most one round per vertex.  The second
pass builds the routes hop by hop over the edges that lie on best routes; among these the
smallest vertex sequence wins.  Every route is built once.

Each round saves the vertices that it improved and nothing else, so the plan never grows and a lost
executor only recomputes one round.  Hub sources have their edges spread over several salts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.skew import SALT, SALTS, hot_keys
from kiln.workspace import new_run_dir, write_step


def usable_edges(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Edges with a weight; null and ``-1`` weights are markers and are dropped.

    Any other negative weight stops the job with an error naming the edge.
    """
    real = edges.filter(F.col(weight).isNotNull() & (F.col(weight) != -1))
    bad = F.concat(F.lit("negative edge weight "), F.col(weight).cast("string"), F.lit(" on "),
                   F.col(src), F.lit(" -> "), F.col(dst))
    checked = F.when(F.col(weight) >= 0, F.col(weight).cast("long")).otherwise(F.raise_error(bad).cast("long"))
    return real.select(F.col(src).alias("src"), F.col(dst).alias("dst"), checked.alias("weight"))


def vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every name that appears as a source or a target, once."""
    return (edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node")))
            .filter(F.col("node").isNotNull()).distinct())


def adjacency(edges: DataFrame) -> DataFrame:
    """Every vertex with its out-edges ``(dst, weight)`` sorted, empty for sinks; the lists are the output.

    Null and ``-1`` weights mark missing edges; other negative weights are listed as they are.
    """
    real = edges.filter("weight != -1").select("src", "dst", F.col("weight").cast("int").alias("weight"))
    outs = real.groupBy(F.col("src").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("out_edges"))
    empty = F.array().cast("array<struct<dst:string,weight:int>>")
    return (vertices(edges).join(outs, "node", "left")
            .select("node", F.coalesce(F.col("out_edges"), empty).alias("out_edges")))


def _salted_edges(real: DataFrame, hot_vertex_edges: int) -> tuple[DataFrame, DataFrame]:
    """Saved edges tagged with a salt, plus the hot sources.

    A source with more than ``hot_vertex_edges`` out-edges has them spread over several salts
    (by a hash of the target), and its own row is copied once per salt, so a join on
    (source, salt) never sends all of a hub's edges to one task.
    """
    hot = write_step(hot_keys(real, ["src"], hot_vertex_edges), "hub-vertices")
    salted = (real.join(hot, "src", "left")
              .withColumn(SALT, F.when(F.col(SALTS).isNull(), F.lit(0))
                          .otherwise(F.pmod(F.xxhash64("dst"), F.col(SALTS)).cast("int")))
              .drop(SALTS))
    return write_step(salted, "salted-edges"), hot


def _out_edges(reached: DataFrame, edges: DataFrame, hot: DataFrame) -> DataFrame:
    """The out-edges of reached vertices, beside the columns of ``reached`` (``node`` becomes ``src``)."""
    copies = F.when(F.col(SALTS).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(SALTS) - 1))
    copied = (reached.withColumnRenamed("node", "src").join(hot, "src", "left")
              .withColumn(SALT, F.explode(copies)).drop(SALTS))
    # Sent to every task, all routes and reached vertices would pass through the driver, some in every round.
    return edges.join(copied.hint("merge"), ["src", SALT]).drop(SALT)


def _distances(source: DataFrame, edges: DataFrame, hot: DataFrame, max_rounds: int) -> DataFrame:
    """Least distance, and fewest hops at that distance, of every vertex that ``source`` reaches."""
    folder = new_run_dir(source.sparkSession, "steps", "distances")
    reader = source.sparkSession.read.schema("node string, distance long, hops int")
    least = F.min(F.struct("distance", "hops")).alias("route")
    source.select("node", F.lit(0).cast("long").alias("distance"), F.lit(0).alias("hops")).write.parquet(f"{folder}/round=0")
    for number in range(1, max_rounds + 1):
        offers = (_out_edges(reader.parquet(f"{folder}/round={number - 1}"), edges, hot)
                  .select(F.col("dst").alias("node"), (F.col("distance") + F.col("weight")).alias("distance"),
                          (F.col("hops") + 1).alias("hops"))
                  .groupBy("node").agg(least).select("node", "route.*"))
        known = reader.parquet(folder).select("node", F.struct("distance", "hops").alias("known"))
        as_good = (offers["node"] == known["node"]) & (known["known"] <= F.struct(offers["distance"], offers["hops"]))
        offers.join(known.hint("merge"), as_good, "left_anti").write.parquet(f"{folder}/round={number}")
        if reader.parquet(f"{folder}/round={number}").isEmpty():
            return write_step(reader.parquet(folder).groupBy("node").agg(least).select("node", "route.*"), "best-distances")
    raise RuntimeError(f"shortest paths did not settle within {max_rounds} rounds")


def _routes(source: DataFrame, best: DataFrame, edges: DataFrame, hot: DataFrame) -> DataFrame:
    """The smallest vertex sequence of the best routes to every reached vertex: ``node, path, hops``."""
    offers = _out_edges(best, edges, hot).select(
        "src", F.col("dst").alias("node"), (F.col("distance") + F.col("weight")).alias("distance"),
        (F.col("hops") + 1).alias("hops")).distinct()
    last_steps = new_run_dir(best.sparkSession, "steps", "last-steps")
    offers.join(best.hint("merge"), ["node", "distance", "hops"]).select("src", "node", "hops").write.partitionBy("hops").parquet(last_steps)
    steps = best.sparkSession.read.schema("src string, node string, hops int").parquet(last_steps)
    folder = new_run_dir(best.sparkSession, "steps", "routes")
    reader = best.sparkSession.read.schema("node string, path array<string>, hops int")
    source.select("node", F.array("node").alias("path")).write.parquet(f"{folder}/hops=0")
    for hops in range(1, best.agg(F.max("hops")).first()[0] + 1):
        before = reader.parquet(f"{folder}/hops={hops - 1}").select(F.col("node").alias("src"), "path")
        (steps.filter(F.col("hops") == hops).join(before.hint("merge"), "src")
         .groupBy("node").agg(F.min("path").alias("path"))
         .select("node", F.concat("path", F.array("node")).alias("path"))
         .write.parquet(f"{folder}/hops={hops}"))
    return reader.parquet(folder)


def shortest_paths(edges: DataFrame, source: str, max_rounds: int | None = None,
                   hot_vertex_edges: int = 20000) -> DataFrame:
    """Distance, hop count and route from ``source`` to every vertex (null when unreachable).

    Columns: ``node, distance bigint, hops int, path array<string>``.
    """
    real, hot = _salted_edges(usable_edges(edges), hot_vertex_edges)
    nodes = write_step(vertices(edges), "vertices")
    start = nodes.filter(F.col("node") == source)
    if start.isEmpty():
        raise ValueError(f"unknown source vertex {source!r}")
    best = _distances(start, real, hot, nodes.count() + 1 if max_rounds is None else max_rounds)
    routes = _routes(start, best, real, hot).drop("hops")
    return nodes.join(best.hint("merge"), "node", "left").join(routes.hint("merge"), "node", "left").select("node", "distance", "hops", "path")


def route_report(paths: DataFrame, source: str) -> DataFrame:
    """Report rows ``node, distance, path`` without the source; unreachable gives -1 and ''."""
    return (paths.filter(F.col("node") != source)
            .select("node", F.coalesce(F.col("distance"), F.lit(-1).cast("long")).alias("distance"),
                    F.coalesce(F.array_join(F.col("path"), "-"), F.lit("")).alias("path")))


def write_report(report: DataFrame, path: str) -> None:
    """Write ``node,distance,path`` lines ordered by distance then node, as ordered part files."""
    (report.orderBy("distance", "node")
     .select(F.concat_ws(",", "node", F.col("distance").cast("string"), "path").alias("value"))
     .write.text(path))
