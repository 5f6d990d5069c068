"""Connected components of an undirected graph held as an edge table.

Alternates two contractions (Kiveris et al., "Connected Components in MapReduce and Beyond").
The large-star step hangs every larger neighbour of a vertex on the smallest vertex in its
neighbourhood; the small-star step does the same for the smaller neighbours.  Both keep the
components intact and together reach one star per component, whose centre is its smallest
vertex, in about log(n) rounds.  Each step is a partial minimum per vertex and a join back, so
the edges of a hub are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.workspace import write_step


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and its neighbours."""
    smallest = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return edges.join(smallest, "u")


def _is_finished(edges: DataFrame) -> bool:
    """True when every vertex either hangs on exactly one other or is a centre, never both."""
    ends = (edges.select(F.col("u").alias("x"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
            .union(edges.select("v", F.lit(0), F.lit(1))))
    mixed = (ends.groupBy("x").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
             .filter((F.col("hangs") > 1) | ((F.col("hangs") > 0) & (F.col("holds") > 0))))
    return mixed.isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Component of every vertex that has an edge to another one.

    Returns ``node`` and ``component``, the smallest vertex that ``node`` reaches.  Edges may be
    repeated and stand in either direction; loops and edges with a null end are ignored, so a
    vertex with no other edge is not returned.
    """
    pairs = (edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"),
                          (F.col(src) != F.col(dst)).alias("differs"))
             .filter("differs").select("u", "v").distinct())
    stars = write_step(pairs, "components")
    while not _is_finished(stars):
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = (_with_smallest(both).filter("v > u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = _with_smallest(hung)
        stars = write_step(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                           .union(small.select("u", "m")).filter("u != v").distinct(), "components")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
