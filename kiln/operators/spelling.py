"""Pairs of texts within a few typing errors of each other, found without comparing all with all.

A text that ``e`` insertions, deletions and replacements turn into another is cut into ``e + 1`` pieces: one
of them must stand unchanged in the other text, and not far from its own place.  So texts are joined on their
pieces, and only pairs that share one are compared.  The places that a piece can have moved to follow Li et
al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.skew import salted_join

KEY = ["size", "piece", "part"]


def _piece_start(size: Column, pieces: Column, number: Column) -> Column:
    """Where a piece begins (from 0) if a text of ``size`` characters is cut as evenly as it can be."""
    return F.floor(size * number / pieces).cast("int")


def _pieces(texts: DataFrame, errors_per: int) -> DataFrame:
    """The pieces of every text, by its size."""
    size, pieces = F.col("size"), F.floor(F.col("size") / errors_per).cast("int") + 1
    start = lambda i: _piece_start(size, pieces, i)
    return texts.withColumn("size", F.length("text")).select("text", "size", F.posexplode(F.transform(
        F.sequence(F.lit(0), pieces - 1), lambda i: F.substring(F.col("text"), start(i) + 1, start(i + 1) - start(i)))).alias("piece", "part"))


def _places(others: DataFrame, sizes: DataFrame, errors_per: int) -> DataFrame:
    """For every size that a close text can have, the parts of ``other`` that may be one of its pieces."""
    length = F.length("other")
    least, most = F.ceil(length * errors_per / (errors_per + 1)), F.floor(length * errors_per / (errors_per - 1))
    sized = others.select("other", F.explode(F.sequence(least.cast("int"), most.cast("int"))).alias("size")).join(sizes, "size")
    errors, longer = F.floor(F.col("size") / errors_per).cast("int"), length - F.col("size")

    def parts(i: Column) -> Column:
        start, end = (_piece_start(F.col("size"), errors + 1, x) for x in (i, i + 1))
        first = F.greatest(F.lit(0), start - i, start + longer - (errors - i))
        last = F.least(length - (end - start), start + i, start + longer + (errors - i))
        return F.when(first <= last, F.transform(F.sequence(first, F.greatest(first, last)), lambda at: F.struct(
            i.alias("piece"), F.substring(F.col("other"), at + 1, end - start).alias("part"))))
    found = F.filter(F.transform(F.sequence(F.lit(0), errors), parts), lambda x: x.isNotNull())
    return sized.select("other", "size", F.inline(F.array_distinct(F.flatten(found))))


def close_texts(texts: DataFrame, others: DataFrame, errors_per: int) -> DataFrame:
    """Pairs of a text and another with at most one error per ``errors_per`` characters of the text.

    Both tables have distinct texts in a column ``text``.  Returns ``text, other, distance``; errors are
    counted in Unicode code points.
    """
    if errors_per < 2:
        raise ValueError("errors_per must be at least 2")
    wanted = texts.filter("text != ''")
    places = _places(others.select(F.col("text").alias("other")).filter("other != ''"),
                     wanted.select(F.length("text").alias("size")).distinct(), errors_per)
    pairs = salted_join(places, _pieces(wanted, errors_per), KEY, ["other"]).select("text", "other").distinct()
    return (pairs.withColumn("distance", F.levenshtein("text", "other"))
            .filter(F.col("distance") * errors_per <= F.length("text")))
