"""Joins that stay balanced when a few keys hold a large share of the rows.

A plain shuffle join sends every row of a key to one task.  When one key carries a
third of the data, that task does a third of the work.  ``salted_join`` finds such hot
keys, spreads the rows of each hot key on the large side over several salt values and
copies the matching rows of the other side once per salt, so each copy meets exactly
one share of the large side and the result is unchanged.

Every hot key is split, into as many shares as its rows need.  Spark chooses how the list of
hot keys is joined, by its size.  Salts come from a hash of row columns,
never from random numbers, so a recomputed task after a lost executor salts identically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Keys with more than ``min_rows`` rows and the number of shares of about that size."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") > min_rows).select(
        *keys, F.ceil(F.col("_rows") / F.lit(min_rows)).cast("int").alias(SALTS))


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], spread_by: Sequence[str | Column],
                how: str = "inner", min_rows: int = 20000, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, splitting hot keys of ``big`` over salts.

    ``spread_by`` names columns of ``big`` whose hash picks a row's salt; they should vary
    within a hot key (for example the other id of a pair).  ``how`` is ``inner`` or ``left``
    (rows of ``big`` kept).  The result has the columns of both sides, keys once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how!r}")
    keys = list(keys)
    if hot is None:
        hot = hot_keys(big, keys, min_rows)
    spread = [F.col(c) if isinstance(c, str) else c for c in spread_by]
    salted_big = (big.join(hot, keys, "left")
                  .withColumn(SALT, F.when(F.col(SALTS).isNull(), F.lit(0))
                              .otherwise(F.pmod(F.xxhash64(*spread), F.col(SALTS)).cast("int")))
                  .drop(SALTS))
    copied_small = (small.join(hot, keys, "left")
                    .withColumn(SALT, F.explode(F.when(F.col(SALTS).isNull(), F.array(F.lit(0)))
                                                .otherwise(F.sequence(F.lit(0), F.col(SALTS) - 1))))
                    .drop(SALTS))
    return salted_big.join(copied_small, [*keys, SALT], how).drop(SALT)
