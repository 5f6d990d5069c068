"""Relational operators that need more than one Spark call.

Plain projections, filters, joins and set operations are used directly from the
DataFrame API in the jobs; this module holds the few compositions worth naming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.workspace import materialize

_ROW_BITS = 33


def with_global_position(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``position`` following a global sort, without a single-task window.

    A window with no partition would pull every row into one task.  Instead the rows are
    range-partitioned and sorted by Spark, numbered inside each partition, and shifted by
    the row count of all earlier partitions.  Only one count per partition reaches the
    driver-side plan, so the offsets table is bounded by the partition count.  The sorted
    rows are checkpointed first so both passes see the same partitioning.  ``order`` must
    be a total order (end it with a unique column) for positions to be reproducible.
    """
    sorted_rows = materialize(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    with_part = sorted_rows.withColumn("_part", F.shiftright(F.col("_row_id"), _ROW_BITS))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    in_part = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (with_part.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + in_part + 1).cast("bigint"))
            .drop("_row_id", "_part", "_offset"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    Filtering on ``row_number`` lets Spark keep only ``n`` rows per group before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n) \
        .withColumn(rank_name, F.col(rank_name).cast("int"))


def argmin_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the row with the smallest ``order`` tuple (ties broken by the payload).

    ``min(struct(...))`` is a mergeable aggregate, so Spark combines partial minima before
    the shuffle and never gathers a whole group.
    """
    best = F.min(F.struct(*[F.col(c) for c in [*order, *payload]])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *payload]])


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, value: str, left_name: str,
                  right_name: str) -> DataFrame:
    """Per key, the sorted values of each side (empty list for a missing side).

    The two sides are tagged and unioned, so one shuffle lines them up.  The lists are the
    output, one per key.
    """
    tagged = (left.select(F.col(key), F.col(value).alias("_v"), F.lit(True).alias("_left"))
              .unionByName(right.select(F.col(key), F.col(value).alias("_v"), F.lit(False).alias("_left"))))
    return tagged.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col("_left"), F.col("_v")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(~F.col("_left"), F.col("_v")))).alias(right_name))
