"""Comparing two snapshots of the same data.

Three rules for bags of values, for a value seen ``a`` times in the new bag and ``b``
times in the old one:

* multiset: ``a - b`` inserted copies when positive, ``b - a`` deleted copies when negative;
  applying the result to the old bag gives the new one.
* membership: ``a`` inserted copies when ``b = 0``, ``b`` deleted copies when ``a = 0``; a
  value on both sides never appears.
* set (``except``): handled by ``DataFrame.subtract``.
* left-only: every copy of a left value with no equal right value (``left_only_values``).

Each rule is one aggregation over the union of both sides, so the whole comparison is a
single shuffle by value with partial counts combined before it.  Keyed snapshots are
compared with one full outer join on a null-safe key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _side_counts(old: DataFrame, new: DataFrame, value: str) -> DataFrame:
    both = (new.select(F.col(value).alias("value"), F.lit(1).alias("_new"), F.lit(0).alias("_old"))
            .unionByName(old.select(F.col(value).alias("value"), F.lit(0).alias("_new"), F.lit(1).alias("_old"))))
    return both.groupBy("value").agg(F.sum("_new").cast("bigint").alias("a"), F.sum("_old").cast("bigint").alias("b"))


def multiset_diff(old: DataFrame, new: DataFrame, value: str = "value") -> DataFrame:
    """``change, value, copies`` where copies cancel one for one."""
    counts = _side_counts(old, new, value)
    net = F.col("a") - F.col("b")
    return (counts.filter(net != 0)
            .select(F.when(net > 0, "insert").otherwise("delete").alias("change"), "value",
                    F.abs(net).alias("copies")))


def membership_diff(old: DataFrame, new: DataFrame, value: str = "value") -> DataFrame:
    """``change, value, copies`` where any match cancels all copies."""
    counts = _side_counts(old, new, value)
    return (counts.filter((F.col("a") == 0) | (F.col("b") == 0))
            .select(F.when(F.col("b") == 0, "insert").otherwise("delete").alias("change"), "value",
                    F.when(F.col("b") == 0, F.col("a")).otherwise(F.col("b")).alias("copies")))


def diff_counts_by_bucket(changes: DataFrame, bucket: Column, buckets: int) -> DataFrame:
    """Inserted and deleted copies per bucket; every bucket ``0..buckets-1`` appears."""
    per_bucket = (changes.withColumn("bucket", bucket)
                  .groupBy("bucket")
                  .agg(F.sum(F.when(F.col("change") == "insert", F.col("copies")).otherwise(0)).alias("inserts"),
                       F.sum(F.when(F.col("change") == "delete", F.col("copies")).otherwise(0)).alias("deletes")))
    spark = changes.sparkSession
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(F.broadcast(per_bucket), "bucket", "left")
            .select("bucket", F.coalesce("inserts", F.lit(0)).cast("bigint").alias("inserts"),
                    F.coalesce("deletes", F.lit(0)).cast("bigint").alias("deletes")))


def conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (null-safe) that carry two or more different rows."""
    return (df.dropDuplicates().groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > 1).drop("_rows"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def keyed_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Classify keyed rows as insert, delete, update_before and update_after.

    Keys and payloads compare null-safely and null differs from ''.  Identical rows on one
    side collapse to one.  A key with two different rows on one side cannot be compared;
    it is returned in the second frame (``side`` plus the key) and left out of the changes.
    Returns ``(changes, quarantine)``; changes have ``change`` plus the key and payload.
    """
    cols = [*keys, *payload]
    old_rows = old.select(*cols).dropDuplicates()
    new_rows = new.select(*cols).dropDuplicates()
    bad_old = conflicting_keys(old_rows, keys).withColumn("side", F.lit("old"))
    bad_new = conflicting_keys(new_rows, keys).withColumn("side", F.lit("new"))
    bad_keys = bad_old.unionByName(bad_new)
    bad_any = bad_keys.select(*keys).dropDuplicates()
    old_ok = _null_safe_join(old_rows, bad_any, keys, "left_anti")
    new_ok = _null_safe_join(new_rows, bad_any, keys, "left_anti")

    o = old_ok.select(*[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new_ok.select(*[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    cond = None
    for k in keys:
        c = o[f"o_{k}"].eqNullSafe(n[f"n_{k}"])
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full_outer")
    same = None
    for p in payload:
        c = F.col(f"o_{p}").eqNullSafe(F.col(f"n_{p}"))
        same = c if same is None else same & c
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    old_image = [F.col(f"o_{c}").alias(c) for c in cols]
    new_image = [F.col(f"n_{c}").alias(c) for c in cols]
    tagged = joined.select(
        F.when(in_new & ~in_old, F.array(F.struct(F.lit("insert").alias("change"), *new_image)))
        .when(in_old & ~in_new, F.array(F.struct(F.lit("delete").alias("change"), *old_image)))
        .when(~same, F.array(F.struct(F.lit("update_before").alias("change"), *old_image),
                             F.struct(F.lit("update_after").alias("change"), *new_image)))
        .alias("_changes"))
    changes = tagged.filter(F.col("_changes").isNotNull()).select(F.inline("_changes"))
    return changes, bad_keys


def left_only_values(left: DataFrame, right: DataFrame, value: str = "value") -> DataFrame:
    """Every copy of a left value that the right side does not hold (null matches null).

    Unlike ``subtract`` this keeps repeated left values; it is one null-safe anti join.
    """
    return left.join(right.select(F.col(value).alias("_v")), left[value].eqNullSafe(F.col("_v")), "left_anti")
