"""Spread records over weighted shards by rendezvous hashing.

Every (record key, shard) pair gets a hash-derived draw from an exponential distribution whose
rate is the shard's weight, and the record goes to the shard with the smallest draw.  A shard
therefore receives records in proportion to its weight, and the choice between two shards never
depends on the others: adding a shard moves records only into it, removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.records import as_records
from kiln.tables import read_table
from kiln.workspace import write_step


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record key.

    A weight of 0 keeps a shard empty.  Equal keys share a shard, and so do all null keys.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("shards need weights of 0 or more, one of them positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(2**53)
            draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(shard).alias("shard")))
    first = F.least(*draws) if len(draws) > 1 else draws[0]
    return first["shard"]


def number_within(df: DataFrame, group: str, into: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in column ``into``.

    Rows are saved with the task that wrote them.  Each task's rows are numbered apart and moved
    up by the rows that earlier tasks hold of the group, so even a group of all rows is never
    gathered in one place.
    """
    saved = write_step(as_records(df, into).select(
        "record", F.col(f"record.{group}").alias("group"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "numbered")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (saved.groupBy("group", "part").agg(F.count(F.lit(1)).alias("rows"))
              .select("group", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    in_part = Window.partitionBy("group", "part").orderBy("place")
    numbered = saved.withColumn("nth", F.row_number().over(in_part) - 1)
    return (numbered.join(starts, ["group", "part"])
            .select("record.*", (F.col("start") + F.col("nth")).cast("long").alias(into)))


def shard_records(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard.

    All input columns stay; columns named ``shard`` or ``slot`` are replaced.  Repeated rows keep
    a slot each, and an empty table gives an empty result.
    """
    placed = df.withColumn("shard", shard_of(key, weights))
    return number_within(placed, "shard", "slot")


def documents_in_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Place of every document in equally weighted shards, and its shard if one more were added.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum; a null text counts
    as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_records(sized, "doc_id", [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         shard_of("doc_id", [1.0] * (shards + 1)).alias("grown_shard"))
