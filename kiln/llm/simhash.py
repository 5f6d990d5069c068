"""Group near copies of documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when more than half of the document's word shingles have
it in their XXH64 hash.  Fingerprints within a few bits of each other are linked, and documents
whose fingerprints are joined by links form a group.

Distinct fingerprints are compared exactly, tile by tile.  A tile holds the fingerprints with the
same population count in each 16-bit word.  Fingerprints that differ in r bits have counts that
differ by at most r in total, so a tile meets only tiles that close to it; all other pairs of
tiles are skipped.  Within a tile numpy takes the exclusive-or of whole blocks and counts bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.links import star_links
from kiln.llm.records import as_records
from kiln.operators.components import connected_components
from kiln.tables import read_table
from kiln.workspace import write_step

SEED = 42
#: 16-bit words of a fingerprint whose population counts name its tile: at most 17 ** 4 tiles.
WORDS = 4
#: Fingerprints of a tile that one block of work holds in memory.
TILE_ROWS = 8192
#: Pairs compared at once.
BLOCK_PAIRS = 1 << 20


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer; 0 without a word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle_words)]))
    total = max(1, len(words) - shingle_words + 1)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, 1 << 16):
        block = np.fromiter(hashes, dtype=">u8", count=min(1 << 16, total - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Fingerprint column.  Letters A-Z are lower-cased and white space separates words."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(x.as_py(), shingle_words) for x in texts), pa.int64())
    return of(text)


def _tile(counts: list[Column]) -> Column:
    tile = F.lit(0)
    for count in counts:
        tile = tile * 17 + count
    return tile.cast("int")


def _joined(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of fingerprints within ``max_bits`` of each other."""
    step = max(1, BLOCK_PAIRS // max(1, len(b)))
    left, right = [], []
    for start in range(0, len(a), step):
        near = np.bitwise_count(a[start:start + step, None] ^ b[None, :]) <= max_bits
        i, j = np.nonzero(near)
        left.append(i + start)
        right.append(j)
    return np.concatenate(left), np.concatenate(right)


def link_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one long column ``fingerprint`` without repeats.  Returns ``src`` and
    ``dst``; they join exactly the fingerprints that all close pairs would join, with far fewer rows.
    """
    size = 64 // WORDS
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", size * k).bitwiseAND((1 << size) - 1))
              for k in range(WORDS)]
    at = fingerprints.select("fingerprint", F.array(*counts).alias("at"))
    own = at.select("fingerprint", _tile([F.col("at")[k] for k in range(WORDS)]).alias("tile"))
    blocks = own.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)  # at most 17 ** WORDS rows
    steps = [s for s in product(range(-max_bits, max_bits + 1), repeat=WORDS)
             if sum(map(abs, s)) <= max_bits and s >= (0,) * WORDS]
    near = (at.select("fingerprint", "at", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("step"))
            .filter(F.forall(F.zip_with("at", "step", lambda a, s: a + s), lambda x: x.between(0, size)))
            .select("fingerprint", _tile([F.col("at")[k] + F.col("step")[k] for k in range(WORDS)]).alias("tile")))
    held = own.join(blocks, "tile").select(
        "tile", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int").alias("block"), F.lit(0).alias("role"), "fingerprint")
    visits = near.join(blocks, "tile").select(
        "tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("role"), "fingerprint")
    dealt = held.union(visits).repartition("tile", "block").sortWithinPartitions("tile", "block", "role")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held_rows = None, []
        for batch in batches:
            tile, block, role, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            value = value.view(np.uint64)
            cuts = np.flatnonzero(np.diff(tile) | np.diff(block) | np.diff(role)) + 1
            found = []
            for start, end in zip([0, *cuts], [*cuts, len(tile)]):
                if start == end:
                    continue
                if current != (tile[start], block[start]):
                    current, held_rows = (tile[start], block[start]), []
                if role[start] == 0:
                    held_rows.append(value[start:end])
                    continue
                held_rows = [np.concatenate(held_rows)] if held_rows else [value[:0]]
                i, j = _joined(value[start:end], held_rows[0], max_bits)
                apart = value[start:end][i] != held_rows[0][j]
                if apart.any():
                    found.append(star_links(value[start:end][i[apart]], held_rows[0][j[apart]]))
            if found:
                src, dst = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    return dealt.mapInArrow(compare, "src long, dst long")


def near_copy_groups(printed: DataFrame, key: str, max_bits: int) -> DataFrame:
    """Group of every fingerprint in ``printed``, a saved table with columns ``fingerprint`` and ``key``.

    Returns ``fingerprint`` and ``component_id``, the smallest key of any document in the group.
    """
    firsts = write_step(printed.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    groups = connected_components(link_fingerprints(firsts.select("fingerprint"), max_bits))
    members = write_step(firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                         .select("fingerprint", "first", "component"), "fingerprint-groups")
    linked = members.filter("component is not null")
    lowest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    return (linked.join(lowest, "component").select("fingerprint", "component_id")
            .union(members.filter("component is null").select("fingerprint", "first")))


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """One document of every group of near copies: that with the smallest key.

    Rows that repeat this key in the group are copies too, so one of them stays.  Documents without
    a word form one group.  All columns of the kept rows stay.
    """
    printed = write_step(as_records(docs).select(
        "record", fingerprint(f"record.{text}", shingle_words).alias("fingerprint"),
        F.col(f"record.{key}").alias("key"), F.monotonically_increasing_id().alias("row")), "fingerprinted")
    rows = printed.select("fingerprint", "key", "row")
    groups = near_copy_groups(rows, "key", max_bits)
    first = F.struct(F.col("key").isNull().alias("unkeyed"), "key", "row")
    kept = (rows.groupBy("fingerprint").agg(F.min(first).alias("first"))
            .join(groups, "fingerprint").groupBy("component_id").agg(F.min("first").alias("first"))
            .select("first.row"))
    return printed.join(kept, "row", "left_semi").select("record.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document in hexadecimal and the smallest doc_id of its near copies.

    Fingerprints of three-word shingles link at two or fewer differing bits.  Null texts and texts
    without a word have fingerprint zero.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    printed = write_step(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "document-fingerprints")
    grouped = printed.join(near_copy_groups(printed, "doc_id", max_bits=2), "fingerprint")
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
