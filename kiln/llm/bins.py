"""Pack tokenised documents into few training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of its pieces' squared
lengths).  Pieces are placed longest first.  Of the sequences that can still take a piece under every
capacity, it goes to the one that it leaves with the smallest weighted norm of residual capacities; if none
can, it opens a new one.

What a piece asks for follows from its length alone, so pieces of one length are interchangeable and
sequences filled alike are too.  The rule is therefore carried out on counts: at most one count per length
reaches the driver, and whole ranges of sequences are filled in one step, exactly as if piece after piece
had been placed.  Spark numbers the pieces of each length, and each piece looks up its place by that number.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kiln.llm.packing import _byte_letters
from kiln.tables import read_table
from kiln.workspace import write_step

#: How byte-level tokenizers part a text into words, each with the space before it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(spec: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE tokenizer, given as the text of its JSON file.

    Its tokens must be numbered in the order of their merges, as then the number is all that encoding needs.
    """
    parsed = json.loads(spec)
    vocabulary, joined = parsed["model"]["vocab"], parsed["model"]["merges"]
    made = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in joined]
    if parsed["normalizer"] or parsed["pre_tokenizer"]["type"] != "ByteLevel" or made != sorted(made):
        raise ValueError("not a byte-level tokenizer with tokens in the order of their merges")
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    byte_of = {chr(letter): byte for byte, letter in ({b: b for b in range(256)} | _byte_letters()).items()}
    ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def joined_binary(values: Iterable[bytes]) -> pa.Array:
    """An Arrow array of ``values`` that never holds them twice; together they must stay below 2 GB."""
    data, ends = bytearray(), array("i", [0])
    for value in values:
        data += value
        ends.append(len(data))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def byte_level_ids(text: str | Column, tokenizer_file: str, end_id: int) -> Column:
    """Token ids of a text (null: none) and then ``end_id``, as little-endian unsigned 32-bit binary.

    The driver reads the tokenizer's file, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = SparkSession.active().sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        if tokenizer_file not in _ENCODINGS:
            _ENCODINGS[tokenizer_file] = byte_level_encoding(spec.value)
        encode = _ENCODINGS[tokenizer_file].encode_to_numpy
        ids = joined_binary(encode(x.as_py() or "", allowed_special="all").tobytes() + end for x in texts)
        pa.default_memory_pool().release_unused()  # a worker would hold on to the batches it has done
        return ids
    return of(text)


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each residual weighs; by default, as much as it is asked for."""

    tokens: int
    documents: int
    attention: int
    weights: tuple[float, float, float] | None = None

    def __post_init__(self):
        if self.tokens < 1 or self.documents < 1 or self.attention < self.tokens ** 2:
            raise ValueError("a sequence must be able to hold one piece of the greatest length")


@dataclass
class Places:
    """Where the pieces of each length go.

    From piece number ``first`` of its ``length`` on, ``each`` pieces go to every sequence from ``sequence``
    on, one after the other from ``offset`` on.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted((self.length << 44) + self.first, (length << 44) + number, side="right") - 1
        step, within = np.divmod(number - self.first[row], self.each[row])
        return self.sequence[row] + step, self.offset[row] + within * length


def best_fit(counts: Mapping[int, int], capacity: Capacity) -> Places:
    """Place ``counts[length]`` pieces of every length, longest first.

    Each group of sequences filled alike has a first sequence, a size and its residual capacities.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    asked = sum((n * np.array([x, 1.0, x * x]) / full for x, n in counts.items()), np.zeros(3))
    weights = np.array(capacity.weights) if capacity.weights else asked / max(asked.sum(), 1e-300)
    residual, first, size, places, opened = np.empty((0, 3)), [], [], [], 0

    def fill(group: int, each: int, left: int, number: int, ask: np.ndarray) -> int:
        """Put up to ``each`` pieces into every sequence of the group; returns how many found a place."""
        nonlocal residual
        whole = min(size[group], left // each)
        if whole == 0:
            whole, each = 1, left
        places.append((length, number, each, first[group], int(full[0] - residual[group, 0])))
        if whole < size[group]:
            residual = np.vstack([residual, residual[group]])
            first.append(first[group] + whole)
            size.append(size[group] - whole)
            size[group] = whole
        residual[group] -= each * ask
        return whole * each

    for length in sorted(counts, reverse=True):
        ask, left, number = np.array([length, 1.0, length * length]), counts[length], 0
        while left:
            after = residual - ask
            norm = np.where((after >= 0).all(axis=1), (after / full) ** 2 @ weights, np.inf)
            group = int(norm.argmin()) if len(norm) else 0
            if not len(norm) or norm[group] == np.inf:
                each = int((full // ask).min())
                group = len(first)
                residual = np.vstack([residual, full])
                first.append(opened)
                size.append(-(-left // each))
                opened += size[-1]
            placed = fill(group, int((residual[group] // ask).min()), left, number, ask)
            number, left = number + placed, left - placed
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 5)
    return Places(*table.T)


def cut_pieces(n: Column, most: int) -> Column:
    """Cut n tokens into pieces of ``most``, of which the first may be shorter: an array of (piece, start, length)."""
    last = F.floor((n - 1) / most).cast("int")
    first = n - last * most
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("piece"), F.when(i == 0, 0).otherwise(first + (i - 1) * most).alias("start"),
        F.when(i == 0, first).otherwise(most).alias("length")))


@F.arrow_udf(LongType())
def _earlier_of_length(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """How many pieces of its length this task has met before each piece."""
    met = np.zeros(1, dtype=np.int64)
    for batch in lengths:
        length = batch.to_numpy()
        if length.size and length.max() >= len(met):
            met = np.pad(met, (0, length.max() + 1 - len(met)))
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if length.size else ordered
        sizes = np.diff(np.r_[starts, len(ordered)])
        earlier = np.empty(len(length), dtype=np.int64)
        earlier[order] = np.arange(len(ordered)) - np.repeat(starts, sizes) + met[ordered]
        met[ordered[starts]] += sizes
        yield pa.array(earlier)


def pack_best_fit(df: DataFrame, tokenizer_file: str, capacity: Capacity, text: str = "text", end_id: int = 0) -> DataFrame:
    """One row per piece of a document, with the document's columns but its text.

    Adds ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``tokens`` (ids as
    little-endian unsigned 32-bit binary, the document's closed by ``end_id``), ``sequence_id`` and ``offset``
    (place in the sequence, from 0 without a gap); columns of those names are replaced.  Only documents with
    more tokens than a sequence holds are cut.  A null text has ``end_id`` alone; repeated rows are packed each.
    """
    kept = [c for c in df.columns if c not in (text, "piece", "start", "length", "tokens", "sequence_id", "offset")]
    record = F.struct(F.lit(0).alias("none"), *[df[c].alias(f"c{i}") for i, c in enumerate(kept)])
    encoded = df.select(record.alias("record"), byte_level_ids(text, tokenizer_file, end_id).alias("ids"))
    pieces = encoded.select("record", "ids", F.explode(
        cut_pieces((F.octet_length("ids") / 4).cast("int"), capacity.tokens)).alias("cut"))
    saved = write_step(pieces.select(
        "record", "cut.*", F.substring("ids", F.col("cut.start") * 4 + 1, F.col("cut.length") * 4).alias("tokens"),
        F.spark_partition_id().alias("part"), _earlier_of_length("cut.length").alias("nth")), "pieces")

    sizes = write_step(saved.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces")), "piece-counts")
    counts = {row.length: row.pieces for row in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = best_fit(counts, capacity)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def placed(length: pa.Array, number: pa.Array) -> pa.Array:
        found = places.of(length.to_numpy().astype(np.int64), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    return (saved.join(starts, ["length", "part"])
            .withColumn("at", placed("length", F.col("earlier") + F.col("nth")))
            .select(*[F.col(f"record.c{i}").alias(c) for i, c in enumerate(kept)], "piece", F.col("start").cast("long").alias("start"),
                    F.col("length").cast("long").alias("length"), "tokens", "at.*"))


def documents_in_bins(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into as few sequences of at most 2048 tokens as best-fit finds.

    2048 documents and the attention cost of one full piece are all that such a sequence could hold, so here
    the other two capacities only steer the choice.  ``ids_crc32`` is the checksum of a piece's ids.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_best_fit(read_table(spark, data_dir, "documents", "doc_id", "text"), file, Capacity(2048, 2048, 2048 ** 2))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
