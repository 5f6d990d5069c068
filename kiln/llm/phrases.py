"""Phrases whose words stand together more often than their parts suggest (collocations), per language.

Two passes over the texts, however many phrases there are, each vectorised over all positions of a chunk of texts:

1. Every phrase is hashed, and equal hashes are counted.  Counting by hash can only count too much, so a
   phrase whose hash stays below the least count is not frequent.  What remains is a bit per hash: a filter
   of fixed size, however large the corpus.
2. Phrases that pass the filter, and whose shorter parts all do (the Apriori rule), are counted exactly: each
   task numbers its words and adds up equal phrases, and Spark brings the partial counts of a phrase together.
   None that is frequent is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.relational import top_n_per_group
from kiln.tables import read_table
from kiln.workspace import write_step

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
BLANK, BREAK = 32, 10
CHUNK_BYTES = 512 << 10
#: Phrases that a task gathers before it counts and hands them on.
GATHERED = 3 << 20
#: The filter has 2**27 bits, 16 MB.
FILTER_BITS = 27

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(BLANKS)], _KIND[list(BREAKS)] = 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_HASH = np.random.default_rng(1).integers(1, 2 ** 63, 256, dtype=np.uint64)
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


@dataclass
class Chunk:
    """Words of some texts: lower-cased bytes with one separator after each word, a blank or the end of a piece."""

    text: np.ndarray
    start: np.ndarray
    group: np.ndarray
    groups: list[str]

    @staticmethod
    def of(texts: list[bytes], groups: list[str]) -> Chunk:
        raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
        kind = _KIND[raw]
        parts = kind > 0
        word = np.flatnonzero(parts[:-1] & ~parts[1:]) + 1
        after = np.flatnonzero(parts[1:] & ~parts[:-1]) + 1
        text, keep = _LOWER[raw], ~parts
        keep[after] = True
        if len(after):
            text[after] = np.where(np.maximum.reduceat(kind, after) == 2, BREAK, BLANK)
        length = after - word + 1
        names, which = np.unique(np.array(groups, dtype=object).astype(str), return_inverse=True)
        doc = np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in texts]), word, side="right") - 1
        return Chunk(text[keep], np.cumsum(length) - length, which[doc], names.tolist())

    @cached_property
    def end(self) -> np.ndarray:
        """Where the separator after each word stands."""
        return np.r_[self.start[1:], len(self.text)] - 1 if len(self.start) else self.start

    def phrase_hashes(self, most_words: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``most_words`` words: the first words of all phrases, and the phrases' hashes."""
        length = self.end - self.start + 1
        power = np.cumprod(np.full(length.max(initial=1), _STEP))
        value = _BYTE_HASH[self.text]
        value[self.end] = 0
        value *= power[np.arange(len(value)) - np.repeat(self.start, length)]
        word = np.add.reduceat(value, self.start) if len(self.start) else value
        names = np.array([zlib.crc32(name.encode()) for name in self.groups], dtype=np.uint64)
        first, hashes = np.arange(len(word)), _mixed(word + names[self.group] * _STEP)
        found = [(first, hashes)]
        joined = self.text[self.end] == BLANK
        for size in range(1, most_words):
            more = joined[first + size - 1]
            first = first[more]
            hashes = _mixed(hashes[more] * _STEP + word[first + size])
            found.append((first, hashes))
        return found


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Chunks of whole texts from batches of (group, text)."""
    texts, groups, held = [], [], 0
    for batch in batches:
        for group, text in zip(batch[0], batch[1]):
            texts.append(text.as_buffer().to_pybytes())
            groups.append(group.as_py())
            held += len(texts[-1])
            if held >= CHUNK_BYTES:
                yield Chunk.of(texts, groups)
                texts, groups, held = [], [], 0
    if texts:
        yield Chunk.of(texts, groups)


def _hash_counts(most_words: int, slice_bits: int):
    """Hashes of all phrases with how often each was met (255: that or more), cut into slices by their first bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(gathered), return_counts=True)
            counts = np.minimum(counts, 255).astype(np.uint8)
            piece = keys >> np.uint64(64 - slice_bits)
            low = (keys >> np.uint64(32 - slice_bits)).astype(np.uint32)
            borders = np.searchsorted(piece, np.arange(2 ** slice_bits + 1, dtype=np.uint64)).tolist()
            full = [(i, a, b) for i, (a, b) in enumerate(zip(borders, borders[1:])) if a < b]
            return pa.RecordBatch.from_arrays(
                [pa.array([i for i, _, _ in full], pa.int32()), pa.array([low[a:b].tobytes() for _, a, b in full], pa.binary()),
                 pa.array([counts[a:b].tobytes() for _, a, b in full], pa.binary())], ["slice", "hashes", "counts"])

        for chunk in _chunks(batches):
            for _, hashes in chunk.phrase_hashes(most_words):
                gathered.append(hashes)
                held += len(hashes)
            if held >= GATHERED:
                yield counted()
                gathered, held = [], 0
        if held:
            yield counted()
    return count


def _frequent_bits(least: int, slice_bits: int):
    """One slice of the filter: a bit is set if a hash that begins with it was met ``least`` times."""
    def bits(part: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in part["hashes"]])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in part["counts"]])
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        frequent = hashes[starts][np.add.reduceat(counts, starts, dtype=np.int64) >= least]
        flags = np.zeros(2 ** (FILTER_BITS - slice_bits), dtype=bool)
        flags[frequent >> np.uint32(32 - FILTER_BITS + slice_bits)] = True
        return pa.table({"slice": part["slice"][:1], "bits": pa.array([np.packbits(flags).tobytes()], pa.binary())})
    return bits


def _frequent_filter(texts: DataFrame, size: int, least: int, most_words: int) -> np.ndarray:
    """A bit for the first ``FILTER_BITS`` bits of every phrase's hash: 0 if no such phrase is frequent."""
    slice_bits = min(max(6, (size >> 24).bit_length()), FILTER_BITS - 3)
    counts = texts.mapInArrow(_hash_counts(most_words, slice_bits), "slice int, hashes binary, counts binary")
    slices = counts.groupBy("slice").applyInArrow(_frequent_bits(min(least, 255), slice_bits), "slice int, bits binary")
    width = 2 ** (FILTER_BITS - slice_bits - 3)
    bits = np.zeros(2 ** (FILTER_BITS - 3), dtype=np.uint8)
    for row in slices.toLocalIterator():
        bits[row["slice"] * width:(row["slice"] + 1) * width] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


@dataclass
class _Gathered:
    """Words of several chunks, and for 1 to ``most_words`` words the phrases among them that may be frequent."""

    most_words: int

    def __post_init__(self) -> None:
        self.n_words, self.words, self.groups, self.group = 0, [], {}, []
        self.first: list[list[np.ndarray]] = [[] for _ in range(self.most_words)]
        self.slices: list[list[np.ndarray]] = [[] for _ in range(self.most_words)]

    def add(self, chunk: Chunk, bits: np.ndarray, slices: int) -> None:
        may = np.ones(len(chunk.start) + 1, dtype=bool)
        for size, (first, hashes) in enumerate(chunk.phrase_hashes(self.most_words), 1):
            at = hashes >> np.uint64(64 - FILTER_BITS)
            hot = (bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
            hot &= may[first] & may[first + (size > 1)]
            may = np.zeros(len(may), dtype=bool)
            may[first[hot]] = True
            self.first[size - 1].append(first[hot] + self.n_words)
            self.slices[size - 1].append((hashes[hot] % np.uint64(slices)).astype(np.uint32))
        text = chunk.text.copy()
        text[chunk.end] = BLANK
        borders = np.r_[chunk.start, len(text)].astype(np.int32)
        self.words.append(pa.Array.from_buffers(pa.binary(), len(chunk.start), [None, pa.py_buffer(borders), pa.py_buffer(text)]))
        numbers = np.array([self.groups.setdefault(name, len(self.groups)) for name in chunk.groups], dtype=np.int64)
        self.group.append(numbers[chunk.group])
        self.n_words += len(chunk.start)

    def counted(self) -> Iterator[pa.RecordBatch]:
        """How often each phrase was met, packed by group and slice; the empty phrase stands for all words."""
        encoded = pa.chunked_array(self.words, pa.binary()).dictionary_encode().combine_chunks()
        word, spelt = encoded.indices.to_numpy().astype(np.int64), pc.binary_slice(encoded.dictionary, 0, -1)
        before = np.concatenate(self.group)
        names, totals = list(self.groups), np.bincount(before, minlength=len(self.groups))
        yield _packed(names, np.arange(len(names)), np.zeros(len(names), dtype=np.uint32), pa.array([b""] * len(names)), totals)
        group, phrases = np.arange(len(names)), None
        for size in range(self.most_words):
            first = np.concatenate(self.first[size])
            if not len(first):
                return
            # A phrase is the number of its beginning and its last word, so equal numbers are equal phrases.
            keys, where, number, counts = np.unique(before[first] << 32 | word[first + size], return_index=True,
                                                    return_inverse=True, return_counts=True)
            before[first] = number
            begin, last = keys >> 32, spelt.take(pa.array(keys & 0xFFFFFFFF))
            group = group[begin]
            phrases = last if phrases is None else pc.binary_join_element_wise(phrases.take(pa.array(begin)), last, b" ")
            yield _packed(names, group, np.concatenate(self.slices[size])[where], phrases, counts)


def _packed(names: list[str], group: np.ndarray, slices: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each group and slice, with its phrases as lines; neighbours begin alike, which compresses well."""
    place = group.astype(np.int64) << 32 | slices
    order = np.argsort(place, kind="stable")
    place, counts = place[order], counts[order].astype(np.int64)
    lines = pc.binary_join_element_wise(phrases.take(pa.array(order)), b"", b"\n")
    borders, text = np.frombuffer(lines.buffers()[1], dtype=np.int32), lines.buffers()[2].to_pybytes() if len(lines) else b""
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(place)]))
    return pa.RecordBatch.from_arrays(
        [pa.array([names[i] for i in (place[starts] >> 32).tolist()], pa.string()), pa.array(place[starts] & 0xFFFFFFFF, pa.int64()),
         pa.array([text[borders[a]:borders[b]] for a, b in spans], pa.binary()),
         pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())], ["group", "slice", "phrases", "counts"])


def _phrase_counts(passing, most_words: int, slices: int):
    """Counts of the phrases that pass the filter, added up over as many words as a task gathers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = _Gathered(most_words)
        for chunk in _chunks(batches):
            gathered.add(chunk, passing.value, slices)
            if gathered.n_words * most_words >= GATHERED:
                yield from gathered.counted()
                gathered = _Gathered(most_words)
        if gathered.n_words:
            yield from gathered.counted()
    return count


def _summed(least: int):
    """The phrases of one group and slice that were met ``least`` times or more in all, and the empty phrase."""
    def add(part: pa.Table) -> pa.Table:
        text = np.frombuffer(b"".join(x.as_buffer() for x in part["phrases"]), dtype=np.uint8)
        borders = np.r_[0, np.flatnonzero(text == BREAK) + 1]
        lines = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1,
                                      [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(text)])
        counts = np.frombuffer(b"".join(x.as_buffer() for x in part["counts"]), dtype=np.int64)
        found = pa.table({"phrase": lines, "n": counts}).group_by("phrase").aggregate([("n", "sum")])
        phrase = pc.binary_slice(found["phrase"].cast(pa.binary()), 0, -1).cast(pa.string())
        words = pc.if_else(pc.equal(phrase, ""), 0, pc.add(pc.count_substring(phrase, " "), 1)).cast(pa.int64())
        result = pa.table({"group": pa.repeat(part["group"][0], len(phrase)), "phrase": phrase, "words": words, "n": found["n_sum"]})
        return result.filter(pc.or_(pc.greater_equal(result["n"], least), pc.equal(words, 0)))
    return add


def phrase_counts(df: DataFrame, text: str, group: str, least: int = 10, most_words: int = 3,
                  shard_phrases: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``most_words`` words that occur ``least`` times or more in a group, and the groups' words.

    The first table has ``group, phrase, words, n``, the second ``group, n``.  Counts are added up in slices of
    about ``shard_phrases`` partial counts.
    """
    texts = df.select(F.coalesce(F.col(group), F.lit("und")).alias("group"), F.col(text).alias("text")).filter("text != ''")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passing = df.sparkSession.sparkContext.broadcast(_frequent_filter(texts, size, least, most_words))
    # Texts give about one partial count for every 16 bytes.
    slices = max(32, -(-size // (16 * shard_phrases)))
    partial = texts.mapInArrow(_phrase_counts(passing, most_words, slices),
                               "group string, slice long, phrases binary, counts binary")
    counts = write_step(partial.groupBy("group", "slice").applyInArrow(
        _summed(least), "group string, phrase string, words long, n long"), "frequent-phrases")
    return counts.filter("words > 0"), counts.filter("words = 0").select("group", "n")


def collocations(df: DataFrame, text: str = "text", group: str = "lang", least: int = 10, most_words: int = 3,
                 inside_percent: int = 50) -> DataFrame:
    """Phrases of 2 to ``most_words`` words with a score, per group of texts.

    A to Z are lower-cased; texts are split at ``.,;:!?`` and line breaks, and phrases do not cross these.  A null
    group is ``und``; null texts are empty.  With ``a`` occurrences, at least ``least``, a phrase scores
    floor(1000000 * a * a / (l * r)) at its worst cut, l and r being the occurrences of the parts.  Phrases are
    dropped that stand inside a longer frequent one in ``inside_percent`` of their occurrences or more.

    Returns ``group, phrase, a, l, r, n, score``; n counts the words of the group.
    """
    frequent, totals = phrase_counts(df, text, group, least, most_words)
    phrases = frequent.filter("words > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = phrases.select("group", "phrase", F.col("n").alias("a"), "w", "words",
                          F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k")).select(
        "group", "phrase", "a", "k", part(1, F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("words").cast("int") - F.col("k")).alias("right"))
    times = lambda side, name: frequent.select("group", F.col("phrase").alias(side), F.col("n").alias(name))
    score = F.expr("(1000000BD * cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = (cuts.join(times("left", "l"), ["group", "left"]).join(times("right", "r"), ["group", "right"])
              .withColumn("score", score)
              .groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = phrases.filter("words > 2").select(
        "group", "n", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words").cast("int") - 1), lambda size:
            F.transform(F.sequence(F.lit(1), F.col("words").cast("int") - size + 1), lambda at:
                F.array_join(F.slice("w", at, size), " "))))).alias("phrase"))
    longest = inner.groupBy("group", "phrase").agg(F.max("n").alias("longer"))
    alone = scored.join(longest, ["group", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    return alone.join(totals, "group").select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` best collocations of each language in ``documents``, ranked by score, count and phrase."""
    found = collocations(read_table(spark, data_dir, "documents", "lang", "text"))
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each slice of a language come first, so no task ranks all phrases of one.
    sliced = found.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    ranked = top_n_per_group(top_n_per_group(sliced, ["group", "slice"], best_first, most), ["group"], best_first, most)
    return ranked.select(F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
