"""Pack tokenised documents into training sequences by power-of-two decomposition.

A document of n tokens is cut along the binary digits of n: as many pieces of the full context
length as fit, then one piece for every digit set below it.  Each piece is a sequence of its own,
and its length is a power of two.  Sequences of one length fill a batch without padding, and no
sequence holds tokens of two documents.
"""

from __future__ import annotations

import os
import re
from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm.records import as_records
from kiln.llm.words import Remembered
from kiln.tables import read_table

#: Words of Latin letters that lower-casing and composing characters leave one by one.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Marks at a word's end that the tokenizer always parts from its letters.
MARKS = ".,;:!?#$%&*"


def _byte_letters() -> dict[int, int]:
    """The character that byte-level tokenizers write for each byte: itself if printable, else one from 256 on."""
    hidden = [*range(0, 33), *range(127, 161), 173]
    return {byte: 256 + k for k, byte in enumerate(hidden)}


class WordEncoder:
    """Token ids of single words as little-endian 32-bit bytes.

    For tokenizers that lower-case, drop white space, part letters from marks and write letters
    byte by byte.  Plain words go straight to the merge table; all others take the whole tokenizer.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.words = Remembered(self.word)

    def word(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if PLAIN.fullmatch(letters):
            small = letters.lower()
            if small != word:
                return self.words[small] + (self.words[word[len(letters):]] if len(letters) < len(word) else b"")
            written = small.encode().decode("latin-1").translate(self.letters)
            return array("I", [token.id for token in self.merge(written)]).tobytes()
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def text(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[str, WordEncoder] = {}


def token_ids(text: str | Column, tokenizer_file: str, end_id: int) -> Column:
    """Token ids of a text and then ``end_id``, as little-endian unsigned 32-bit binary.

    The driver reads the tokenizer's file, so executors need no copy of it.  A null text has
    ``end_id`` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = SparkSession.active().sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        if tokenizer_file not in _ENCODERS:
            _ENCODERS[tokenizer_file] = WordEncoder(spec.value)
        encode = _ENCODERS[tokenizer_file].text
        return pa.array((encode(x.as_py() or "") + end for x in texts), pa.binary())
    return of(text)


def binary_cuts(n: Column, context: int) -> Column:
    """Pieces of n tokens: an array of (start, length), each length a power of two up to ``context``."""
    whole = F.transform(F.sequence(F.lit(0), F.shiftright(n, context.bit_length() - 1)),
                        lambda i: F.struct((i * context).alias("start"), F.lit(context).alias("length")))
    rest = [F.struct(F.shiftleft(F.shiftright(n, bit + 1), bit + 1).alias("start"), F.lit(1 << bit).alias("length"))
            for bit in reversed(range(context.bit_length() - 1))]
    return F.filter(F.concat(whole, F.array(*rest)), lambda x: F.when(
        x["length"] == context, x["start"] + context <= n).otherwise(n.bitwiseAND(x["length"]) > 0))


def pack(df: DataFrame, tokenizer_file: str, text: str = "text", context: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per sequence, with all columns of its document.

    Adds ``start`` (tokens of the document before the piece), ``length``, ``tokens`` (binary as in
    :func:`token_ids`), ``doc_tokens``, ``sequence_id`` (unique) and ``offset`` (0: a piece is alone
    in its sequence); columns of those names are replaced.  Sequences of equal ``length`` belong in
    one batch, for example by writing the result partitioned by ``length``.
    """
    if context < 2 or context & (context - 1):
        raise ValueError("the context length must be a power of two")
    added = ["start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    encoded = as_records(df, *added).select("*", token_ids(F.col(f"record.{text}"), tokenizer_file, end_id).alias("ids"))
    counted = encoded.withColumn("n", (F.octet_length("ids") / 4).cast("int"))
    cut = counted.select("record", "n", F.explode(F.transform(binary_cuts(F.col("n"), context), lambda x: F.struct(
        x["start"].alias("start"), x["length"].alias("length"),
        F.substring("ids", x["start"] * 4 + 1, x["length"] * 4).alias("tokens")))).alias("piece"))
    return cut.select("record.*", F.col("piece.start").cast("long").alias("start"),
                      F.col("piece.length").cast("long").alias("length"), "piece.tokens",
                      F.col("n").cast("long").alias("doc_tokens"),
                      F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut into sequences of at most 4096 tokens; ``ids_crc32`` is their checksum.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(read_table(spark, data_dir, "documents", "doc_id", "text"), file)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
