"""Encode and decode text with a SentencePiece vocabulary as a weighted transducer.

The transducer is the composition of three parts: a normaliser that writes spaces as a visible mark
and puts one before the text; an arc for every piece of the vocabulary; and arcs that spell any
other character in bytes.  Composed with an input, it is a lattice over the input's positions, and
the encoding is the path of least total weight in the tropical semiring (min, +).

For unigram vocabularies an arc weighs the piece's negative score.  For byte-pair vocabularies what
counts is the order of merges, which weights on single arcs cannot state.  There an arc weighs 0 if
merging would leave its border with the arc before it in place, and infinity otherwise.  Exactly one
path has finite weight, and it is the one that merging yields.
"""

from __future__ import annotations

import os
import re
import string
from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kiln.llm.records import as_records
from kiln.llm.words import Remembered
from kiln.tables import read_table

SPACE = "▁"
NEVER = float("-inf")
#: Score of a character that no piece holds, in unigram vocabularies.
UNKNOWN = -1e6
#: Symbols at one edge of a piece in the order of merging, each with the score that makes it grow.
Edge = list[tuple[str, float]]


class PieceTransducer:
    """Encoder and decoder compiled from a serialised SentencePiece model without text rules of its own.

    ``merges`` says that the vocabulary is a byte-pair one.
    """

    def __init__(self, model: bytes, merges: bool = True):
        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.merges = merges
        self.bytes = {int(source.id_to_piece(i)[3:5], 16): i for i in ids if source.is_byte(i)}
        self.ids = {source.id_to_piece(i): i for i in ids
                    if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))}
        self.scores = {piece: source.get_score(i) for piece, i in self.ids.items()}
        self.prefixes = {piece[:k]: NEVER for piece in self.ids for k in range(1, len(piece))} | self.scores
        self.longest = self._longest_pieces()
        self.written = [source.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.words = Remembered(self._encode_word)
        self.fine, self.coarse, self.joined = self._word_patterns()
        self.edges = Remembered(self._edges)
        self.borders = Remembered(lambda pair: self._border(*pair))

    def _longest_pieces(self) -> dict[str, str]:
        """For every beginning of a piece, the longest piece (or else the first character) that it starts with."""
        longest: dict[str, str] = {}
        for start in sorted(self.prefixes, key=len):
            longest[start] = start if len(start) == 1 or start in self.ids else longest[start[:-1]]
        return longest

    def _word_patterns(self) -> tuple[re.Pattern[str], re.Pattern[str], str]:
        """Patterns of stretches that no piece joins, so that paths through them are independent.

        The finer one also parts words from marks.  It holds for texts without the characters that
        some piece joins to a mark; these are returned last.
        """
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece) for piece in self.ids):
            return re.compile(r"(?s).+"), re.compile(r"(?s).+"), ""
        marks = re.escape(string.punctuation)
        joined = {c for piece in self.ids for pair in re.findall(f"(?=([^{SPACE}{marks}][{marks}]|[{marks}][^{SPACE}{marks}]))", piece)
                  for c in pair if c not in string.punctuation}
        return (re.compile(f"{SPACE}*[^{SPACE}\n{marks}]+|{SPACE}*[{marks}]+|{SPACE}+|\n"),
                re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+"), "".join(joined))

    def _next_merge(self, parts: list[str]) -> int | None:
        """Where the best-scored neighbours stand, the leftmost of equals."""
        scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        best = max(scores, default=NEVER)
        return None if best == NEVER else scores.index(best)

    def _edges(self, piece: str) -> tuple[Edge, Edge, bool]:
        """How a piece's first and last symbols grow while it is merged, and if it ends up whole."""
        parts, first, last = list(piece), [], []
        while (at := self._next_merge(parts)) is not None:
            score = self.scores[parts[at] + parts[at + 1]]
            if at == 0:
                first.append((parts[0], score))
            if at == len(parts) - 2:
                last.append((parts[-1], score))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (parts[0], NEVER)], [*last, (parts[-1], NEVER)], len(parts) == 1

    def _border(self, left: str, right: str) -> bool:
        """True if merging leaves the border between two pieces in place.

        A piece is always learned after its parts, so merges happen in order of score and it is
        enough to follow the two symbols at the border.  Of equal scores the leftmost goes first.
        """
        grows, whole = self.edges[right][0], self.edges[right][2]
        if not left or not whole:
            return whole
        before, i, j = self.edges[left][1], 0, 0
        while True:
            (a, a_grows), (b, b_grows) = before[i], grows[j]
            across = self.scores.get(a + b, NEVER)
            if across > a_grows and across >= b_grows:
                return False
            if a_grows == b_grows == NEVER:
                return True
            if a_grows >= b_grows:
                i += 1
            else:
                j += 1

    def _arcs(self, text: str, start: int) -> list[str]:
        """Labels of the arcs that leave a position, shortest first: pieces, and always the next character."""
        arcs, prefixes = [text[start]], self.prefixes
        for end in range(start + 2, len(text) + 1):
            score = prefixes.get(piece := text[start:end])
            if score is None:
                break
            if score is not NEVER:
                arcs.append(piece)
        return arcs

    def path(self, text: str) -> list[str]:
        """Labels of the shortest path: pieces, and single characters to be spelled in bytes."""
        if not self.merges:
            return self._lightest_path(text)
        return self._finite_path(text)

    def _finite_path(self, text: str) -> list[str]:
        """The only path of finite weight, searched depth first along the longest arcs.

        One path of finite weight leads to each position, so a position left once need not be tried again.
        """
        longest, borders, size = self.longest, self.borders, len(text)
        labels, left, place = [""], set(), 0
        while place < size:
            piece, end = text[place], place + 2
            while end <= size and (longer := longest.get(text[place:end])):
                piece = longer
                end += 1
            while not piece or place + len(piece) in left or not borders[labels[-1], piece]:
                if not piece:
                    left.add(place)
                    piece = labels.pop()
                    place -= len(piece)
                piece = longest.get(piece[:-1])
            labels.append(piece)
            place += len(piece)
        return labels[1:]

    def _lightest_path(self, text: str) -> list[str]:
        """The path of least total weight, position by position."""
        last = [""] * (len(text) + 1)
        weight = [0.0] + [float("inf")] * len(text)
        for start in range(len(text)):
            for piece in self._arcs(text, start):
                end, reached = start + len(piece), weight[start] - self.scores.get(piece, UNKNOWN)
                if reached < weight[end]:
                    weight[end], last[end] = reached, piece
        labels, end = [], len(text)
        while end:
            labels.append(last[end])
            end -= len(last[end])
        return labels[::-1]

    def _encode_word(self, word: str) -> bytes:
        labels, ids = self.path(word), self.ids
        if all(map(ids.__contains__, labels)):
            return array("I", map(ids.__getitem__, labels)).tobytes()
        return array("I", [i for label in labels for i in (
            [ids[label]] if label in ids else map(self.bytes.__getitem__, label.encode("utf-8", "replace")))]).tobytes()

    def encode(self, text: str) -> array:
        """Ids of a text; none for an empty one."""
        ids = array("I")
        if text:
            normal = SPACE + text.replace(" ", SPACE)
            words = self.coarse if any(map(normal.__contains__, self.joined)) else self.fine
            ids.frombytes(b"".join(map(self.words.__getitem__, words.findall(normal))))
        return ids

    def decode(self, ids: array) -> str:
        """The text that has these ids."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")[1:]


_COMPILED: dict[str, PieceTransducer] = {}


def _compiled(model_file: str, merges: bool):
    """A function that returns the transducer of a model; each Python worker compiles it once."""
    with open(model_file, "rb") as file:
        model = SparkSession.active().sparkContext.broadcast(file.read())

    def get() -> PieceTransducer:
        if model_file not in _COMPILED:
            _COMPILED[model_file] = PieceTransducer(model.value, merges)
        return _COMPILED[model_file]
    return get


def encode_pieces(text: str | Column, model_file: str, merges: bool = True) -> Column:
    """Piece ids of a text as ``array<int>``; empty for a null or empty one."""
    transducer = _compiled(model_file, merges)

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        encode = transducer().encode
        ids, ends = array("i"), array("i", [0])
        for text in texts:
            ids.frombytes(encode(text.as_py() or "").tobytes())
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(memoryview(ends)), pa.array(memoryview(ids)))
    return of(text)


def decode_pieces(ids: str | Column, model_file: str, merges: bool = True) -> Column:
    """Text of piece ids; null for null."""
    transducer = _compiled(model_file, merges)

    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        decode = transducer().decode
        values, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_pylist()
        return pa.array((None if row is None else decode(row) for row in (
            values[a:b].tolist() if valid.as_py() else None for a, b, valid in zip(ends, ends[1:], rows.is_valid()))), pa.string())
    return of(ids)


def encode_documents(df: DataFrame, model_file: str, text: str = "text", into: str = "pieces", merges: bool = True) -> DataFrame:
    """Add the piece ids of every whole text as ``into`` (replaced if there), keeping all other columns."""
    return as_records(df, into).select("record.*", encode_pieces(F.col(f"record.{text}"), model_file, merges).alias(into))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding gives the text back.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_table(spark, data_dir, "documents", "doc_id", "text"), file)
    return encoded.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"),
                          (decode_pieces("pieces", file) == F.coalesce("text", F.lit(""))).alias("restored"))
