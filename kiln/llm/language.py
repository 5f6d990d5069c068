"""Infer which languages a document mixes, and in what proportions.

Each language is a distribution over character trigrams, counted on labelled documents.  A word's
likelihood in a language is that of its trigrams.  Expectation-maximisation finds the proportions
under which a document's words are most likely.  Every language that the mixture uses costs a
penalty, as in the Bayesian information criterion, so a stray foreign word adds no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.tables import read_table
from kiln.workspace import write_step

#: Trigrams are counted in hash buckets, at least these and four for each distinct trigram.
LEAST_BITS = 16
#: Probabilities that a model holds at most, at 4 bytes each, as it is broadcast.  Trigrams share buckets beyond.
MOST_CELLS = 1 << 25
#: Letters whose trigrams a task counts at once.
COUNTED = 1 << 22
#: Characters of a text handled at once; a word across the border counts as two.
CHUNK = 1 << 20
#: Each letter lies in three trigrams, so a trigram's log-likelihood counts for a third.
OVERLAP = 3
UNDETERMINED = "und"


@cache
def _folded() -> np.ndarray:
    """Code point of every letter's lower case, and 32 for all other characters."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the trigram around each letter, 32 bits, and where among them each word starts."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    chars = _folded()[codes]
    letter = chars != 32
    at = np.flatnonzero(letter)
    if not len(at):
        return at, at
    mixed = chars * np.uint32(0x9E3779B1)
    mixed[1:-1] += chars[:-2] * np.uint32(0x85EBCA77)
    mixed[1:-1] ^= chars[2:] * np.uint32(0xC2B2AE3D)
    mixed *= np.uint32(0x27D4EB2F)
    return mixed[at], np.flatnonzero(~letter[at - 1])


def _chunks(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(text or ""), CHUNK):
        grams, words = _trigrams(text[start:start + CHUNK])
        if len(grams):
            yield grams, words


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every trigram bucket (rows) in every language (columns)."""

    languages: list[str]
    log_p: np.ndarray
    penalty: float = 3.0

    @property
    def shift(self) -> int:
        """Bits of a trigram's hash that its bucket leaves out."""
        return 33 - len(self.log_p).bit_length()

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """Languages of a text and their shares, largest first; none without a letter."""
        parts = [np.add.reduceat(self.log_p[grams >> self.shift], words, axis=0) for grams, words in _chunks(text)]
        if not parts or not self.languages:
            return []
        words = np.concatenate(parts) / OVERLAP
        best = int(words.sum(axis=0).argmax())
        ratio = np.exp(np.clip(words - words[:, [best]], -50, 50))
        cost = self.penalty + 0.5 * np.log(len(words))
        # The likelihood is concave in the shares: its slope towards a language bounds what that can add.
        if (ratio.sum(axis=0) - len(words)).max() <= cost:
            return [(self.languages[best], 1.0)]
        chosen, shares = np.array([best]), np.ones(1)
        value = 0.0
        order = [k for k in np.argsort(-self._shares(ratio)[0]) if k != best]
        for k in order:
            more = np.append(chosen, k)
            new_shares, new_value = self._shares(ratio[:, more])
            if new_value - value <= cost:
                break
            chosen, shares, value = more, new_shares, new_value
        return [(self.languages[chosen[k]], float(shares[k])) for k in np.argsort(-shares, kind="stable")]

    @staticmethod
    def _shares(likelihood: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
        """Most likely shares by expectation-maximisation, and their log-likelihood."""
        shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
        for _ in range(rounds):
            weight = 1.0 / (likelihood @ shares)
            new = shares * (weight @ likelihood) / len(likelihood)
            moved = np.abs(new - shares).max()
            shares = new
            if moved < 1e-3:
                break
        return shares, float(np.log(likelihood @ shares).sum())


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Count the trigrams of all labelled texts; rows without text or label teach nothing.

    Spark adds up the counts of each trigram.  The number of buckets follows that of distinct trigrams.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[np.ndarray]] = {}
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, parts in seen.items():
                grams, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"])

        for batch in batches:
            for body, lang in zip(*batch.columns):
                for grams, _ in _chunks(body.as_py()):
                    seen.setdefault(lang.as_py(), []).append(grams)
                    held += len(grams)
                    if held > COUNTED:
                        yield from counted()
                        seen, held = {}, 0
        yield from counted()

    rows = labelled.select(text, label).filter(F.col(text).isNotNull() & F.col(label).isNotNull())
    grams = write_step(rows.mapInArrow(count, "lang string, gram long, n long")
                       .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-trigrams")
    distinct, n_languages = grams.agg(F.count_distinct("gram"), F.count_distinct("lang")).first()
    bits = max(LEAST_BITS, min((4 * distinct).bit_length(), (MOST_CELLS // max(n_languages, 1)).bit_length() - 1))
    bucket = F.shiftright("gram", 32 - bits).alias("bucket")
    counts = grams.groupBy("lang", bucket).agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << bits, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"].to_numpy(str))] += counts["n"] if len(counts) else 0
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def languages_of(text: str | Column, model: LanguageModel) -> Column:
    """Languages of a text as an array of (lang, share), largest share first.

    Empty for a null text, one without a letter, and a model that has learned no language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def of(texts: pa.Array) -> pa.Array:
        mixture = shared.value.mixture
        return pa.array([[{"lang": lang, "share": share} for lang, share in mixture(x.as_py())] for x in texts],
                        pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))
    return of(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document and its share.

    A quarter of the documents, by checksum of doc_id, teaches nothing, so accuracy can be measured
    on it.  Documents without text or letter are ``und`` with score 0.  A null doc_id is not held out.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages_of("text", model).alias("languages"))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", "held_out", F.coalesce(main["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")
