"""Turn crawled documents into training sequences, stage by stage.

Every stage takes what the one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import language, packing, quality, secrets, simhash
from kiln.llm.records import as_records
from kiln.tables import read_table
from kiln.workspace import write_step


def keep_good_hosts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, and all of hosts that often break quality rules."""
    measured = write_step(quality.measure(as_records(docs), "record.text"), "measured-documents")
    return quality.judge_by_host(measured, "record.source").filter("kept").select("record.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is found; a missing ``lang`` is filled with the largest one.

    Mixtures stay, whatever their shares.  Without any label no language is known, and all documents stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    main = F.get(language.languages_of("record.text", model), F.lit(0))
    named = as_records(docs).select("record", main.alias("main")).filter("main is not null")
    lang = F.coalesce("record.lang", "main.lang").alias("lang")
    return named.select(*[lang if c == "lang" else F.col("record").getField(c).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in every text by a mask; ``n_chars`` follows."""
    found = secrets.find_secrets(as_records(docs), "record.text")
    has_any = F.size("secrets") > 0
    text = secrets.redact(F.col("record.text"), F.col("secrets"))
    masked = found.select("record", has_any.alias("has_any"), text.alias("text"))
    length = F.when(F.col("has_any"), F.char_length("text")).otherwise(F.col("record.n_chars")).cast("long")
    changed = {"text": F.col("text"), "n_chars": length.alias("n_chars")}
    return masked.select(*[changed.get(c, F.col("record").getField(c).alias(c)) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and cut them into sequences whose lengths are powers of two.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    packed = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.drop("text", "n_chars")


STAGES = [
    ("quality rules", keep_good_hosts),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, saving what each but the last returns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_step(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
