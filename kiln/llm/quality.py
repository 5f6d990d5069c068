"""Judge documents by how often their host breaks text-quality rules.

Each document is measured and tested against the rules below in Spark SQL functions alone.  The
failures are counted per host and rule.  A host with few documents says little about itself, so
its failure rate is shrunk towards the rate of all hosts with a beta prior fitted to the hosts
(method of moments).  A host whose shrunk rate exceeds the limit for any rule is rejected, and its
documents with it.  Documents that are too short or mostly repeat themselves go on any host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.records import as_records
from kiln.tables import read_table
from kiln.workspace import write_step

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Letters of scripts that put no space between words: Thai, Lao, Myanmar, Khmer, Tibetan, kana and Han.
UNSPACED = r"[\x{0E00}-\x{0FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
#: Words in a window whose repetition within a document counts.
WINDOW = 8
#: Each rule is true for a document that breaks it.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words and 2 * n_unspaced <= word_chars",
}
#: Rules that reject a document whatever its host.
BASE_RULES = ("few_words", "repeated_words")


def _repeat_positions() -> Column:
    """Ascending places of the windows that occur twice or more."""
    near = lambda x, i: ((F.get("ordered", i - 1)["w"] == x["w"]) | (F.get("ordered", i + 1)["w"] == x["w"]))
    return F.sort_array(F.transform(F.filter("ordered", lambda x, i: F.coalesce(near(x, i), F.lit(False))),
                                    lambda x: x["i"]))


def measure(df: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add struct ``into`` with the measures of the whole text and a flag per broken rule.

    Measures: n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one) and n_repeat_words (words within 8-word windows
    that the text holds more than once) and n_unspaced (letters of scripts without spaces, whose
    words have no upper bound on length).  A null text counts as empty.  A column named ``into`` is
    replaced; all others stay.
    """
    body = F.coalesce(F.col(f"record.{text}"), F.lit(""))
    split = as_records(df, into).select(
        "record", F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)).alias("lines"),
        F.regexp_count(body, F.lit(SYMBOL)).alias("n_symbols"),
        F.regexp_count(body, F.lit(UNSPACED)).alias("n_unspaced"))
    hashed = split.select(
        "record", "n_symbols", "n_unspaced", F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("words"))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windows = hashed.withColumn("windows", F.transform(
        starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).drop("words")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("ordered", F.when(repeats, F.array_sort(F.transform(
        "windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("windows")
    placed = ordered.withColumn("at", _repeat_positions()).drop("ordered")
    covered = F.aggregate(F.transform("at", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(
        F.get("at", i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda total, x: total + x)
    measured = placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("at")
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_unspaced"]
    return measured.select("record.*", F.struct(
        *[F.col(x).cast("long").alias(x) for x in names],
        *[F.expr(rule).alias(name) for name, rule in RULES.items()]).alias(into))


def host_failure_rates(measured: DataFrame, host: str = "source", quality: str = "quality") -> DataFrame:
    """Documents of every host and its shrunk failure rate per rule.

    With ``m`` the mean and ``v`` the variance of the hosts' rates beyond what chance explains,
    the prior is worth ``m (1 - m) / v - 1`` documents.  Where chance explains all of it, every
    host gets the mean.  Rows without a host are left out.
    """
    failures = (measured.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                .agg(F.count(F.lit(1)).alias("n_docs"),
                     *[F.sum(F.col(f"{quality}.{rule}").cast("long")).alias(rule) for rule in RULES]))
    saved = write_step(failures, "host-failures")
    rate = {rule: F.col(rule) / F.col("n_docs") for rule in RULES}
    spread = saved.agg(*[x for rule in RULES for x in (
        F.avg(rate[rule]).alias(f"{rule}_mean"),
        (F.var_pop(rate[rule]) - F.avg(rate[rule] * (1 - rate[rule]) / F.col("n_docs"))).alias(f"{rule}_var"))]).first()

    def shrunk(rule: str) -> Column:
        mean, var = spread[f"{rule}_mean"], spread[f"{rule}_var"]
        if mean is None or var <= 0 or not 0 < mean < 1:
            return F.lit(mean).cast("double")
        worth = max(mean * (1 - mean) / var - 1, 0.0)
        return (F.col(rule) + mean * worth) / (F.col("n_docs") + worth)

    return saved.select("host", "n_docs", *[shrunk(rule).alias(rule) for rule in RULES])


def judge_by_host(measured: DataFrame, host: str = "source", quality: str = "quality",
                  max_rate: float = 0.5, into: str = "kept") -> DataFrame:
    """Add ``into``: false for documents that break a base rule or stand on a rejected host.

    ``measured`` should be a saved table, as it is read twice.  Rows without a host are judged by
    the base rules alone.
    """
    rates = host_failure_rates(measured, host, quality)
    rejected = write_step(rates.filter(F.greatest(*RULES) > max_rate).select("host"), "rejected-hosts")
    rows = as_records(measured, into).withColumn("host", F.col(f"record.{host}"))
    judged = rows.join(rejected.withColumn("rejected", F.lit(True)), "host", "left")
    base = F.greatest(*[F.col(f"record.{quality}.{rule}") for rule in BASE_RULES])
    return judged.select("record.*", (~base & F.col("rejected").isNull()).alias(into))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with hosts taken from ``source``."""
    docs = measure(read_table(spark, data_dir, "documents", "doc_id", "source", "text")).drop("text")
    judged = judge_by_host(write_step(docs, "document-quality"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"quality.{x}" for x in names],
                         F.greatest(*[F.col(f"quality.{x}") for x in BASE_RULES]).alias("base_failed"), "kept")
