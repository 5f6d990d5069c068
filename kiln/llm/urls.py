"""Accept or reject URLs by host rules, and by a character model where no rule fits.

Two variable-order Markov models, one of accepted and one of rejected URLs, predict each character
from up to five before it.  A context's counts are blended with those of the next shorter one, with
more weight the more often the context was seen.  The mean difference of the log-probabilities over
a URL's characters is compared with a limit that best separates rule-decided URLs kept out of the
counts.

Contexts are counted exactly, in Spark tables that grow with the URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.records import as_records
from kiln.operators.skew import SALTS, salted_join
from kiln.tables import read_table
from kiln.workspace import write_step

ORDER = 5
ALLOW, BLOCK = "allow", "block"
#: One rule-decided URL in this many sets the limit instead of being counted.
CALIBRATE = 5
#: A window in more URLs than this is joined in shares of about as many rows.
HOT_ROWS = 100_000


@dataclass(frozen=True)
class Rule:
    """Verdict for a host suffix and a path prefix, written ``host/path``."""

    verdict: str
    site: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.site.partition("/")[2]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's.

    A struct of ``site`` and ``verdict``, null where no rule fits.
    """
    found = F.lit(None).cast("struct<site: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def character_windows(url: str | Column) -> Column:
    """Every character of a URL with the ``ORDER`` before it; NUL stands for what lies before the start."""
    @F.arrow_udf("array<string>")
    def of(urls: pa.Array) -> pa.Array:
        padded = ("\0" * ORDER + (url.as_py() or "") for url in urls)
        return pa.array([[x[k:k + ORDER + 1] for k in range(len(x) - ORDER)] for x in padded], pa.list_(pa.string()))
    return of(url)


def window_evidence(counts: DataFrame) -> DataFrame:
    """Log-probability of each window's last character if accepted less that if rejected, as ``evidence``.

    ``counts`` has every ``gram`` once, with how often ``rejected`` and ``accepted`` URLs hold it.
    """
    kinds = ("rejected", "accepted")
    shorter = None
    for order in range(ORDER + 1):
        context = Window.partitionBy(F.substring("gram", 1, order))
        level = (counts.groupBy(F.substring("gram", ORDER + 1 - order, order + 1).alias("gram"))
                 .agg(*[F.sum(kind).alias(kind) for kind in kinds])
                 .select("gram", *kinds, *[F.sum(kind).over(context).alias(f"{kind}_seen") for kind in kinds]))
        if shorter is None:
            level = level.select("*", *[F.lit(1 / 256).alias(f"{kind}_p") for kind in kinds])
        else:
            level = level.withColumn("end", F.substring("gram", 2, order)).join(shorter, "end")
        blended = [((F.col(kind) + 2.0 * F.col(f"{kind}_p")) / (F.col(f"{kind}_seen") + 2.0)).alias(f"{kind}_p") for kind in kinds]
        shorter = level.select(F.col("gram").alias("end"), *blended)
    return shorter.select(F.col("end").alias("gram"), (F.log("accepted_p") - F.log("rejected_p")).alias("evidence"))


def url_evidence(urls: DataFrame) -> DataFrame:
    """``url``, ``accepted`` and the mean ``evidence`` of its characters, for distinct URLs; 0 for an empty one.

    The models count the URLs whose ``accepted`` is not null, but for those that set the limit.
    """
    numbered = write_step(urls.withColumn("id", F.monotonically_increasing_id()), "numbered-urls")
    counted = F.when(~_sets_limit(), F.col("accepted"))
    windows = numbered.select("id", counted.alias("accepted"), F.explode(character_windows("url")).alias("gram"))
    counts = write_step(windows.groupBy("gram").agg(F.count_if(~F.col("accepted")).alias("rejected"),
                                                    F.count_if("accepted").alias("accepted"),
                                                    F.count(F.lit(1)).alias("rows")), "url-windows")
    each = write_step(window_evidence(counts), "window-evidence")
    # Sums of whole numbers do not depend on their order.
    mean = F.sum(F.round(F.col("evidence") * 1e9).cast("long")) / F.count(F.lit(1)) / 1e9
    # Every URL holds the windows of its scheme, so these have a row per URL.
    hot = counts.filter(F.col("rows") > HOT_ROWS).select("gram", F.ceil(F.col("rows") / HOT_ROWS).cast("int").alias(SALTS))
    found = salted_join(windows.select("id", "gram"), each, ["gram"], ["id"], hot=hot).groupBy("id").agg(mean.alias("evidence"))
    return numbered.join(found, "id", "left").select("url", "accepted", F.coalesce("evidence", F.lit(0.0)).alias("evidence"))


def _sets_limit() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(CALIBRATE)) == 0


def best_limit(judged: DataFrame) -> float:
    """Limit at the least mean error of both kinds, over the rule-decided URLs that were not counted.

    Without URLs of both kinds nothing can be told apart, so the limit accepts everything.
    """
    bins = (judged.filter(_sets_limit() & F.col("accepted").isNotNull()).groupBy(F.round("evidence", 2).alias("evidence"))
            .agg(F.count_if("accepted").alias("good"), F.count(F.lit(1)).alias("all")).toPandas().sort_values("evidence"))
    good, bad = bins["good"].to_numpy(float), (bins["all"] - bins["good"]).to_numpy(float)
    if not good.sum() or not bad.sum():
        return -np.inf
    lost = np.concatenate([[0.0], np.cumsum(good)]) / good.sum()
    passed = 1 - np.concatenate([[0.0], np.cumsum(bad)]) / bad.sum()
    best = int(np.argmin(lost + passed))
    edges = np.concatenate([[bins["evidence"].min() - 0.01], bins["evidence"], [bins["evidence"].max() + 0.01]])
    return float((edges[best] + edges[best + 1]) / 2)


def filter_urls(df: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``evidence`` and ``verdict`` (allow or block) to every row.

    The models learn from the URLs that the rules decide, each distinct URL once.  A null URL counts
    as empty: no rule fits, and without evidence it is allowed if the limit lies at 0 or below.
    Columns of those names are replaced.
    """
    address = F.col(f"record.{url}")
    host, path = split_url(address)
    split = as_records(df, "host", "path", "rule", "evidence", "verdict").select(
        "record", address.alias("url"), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    distinct = ruled.filter("url is not null").select("url", (F.col("rule.verdict") == ALLOW).alias("accepted")).distinct()
    known = write_step(url_evidence(distinct), "url-evidence")
    limit = best_limit(known)
    judged = ruled.join(known.select("url", "evidence"), "url", "left").withColumn("evidence", F.coalesce("evidence", F.lit(0.0)))
    verdict = F.coalesce("rule.verdict", F.when(F.col("evidence") >= limit, ALLOW).otherwise(BLOCK))
    return judged.select("record.*", "host", "path", F.col("rule.site").alias("rule"), "evidence", verdict.alias("verdict"))


PAGE_RULES = (Rule(ALLOW, "org/"), Rule(BLOCK, "example.org/es/"), Rule(BLOCK, "example.org/en/1"),
              Rule(ALLOW, "com/fr/"), Rule(BLOCK, "com/de/"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    return filter_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "evidence")
