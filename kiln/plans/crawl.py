"""Jobs over fetched web pages (``crawl_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import workspace
from kiln.functions.text import anchor_hrefs
from kiln.functions.urls import resolve
from kiln.tables import read_table


def page_links(pages: DataFrame) -> DataFrame:
    """Every anchor href of every page in page order (position from 1), kept as written."""
    return (pages.filter(F.col("html").isNotNull())
            .select("page_id", F.posexplode(anchor_hrefs("html")).alias("pos", "href"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("position"), "href"))


def crawl_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links table of all crawled pages, written and read back."""
    pages = read_table(spark, data_dir, "crawl_pages", "page_id", "html")
    return workspace.publish(page_links(pages), "crawl_links")


def frontier(pages: DataFrame) -> DataFrame:
    """Linked web addresses that no row of ``pages`` has fetched: ``url, linking_pages``.

    Links are the anchors' hrefs, resolved against the page that holds them.  A page fetched more than once
    counts once.
    """
    address = resolve(F.col("url"), F.col("url"))
    hrefs = (pages.filter(F.col("html").isNotNull()).select("url", F.explode(anchor_hrefs("html")).alias("href"))
             .distinct())
    reference = F.replace(F.regexp_replace("href", r"^\s+|\s+\z", ""), F.lit("&amp;"), F.lit("&"))
    links = (hrefs.select(address.alias("page"), resolve(reference, F.col("url")).alias("url"))
             .filter(F.col("url").rlike("^https?:")).distinct())
    fetched = pages.select(address.alias("url")).distinct()
    return (links.groupBy("url").agg(F.count(F.lit(1)).alias("linking_pages"))
            .join(fetched, "url", "left_anti"))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The addresses to fetch next, written as a table, with the number of pages that link to each."""
    return workspace.publish(frontier(read_table(spark, data_dir, "crawl_pages", "url", "html")), "crawl_frontier")


CRAWL_LINKS_SQL = r"""
SELECT page_id, (generate_subscripts(hrefs, 1))::INTEGER AS position, unnest(hrefs) AS href
FROM (SELECT page_id, regexp_extract_all(html, '<a\s*href="([^"]*)"', 1) AS hrefs
      FROM crawl_pages WHERE html IS NOT NULL)
"""
