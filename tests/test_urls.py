"""Resolving references, and the list of addresses to fetch next."""

from pyspark.sql import functions as F

from kiln.functions.urls import resolve
from kiln.plans.crawl import frontier

BASE = "http://a/b/c/d;p?q"
# The examples of RFC 3986, sections 5.4.1 and 5.4.2, with fragments dropped.
EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
    "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q",
    "g#s": "http://a/b/c/g", "g?y#s": "http://a/b/c/g?y", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x",
    "g;x?y#s": "http://a/b/c/g;x?y", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/",
    "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g", "/./g": "http://a/g",
    "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h",
    "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y",
    "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x", "g#s/./x": "http://a/b/c/g",
    "g#s/../x": "http://a/b/c/g", "http:g": "http:g",
}


def test_references_resolve_as_the_standard_says(spark):
    rows = spark.createDataFrame([(r,) for r in EXAMPLES], "reference string")
    got = {r.reference: r.url for r in rows.select("reference", resolve(F.col("reference"), F.lit(BASE)).alias("url")).collect()}
    assert got == EXAMPLES


def test_frontier_counts_pages_and_leaves_out_fetched_addresses(spark):
    link = lambda *hrefs: "".join(f'<a href="{h}">x</a>' for h in hrefs)
    pages = spark.createDataFrame([
        ("https://H.test/c/d.html", link("/a/b?x=1&amp;y=2", " /a/b?x=1&amp;y=2#top", "mailto:x@h.test", "/known")),
        ("https://h.test/c/d.html", link("/a/b?x=1&amp;y=2", "")),
        ("https://h.test/e", link("//H.TEST/a/b?x=1&amp;y=2", "/A/b")),
        ("HTTPS://h.test/known#part", None)], "url string, html string")
    assert sorted(tuple(r) for r in frontier(pages).collect()) == [
        ("https://h.test/A/b", 1), ("https://h.test/a/b?x=1&y=2", 2)]
