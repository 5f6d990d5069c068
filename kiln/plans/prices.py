"""Jobs over weekly price-list lines (``price_lines``) and quote requests (``quote_requests``).

A price-list line is meant as ``name,price``; the first ``,`` or full-width ``，`` splits it,
the name is cut before any ``/`` (an alias follows) and trimmed, and the price must be
digits.  Other lines are not catalogue entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln import workspace
from kiln.functions.text import (char_length_bucket, digit_runs, nonempty_tokens, nonempty_tokens_joined,
                                 split_fields, substring_before)
from kiln.operators import diff
from kiln.operators.spelling import close_texts
from kiln.operators.relational import argmin_by_key, cogroup_lists
from kiln.operators.skew import salted_join
from kiln.tables import read_table

# A line split at its first ASCII or full-width comma.
ENTRY_PATTERN = r"(?s)^([^,，]*)[,，](.*)$"
DEFAULT_OLD_DATE = "2025-03-17"
DEFAULT_NEW_DATE = "2025-03-24"


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_lines", "line_no", "list_date", "value")


def parse_entries(lines: DataFrame) -> DataFrame:
    """Catalogue entries ``name, price`` (plus the line's other columns) from raw lines."""
    has_sep = F.col("value").rlike(ENTRY_PATTERN)
    left = F.regexp_extract("value", ENTRY_PATTERN, 1)
    right = F.trim(F.regexp_extract("value", ENTRY_PATTERN, 2))
    name = F.trim(substring_before(left, "/"))
    price = F.when(right.rlike("^[0-9]+\\z"), right.try_cast("int"))
    parsed = lines.select("*", name.alias("name"), price.alias("price"), has_sep.alias("_has_sep"))
    return (parsed.filter(F.col("_has_sep") & (F.col("name") != "") & F.col("price").isNotNull())
            .drop("_has_sep"))


def latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the newest list date only."""
    lines = price_lines(spark, data_dir)
    newest = lines.agg(F.max("list_date").alias("list_date"))
    return parse_entries(lines.join(newest, "list_date", "left_semi"))


def request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty term of each request: ``request_id, position (from 1), term``."""
    requests = read_table(spark, data_dir, "quote_requests", "request_id", "terms")
    return requests.select("request_id", F.posexplode(nonempty_tokens("terms", " ")).alias("pos", "term")) \
        .select("request_id", (F.col("pos") + 1).cast("int").alias("position"), "term")


def _name_grams(entries: DataFrame) -> DataFrame:
    """Every distinct 1- and 2-character piece of each name, for a substring index."""
    def grams(k: int):
        starts = F.sequence(F.lit(1), F.greatest(F.length("name") - k + 1, F.lit(1)))
        pieces = F.transform(starts, lambda i: F.substring(F.col("name"), i, k))
        return F.filter(F.array_distinct(pieces), lambda g: F.length(g) == k)
    return (entries.select("name", "price", F.explode(grams(1)).alias("gram"), F.lit(1).alias("k"))
            .unionByName(entries.select("name", "price", F.explode(grams(2)).alias("gram"), F.lit(2).alias("k"))))


def match_terms(terms: DataFrame, entries: DataFrame, hot_gram_rows: int = 20000) -> DataFrame:
    """Entries for each term of a list without repeats: those named by it, else those that contain it.

    Substring matching is an equi-join, not a cross join: names are indexed by their 1- and
    2-character pieces and each term looks up the piece it starts with, so only names
    sharing that piece are tested with ``contains``.  Common pieces are salted.
    """
    exact = terms.join(entries, terms.term == entries.name).select("term", F.lit("exact").alias("match"), "name", "price")
    rest = terms.join(entries, terms.term == entries.name, "left_anti").filter(F.length("term") > 0)
    k = F.least(F.length("term"), F.lit(2))
    probes = rest.select("term", k.alias("k"), F.substring("term", F.lit(1), k).alias("gram"))
    candidates = salted_join(_name_grams(entries), probes, ["k", "gram"], spread_by=["name"], min_rows=hot_gram_rows)
    partial = (candidates.filter(F.col("name").contains(F.col("term")))
               .select("term", F.lit("partial").alias("match"), "name", "price"))
    return exact.unionByName(partial)


def quote(terms: DataFrame, entries: DataFrame, hot_rows: int = 20000) -> DataFrame:
    """Price each term: ``exact`` entries named by it, else ``partial`` entries containing it, else ``none``.

    Every distinct term is matched once; the matches are then joined to all requests that name it.
    """
    distinct = workspace.materialize(terms.select("term").distinct())
    matches = workspace.materialize(match_terms(distinct, entries.select("name", "price").distinct(), hot_rows))
    return (salted_join(terms, matches, ["term"], ["request_id", "position"], "left", hot_rows)
            .select("request_id", "position", "term", F.coalesce("match", F.lit("none")).alias("match"), "name", "price"))


def price_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested term priced against the newest price list."""
    return quote(request_terms(spark, data_dir), latest_entries(spark, data_dir))


def suggest(terms: DataFrame, entries: DataFrame) -> DataFrame:
    """The entries with the closest names for each term: ``term, name, price, distance``.

    Case and spaces don't count.  A name may differ from the term in a third of the term's characters; among
    those, the ones at the smallest distance are kept, all ties included.
    """
    bare = lambda c: F.replace(F.lower(c), F.lit(" "), F.lit("")).alias("text")
    wanted, listed = terms.select("term", bare("term")), entries.select("name", "price", bare("name"))
    close = close_texts(wanted.select("text").distinct(), listed.select("text").distinct(), 3)
    nearest = workspace.materialize(close.groupBy("text").agg(F.min("distance").alias("distance"))
                                    .join(close, ["text", "distance"]))
    return (wanted.join(nearest, "text").join(listed.withColumnRenamed("text", "other"), "other")
            .select("term", "name", "price", "distance"))


def price_quote_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and prices that requested but unlisted terms may have meant, from the newest price list."""
    entries = workspace.materialize(latest_entries(spark, data_dir).select("name", "price").distinct())
    terms = workspace.materialize(request_terms(spark, data_dir).select("term").distinct())
    matched = match_terms(terms, entries).select("term").distinct()
    return suggest(terms.join(matched, "term", "left_anti"), entries)


def unpriced_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term occurrences that no entry name of any list date equals."""
    names = parse_entries(price_lines(spark, data_dir)).select("name").dropDuplicates()
    terms = request_terms(spark, data_dir)
    return terms.join(names, terms.term == names.name, "left_anti")


def request_terms_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests split on single spaces, empty tokens kept except trailing ones; position from 0."""
    requests = read_table(spark, data_dir, "quote_requests", "request_id", "terms")
    return requests.select("request_id", F.posexplode(split_fields("terms", " ")).alias("position", "token")) \
        .select("request_id", F.col("position").cast("int"), "token")


def requested_game_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests name both terms, for every unordered pair ``term_a < term_b``.

    The pairs are built inside each request, one first term at a time, so only their counts are shuffled.
    """
    requests = read_table(spark, data_dir, "quote_requests", "terms")
    terms = requests.select(F.array_sort(F.array_distinct(nonempty_tokens("terms", " "))).alias("terms"))
    firsts = terms.select("terms", F.posexplode("terms").alias("at", "term_a"))
    pairs = firsts.select("term_a", F.explode(F.slice("terms", F.col("at") + 2, F.size("terms"))).alias("term_b"))
    return pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("requests"))


def cheapest_price_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's lowest price over all lists, with the earliest list date and line holding it."""
    entries = parse_entries(price_lines(spark, data_dir))
    best = argmin_by_key(entries, ["name"], ["price", "list_date", "line_no"], [])
    return best.select("name", F.col("price").alias("min_price"), "list_date", "line_no")


def _list(spark: SparkSession, data_dir: str, date: str) -> DataFrame:
    return price_lines(spark, data_dir).filter(F.col("list_date") == F.lit(date).cast("date"))


def price_list_clean_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each line cut at its first '/', written as text with one folder per list date."""
    cleaned = price_lines(spark, data_dir).select("line_no", "list_date",
                                                  substring_before("value", "/").alias("cleaned"))
    target = out_dir or workspace.new_run_dir(spark, "text", "price_list_clean")
    cleaned.select("list_date", "cleaned").write.partitionBy("list_date").text(target)
    return cleaned


def price_lists_union_all(spark: SparkSession, data_dir: str, old_date: str = DEFAULT_OLD_DATE,
                          new_date: str = DEFAULT_NEW_DATE) -> DataFrame:
    """Rows of the first list followed by rows of the second, every copy kept."""
    return _list(spark, data_dir, old_date).unionByName(_list(spark, data_dir, new_date))


def price_list_diff_multiset(spark: SparkSession, data_dir: str, old_date: str = DEFAULT_OLD_DATE,
                             new_date: str = DEFAULT_NEW_DATE) -> DataFrame:
    return diff.multiset_diff(_list(spark, data_dir, old_date), _list(spark, data_dir, new_date))


def price_list_diff_membership(spark: SparkSession, data_dir: str, old_date: str = DEFAULT_OLD_DATE,
                               new_date: str = DEFAULT_NEW_DATE) -> DataFrame:
    return diff.membership_diff(_list(spark, data_dir, old_date), _list(spark, data_dir, new_date))


def price_list_diff_counts(spark: SparkSession, data_dir: str, old_date: str = DEFAULT_OLD_DATE,
                           new_date: str = DEFAULT_NEW_DATE, buckets: int = 6) -> DataFrame:
    """Inserted and deleted copies per value length (code points) modulo ``buckets``."""
    changes = price_list_diff_membership(spark, data_dir, old_date, new_date)
    return diff.diff_counts_by_bucket(changes, char_length_bucket("value", buckets), buckets)


def price_bucket_cogroup(spark: SparkSession, data_dir: str, old_date: str = DEFAULT_OLD_DATE,
                         new_date: str = DEFAULT_NEW_DATE, buckets: int = 6) -> DataFrame:
    """Both lists' values side by side per length bucket, each side sorted, repeats kept."""
    bucket = char_length_bucket("value", buckets).alias("bucket")
    new = _list(spark, data_dir, new_date).select(bucket, "value")
    old = _list(spark, data_dir, old_date).select(bucket, "value")
    return cogroup_lists(new, old, "bucket", "value", "new_values", "old_values")


def price_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's non-empty space-separated tokens joined by commas."""
    return price_lines(spark, data_dir).select("line_no", nonempty_tokens_joined("value", " ", ",").alias("tokens"))


def price_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of ASCII digits in each line, as bigints (null when too long)."""
    return price_lines(spark, data_dir).select("line_no", digit_runs("value").alias("numbers"))


# DuckDB SQL stating each result over views named after the tables.

_ENTRIES_SQL = r"""
WITH parsed AS (
  SELECT line_no, list_date, value,
         regexp_matches(value, '(?s)^[^,，]*[,，]') AS has_sep,
         trim(split_part(regexp_extract(value, '(?s)^([^,，]*)[,，]', 1), '/', 1), ' ') AS name,
         trim(regexp_extract(value, '(?s)^[^,，]*[,，](.*)$', 1), ' ') AS price_text
  FROM price_lines),
entries AS (
  SELECT line_no, list_date, name, TRY_CAST(price_text AS INTEGER) AS price FROM parsed
  WHERE has_sep AND name <> '' AND regexp_full_match(price_text, '[0-9]+')
    AND TRY_CAST(price_text AS INTEGER) IS NOT NULL),
terms AS (
  SELECT request_id, (generate_subscripts(toks, 1))::INTEGER AS position, unnest(toks) AS term
  FROM (SELECT request_id, list_filter(string_split(terms, ' '), lambda x: x <> '') AS toks FROM quote_requests))
"""

PRICE_QUOTE_SQL = _ENTRIES_SQL + """,
latest AS (SELECT DISTINCT name, price FROM entries WHERE list_date = (SELECT max(list_date) FROM price_lines)),
exact AS (SELECT t.request_id, t.position, t.term, 'exact' AS match, l.name, l.price
          FROM terms t JOIN latest l ON l.name = t.term),
rest AS (SELECT * FROM terms t WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.name = t.term)),
partial AS (SELECT r.request_id, r.position, r.term, 'partial' AS match, l.name, l.price
            FROM rest r JOIN latest l ON contains(l.name, r.term))
SELECT * FROM exact UNION ALL SELECT * FROM partial
UNION ALL
SELECT r.request_id, r.position, r.term, 'none', NULL, NULL FROM rest r
WHERE NOT EXISTS (SELECT 1 FROM partial p WHERE p.request_id = r.request_id AND p.position = r.position)
"""

UNPRICED_REQUEST_TERMS_SQL = _ENTRIES_SQL + """
SELECT request_id, position, term FROM terms t WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.name = t.term)
"""

CHEAPEST_PRICE_PER_GAME_SQL = _ENTRIES_SQL + """
SELECT name, price AS min_price, list_date, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY price, list_date, line_no) AS rk FROM entries)
WHERE rk = 1
"""

REQUESTED_GAME_PAIRS_SQL = _ENTRIES_SQL + """,
d AS (SELECT DISTINCT request_id, term FROM terms)
SELECT a.term AS term_a, b.term AS term_b, count(*)::BIGINT AS requests
FROM d a JOIN d b ON a.request_id = b.request_id AND a.term < b.term GROUP BY 1, 2
"""

REQUEST_TERMS_EXPLODED_SQL = r"""
WITH r AS (SELECT request_id, regexp_replace(terms, ' +$', '') AS v FROM quote_requests),
t AS (SELECT request_id, string_split(v, ' ') AS toks FROM r WHERE v <> '')
SELECT request_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS token FROM t
"""

PRICE_LINE_TOKENS_SQL = """
SELECT line_no, array_to_string(list_filter(string_split(value, ' '), lambda x: x <> ''), ',') AS tokens FROM price_lines
"""

PRICE_LINE_NUMBERS_SQL = """
SELECT line_no, list_transform(regexp_extract_all(value, '[0-9]+'), lambda x: TRY_CAST(x AS BIGINT)) AS numbers
FROM price_lines
"""

PRICE_LIST_CLEAN_TEXT_SQL = "SELECT line_no, list_date, split_part(value, '/', 1) AS cleaned FROM price_lines"

PRICE_LISTS_UNION_ALL_SQL = """
SELECT line_no, list_date, value FROM price_lines WHERE list_date = DATE '2025-03-17'
UNION ALL
SELECT line_no, list_date, value FROM price_lines WHERE list_date = DATE '2025-03-24'
"""

_BAG_COUNTS_SQL = """
WITH c AS (
  SELECT value, count(*) FILTER (WHERE list_date = DATE '2025-03-24') AS a,
         count(*) FILTER (WHERE list_date = DATE '2025-03-17') AS b
  FROM price_lines WHERE list_date IN (DATE '2025-03-17', DATE '2025-03-24') GROUP BY value)
"""

PRICE_LIST_DIFF_MULTISET_SQL = _BAG_COUNTS_SQL + """
SELECT CASE WHEN a > b THEN 'insert' ELSE 'delete' END AS change, value, abs(a - b)::BIGINT AS copies
FROM c WHERE a <> b
"""

PRICE_LIST_DIFF_MEMBERSHIP_SQL = _BAG_COUNTS_SQL + """
SELECT CASE WHEN b = 0 THEN 'insert' ELSE 'delete' END AS change, value,
       (CASE WHEN b = 0 THEN a ELSE b END)::BIGINT AS copies
FROM c WHERE a = 0 OR b = 0
"""

PRICE_LIST_DIFF_COUNTS_SQL = _BAG_COUNTS_SQL + """,
m AS (SELECT length(value) % 6 AS bucket, CASE WHEN b = 0 THEN a ELSE 0 END AS ins,
             CASE WHEN a = 0 THEN b ELSE 0 END AS del FROM c WHERE a = 0 OR b = 0)
SELECT g.bucket::INTEGER AS bucket, coalesce(sum(m.ins), 0)::BIGINT AS inserts,
       coalesce(sum(m.del), 0)::BIGINT AS deletes
FROM range(6) g(bucket) LEFT JOIN m ON m.bucket = g.bucket GROUP BY g.bucket
"""

PRICE_BUCKET_COGROUP_SQL = """
WITH v AS (SELECT length(value) % 6 AS bucket, value, list_date FROM price_lines
           WHERE list_date IN (DATE '2025-03-17', DATE '2025-03-24'))
SELECT bucket::INTEGER AS bucket,
       list_sort(coalesce(list(value) FILTER (WHERE list_date = DATE '2025-03-24'), []::VARCHAR[])) AS new_values,
       list_sort(coalesce(list(value) FILTER (WHERE list_date = DATE '2025-03-17'), []::VARCHAR[])) AS old_values
FROM v GROUP BY bucket
"""


def price_history_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game name's lowest price on every list date and the change from its previous list.

    ``change`` is null on a name's first list date.  One shuffle by name lines up the dates.
    """
    entries = parse_entries(price_lines(spark, data_dir))
    per_date = entries.groupBy("name", "list_date").agg(F.min("price").alias("price"))
    previous = F.lag("price").over(Window.partitionBy("name").orderBy("list_date"))
    return per_date.select("name", "list_date", "price", (F.col("price") - previous).alias("change"))


PRICE_HISTORY_PER_GAME_SQL = _ENTRIES_SQL + """,
per_date AS (SELECT name, list_date, min(price) AS price FROM entries GROUP BY 1, 2)
SELECT name, list_date, price, price - lag(price) OVER (PARTITION BY name ORDER BY list_date) AS change FROM per_date
"""
