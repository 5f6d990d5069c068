"""Jobs over the raw landing lines (``person_lines``): people and student extracts as text.

People lines are ``id,name,age``; student lines are ``id|name|phone|email``.  The landing
folders are ``/landing/people/dt=YYYY-MM-DD/`` and ``/landing/student/dt=.../``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kiln import workspace
from kiln.functions.text import field, is_int32_text, parse_int32, split_fields
from kiln.operators.relational import with_global_position
from kiln.sources import delimited
from kiln.sources.index import SearchIndex
from kiln.sources.jdbc import JdbcTable, overwrite_table
from kiln.tables import read_table

PEOPLE_PREFIX = "/landing/people/"
STUDENT_PREFIX = "/landing/student/"
PEOPLE_DOC_SCHEMA = StructType([StructField("line_id", LongType()), StructField("id", StringType()),
                                StructField("name", StringType()), StructField("age", StringType())])


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_lines", "line_id", "path", "value")


def people_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """People lines only; the prefix test reaches the Parquet scan as a pushed filter."""
    return landing_lines(spark, data_dir).filter(F.col("path").startswith(PEOPLE_PREFIX))


def student_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_lines(spark, data_dir).filter(F.col("path").startswith(STUDENT_PREFIX))


def lines_of_date(landing: DataFrame, dt: str) -> DataFrame:
    """The raw lines of one date, byte for byte, from landing files in folders ``dt=yyyy-MM-dd``.

    The test is on the folder column, so Spark reads no other date's folder.
    """
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", dt):
        raise ValueError(f"dt must be yyyy-MM-dd, not {dt!r}")
    return landing.filter(F.col("dt") == dt).select("line_id", "path", "value")


def people_first_20(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` people lines with the lowest line ids (a distributed top-k, not a full sort)."""
    return people_lines(spark, data_dir).orderBy("line_id").limit(n).select("line_id", "value")


def people_named_columns(spark: SparkSession, data_dir: str, names: str = "id name age",
                         trimmed: str = "id age") -> DataFrame:
    """People lines as all-string columns named by ``names``; ``trimmed`` columns lose spaces."""
    return delimited.named_columns(people_lines(spark, data_dir), names, ",", trimmed, keep=["line_id"])


def people_variable_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every people line, the field count and a ragged flag (count != 3)."""
    return delimited.variable_width(people_lines(spark, data_dir), ",", 3, keep=["line_id"])


def people_typed_parse(spark: SparkSession, data_dir: str, mode: str = "fail") -> DataFrame:
    """Typed people rows; ``mode='fail'`` stops on the first bad line, ``'null'`` fills nulls."""
    return delimited.parse_people(people_lines(spark, data_dir), mode)


def people_typed_parse_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed people rows with nulls where a field is missing or does not parse."""
    return people_typed_parse(spark, data_dir, "null")


def people_age_plus_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    people = people_typed_parse(spark, data_dir, "null")
    return people.select("line_id", "name", (F.col("age").cast("bigint") + 10).alias("age2"))


def people_older_than_19(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_typed_parse(spark, data_dir, "null").filter(F.col("age") > 19)


def people_filter_sql_text(spark: SparkSession, data_dir: str,
                           predicate: str = "age >= 18 AND name <> ''") -> DataFrame:
    """Parsed people kept by a SQL predicate given as text (null means not kept)."""
    return people_typed_parse(spark, data_dir, "null").filter(predicate)


PEOPLE_BY_AGE_SQL = """
SELECT age, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM people
GROUP BY age
"""


def people_sql_over_views(spark: SparkSession, data_dir: str, query: str = PEOPLE_BY_AGE_SQL) -> DataFrame:
    """Register parsed people as the view ``people`` and answer ``query`` over it."""
    people_typed_parse(spark, data_dir, "null").createOrReplaceTempView("people")
    return spark.sql(query)


def _comma_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = landing_lines(spark, data_dir).select("value")
    return lines.select(F.explode(split_fields("value", ",")).alias("word"))


def people_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated tokens over all landing lines with their counts (partial counts map-side)."""
    return _comma_tokens(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts ordered by token, descending, with their position."""
    counts = people_word_count(spark, data_dir)
    return with_global_position(counts, [F.desc("word")]).select("position", "word", "count")


def word_count_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts ordered by count descending, then token, with their position."""
    counts = people_word_count(spark, data_dir)
    return with_global_position(counts, [F.desc("count"), F.asc("word")]).select("position", "word", "count")


def _people_table_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = people_lines(spark, data_dir)
    p = delimited.people_fields("value")
    parsed = lines.select("line_id", "value", p["good"].alias("good"), p["id"].alias("id"),
                          p["name"].alias("name"), p["age"].alias("age"))
    good, bad = delimited.split_good_bad(parsed, F.col("good"))
    return good.select("line_id", "id", "name", "age"), bad.select("line_id", "value")


def people_lines_to_table(spark: SparkSession, data_dir: str, target: JdbcTable | None = None) -> DataFrame:
    """Parse people lines, overwrite a table with the good rows and quarantine the rest.

    With a JDBC ``target`` the database table is overwritten; without one the table is
    written to the shared folder and published as the view ``people``.  Bad lines go to
    the ``people_quarantine`` table with their line id and text.
    """
    good, bad = _people_table_rows(spark, data_dir)
    workspace.publish(bad, "people_quarantine")
    rows = good.select("id", "name", "age")
    if target is not None:
        overwrite_table(rows, target)
        return spark.read.jdbc(target.url, target.table, properties=target.properties)
    return workspace.publish(rows, "people")


def people_sorted_by_id_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good people rows by id descending, then line id, with their 1-based position."""
    good, _ = _people_table_rows(spark, data_dir)
    ordered = with_global_position(good, [F.desc("id"), F.asc("line_id")])
    return ordered.select("position", "line_id", "id", "name", "age")


def people_index_documents(lines: DataFrame) -> DataFrame:
    """One document per people line with a non-blank field: trimmed id, name and age as text."""
    fields = split_fields("value", ",")
    non_blank = F.exists(fields, lambda f: F.trim(f) != "")
    return (lines.filter(non_blank)
            .select("line_id", *[F.trim(field(fields, i)).alias(n) for i, n in enumerate(["id", "name", "age"])]))


def people_lines_to_index(spark: SparkSession, data_dir: str, index: SearchIndex) -> DataFrame:
    """Load people lines into a search index keyed by line id, then read the index back."""
    index.write(people_index_documents(people_lines(spark, data_dir)), "line_id")
    return index.read(spark, PEOPLE_DOC_SCHEMA)


def index_to_table(spark: SparkSession, index: SearchIndex, target: JdbcTable | None = None) -> DataFrame:
    """Copy a people index through a SQL view into a table; a missing index gives an empty table."""
    index.read(spark, PEOPLE_DOC_SCHEMA).createOrReplaceTempView("people_documents")
    rows = spark.sql("SELECT line_id, id, name, age FROM people_documents")
    if target is not None:
        overwrite_table(rows, target)
        return spark.read.jdbc(target.url, target.table, properties=target.properties)
    return workspace.publish(rows, "people_from_index")


def student_pipe_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed student rows from pipe-separated lines; bad lines go to ``student_quarantine``."""
    lines = student_lines(spark, data_dir)
    fields = split_fields("value", "|")
    good = (F.size(fields) >= 4) & is_int32_text(F.trim(field(fields, 0)))
    parsed = lines.select("line_id", "value", fields.alias("fields"), good.alias("good"))
    ok, bad = delimited.split_good_bad(parsed, F.col("good"))
    workspace.publish(bad.select("line_id", "value"), "student_quarantine")
    return ok.select("line_id", parse_int32(F.trim(field(F.col("fields"), 0))).alias("id"),
                     *[field(F.col("fields"), i).alias(n) for i, n in [(1, "name"), (2, "phone"), (3, "email")]])


def _student_rows(lines: DataFrame) -> DataFrame:
    """Good student lines with ``id, name, phone, email`` as parsed, beside the lines' columns."""
    fields = split_fields("value", "|")
    good = (F.size(fields) >= 4) & is_int32_text(F.trim(field(fields, 0)))
    return lines.filter(good).select("*", parse_int32(F.trim(field(fields, 0))).alias("id"),
                                     *[field(fields, i).alias(n) for i, n in [(1, "name"), (2, "phone"), (3, "email")]])


def merge_people(lines: DataFrame) -> DataFrame:
    """One record per id from people and student landing lines (``line_id, path, value``).

    Each field takes its latest non-blank value: the newest folder date first (lines without one are the
    oldest), then the highest line id.  ``n_lines`` counts the id's good lines; ``first_seen`` and
    ``last_seen`` are their dates.  All fields come out of one aggregation.
    """
    folder = F.regexp_extract("path", "/dt=([^/]*)/", 1)
    dated = lines.select("line_id", "path", "value", F.when(folder.rlike(r"^\d{4}-\d\d-\d\d\z"), folder.try_cast("date")).alias("dt"))
    parsed = delimited.people_fields("value")
    people = (dated.filter(F.col("path").startswith(PEOPLE_PREFIX) & parsed["good"])
              .select("line_id", "dt", *[parsed[c].alias(c) for c in ("id", "name", "age")]))
    students = (_student_rows(dated.filter(F.col("path").startswith(STUDENT_PREFIX)))
                .select("line_id", "dt", "id", "name", "phone", "email"))

    def latest(name: str):
        value = F.col("age") if name == "age" else F.trim(name)
        given = value.isNotNull() if name == "age" else value != ""
        return F.max(F.when(given, F.struct("dt", "line_id", value.alias("value"))))["value"].alias(name)
    return (people.unionByName(students, allowMissingColumns=True).groupBy("id")
            .agg(*map(latest, ["name", "age", "phone", "email"]), F.count(F.lit(1)).alias("n_lines"),
                 F.min("dt").alias("first_seen"), F.max("dt").alias("last_seen")))


def people_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per person of the landing files, written as a table."""
    return workspace.publish(merge_people(landing_lines(spark, data_dir)), "people_master")


# DuckDB SQL stating each result for the jobs above, over views named after the tables.

PEOPLE_WORD_COUNT_SQL = r"""
WITH lines AS (SELECT regexp_replace(value, ',+$', '') AS v FROM person_lines)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(v, ',')) AS word FROM lines WHERE v <> '')
GROUP BY word
"""


def people_table_to_index(spark: SparkSession, data_dir: str, index: SearchIndex, source: JdbcTable | None = None,
                          ranges: int = 8) -> DataFrame:
    """Copy the whole people table into a search index, one document per row.

    With a JDBC ``source`` the table is read in ``ranges`` disjoint id ranges in parallel;
    without one the table written by ``people_lines_to_table`` is read from the shared folder.
    Documents carry no id, so repeated rows stay repeated documents.
    """
    if source is not None:
        from kiln.sources.jdbc import read_ranges
        rows = read_ranges(spark, source, "id", ranges)
    else:
        rows = people_lines_to_table(spark, data_dir)
    index.write(rows.select("id", "name", "age"))
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("age", IntegerType())])
    return index.read(spark, schema)


# DuckDB SQL stating each result over views named after the tables.  Fields split like the jobs:
# trailing separators stripped first, an empty remainder has no fields.

_PEOPLE_FIELDS_SQL = r"""
WITH lines AS (
  SELECT line_id, path, value, regexp_replace(value, ',+$', '') AS v FROM person_lines
  WHERE starts_with(path, '/landing/people/')),
f AS (SELECT line_id, value, CASE WHEN v = '' THEN []::VARCHAR[] ELSE string_split(v, ',') END AS fields FROM lines),
typed AS (
  SELECT line_id, value, fields,
         CASE WHEN regexp_full_match(trim(fields[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(fields[1], ' ') AS INTEGER) END AS id,
         trim(fields[2], ' ') AS name,
         CASE WHEN regexp_full_match(trim(fields[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(fields[3], ' ') AS INTEGER) END AS age,
         len(fields) >= 3
           AND regexp_full_match(trim(fields[1], ' '), '-?[0-9]+') AND TRY_CAST(trim(fields[1], ' ') AS INTEGER) IS NOT NULL
           AND regexp_full_match(trim(fields[3], ' '), '-?[0-9]+') AND TRY_CAST(trim(fields[3], ' ') AS INTEGER) IS NOT NULL
           AS good
  FROM f)
"""


PEOPLE_FIRST_20_SQL = """
SELECT line_id, value FROM person_lines WHERE starts_with(path, '/landing/people/') ORDER BY line_id LIMIT 20
"""

PEOPLE_NAMED_COLUMNS_SQL = _PEOPLE_FIELDS_SQL + """
SELECT line_id, trim(fields[1], ' ') AS id, fields[2] AS name, trim(fields[3], ' ') AS age FROM f
"""

PEOPLE_VARIABLE_WIDTH_SQL = _PEOPLE_FIELDS_SQL + """
SELECT line_id, fields, len(fields)::INTEGER AS n_fields, len(fields) <> 3 AS ragged FROM f
"""

PEOPLE_TYPED_PARSE_SQL = _PEOPLE_FIELDS_SQL + "SELECT line_id, id, name, age FROM typed"

PEOPLE_AGE_PLUS_TEN_SQL = _PEOPLE_FIELDS_SQL + "SELECT line_id, name, age::BIGINT + 10 AS age2 FROM typed"

PEOPLE_OLDER_THAN_19_SQL = _PEOPLE_FIELDS_SQL + "SELECT line_id, id, name, age FROM typed WHERE age > 19"

PEOPLE_FILTER_SQL_TEXT_SQL = _PEOPLE_FIELDS_SQL + """
SELECT line_id, id, name, age FROM typed WHERE age >= 18 AND name <> ''
"""

PEOPLE_SQL_OVER_VIEWS_SQL = _PEOPLE_FIELDS_SQL + """
SELECT age, count(*)::BIGINT AS n_rows, count(DISTINCT id)::BIGINT AS n_ids FROM typed GROUP BY age
"""

PEOPLE_LINES_TO_TABLE_SQL = _PEOPLE_FIELDS_SQL + "SELECT id, name, age FROM typed WHERE good"

PEOPLE_TABLE_TO_INDEX_SQL = PEOPLE_LINES_TO_TABLE_SQL

PEOPLE_SORTED_BY_ID_DESC_SQL = _PEOPLE_FIELDS_SQL + """
SELECT row_number() OVER (ORDER BY id DESC, line_id) AS position, line_id, id, name, age FROM typed WHERE good
"""

PEOPLE_LINES_TO_INDEX_SQL = _PEOPLE_FIELDS_SQL + """
SELECT line_id, trim(fields[1], ' ') AS id, trim(fields[2], ' ') AS name, trim(fields[3], ' ') AS age
FROM f WHERE len(list_filter(fields, lambda x: trim(x, ' ') <> '')) > 0
"""

INDEX_TO_TABLE_SQL = PEOPLE_LINES_TO_INDEX_SQL

_ALL_TOKENS_SQL = r"""
WITH lines AS (SELECT regexp_replace(value, ',+$', '') AS v FROM person_lines),
counts AS (
  SELECT word, count(*)::BIGINT AS count
  FROM (SELECT unnest(string_split(v, ',')) AS word FROM lines WHERE v <> '') GROUP BY word)
"""

WORD_COUNT_BY_WORD_SQL = _ALL_TOKENS_SQL + """
SELECT row_number() OVER (ORDER BY word DESC) AS position, word, count FROM counts
"""

WORD_COUNT_BY_FREQUENCY_SQL = _ALL_TOKENS_SQL + """
SELECT row_number() OVER (ORDER BY count DESC, word) AS position, word, count FROM counts
"""

STUDENT_PIPE_PARSE_SQL = r"""
WITH lines AS (
  SELECT line_id, regexp_replace(value, '\|+$', '') AS v FROM person_lines
  WHERE starts_with(path, '/landing/student/')),
f AS (SELECT line_id, CASE WHEN v = '' THEN []::VARCHAR[] ELSE string_split(v, '|') END AS fields FROM lines)
SELECT line_id, TRY_CAST(trim(fields[1], ' ') AS INTEGER) AS id, fields[2] AS name, fields[3] AS phone,
       fields[4] AS email
FROM f
WHERE len(fields) >= 4 AND regexp_full_match(trim(fields[1], ' '), '-?[0-9]+')
  AND TRY_CAST(trim(fields[1], ' ') AS INTEGER) IS NOT NULL
"""


PEOPLE_MASTER_BUILD_SQL = r"""
WITH l AS (SELECT line_id, path, value, CASE WHEN regexp_full_match(regexp_extract(path, '/dt=([^/]*)/', 1), '\d{4}-\d\d-\d\d')
             THEN TRY_CAST(regexp_extract(path, '/dt=([^/]*)/', 1) AS DATE) END AS dt FROM person_lines),
p AS (SELECT line_id, dt, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM l WHERE starts_with(path, '/landing/people/')),
s AS (SELECT line_id, dt, string_split(regexp_replace(value, '\|+$', ''), '|') AS f FROM l WHERE starts_with(path, '/landing/student/')),
r AS (
  SELECT line_id, dt, TRY_CAST(trim(f[1], ' ') AS INTEGER) AS id, trim(f[2], ' ') AS name, TRY_CAST(trim(f[3], ' ') AS INTEGER) AS age,
         NULL AS phone, NULL AS email
  FROM p WHERE len(f) >= 3 AND regexp_full_match(trim(f[1], ' '), '-?[0-9]+') AND regexp_full_match(trim(f[3], ' '), '-?[0-9]+')
    AND TRY_CAST(trim(f[3], ' ') AS INTEGER) IS NOT NULL
  UNION ALL
  SELECT line_id, dt, TRY_CAST(trim(f[1], ' ') AS INTEGER), trim(f[2], ' '), NULL, trim(f[3], ' '), trim(f[4], ' ')
  FROM s WHERE len(f) >= 4 AND regexp_full_match(trim(f[1], ' '), '-?[0-9]+'))
SELECT id, arg_max(name, (coalesce(dt, DATE '0001-01-01'), line_id)) FILTER (WHERE name <> '') AS name,
       arg_max(age, (coalesce(dt, DATE '0001-01-01'), line_id)) AS age,
       arg_max(phone, (coalesce(dt, DATE '0001-01-01'), line_id)) FILTER (WHERE phone <> '') AS phone,
       arg_max(email, (coalesce(dt, DATE '0001-01-01'), line_id)) FILTER (WHERE email <> '') AS email,
       count(*) AS n_lines, min(dt) AS first_seen, max(dt) AS last_seen
FROM r WHERE id IS NOT NULL GROUP BY id
"""
