"""Moving the game catalogue (``games``) between JSON files, search indexes and text dumps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kiln import workspace
from kiln.functions.text import null_to_empty
from kiln.plans import prices
from kiln.sources.index import SearchIndex
from kiln.tables import read_table

JSON_COLUMNS = ["game_id", "game_name", "version", "language", "download_times", "type", "delete_flag", "remark",
                "extra_info", "create_datetime"]
INDEX_COLUMNS = ["game_id", "game_name", "download_times", "delete_flag"]
INDEX_SCHEMA = StructType([StructField("game_id", StringType()), StructField("game_name", StringType()),
                           StructField("download_times", LongType()), StructField("delete_flag", IntegerType())])
DUMP_COLUMNS = ["game_id", "game_name", "version", "language", "download_times", "type", "delete_flag"]


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games")


def export_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row and line; null fields are left out."""
    df.write.json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines read back with an inferred schema (integers become bigint)."""
    return spark.read.json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Files each holding one (possibly pretty-printed) JSON array or object, one row per object."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def games_json_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the catalogue as JSON lines and read it back with an inferred schema."""
    target = out_dir or workspace.new_run_dir(spark, "json", "games")
    export_json_lines(games(spark, data_dir), target)
    return read_json_lines(spark, target).select(*JSON_COLUMNS)


def games_to_index_upsert(spark: SparkSession, data_dir: str, index: SearchIndex) -> DataFrame:
    """Write the catalogue to an index keyed by game id (a rerun replaces documents).

    Repeated export rows are identical and collapse to one document.
    """
    index.write(games(spark, data_dir).dropDuplicates(["game_id"]), "game_id")
    return scan_indexes(spark, [index])


def scan_indexes(spark: SparkSession, indexes: list[SearchIndex]) -> DataFrame:
    """The games of all given indexes; a missing index adds no rows."""
    return reduce(DataFrame.unionByName, [index.read(spark, INDEX_SCHEMA).select(*INDEX_COLUMNS) for index in indexes])


def created_at(text: Column) -> Column:
    """The instant in an ISO date and time; without an offset it means +08:00, and other text gives null."""
    pattern = r"^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d(?:\.\d+)?)(?:([+-]\d\d):?(\d\d))?\z"
    part = lambda i: F.regexp_extract(text, pattern, i)
    offset = F.when(part(3) == "", "+08:00").otherwise(F.concat(part(3), F.lit(":"), part(4)))
    return F.concat(part(1), F.lit("T"), part(2), offset).try_cast("timestamp")


def search_documents(games: DataFrame, entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One document per live game with its price on the given list (``name, price``) and its ratings.

    Ratings and prices are aggregated before they meet the games.
    """
    live = games.filter("delete_flag = 0").dropDuplicates(["game_id"])
    filled = lambda c: F.nullif(F.col(c), F.lit("")).alias(c)
    price = entries.groupBy(F.col("name").alias("listed")).agg(F.min("price").alias("price"))
    rated = (ratings.filter("rating is not null").groupBy(F.col("item_id").alias("game_id"))
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")))
    return (live.join(price, F.trim("game_name") == F.col("listed"), "left").join(rated, "game_id", "left")
            .select("game_id", filled("game_name"), filled("language"), "download_times",
                    created_at(F.col("create_datetime")).alias("created_at"), "price",
                    F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"), "mean_rating"))


def game_search_documents(spark: SparkSession, data_dir: str, index: SearchIndex) -> DataFrame:
    """Synchronise the search index with the live games; the result is the index afterwards."""
    documents = search_documents(games(spark, data_dir), prices.latest_entries(spark, data_dir),
                                 read_table(spark, data_dir, "ratings", "item_id", "rating"))
    index.replace(documents, "game_id")
    return index.read(spark, documents.schema)


def dump_lines(docs: DataFrame, columns: list[str]) -> DataFrame:
    """One comma-joined line per document; null becomes '' and numbers are plain decimals."""
    return docs.select(F.concat_ws(",", *[null_to_empty(c) for c in columns]).alias("line"))


def index_to_text_dump(spark: SparkSession, data_dir: str, index: SearchIndex, out_dir: str | None = None) -> DataFrame:
    """Index every catalogue row (no ids), then dump the index as text lines."""
    rows = games(spark, data_dir).select(*DUMP_COLUMNS)
    index.write(rows)
    lines = dump_lines(index.read(spark, rows.schema), DUMP_COLUMNS)
    target = out_dir or workspace.new_run_dir(spark, "text", "games_dump")
    lines.write.text(target)
    return spark.read.text(target).select(F.col("value").alias("line"))


GAMES_JSON_ROUNDTRIP_SQL = """
SELECT game_id, game_name, version, language, download_times::BIGINT AS download_times, type::BIGINT AS type,
       delete_flag::BIGINT AS delete_flag, remark, extra_info, create_datetime FROM games
"""

GAMES_TO_INDEX_UPSERT_SQL = """
SELECT DISTINCT game_id, game_name, download_times::BIGINT AS download_times, delete_flag::INTEGER AS delete_flag
FROM games
"""

GAME_SEARCH_DOCUMENTS_SQL = prices._ENTRIES_SQL + """,
p AS (SELECT name, min(price) AS price FROM entries WHERE list_date = (SELECT max(list_date) FROM price_lines) GROUP BY name),
r AS (SELECT item_id, count(*) AS n, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY item_id)
SELECT DISTINCT game_id, nullif(game_name, '') AS game_name, nullif(language, '') AS language, download_times::BIGINT AS download_times,
  CASE WHEN regexp_full_match(create_datetime, '.*[+-][0-9]{4}') THEN strptime(create_datetime, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMP
       WHEN create_datetime <> '' THEN create_datetime::TIMESTAMP - INTERVAL 8 HOUR END AS created_at,
  p.price, coalesce(r.n, 0) AS n_ratings, r.mean AS mean_rating
FROM games g LEFT JOIN p ON p.name = trim(g.game_name, ' ') LEFT JOIN r ON r.item_id = g.game_id WHERE delete_flag = 0
"""

INDEX_SCAN_MISSING_EMPTY_SQL = GAMES_TO_INDEX_UPSERT_SQL

INDEX_TO_TEXT_DUMP_SQL = """
SELECT concat_ws(',', coalesce(game_id, ''), coalesce(game_name, ''), coalesce(version, ''),
                 coalesce(language, ''), coalesce(download_times::VARCHAR, ''), coalesce(type::VARCHAR, ''),
                 coalesce(delete_flag::VARCHAR, '')) AS line
FROM games
"""
