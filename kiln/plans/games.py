"""Jobs over the game catalogue (``games``) and user ratings (``ratings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import workspace
from kiln.operators import recommend as rec
from kiln.operators.relational import top_n_per_group
from kiln.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings", "user_id", "item_id", "rating")


def _prefs(spark: SparkSession, data_dir: str, require_rating: bool = True) -> DataFrame:
    return rec.user_item_prefs(_ratings(spark, data_dir), require_rating=require_rating)


def game_recommendations(spark: SparkSession, data_dir: str, n: int = 30, metric: str = "cooccurrence",
                         name: str = "game_recommendations") -> DataFrame:
    """Each user's ``n`` best unrated games by item similarity, written as a fresh table.

    Ratings with a null user, game or rating are dropped first.  The result is published as
    the view ``name`` (a rerun replaces it) and read back from the written files.
    """
    rec.check_metric(metric)
    prefs = workspace.write_step(_prefs(spark, data_dir), "ratings-by-user")
    return workspace.publish(rec.recommend_top_n(prefs, metric, n), name)


def game_recommendations_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 unrated games per user by co-occurrence similarity."""
    return game_recommendations(spark, data_dir, 30, "cooccurrence", "game_recommendations")


def game_recommendations_cosine_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 unrated games per user by cosine similarity of rating vectors."""
    return game_recommendations(spark, data_dir, 30, "cosine", "game_recommendations_cosine")


def game_recommendations_all(spark: SparkSession, data_dir: str, metric: str = "cooccurrence") -> DataFrame:
    """Every reachable unrated (user, game) score, written sorted by user then ascending score."""
    rec.check_metric(metric)
    prefs = workspace.write_step(_prefs(spark, data_dir), "ratings-by-user")
    written = workspace.publish(rec.recommend_all(prefs, metric), "game_recommendations_all")
    return written.orderBy("user_id", "score", "item_id")


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01 00:00:00+00:00") -> DataFrame:
    """Each similarity measure's hits among the games that users first rated from ``cutoff`` on.

    Only ratings before the cutoff reach the recommender.  The totals per measure are written as
    ``recommendation_backtest_totals``.
    """
    ratings = (read_table(spark, data_dir, "ratings", "user_id", "item_id", "rating", "ts")
               .dropna(subset=["user_id", "item_id", "rating", "ts"]))
    is_known = F.col("ts") < F.unix_timestamp(F.lit(cutoff).cast("timestamp"))
    result = workspace.publish(rec.backtest(ratings.filter(is_known), ratings.filter(~is_known)), "recommendation_backtest")
    workspace.publish(result.groupBy("measure").agg(F.sum("hits").alias("hits"), F.sum("n_hidden").alias("n_hidden")),
                      "recommendation_backtest_totals")
    return result


def game_similarity(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return rec.item_similarity(_prefs(spark, data_dir), metric)


def game_similarity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_similarity(spark, data_dir, "cooccurrence")


def game_similarity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_similarity(spark, data_dir, "cosine")


def game_similarity_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_similarity(spark, data_dir, "euclidean")


def co_rated_game_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row pairs sharing a user for every ordered pair of different games (null ratings count)."""
    return rec.co_rated_pairs(_prefs(spark, data_dir, require_rating=False))


def ratings_with_game_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating joined to every catalogue row of its game (copies multiply)."""
    ratings = read_table(spark, data_dir, "ratings", "user_id", "item_id", "rating", "ts")
    games = read_table(spark, data_dir, "games", "game_id", "game_name", "type")
    return (ratings.join(games, ratings.item_id == games.game_id, "inner")
            .select("user_id", "item_id", "rating", "ts", "game_name", "type"))


def games_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct game id with its number of non-null ratings, zero when none.

    Ratings are counted per game before the join, so the join meets one row per game.
    """
    ids = read_table(spark, data_dir, "games", "game_id").filter(F.col("game_id").isNotNull()).distinct()
    counts = (read_table(spark, data_dir, "ratings", "item_id", "rating")
              .filter(F.col("rating").isNotNull())
              .groupBy(F.col("item_id").alias("game_id")).agg(F.count(F.lit(1)).alias("n_ratings")))
    return (ids.join(counts, "game_id", "left")
            .select("game_id", F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings")))


def games_never_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue ids that no rating row mentions."""
    ids = read_table(spark, data_dir, "games", "game_id").filter(F.col("game_id").isNotNull()).distinct()
    mentioned = read_table(spark, data_dir, "ratings", "item_id").filter(F.col("item_id").isNotNull()).distinct()
    return ids.join(mentioned, ids.game_id == mentioned.item_id, "left_anti")


def ratings_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rating rows, nulls and repeats included (answered from Parquet metadata)."""
    return read_table(spark, data_dir, "ratings").agg(F.count(F.lit(1)).alias("n"))


def user_game_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, rated count and rating sum per (user, game)."""
    ratings = read_table(spark, data_dir, "ratings", "user_id", "item_id", "rating")
    return ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("total"))


def user_rated_games_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's game ids, repeats kept, sorted; the list is the output, one per user."""
    ratings = read_table(spark, data_dir, "ratings", "user_id", "item_id")
    return ratings.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("games"))


def top_downloaded_games_per_language(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most downloaded live games per language (null and '' are separate groups)."""
    games = (read_table(spark, data_dir, "games", "game_id", "language", "download_times", "delete_flag")
             .filter(F.col("delete_flag") == 0)
             .select("game_id", "language", "download_times")
             .distinct())
    ranked = top_n_per_group(games, ["language"], [F.desc("download_times"), F.asc("game_id")], n)
    return ranked.select("language", "rank", "game_id", "download_times")


def approx_distinct_raters_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per game, without error.

    Repeats of a (game, user) pair go first, so a popular game's users are spread over all tasks
    and only counts meet under its id.
    """
    ratings = read_table(spark, data_dir, "ratings", "user_id", "item_id").filter(F.col("item_id").isNotNull())
    return ratings.distinct().groupBy("item_id").agg(F.count("user_id").alias("raters"))


def approx_rating_quantiles_per_game(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile rating per game from a mergeable quantile sketch."""
    ratings = read_table(spark, data_dir, "ratings", "item_id", "rating").filter(F.col("rating").isNotNull())
    return ratings.groupBy("item_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("p50"),
        F.percentile_approx("rating", 0.9, accuracy).alias("p90"))


# DuckDB SQL stating each result for the jobs above, over views named after the tables.

RECOMMENDATION_INPUT_SQL = """
WITH r AS (
  SELECT user_id, item_id, count(*) AS cnt, sum(rating) AS rsum
  FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY user_id, item_id),
norms AS (SELECT item_id, sum(cnt * cnt)::DOUBLE AS n FROM r GROUP BY item_id),
pairs AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.cnt * b.cnt) AS c
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
sims AS (
  SELECT i, j, c::DOUBLE / sqrt(ni.n * nj.n) AS s
  FROM pairs JOIN norms ni ON ni.item_id = i JOIN norms nj ON nj.item_id = j),
scores AS (
  SELECT r.user_id, sims.j AS item_id, round(sum(r.rsum * sims.s), 9) AS score
  FROM r JOIN sims ON r.item_id = sims.i GROUP BY 1, 2),
unrated AS (
  SELECT * FROM scores s
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = s.user_id AND r.item_id = s.item_id))
"""

GAME_RECOMMENDATIONS_TOP30_SQL = RECOMMENDATION_INPUT_SQL + """
SELECT user_id, item_id, score, rk::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rk FROM unrated)
WHERE rk <= 30
"""

GAME_RECOMMENDATIONS_ALL_SQL = RECOMMENDATION_INPUT_SQL + """
SELECT user_id, item_id, score FROM unrated ORDER BY user_id, score, item_id
"""

GAME_RECOMMENDATIONS_COSINE_TOP30_SQL = """
WITH r AS (
  SELECT user_id, item_id, sum(rating) AS rsum
  FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY user_id, item_id),
norms AS (SELECT item_id, sum(rsum * rsum) AS n FROM r GROUP BY item_id),
pairs AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.rsum * b.rsum) AS dot
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
sims AS (
  SELECT i, j, CASE WHEN sqrt(ni.n * nj.n) > 0 THEN dot / sqrt(ni.n * nj.n) END AS s
  FROM pairs JOIN norms ni ON ni.item_id = i JOIN norms nj ON nj.item_id = j),
scores AS (
  SELECT r.user_id, sims.j AS item_id, round(sum(r.rsum * sims.s), 9) AS score
  FROM r JOIN sims ON r.item_id = sims.i WHERE sims.s IS NOT NULL GROUP BY 1, 2),
unrated AS (
  SELECT * FROM scores s
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = s.user_id AND r.item_id = s.item_id))
SELECT user_id, item_id, score, rk::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rk FROM unrated)
WHERE rk <= 30
"""

_PAIR_SUMS_SQL = """
WITH r AS (
  SELECT user_id, item_id, count(*) AS cnt, sum(rating) AS rsum, sum(rating * rating) AS rsq
  FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY user_id, item_id),
norms AS (SELECT item_id, sum(cnt * cnt)::DOUBLE AS n_count, sum(rsum * rsum) AS n_rating FROM r GROUP BY item_id),
pairs AS (
  SELECT a.item_id AS item_id, b.item_id AS other_item_id, sum(a.cnt * b.cnt) AS shared,
         sum(a.rsum * b.rsum) AS dot,
         sum(b.cnt * a.rsq - 2 * a.rsum * b.rsum + a.cnt * b.rsq) AS sqdiff
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2)
"""

GAME_SIMILARITY_COOCCURRENCE_SQL = _PAIR_SUMS_SQL + """
SELECT p.item_id, p.other_item_id, p.shared::DOUBLE / sqrt(ni.n_count * nj.n_count) AS similarity
FROM pairs p JOIN norms ni ON ni.item_id = p.item_id JOIN norms nj ON nj.item_id = p.other_item_id
"""

GAME_SIMILARITY_COSINE_SQL = _PAIR_SUMS_SQL + """
SELECT p.item_id, p.other_item_id,
       CASE WHEN sqrt(ni.n_rating * nj.n_rating) > 0 THEN p.dot / sqrt(ni.n_rating * nj.n_rating) END AS similarity
FROM pairs p JOIN norms ni ON ni.item_id = p.item_id JOIN norms nj ON nj.item_id = p.other_item_id
"""

GAME_SIMILARITY_EUCLIDEAN_SQL = _PAIR_SUMS_SQL + """
SELECT item_id, other_item_id, shared::DOUBLE / (1.0 + sqrt(sqdiff)) AS similarity FROM pairs
"""

CO_RATED_GAME_PAIRS_SQL = """
WITH r AS (SELECT user_id, item_id, count(*) AS c FROM ratings
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2)
SELECT a.item_id, b.item_id AS other_item_id, sum(a.c * b.c)::BIGINT AS shared
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
"""

RATINGS_WITH_GAME_INFO_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.ts, g.game_name, g.type
FROM ratings r JOIN games g ON r.item_id = g.game_id
"""

GAMES_RATING_COUNTS_SQL = """
SELECT g.game_id, coalesce(c.n, 0)::BIGINT AS n_ratings
FROM (SELECT DISTINCT game_id FROM games WHERE game_id IS NOT NULL) g
LEFT JOIN (SELECT item_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1) c ON c.item_id = g.game_id
"""

GAMES_NEVER_RATED_SQL = """
SELECT DISTINCT game_id FROM games g
WHERE game_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.item_id = g.game_id)
"""

RATINGS_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM ratings"

USER_GAME_RATING_TOTALS_SQL = """
SELECT user_id, item_id, count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated, sum(rating) AS total
FROM ratings GROUP BY user_id, item_id
"""

USER_RATED_GAMES_LIST_SQL = """
SELECT user_id, list_sort(list(item_id) FILTER (WHERE item_id IS NOT NULL)) AS games FROM ratings GROUP BY user_id
"""

TOP_DOWNLOADED_GAMES_PER_LANGUAGE_SQL = """
SELECT language, rk::INTEGER AS rank, game_id, download_times FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY download_times DESC NULLS LAST, game_id) AS rk
  FROM (SELECT DISTINCT game_id, language, download_times FROM games WHERE delete_flag = 0))
WHERE rk <= 10
"""
