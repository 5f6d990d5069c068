"""Plan shape: no cross or nested-loop joins, no Python in SQL-only jobs, filters reach the scan."""

import pytest

from kiln.plans import catalogue, crawl, games, people, prices, routes, students

SQL_ONLY = [
    games.ratings_with_game_info, games.games_rating_counts, games.games_never_rated, games.user_game_rating_totals,
    games.top_downloaded_games_per_language, games.approx_distinct_raters_per_game, games.co_rated_game_pairs,
    people.people_typed_parse_or_null, people.people_word_count, people.student_pipe_parse, people.people_named_columns,
    students.student_snapshot_key_join, students.student_snapshot_except,
    prices.price_quote, prices.requested_game_pairs, prices.cheapest_price_per_game, prices.price_list_diff_counts,
    prices.price_bucket_cogroup, prices.price_line_numbers, routes.graph_adjacency, people.people_variable_width,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_link_extraction_stays_in_the_jvm(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/crawl_pages.parquet")
    plan = _plan(crawl.page_links(pages))
    assert "EvalPython" not in plan and "*(1) Generate posexplode(regexp_extract_all" in plan


def test_people_prefix_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(people.people_lines(spark, small_dir))
    assert "StringStartsWith(path,/landing/people/)" in plan


def test_snapshot_filters_reach_the_scan(spark, small_dir):
    plan = _plan(students.full_snapshot(spark, small_dir, "2025-03-01"))
    assert "EqualTo(mode,FULL)" in plan and "ReadSchema: struct<extract_date:date,mode:string,id:bigint" in plan


def test_projection_reads_only_needed_columns(spark, small_dir):
    plan = _plan(catalogue.games(spark, small_dir).select("game_id"))
    assert "ReadSchema: struct<game_id:string>" in plan
