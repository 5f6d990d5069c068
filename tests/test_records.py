"""Histories, merged records, islands and search documents on rows made up for these tests."""

import datetime as dt

from kiln.operators.merge import version_history
from kiln.plans.catalogue import search_documents
from kiln.plans.people import merge_people
from kiln.plans.routes import islands
from kiln.sources.index import stale_documents

DAY = [dt.date(2025, 3, d) for d in range(1, 8)]
EXTRACT = "extract_date date, mode string, id long, age int, name string, phone string, email string, extracted_at timestamp"


def _event(day, mode, key, name=None, minute=0):
    return DAY[day], mode, key, 20, name, None, None, dt.datetime(2025, 3, 1 + day, 1, minute)


def test_history_follows_resets_returns_and_undone_changes(spark):
    events = [
        _event(0, "FULL", 1, "a"), _event(0, "FULL", 2, "b"), _event(0, "FULL", 2, "b"), _event(0, "FULL", 3, "c"),
        _event(1, "INCREMENT", 1, "x", 1), _event(1, "INCREMENT", 1, "a", 2),    # undone on the same date
        _event(2, "INCREMENT", 2, None), _event(2, "DEL", 3),
        _event(4, "FULL", 1, "a"), _event(4, "FULL", 3, "c"),                     # 2 is missing: it ends here
        _event(5, "INCREMENT", 2, ""), _event(5, "DEL", 9)]
    got = sorted(((r.id, r.name, r.valid_from, r.valid_to) for r in
                  version_history(spark.createDataFrame(events, EXTRACT)).collect()), key=repr)
    assert got == sorted([(1, "a", DAY[0], None), (2, "b", DAY[0], DAY[2]), (2, None, DAY[2], DAY[4]), (2, "", DAY[5], None),
                          (3, "c", DAY[0], DAY[2]), (3, "c", DAY[4], None)], key=repr)


def test_record_draws_on_several_lines(spark):
    lines = [(1, "/landing/people/dt=2025-03-01/a.txt", "7, Ann ,30"), (2, "/landing/student/dt=2025-03-19/b.txt", "7| |555|a@x"),
             (3, "/landing/people/dt=soon/a.txt", "7,Old,99"), (4, "/landing/student/dt=2025-03-19/b.txt", "7|Anna||b@x"),
             (5, "/landing/people/dt=2025-03-19/a.txt", "7,Ann"), (6, "/landing/people/dt=2025-03-01/a.txt", "8,,1"),
             (7, "/landing/people/dt=2025-03-01/a.txt", "")]
    got = {r.id: tuple(r)[1:] for r in merge_people(spark.createDataFrame(lines, "line_id long, path string, value string")).collect()}
    assert got == {7: ("Anna", 30, "555", "b@x", 4, dt.date(2025, 3, 1), dt.date(2025, 3, 19)),
                   8: (None, 1, None, None, 1, dt.date(2025, 3, 1), dt.date(2025, 3, 1))}


def test_islands_with_markers_loops_and_lone_vertices(spark):
    edges = [("b", "a", 1), ("c", "b", 0), ("d", "e", -1), ("e", "f", None), ("g", "g", 3), ("h", None, 1), ("j", "i", -5), ("j", "i", -5)]
    got = {r.node: (r.island, r.n_vertices) for r in islands(spark.createDataFrame(edges, "src string, dst string, weight int")).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1), "g": ("g", 1), "h": ("h", 1),
                   "i": ("i", 2), "j": ("i", 2)}


def test_search_documents_and_games_that_leave_the_index(spark):
    game = "game_id string, game_name string, language string, download_times long, create_datetime string, delete_flag int"
    entries = spark.createDataFrame([("Moon", 9), ("Moon", 7), ("moon", 1)], "name string, price int")
    ratings = spark.createDataFrame([("g1", 4.0), ("g1", 4.0), ("g1", 1.0), ("g1", None), ("gone", 5.0)], "item_id string, rating double")
    games = [("g1", " Moon ", "", 3, "2025-08-03T11:17:19.500+0800", 0), ("g1", " Moon ", "", 3, "2025-08-03T11:17:19.500+0800", 0),
             ("g2", "Sun", "en", 1, "2025-08-03 11:17:19", 0), ("g3", "", None, 0, "soon", 0), ("g4", "Moon", "en", 0, "", 1)]
    documents = lambda rows: search_documents(spark.createDataFrame(rows, game), entries, ratings)
    got = {r.game_id: tuple(r)[1:] for r in documents(games).collect()}
    at = dt.datetime(2025, 8, 3, 3, 17, 19, tzinfo=dt.timezone.utc).timestamp()
    assert {k: v[:3] + (v[3] and v[3].timestamp(),) + v[4:] for k, v in got.items()} == {
        "g1": (" Moon ", None, 3, at + 0.5, 7, 3, 3.0), "g2": ("Sun", "en", 1, at, None, 0, None), "g3": (None, None, 0, None, None, 0, None)}
    left = stale_documents(documents(games), documents(games[2:3]), "game_id")
    assert sorted(r.game_id for r in left.collect()) == ["g1", "g3"]
