from kiln.sources.index import SearchIndex
from kiln.sources.jdbc import range_predicates


def test_range_predicates_cover_every_key_once():
    clauses = range_predicates("id", -5, 103, 8)
    assert clauses[-1] == "id IS NULL" and len(clauses) == 9
    for key in list(range(-20, 130)):
        hits = 0
        for c in clauses[:-1]:
            expr = c.replace("AND", "and").replace("id", str(key)).replace(" IS NOT NULL", " is not None")
            hits += bool(eval(expr))
        assert hits == 1, key
    assert range_predicates("id", 7, 7, 4) == ["id IS NOT NULL", "id IS NULL"]


def test_connector_options():
    index = SearchIndex("games", {"es.nodes": "n1:9200"})
    opts = index.write_options("game_id")
    assert opts["es.mapping.id"] == "game_id" and opts["es.nodes"] == "n1:9200" and opts["es.write.operation"] == "index"
    assert index.write_options("game_id", "delete")["es.write.operation"] == "delete"
    assert "es.mapping.id" not in index.write_options(None)
    assert index.read_options() == {"es.index.read.missing.as.empty": "true", "es.nodes": "n1:9200"}


def test_landing_date_reader_touches_one_date(spark, scratch_dir):
    from kiln.sources.delimited import read_landing_date
    for area, dt, line in [("people", "2025-03-14", "1,a,20"), ("student", "2025-03-14", "2|b||"),
                           ("people", "2025-03-15", "3,c,30")]:
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(f"{scratch_dir}/{area}/dt={dt}")
    got = sorted(r.value for r in read_landing_date(spark, scratch_dir, "2025-03-14").collect())
    assert got == ["1,a,20", "2|b||"]
