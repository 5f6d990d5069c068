from kiln.plans import prices


def test_lines_are_parsed_and_terms_priced(spark):
    # Invented price-list lines: alias, full-width comma, blank name, price that is no number, repeat.
    lines = [" Lamp /light, 12", "Lampshade，7", " ,5", "Table,abc", "Rug,3", "Rug,3", "Ox,4"]
    entries = prices.parse_entries(spark.createDataFrame([(line,) for line in lines], "value string"))
    assert sorted(tuple(r) for r in entries.select("name", "price").collect()) == [
        ("Lamp", 12), ("Lampshade", 7), ("Ox", 4), ("Rug", 3), ("Rug", 3)]
    terms = ["Lamp", "amp", "x", "Table", "Lamp", "", None]
    asked = spark.createDataFrame([(1, k, t) for k, t in enumerate(terms)], "request_id int, position int, term string")
    want = {(0, "exact", "Lamp", 12), (1, "partial", "Lamp", 12), (1, "partial", "Lampshade", 7), (2, "partial", "Ox", 4),
            (3, "none", None, None), (4, "exact", "Lamp", 12), (5, "none", None, None), (6, "none", None, None)}
    for hot_rows in (1, 20000):
        got = [tuple(r) for r in prices.quote(asked, entries, hot_rows).select("position", "match", "name", "price").collect()]
        assert len(got) == len(want) and set(got) == want
