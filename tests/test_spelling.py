"""Close texts against comparing all with all, and price suggestions on them."""

import random

from kiln.operators.spelling import close_texts
from kiln.plans.prices import suggest


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_texts_equal_comparing_all_pairs(spark):
    draw = random.Random(5)
    texts, others = ({"".join(draw.choice("abc中") for _ in range(draw.randrange(14))) for _ in range(250)} for _ in range(2))
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "text string")
    for errors_per in (2, 3):
        got = {tuple(r) for r in close_texts(frame(texts), frame(others), errors_per).collect()}
        assert got == {(a, b, d) for a in texts for b in others if a and b for d in [_distance(a, b)] if errors_per * d <= len(a)}


def test_suggestions_keep_all_names_at_the_smallest_distance(spark):
    terms = spark.createDataFrame([("STARFAL",), ("xyz",), ("moonrise",)], "term string")
    entries = spark.createDataFrame([("Star Fall", 30), ("Star Fall", 40), ("Star Wall", 9), ("Moonrisen", 5), ("Moonris", 6),
                                     ("Moon", 1)], "name string, price int")
    assert sorted(tuple(r) for r in suggest(terms, entries).collect()) == [
        ("STARFAL", "Star Fall", 30, 1), ("STARFAL", "Star Fall", 40, 1), ("moonrise", "Moonris", 6, 1), ("moonrise", "Moonrisen", 5, 1)]
