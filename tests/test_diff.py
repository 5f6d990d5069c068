from kiln.operators import diff


def _bag(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def _changes(df):
    return sorted((r.change, r.value, r.copies) for r in df.collect())


# Two invented shopping lists.
OLD = ["pear", "plum", "plum", "fig", "早梨"]
NEW = ["plum", "fig", "fig", "fig", "kiwi", "早梨", "早梨"]


def test_multiset_and_membership_differ_on_repeated_values(spark):
    multiset = _changes(diff.multiset_diff(_bag(spark, OLD), _bag(spark, NEW)))
    assert multiset == sorted([("delete", "pear", 1), ("delete", "plum", 1), ("insert", "fig", 2),
                               ("insert", "kiwi", 1), ("insert", "早梨", 1)])
    membership = _changes(diff.membership_diff(_bag(spark, OLD), _bag(spark, NEW)))
    assert membership == [("delete", "pear", 1), ("insert", "kiwi", 1)]


def test_applying_multiset_diff_rebuilds_the_new_bag(spark):
    changes = diff.multiset_diff(_bag(spark, OLD), _bag(spark, NEW)).collect()
    bag = {}
    for v in OLD:
        bag[v] = bag.get(v, 0) + 1
    for r in changes:
        bag[r.value] = bag.get(r.value, 0) + (r.copies if r.change == "insert" else -r.copies)
    rebuilt = sorted(v for v, n in bag.items() for _ in range(n))
    assert rebuilt == sorted(NEW)


def test_keyed_diff_null_safe_and_quarantine(spark):
    schema = "shelf int, slot int, tree string"
    old = spark.createDataFrame([(10, 1, "oak"), (10, 2, None), (11, 1, "ash"), (12, 5, "elm"),
                                 (15, 9, "fir"), (15, 9, "yew")], schema)
    new = spark.createDataFrame([(10, 1, "oak"), (10, 1, "oak"), (10, 2, "pine"), (11, 1, "beech"), (13, 4, "larch"),
                                 (None, 3, ""), (15, 9, "fir")], schema)
    changes, bad = diff.keyed_diff(old, new, ["shelf", "slot"], ["tree"])
    got = {(r.change, r.shelf, r.slot, r.tree) for r in changes.collect()}
    assert got == {("delete", 12, 5, "elm"), ("insert", 13, 4, "larch"), ("insert", None, 3, ""),
                   ("update_before", 10, 2, None), ("update_after", 10, 2, "pine"),
                   ("update_before", 11, 1, "ash"), ("update_after", 11, 1, "beech")}
    assert [(r.side, r.shelf, r.slot) for r in bad.collect()] == [("old", 15, 9)]


def test_left_only_values_keeps_copies_and_matches_nulls(spark):
    left = spark.createDataFrame([("tea",), ("tea",), ("jam",), (None,), ("oat",)], "value string")
    right = spark.createDataFrame([("oat",), (None,), ("rye",)], "value string")
    got = sorted(r.value for r in diff.left_only_values(left, right).collect())
    assert got == ["jam", "tea", "tea"]
