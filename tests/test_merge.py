import datetime as dt

import pytest

from kiln.operators.merge import ExtractMerger

SCHEMA = "extract_date date, mode string, id bigint, age int, name string, phone string, email string, extracted_at timestamp"


def _t(day, hour=1):
    return dt.datetime(2025, 3, day, hour)


# Made-up extract rows for the test.
ROWS = [
    (dt.date(2025, 3, 1), "FULL", 1, 20, "a", "p1", "e1", _t(1)),
    (dt.date(2025, 3, 1), "FULL", 2, 21, "b", "p2", "e2", _t(1)),
    (dt.date(2025, 3, 1), "FULL", 3, 22, "c", "p3", "e3", _t(1)),
    (dt.date(2025, 3, 2), "INCREMENT", 1, 20, "a2", "p1", "e1", _t(2)),
    (dt.date(2025, 3, 2), "DEL", 2, 21, None, None, None, _t(2)),
    (dt.date(2025, 3, 3), "INCREMENT", 3, 22, "x", None, None, _t(3, 5)),
    (dt.date(2025, 3, 3), "INCREMENT", 3, 22, "y", None, None, _t(3, 5)),
    (dt.date(2025, 3, 3), "DEL", 1, 20, None, None, None, _t(3, 6)),
    (dt.date(2025, 3, 3), "INCREMENT", 1, 20, "late", None, None, _t(3, 2)),
    (dt.date(2025, 3, 4), "INCREMENT", 4, 30, "d", None, None, _t(2)),
]


def _current(merger):
    return sorted((r.id, r.name, r.set_on.day) for r in merger.current().collect())


def test_rules_and_resume(spark, scratch_dir):
    extracts = spark.createDataFrame(ROWS, SCHEMA)
    merger = ExtractMerger(spark, f"{scratch_dir}/all")
    merger.apply_pending(extracts)
    assert _current(merger) == [(3, "y", 3), (4, "d", 4)]
    merger.apply_pending(extracts)
    assert _current(merger) == [(3, "y", 3), (4, "d", 4)]


def test_batches_give_the_same_table(spark, scratch_dir):
    extracts = spark.createDataFrame(ROWS, SCHEMA)
    one_by_one = ExtractMerger(spark, f"{scratch_dir}/daily")
    for day in range(1, 5):
        one_by_one.apply(extracts.filter(f"day(extract_date) = {day}"))
    split = ExtractMerger(spark, f"{scratch_dir}/split")
    split.apply(extracts.filter("id = 1 AND day(extract_date) <= 1"))
    split.apply(extracts.filter("NOT (id = 1 AND day(extract_date) <= 1) AND day(extract_date) <= 3"))
    split.apply(extracts.filter("day(extract_date) = 4"))
    assert _current(one_by_one) == _current(split) == [(3, "y", 3), (4, "d", 4)]


def test_a_new_full_snapshot_replaces_everything(spark, scratch_dir):
    rows = ROWS + [(dt.date(2025, 3, 5), "FULL", 9, 40, "z", None, None, _t(5))]
    merger = ExtractMerger(spark, f"{scratch_dir}/full")
    merger.apply_pending(spark.createDataFrame(rows, SCHEMA))
    assert _current(merger) == [(9, "z", 5)]


def test_late_rows_do_not_revive_what_a_full_snapshot_removed(spark, scratch_dir):
    merger = ExtractMerger(spark, scratch_dir)
    full = [(dt.date(2025, 3, 5), "FULL", 9, 40, "z", None, None, _t(5))]
    merger.apply(spark.createDataFrame(full, SCHEMA))
    merger.apply(spark.createDataFrame(ROWS, SCHEMA))
    assert _current(merger) == [(9, "z", 5)]


def test_any_order_and_any_number_of_runs_give_the_same_table(spark, scratch_dir):
    merger = ExtractMerger(spark, scratch_dir, runs_before_merge=2)
    for batch, row in enumerate(reversed(ROWS)):
        merger.apply(spark.createDataFrame([row], SCHEMA), batch)
        assert len(merger.last_commit()["runs"]) <= 2 + 1
    assert _current(merger) == [(3, "y", 3), (4, "d", 4)]


def test_stopped_and_replayed_batches_apply_once(spark, scratch_dir, monkeypatch):
    extracts = spark.createDataFrame(ROWS, SCHEMA)
    merger = ExtractMerger(spark, scratch_dir)

    def stop(record):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(merger, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            merger.apply(extracts, 0)
    assert _current(merger) == []
    merger.apply(extracts, 0)
    merger.apply(extracts, 0)
    assert _current(merger) == [(3, "y", 3), (4, "d", 4)] and merger.last_commit()["version"] == 0
