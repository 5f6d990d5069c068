import pytest

from kiln import workspace


def test_a_second_run_replaces_the_table_in_every_session(spark):
    with pytest.raises(LookupError):
        workspace.published(spark, "replaced")
    workspace.publish(spark.range(10), "replaced")
    workspace.publish(spark.range(10, 13), "replaced")
    other = spark.newSession()
    assert sorted(r.id for r in workspace.published(other, "replaced").collect()) == [10, 11, 12]


def test_newest_is_kept_apart_by_source(spark):
    workspace.record_newest(spark, "models/made-up", "/first", "a")
    workspace.record_newest(spark, "models/made-up", "/second", "a")
    workspace.record_newest(spark, "models/made-up", "/other", "b")
    assert [workspace.newest(spark, "models/made-up", s) for s in "abc"] == ["/second", "/other", None]
