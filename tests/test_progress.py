from pyspark.sql.types import LongType, StructField, StructType

from kiln.streaming import jobs
from kiln.streaming.progress import BatchLog

SCHEMA = StructType([StructField("n", LongType())])


def test_only_committed_batches_are_read_and_replays_add_nothing(spark, scratch_dir):
    log = BatchLog(scratch_dir)
    assert log.committed_rows(spark, SCHEMA).collect() == []
    log.write(spark.range(2).toDF("n"), 0)
    log.write(spark.range(5).toDF("n"), 0)
    log.write(spark.range(1).toDF("n"), 1)
    spark.range(9).toDF("n").write.parquet(f"{scratch_dir}/batches/batch_id=2/run=stopped")
    rows = log.committed_rows(spark, SCHEMA)
    assert sorted((r.batch_id, r.n) for r in rows.collect()) == [(0, 0), (0, 1), (1, 0)]


def test_hourly_counts_add_up_over_restarts_without_stream_state(spark, scratch_dir):
    schema = "user_id string, item_id string, rating double, ts long"
    feed, state = f"{scratch_dir}/ratings", f"{scratch_dir}/state"
    for rows in ([("u", "g", 1.0, 7200), ("v", "g", None, 7300), ("v", "h", None, 10)], [("w", "g", 2.0, 7201), ("w", "g", 5.0, None)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        for _ in range(2):
            query = jobs.start_hourly_rating_counts(spark, feed, spark.read.parquet(feed).schema, state)
            query.awaitTermination()
            assert all(not progress["stateOperators"] for progress in query.recentProgress)
    got = {(r.item_id, r.hour.hour): (r.n, r.mean_rating) for r in jobs.hourly_rating_counts(spark, state).collect()}
    assert got == {("g", 2): (3, 1.5), ("h", 0): (1, None)}
