"""Streaming versions of the rating, student, message and landing-file jobs.

Every job reads a folder of files as a stream, keeps its progress in a checkpoint folder
that must be on shared storage, and can be stopped and restarted at any point: files are
read once (the file source records them), and results are written exactly once (Spark's
file sink log, or ``BatchLog`` for ``foreachBatch`` writers).  ``availableNow`` triggers
process what is there and stop, which suits scheduled runs; a long-running deployment
passes ``processingTime`` instead.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from kiln.operators.classify import score
from kiln.operators.merge import ExtractMerger
from kiln.streaming.progress import BatchLog

HOURLY_SCHEMA = StructType([StructField("item_id", StringType()), StructField("hour", TimestampType()),
                            StructField("n", LongType()), StructField("rating_sum", DoubleType()),
                            StructField("n_rated", LongType())])


def _trigger(writer, available_now: bool, interval: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")


def start_hourly_rating_counts(spark: SparkSession, source_dir: str, schema: StructType, state_dir: str,
                               files_per_batch: int | None = None, available_now: bool = True,
                               interval: str | None = None) -> StreamingQuery:
    """Count ratings per game and event hour as files arrive; late rows are never dropped.

    ``hour`` is the epoch-second ``ts`` truncated to the hour.  Each micro-batch's own totals go to ``BatchLog`` and
    readers add them up, so a row arriving days late still counts, and the stream keeps no state that grows with
    the games and hours seen so far.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    ratings = reader.parquet(source_dir).filter(F.col("ts").isNotNull())
    hour = F.timestamp_seconds(F.col("ts") - F.pmod(F.col("ts"), F.lit(3600)))
    log = BatchLog(f"{state_dir}/batch-totals")

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy("item_id", hour.alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"),
                       F.count("rating").alias("n_rated")), batch_id)
    writer = ratings.writeStream.option("checkpointLocation", f"{state_dir}/batch-checkpoint").foreachBatch(write_totals)
    return _trigger(writer, available_now, interval).start()


def hourly_rating_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current totals per game and hour, added up over all committed batches."""
    rows = BatchLog(f"{state_dir}/batch-totals").committed_rows(spark, HOURLY_SCHEMA)
    return (rows.groupBy("item_id", "hour")
            .agg(F.sum("n").alias("n"), F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("mean_rating")))


def start_extract_merge(spark: SparkSession, source_dir: str, schema: StructType, state_dir: str,
                        files_per_batch: int | None = 1, available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Merge arriving student extracts into the current table, one micro-batch at a time.

    Files may arrive in any order.  A replayed micro-batch is recognised by its batch id in
    the merger's commit log and not applied again.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    merger = ExtractMerger(spark, f"{state_dir}/table")
    writer = (reader.parquet(source_dir).writeStream
              .option("checkpointLocation", f"{state_dir}/checkpoint")
              .foreachBatch(merger.apply))
    return _trigger(writer, available_now, interval).start()


def merged_extracts(spark: SparkSession, state_dir: str) -> DataFrame:
    return ExtractMerger(spark, f"{state_dir}/table").current()


def start_message_scoring(spark: SparkSession, source_dir: str, schema: StructType, model_dir: str,
                          out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                          available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Score arriving messages with a saved classifier (loaded once) into a Parquet sink."""
    model = PipelineModel.load(model_dir)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    messages = reader.parquet(source_dir).filter(F.col("text").isNotNull())
    scored = score(model, messages, ["msg_id"]).select("msg_id", "prediction")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _trigger(writer, available_now, interval).start()


def start_file_ingest(spark: SparkSession, source_dir: str, schema: StructType, fmt: str, out_dir: str,
                      checkpoint_dir: str, files_per_batch: int | None = None, available_now: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Append every line of every new file under ``source_dir`` to a Parquet table, once."""
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.load(source_dir).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _trigger(writer, available_now, interval).start()
