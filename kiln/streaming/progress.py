"""Exactly-once writes from ``foreachBatch``: one folder per micro-batch plus a commit log.

Spark may replay a micro-batch after a failure, with the same batch id.  ``BatchLog``
writes each batch's rows to a fresh folder and then appends a commit record naming the
batch id and the run; a replayed batch whose id is already committed is skipped, and
readers only ever see committed folders.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kiln.workspace import run_id

COMMIT_SCHEMA = StructType([StructField("batch_id", LongType()), StructField("run", StringType())])


class BatchLog:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        commits = self.commits(spark)
        return commits is not None and commits.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if self.is_committed(spark, batch_id):
            return
        run = run_id()
        df.write.parquet(f"{self.root}/batches/batch_id={batch_id}/run={run}")
        spark.createDataFrame([(batch_id, run)], COMMIT_SCHEMA).coalesce(1) \
            .write.json(f"{self.root}/commits/commit={run}")

    def committed_rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All rows of committed batches, with their ``batch_id``, read in one scan."""
        found = StructType([*schema.fields, *COMMIT_SCHEMA.fields])
        commits = self.commits(spark)
        if commits is None:
            return spark.createDataFrame([], found).drop("run")
        first = commits.groupBy("batch_id").agg(F.min("run").alias("run"))
        rows = spark.read.schema(found).parquet(f"{self.root}/batches")
        return rows.join(first, ["batch_id", "run"], "left_semi").drop("run")
