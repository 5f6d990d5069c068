"""Where jobs keep what they write: output tables, saved models, stream progress.

Everything lives under one shared folder that every executor can reach.  It is the
session setting ``kiln.shared.dir`` when given, otherwise the cluster's checkpoint
folder (``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``), otherwise a
``kiln-shared`` folder under the session's table warehouse (``spark.sql.warehouse.dir``).  Nothing is ever
deleted: each run of a job writes a fresh folder and then records it as the newest of its name.
Readers in any session go through that record, so a rerun replaces what they see.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_CONF = "kiln.shared.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session; fails loudly when there is none."""
    configured = spark.conf.get(SHARED_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not checkpoint:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or kiln.shared.dir) to a path all executors can reach")
        return f"{warehouse.rstrip('/')}/kiln-shared"
    return checkpoint.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: reuse the cluster's folder or point it at the shared one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_id() -> str:
    """A folder name unique to one run; sorts by start time."""
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000_000))
    return f"{stamp}.{now % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job, under ``<shared>/<parts...>/run=<id>``."""
    return "/".join([shared_dir(spark), *parts, f"run={run_id()}"])


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that stays the same across runs, for stream checkpoints and merge state."""
    return "/".join([shared_dir(spark), *parts])


def record_newest(spark: SparkSession, name: str, path: str, source: str = "") -> None:
    """Make ``path`` what ``newest`` returns for a name and the data it was made from."""
    (spark.range(1).select(F.lit(run_id()).alias("run"), F.lit(source).alias("source"), F.lit(path).alias("path"))
     .write.mode("append").parquet(stable_dir(spark, "newest", name)))


def newest(spark: SparkSession, name: str, source: str = "") -> str | None:
    """The folder recorded last, by any session; None if there is none."""
    try:
        runs = spark.read.schema("run string, source string, path string").parquet(stable_dir(spark, "newest", name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = runs.filter(F.col("source") == source).agg(F.max_by("path", "run")).first()
    return last[0]


def published(spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame:
    """The table that the newest finished run of a job published under ``name``."""
    path = newest(spark, f"tables/{name}")
    if path is None:
        raise LookupError(f"no table {name!r} has been published")
    return spark.read.format(fmt).load(path)


def publish(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet",
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table ``name``, replacing the one of earlier runs, also as a temporary view.

    The returned DataFrame reads the written files, so later steps start from a short
    lineage and a lost executor never forces the job to recompute from the sources.
    """
    spark = df.sparkSession
    target = path or new_run_dir(spark, "tables", name)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    record_newest(spark, f"tables/{name}", target)
    written = spark.read.format(fmt).load(target)
    written.createOrReplaceTempView(name)
    return written


def materialize(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder (survives lost executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def write_step(df: DataFrame, name: str) -> DataFrame:
    """Save an intermediate result as a Parquet table in the shared folder and read it back.

    Steps that use the result more than once then compute it once, and a lost executor costs
    only a re-read.  The table keeps the columns of ``df``; nothing is registered or deleted.
    """
    target = new_run_dir(df.sparkSession, "steps", name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
