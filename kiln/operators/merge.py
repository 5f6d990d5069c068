"""Keeping a current table from full, increment and delete extracts.

Rules, for a table keyed by ``id``:

* extract dates apply in ascending order; a ``FULL`` date replaces the whole table;
* within a date, rows apply in ascending ``extracted_at``; ``INCREMENT`` upserts the whole
  row and ``DEL`` removes the id;
* rows of one id at the same date and ``extracted_at`` are settled by the greatest
  ``(age, name, phone, email)`` (nulls lowest), and a ``DEL`` among them wins over all.

Events are applied by one aggregation: everything older than the last ``FULL`` date is
dropped, and each id keeps its greatest ``(date, extracted_at, is_delete, age, name, phone,
email)``.  The result does not depend on the order in which events arrive, as long as
deleted ids stay as tombstones and the last ``FULL`` date is remembered (both are).
``max`` of a struct is mergeable, so Spark combines partial results before the shuffle by id.

A batch writes only its own winners, as a fresh run folder, and then appends one commit
record (JSON) with the list of runs that make up the table.  After ``runs_before_merge``
batches the next one folds all runs into one.  A reader or a restarted job takes the newest
commit, so a crash between the two writes leaves an unreferenced folder and nothing is
applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from kiln.workspace import run_id

STATE_SCHEMA = StructType([
    StructField("id", LongType()), StructField("age", IntegerType()), StructField("name", StringType()),
    StructField("phone", StringType()), StructField("email", StringType()), StructField("set_on", DateType()),
    StructField("set_at", TimestampType()), StructField("deleted", BooleanType())])
COMMIT_SCHEMA = StructType([
    StructField("version", LongType()), StructField("batch_id", LongType()), StructField("through_date", DateType()),
    StructField("full_date", DateType()), StructField("runs", ArrayType(StringType()))])
PAYLOAD = ["age", "name", "phone", "email"]


def events_as_state_rows(events: DataFrame) -> DataFrame:
    """Extract rows in the shape of state rows."""
    return events.filter(F.col("id").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"), F.col("age").cast("int").alias("age"), "name", "phone", "email",
        F.col("extract_date").cast("date").alias("set_on"), F.col("extracted_at").cast("timestamp").alias("set_at"),
        (F.col("mode") == "DEL").alias("deleted"))


def winners(rows: DataFrame, full_date: dt.date | None) -> DataFrame:
    """The state row of every id, from state rows on or after the last ``FULL`` date."""
    kept = rows if full_date is None else rows.filter(F.col("set_on") >= F.lit(full_date))
    winner = F.max(F.struct("set_on", "set_at", "deleted", *PAYLOAD)).alias("_w")
    return kept.groupBy("id").agg(winner).select(
        "id", *[F.col(f"_w.{c}").alias(c) for c in STATE_SCHEMA.fieldNames()[1:]])


def version_history(events: DataFrame) -> DataFrame:
    """Every value that an id had, with the dates from which and until which it held.

    Returns ``id, age, name, phone, email, valid_from, valid_to``: one row per longest run of extract dates
    with the same value; ``valid_to`` is the first extract date after the run, null if it lasts.  Work
    follows the changes: an id has no row for a date on which nothing happened to it.
    """
    last = F.max(F.struct("set_at", "deleted", F.struct(*PAYLOAD).alias("value"))).alias("last")
    changes = events_as_state_rows(events).groupBy("id", "set_on").agg(last)
    # One row per extract date, so this window stays small: a FULL date ends whatever came before it.
    later = Window.orderBy("set_on").rowsBetween(1, Window.unboundedFollowing)
    resets = (events.groupBy(F.col("extract_date").cast("date").alias("set_on")).agg(F.max(F.col("mode") == "FULL").alias("full"))
              .select("set_on", F.min(F.when(F.col("full"), F.col("set_on"))).over(later).alias("reset")))
    by_date = Window.partitionBy("id").orderBy("set_on")
    spans = (changes.join(resets, "set_on")
             .withColumn("until", F.least("reset", F.lead("set_on").over(by_date)))
             .filter(~F.col("last.deleted")).select("id", "set_on", "until", "last.value"))
    goes_on = (F.lag("until").over(by_date) == F.col("set_on")) & F.lag("value").over(by_date).eqNullSafe(F.col("value"))
    runs = spans.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_date))
    return (runs.groupBy("id", "run", "value").agg(F.min("set_on").alias("valid_from"), F.max_by("until", "set_on").alias("valid_to"))
            .select("id", "value.*", "valid_from", "valid_to"))


class ExtractMerger:
    """A current table kept in ``root`` (run folders plus a commit log)."""

    def __init__(self, spark: SparkSession, root: str, runs_before_merge: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs_before_merge = runs_before_merge

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/log")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def last_commit(self) -> Row | None:
        commits = self._commits()
        return None if commits is None else commits.orderBy(F.desc("version")).first()

    def committed_batch(self, batch_id: int) -> bool:
        commits = self._commits()
        return commits is not None and not commits.filter(F.col("batch_id") == batch_id).isEmpty()

    def _rows(self, last: Row | None) -> DataFrame:
        if last is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(*last["runs"])

    def current(self) -> DataFrame:
        """Present rows with the date of the event that set them."""
        last = self.last_commit()
        state = winners(self._rows(last), last and last["full_date"])
        return state.filter(~F.col("deleted")).select("id", *PAYLOAD, "set_on")

    def apply(self, events: DataFrame, batch_id: int | None = None) -> None:
        """Apply a batch of events, of any dates, and commit it.

        A batch whose ``batch_id`` is committed already is a replay and changes nothing.
        """
        if batch_id is not None and self.committed_batch(batch_id):
            return
        date = F.col("extract_date").cast("date")
        dates = events.agg(F.max(date).alias("through"), F.max(F.when(F.col("mode") == "FULL", date)).alias("full")).first()
        if dates["through"] is None:
            return
        last = self.last_commit()
        through = max(filter(None, [dates["through"], last and last["through_date"]]))
        full = max(filter(None, [dates["full"], last and last["full_date"]]), default=None)
        rows, runs = events_as_state_rows(events), list(last["runs"]) if last else []
        if len(runs) >= self.runs_before_merge:
            rows, runs = rows.unionByName(self._rows(last)), []
        path = f"{self.root}/state/run={run_id()}"
        winners(rows, full).write.parquet(path)
        self._commit((last["version"] + 1 if last else 0, batch_id, through, full, [*runs, path]))

    def _commit(self, record: tuple) -> None:
        commit = self.spark.createDataFrame([record], COMMIT_SCHEMA)
        commit.coalesce(1).write.json(f"{self.root}/log/commit={run_id()}")

    def apply_pending(self, extracts: DataFrame) -> None:
        """Apply every extract date after the last committed one (all pending dates at once)."""
        last = self.last_commit()
        self.apply(extracts if last is None else extracts.filter(
            F.col("extract_date").cast("date") > F.lit(last["through_date"])))
