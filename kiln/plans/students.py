"""Jobs over daily database extracts of the student table (``student_extracts``).

Extracts come as ``FULL`` snapshots, ``INCREMENT`` rows (inserted or changed, whole row)
and ``DEL`` rows (deleted keys).  Rows are ``(id, age, name, phone, email)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import workspace
from kiln.operators import diff
from kiln.operators.merge import ExtractMerger, version_history
from kiln.tables import read_table

ROW = ["id", "age", "name", "phone", "email"]
OLD_FULL = "2025-03-01"
NEW_FULL = "2025-04-01"


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_extracts")


def full_snapshot(spark: SparkSession, data_dir: str, date: str) -> DataFrame:
    """The ``FULL`` rows of one extract date; both filters reach the Parquet scan."""
    return (extracts(spark, data_dir)
            .filter((F.col("mode") == "FULL") & (F.col("extract_date") == F.lit(date).cast("date")))
            .select(*ROW))


def student_snapshot_diff(spark: SparkSession, data_dir: str, old_date: str = OLD_FULL,
                          new_date: str = NEW_FULL) -> DataFrame:
    """Inserts, deletes and updates (before and after images) between two full snapshots.

    Keys with two different rows on one side go to the ``student_diff_quarantine`` table.
    """
    changes, bad = diff.keyed_diff(full_snapshot(spark, data_dir, old_date), full_snapshot(spark, data_dir, new_date),
                                   ["id", "age"], ["name", "phone", "email"])
    workspace.publish(bad, "student_diff_quarantine")
    return workspace.publish(changes.select("change", *ROW), "student_changes")


def student_snapshot_key_join(spark: SparkSession, data_dir: str, old_date: str = OLD_FULL,
                              new_date: str = NEW_FULL) -> DataFrame:
    """Old and new rows paired on (id, age) with plain equality; repeats multiply."""
    old = full_snapshot(spark, data_dir, old_date).alias("o")
    new = full_snapshot(spark, data_dir, new_date).alias("n")
    joined = old.join(new, (F.col("o.id") == F.col("n.id")) & (F.col("o.age") == F.col("n.age")))
    return joined.select(F.col("o.id").alias("id"), F.col("o.age").alias("age"),
                         F.col("o.name").alias("old_name"), F.col("n.name").alias("new_name"),
                         F.col("o.phone").alias("old_phone"), F.col("n.phone").alias("new_phone"),
                         F.col("o.email").alias("old_email"), F.col("n.email").alias("new_email"))


def student_snapshot_except(spark: SparkSession, data_dir: str, old_date: str = OLD_FULL,
                            new_date: str = NEW_FULL) -> DataFrame:
    """Distinct rows of the new snapshot with no equal row (nulls equal) in the old one."""
    return full_snapshot(spark, data_dir, new_date).subtract(full_snapshot(spark, data_dir, old_date))


def schema_violations(df: DataFrame) -> DataFrame:
    """The declared extract schema's rules, as a ``reason`` column (null when the row passes)."""
    mode = F.col("mode")
    return df.withColumn("reason", F.coalesce(
        F.when(F.col("extract_date").isNull(), F.lit("extract_date is null")),
        F.when(mode.isNull() | ~mode.isin("FULL", "INCREMENT", "DEL"), F.lit("mode is not FULL, INCREMENT or DEL")),
        F.when(F.col("id").isNull(), F.lit("id is null")),
        F.when(F.col("extracted_at").isNull(), F.lit("extracted_at is null")),
        F.when(mode.isin("FULL", "INCREMENT") & F.col("age").isNull(), F.lit("age is null")),
        F.when((mode == "DEL") & (F.col("name").isNotNull() | F.col("phone").isNotNull()
                                  | F.col("email").isNotNull()), F.lit("DEL row carries a payload"))))


def student_rows_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that meet the declared schema; the rest go to ``student_schema_quarantine``."""
    cols = ["extract_date", "mode", "id", "age", "name", "phone", "email", "extracted_at"]
    checked = schema_violations(extracts(spark, data_dir).select(*cols))
    workspace.publish(checked.filter(F.col("reason").isNotNull()), "student_schema_quarantine")
    typed = checked.filter(F.col("reason").isNull()).select(
        F.col("extract_date").cast("date"), "mode", F.col("id").cast("bigint"), F.col("age").cast("int"),
        "name", "phone", "email", F.col("extracted_at").cast("timestamp"))
    return typed


def student_increment_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current student table after applying every pending extract date in order.

    Progress is committed in ``state_dir`` (by default a folder in the shared folder tied to
    this input), so a rerun after a stop resumes after the last committed date.
    """
    merger = ExtractMerger(spark, state_dir or workspace.stable_dir(spark, "merges", "students",
                                                                    workspace_tag(data_dir)))
    merger.apply_pending(extracts(spark, data_dir))
    return merger.current()


def student_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which values every student had from which extract date until which, written as a table."""
    return workspace.publish(version_history(extracts(spark, data_dir)), "student_history")


def workspace_tag(data_dir: str) -> str:
    import hashlib
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


# DuckDB SQL stating each result over views named after the tables.

_SNAPSHOTS_SQL = """
WITH old AS (SELECT id, age, name, phone, email FROM student_extracts
             WHERE mode = 'FULL' AND extract_date = DATE '2025-03-01'),
new AS (SELECT id, age, name, phone, email FROM student_extracts
        WHERE mode = 'FULL' AND extract_date = DATE '2025-04-01')
"""

STUDENT_SNAPSHOT_KEY_JOIN_SQL = _SNAPSHOTS_SQL + """
SELECT o.id, o.age, o.name AS old_name, n.name AS new_name, o.phone AS old_phone, n.phone AS new_phone,
       o.email AS old_email, n.email AS new_email
FROM old o JOIN new n ON o.id = n.id AND o.age = n.age
"""

STUDENT_SNAPSHOT_EXCEPT_SQL = _SNAPSHOTS_SQL + "SELECT * FROM new EXCEPT SELECT * FROM old"

STUDENT_SNAPSHOT_DIFF_SQL = _SNAPSHOTS_SQL + """,
o AS (SELECT DISTINCT * FROM old), n AS (SELECT DISTINCT * FROM new),
bad AS (SELECT id, age FROM o GROUP BY id, age HAVING count(*) > 1
        UNION SELECT id, age FROM n GROUP BY id, age HAVING count(*) > 1),
o2 AS (SELECT * FROM o WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.id IS NOT DISTINCT FROM o.id
                                         AND b.age IS NOT DISTINCT FROM o.age)),
n2 AS (SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.id IS NOT DISTINCT FROM n.id
                                         AND b.age IS NOT DISTINCT FROM n.age))
SELECT 'insert' AS change, n2.* FROM n2 WHERE NOT EXISTS (
  SELECT 1 FROM o2 WHERE o2.id IS NOT DISTINCT FROM n2.id AND o2.age IS NOT DISTINCT FROM n2.age)
UNION ALL
SELECT 'delete', o2.* FROM o2 WHERE NOT EXISTS (
  SELECT 1 FROM n2 WHERE o2.id IS NOT DISTINCT FROM n2.id AND o2.age IS NOT DISTINCT FROM n2.age)
UNION ALL
SELECT 'update_before', o2.* FROM o2 JOIN n2 ON o2.id IS NOT DISTINCT FROM n2.id AND o2.age IS NOT DISTINCT FROM n2.age
WHERE o2.name IS DISTINCT FROM n2.name OR o2.phone IS DISTINCT FROM n2.phone OR o2.email IS DISTINCT FROM n2.email
UNION ALL
SELECT 'update_after', n2.* FROM o2 JOIN n2 ON o2.id IS NOT DISTINCT FROM n2.id AND o2.age IS NOT DISTINCT FROM n2.age
WHERE o2.name IS DISTINCT FROM n2.name OR o2.phone IS DISTINCT FROM n2.phone OR o2.email IS DISTINCT FROM n2.email
"""

STUDENT_ROWS_TO_SCHEMA_SQL = """
SELECT extract_date, mode, id, age, name, phone, email, extracted_at FROM student_extracts
WHERE extract_date IS NOT NULL AND mode IN ('FULL', 'INCREMENT', 'DEL') AND id IS NOT NULL
  AND extracted_at IS NOT NULL
  AND NOT (mode IN ('FULL', 'INCREMENT') AND age IS NULL)
  AND NOT (mode = 'DEL' AND (name IS NOT NULL OR phone IS NOT NULL OR email IS NOT NULL))
"""

STUDENT_INCREMENT_MERGE_SQL = """
WITH reset AS (SELECT max(extract_date) AS d FROM student_extracts WHERE mode = 'FULL'),
ev AS (SELECT e.* FROM student_extracts e, reset
       WHERE e.id IS NOT NULL AND (reset.d IS NULL OR e.extract_date >= reset.d)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC, extracted_at DESC NULLS LAST,
                               (mode = 'DEL') DESC, age DESC NULLS LAST, name DESC NULLS LAST,
                               phone DESC NULLS LAST, email DESC NULLS LAST) AS rk
  FROM ev)
SELECT id, age, name, phone, email, extract_date AS set_on FROM ranked WHERE rk = 1 AND mode <> 'DEL'
"""

STUDENT_VERSION_HISTORY_SQL = """
WITH days AS (SELECT extract_date AS d, bool_or(mode = 'FULL') AS is_full FROM student_extracts GROUP BY 1),
calendar AS (SELECT d, row_number() OVER (ORDER BY d) AS nr, max(CASE WHEN is_full THEN d END) OVER (ORDER BY d) AS reset FROM days),
state AS (
  SELECT c.nr, c.d, e.*, row_number() OVER (
    PARTITION BY c.d, e.id ORDER BY extract_date DESC, extracted_at DESC NULLS LAST, (mode = 'DEL') DESC, age DESC NULLS LAST,
                                    name DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST) AS rk
  FROM calendar c JOIN student_extracts e ON e.extract_date <= c.d AND (c.reset IS NULL OR e.extract_date >= c.reset)),
present AS (SELECT *, nr - row_number() OVER (PARTITION BY id, age, name, phone, email ORDER BY nr) AS run
            FROM state WHERE rk = 1 AND mode <> 'DEL' AND id IS NOT NULL)
SELECT id, age, name, phone, email, min(d) AS valid_from, (SELECT d FROM calendar WHERE nr = max(p.nr) + 1) AS valid_to
FROM present p GROUP BY id, age, name, phone, email, run
"""
