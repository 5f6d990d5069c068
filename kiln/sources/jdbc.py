"""JDBC tables: whole-table reads, pushed-down queries, parallel range reads and overwrites.

Connection settings (URL, user, password, driver class) are always supplied by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def read_table(spark: SparkSession, source: JdbcTable) -> DataFrame:
    """The whole table, as the database returns it."""
    return spark.read.jdbc(source.url, source.table, properties=source.properties)


def read_query(spark: SparkSession, source: JdbcTable, query: str) -> DataFrame:
    """Have the database evaluate ``query`` and read only its result."""
    return (spark.read.format("jdbc").option("url", source.url).option("query", query)
            .options(**source.properties).load())


def range_predicates(column: str, low: int, high: int, ranges: int) -> list[str]:
    """Disjoint ``WHERE`` clauses that together cover every row exactly once.

    The first range is open below and the last open above, and null keys get their own
    clause, so rows outside ``[low, high]`` (or inserted after the bounds were read) are
    neither lost nor repeated.
    """
    if ranges < 1:
        raise ValueError("ranges must be positive")
    if high < low:
        low, high = high, low
    span = high - low + 1
    cuts = [low + (span * i) // ranges for i in range(1, ranges)]
    cuts = sorted(set(c for c in cuts if low < c <= high))
    clauses = []
    lower = None
    for cut in cuts:
        clauses.append(f"{column} < {cut}" if lower is None else f"{column} >= {lower} AND {column} < {cut}")
        lower = cut
    clauses.append(f"{column} IS NOT NULL" if lower is None else f"{column} >= {lower}")
    clauses.append(f"{column} IS NULL")
    return clauses


def read_ranges(spark: SparkSession, source: JdbcTable, column: str, ranges: int = 8) -> DataFrame:
    """Read the table in parallel, one task per disjoint key range.

    The key bounds come from one small ``min``/``max`` query the database answers.
    """
    bounds = read_query(spark, source, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source.table}").first()
    if bounds is None or bounds[0] is None:
        return read_table(spark, source)
    predicates = range_predicates(column, int(bounds[0]), int(bounds[1]), ranges)
    return spark.read.jdbc(source.url, source.table, predicates=predicates, properties=source.properties)


def overwrite_table(df: DataFrame, target: JdbcTable, column_types: str | None = None) -> None:
    """Replace the table's rows with ``df`` (the table is truncated, not dropped, when it exists)."""
    writer = df.write.mode("overwrite").option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(target.url, target.table, properties=target.properties)
