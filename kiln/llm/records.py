"""Carry a row through an operator without clashing with its column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = "record"


def as_records(df: DataFrame, *replaced: str) -> DataFrame:
    """``df`` as one struct column ``record``, without the columns that the operator will add.

    An operator can then add helper columns of any name beside it; ``record.*`` restores the row.
    """
    return df.drop(*replaced).select(F.struct("*").alias(RECORD))
