"""Turning raw delimited text lines into tables.

Lines are split like Java's ``String.split`` on a literal separator: trailing empty
fields are dropped, leading and inner ones kept, and a line made only of separators has
no fields.  There is no quoting.  Every parser here is a column expression, so parsing
stays inside Spark's generated code and filters on the raw columns still reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import field, is_int32_text, parse_int32, split_fields


def read_lines(spark: SparkSession, path: str, path_column: str | None = "path") -> DataFrame:
    """Read text files as one row per line (``value``), optionally with the source file path."""
    df = spark.read.text(path)
    return df.withColumn(path_column, F.input_file_name()) if path_column else df


def read_landing_date(spark: SparkSession, root: str, dt: str) -> DataFrame:
    """Lines of the ``dt=<dt>`` folders directly under each landing area of ``root``.

    The glob names only that date's folders, so no other date is ever listed or read.
    """
    return read_lines(spark, f"{root.rstrip('/')}/*/dt={dt}/*")


def named_columns(df: DataFrame, names: str, sep: str = ",", trimmed: str = "", value: str = "value",
                  keep: Sequence[str] = ()) -> DataFrame:
    """All-string columns named by a space-separated list; field i fills column i.

    Columns named in ``trimmed`` lose surrounding spaces; missing fields are null and
    extra fields are ignored.
    """
    cols = names.split()
    trim_set = set(trimmed.split())
    fields = split_fields(value, sep)
    out = [F.col(k) for k in keep]
    for i, name in enumerate(cols):
        f = field(fields, i)
        out.append((F.trim(f) if name in trim_set else f).alias(name))
    return df.select(*out)


def variable_width(df: DataFrame, sep: str = ",", expected: int = 3, value: str = "value",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Every field of every line as a list, its length and whether it differs from ``expected``."""
    fields = split_fields(value, sep)
    return df.select(*keep, fields.alias("fields"), F.size(fields).cast("int").alias("n_fields"),
                     (F.size(fields) != expected).alias("ragged"))


def widen(df: DataFrame, width: int, prefix: str = "c", fields: str = "fields") -> DataFrame:
    """Spread a list column over ``width`` columns ``c0, c1, ...``; missing fields are null."""
    return df.select("*", *[field(F.col(fields), i).alias(f"{prefix}{i}") for i in range(width)])


def people_fields(value: str | Column = "value", sep: str = ",") -> dict[str, Column]:
    """Expressions for a people line ``id,name,age``: raw fields, parsed values and validity."""
    fields = split_fields(value, sep)
    id_text, name_text, age_text = (F.trim(field(fields, i)) for i in range(3))
    good = (F.size(fields) >= 3) & is_int32_text(id_text) & is_int32_text(age_text)
    return {
        "fields": fields,
        "id": parse_int32(id_text),
        "name": name_text,
        "age": parse_int32(age_text),
        "good": F.coalesce(good, F.lit(False)),
    }


def parse_people(df: DataFrame, mode: str = "fail", value: str = "value", key: str = "line_id") -> DataFrame:
    """Typed people rows ``key, id, name, age`` from ``id,name,age`` lines.

    ``mode='fail'`` stops the job at the first bad line (too few fields, or an id or age
    that is not a 32-bit integer), naming it in the error; the check runs inside the tasks,
    in a filter, which runs whatever columns are read.  ``mode='null'`` keeps every line, with null where a field is
    missing or does not parse.
    """
    if mode not in ("fail", "null"):
        raise ValueError(f"mode must be 'fail' or 'null', not {mode!r}")
    p = people_fields(value)
    if mode == "null":
        return df.select(key, p["id"].alias("id"), p["name"].alias("name"), p["age"].alias("age"))
    message = F.concat(F.lit("unparsable people line "), F.col(key).cast("string"), F.lit(": "),
                       F.coalesce(F.col(value), F.lit("<null>")))
    good = df.filter(F.when(p["good"], F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return good.select(key, p["id"].alias("id"), p["name"].alias("name"), p["age"].alias("age"))


def split_good_bad(df: DataFrame, good: Column) -> tuple[DataFrame, DataFrame]:
    """The rows meeting ``good`` and the rest (null counts as not good)."""
    flag = F.coalesce(good, F.lit(False))
    return df.filter(flag), df.filter(~flag)
