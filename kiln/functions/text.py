"""Column expressions for splitting, cleaning and scanning text.

All of them are built from Spark's own SQL functions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor tags whose first attribute is a lower-case, double-quoted href.
LINK_PATTERN = r'<a\s*href="([^"]*)"'
# Maximal runs of ASCII digits.
DIGIT_RUN_PATTERN = r"([0-9]+)"
# A base-10 integer: optional minus sign, ASCII digits only.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(sep: str) -> str:
    return "\\Q" + sep + "\\E" if "\\E" not in sep else re.escape(sep)


def split_fields(c: str | Column, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    Leading and inner empty fields are kept.  An empty string, or one made only of
    separators, gives an empty array (no fields at all).
    """
    stripped = F.regexp_replace(_col(c), "(?:" + _quoted(sep) + ")+\\z", "")
    empty = F.array().cast("array<string>")
    return F.when(stripped.isNull(), F.lit(None).cast("array<string>")) \
        .when(stripped == "", empty) \
        .otherwise(F.split(stripped, _quoted(sep), -1))


def field(arr: Column, index: int) -> Column:
    """The field at 0-based ``index``, or null when the array is shorter."""
    return F.get(arr, index)


def nonempty_tokens(c: str | Column, sep: str = " ") -> Column:
    """The tokens of a literal split with empty ones removed."""
    return F.array_remove(F.split(_col(c), _quoted(sep), -1), "")


def nonempty_tokens_joined(c: str | Column, sep: str = " ", joiner: str = ",") -> Column:
    """Non-empty tokens joined by ``joiner``; a line without tokens gives ''."""
    return F.array_join(nonempty_tokens(c, sep), joiner)


def substring_before(c: str | Column, delimiter: str) -> Column:
    """The text before the first ``delimiter``, or all of it when there is none."""
    return F.substring_index(_col(c), delimiter, 1)


def is_int32_text(c: str | Column) -> Column:
    """True when the text is a base-10 integer (optional '-') that fits in 32 bits."""
    text = _col(c)
    return F.coalesce(text.rlike(INTEGER_TEXT_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False))


def parse_int32(c: str | Column) -> Column:
    """The 32-bit integer the text spells, or null when it spells none."""
    text = _col(c)
    return F.when(is_int32_text(text), text.try_cast("int"))


def digit_runs(c: str | Column) -> Column:
    """Every maximal run of ASCII digits as a bigint, null for runs too long for 64 bits."""
    runs = F.regexp_extract_all(_col(c), F.lit(DIGIT_RUN_PATTERN), 1)
    return F.transform(runs, lambda r: r.try_cast("bigint"))


def anchor_hrefs(c: str | Column) -> Column:
    """Every href of an anchor whose first attribute is a lower-case double-quoted href."""
    return F.regexp_extract_all(_col(c), F.lit(LINK_PATTERN), 1)


def char_length_bucket(c: str | Column, buckets: int) -> Column:
    """Length in Unicode code points, modulo ``buckets``."""
    return F.pmod(F.length(_col(c)), F.lit(buckets)).cast("int")


def null_to_empty(c: str | Column) -> Column:
    """The value as text, with null turned into ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))
