"""Column expressions for web addresses: parsing, and resolving references by RFC 3986, section 5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parts of a reference as RFC 3986, appendix B, takes them apart; a missing part differs from an empty one.
SCHEME = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?"
AUTHORITY = SCHEME + r"(?://([^/?#]*))?"
PATH = SCHEME + r"(?://[^/?#]*)?([^?#]*)"
QUERY = r"(?s)^[^?#]*\?([^#]*)"


def _part(url: Column, pattern: str, group: int, present: str) -> Column:
    return F.when(url.rlike(present), F.regexp_extract(url, pattern, group))


def url_parts(url: Column) -> Column:
    """A struct of ``scheme, authority, path, query``; parts that the text lacks are null, the path is never null."""
    return F.struct(
        _part(url, SCHEME, 1, r"^[A-Za-z][A-Za-z0-9+.-]*:").alias("scheme"),
        _part(url, AUTHORITY, 2, SCHEME + "//").alias("authority"),
        F.regexp_extract(url, PATH, 2).alias("path"),
        _part(url, QUERY, 1, r"(?s)^[^?#]*\?").alias("query"))


def without_dot_segments(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments carried out, as section 5.2.4 does."""
    rooted = path.startswith("/")
    segments = F.split(F.when(rooted, F.substring(path, 2, 2 ** 31 - 1)).otherwise(path), "/", -1)
    nothing = F.array().cast("array<string>")
    kept = F.aggregate(segments, nothing, lambda done, segment: F.when(segment == ".", done).when(
        segment == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.array_append(done, segment)))
    folder = F.element_at(segments, -1).isin(".", "..")
    return F.concat(F.when(rooted, "/").otherwise(""),
                    F.array_join(F.when(folder, F.array_append(kept, F.lit(""))).otherwise(kept), "/"))


def resolve(reference: Column, base: Column) -> Column:
    """The address that ``reference`` means on the page ``base``, without its fragment.

    Scheme and host are lower-cased; nothing else is changed.
    """
    def joined(both: Column) -> Column:
        r, b = both["r"], both["b"]
        own = r["scheme"].isNotNull() | r["authority"].isNotNull()
        merged = F.when(b["authority"].isNotNull() & (b["path"] == ""), F.concat(F.lit("/"), r["path"])).otherwise(
            F.concat(F.regexp_extract(b["path"], "(?s)^(.*/)?", 0), r["path"]))
        path = (F.when(own | r["path"].startswith("/"), without_dot_segments(r["path"]))
                .when(r["path"] == "", b["path"]).otherwise(without_dot_segments(merged)))
        query = F.when(own | (r["path"] != "") | r["query"].isNotNull(), r["query"]).otherwise(b["query"])
        authority = F.when(own, r["authority"]).otherwise(b["authority"])
        user = F.regexp_extract(authority, "(?s)^(.*@)?", 0)
        host = F.concat(user, F.lower(F.substring(authority, F.length(user) + 1, F.length(authority))))
        return F.concat(F.lower(F.coalesce(r["scheme"], b["scheme"])), F.lit(":"),
                        F.coalesce(F.concat(F.lit("//"), host), F.lit("")), path,
                        F.coalesce(F.concat(F.lit("?"), query), F.lit("")))
    both = F.struct(url_parts(reference).alias("r"), url_parts(base).alias("b"))
    return F.get(F.transform(F.array(both), joined), F.lit(0))
