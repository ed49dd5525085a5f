"""Scalar column expressions for cleaning posts.

Each function takes and returns a ``Column`` built only from Spark built-ins, so
the work stays in the JVM inside whole-stage code generation, and every result
is the same whatever the session's ANSI or time-zone settings are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted publish-time forms: "yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss" and a
# bare "yyyy-MM-dd" (read as midnight). Anything else is not a publish time.
PUBLISH_TIME_FORM = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"

# A counter is an optionally signed run of decimal digits once white space and a
# trailing fraction (".", ".0", ".25") are removed.
INTEGER_FORM = r"^[+-]?\d+\z"
TRAILING_FRACTION = r"\.\d*\z"

# Leading and trailing white space. Patterns end in \z, not $, because in Java
# regular expressions $ also matches before a final line terminator.
EDGE_SPACE = r"^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def parse_publish_time(c: Column | str) -> Column:
    """Parse a user-set publish time into ``TIMESTAMP_NTZ``.

    The text is trimmed and must have one of the accepted forms with real calendar
    values; impossible dates such as ``2012-02-30`` or ``0000-00-00`` give NULL.
    The value is read as wall-clock time, so no session time zone can shift it
    (a time inside a daylight-saving gap is kept as written).
    """
    text = strip_space(c)
    return F.when(text.rlike(PUBLISH_TIME_FORM), text.try_cast("timestamp_ntz"))


def coerce_int(c: Column | str) -> Column:
    """Read a textual counter as ``INT``.

    White space is trimmed and one trailing fraction dropped, so ``' 7 '`` gives 7
    and ``'1.9'`` gives 1. Other text (``''``, ``'n/a'``, ``'1e2'``, ``'-'``) and
    values outside the INT range give NULL.
    """
    text = F.regexp_replace(strip_space(c), TRAILING_FRACTION, "")
    return F.when(text.rlike(INTEGER_FORM), text.try_cast("int"))


def join_ids(c: Column | str) -> Column:
    """Join an id array into ``'1,2,3'``.

    NULL elements are skipped and repeats kept; an empty array (or one holding
    only NULLs) gives ``''`` and a NULL array gives NULL.
    """
    return F.array_join(_col(c).cast("array<string>"), ",")


def count_non_null(c: Column | str) -> Column:
    """Number of non-NULL elements of an array; 0 for a NULL array."""
    arr = _col(c)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(F.array_compact(arr)))


def null_if_empty(c: Column | str) -> Column:
    """Treat an empty string as NULL (used for ``lang``)."""
    v = _col(c)
    return F.when(v != "", v)


def first_of_month(ts: Column | str) -> Column:
    """First calendar day of the month of a timestamp, as ``DATE``."""
    return F.trunc(_col(ts).cast("date"), "month")


def sample_hash(seed: int, *keys: Column | str) -> Column:
    """Lowercase hex md5 of ``'<seed>:<key1>:<key2>...'`` with keys in decimal.

    NULL keys are printed as ``null``. Ordering rows by this hash gives a sample
    that does not depend on partitioning.
    """
    parts = [F.coalesce(_col(k).cast("string"), F.lit("null")) for k in keys]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))


# The same rules written for DuckDB, used by the reference SQL that checks the
# reports against an independent engine. WS is the white space stripped by
# ``strip_space``.
DUCKDB_WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

DUCKDB_PUBLISH_TS = (
    f"CASE WHEN regexp_full_match(trim(date_gmt, {DUCKDB_WS}), "
    r"'\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') "
    f"THEN try_cast(replace(trim(date_gmt, {DUCKDB_WS}), 'T', ' ') AS TIMESTAMP) END"
)

DUCKDB_COMMENT_COUNT = (
    f"CASE WHEN regexp_full_match(regexp_replace(trim(comment_count, {DUCKDB_WS}), '\\.\\d*$', ''), '[+-]?\\d+') "
    f"THEN try_cast(regexp_replace(trim(comment_count, {DUCKDB_WS}), '\\.\\d*$', '') AS INTEGER) END"
)

# Cleaned posts in DuckDB: ts, date, year and the coerced counter, lang '' as NULL
# in ``lang_n``.
DUCKDB_CLEAN_POSTS = (
    "SELECT *, CAST(ts AS DATE) AS d, CAST(year(ts) AS INTEGER) AS yr, "
    "CASE WHEN lang <> '' THEN lang END AS lang_n FROM ("
    f"SELECT *, {DUCKDB_PUBLISH_TS} AS ts, {DUCKDB_COMMENT_COUNT} AS cc FROM posts)"
)

# One row per like in DuckDB: the post's key, author and the liker id.
DUCKDB_LIKES = (
    "SELECT blog_id, post_id, author_id, lang, date_gmt, liker_id FROM "
    "(SELECT *, unnest(liker_ids) AS liker_id FROM posts WHERE liker_ids IS NOT NULL) WHERE liker_id IS NOT NULL"
)
