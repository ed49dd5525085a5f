"""Preparing raw posts: counter coercion, publish-time parsing and flattening.

Each step touches only the columns it needs, so it also works on frames that
carry just a few of the post fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import coerce_int, join_ids, parse_publish_time
from postlens.functions.columns import DUCKDB_CLEAN_POSTS
from postlens.operators.keys import assert_unique_keys
from postlens.sources.schema import KEY_COLUMNS

# Column order of cleaned posts.
CLEAN_COLUMNS = [
    "blog_id",
    "post_id",
    "lang",
    "url",
    "date_gmt",
    "ts_gmt",
    "year",
    "title",
    "content",
    "author",
    "author_login",
    "author_id",
    "liker_ids",
    "like_count",
    "commenter_ids",
    "comment_count",
]


def coerce_comment_count(df: DataFrame, column: str = "comment_count") -> DataFrame:
    """Replace the textual comment counter with an ``INT`` (NULL for unusable text)."""
    return df.withColumn(column, coerce_int(column))


def with_publish_time(df: DataFrame, column: str = "date_gmt") -> DataFrame:
    """Parse ``date_gmt`` once into ``ts_gmt`` (wall-clock timestamp), ``date_gmt``
    (its calendar date) and ``year``. Unparseable text gives NULL in all three.
    """
    ts = parse_publish_time(column)
    return (
        df.withColumn("ts_gmt", ts)
        .withColumn(column, F.col("ts_gmt").cast("date"))
        .withColumn("year", F.year("ts_gmt"))
    )


def clean_posts(df: DataFrame, check_keys: bool = True) -> DataFrame:
    """The cleaned rows every analysis starts from.

    ``comment_count`` becomes ``INT`` and ``date_gmt`` is parsed into ``date_gmt``
    (DATE), ``ts_gmt`` and ``year``; arrays and ``lang`` are kept as they are.
    With ``check_keys`` the key uniqueness is asserted first (one job over the
    key columns), raising ``DuplicateKeyError`` on a repeat.
    """
    if check_keys and all(k in df.columns for k in KEY_COLUMNS):
        assert_unique_keys(df)
    out = df
    if "comment_count" in df.columns:
        out = coerce_comment_count(out)
    if "date_gmt" in df.columns:
        out = with_publish_time(out)
    ordered = [c for c in CLEAN_COLUMNS if c in out.columns]
    return out.select(*ordered, *[c for c in out.columns if c not in ordered])


def flatten_id_lists(df: DataFrame, columns: tuple[str, ...] = ("liker_ids", "commenter_ids")) -> DataFrame:
    """Replace id arrays with comma-joined strings (NULL elements skipped)."""
    out = df
    for c in columns:
        if c in df.columns:
            out = out.withColumn(c, join_ids(c))
    return out


# Reference SQL (DuckDB, over the raw ``posts`` table) for the preparation reports.
_CLEAN = f"WITH c AS ({DUCKDB_CLEAN_POSTS})"

COERCE_COMMENT_COUNT_SQL = f"{_CLEAN} SELECT blog_id, post_id, cc AS comment_count FROM c"

PARSE_PUBLISH_TIME_SQL = f"{_CLEAN} SELECT blog_id, post_id, ts AS ts_gmt, d AS date_gmt, yr AS year FROM c"

FLATTEN_ID_LISTS_SQL = (
    "SELECT blog_id, post_id, array_to_string(list_filter(liker_ids, lambda x: x IS NOT NULL), ',') AS liker_ids, "
    "array_to_string(list_filter(commenter_ids, lambda x: x IS NOT NULL), ',') AS commenter_ids FROM posts"
)

CLEAN_POSTS_SQL = (
    f"{_CLEAN} SELECT blog_id, post_id, lang, url, d AS date_gmt, ts AS ts_gmt, yr AS year, title, content, "
    "author, author_login, author_id, liker_ids, like_count, commenter_ids, cc AS comment_count FROM c"
)
