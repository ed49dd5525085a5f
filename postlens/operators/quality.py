"""Data-quality reports: counters that disagree with their lists, unparseable
publish times, body lengths and author identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import coerce_int, count_non_null, null_if_empty, parse_publish_time
from postlens.functions.columns import DUCKDB_COMMENT_COUNT, DUCKDB_PUBLISH_TS


def like_count_mismatch(df: DataFrame) -> DataFrame:
    """Posts whose non-NULL ``like_count`` differs from the number of listed likers."""
    n = count_non_null("liker_ids")
    return df.select("blog_id", "post_id", "like_count", n.alias("n_likers")).where(
        F.col("like_count").isNotNull() & (F.col("like_count") != F.col("n_likers"))
    )


def comment_count_mismatch(df: DataFrame) -> DataFrame:
    """Posts whose comment counter is unusable or differs from the commenters listed."""
    return df.select(
        "blog_id",
        "post_id",
        F.col("comment_count").alias("raw_count"),
        coerce_int("comment_count").alias("comment_count"),
        count_non_null("commenter_ids").alias("n_commenters"),
    ).where(F.col("comment_count").isNull() | (F.col("comment_count") != F.col("n_commenters")))


def invalid_publish_dates(df: DataFrame) -> DataFrame:
    """Posts whose ``date_gmt`` does not parse, with the raw text."""
    return df.where(parse_publish_time("date_gmt").isNull()).select("blog_id", "post_id", "date_gmt")


def content_length_by_lang(df: DataFrame) -> DataFrame:
    """Body length in code points per language (``''`` counts as NULL)."""
    length = F.length("content")
    return df.groupBy(null_if_empty("lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(length > 0, True)).alias("with_content"),
        F.avg(length).cast("double").alias("mean_chars"),
        F.max(length).cast("int").alias("max_chars"),
    )


def multi_blog_authors(df: DataFrame) -> DataFrame:
    """Authors with posts in at least two blogs: ``blogs`` and ``posts``."""
    return (
        df.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.countDistinct("blog_id").alias("blogs"), F.count(F.lit(1)).alias("posts"))
        .where(F.col("blogs") >= 2)
    )


def author_name_variants(df: DataFrame) -> DataFrame:
    """Authors shown under two or more distinct display names (exact text).

    Distinct (author, name) pairs are found first, so each author's list holds
    only its distinct names, sorted by code point.
    """
    pairs = df.where(F.col("author_id").isNotNull() & F.col("author").isNotNull()).select("author_id", "author").distinct()
    names = pairs.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("names"), F.array_sort(F.collect_list("author")).alias("name_list")
    )
    return names.where(F.col("names") >= 2)


# Reference SQL (DuckDB, over the raw ``posts`` table) for the quality reports.
_N_NON_NULL = "(CASE WHEN {0} IS NULL THEN 0 ELSE len(list_filter({0}, lambda x: x IS NOT NULL)) END)::INTEGER"

LIKE_COUNT_MISMATCH_SQL = (
    f"SELECT blog_id, post_id, like_count, n_likers FROM (SELECT *, {_N_NON_NULL.format('liker_ids')} AS n_likers "
    "FROM posts) WHERE like_count IS NOT NULL AND like_count <> n_likers"
)

COMMENT_COUNT_MISMATCH_SQL = (
    f"SELECT blog_id, post_id, comment_count AS raw_count, cc AS comment_count, n_commenters FROM "
    f"(SELECT *, {DUCKDB_COMMENT_COUNT} AS cc, {_N_NON_NULL.format('commenter_ids')} AS n_commenters FROM posts) "
    "WHERE cc IS NULL OR cc <> n_commenters"
)

INVALID_PUBLISH_DATES_SQL = f"SELECT blog_id, post_id, date_gmt FROM posts WHERE ({DUCKDB_PUBLISH_TS}) IS NULL"

CONTENT_LENGTH_BY_LANG_SQL = (
    "SELECT CASE WHEN lang <> '' THEN lang END AS lang, count(*) AS posts, "
    "count(*) FILTER (WHERE length(content) > 0) AS with_content, avg(length(content))::DOUBLE AS mean_chars, "
    "max(length(content))::INTEGER AS max_chars FROM posts GROUP BY 1"
)

MULTI_BLOG_AUTHORS_SQL = (
    "SELECT author_id, count(DISTINCT blog_id) AS blogs, count(*) AS posts FROM posts "
    "WHERE author_id IS NOT NULL GROUP BY author_id HAVING count(DISTINCT blog_id) >= 2"
)

AUTHOR_NAME_VARIANTS_SQL = (
    "SELECT author_id, count(DISTINCT author) AS names, list_sort(list(DISTINCT author)) AS name_list FROM posts "
    "WHERE author_id IS NOT NULL AND author IS NOT NULL GROUP BY author_id HAVING count(DISTINCT author) >= 2"
)
