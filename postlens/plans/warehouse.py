"""Queries over the loaded partitioned table.

``date_gmt`` alone prunes no folders, so the period filter also bounds ``year``
(derived from the dates); on the table, Spark then reads only the matching
``year=`` (and ``lang=``) folders, and the date predicate is pushed into the
Parquet scan where row-group statistics skip data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.columns import DUCKDB_CLEAN_POSTS

# The table's sample queries, with the period bounds as parameters. Each names
# the table through IDENTIFIER(:table).
POSTS_PER_LANGUAGE_IN_PERIOD = (
    "SELECT count(*) AS posts, lang FROM IDENTIFIER(:table) "
    "WHERE year BETWEEN year(:lo) AND year(:hi) AND date_gmt BETWEEN :lo AND :hi "
    "GROUP BY lang"
)
COMMENTS_FOR_LANGUAGE_IN_PERIOD = (
    "SELECT sum(comment_count) AS comments FROM IDENTIFIER(:table) "
    "WHERE lang = :lang AND year BETWEEN year(:lo) AND year(:hi) AND date_gmt BETWEEN :lo AND :hi"
)
LIKE_COMMENT_RATIO = "SELECT try_divide(sum(like_count), sum(comment_count)) AS ratio FROM IDENTIFIER(:table)"


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def in_period(df: DataFrame, lo: dt.date | str, hi: dt.date | str, langs: Iterable[str] | None = None) -> DataFrame:
    """Rows whose ``date_gmt`` lies in ``[lo, hi]`` (whole days), optionally with
    ``lang`` exactly one of ``langs``. Adds the matching ``year`` bounds so a
    partitioned table is pruned to those years."""
    lo, hi = _as_date(lo), _as_date(hi)
    cond = F.col("year").between(lo.year, hi.year) & F.col("date_gmt").between(F.lit(lo), F.lit(hi))
    if langs is not None:
        cond = cond & F.col("lang").isin(list(langs))
    return df.where(cond)


def posts_in_period(df: DataFrame, lo, hi, langs: Iterable[str] | None = None) -> DataFrame:
    """Key, language and date of the posts in a period (see ``in_period``)."""
    return in_period(df, lo, hi, langs).select("blog_id", "post_id", "lang", "date_gmt")


def posts_per_language(df: DataFrame, lo, hi) -> DataFrame:
    """``posts`` per ``lang`` published in ``[lo, hi]``."""
    return in_period(df, lo, hi).groupBy("lang").agg(F.count(F.lit(1)).alias("posts")).select("posts", "lang")


def comments_in_period(df: DataFrame, lo, hi, langs: Iterable[str]) -> DataFrame:
    """One row: sum of ``comment_count`` over the period and languages (NULL if none)."""
    return in_period(df, lo, hi, langs).agg(F.sum("comment_count").cast("bigint").alias("comments"))


def like_comment_ratio(df: DataFrame) -> DataFrame:
    """One row: ``sum(like_count) / sum(comment_count)``; NULL instead of an error
    or infinity when the comment sum is 0 or NULL."""
    return df.agg(F.try_divide(F.sum("like_count"), F.sum("comment_count")).cast("double").alias("ratio"))


def run_sql(spark: SparkSession, statements: Iterable[str], args: Mapping[str, object] | None = None) -> dict[str, DataFrame]:
    """Plan each SQL statement with named parameters; one lazy result per
    statement, keyed by its text. Nothing runs until a result is used."""
    return {text: spark.sql(text, args=dict(args or {})) for text in statements}


def sample_query_results(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """The three sample queries against ``table``: posts per language in 2010,
    English comments in January 2012 and the like-to-comment ratio."""
    year_2010 = {"table": table, "lo": dt.date(2010, 1, 1), "hi": dt.date(2010, 12, 31)}
    jan_2012 = {"table": table, "lo": dt.date(2012, 1, 1), "hi": dt.date(2012, 1, 31), "lang": "en"}
    return {
        "posts_by_language_2010": spark.sql(POSTS_PER_LANGUAGE_IN_PERIOD, args=year_2010),
        "comments_en_january_2012": spark.sql(COMMENTS_FOR_LANGUAGE_IN_PERIOD, args=jan_2012).select(
            F.col("comments").cast("bigint")
        ),
        "like_comment_ratio": spark.sql(LIKE_COMMENT_RATIO, args={"table": table}).select(F.col("ratio").cast("double")),
    }


# Reference SQL (DuckDB, over the raw ``posts`` table) for the table reports.
_CLEAN = f"WITH c AS ({DUCKDB_CLEAN_POSTS})"

POSTS_IN_JANUARY_2012_EN_ES_SQL = (
    f"{_CLEAN} SELECT blog_id, post_id, lang, d AS date_gmt FROM c "
    "WHERE d BETWEEN DATE '2012-01-01' AND DATE '2012-01-31' AND lang IN ('en', 'es')"
)

POSTS_BY_LANGUAGE_2010_SQL = (
    f"{_CLEAN} SELECT count(*) AS posts, lang_n AS lang FROM c "
    "WHERE d BETWEEN DATE '2010-01-01' AND DATE '2010-12-31' GROUP BY lang_n"
)

COMMENTS_EN_JANUARY_2012_SQL = (
    f"{_CLEAN} SELECT sum(cc)::BIGINT AS comments FROM c "
    "WHERE lang = 'en' AND d BETWEEN DATE '2012-01-01' AND DATE '2012-01-31'"
)

LIKE_COMMENT_RATIO_SQL = f"{_CLEAN} SELECT sum(like_count)::DOUBLE / nullif(sum(cc), 0) AS ratio FROM c"

PARTITIONED_TABLE_ROWS_SQL = (
    f"{_CLEAN} SELECT blog_id, post_id, url, d AS date_gmt, ts AS ts_gmt, title, content, author, author_login, "
    "author_id, array_to_string(list_filter(liker_ids, lambda x: x IS NOT NULL), ',') AS liker_ids, like_count, "
    "array_to_string(list_filter(commenter_ids, lambda x: x IS NOT NULL), ',') AS commenter_ids, cc AS comment_count, "
    "lang_n AS lang, yr AS year FROM c"
)
