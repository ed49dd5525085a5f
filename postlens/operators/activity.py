"""Posting activity: group sizes, posts per blog, yearly and monthly activity.

All of these are aggregations whose partial (map-side) step collapses hot keys,
such as one blog holding a large share of the posts, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import first_of_month, null_if_empty
from postlens.functions.columns import DUCKDB_CLEAN_POSTS

def group_size_distribution(df: DataFrame, key: str) -> DataFrame:
    """Distribution of rows per value of ``key`` (a NULL value is a group).

    One row: ``n_groups``, ``mean``, ``stddev`` (sample; NULL with one group),
    ``min`` and ``max`` of the group sizes. No rows give 0 and four NULLs.
    Only ``key`` is read. Sizes are whole numbers, so their count, sum and sum of
    squares are summed exactly and rounded once at the end: the figures do not
    depend on how rows are partitioned.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    exact = "decimal(38,0)"
    totals = sizes.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("size").alias("total"),
        F.sum(F.col("size").cast(exact) * F.col("size").cast(exact)).alias("squares"),
        F.min("size").alias("min"),
        F.max("size").alias("max"),
    )
    n = F.col("n_groups")
    spread = n.cast(exact) * F.col("squares") - F.col("total").cast(exact) * F.col("total").cast(exact)
    variance = spread.cast("double") / (n.cast(exact) * (n - 1).cast(exact)).cast("double")
    return totals.select(
        "n_groups",
        (F.col("total").cast("double") / n.cast("double")).alias("mean"),
        F.when(n > 1, F.sqrt(variance)).alias("stddev"),
        "min",
        "max",
    )


def describe_distribution(dist: DataFrame, label: str) -> DataFrame:
    """The five-row text form of a distribution: ``summary`` (count, mean,
    stddev, min, max) and ``label`` holding each value as text."""
    return dist.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("summary"), F.col(src).cast("string").alias(label))
                    for name, src in [
                        ("count", "n_groups"),
                        ("mean", "mean"),
                        ("stddev", "stddev"),
                        ("min", "min"),
                        ("max", "max"),
                    ]
                ]
            )
        )
    )


def posts_per_blog_counts(df: DataFrame) -> DataFrame:
    """Number of posts in each blog."""
    return df.groupBy("blog_id").agg(F.count(F.lit(1)).alias("posts"))


def posts_per_blog_distribution(df: DataFrame) -> DataFrame:
    """``group_size_distribution`` over ``blog_id``."""
    return group_size_distribution(df, "blog_id")


def mean_posts_per_blog_per_year(df: DataFrame) -> DataFrame:
    """Mean posts per blog for each ``year`` (a NULL year is a value), over the
    blogs that posted that year, newest year first."""
    per_blog_year = df.groupBy("blog_id", "year").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_blog_year.groupBy("year")
        .agg(F.avg("n").cast("double").alias("mean_posts_per_blog_per_year"))
        .orderBy(F.desc_nulls_last("year"))
    )


def latest_years(yearly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest years present (NULL last), newest first."""
    return yearly.orderBy(F.desc_nulls_last("year")).limit(k)


def posts_per_lang_year(df: DataFrame) -> DataFrame:
    """Row count per ``(lang, year)``, the sizes of the table's partitions."""
    return df.groupBy(null_if_empty("lang").alias("lang"), "year").agg(F.count(F.lit(1)).alias("posts"))


def monthly_posts_per_lang(df: DataFrame) -> DataFrame:
    """Posts and distinct blogs per language and month (rows without a time left out)."""
    return (
        df.where(F.col("ts_gmt").isNotNull())
        .groupBy(null_if_empty("lang").alias("lang"), first_of_month("ts_gmt").alias("month"))
        .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("blog_id").alias("blogs"))
    )


def comments_per_lang_month(df: DataFrame) -> DataFrame:
    """Sum of the coerced comment counter per language and month."""
    return (
        df.where(F.col("ts_gmt").isNotNull())
        .groupBy(null_if_empty("lang").alias("lang"), first_of_month("ts_gmt").alias("month"))
        .agg(F.sum("comment_count").cast("bigint").alias("comments"))
    )


def blog_activity_span(df: DataFrame) -> DataFrame:
    """Per blog: posts, first and last publish time and number of active years."""
    return df.groupBy("blog_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("ts_gmt").alias("first_ts"),
        F.max("ts_gmt").alias("last_ts"),
        F.countDistinct("year").alias("active_years"),
    )


def new_blogs_per_year(df: DataFrame) -> DataFrame:
    """Number of blogs whose first (least non-NULL) year is each year."""
    first = df.where(F.col("year").isNotNull()).groupBy("blog_id").agg(F.min("year").alias("year"))
    return first.groupBy("year").agg(F.count(F.lit(1)).alias("new_blogs"))


def blog_cohort_activity(df: DataFrame) -> DataFrame:
    """Retention by first-post year.

    Each blog's active years are gathered in one shuffle by ``blog_id`` (a set
    bounded by the number of distinct years); its cohort is the least of them.
    Every blog is active in its cohort year, so the cohort size is the active
    count of that year.
    """
    years = (
        df.where(F.col("year").isNotNull())
        .groupBy("blog_id")
        .agg(F.collect_set("year").alias("years"))
        .select(F.array_min("years").alias("cohort"), F.explode("years").alias("year"))
    )
    active = years.groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("active_blogs"))
    by_cohort = Window.partitionBy("cohort")
    return active.withColumn(
        "cohort_size", F.max(F.when(F.col("year") == F.col("cohort"), F.col("active_blogs"))).over(by_cohort)
    )


def active_blogs_per_year(df: DataFrame) -> DataFrame:
    """Distinct blogs and posts per (non-NULL) year."""
    return (
        df.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.countDistinct("blog_id").alias("active_blogs"), F.count(F.lit(1)).alias("posts"))
    )



def language_mix_per_blog(df: DataFrame) -> DataFrame:
    """Blogs writing in two or more languages (``''`` and NULL not counted).

    ``langs`` distinct languages, ``posts`` the blog's posts with a language,
    ``main_lang`` the most used one (ties: smallest code) and ``main_share`` its
    share. Counting per (blog, language) first keeps each blog to one row per
    language, so even the largest blog is a handful of rows.
    """
    per_lang = (
        df.select("blog_id", null_if_empty("lang").alias("lang"))
        .where(F.col("lang").isNotNull())
        .groupBy("blog_id", "lang")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    mix = per_lang.groupBy("blog_id").agg(
        F.count(F.lit(1)).alias("langs"),
        F.sum("n").alias("posts"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("lang"))).alias("__main"),
    )
    return mix.where(F.col("langs") >= 2).select(
        "blog_id",
        "langs",
        "posts",
        F.col("__main.lang").alias("main_lang"),
        (-F.col("__main.neg") / F.col("posts")).cast("double").alias("main_share"),
    )


def blog_size_skew(df: DataFrame, percents: tuple[int, ...] = (1, 10)) -> DataFrame:
    """How concentrated posts are in the largest blogs, for sizing and skew.

    One row: ``blogs``, ``posts``, ``largest_blog_posts`` and, for each p in
    ``percents``, ``top_<p>pct_share``: the fraction of all posts held by the
    ceil(p% x blogs) largest blogs. Exact, and computed from the histogram of
    blog sizes: distinct sizes are at most about sqrt(2 x posts), so the
    running totals over that histogram stay small however many blogs there are.
    """
    hist = posts_per_blog_counts(df).groupBy("posts").agg(F.count(F.lit(1)).alias("n"))
    # The histogram is small (see above), so ordering it in one task is cheap.
    down = Window.orderBy(F.desc("posts")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    steps = hist.select(
        "posts",
        "n",
        F.sum("n").over(down).alias("cum_blogs"),
        F.sum(F.col("posts") * F.col("n")).over(down).alias("cum_posts"),
        F.sum("n").over(whole).alias("blogs"),
        F.sum(F.col("posts") * F.col("n")).over(whole).alias("total"),
    )
    parts = [F.max("blogs").alias("blogs"), F.max("total").alias("total"), F.max("posts").alias("largest")]
    for p in percents:
        k = F.expr(f"(blogs * {int(p)} + 99) div 100")
        before = F.col("cum_blogs") - F.col("n")
        inside = (before < k) & (k <= F.col("cum_blogs"))
        top = F.col("cum_posts") - F.col("posts") * F.col("n") + (k - before) * F.col("posts")
        parts.append(F.max(F.when(inside, top)).alias(f"top_{int(p)}"))
    agg = steps.agg(*parts)
    return agg.select(
        F.coalesce("blogs", F.lit(0)).cast("bigint").alias("blogs"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("posts"),
        F.col("largest").cast("bigint").alias("largest_blog_posts"),
        *[F.try_divide(F.col(f"top_{int(p)}"), F.col("total")).cast("double").alias(f"top_{int(p)}pct_share") for p in percents],
    )

# Reference SQL (DuckDB, over the raw ``posts`` table) for the reports above.
_CLEAN = f"WITH c AS ({DUCKDB_CLEAN_POSTS})"

GROUP_SIZE_DISTRIBUTION_BY_AUTHOR_SQL = (
    "SELECT count(*) AS n_groups, avg(n)::DOUBLE AS mean, stddev_samp(n)::DOUBLE AS stddev, "
    "min(n)::BIGINT AS min, max(n)::BIGINT AS max "
    "FROM (SELECT author_id, count(*) AS n FROM posts GROUP BY author_id)"
)

POSTS_PER_AUTHOR_DISTRIBUTION_SQL = GROUP_SIZE_DISTRIBUTION_BY_AUTHOR_SQL.replace("FROM posts ", "FROM posts WHERE author_id IS NOT NULL ")

POSTS_PER_BLOG_DISTRIBUTION_SQL = (
    "SELECT count(*) AS n_groups, avg(n)::DOUBLE AS mean, stddev_samp(n)::DOUBLE AS stddev, "
    "min(n)::BIGINT AS min, max(n)::BIGINT AS max "
    "FROM (SELECT blog_id, count(*) AS n FROM posts GROUP BY blog_id)"
)

POSTS_PER_BLOG_COUNTS_SQL = "SELECT blog_id, count(*) AS posts FROM posts GROUP BY blog_id"

MEAN_POSTS_PER_BLOG_PER_YEAR_SQL = (
    f"{_CLEAN} SELECT yr AS year, avg(n)::DOUBLE AS mean_posts_per_blog_per_year "
    "FROM (SELECT blog_id, yr, count(*) AS n FROM c GROUP BY blog_id, yr) "
    "GROUP BY yr ORDER BY yr DESC NULLS LAST"
)

LATEST_YEARS_MEAN_POSTS_SQL = f"{MEAN_POSTS_PER_BLOG_PER_YEAR_SQL} LIMIT 10"

POSTS_PER_LANG_YEAR_SQL = f"{_CLEAN} SELECT lang_n AS lang, yr AS year, count(*) AS posts FROM c GROUP BY lang_n, yr"

MONTHLY_POSTS_PER_LANG_SQL = (
    f"{_CLEAN} SELECT lang_n AS lang, CAST(date_trunc('month', ts) AS DATE) AS month, "
    "count(*) AS posts, count(DISTINCT blog_id) AS blogs FROM c WHERE ts IS NOT NULL GROUP BY ALL"
)

COMMENTS_PER_LANG_MONTH_SQL = (
    f"{_CLEAN} SELECT lang_n AS lang, CAST(date_trunc('month', ts) AS DATE) AS month, "
    "sum(cc)::BIGINT AS comments FROM c WHERE ts IS NOT NULL GROUP BY ALL"
)

BLOG_ACTIVITY_SPAN_SQL = (
    f"{_CLEAN} SELECT blog_id, count(*) AS posts, min(ts) AS first_ts, max(ts) AS last_ts, "
    "count(DISTINCT yr) AS active_years FROM c GROUP BY blog_id"
)

NEW_BLOGS_PER_YEAR_SQL = (
    f"{_CLEAN} SELECT y AS year, count(*) AS new_blogs "
    "FROM (SELECT blog_id, min(yr) AS y FROM c WHERE yr IS NOT NULL GROUP BY blog_id) GROUP BY y"
)

BLOG_COHORT_ACTIVITY_SQL = (
    f"{_CLEAN}, by_year AS (SELECT DISTINCT blog_id, yr FROM c WHERE yr IS NOT NULL), "
    "cohorts AS (SELECT blog_id, min(yr) AS cohort FROM by_year GROUP BY blog_id), "
    "sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort) "
    "SELECT cohorts.cohort, by_year.yr AS year, count(*) AS active_blogs, any_value(sizes.cohort_size) AS cohort_size "
    "FROM by_year JOIN cohorts USING (blog_id) JOIN sizes USING (cohort) GROUP BY cohorts.cohort, by_year.yr"
)

ACTIVE_BLOGS_PER_YEAR_SQL = (
    f"{_CLEAN} SELECT yr AS year, count(DISTINCT blog_id) AS active_blogs, count(*) AS posts "
    "FROM c WHERE yr IS NOT NULL GROUP BY yr"
)

LANGUAGE_MIX_PER_BLOG_SQL = (
    "WITH c AS (SELECT blog_id, CASE WHEN lang <> '' THEN lang END AS lang_n, count(*) AS n FROM posts "
    "WHERE lang <> '' GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY blog_id ORDER BY n DESC, lang_n) AS rn FROM c), "
    "t AS (SELECT blog_id, count(*) AS langs, sum(n)::BIGINT AS posts FROM c GROUP BY blog_id) "
    "SELECT t.blog_id, t.langs, t.posts, r.lang_n AS main_lang, r.n::DOUBLE / t.posts AS main_share "
    "FROM t JOIN r ON r.blog_id = t.blog_id AND r.rn = 1 WHERE t.langs >= 2"
)

BLOG_SIZE_SKEW_SQL = (
    "WITH b AS (SELECT blog_id, count(*) AS n FROM posts GROUP BY blog_id), "
    "r AS (SELECT n, row_number() OVER (ORDER BY n DESC, blog_id) AS rn, count(*) OVER () AS blogs, "
    "sum(n) OVER () AS total FROM b) "
    "SELECT max(blogs)::BIGINT AS blogs, max(total)::BIGINT AS posts, max(n)::BIGINT AS largest_blog_posts, "
    "sum(n) FILTER (WHERE rn <= (blogs * 1 + 99) // 100)::DOUBLE / max(total) AS top_1pct_share, "
    "sum(n) FILTER (WHERE rn <= (blogs * 10 + 99) // 100)::DOUBLE / max(total) AS top_10pct_share FROM r"
)
