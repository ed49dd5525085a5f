"""A small daily summary of the posts table, kept current as deliveries arrive.

The summary is stored as changes: the first load gives one row per language and day,
and each delivery adds a row for every language and day it affects, with what it adds
there and what it takes back because a post was edited or moved. Reading adds the
changes up. A delivery's changes follow from the log up to that delivery alone and
replace what was stored for it before, so a rerun or a restart leaves the same summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import null_if_empty
from postlens.operators.joins import broadcast_if_small
from postlens.operators.prepare import coerce_comment_count, with_publish_time
from postlens.plans import jobs
from postlens.sources.schema import KEY_COLUMNS
from postlens.sources.table import ensure_database

DAY = ["lang", "date_gmt"]
# Counters that are NULL add nothing, so how many are not NULL is summed as well.
SUMS = ["posts", "likes", "liked_posts", "comments", "commented_posts"]
FIELDS = [*KEY_COLUMNS, "lang", "date_gmt", "like_count", "comment_count"]


def _counted(posts: DataFrame, *extra: str) -> DataFrame:
    """Key, day and what each post adds to its day's ``SUMS``."""
    clean = coerce_comment_count(with_publish_time(posts.select(*FIELDS, *extra)))
    count = lambda c: F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))
    there = lambda c: F.col(c).isNotNull().cast("bigint")
    return clean.select(
        *extra, *KEY_COLUMNS, null_if_empty("lang").alias("lang"), "date_gmt", F.lit(1).cast("bigint").alias("posts"),
        count("like_count").alias("likes"), there("like_count").alias("liked_posts"),
        count("comment_count").alias("comments"), there("comment_count").alias("commented_posts"),
    )


def write_summary(spark: SparkSession, table_name: str, posts: DataFrame, path: str | None = None) -> None:
    """Write the summary of a first load of posts as a new table, as batch 0."""
    ensure_database(spark, table_name)
    rows = _counted(posts).groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in SUMS]).withColumn("batch_id", F.lit(0))
    writer = rows.write.partitionBy("batch_id")
    (writer.option("path", path) if path else writer).saveAsTable(table_name)


def summary_changes(posts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``batch_id``, day and the change of its ``SUMS``, for every batch that changes a day.

    A post's first delivered state takes back the row it had in ``posts``, if any; a
    later one takes back the state before it.
    """
    writes = _counted(jobs.delivery_plan(deliveries, FIELDS), "batch_id")
    in_order = Window.partitionBy(*KEY_COLUMNS).orderBy("batch_id")
    writes = writes.withColumn("before", F.lag(F.struct(*DAY, *SUMS)).over(in_order))
    first = broadcast_if_small(writes.where("before IS NULL").select("batch_id", *KEY_COLUMNS))
    loaded = _counted(posts).join(first, on=KEY_COLUMNS).select("batch_id", *DAY, *SUMS)
    taken_back = writes.where("before IS NOT NULL").select("batch_id", "before.*").unionByName(loaded)
    changes = writes.select("batch_id", *DAY, *SUMS).unionByName(taken_back.withColumns({c: -F.col(c) for c in SUMS}))
    changed = " OR ".join(f"{c} != 0" for c in SUMS)
    return changes.groupBy("batch_id", *DAY).agg(*[F.sum(c).alias(c) for c in SUMS]).where(changed)


def update_summary(spark: SparkSession, table_name: str, posts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Bring the summary up to date, delivery by delivery; returns it.

    ``posts`` is the first load and ``deliveries`` the whole log. Batches that the
    table already has are not worked on again.
    """
    done = {int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {table_name}").collect()}
    batches = sorted(r[0] for r in deliveries.select("batch_id").distinct().collect() if r[0] not in done)
    if batches:
        changes = jobs.by_batch(summary_changes(posts, deliveries).where(F.col("batch_id").isin(batches)), "summary-changes")
        for batch in batches:
            rows = changes.where(F.col("batch_id") == batch).select(*DAY, *SUMS)
            spark.sql(f"INSERT OVERWRITE TABLE {table_name} PARTITION (batch_id = {int(batch)}) SELECT * FROM {{rows}}", rows=rows.coalesce(1))
    return read_summary(spark, table_name)


def read_summary(spark: SparkSession, table_name: str) -> DataFrame:
    """``posts``, ``likes`` and ``comments`` per ``lang`` and ``date_gmt`` that has posts.

    A sum is NULL where no post has the counter.
    """
    total = spark.table(table_name).groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in SUMS]).where("posts > 0")
    known = lambda c, n: F.when(F.col(n) > 0, F.col(c)).alias(c)
    return total.select(*DAY, "posts", known("likes", "liked_posts"), known("comments", "commented_posts"))


# Reference SQL (DuckDB, over ``posts`` and ``post_updates``).
DAILY_SUMMARY_SQL = (
    "SELECT lang, date_gmt, count(*) AS posts, sum(like_count)::BIGINT AS likes, sum(comment_count)::BIGINT AS comments "
    f"FROM ({jobs.UPSERTED_TABLE_ROWS_SQL}) GROUP BY lang, date_gmt"
)
