"""Posts without a usable publish time, dated by their neighbours in the blog.

Posts of a blog are numbered in the order they were written, so the nearest dated
posts before and after an undated one bound the time it was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postlens.functions import parse_publish_time
from postlens.functions.columns import DUCKDB_CLEAN_POSTS
from postlens.plans.workspace import materialise


def undated_post_years(df: DataFrame) -> DataFrame:
    """One row per post whose ``date_gmt`` is no publish time.

    ``after_ts`` and ``before_ts`` are the times of the nearest dated posts of the same
    blog with a smaller and a greater ``post_id``, NULL where there is none. ``year`` is
    their year if both are known and agree.

    Keys are sorted across the cluster and each sorted part is searched on its own, so a
    blog may run through any number of tasks. What a part lacks comes from the last or
    first dated post of the parts around it.
    """
    times = df.select("blog_id", "post_id", parse_publish_time("date_gmt").alias("ts"))
    times = times.repartitionByRange("blog_id", "post_id").withColumn("part", F.spark_partition_id())
    times = materialise(times, "publish-times")

    def before(column: str, window: WindowSpec, order: Column) -> Column:
        return F.last(column, ignorenulls=True).over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    here = Window.partitionBy("blog_id", "part")
    near = times.select("*", before("ts", here, F.asc("post_id")).alias("after_ts"), before("ts", here, F.desc("post_id")).alias("before_ts"))
    dated = F.when(F.col("ts").isNotNull(), F.col("post_id"))
    ends = times.groupBy("blog_id", "part").agg(F.min_by("ts", dated).alias("first_ts"), F.max_by("ts", dated).alias("last_ts"))
    blog = Window.partitionBy("blog_id")
    around = ends.select("blog_id", "part", before("last_ts", blog, F.asc("part")).alias("earlier"), before("first_ts", blog, F.desc("part")).alias("later"))
    # Only blogs that run through several parts have such rows: two per part at most.
    around = F.broadcast(around.where("earlier IS NOT NULL OR later IS NOT NULL"))
    found = near.where("ts IS NULL").join(around, on=["blog_id", "part"], how="left").select(
        "blog_id", "post_id", F.coalesce("after_ts", "earlier").alias("after_ts"), F.coalesce("before_ts", "later").alias("before_ts")
    )
    return found.withColumn("year", F.when(F.year("after_ts") == F.year("before_ts"), F.year("after_ts")))


# Reference SQL (DuckDB) for the undated posts.
UNDATED_POST_YEARS_SQL = (
    "SELECT blog_id, post_id, after_ts, before_ts, "
    "CASE WHEN year(after_ts) = year(before_ts) THEN year(after_ts) END::INTEGER AS year FROM (SELECT *, "
    "last_value(ts IGNORE NULLS) OVER (PARTITION BY blog_id ORDER BY post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_ts, "
    "first_value(ts IGNORE NULLS) OVER (PARTITION BY blog_id ORDER BY post_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS before_ts "
    f"FROM ({DUCKDB_CLEAN_POSTS})) WHERE ts IS NULL"
)
